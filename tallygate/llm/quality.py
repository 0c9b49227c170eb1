"""A semi-supervised document quality classifier based on co-training.

Each document has two feature views. The *content* view holds hashed word and byte bigram
frequencies. The *page* view holds metadata, size and layout features, with no word features. One
classifier is fitted per view. In each round, both score all unlabelled documents, and each one's
confident predictions become pseudo-labels for the other (Blum and Mitchell, 1998). Each classifier
is calibrated on held-out labels (Platt, 1999), and the final score averages their log-odds.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.text import evaluate_once
from tallygate.llm.documents import (
    resolve_labels,
    sanitize_text,
    hash_words,
    split_words,
)
from tallygate.llm.logistic import LogisticModel, fit_calibrated
from tallygate.llm.pieces import flatten
from tallygate.llm.tasks import make_batch_udf, make_row_udf
from tallygate.operators.lookups import LookupTable
from tallygate.runtime.scratch import materialize, release_materialized

FEATURE_VIEWS = ("content", "page")

# Bucket counts are prime so that a simple modulo distributes values evenly.
_WORD_BUCKETS = 127
_PAIR_BUCKETS = 251
_METADATA_BUCKETS = 61
_BYTE_CLASS_MASKS = np.array(
    [
        [predicate(bytes([byte])) for byte in range(256)]
        for predicate in (
            bytes.isupper,
            bytes.isdigit,
            bytes.isspace,
            lambda byte: byte in b".,",
            lambda byte: byte.isascii()
            and not (byte.isalnum() or byte.isspace() or byte in b".,"),
        )
    ]
)
_CALIBRATION_MODULUS = 5


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters and sample size limits.

    Each view uses up to ``max_labelled`` labelled rows, plus up to ``max_exchanged`` rows per round
    that the other view pseudo-labelled with at least ``min_confidence``. Both are sampled by hash.
    """

    rounds: int = 3
    min_confidence: float = 0.95
    max_labelled: int = 10_000
    max_exchanged: int = 2_000
    pseudo_label_weight: float = 0.25


def extract_view_features(
    documents: DataFrame, metadata: Sequence[str] = ()
) -> DataFrame:
    """Compute and materialize both feature views for each row.

    The ``metadata`` columns are categorical, with null as its own category. Views have a fixed size
    regardless of text length, so training rounds never rescan the texts. Null and empty texts have
    an all-zero content view.
    """
    encode_udf = make_row_udf(
        documents.sparkSession, "struct<content: binary, page: binary>", _encode_views
    )
    metadata_pairs = [
        F.concat_ws("=", F.lit(name), documents[name].cast("string"))
        for name in metadata
    ]
    views = encode_udf(sanitize_text(), F.array(*metadata_pairs).cast("array<binary>"))
    sample_hash = F.xxhash64("doc_id", "text", *metadata_pairs)
    features = documents.select(
        "doc_id", sample_hash.alias("draw"), views.alias("views")
    )
    return materialize(features.select("doc_id", "draw", "views.*"), "views")


def co_train(
    features: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> dict[str, LogisticModel]:
    """Train a calibrated classifier per view from binary ``quality`` labels joined on ``doc_id``.

    Documents with a null id, a null label or conflicting labels are treated as unlabelled. Labels
    are deduplicated, but documents are not. If there are no labels, every score is 0.5.
    """
    joined = LookupTable(resolve_labels(labels, "quality"), "doc_id").attach_to(
        features, "doc_id"
    )
    labelled = _collect_sample(
        joined.filter(F.col("label").isNotNull()), config.max_labelled
    )
    is_holdout = (
        np.arange(len(labelled)) % _CALIBRATION_MODULUS == _CALIBRATION_MODULUS - 1
    )
    holdout = labelled.filter(is_holdout)
    train_tables = {view: [labelled.filter(~is_holdout)] for view in FEATURE_VIEWS}

    def fit(view: str) -> LogisticModel:
        train_table = pa.concat_tables(train_tables[view], promote_options="default")
        has_true_label = np.arange(len(train_table)) < len(labelled) - len(holdout)
        sample_weights = np.where(has_true_label, 1, config.pseudo_label_weight)
        return fit_calibrated(
            _to_examples(train_table, view), sample_weights, _to_examples(holdout, view)
        )

    models = {view: fit(view) for view in FEATURE_VIEWS}
    unlabelled = materialize(joined.filter(F.col("label").isNull()), "unlabelled")
    for round_index in range(config.rounds):
        pool = unlabelled.withColumn("draw", F.xxhash64("draw", F.lit(round_index)))
        for teacher_view, student_view in (FEATURE_VIEWS, FEATURE_VIEWS[::-1]):
            probability = _sigmoid(
                _predict_log_odds(pool, teacher_view, models[teacher_view])
            )
            pseudo_labelled = (
                pool.withColumn("chance", evaluate_once(probability))
                .filter(
                    F.greatest("chance", 1 - F.col("chance")) >= config.min_confidence
                )
                .select("draw", student_view, F.round("chance").alias("label"))
            )
            train_tables[student_view].append(
                _collect_sample(pseudo_labelled, config.max_exchanged)
            )
        models = {view: fit(view) for view in FEATURE_VIEWS}
    release_materialized(unlabelled)
    return models


def score_quality(features: DataFrame, models: dict[str, LogisticModel]) -> DataFrame:
    """Return ``doc_id`` with ``score``, ``content_score`` and ``page_score``, each in [0, 1].

    Null and empty texts are scored normally. Duplicate rows and null ids are preserved, and empty
    input produces empty output.
    """
    logits = (
        _predict_log_odds(features, view, models[view]).alias(view)
        for view in FEATURE_VIEWS
    )
    return features.select("doc_id", *logits).select(
        "doc_id",
        _sigmoid(sum(map(F.col, FEATURE_VIEWS)) / len(FEATURE_VIEWS)).alias("score"),
        *(_sigmoid(F.col(view)).alias(f"{view}_score") for view in FEATURE_VIEWS),
    )


def _encode_views(text: str, facts: list[bytes]) -> tuple[bytes, bytes]:
    content = text.encode()
    views = _content_features(text, content), _page_features(content, facts)
    return tuple(
        np.rint(255 * view.clip(0, 1)).astype(np.uint8).tobytes() for view in views
    )


def _content_features(text: str, content: bytes) -> np.ndarray:
    byte_values = np.frombuffer(content, np.uint8).astype(np.uint16)
    word_features = _sqrt_bucket_frequencies(
        hash_words(split_words(text)), _WORD_BUCKETS
    )
    return np.concatenate(
        [
            word_features,
            _sqrt_bucket_frequencies(
                byte_values[:-1] << 8 | byte_values[1:], _PAIR_BUCKETS
            ),
        ]
    )


def _page_features(content: bytes, facts: list[bytes]) -> np.ndarray:
    size = max(1, len(content))
    lines = content.splitlines() or [b""]
    byte_class_ratios = (
        _BYTE_CLASS_MASKS
        @ np.bincount(np.frombuffer(content, np.uint8), minlength=256)
        / size
    )
    log_lengths = np.log1p([len(content), len(lines), max(map(len, lines))]) / 16
    diversity_ratios = [
        len(set(lines)) / len(lines),
        len(zlib.compress(content, 1)) / size,
    ]
    metadata = _sqrt_bucket_frequencies(
        np.fromiter(map(zlib.crc32, facts), np.uint32), _METADATA_BUCKETS
    )
    return np.concatenate(
        [metadata, log_lengths, np.sqrt(byte_class_ratios), diversity_ratios]
    )


def _sqrt_bucket_frequencies(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    counts = np.bincount((hashes % n_buckets).astype(np.intp), minlength=n_buckets)
    return np.sqrt(counts / max(1, len(hashes)))


def _unpack_feature_matrix(packed: pa.Array, view: str) -> np.ndarray:
    n_features = len(_encode_views("", [])[FEATURE_VIEWS.index(view)])
    return flatten(packed, np.uint8)[0].reshape(len(packed), n_features) / np.float32(
        255
    )


def _to_examples(table: pa.Table, view: str) -> tuple[np.ndarray, np.ndarray]:
    return (
        _unpack_feature_matrix(table[view].combine_chunks(), view),
        table["label"].to_numpy(),
    )


def _collect_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect the ``max_rows`` rows with the lowest ``draw``, prefiltering high values map-side."""
    fraction = min(1, (2 * max_rows + 100) / max(1, df.count()))
    candidates = df.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction)
    return candidates.orderBy("draw").limit(max_rows).toArrow()


def _predict_log_odds(features: DataFrame, view: str, model: LogisticModel) -> Column:
    return make_batch_udf(features.sparkSession, "double", _ViewScorer, view, model)(
        view
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class _ViewScorer:
    view: str
    model: LogisticModel

    def __call__(self, packed: pa.Array) -> pa.Array:
        return pa.array(self.model.log_odds(_unpack_feature_matrix(packed, self.view)))
