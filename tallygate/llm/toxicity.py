"""A toxicity classifier: logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Features are hashed word n-grams, skip-grams and stems. Per-coordinate learning rates let the model
learn rare words from few examples, and L1 regularization keeps most weights at exactly zero.
During training, each feature is scaled by its absolute log-count ratio between the two classes
(Wang and Manning, 2012), so that common words do not dominate the few discriminative ones.

Training uses all labelled documents: they are hash-partitioned into shards of bounded size, each
shard is trained in a separate task, and the weights are averaged (Mann et al., 2009).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.llm.documents import (
    resolve_labels,
    combine_hashes,
    sanitize_text,
    hash_words,
    split_words,
)
from tallygate.llm.tasks import make_batch_udf, prepare_workers
from tallygate.operators.lookups import LookupTable
from tallygate.runtime.scratch import materialize_with_aggregates, release_materialized

SHARD_BYTES = 16 << 20
STEM_LENGTHS = range(3, 8)
# Toxic examples are rare and false negatives cost more, so each appears this many times per epoch.
TOXIC_OVERSAMPLING_FACTOR = 4
# Online learning is sensitive to example order, so each shard averages over this many shuffles.
ORDERS = 3
# Smoothing pseudo-count, added equally to both classes so that rare features get a small scale.
NEUTRAL_USES = 16

_BYTES_PER_EXAMPLE = 100
# Stems, unigrams, bigrams and skip-bigrams each hash into a separate range of slots.
_SLOT_BITS = 20
_INTERCEPT = 4 << _SLOT_BITS
# Bigrams are numerous and mostly noise, so they are down-weighted relative to unigrams.
_BIGRAM_VALUE = 0.25
# A stem can also prefix non-toxic words, so its value is based on its highest count in any one
# passage, up to a cap. This keeps a long document from diluting a toxic passage.
_PASSAGE_WORDS = 256
_VALUE_PER_USE = 0.7
_MAX_USES = 4


class SparseFeatures(NamedTuple):
    """A sparse feature vector: distinct feature indices (``slots``) and their ``values``."""

    slots: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The learning rate is ``alpha / (beta + sqrt(sum(gradient**2)))``."""

    alpha: float = 1.5
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0
    epochs: int = 2

    def fit(self, examples: Sequence[tuple[SparseFeatures, float]]) -> np.ndarray:
        """Train on ``(features, label)`` pairs in order, once per epoch, and return the weights."""
        z, grad_sq_sum = np.zeros((2, _INTERCEPT + 1), np.float32)
        for (slots, values), label in list(examples) * self.epochs:
            prev_z, prev_sq_sum = z[slots], grad_sq_sum[slots]
            weights = self._weights(prev_z, prev_sq_sum)
            gradient = (_sigmoid(weights @ values) - label) * values
            grad_sq_sum[slots] = new_sq_sum = prev_sq_sum + gradient**2
            sigma = (np.sqrt(new_sq_sum) - np.sqrt(prev_sq_sum)) / self.alpha
            z[slots] = prev_z + gradient - sigma * weights
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The non-zero weights. Model size is bounded by the number of slots, regardless of the data."""

    slots: np.ndarray
    weights: np.ndarray


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    config: FtrlConfig = FtrlConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Train on all documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null ids, null labels and conflicting labels are dropped. Examples are deduplicated by text and
    label, so that duplicates neither dominate training nor skew a shard. The result is independent
    of the input partitioning. With no training examples, the model has no weights and scores every
    text 0.5.
    """
    prepare_workers(documents.sparkSession)
    label_lookup = LookupTable(resolve_labels(labels, "toxic"), "doc_id")
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    training_df, stats = materialize_with_aggregates(
        label_lookup.attach_to(texts, "doc_id", "inner")
        .select("text", "label")
        .distinct(),
        "lessons",
        count=F.count("*"),
        size=F.sum(F.octet_length("text") + _BYTES_PER_EXAMPLE),
    )
    num_shards = 1 + (stats["size"] or 0) // shard_bytes
    num_examples = stats["count"]

    def fit_shard(shard: pa.Table) -> pa.Table:
        rows = shard.sort_by("draw").to_pylist()
        examples = [(features_of(row["text"]), row["label"]) for row in rows]
        weights = fit_shard_weights(examples, config) * (len(shard) / num_examples)
        slots = np.flatnonzero(weights).astype(np.int32)
        return pa.table({"slot": slots, "weight": weights[slots]})

    averaged_weights = (
        training_df.withColumn("draw", F.xxhash64("text", "label"))
        .withColumn("shard", F.pmod("draw", F.lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "slot int, weight float")
        .groupBy("slot")
        .agg(F.sum("weight").cast("float").alias("weight"))
        .toArrow()
        .sort_by("slot")
    )
    release_materialized(training_df)
    return ToxicityModel(
        averaged_weights["slot"].to_numpy(), averaged_weights["weight"].to_numpy()
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1, where higher means more likely to be toxic.

    A null or empty text is scored on the intercept alone. Duplicate rows and null ids are kept,
    extra columns are ignored, and empty input produces empty output.
    """
    score_udf = make_batch_udf(documents.sparkSession, "double", _ToxicityScorer, model)
    return documents.select("doc_id", score_udf(sanitize_text()).alias("score"))


def fit_shard_weights(
    examples: Sequence[tuple[SparseFeatures, float]], config: FtrlConfig = FtrlConfig()
) -> np.ndarray:
    """Fit one shard's weights. Scaling is folded into them, so they apply to unscaled features."""
    scales, oversampled = _abs_log_count_ratios(examples), []
    for (slots, values), label in examples:
        scaled = SparseFeatures(slots, values * scales[slots])
        oversampled += [(scaled, label)] * (TOXIC_OVERSAMPLING_FACTOR if label else 1)
    permutations = (
        Random(seed).sample(oversampled, len(oversampled)) for seed in range(ORDERS)
    )
    return scales * sum(map(config.fit, permutations)) / ORDERS


def features_of(text: str) -> SparseFeatures:
    """Extract n-gram presence features, plus stem counts so that word forms share a weight."""
    words = split_words(text)
    hashes = hash_words(words)
    stem_slots, stem_counts = _count_stems(words)
    bigram_slots = (
        _hash_to_slots(1 + gap, combine_hashes(hashes[:-gap], hashes[gap:]))
        for gap in (1, 2)
    )
    ngram_slots, _ = np.unique(
        np.concatenate([_hash_to_slots(1, hashes), *bigram_slots]), return_counts=True
    )
    values = (
        _VALUE_PER_USE * np.minimum(stem_counts, _MAX_USES),
        np.where(ngram_slots >> _SLOT_BITS == 1, 1, _BIGRAM_VALUE),
        [1],
    )
    slots = np.concatenate([stem_slots, ngram_slots, [_INTERCEPT]], dtype=np.int32)
    return SparseFeatures(slots, np.concatenate(values, dtype=np.float32))


def _abs_log_count_ratios(
    examples: Sequence[tuple[SparseFeatures, float]],
) -> np.ndarray:
    """Return each slot's absolute log-count ratio between toxic and non-toxic examples."""
    counts = np.zeros((2, _INTERCEPT + 1), np.float32)
    for features, label in examples:
        counts[int(label)][features.slots] += 1
    class_priors = (counts[:, [_INTERCEPT]] + 1) / (len(examples) + 2)
    log_non_toxic, log_toxic = np.log(counts / class_priors + NEUTRAL_USES)
    scales = np.abs(log_toxic - log_non_toxic)
    scales[_INTERCEPT] = 1
    return scales


def _count_stems(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct stem slots and the highest count of each in any one passage."""
    max_length = max(STEM_LENGTHS)
    code_points = np.array(words, f"<U{max_length}").view("<u4").reshape(-1, max_length)
    passage_ids = np.arange(len(words)) // _PASSAGE_WORDS
    stem_hashes = np.zeros(len(words), np.uint64)
    slot_passage_keys = []
    for length, chars in enumerate(code_points.T, 1):
        stem_hashes = combine_hashes(stem_hashes, chars)
        if length in STEM_LENGTHS:
            slot_passage_keys.append(
                (_hash_to_slots(0, stem_hashes).astype(np.int64) << 32 | passage_ids)[
                    chars > 0
                ]
            )
    unique_keys, counts = np.unique(
        np.concatenate(slot_passage_keys), return_counts=True
    )
    slot_starts = np.flatnonzero(np.diff(unique_keys >> 32, prepend=-1))
    return unique_keys[slot_starts] >> 32, np.maximum.reduceat(counts, slot_starts)


def _hash_to_slots(feature_type: int, hashes: np.ndarray) -> np.ndarray:
    return (feature_type << _SLOT_BITS | hashes >> (64 - _SLOT_BITS)).astype(np.int32)


class _ToxicityScorer:
    def __init__(self, model: ToxicityModel):
        self._weights = np.zeros(_INTERCEPT + 1, np.float32)
        self._weights[model.slots] = model.weights

    def __call__(self, texts: pa.Array) -> pa.Array:
        features = map(features_of, texts.to_pylist())
        scores = [_sigmoid(self._weights[slots] @ values) for slots, values in features]
        return pa.array(scores, pa.float64())


def _sigmoid(log_odds: float) -> float:
    return (1 + math.tanh(log_odds / 2)) / 2
