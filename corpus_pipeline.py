"""Pipeline that turns raw documents into token IDs for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory of the input tables. Every stage except the last preserves its input
schema, including any extra columns. All stages accept nulls in any column and texts of any length,
and return an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.llm import queries
from tallygate.llm.byte_bpe import round_trip_documents
from tallygate.llm.decontamination import drop_contaminated
from tallygate.llm.language import filter_by_language, train_language_profiles
from tallygate.llm.repeated_spans import deduplicate_spans
from tallygate.llm.simhash import drop_near_duplicates
from tallygate.llm.vocabulary import Vocabulary
from tallygate.runtime.scratch import materialize_scoped


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    A document is not filtered on its own ``lang`` value, and duplicate rows get the same result.
    """
    return filter_by_language(
        docs, train_language_profiles(docs.filter(~queries.is_held_out()))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the lowest ID (nulls last) in each group.

    Identical rows count as duplicates, and all texts without words are duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen spans, drop documents left empty, and recompute ``n_chars``.

    Null and empty input texts are unchanged. Rows with the same ID and text count as one document.
    """
    deduplicated = deduplicate_spans(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, with digests of the IDs and of the decoded text.

    A null or empty text produces no token IDs.
    """
    vocabulary = Vocabulary.from_ranks(
        queries.resolve_tokenizer_path(queries.ENCODING_RANKS)
    )
    encoded = round_trip_documents(docs, vocabulary)
    return encoded.select("doc_id", *queries.round_trip_digests(), "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared checkpoint directory."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_scoped(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
