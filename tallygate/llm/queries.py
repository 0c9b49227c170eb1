"""Corpus queries over a directory of ``documents``, ``labels`` and ``benchmark`` tables.

Each query takes ``(spark, data_dir)`` and returns one row per document. Tokenizer files are loaded
from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable. The 20% of
documents marked ``held_out`` are excluded from supervised training and reserved for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.llm.byte_bpe import round_trip_documents
from tallygate.llm.decontamination import flag_contaminated
from tallygate.llm.language import identify_languages, train_language_profiles
from tallygate.llm.quality import co_train, extract_view_features, score_quality
from tallygate.llm.repeated_spans import remove_repeated_spans
from tallygate.llm.simhash import group_near_duplicates
from tallygate.llm.token_counts import (
    longest_prefix_within_budget,
    count_prefix_tokens,
    total_tokens,
)
from tallygate.llm.token_files import read_token_files, write_token_files
from tallygate.llm.toxicity import score_toxicity, train_toxicity
from tallygate.llm.vocabulary import Vocabulary
from tallygate.runtime.scratch import allocate_scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
FILE_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 1024
EOS_TOKEN_ID = 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus_table(spark, data_dir), benchmark)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return byte and token counts, an over-limit flag, and how many characters fit the token limit."""
    vocabulary = Vocabulary.from_json(
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    prefix_tokens = F.col("prefix_tokens")
    return count_prefix_tokens(read_corpus_table(spark, data_dir), vocabulary).select(
        "doc_id",
        "n_bytes",
        total_tokens(prefix_tokens).alias("n_tokens"),
        (total_tokens(prefix_tokens) > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix_within_budget(prefix_tokens, TOKEN_LIMIT).alias(
            "chars_within_limit"
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its score against that language's profile."""
    documents = read_corpus_table(spark, data_dir)
    predictions = identify_languages(
        documents, train_language_profiles(documents.filter(~is_held_out()))
    )
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score")


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans that occur earlier in the corpus from each text and report what was removed."""
    return remove_repeated_spans(read_corpus_table(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return group_near_duplicates(read_corpus_table(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality, both combined and per view."""
    features = extract_view_features(
        read_corpus_table(spark, data_dir), ("source", "lang")
    )
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return _add_predictions(score_quality(features, co_train(features, labels)))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = Vocabulary.from_ranks(
        resolve_tokenizer_path(ENCODING_RANKS, tokenizer_dir)
    )
    encoded = round_trip_documents(read_corpus_table(spark, data_dir), vocabulary)
    return encoded.select("doc_id", *round_trip_digests())


def round_trip_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``ids`` and ``decoded``."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    documents = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return _add_predictions(
        score_toxicity(documents, train_toxicity(documents, labels))
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    output_dir = allocate_scratch_folder(spark, "token-files")
    tokenizer_path = resolve_tokenizer_path(FILE_TOKENIZER, tokenizer_dir)
    documents = read_corpus_table(spark, data_dir)
    write_token_files(
        documents, output_dir, tokenizer_path, EOS_TOKEN_ID, word_by_word=True
    )
    stored = read_token_files(output_dir, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _add_predictions(scored: DataFrame) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    other_columns = scored.drop("doc_id", "score").columns
    return scored.select("doc_id", is_held_out(), "score", predicted, *other_columns)
