"""Test prefix token counts against the tokenizers library."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallygate.llm import queries
from tallygate.llm.token_counts import (
    PrefixTokenCounter,
    longest_prefix_within_budget,
    count_prefix_tokens,
    token_count_for_prefix,
    total_tokens,
)
from tallygate.llm.vocabulary import Vocabulary
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    stored,
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_json(
        queries.resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    )


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_prefix_counts_match_reference_tokenizer(vocabulary, count):
    rng = Random(0)
    fragments = [
        *"as1-é😀 \n' ",
        " ",
        "'",
        "re",
        "ll",
        "tion",
        "<|endoftext|>",
        "----",
        "aaa",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)]
    texts += [(text or "")[:300] for text in EDGE_CASE_TEXTS]
    counts_per_text = PrefixTokenCounter(vocabulary)(pa.array(texts)).to_pylist()
    for text, prefix_counts in zip(texts, counts_per_text, strict=True):
        assert prefix_counts == [
            count(text[:length]) for length in range(len(text) + 1)
        ], repr(text)


def test_counts_total_tokens_for_edge_case_rows(spark, vocabulary, count):
    counts_df = count_prefix_tokens(
        make_documents_df(spark, make_edge_case_rows()), vocabulary
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", total_tokens(F.col("prefix_tokens"))),
        [
            (doc_id, len((text or "").encode()), count(text))
            for doc_id, text in make_edge_case_rows()
        ],
    )
    assert count_prefix_tokens(make_documents_df(spark, []), vocabulary).collect() == []


def test_counts_invalid_utf8_as_replacement_characters(spark, vocabulary, count):
    # The text is deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert count_prefix_tokens(invalid_utf8_df, vocabulary).first().prefix_tokens[
        -1
    ] == count("a�b")


def test_token_budget_lookups_use_only_prefix_counts(spark, vocabulary, count):
    text = "An understanding of internationalization"
    counts = [count(text[:length]) for length in range(len(text) + 1)]
    assert counts != sorted(counts)
    counts_df = count_prefix_tokens(make_documents_df(spark, [(1, text)]), vocabulary)
    prefix_tokens_col = F.col("prefix_tokens")
    limit_col = F.col("limit")
    result_df = counts_df.withColumn(
        "limit", F.explode(F.sequence(F.lit(-1), F.lit(50)))
    ).select(
        limit_col,
        longest_prefix_within_budget(prefix_tokens_col, limit_col),
        token_count_for_prefix(prefix_tokens_col, limit_col),
    )
    for limit, num_chars, num_tokens in result_df.collect():
        lengths_within_budget = [
            length for length, token_count in enumerate(counts) if token_count <= limit
        ]
        assert (num_chars, num_tokens) == (
            max(lengths_within_budget, default=None),
            count(text[: max(limit, 0)]),
        )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json(queries.resolve_tokenizer_path(queries.FILE_TOKENIZER))


def test_counts_tokens_in_stored_corpus(spark, small_dir, count):
    rows = queries.token_counts(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(stored(small_dir))
    for row in rows:
        text = stored(small_dir)[row.doc_id]
        assert row[1:4] == (len(text.encode()), count(text), count(text) > 1024)
        assert count(text[: row.chars_within_limit]) <= 1024
        assert (row.chars_within_limit < len(text)) == row.over_limit
