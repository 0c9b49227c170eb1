"""Each stage processes the previous stage's output, and clean documents pass through unchanged."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallygate.runtime.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text

ITEM = generate_text(500, 30)
PASSAGE = generate_text(501, 63)
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 400) for doc_id in range(1, 13)}
FOREIGN, COPY, NEAR_COPY, FIRST, SECOND, LEAK, NO_TEXT = range(20, 27)
BAD_TEXTS = {
    FOREIGN: "Быстрая бурая лиса прыгает через ленивую собаку.",
    COPY: CLEAN_TEXTS[1],
    NEAR_COPY: CLEAN_TEXTS[2].upper(),
    FIRST: f"{generate_text(502, 180)} {PASSAGE}",
    SECOND: f"{PASSAGE} {generate_text(503, 180)}",
    LEAK: f"{generate_text(504, 200)} {ITEM} {generate_text(505, 50)}",
    NO_TEXT: None,
}


@pytest.fixture
def tables(spark, tmp_path):
    """Return a function that writes the input tables and returns their directory and documents."""

    def write_tables(rows: list[tuple]):
        input_df = make_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        )
        input_df.write.parquet(str(tmp_path / "documents.parquet"))
        make_documents_df(spark, [(1, ITEM)], "item_id").write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path), spark.read.parquet(str(tmp_path / "documents.parquet"))

    return write_tables


def test_each_stage_removes_expected_content(spark, tables):
    texts = CLEAN_TEXTS | BAD_TEXTS
    data_dir, documents_df = tables(
        [(doc_id, text, "xx") for doc_id, text in [*texts.items(), (3, CLEAN_TEXTS[3])]]
    )
    input_dtypes = documents_df.dtypes
    dropped_ids_by_stage = [{FOREIGN, NO_TEXT}, {COPY, NEAR_COPY}, set(), {LEAK}]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        documents_df = materialize(stage(spark, documents_df, data_dir), name)
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        if name == "substring_dedup":
            texts[SECOND] = generate_text(503, 180)
        expected_ids = [*texts, 3] if name == "language_id" else texts
        expected = [
            (doc_id, texts[doc_id], len(texts[doc_id])) for doc_id in expected_ids
        ]
        assert_same_rows(documents_df.select("doc_id", "text", "n_chars"), expected)
        assert documents_df.dtypes == input_dtypes
    encoded_df = corpus_pipeline.encode_tokens(spark, documents_df, data_dir)
    digests = [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in texts.items()
    ]
    assert_same_rows(encoded_df.select("doc_id", "decoded_sha256"), digests)


def test_handles_edge_case_rows_without_language_labels(spark, tables):
    data_dir, _ = tables(make_edge_case_rows())
    rows_with_letters = {
        row for row in make_edge_case_rows() if any(map(str.isalpha, row[1] or ""))
    }
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "decoded_sha256"),
        [
            (doc_id, sha256(text.encode()).hexdigest())
            for doc_id, text in rows_with_letters
        ],
    )


def test_handles_empty_input(spark, tables):
    data_dir, _ = tables([])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
