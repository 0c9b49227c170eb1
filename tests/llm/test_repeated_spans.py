"""Span deduplication keeps the first occurrence, removes repeats and preserves other text."""

import re
from random import Random
from textwrap import fill

import pytest

from tallygate.llm import queries
from tallygate.llm.repeated_spans import (
    SpanConfig,
    remove_repeated_spans,
    find_sentence_boundaries,
    extract_spans,
    deduplicate_spans,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    stored,
)

THREE_SENTENCE_RULE = SpanConfig(sentences=3, bytes=0)


def _compute_expected_removals(texts: dict[int, str]) -> dict[int, set[int]]:
    """Return the character offsets to remove per document, scanning the corpus in ID order."""
    seen = set()
    removed_offsets = {doc_id: set() for doc_id in texts}
    for doc_id in sorted(texts):
        for _, start, end in extract_spans(texts[doc_id], SpanConfig()):
            span = tuple(texts[doc_id][start:end].lower().split())
            removed_offsets[doc_id].update(range(start, end) if span in seen else ())
            seen.add(span)
    return removed_offsets


def _assert_matches_sequential_scan(result_df, texts: dict[int, str]) -> None:
    rows = result_df.collect()
    expected = _compute_expected_removals(texts)
    assert {row.doc_id for row in rows} == set(texts)
    for row in rows:
        removed_offsets = expected[row.doc_id]
        assert {
            offset for span in row.removed for offset in range(*span)
        } == removed_offsets
        remaining_text = "".join(
            c
            for offset, c in enumerate(texts[row.doc_id])
            if offset not in removed_offsets
        )
        assert (row.removed_chars, row.text.split()) == (
            len(removed_offsets),
            remaining_text.split(),
        )


def _assert_long_repeats_removed(result_df, texts: dict[int, str]) -> None:
    """Assert that the middle word of every previously seen 51-word window was removed."""
    removed_spans = dict(result_df.select("doc_id", "removed").collect())
    seen = set()
    repeats = []
    for doc_id in sorted(texts):
        words = texts[doc_id].lower().split()
        word_offsets = [word.start() for word in re.finditer(r"\S+", texts[doc_id])]
        for start in range(len(words) - 50):
            passage = " ".join(words[start : start + 51])
            if passage in seen:
                repeats.append((doc_id, word_offsets[start + 25]))
            seen.add(passage)
    missed_ids = {
        doc_id
        for doc_id, offset in repeats
        if not any(offset in range(*span) for span in removed_spans[doc_id])
    }
    assert repeats and not missed_ids


def test_sentences_end_at_punctuation_and_line_breaks():
    text = ' Pi is 3.14. "Sure?" Yes\n\n好。Done'
    boundaries = find_sentence_boundaries(text, run_on_characters=100)
    sentences = [text[start:end] for start, end in zip(boundaries, boundaries[1:])]
    assert sentences == ["Pi is 3.14. ", '"Sure?" ', "Yes\n\n", "好。", "Done"]


def test_removes_repeated_three_sentence_spans(spark):
    cases = {
        1: ("A. B. C. D.", "A. B. C. D."),
        2: ("X. b.  C. D.\nY.", "X.\nY."),
        3: ("A. B. Z. C. D.", "A. B. Z. C. D."),
        4: ("P. Q. R. P. Q. R.", "P. Q. R."),
        5: ("A. B. C. W. B. C. D.", "W."),
        6: ("A. B. C. D.", ""),
    }
    input_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in reversed(cases.items())]
    )
    expected = [(doc_id, expected_text) for doc_id, (_, expected_text) in cases.items()]
    rewritten_df = remove_repeated_spans(input_df, THREE_SENTENCE_RULE)
    assert_same_rows(rewritten_df.select("doc_id", "text"), expected)
    deduplicated_df = deduplicate_spans(input_df, THREE_SENTENCE_RULE)
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected[:-1])
    assert_input_columns_preserved(deduplicated_df, input_df)


@pytest.mark.parametrize("sentence_words", [4, 12, 30, 1000])
def test_removes_long_repeated_passage_at_any_offset(spark, sentence_words):
    passage = generate_text(0, 55, sentence_words)
    rows = [
        (n, f"{generate_text(n, 20 + n)} {passage} {generate_text(n + 99, 25)}")
        for n in range(1, 12)
    ]
    output_texts = dict(
        remove_repeated_spans(make_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert output_texts[1] == rows[0][1]
    for doc_id, text in rows[1:]:
        assert " ".join(passage.split()[25:30]) not in output_texts[doc_id]
        assert output_texts[doc_id].startswith(
            generate_text(doc_id, 20 + doc_id)
        ) and output_texts[doc_id].endswith(text[-100:])


def test_removes_51_word_repeats_regardless_of_context(spark):
    # Synthetic passages: prose with and without punctuation, single letters, and one repeated word.
    passages = [
        generate_text(n, 51 + n % 5 // 4 * 150, (17, 26, 1000)[n % 3])
        for n in range(300)
    ]
    passages += [
        " ".join(Random(0).choices("abcdefgh", k=51)),
        " ".join(["again"] * 51),
    ]
    originals, duplicates = {}, {}
    for n, passage in enumerate(passages):
        originals[n] = (
            f"{generate_text(1000 + n, n % 30, 1000)} {passage} {generate_text(2000 + n, n % 7, 1000)}"
        )
        duplicate = f"{generate_text(3000 + n, 20, 1000)} {passage} {generate_text(4000 + n, 20, 1000)}"
        duplicates[1000 + n] = fill(duplicate.upper(), 60) if n % 4 == 3 else duplicate
    texts = originals | duplicates
    result_df = remove_repeated_spans(make_documents_df(spark, texts.items()))
    _assert_long_repeats_removed(result_df, texts)
    assert_same_rows(
        result_df.filter("doc_id < 1000").select("doc_id", "text"),
        list(originals.items()),
    )


def test_removes_frequent_passages_across_batches_and_duplicate_rows(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    texts = {
        doc_id: f"{generate_text(doc_id, 18)} {generate_text(1000 + doc_id % 2, 45)}"
        for doc_id in range(150)
    }
    rows = [*texts.items(), *[(0, texts[0])] * 40]
    Random(0).shuffle(rows)
    _assert_matches_sequential_scan(
        remove_repeated_spans(make_documents_df(spark, rows)), texts
    )


def test_preserves_edge_case_rows_and_orders_null_ids_last(spark):
    null_id_duplicate = (None, generate_text(1, 40))
    result_df = remove_repeated_spans(
        make_documents_df(spark, [null_id_duplicate, *make_edge_case_rows()])
    )
    expected = [
        (None, "", len(null_id_duplicate[1])),
        *((doc_id, text, 0) for doc_id, text in make_edge_case_rows()),
    ]
    assert_same_rows(result_df.select("doc_id", "text", "removed_chars"), expected)
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []


def test_matches_sequential_scan_on_stored_corpus(spark, small_dir):
    _assert_matches_sequential_scan(
        queries.deduplicated_texts(spark, small_dir), stored(small_dir)
    )


def test_removes_51_word_repeats_from_stored_corpus(spark, medium_dir):
    _assert_long_repeats_removed(
        queries.deduplicated_texts(spark, medium_dir), stored(medium_dir)
    )
