"""Corpus-wide passage deduplication using a sliding window of sentences.

Each shortest span of consecutive sentences that meets the minimum length is hashed, and spans are
grouped by hash across the corpus. The first occurrence, ordered by ``doc_id`` and offset, is kept.
All sentences covered by any later occurrence are removed, as in the C4 corpus (Raffel et al.,
2020). Span comparison ignores differences in case and whitespace.

Sentence boundaries depend on the surrounding text, so word n-grams are also used as spans. They are
selected by winnowing (Schleimer et al., 2003), so every copy of a long passage has the same ones.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallygate.llm.documents import (
    combine_hashes,
    document_key,
    key_by_document,
    sanitize_text,
    hash_words,
)
from tallygate.llm.tasks import prepare_workers, make_row_udf
from tallygate.runtime.scratch import materialize_with_shuffle_cleanup

SPAN_CACHE_SIZE = 500_000

_SENTENCE_END_PATTERN = re.compile(r"""[.!?…]["')\]»”’]*\s+|[。！？।؟\n]\s*""")
_WORD_AND_SPACE_PATTERN = re.compile(r"(\S+)\s+")
# Lookup table indexed by code point, extending one past the last whitespace character.
_IS_SPACE = np.array([chr(code_point).isspace() for code_point in range(0x3002)])
_WORDS_PER_CLAUSE = 8
_OCCURRENCE_SCHEMA = "document struct<unnamed: boolean, doc_id: long, digest: long>, span binary, start int, end int"


@dataclass(frozen=True)
class SpanConfig:
    """Minimum span length, in both ``sentences`` and ``bytes``, to rule out coincidental matches.

    Sentences end at terminal punctuation and line breaks. Those longer than ``run_on_characters``
    are split after words selected by hash, so duplicates are also detected in unpunctuated text.

    A duplicate of at least ``passage_words`` words is always detected, regardless of surrounding
    text or line breaks. At most half that many words remain at either end, and none in between.
    """

    sentences: int = 2
    bytes: int = 100
    run_on_characters: int = 120
    passage_words: int = 51


def remove_repeated_spans(
    documents: DataFrame, rule: SpanConfig = SpanConfig()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``removed_chars`` and ``removed``.

    ``removed`` lists the removed ranges as ``[start, end)`` character offsets into the original
    text. Duplicates within a document are also removed. Texts without duplicates, including null
    and empty ones, are returned unchanged. Null IDs sort last, and a text hash breaks ties between
    equal IDs. Rows with the same ID and text are treated as one document and each receive its
    result. Extra columns are ignored, and empty input produces empty output.
    """
    return _apply_span_removal(documents, rule).select(
        "row.doc_id", "text", "removed_chars", "removed"
    )


def deduplicate_spans(
    documents: DataFrame, rule: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove duplicate spans from ``text``, keeping all columns and dropping rows this empties."""
    deduplicated_df = _apply_span_removal(documents, rule).filter(~F.col("emptied"))
    updated_row = F.col("row").withField("text", F.col("text"))
    return deduplicated_df.select(updated_row.alias("row")).select("row.*")


def find_repeated_ranges(
    documents: DataFrame, rule: SpanConfig = SpanConfig()
) -> DataFrame:
    """Return the ``document`` key, ``start`` and ``end`` of each span occurrence after the first.

    Each task marks an occurrence as a duplicate locally if it has already seen the span. This
    limits skew: even a passage shared by a third of all documents sends only about one row per
    task to the partition that determines its first occurrence.
    """
    prepare_workers(documents.sparkSession)
    texts_df = documents.select(
        document_key().alias("document"), sanitize_text().alias("text")
    )
    # Sort so that a retried task marks the same occurrences as duplicates.
    sorted_df = texts_df.sortWithinPartitions("document")
    occurrences_df = sorted_df.mapInArrow(
        partial(_iter_span_occurrences, rule), _OCCURRENCE_SCHEMA
    )
    is_known_duplicate = F.col("span").isNull()
    salt = F.when(is_known_duplicate, F.xxhash64("document", "start"))
    rank = F.rank().over(Window.partitionBy("span", salt).orderBy("document", "start"))
    duplicates_df = occurrences_df.withColumn("order", rank).filter(
        is_known_duplicate | (F.col("order") > 1)
    )
    return duplicates_df.select("document", "start", "end")


def find_sentence_boundaries(text: str, run_on_characters: int) -> list[int]:
    """Return the start offset of each sentence, followed by the end offset of the last one.

    Whitespace between sentences belongs to the preceding sentence.
    """
    bounds = [len(text) - len(text.lstrip())]
    ends = [match.end() for match in _SENTENCE_END_PATTERN.finditer(text, bounds[0])]
    for end in (*ends, len(text)):
        if end - bounds[-1] > run_on_characters:
            words = _WORD_AND_SPACE_PATTERN.finditer(text[bounds[-1] : end] + " ")
            clause_ends = [
                bounds[-1] + word.end()
                for word in words
                if _is_clause_boundary(word[1])
            ]
            bounds += [offset for offset in clause_ends if offset < end]
        if end > bounds[-1]:
            bounds.append(end)
    return bounds


def extract_spans(text: str, rule: SpanConfig) -> list[tuple[bytes, int, int]]:
    """Return the distinct spans as ``(hash, start, end)`` tuples, sorted by position."""
    spans = {*_extract_sentence_spans(text, rule), *_extract_word_spans(text, rule)}
    return sorted(spans, key=itemgetter(1, 2))


def _extract_sentence_spans(
    text: str, rule: SpanConfig
) -> list[tuple[bytes, int, int]]:
    """Return the shortest spans meeting the minimum length that start or end at each sentence."""
    bounds = find_sentence_boundaries(text, rule.run_on_characters)
    sentence_words = (
        text[start:end].lower().split() for start, end in pairwise(bounds)
    )
    sentences = [" ".join(words).encode() for words in sentence_words]
    byte_offsets = [0, *accumulate(len(sentence) + 1 for sentence in sentences)]
    windows = set()
    for i, offset in enumerate(byte_offsets):
        windows.add(
            (
                i,
                max(
                    i + rule.sentences, bisect_right(byte_offsets, offset + rule.bytes)
                ),
            )
        )
        windows.add(
            (
                min(
                    i - rule.sentences,
                    bisect_left(byte_offsets, offset - rule.bytes) - 1,
                ),
                i,
            )
        )
    return [
        (xxh3_128_digest(b" ".join(sentences[start:end])), bounds[start], bounds[end])
        for start, end in windows
        if start >= 0 and end <= len(sentences)
    ]


def _extract_word_spans(text: str, rule: SpanConfig) -> list[tuple[bytes, int, int]]:
    """Select the lowest-ranked n-gram in each window of ``passage_words`` words (winnowing).

    An n-gram is just over half a window long and is ranked by a hash of its first and last word,
    so words outside the window cannot affect the selection. Consecutive selected n-grams start at
    most n words apart, leaving no gaps between them.
    """
    words = text.lower().split()
    if len(words) < rule.passage_words:
        return []
    ngram_size = rule.passage_words // 2 + 1
    hashes = hash_words(words)
    ranks = combine_hashes(
        hashes[: len(words) - ngram_size + 1], hashes[ngram_size - 1 :]
    )
    windows = sliding_window_view(ranks, rule.passage_words - ngram_size + 1)
    ngram_starts = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    ngrams = (
        " ".join(words[i : i + ngram_size]).encode() for i in ngram_starts.tolist()
    )
    starts, ends = (
        _find_word_boundaries(text)
        .take([ngram_starts, ngram_starts + ngram_size])
        .tolist()
    )
    return list(zip(map(xxh3_128_digest, ngrams), starts, ends, strict=True))


def _find_word_boundaries(text: str) -> np.ndarray:
    """Return the start offset of each word, followed by the length of the text."""
    is_space = _IS_SPACE.take(
        np.frombuffer(f" {text}".encode("utf-32-le"), "<u4"), mode="clip"
    )
    return np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))


def _is_clause_boundary(word: str) -> bool:
    return crc32(word.lower().encode()) % _WORDS_PER_CLAUSE == 0


def _iter_span_occurrences(
    rule: SpanConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the span occurrences in sorted documents, with a null hash for known duplicates."""
    seen, previous_document = set(), None
    for batch in batches:
        occurrences = []
        for row_index, document in enumerate(batch.to_pylist()):
            if document == previous_document:
                continue
            if len(seen) > SPAN_CACHE_SIZE:
                seen.clear()
            for span_hash, start, end in extract_spans(document["text"], rule):
                occurrences.append(
                    (row_index, None if span_hash in seen else span_hash, start, end)
                )
                seen.add(span_hash)
            previous_document = document
        if occurrences:
            row_indices, span_hashes, starts, ends = zip(*occurrences, strict=True)
            yield pa.record_batch(
                {
                    "document": batch["document"].take(pa.array(row_indices)),
                    "span": pa.array(span_hashes, pa.binary()),
                    "start": pa.array(starts, pa.int32()),
                    "end": pa.array(ends, pa.int32()),
                }
            )


def _apply_span_removal(documents: DataFrame, rule: SpanConfig) -> DataFrame:
    ranges = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges")
    ranges_df = find_repeated_ranges(documents, rule).groupBy("document").agg(ranges)
    # Free the disk space used by the span shuffle before shuffling the documents.
    ranges_df = materialize_with_shuffle_cleanup(ranges_df, "cuts")
    return_type = (
        "array<struct<rest: string, removed: array<struct<start: int, end: int>>>>"
    )
    remove_ranges_udf = make_row_udf(
        documents.sparkSession, return_type, _remove_ranges
    )
    affected_text = F.when(F.col("ranges").isNotNull(), sanitize_text("row.text"))
    return (
        key_by_document(documents)
        .join(ranges_df, "document", "left")
        .select(
            "row",
            F.inline(remove_ranges_udf(affected_text, "ranges.start", "ranges.end")),
        )
        .select(
            "row",
            F.coalesce("rest", "row.text").alias("text"),
            F.aggregate(
                "removed",
                F.lit(0).cast("long"),
                lambda acc, span: acc + span["end"] - span["start"],
            ).alias("removed_chars"),
            "removed",
            F.col("rest").eqNullSafe("").alias("emptied"),
        )
    )


def _remove_ranges(text: str | None, starts: list[int], ends: list[int]) -> list[tuple]:
    """Return the remaining text and the merged ranges, as a one-element list for ``F.inline``.

    Of the whitespace before a removed range and at its end, whichever has more line breaks is kept
    to preserve paragraph boundaries.
    """
    if text is None:
        return [(None, [])]
    merged_ranges = []
    for start, end in zip(starts, ends, strict=True):
        if merged_ranges and start <= merged_ranges[-1][1]:
            merged_ranges[-1] = (merged_ranges[-1][0], max(end, merged_ranges[-1][1]))
        else:
            merged_ranges.append((start, end))
    parts, offset = [], 0
    for start, end in merged_ranges:
        retained_text = text[offset:start]
        removed_text = text[start:end]
        parts.append(stripped := retained_text.rstrip())
        if stripped and end < len(text):
            separators = (
                retained_text[len(stripped) :],
                removed_text[len(removed_text.rstrip()) :],
            )
            parts.append(max(separators, key=lambda separator: separator.count("\n")))
        offset = end
    return [("".join(parts) + text[offset:], merged_ranges)]
