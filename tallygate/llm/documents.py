"""Shared document helpers for text sanitization, keys, labels, word splitting and hashing."""

from collections.abc import Iterable

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"

_NON_ASCII_SEPARATOR_PATTERN = regex.compile(rf"[^\x00-\x7f{WORD_CHARACTERS}]")
_ASCII_SEPARATOR_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
# Fibonacci hashing: an odd multiplier near 2**64 divided by the golden ratio mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def document_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids.

    Keys sort by id, nulls last, and then by text hash. Rows with the same id and text are treated
    as the same document.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("digest"),
    )


def key_by_document(documents: DataFrame) -> DataFrame:
    """Add a ``document`` key, nesting the input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )


def resolve_labels(labels: DataFrame, column: str) -> DataFrame:
    """Deduplicate to one ``label`` per ``doc_id``, dropping non-binary labels and ids with conflicts."""
    value = F.col(column).cast("double")
    return (
        labels.filter(F.col("doc_id").isNotNull() & value.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(value).alias("label"))
        .filter(F.col("label").isin(0, 1))
    )


def split_words(text: str) -> list[str]:
    """Split text into lowercase runs of letters and digits."""
    lowered = (
        text.lower()
        if text.isascii()
        else _NON_ASCII_SEPARATOR_PATTERN.sub(" ", text.lower())
    )
    return lowered.encode().translate(_ASCII_SEPARATOR_TABLE).decode().split()


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    return np.fromiter(map(xxh3_64_intdigest, map(str.encode, words)), np.uint64)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. Order matters, and the high bits are the best mixed."""
    return ((first ^ (first >> 29)) * _HASH_MULTIPLIER + second) * _HASH_MULTIPLIER
