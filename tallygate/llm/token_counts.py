"""Exact token counts for every prefix of a text, computed with dynamic programming.

``count_prefix_tokens`` builds one array of counts per document in a single pass without a shuffle.
Once it is stored, the column functions below can answer length, token budget and truncation queries
without the text or the tokenizer.
"""

import re
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.llm.documents import sanitize_text
from tallygate.llm.pieces import WHITE, Memo, Texts
from tallygate.llm.tasks import make_batch_udf
from tallygate.llm.vocabulary import Vocabulary

PAIR_CACHE_SIZE = 150_000


def count_prefix_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, the UTF-8 text length as ``n_bytes``, and ``prefix_tokens``.

    ``prefix_tokens[i]`` is the token count of the first ``i`` characters when encoded on their own.
    Each special token in the vocabulary counts as one token. Null and empty texts produce ``[0]``.
    Time and memory are linear in the text length. Duplicate rows and null IDs are preserved. Extra
    columns are ignored, and empty input produces empty output.
    """
    count_udf = make_batch_udf(
        documents.sparkSession, "array<int>", PrefixTokenCounter, vocabulary
    )
    return documents.select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        count_udf(sanitize_text()).alias("prefix_tokens"),
    )


def total_tokens(prefix_tokens: Column) -> Column:
    """Return the token count of the full text."""
    return F.element_at(prefix_tokens, -1).cast("long")


def token_count_for_prefix(prefix_tokens: Column, max_chars: Column | int) -> Column:
    """Return the token count of the text truncated to at most ``max_chars`` characters."""
    length = F.least(F.greatest(F.lit(max_chars), F.lit(0)), F.size(prefix_tokens) - 1)
    return F.get(prefix_tokens, length.cast("int")).cast("long")


def longest_prefix_within_budget(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length in characters of the longest prefix that fits in ``budget`` tokens.

    The result is null for a negative budget. Counts are not monotonic, since adding a character can
    lower the count, so the search cannot stop at the first prefix that exceeds the budget.
    """
    valid_lengths = F.transform(
        prefix_tokens, lambda count, length: F.when(count <= budget, length)
    )
    full_length = F.when(
        total_tokens(prefix_tokens) <= budget, F.size(prefix_tokens) - 1
    )
    return full_length.otherwise(F.array_max(valid_lengths)).cast("long")


class PrefixTokenCounter:
    """Computes prefix token counts for a batch of texts from those of their pre-tokenized pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._ids = vocabulary.ids
        self._special_tokens = {token.encode() for token in vocabulary.special_tokens}
        longest_first = sorted(self._special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._can_adjoin = Memo(
            lambda pair: vocabulary.can_adjoin(*pair), PAIR_CACHE_SIZE
        )
        self._steps = Memo(self._piece_steps)

    def __call__(self, strings: pa.Array) -> pa.ListArray:
        texts = Texts.of(strings)
        start_mask, special_offsets = self._split(texts)
        counts = self._running_counts(texts, start_mask)
        base_counts = counts[texts.bounds[:-1]]
        self._recount(
            texts,
            start_mask,
            counts,
            _find_unstable_prefix_ends(texts, special_offsets),
        )

        char_offsets = np.flatnonzero(texts.character_starts)
        bounds = np.searchsorted(char_offsets, texts.bounds)
        prefix_counts = counts[char_offsets[1:]] - np.repeat(
            base_counts, np.diff(bounds)
        )
        list_offsets = (bounds + np.arange(len(bounds))).astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, np.insert(prefix_counts, bounds[:-1], 0)
        )

    def _split(self, texts: Texts) -> tuple[np.ndarray, list[int]]:
        """Return a mask of piece starts and the byte offsets inside special tokens.

        Each special token is a single piece.
        """
        content = texts.content.tobytes()
        text_ranges = pairwise(texts.bounds.tolist())
        matches_per_text = (
            self._special.finditer(content, start, end) for start, end in text_ranges
        )
        spans = [match.span() for matches in matches_per_text for match in matches]
        special_offsets = [
            offset for start, end in spans for offset in range(start + 1, end)
        ]
        if spans:
            texts = Texts(texts.content, np.union1d(texts.bounds, spans))
        start_mask = texts.byte_level_starts()
        start_mask[special_offsets] = False
        return start_mask, special_offsets

    def _running_counts(self, texts: Texts, start_mask: np.ndarray) -> np.ndarray:
        deltas, _ = texts.map_pieces(start_mask, self._steps, np.int16)
        return np.cumulative_sum(deltas, dtype=np.int32, include_initial=True)

    def _recount(
        self,
        texts: Texts,
        start_mask: np.ndarray,
        counts: np.ndarray,
        prefix_ends: np.ndarray,
    ) -> None:
        """Correct ``counts`` in place for prefixes whose last two pieces may split differently."""
        piece_starts = np.flatnonzero(start_mask)
        stable_ends = np.maximum(
            piece_starts[np.maximum(np.searchsorted(piece_starts, prefix_ends) - 2, 0)],
            texts.bounds[np.searchsorted(texts.bounds, prefix_ends) - 1],
        )
        suffixes = [
            texts.content[start:end].tobytes()
            for start, end in zip(stable_ends, prefix_ends)
        ]
        suffixes = Texts.of(pa.array(suffixes, pa.large_binary()))
        suffix_counts = self._running_counts(suffixes, self._split(suffixes)[0])
        counts[prefix_ends] = counts[stable_ends] + np.diff(
            suffix_counts[suffixes.bounds]
        )

    def _piece_steps(self, piece: bytes) -> bytes:
        """Return the token count delta for each byte of a piece, packed as 16-bit integers.

        Of the tokens that are suffixes of a given prefix, exactly one can follow the encoding of
        the preceding bytes. The prefix's token count is the count for those bytes plus one.
        """
        if piece in self._special_tokens:
            return array("h", [0] * (len(piece) - 1) + [1]).tobytes()
        get_token_id = self._ids.get
        can_adjoin = self._can_adjoin
        last_tokens = [None]
        counts = [0]
        deltas = array("h")
        for end in range(1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = get_token_id(piece[start:end])
                if token is not None and (
                    start == 0 or can_adjoin[last_tokens[start], token]
                ):
                    break
            last_tokens.append(token)
            counts.append(counts[start] + 1)
            deltas.append(counts[end] - counts[end - 1])
        return deltas.tobytes()


def _find_unstable_prefix_ends(texts: Texts, special_offsets: list[int]) -> np.ndarray:
    """Return the end offsets of prefixes that may be pre-tokenized differently from the full text.

    At the end of a text, a whitespace run keeps its last character, a truncated 're, 've or 'll
    splits into an apostrophe and a word, and a partial special token is treated as ordinary text.
    """
    is_space = texts.kinds == WHITE
    is_unstable = np.zeros(len(texts.content) + 1, bool)
    is_unstable[2:-1] = is_space[:-2] & is_space[1:-1] & ~is_space[2:]
    is_unstable[2:-1] |= texts.content[:-2] == ord("'")
    is_unstable[special_offsets] = True
    return np.flatnonzero(is_unstable & texts.character_starts)
