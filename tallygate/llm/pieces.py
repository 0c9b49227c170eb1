"""Vectorized pre-tokenization of text batches, with results cached per distinct piece.

Tokenizers process each word independently, and nearly all words are repeats. Splitting and result
concatenation therefore run as array operations, and Python only computes results on cache misses.
"""

import sys
from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import cache, cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

CACHED_PIECES = 1_000_000

# Byte-level pre-tokenization regex. ``Texts.byte_level_starts`` marks where its matches start.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
OTHER, LETTER, NUMBER, WHITE = range(4)

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


@dataclass(frozen=True)
class Texts:
    """Texts in one contiguous UTF-8 buffer. Text ``i`` is ``content[bounds[i]:bounds[i + 1]]``."""

    content: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        return cls(*flatten(strings, np.uint8))

    @cached_property
    def character_starts(self) -> np.ndarray:
        """Boolean mask of the byte offsets where a character starts, plus the end offset."""
        return np.append(self.content & 0xC0 != 0x80, True)

    @cached_property
    def kinds(self) -> np.ndarray:
        """Character class of each byte: letter, number, whitespace or other."""
        char_classes = _character_class_table()[self.content]
        is_multibyte = self.content >= 0x80
        multibyte = self.content[is_multibyte]
        code_points = np.frombuffer(
            multibyte.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[is_multibyte] = _character_class_table()[code_points][
            np.cumsum(multibyte >= 0xC0) - 1
        ]
        return char_classes

    def text_starts(self) -> np.ndarray:
        """Return a mask of the byte offsets where a text starts, plus the end offset."""
        starts = np.zeros(len(self.content) + 1, bool)
        starts[self.bounds] = True
        return starts

    def byte_level_starts(self) -> np.ndarray:
        """Return a mask of the byte offsets where a ``SPLIT_PATTERN`` match starts, plus the end offset."""
        char_classes = self.kinds
        starts = self.text_starts()
        continues_text = ~self.text_starts()
        starts[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before a word; if it is a space, merge it into the word.
        word_starts = (
            np.flatnonzero(
                (char_classes[:-1] == WHITE)
                & (char_classes[1:] != WHITE)
                & continues_text[1:-1]
            )
            + 1
        )
        last_whitespace = word_starts - 1
        while not (is_char_start := self.character_starts[last_whitespace]).all():
            last_whitespace -= ~is_char_start
        starts[last_whitespace] = True
        starts[word_starts[self.content[last_whitespace] == ord(" ")]] = False

        apostrophes = np.flatnonzero((self.content == ord("'")) & starts[:-1])
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset in range(1, len(contraction)):
                matches = matches[continues_text[matches + offset]]
                matches = matches[self.content[matches + offset] == contraction[offset]]
            starts[matches + 1], starts[matches + len(contraction)] = False, True
        return starts

    def map_pieces(
        self, starts: np.ndarray, memo: "Memo", dtype: type
    ) -> tuple[np.ndarray, ...]:
        """Split at ``starts``, map each piece to bytes through ``memo`` and concatenate the results.

        Returns a flat array of ``dtype`` values and the offsets of each text within it.
        """
        split_offsets = np.flatnonzero(starts)
        pieces = unflatten(self.content, split_offsets).dictionary_encode()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        results = pa.array(
            list(map(memo.__getitem__, distinct_pieces)), pa.large_binary()
        )
        values, piece_bounds = flatten(results.take(pieces.indices), dtype)
        return values, piece_bounds[np.searchsorted(split_offsets, self.bounds)]


class Memo(dict):
    """A memoization cache that computes missing values and holds at most ``capacity`` entries.

    When full, it evicts the newest third. Frequent keys appear early, so the newest are mostly rare.
    """

    def __init__(self, compute: Callable[[Any], Any], capacity: int = CACHED_PIECES):
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Hashable) -> Any:
        value = self._compute(key)
        if len(self) >= self._capacity:
            for _ in range(len(self) - self._capacity * 2 // 3):
                self.popitem()
        self[key] = value
        return value


def flatten(strings: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Convert a non-null string or binary array to a flat ``dtype`` array and its element offsets."""
    _, offsets, content = (strings := strings.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    values = np.frombuffer(content[bounds[0] : bounds[-1]], dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def unflatten(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of the ``values`` between consecutive ``bounds``."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


@cache
def _character_class_table() -> np.ndarray:
    """Map each code point to its character class, using the same Unicode version as ``tokenizers``."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    planes = [
        plane.tobytes().decode("utf-32-le", "ignore")
        for plane in np.split(code_points, 17)
    ]
    char_classes = np.full(len(code_points), OTHER, np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (WHITE, r"\s")):
        keep_matching = Replace(Regex(f"[^{pattern}]+"), "").normalize_str
        char_classes[
            [ord(character) for plane in planes for character in keep_matching(plane)]
        ] = char_class
    return char_classes
