"""Static range asymmetric numeral system (rANS; Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol ``i`` is assigned to lane ``i mod lanes``. The lanes are vectorized and share one stream of
32-bit words. An encoded message is little-endian and contains each lane's initial 64-bit decoder
state, followed by the word stream.
"""

import zlib
from functools import cached_property

import numpy as np

_STATE_BITS, _WORD_BITS = 63, 32
_STATE_LOWER_BOUND = 1 << (_STATE_BITS - _WORD_BITS)
_SYMBOLS_PER_LANE, _MAX_LANES = 256, 4096


class FrequencyTable:
    """Symbol frequencies that sum to a power of two. Zero-frequency symbols cannot be encoded."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.precision = int(self.frequencies.sum()).bit_length() - 1

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Allocate one slot per observed symbol and the rest in proportion to the counts."""
        is_present = counts > 0
        num_slots = 1 << max(16, int(is_present.sum()).bit_length() + 6)
        probabilities = counts / max(1, counts.sum())
        frequencies = is_present + (
            probabilities * (num_slots - is_present.sum())
        ).astype(np.int64)
        frequencies[counts.argmax()] += num_slots - frequencies.sum()
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, content: bytes) -> "FrequencyTable":
        return cls(np.frombuffer(content, "<u4"))

    def to_bytes(self) -> bytes:
        return self.frequencies.astype("<u4").tobytes()

    @cached_property
    def checksum(self) -> int:
        return zlib.crc32(self.to_bytes())

    def encode(self, symbols: np.ndarray) -> bytes:
        """Encode the symbols in reverse order so that they can be decoded in forward order."""
        lanes = _lane_count(len(symbols))
        states = np.full(lanes, _STATE_LOWER_BOUND, "<u8")
        words = []
        for start in reversed(range(0, len(symbols), lanes)):
            row = symbols[start : start + lanes].astype(np.intp)
            state = states[: len(row)]
            frequency = self.frequencies[row]
            if not frequency.all():
                raise ValueError("A symbol has no frequency in the table")
            overflow = np.flatnonzero(
                state >> (_STATE_BITS - self.precision) >= frequency
            )
            words.append(state[overflow].astype("<u4").tobytes())
            state[overflow] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << self.precision) + remainder + self.starts[row]
        return states.tobytes() + b"".join(reversed(words))

    def decode(self, message: bytes, count: int) -> np.ndarray:
        """Decode a message of ``count`` symbols into an array of unsigned 32-bit integers."""
        lanes = _lane_count(count)
        states = np.frombuffer(message, "<u8", lanes).copy()
        words = np.frombuffer(message, "<u4", offset=states.nbytes)
        symbols = np.empty(count, "<u4")
        for start in range(0, count, lanes):
            state = states[: count - start]
            slot = state & ((1 << self.precision) - 1)
            symbols[start : start + lanes] = row = self._owners[
                slot.view(np.int64)
            ].astype(np.intp)
            state[:] = (
                self.frequencies[row] * (state >> self.precision)
                + slot
                - self.starts[row]
            )
            underflow = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[underflow], words = (
                state[underflow] << _WORD_BITS | words[: len(underflow)],
                words[len(underflow) :],
            )
        if len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError("The message does not end where its encoding began")
        return symbols

    @cached_property
    def _owners(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.intp))


def _lane_count(num_symbols: int) -> int:
    return min(max(1, num_symbols // _SYMBOLS_PER_LANE), _MAX_LANES)
