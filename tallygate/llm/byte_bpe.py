"""Byte-level BPE encoding with a finite-state transducer, and streaming decoding.

Both process each document independently, without a shuffle. The vocabulary is broadcast, and each
worker lazily builds only the transducer states that its input reaches.
"""

from array import array
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallygate.llm.documents import sanitize_text
from tallygate.llm.pieces import Memo, Texts
from tallygate.llm.tasks import make_batch_udf, make_row_udf
from tallygate.llm.utf8 import IncrementalUtf8Decoder
from tallygate.llm.vocabulary import Vocabulary

CACHED_PIECES = 330_000
CACHED_TRANSITIONS = 600_000
CACHED_GUESSES = 80_000
DECODED_AT_ONCE = 1024

_BYTES = [bytes([byte]) for byte in range(256)]
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def encode_documents(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, encoding each split pattern match independently.

    There are no special tokens. Null or empty text produces no ids, and runtime is linear in text
    length even for a single long word. Duplicate rows and rows with null ids are preserved, extra
    columns are ignored, and empty input produces an empty result.
    """
    encode_udf = make_batch_udf(
        documents_df.sparkSession, "array<int>", BatchEncoder, vocabulary
    )
    return documents_df.select("doc_id", encode_udf(sanitize_text()).alias("ids"))


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``ids``.

    A null or empty array decodes to an empty string. Null or unknown ids and invalid UTF-8
    sequences become U+FFFD.
    """
    decode_udf = make_row_udf(encoded_df.sparkSession, "string", decode, vocabulary)
    return encoded_df.select("doc_id", decode_udf("ids").alias("text"))


def round_trip_documents(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode like ``encode_documents`` and also return the ``decoded`` text in the same pass."""
    return_type = "struct<ids: array<int>, decoded: string>"
    round_trip_udf = make_batch_udf(
        documents_df.sparkSession, return_type, _RoundTripCodec, vocabulary
    )
    return documents_df.select(
        "doc_id", round_trip_udf(sanitize_text()).alias("both")
    ).select("doc_id", "both.*")


class BpeTransducer:
    """Transducer that consumes bytes and emits token ids packed as 32-bit integers.

    The merges define a nondeterministic automaton that guesses token boundaries and checks that
    adjacent tokens are compatible. This class determinizes it using delayed output. A state is the
    bytes consumed but not yet emitted, which determine the candidate tokenizations; a token is
    emitted as soon as all candidates start with it. The delay is bounded by the vocabulary alone,
    not the input. Transitions are computed lazily and stored in a bounded cache.
    """

    START = b""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._unfinished = {
            token_bytes[:end]
            for token_bytes in vocabulary.ids
            for end in range(len(token_bytes))
        }
        self._longest = max(map(len, self._unfinished))
        self._guesses = Memo(self._closed_guess, CACHED_GUESSES)
        self._transitions = Memo(self._transition, CACHED_TRANSITIONS)
        self._shared_outcomes = Memo(lambda outcome: outcome, CACHED_GUESSES)

    def feed(self, state: bytes, content: bytes) -> tuple[bytes, bytes]:
        """Consume ``content`` and return the new state and the emitted token ids."""
        transitions, emitted = self._transitions, []
        for byte in content:
            state += _BYTES[byte]
            num_committed, output = transitions[state]
            if num_committed:
                state = state[num_committed:]
                emitted.append(output)
        return state, b"".join(emitted)

    def finish(self, state: bytes) -> bytes:
        """Flush the token ids still pending when the input ends in ``state``."""
        return array("i", self._guesses[state]).tobytes()

    def run(self, piece: bytes) -> bytes:
        """Encode one complete piece as packed token ids."""
        state, emitted = self.feed(self.START, piece)
        return emitted + self.finish(state)

    def _transition(self, pending: bytes) -> tuple[int, bytes]:
        """Return the number of pending bytes that can be committed, and their token ids."""
        num_committed, output = 0, array("i")
        while (token_id := self._settled_token(pending[num_committed:])) is not None:
            output.append(token_id)
            num_committed += len(self._vocabulary.spellings[token_id])
        return self._shared_outcomes[num_committed, output.tobytes()]

    def _settled_token(self, pending: bytes) -> int | None:
        """Return the first token id if all candidate tokenizations agree on it, otherwise None."""
        if pending in self._unfinished:
            return None
        first_id = self._guesses[pending][0]
        for start in range(max(1, len(pending) - self._longest), len(pending)):
            if (
                pending[start:] in self._unfinished
                and self._guesses[pending[:start]][0] != first_id
            ):
                return None
        return first_id

    def _closed_guess(self, pending: bytes) -> tuple[int, ...]:
        """Return the unique tokenization that has a token boundary at the end of ``pending``."""
        ids = self._vocabulary.ids
        if pending in ids:
            return (ids[pending],)
        for start in range(1, len(pending)):
            if (token_id := ids.get(pending[start:])) is not None:
                prefix_ids = self._guesses[pending[:start]]
                if self._vocabulary.can_adjoin(prefix_ids[-1], token_id):
                    return (*prefix_ids, token_id)
        return ()


class BatchEncoder:
    """Encodes a batch of texts piece by piece with the transducer, caching common pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._piece_ids = Memo(BpeTransducer(vocabulary).run, CACHED_PIECES)

    def __call__(self, strings: pa.Array) -> pa.ListArray:
        texts = Texts.of(strings)
        ids, offsets = texts.map_pieces(
            texts.byte_level_starts(), self._piece_ids, np.int32
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


class StreamingDecoder:
    """Decodes ids incrementally. A character spanning tokens is emitted with its last token."""

    def __init__(self, vocabulary: Vocabulary):
        self._spellings = vocabulary.spellings
        self._characters = IncrementalUtf8Decoder()

    def feed(self, ids: Iterable[int | None]) -> str:
        get_token_bytes = self._spellings.get
        return self._characters.feed(
            b"".join([get_token_bytes(token_id, _REPLACEMENT) for token_id in ids])
        )

    def finish(self) -> str:
        return self._characters.finish()


def decode(vocabulary: Vocabulary, ids: Sequence[int | None] | None) -> str:
    """Decode a complete sequence of token ids to text."""
    decoder = StreamingDecoder(vocabulary)
    chunk_starts = range(0, len(ids or ()), DECODED_AT_ONCE)
    chunks = [
        decoder.feed(ids[start : start + DECODED_AT_ONCE]) for start in chunk_starts
    ]
    return "".join(chunks) + decoder.finish()


class _RoundTripCodec:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._encode = BatchEncoder(vocabulary)

    def __call__(self, strings: pa.Array) -> pa.StructArray:
        encoded = self._encode(strings)
        rows = encoded.to_numpy(zero_copy_only=False)
        decoded = pa.array(
            [decode(self._vocabulary, ids.tolist()) for ids in rows], pa.string()
        )
        return pa.StructArray.from_arrays([encoded, decoded], ["ids", "decoded"])
