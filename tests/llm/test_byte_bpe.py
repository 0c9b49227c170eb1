"""Test the BPE transducer against tiktoken, and incremental decoding against one-shot decoding."""

import base64
from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygate.llm import byte_bpe, queries
from tallygate.llm.pieces import SPLIT_PATTERN
from tallygate.llm.utf8 import IncrementalUtf8Decoder
from tallygate.llm.vocabulary import Vocabulary
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    stored,
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_ranks(queries.resolve_tokenizer_path(queries.ENCODING_RANKS))


@pytest.fixture(scope="module")
def encode():
    lines = (
        Path(queries.resolve_tokenizer_path(queries.ENCODING_RANKS))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference_encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: reference_encoding.encode_ordinary(text or "")


@pytest.mark.parametrize("capacity", [30, 100_000])
def test_encodes_concatenated_and_repeated_tokens_at_any_cache_size(
    vocabulary, encode, monkeypatch, capacity
):
    for name in ("CACHED_PIECES", "CACHED_TRANSITIONS", "CACHED_GUESSES"):
        monkeypatch.setattr(byte_bpe, name, capacity)
    rng = Random(0)
    words = [
        token_bytes.decode(errors="ignore").strip() for token_bytes in vocabulary.ids
    ]
    texts = ["".join(rng.choices(words, k=rng.randrange(6))) for _ in range(2000)]
    texts += [
        unit * length
        for unit in ("a", "-", " ", "ha", "0", "😀")
        for length in range(70)
    ]
    assert byte_bpe.BatchEncoder(vocabulary)(pa.array(texts)).to_pylist() == list(
        map(encode, texts)
    )


@pytest.mark.parametrize(
    "word", ["a" * 3000, "".join(filter(str.isalpha, generate_text(0, 500)))], ids=len
)
def test_emits_tokens_with_bounded_lookahead(vocabulary, encode, word):
    transducer = byte_bpe.BpeTransducer(vocabulary)
    max_token_length = max(map(len, vocabulary.ids))
    state, emitted = transducer.START, b""
    for byte in word.encode():
        state, output = transducer.feed(state, bytes([byte]))
        emitted += output
        assert len(state) <= 2 * max_token_length
    assert np.frombuffer(
        emitted + transducer.finish(state), np.int32
    ).tolist() == encode(word)


# Boundary values of the UTF-8 byte ranges, chosen so that most generated sequences are invalid.
_UTF8_BOUNDARY_BYTES = st.sampled_from(
    b"a\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xe0\xe1\xed\xf0\xf1\xf4\xf5"
)


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.lists(_UTF8_BOUNDARY_BYTES, max_size=3).map(bytes), max_size=8))
def test_incremental_decoding_matches_one_shot_decoding(chunks):
    decoder = IncrementalUtf8Decoder()
    text = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert text == b"".join(chunks).decode(errors="replace")


def test_emits_multibyte_character_on_its_last_token(vocabulary):
    decoder = byte_bpe.StreamingDecoder(vocabulary)
    ids = [vocabulary.ids[bytes([byte])] for byte in "a😀é".encode()]
    assert [decoder.feed([token]) for token in ids[:-1]] == ["a", "", "", "", "😀", ""]
    assert decoder.finish() == "�"


def test_round_trips_edge_case_rows(spark, vocabulary, encode):
    documents = make_documents_df(spark, make_edge_case_rows())
    expected = [
        (doc_id, encode(text), text or "") for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(byte_bpe.round_trip_documents(documents, vocabulary), expected)
    decoded = byte_bpe.decode_documents(
        byte_bpe.encode_documents(documents, vocabulary), vocabulary
    )
    assert_same_rows(decoded, [(doc_id, text) for doc_id, _, text in expected])
    assert (
        byte_bpe.round_trip_documents(
            make_documents_df(spark, []), vocabulary
        ).collect()
        == []
    )


def test_decodes_null_and_unknown_ids(spark, vocabulary):
    encoded = spark.sql(
        "VALUES (1, NULL), (2, array(64, NULL, -1, 999999)) t(doc_id, ids)"
    )
    assert_same_rows(
        byte_bpe.decode_documents(encoded, vocabulary), [(1, ""), (2, "a" + "�" * 3)]
    )


def test_rejects_ranks_with_token_unreachable_by_merges(tmp_path):
    tokens = [bytes([byte]) for byte in range(256)] + [b"abc"]
    lines = (
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )
    (tmp_path / "ranks").write_bytes(b"".join(lines))
    with pytest.raises(ValueError, match="abc"):
        Vocabulary.from_ranks(str(tmp_path / "ranks"))


def test_round_trip_query_matches_tiktoken_on_stored_corpus(spark, small_dir, encode):
    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(encode(text)),
            sha256_hex(",".join(map(str, encode(text)))),
            sha256_hex(text),
        )
        for doc_id, text in stored(small_dir).items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, small_dir), expected)
