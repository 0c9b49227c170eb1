"""Token IDs round-trip through the rANS codec and token files, and corruption is detected."""

from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallygate.llm import queries
from tallygate.llm.rans import FrequencyTable
from tallygate.llm.token_blocks import TokenBlock, pack_block, unpack_block
from tallygate.llm.token_files import read_token_files, write_token_files
from tallygate.runtime.folders import Folder
from tests.building import local_path
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    stored,
)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "token files"))


@pytest.fixture
def word_tokenizer() -> str:
    return queries.resolve_tokenizer_path(queries.FILE_TOKENIZER)


def _encode_rows(tokenizer_path: str, rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encode = partial(tokenizer.encode, add_special_tokens=False)
    return [(doc_id, [*encode(text or "").ids, 1]) for doc_id, text in rows]


@pytest.mark.parametrize("count", [0, 1, 255, 513, 70_001])
@pytest.mark.parametrize("alphabet", [1, 2, 100_000])
def test_codec_is_lossless_and_near_entropy_bound(count, alphabet):
    symbols = np.random.default_rng(count).zipf(1.2, count) % alphabet
    counts = np.bincount(symbols, minlength=alphabet)
    table = FrequencyTable.from_counts(counts)
    encoded = table.encode(symbols)
    decoded = FrequencyTable.from_bytes(table.to_bytes()).decode(encoded, count)
    assert np.array_equal(decoded, symbols)
    entropy = -np.log2(counts[symbols] / count).sum()
    assert 8 * len(encoded) <= 1.01 * entropy + 0.25 * count + 64


def test_rejects_symbol_missing_from_frequency_table():
    with pytest.raises(ValueError, match="no frequency"):
        FrequencyTable.from_counts(np.array([5, 0])).encode(np.array([0, 1]))


def test_detects_block_corruption():
    table = FrequencyTable.from_counts(np.array([3, 2, 1]))
    block = TokenBlock(
        pa.array([None, 7]), np.array([0, 1, 2, 0, 0, 1]), np.array([0, 2, 6])
    )
    packed = pack_block(block, table)
    assert unpack_block(packed, table).doc_ids == block.doc_ids
    for offset in range(len(packed)):
        # Deliberately corrupt the block by flipping a bit or truncating it.
        flipped = packed[:offset] + bytes([packed[offset] ^ 1]) + packed[offset + 1 :]
        for corrupted in (flipped, packed[:offset]):
            with pytest.raises(ValueError, match="checksum"):
                unpack_block(corrupted, table)
    with pytest.raises(ValueError, match="another frequency table"):
        unpack_block(packed, FrequencyTable.from_counts(np.array([1, 1, 1])))


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [
        (queries.FILE_TOKENIZER, False),
        (queries.FILE_TOKENIZER, True),
        (queries.COUNTING_TOKENIZER, True),
    ],
)
def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, configure, folder, name, word_by_word
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id, 30)) for doc_id in range(200, 100, -1)
    ]
    tokenizer_path = queries.resolve_tokenizer_path(name)
    input_df = make_documents_df(spark, rows)
    write_token_files(
        input_df, folder, tokenizer_path, 1, word_by_word=word_by_word, block_tokens=200
    )
    assert len(list(local_path(folder).glob("shards/*.rans"))) > 1
    result_rows = sorted(read_token_files(folder).collect(), key=lambda row: row.start)
    assert_same_rows(
        [(row.doc_id, row.ids) for row in result_rows],
        _encode_rows(tokenizer_path, rows),
    )
    doc_ids = [row.doc_id for row in result_rows]
    assert doc_ids[:2] == [None, None] and doc_ids[2:] == sorted(doc_ids[2:])
    assert [row.start for row in result_rows] == [
        0,
        *np.cumsum([len(row.ids) for row in result_rows[:-1]]),
    ]


def test_range_read_skips_blocks_outside_range(spark, folder, word_tokenizer):
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(40)]
    write_token_files(
        make_documents_df(spark, rows), folder, word_tokenizer, 1, block_tokens=200
    )
    first_shard = min(local_path(folder).glob("shards/*.rans"))
    # Deliberately corrupt the first block.
    first_shard.write_bytes(b"x" * 30 + first_shard.read_bytes()[30:])
    range_df = read_token_files(folder, between=(20, 29)).select("doc_id", "ids")
    assert_same_rows(range_df, _encode_rows(word_tokenizer, rows[20:30]))
    with pytest.raises(Exception, match="checksum"):
        read_token_files(folder).collect()


def test_writes_empty_input_and_rejects_overwrite(spark, folder, word_tokenizer):
    write_token_files(make_documents_df(spark, []), folder, word_tokenizer, 1)
    assert read_token_files(folder).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), folder, word_tokenizer, 1)


def test_stored_corpus_round_trips(spark, small_dir, word_tokenizer):
    expected, start = [], 0
    for doc_id, token_ids in _encode_rows(
        word_tokenizer, sorted(stored(small_dir).items())
    ):
        expected.append(
            (doc_id, start, len(token_ids), crc32(np.array(token_ids, "<u4")))
        )
        start += len(token_ids)
    assert_same_rows(queries.stored_token_ids(spark, small_dir), expected)
