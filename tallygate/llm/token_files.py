"""Store a tokenized corpus as entropy-coded files that can be read back in parallel.

Folder layout:

- ``frequencies``: the rANS table shared by all blocks, built from exact corpus-wide token counts.
- ``shards/*.rans``: blocks of whole documents, sorted by ``doc_id`` within and across files.
- ``checkpoints``: a Parquet index with each block's location, ``doc_id`` range and global token
  offset. Decoding can start at any block. It is written last and marks the folder as complete.

Shard writes are idempotent: a retried task writes the same shard to a hidden file and renames it.
"""

import string
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallygate.llm.documents import sanitize_text
from tallygate.llm.pieces import LETTER, WHITE, Memo, Texts, flatten, unflatten
from tallygate.llm.rans import FrequencyTable
from tallygate.llm.tasks import make_batch_udf, prepare_workers
from tallygate.llm.token_blocks import TokenBlock, pack_block, unpack_block
from tallygate.runtime.folders import Folder
from tallygate.runtime.scratch import materialize
from tallygate.runtime.sessions import get_shuffle_partitions
from tallygate.sources.file_tasks import resolve_uri, new_file

BLOCK_TOKENS = 1 << 20

_FREQUENCIES = "frequencies"
_SHARDS = "shards"
_CHECKPOINTS = "checkpoints"
_BLOCK_COLUMNS = ("shard", "offset", "size", "n_tokens", "first_id", "last_id")


def write_token_files(
    documents: DataFrame,
    folder: Folder,
    tokenizer_path: str,
    end_id: int,
    *,
    word_by_word: bool = False,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text with a ``tokenizers`` file, append ``end_id``, and write a new ``folder``.

    ``word_by_word`` caches the encoding of each distinct word, which is many times faster. It
    produces identical ids for tokenizers that always split at whitespace following non-whitespace,
    and at punctuation following a letter.

    A null or empty text is encoded as ``end_id`` alone. Documents are never split: a block ends
    with the document that brings it to at least ``block_tokens``. Null ids sort first, ties are
    broken by a hash of the text, and duplicate rows are kept. Extra columns are ignored, and empty
    input produces a folder without shards.
    """
    if folder.exists():
        raise FileExistsError(folder.path)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = 1 + max(
        end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    token_dtype = np.min_scalar_type(vocab_size - 1)
    tokenize = make_batch_udf(
        documents.sparkSession,
        "binary",
        _BatchTokenizer,
        tokenizer_json,
        end_id,
        token_dtype,
        word_by_word,
    )
    tokenized = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("digest"),
        tokenize(sanitize_text()).alias("ids"),
    )
    staged = materialize(tokenized, "token-ids", compression="zstd")
    table = _build_frequency_table(staged, token_dtype, vocab_size)
    folder.write_bytes(_FREQUENCIES, table.to_bytes())

    # The last key lets range partitioning split heavily duplicated rows, which avoids skew.
    sort_keys = ("doc_id", "digest", "serial")
    write_partition = partial(
        _write_shard, (folder / _SHARDS).uri, table, token_dtype, block_tokens
    )
    blocks = (
        staged.withColumn("serial", F.col("_metadata.row_index"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "ids")
        .mapInArrow(
            write_partition, ", ".join(f"{column} long" for column in _BLOCK_COLUMNS)
        )
    )
    _add_token_offsets(materialize(blocks, "blocks")).write.parquet(
        (folder / _CHECKPOINTS).path
    )


def read_token_files(
    folder: Folder, *, between: tuple[int, int] | None = None, packed: bool = False
) -> DataFrame:
    """Return each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is an array, or little-endian uint32 bytes if ``packed`` is set. ``between`` filters to
    an inclusive ``doc_id`` range and reads only the blocks that overlap it. A corrupt block fails
    the job.
    """
    spark = folder.spark
    prepare_workers(spark)
    table = FrequencyTable.from_bytes(folder.read_bytes(_FREQUENCIES))
    checkpoints = spark.read.parquet((folder / _CHECKPOINTS).path)
    if between:
        min_id, max_id = between
        checkpoints = checkpoints.filter(F.col("last_id") >= min_id).filter(
            F.col("first_id") <= max_id
        )
    documents = checkpoints.repartition(
        get_shuffle_partitions(spark), "shard", "offset"
    ).mapInArrow(
        partial(_read_blocks, (folder / _SHARDS).uri, table, packed),
        f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
    )
    return documents.filter(F.col("doc_id").between(*between)) if between else documents


class _BatchTokenizer:
    """Encodes each text as token ids, including the end id, packed as bytes of dtype ``item``."""

    def __init__(
        self, tokenizer_json: str, end_id: int, item: np.dtype, word_by_word: bool
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id, self._item = end_id, item
        self._words = Memo(self._encode) if word_by_word else None
        # Never split before a character that could be part of a special token.
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        special_chars = set("".join(token.content for token in added_tokens))
        self._is_gap, self._is_punctuation = (
            np.isin(
                np.arange(256),
                [ord(character) for character in set(characters) - special_chars],
            )
            for characters in (string.whitespace, string.punctuation)
        )

    def __call__(self, strings: pa.Array) -> pa.Array:
        if self._words is None:
            encoded = map(self._encode, strings.cast(pa.binary()).to_pylist())
            ids, offsets = flatten(pa.array(encoded, pa.binary()), self._item)
        else:
            texts = Texts.of(strings)
            ids, offsets = texts.map_pieces(
                self._word_starts(texts), self._words, self._item
            )
        terminated_ids = np.insert(ids, offsets[1:], self._end_id)
        return unflatten(terminated_ids, offsets + np.arange(len(offsets))).cast(
            pa.binary()
        )

    def _word_starts(self, texts: Texts) -> np.ndarray:
        starts = texts.text_starts()
        prev_kinds = texts.kinds[:-1]
        next_bytes = texts.content[1:]
        starts[1:-1] |= (prev_kinds != WHITE) & self._is_gap[next_bytes]
        starts[1:-1] |= (prev_kinds == LETTER) & self._is_punctuation[next_bytes]
        return starts

    def _encode(self, content: bytes) -> bytes:
        ids = self._tokenizer.encode(content.decode(), add_special_tokens=False).ids
        return np.array(ids, self._item).tobytes()


def _build_frequency_table(
    staged: DataFrame, item: np.dtype, vocab_size: int
) -> FrequencyTable:
    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(flatten(batch["ids"], item)[0], minlength=vocab_size)
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = staged.select("ids").mapInArrow(
        count_partition_tokens, "token long, count long"
    )
    totals = (
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token"].to_numpy()] = totals["count"].to_numpy()
    return FrequencyTable.from_counts(counts)


def _add_token_offsets(blocks: DataFrame) -> DataFrame:
    """Add each block's global token offset. The unpartitioned window sees one row per shard."""

    def sum_preceding_tokens(window: WindowSpec) -> Column:
        return F.sum("n_tokens").over(window) - F.col("n_tokens")

    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    shards = shards.select(
        "shard", sum_preceding_tokens(Window.orderBy("shard")).alias("first_token")
    )
    offset_in_shard = sum_preceding_tokens(
        Window.partitionBy("shard").orderBy("offset")
    )
    first_token = F.col("first_token") + offset_in_shard
    return blocks.join(shards, "shard").withColumn("first_token", first_token)


def _write_shard(
    folder: str,
    table: FrequencyTable,
    item: np.dtype,
    block_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    blocks = _iter_blocks(batches, item, block_tokens)
    if (first_block := next(blocks, None)) is None:
        return
    checkpoint_rows, offset = [], 0
    with new_file(*resolve_uri(_shard_uri(folder, shard))) as file:
        for block in chain([first_block], blocks):
            size = file.write(pack_block(block, table))
            id_range = pc.min_max(block.doc_ids).as_py()
            checkpoint_rows.append(
                (shard, offset, size, len(block.ids), id_range["min"], id_range["max"])
            )
            offset += size
    columns = [
        pa.array(column, pa.int64()) for column in zip(*checkpoint_rows, strict=True)
    ]
    yield pa.record_batch(columns, names=list(_BLOCK_COLUMNS))


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], item: np.dtype, block_tokens: int
) -> Iterator[TokenBlock]:
    """Group rows into token blocks, independently of the input batch boundaries."""

    def build_block(slices: list[pa.RecordBatch]) -> TokenBlock:
        rows = pa.concat_batches(slices)
        return TokenBlock(rows["doc_id"], *flatten(rows["ids"], item))

    buffered, buffered_bytes = [], 0
    for batch in batches:
        start = 0
        for end, length in enumerate(pc.binary_length(batch["ids"]).to_pylist(), 1):
            buffered_bytes += length
            if buffered_bytes >= block_tokens * item.itemsize:
                yield build_block([*buffered, batch[start:end]])
                buffered, buffered_bytes, start = [], 0, end
        buffered.append(batch[start:])
    if buffered_bytes:
        yield build_block(buffered)


def _read_blocks(
    folder: str, table: FrequencyTable, packed: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for checkpoint in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = resolve_uri(_shard_uri(folder, checkpoint["shard"]))
        with filesystem.open_input_file(path) as file:
            content = file.read_at(checkpoint["size"], checkpoint["offset"])
        doc_ids, ids, offsets = unpack_block(content, table)
        if packed:
            ids = unflatten(ids, offsets).cast(pa.binary())
        else:
            ids = pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.astype(np.int32)
            )
        start = checkpoint["first_token"] + offsets[:-1]
        lengths = np.diff(offsets)
        yield pa.record_batch(
            {"doc_id": doc_ids, "start": start, "n_tokens": lengths, "ids": ids}
        )


def _shard_uri(folder: str, shard: int) -> str:
    return f"{folder}/{shard:07d}.rans"
