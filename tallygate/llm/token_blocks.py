"""Binary block format for token files. Each block can be validated and decoded independently.

All integers are little-endian::

    "RANS"   4-byte magic number
    u32      CRC-32 of the frequency table
    u32      number of documents
    u32      number of documents with a null ID (stored first)
    u32      CRC-32 of the token IDs as u32
    i64[]    document IDs
    u32[]    token count per document
    ...      token IDs as a single rANS message
    u32      CRC-32 of all preceding bytes
"""

import struct
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallygate.llm.rans import FrequencyTable

_MAGIC = b"RANS"
_HEADER = struct.Struct("<4sIIII")
_TRAILER = struct.Struct("<I")


class TokenBlock(NamedTuple):
    """A block of complete documents. ``doc_ids[i]`` has tokens ``ids[bounds[i]:bounds[i + 1]]``."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def pack_block(block: TokenBlock, table: FrequencyTable) -> bytes:
    ids_checksum = zlib.crc32(block.ids.astype("<u4"))
    content = (
        _HEADER.pack(
            _MAGIC,
            table.checksum,
            len(block.doc_ids),
            block.doc_ids.null_count,
            ids_checksum,
        )
        + block.doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes()
        + np.diff(block.bounds).astype("<u4").tobytes()
        + table.encode(block.ids)
    )
    return content + _TRAILER.pack(zlib.crc32(content))


def unpack_block(packed: bytes, table: FrequencyTable) -> TokenBlock:
    """Decode a block, raising ``ValueError`` if it is corrupt or was encoded with another table."""
    content = packed[: -_TRAILER.size]
    trailer = packed[-_TRAILER.size :]
    if not content.startswith(_MAGIC) or trailer != _TRAILER.pack(zlib.crc32(content)):
        raise ValueError("A block does not match its checksum")
    _, table_checksum, num_documents, num_null_ids, ids_checksum = _HEADER.unpack_from(
        content
    )
    if table_checksum != table.checksum:
        raise ValueError("A block was encoded with another frequency table")
    doc_ids = np.frombuffer(content, "<i8", num_documents, _HEADER.size).copy()
    lengths = np.frombuffer(
        content, "<u4", num_documents, _HEADER.size + doc_ids.nbytes
    )
    bounds = np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)
    token_ids = table.decode(
        content[_HEADER.size + doc_ids.nbytes + lengths.nbytes :], int(bounds[-1])
    )
    if zlib.crc32(token_ids) != ids_checksum:
        raise ValueError("The decoded ids do not match their checksum")
    return TokenBlock(
        pa.array(doc_ids, mask=np.arange(num_documents) < num_null_ids),
        token_ids,
        bounds,
    )
