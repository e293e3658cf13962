"""Binary file format for token shards. All numbers are little-endian.

blocks      concatenated token ids of all documents, as patched frame-of-reference (PFOR) blocks
index       8-byte start offset of each block, then the 8-byte end offset of the last block
documents   per document: 8-byte id, 1-byte validity flag for the id, 8-byte token count
footer      8-byte token count, 8-byte document count, and the 8 bytes of ``MAGIC``
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterable
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from fleetspan.llm.batches import lengths_to_offsets
from fleetspan.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks

MAGIC = b"PFORTOK1"

_FOOTER_FORMAT = "<qq8s"
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("length", "<i8")])

# (document ids, token count per document, concatenated token ids)
DocumentBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_shard(
    file: BinaryIO, batches: Iterable[DocumentBatch], percentile: float
) -> tuple[int, int]:
    """Stream ``batches`` into a new shard file and return its document and token counts."""
    block_offsets = []
    document_chunks = [np.empty(0, _DOCUMENT_DTYPE)]
    remainder = np.empty(0, np.uint32)

    def write_blocks(tokens: np.ndarray) -> None:
        data, starts = encode_blocks(tokens, percentile)
        block_offsets.append(starts + file.tell())
        file.write(data.tobytes())

    for doc_ids, lengths, tokens in batches:
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_valid().to_numpy(False),
            lengths,
        ]
        document_chunks.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE))
        tokens = np.concatenate([remainder, tokens])
        full_blocks, remainder = np.split(
            tokens, [len(tokens) - len(tokens) % BLOCK_SIZE]
        )
        write_blocks(full_blocks)
    write_blocks(remainder)

    documents = np.concatenate(document_chunks)
    n_tokens = int(documents["length"].sum())
    file.write(np.concatenate([*block_offsets, [file.tell()]]).astype("<i8").tobytes())
    file.write(
        documents.tobytes()
        + struct.pack(_FOOTER_FORMAT, n_tokens, len(documents), MAGIC)
    )
    return len(documents), n_tokens


class ShardReader:
    """Random-access reader for a token shard.

    Attributes:
        doc_ids: the ids of the documents in the shard.
        bounds: the start token offset of each document, then the end offset of the last one.
    """

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = file.seek(0, io.SEEK_END) - footer_size
        footer = self._bytes(max(footer_offset, 0), footer_offset + footer_size)
        if footer_offset < 0 or not footer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        n_tokens, n_documents, _ = struct.unpack(_FOOTER_FORMAT, footer)
        documents_offset = footer_offset - n_documents * _DOCUMENT_DTYPE.itemsize
        index_offset = documents_offset - 8 * (-(-n_tokens // BLOCK_SIZE) + 1)
        self._index = np.frombuffer(self._bytes(index_offset, documents_offset), "<i8")
        documents = np.frombuffer(
            self._bytes(documents_offset, footer_offset), _DOCUMENT_DTYPE
        )
        self.doc_ids = pa.array(documents["id"].copy(), mask=~documents["has_id"])
        self.bounds = lengths_to_offsets(documents["length"])

    def _bytes(self, start: int, end: int) -> bytes:
        self._file.seek(start)
        return self._file.read(end - start)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        first_block = start // BLOCK_SIZE
        block_offsets = self._index[first_block : -(-end // BLOCK_SIZE) + 1]
        data = np.frombuffer(
            self._bytes(int(block_offsets[0]), int(block_offsets[-1])), np.uint8
        )
        values = decode_blocks(data, block_offsets[:-1] - block_offsets[0])
        return values[start - first_block * BLOCK_SIZE : end - first_block * BLOCK_SIZE]
