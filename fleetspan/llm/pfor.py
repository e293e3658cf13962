"""Patched frame-of-reference (PFOR) coding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 128 values as deltas from the block minimum. Deltas are bit-packed at a fixed
width, and high bits that do not fit are patched in from an exception list. Layout (little-endian):

    base         4 bytes
    width        1 byte, bits per packed delta
    exceptions   1 byte, number of exceptions
    high_bytes   1 byte, size of each exception's high bits
    packed       16 * width bytes, the low bits of all deltas, least significant bit first
    patches      per exception, a 1-byte position followed by its high bits
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from fleetspan.llm.batches import lengths_to_offsets

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _byte_indices(starts: np.ndarray, length: int) -> np.ndarray:
    return starts[:, None] + np.arange(length)


def _group_by_width(starts: np.ndarray, headers: np.ndarray) -> Iterator[tuple]:
    """Yield each distinct bit width with the indices of its blocks and of their packed bytes."""
    for width in np.unique(headers["width"]).tolist():
        block_indices = np.flatnonzero(headers["width"] == width)
        yield width, block_indices, _byte_indices(
            starts[block_indices] + _HEADER_DTYPE.itemsize, BLOCK_SIZE // 8 * width
        )


def _locate_exceptions(
    starts: np.ndarray, headers: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each exception's block index, byte offset and 4-entry mask of stored high bytes."""
    width, counts, high_bytes = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    patch_blocks = np.repeat(np.arange(len(headers)), counts)
    index_in_block = (
        np.arange(len(patch_blocks)) - lengths_to_offsets(counts)[patch_blocks]
    )
    patch_list_starts = starts + _HEADER_DTYPE.itemsize + BLOCK_SIZE // 8 * width
    patch_offsets = patch_list_starts[patch_blocks] + index_in_block * (
        1 + high_bytes[patch_blocks]
    )
    return patch_blocks, patch_offsets, np.arange(4) < high_bytes[patch_blocks, None]


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack ``values`` in groups of eight, since each group fills exactly ``width`` bytes."""
    groups = values.reshape(-1, 8).astype(np.uint64) & np.uint64(2**width - 1)
    words = np.zeros((len(groups), width // 8 + 1), "<u8")
    for index in range(8):
        word, shift = divmod(index * width, 64)
        words[:, word] |= groups[:, index] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= groups[:, index] >> np.uint64(64 - shift)
    return words.view(np.uint8)[:, :width].reshape(len(values), -1)


def _unpack(data: np.ndarray, width: int) -> np.ndarray:
    words = np.zeros((len(data) * BLOCK_SIZE // 8, width // 8 + 1), "<u8")
    words.view(np.uint8)[:, :width] = data.reshape(len(words), width)
    groups = np.empty((len(words), 8), np.uint32)
    for index in range(8):
        word, shift = divmod(index * width, 64)
        bits = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            bits |= words[:, word + 1] << np.uint64(64 - shift)
        groups[:, index] = bits & np.uint64(2**width - 1)
    return groups.reshape(-1, BLOCK_SIZE)


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` as PFOR blocks, returning the bytes and each block's start offset.

    The final block is padded with the last value. Each block uses the smallest bit width that fits
    ``percentile`` percent of its deltas.
    """
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = np.concatenate([values, padding]).astype(np.uint32).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    base = sorted_blocks[:, 0]
    cutoff = sorted_blocks[:, max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)]
    deltas = blocks - base[:, None]
    width = _bit_length(cutoff - base)
    patch_blocks, patch_positions = np.nonzero(
        deltas > (2**width - 1).astype(np.uint32)[:, None]
    )
    counts = np.bincount(patch_blocks, minlength=len(blocks))
    high_bytes = (_bit_length(sorted_blocks[:, -1] - base) - width + 7) // 8

    headers = np.rec.fromarrays([base, width, counts, high_bytes], dtype=_HEADER_DTYPE)
    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize + BLOCK_SIZE // 8 * width + counts * (1 + high_bytes)
    )
    data = np.empty(offsets[-1], np.uint8)
    starts = offsets[:-1]
    data[_byte_indices(starts, _HEADER_DTYPE.itemsize).ravel()] = np.frombuffer(
        headers.tobytes(), np.uint8
    )
    for bit_width, block_indices, packed_indices in _group_by_width(starts, headers):
        data[packed_indices] = _pack(deltas[block_indices], bit_width)
    _, patch_offsets, is_stored = _locate_exceptions(starts, headers)
    high_bits = (deltas[patch_blocks, patch_positions] >> width[patch_blocks]).astype(
        "<u4"
    )
    data[patch_offsets] = patch_positions
    data[_byte_indices(patch_offsets + 1, 4)[is_stored]] = high_bits.view(
        np.uint8
    ).reshape(-1, 4)[is_stored]
    return data, starts


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts``, which may be any subset of those in ``data``."""
    headers = data[_byte_indices(starts, _HEADER_DTYPE.itemsize).ravel()].view(
        _HEADER_DTYPE
    )
    blocks = np.empty((len(starts), BLOCK_SIZE), np.uint32)
    for width, block_indices, packed_indices in _group_by_width(starts, headers):
        blocks[block_indices] = _unpack(data[packed_indices], width)
    patch_blocks, patch_offsets, is_stored = _locate_exceptions(starts, headers)
    high_bits = np.zeros((len(patch_blocks), 4), np.uint8)
    high_bits[is_stored] = data[_byte_indices(patch_offsets + 1, 4)[is_stored]]
    blocks[patch_blocks, data[patch_offsets]] |= (
        high_bits.view("<u4").ravel() << headers["width"][patch_blocks]
    )
    return (blocks + headers["base"][:, None]).ravel()


def compress(values: np.ndarray, percentile: float = 90.0) -> bytes:
    """Serialize ``values`` as an 8-byte count, a 2-byte size per block, and the encoded blocks."""
    data, starts = encode_blocks(values, percentile)
    sizes = np.diff(starts, append=len(data)).astype("<u2")
    return len(values).to_bytes(8, "little") + sizes.tobytes() + data.tobytes()


def decompress(compressed: bytes) -> np.ndarray:
    """Decode the output of ``compress``."""
    count = int.from_bytes(compressed[:8], "little")
    sizes = np.frombuffer(compressed, "<u2", math.ceil(count / BLOCK_SIZE), offset=8)
    data = np.frombuffer(compressed, np.uint8, offset=8 + sizes.nbytes)
    return decode_blocks(data, lengths_to_offsets(sizes)[:-1])[:count]
