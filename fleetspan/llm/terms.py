"""Tokenization of Arrow string arrays into terms, ignoring ASCII case and punctuation."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fleetspan.llm.batches import get_offsets_and_bytes, lengths_to_offsets

_SEPARATOR = b"\0"
_CASE_FOLD_TABLE = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else _SEPARATOR
    for byte in (bytes([code]) for code in range(256))
)


class Terms(NamedTuple):
    """The terms of a batch of texts, flattened in order.

    The terms of text i are ``values[bounds[i]:bounds[i + 1]]``. ``starts`` and ``ends`` are each
    term's UTF-8 byte offsets within its own text.
    """

    values: pa.LargeStringArray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each term."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_terms(texts: pa.Array) -> Terms:
    """Split texts into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A to Z."""
    text_offsets, data = get_offsets_and_bytes(texts)
    folded = data.tobytes().translate(_CASE_FOLD_TABLE)
    is_term_byte = np.frombuffer(folded, np.uint8) != _SEPARATOR[0]
    continues_term = np.zeros(len(data) + 1, bool)
    continues_term[1:-1] = is_term_byte[:-1] & is_term_byte[1:]
    continues_term[text_offsets] = False
    starts = np.flatnonzero(is_term_byte > continues_term[:-1])
    ends = np.flatnonzero(is_term_byte > continues_term[1:]) + 1

    buffers = lengths_to_offsets(ends - starts), folded.translate(None, _SEPARATOR)
    values = pa.LargeStringArray.from_buffers(len(starts), *map(pa.py_buffer, buffers))
    bounds = np.searchsorted(starts, text_offsets)
    base_offsets = np.repeat(text_offsets[:-1], np.diff(bounds))
    return Terms(values, bounds, starts - base_offsets, ends - base_offsets)
