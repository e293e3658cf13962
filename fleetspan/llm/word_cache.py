"""Token id cache for frequent words, with a fixed memory budget."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from fleetspan.llm.batches import get_offsets_and_bytes, splitmix64_mix

# Key layout: the word's bytes, zero padding, and its length in the last byte. Longer words are not cached.
_KEY_BYTES = 24
_IDS_PER_WORD = 8
_MAX_CREDIT = 63


def build_cache_keys(words: pa.Array) -> np.ndarray:
    """Build a fixed-width key (a row of integers) per word. Keys are unique for words that fit."""
    offsets, data = get_offsets_and_bytes(words)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[offsets[:-1]]
    keys *= np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8).take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view(np.uint64)


class WordCache:
    """Two-way set-associative cache that is allocated once and never grows.

    Eviction is frequency-based: an entry gains credit on hits and loses credit when an uncached
    word competes for its slot. Frequent words therefore stay cached and stale ones are evicted.
    """

    def __init__(self, max_bytes: int, vocabulary_size: int) -> None:
        id_type = np.min_scalar_type(vocabulary_size)
        num_sets = max(
            max_bytes // (_KEY_BYTES + _IDS_PER_WORD * id_type.itemsize + 2) // 2, 1
        )
        self._keys = np.zeros((2 * num_sets, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((2 * num_sets, _IDS_PER_WORD), id_type)
        self._lengths, self._credit = np.zeros((2, 2 * num_sets), np.uint8)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = splitmix64_mix(
            splitmix64_mix(keys[:, 0] ^ splitmix64_mix(keys[:, 2])) ^ keys[:, 1]
        ) >> np.uint64(32)
        return 2 * (hashes.view(np.int64) * (len(self._keys) // 2) >> 32)

    def _holds(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        differences = self._keys.take(slots, axis=0) ^ keys
        return (differences[:, 0] | differences[:, 1] | differences[:, 2]) == 0

    def look_up(self, keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Look up distinct ``keys`` and return a hit mask, tokens per hit and flattened token ids."""
        slots = self._first_slots(keys)
        in_second_slot = self._holds(slots + 1, keys)
        is_hit = in_second_slot | self._holds(slots, keys)
        slots = (slots + in_second_slot)[is_hit]
        self._credit[slots] = np.minimum(
            self._credit[slots] + 4 * counts[is_hit], _MAX_CREDIT
        )
        lengths = self._lengths[slots]
        id_mask = np.arange(_IDS_PER_WORD, dtype=np.uint8) < lengths[:, None]
        return is_hit, lengths, self._ids.take(slots, axis=0)[id_mask]

    def offer(
        self, keys: np.ndarray, counts: np.ndarray, ids: pa.LargeListArray
    ) -> None:
        """Insert the uncached ``keys`` that fit and whose ``counts`` exhaust their slot's credit."""
        offsets = ids.offsets.to_numpy()
        lengths = np.diff(offsets)
        fits_key = keys.view(np.uint8)[:, -1] < _KEY_BYTES
        candidates = np.flatnonzero(fits_key & (lengths <= _IDS_PER_WORD))
        candidates = candidates[np.argsort(-counts[candidates], kind="stable")]
        slots = self._first_slots(keys[candidates])
        slots += self._credit[slots + 1] < self._credit[slots]
        slots, most_frequent = np.unique(slots, return_index=True)
        remaining = self._credit[slots] - counts[candidates[most_frequent]]
        self._credit[slots] = np.clip(abs(remaining), 1, _MAX_CREDIT)

        slots = slots[remaining <= 0]
        candidates = candidates[most_frequent[remaining <= 0]]
        padded = np.pad(ids.values.to_numpy(), (0, _IDS_PER_WORD))
        self._ids[slots] = sliding_window_view(padded, _IDS_PER_WORD)[
            offsets[candidates]
        ]
        self._keys[slots], self._lengths[slots] = keys[candidates], lengths[candidates]
