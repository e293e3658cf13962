"""Hash index of word windows (n-grams) from test items, used to find matches in texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from fleetspan.llm.batches import lengths_to_offsets, concat_ranges, splitmix64_mix
from fleetspan.llm.terms import Terms, split_terms

# Minimum number of slots per window in the prefilter checked before the hash lookup.
_SLOTS_PER_WINDOW = 8


def _pad_windows(
    word_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Return the word ids of each window, zero-padded to ``width``."""
    windows = sliding_window_view(np.pad(word_ids, (0, width)), width)[starts]
    return windows * (np.arange(width) < sizes[:, None])


class WindowMatches(NamedTuple):
    """Start position, size and window index of each match in the terms of a batch of texts."""

    start: np.ndarray
    size: np.ndarray
    window: np.ndarray


class WindowSet(NamedTuple):
    """Deduplicated word windows from a set of items, sorted by ``hashes``.

    Word ids are 1-based indices into ``vocabulary``. Each window is a slice of ``words`` defined by
    ``starts`` and ``sizes``, and its hash is the dot product of that slice with ``multipliers``.
    ``is_taken`` is a prefilter indexed by the leading bits of a hash, and ``items`` holds the row
    indices of the items that contain each window.
    """

    vocabulary: pa.Array
    words: np.ndarray
    multipliers: np.ndarray
    is_taken: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    items: pa.LargeListArray

    @classmethod
    def of_items(cls, texts: pa.Array, width: int, hash_bits: int = 64) -> WindowSet:
        """Index all windows of ``width`` words. A shorter item yields one window, or none if it has no words."""
        terms = split_terms(texts)
        encoded = terms.values.dictionary_encode()
        lengths = np.diff(terms.bounds)
        word_ids = encoded.indices.to_numpy() + 1
        window_counts = np.where(lengths > width, lengths - width + 1, lengths > 0)
        item_ids = np.repeat(np.arange(len(texts), dtype=np.int32), window_counts)
        starts = concat_ranges(terms.bounds[:-1], window_counts).astype(np.int32)
        sizes = np.minimum(lengths, width).astype(np.int32)[item_ids]

        windows = _pad_windows(word_ids, starts, sizes, width)
        multipliers = splitmix64_mix(np.arange(1, width + 1, dtype=np.uint64))
        multipliers <<= np.uint64(64 - hash_bits)
        hashes = sum(
            windows[:, i].astype(np.uint64) * multipliers[i] for i in range(width)
        )
        order = hashes.argsort(kind="stable")
        group_starts = np.flatnonzero(
            np.diff(windows[order], axis=0, prepend=-1).any(axis=1)
        )
        items = pa.LargeListArray.from_arrays(
            np.append(group_starts, len(order)), item_ids[order]
        )

        is_taken = np.zeros(
            2 ** (_SLOTS_PER_WINDOW * (len(group_starts) + 1)).bit_length(), bool
        )
        distinct = (values[order[group_starts]] for values in (hashes, starts, sizes))
        window_set = cls(
            encoded.dictionary, word_ids, multipliers, is_taken, *distinct, items
        )
        is_taken[window_set._slots(hashes)] = True
        return window_set

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(65 - len(self.is_taken).bit_length())).view(
            np.int64
        )

    def _verified(
        self, word_ids: np.ndarray, starts: np.ndarray, hashes: np.ndarray, size: int
    ) -> WindowMatches:
        """Look up windows of ``size`` words by hash, then compare words to rule out collisions."""
        candidates = np.flatnonzero(self.is_taken[self._slots(hashes)])
        lo, hi = (
            self.hashes.searchsorted(hashes[candidates], side)
            for side in ("left", "right")
        )
        starts = np.repeat(starts[candidates], hi - lo)
        window_ids = concat_ranges(lo, hi - lo)
        sizes = np.full(len(starts), size)
        width = len(self.multipliers)
        expected = _pad_windows(
            self.words, self.starts[window_ids], self.sizes[window_ids], width
        )
        is_match = (_pad_windows(word_ids, starts, sizes, width) == expected).all(
            axis=1
        )
        return WindowMatches(starts[is_match], sizes[is_match], window_ids[is_match])

    def find(self, terms: Terms) -> WindowMatches:
        """Find all occurrences of the indexed windows. Matches never cross text boundaries."""
        word_ids = (
            pc.index_in(terms.values, self.vocabulary).fill_null(-1).to_numpy() + 1
        )
        can_extend = np.append(word_ids > 0, False)
        can_extend[terms.bounds] = False
        starts = np.flatnonzero(word_ids)
        hashes = np.zeros(len(starts), np.uint64)
        matches = []
        for size, multiplier in enumerate(self.multipliers, 1):
            hashes += word_ids[starts + size - 1].astype(np.uint64) * multiplier
            matches.append(self._verified(word_ids, starts, hashes, size))
            has_next = can_extend[starts + size]
            starts = starts[has_next]
            hashes = hashes[has_next]
        return WindowMatches(*map(np.concatenate, zip(*matches)))

    def items_per_text(
        self, terms: Terms, matches: WindowMatches
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened row indices of the items matched in each text, and per-text offsets."""
        text_ids = terms.bounds.searchsorted(matches.start, "right") - 1
        pairs = np.unique(text_ids << 32 | matches.window)
        item_lists = self.items.take(pairs & 0xFFFFFFFF)
        text_ids = np.repeat(pairs >> 32, item_lists.value_lengths().to_numpy())
        pairs = np.unique(text_ids << 32 | item_lists.flatten().to_numpy())
        counts = np.bincount(pairs >> 32, minlength=len(terms.bounds) - 1)
        return pairs & 0xFFFFFFFF, lengths_to_offsets(counts)
