"""A K2-treap (Brisaboa et al., 2014): a compressed quadtree over a sparse grid of positive values.

Each quadtree cell stores its maximum-valued point and partitions the rest into four quadrants.
A cell's value is therefore an upper bound for its subtree, and there is exactly one cell per point.
Cells are stored in level order without pointers: a 4-bit mask of non-empty quadrants, the point's
coordinates relative to the cell, and its value delta-encoded against the parent's.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, TypeVar

import numpy as np

from fleetspan.llm.batches import lengths_to_offsets
from fleetspan.llm.pfor import compress, decompress

Columns = TypeVar("Columns", bound=tuple)


def _take(table: Columns, selector: np.ndarray) -> Columns:
    return type(table)(*(column[selector] for column in table))


def _concat(*tables: Columns) -> Columns:
    return type(tables[0])(*map(np.concatenate, zip(*tables)))


def _interleave_zero_bits(values: np.ndarray) -> np.ndarray:
    """Insert a zero above each bit of ``values``, for Morton encoding."""
    values = values.astype(np.int64)
    for width in (16, 8, 4, 2, 1):
        values = (values | values << width) & (2**64 // (2**width + 1))
    return values


class Hits(NamedTuple):
    """Matching documents, in no particular order."""

    query: np.ndarray
    score: np.ndarray
    doc_id: np.ndarray


class TopKHits:
    """Tracks the top ``k`` positive-scoring ``hits`` per query. Ties go to the lower doc ID."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.k = k
        self.hits = Hits(*np.empty((3, 0), np.int64))
        self._last_score = np.zeros(n_queries, np.int64)
        self._last_id = np.full(n_queries, np.iinfo(np.int64).min)

    def admit(self, hits: Hits) -> np.ndarray:
        """Return a mask of the ``hits`` that qualify for the current top k."""
        threshold = self._last_score[hits.query]
        wins_tie = (hits.score == threshold) & (hits.doc_id < self._last_id[hits.query])
        return (hits.score > threshold) | wins_tie

    def add(self, hits: Hits) -> None:
        """Merge ``hits`` into the current results and keep the top k per query."""
        merged = _concat(self.hits, hits)
        merged = _take(merged, np.lexsort((merged.doc_id, -merged.score, merged.query)))
        rank = (
            np.arange(len(merged.query))
            - np.searchsorted(merged.query, merged.query)
            + 1
        )
        self.hits, kth = _take(merged, rank <= self.k), _take(merged, rank == self.k)
        self._last_score[kth.query], self._last_id[kth.query] = kth.score, kth.doc_id


class _Ranges(NamedTuple):
    """Column ranges ``[first, first + side)``, each with an upper ``bound`` on ``query`` scores."""

    query: np.ndarray
    first: np.ndarray
    side: np.ndarray
    bound: np.ndarray


class _Paths(NamedTuple):
    """Traversal state per (range, query row): the ``cell`` covering both, and its ``value``."""

    range: np.ndarray
    row: np.ndarray
    weight: np.ndarray
    cell: np.ndarray
    value: np.ndarray


class _Points(NamedTuple):
    """Points in a query's rows that fall within a range but are stored in ancestor cells."""

    range: np.ndarray
    column: np.ndarray
    score: np.ndarray


def _filter_by_ranges(range_mask: np.ndarray, entries: Columns) -> Columns:
    """Filter paths or points to the ranges in ``range_mask`` and reindex their ``range`` field."""
    entries = _take(entries, np.flatnonzero(range_mask[entries.range]))
    return entries._replace(range=(range_mask.cumsum() - 1)[entries.range])


def _select_best_half(
    ranges: _Ranges, is_open: np.ndarray, min_count: int
) -> np.ndarray:
    order = np.flatnonzero(is_open)
    order = order[np.lexsort((-ranges.bound[order], ranges.query[order]))]
    query = ranges.query[order]
    start = np.searchsorted(query, query)
    end = np.searchsorted(query, query, "right")
    selected = np.zeros(len(is_open), bool)
    selected[order] = np.arange(len(order)) - start < np.maximum(
        (end - start) // 2, min_count
    )
    return selected


@dataclass(frozen=True)
class Treap:
    """A K2-treap over a ``side`` x ``side`` grid.

    ``drops`` holds each cell's decrease from its parent's value, or the value itself for the root.
    """

    side: int
    quadrants: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    drops: np.ndarray

    @classmethod
    def of_points(
        cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> Treap:
        """Build a treap from one or more distinct points. All inputs must be below ``2**31``."""
        height = int(max(rows.max(), columns.max())).bit_length()
        # Sort by Morton code (Z-order) so that each cell's points are contiguous.
        codes = _interleave_zero_bits(rows) << 1 | _interleave_zero_bits(columns)
        order = codes.argsort()
        codes = codes[order]
        points = values[order].astype(np.int64) << 32 | order

        levels = []
        quadrants = []
        parents = None
        parent_values = None
        for bits in range(height, -1, -1):
            if not len(codes):
                break
            starts = np.flatnonzero(np.diff(codes >> 2 * bits, prepend=-1))
            cells = codes[starts] >> 2 * bits
            maxima = np.maximum.reduceat(points, starts)
            point, drops = maxima & 0xFFFFFFFF, maxima >> 32
            if parents is not None:
                parent = np.searchsorted(parents, cells >> 2)
                quadrants.append(np.bincount(parent, 1 << (cells & 3), len(parents)))
                drops = parent_values[parent] - drops
            levels.append((rows[point] % 2**bits, columns[point] % 2**bits, drops))
            parents, parent_values = cells, maxima >> 32
            is_remaining = points != np.repeat(
                maxima, np.diff(starts, append=len(points))
            )
            codes = codes[is_remaining]
            points = points[is_remaining]
        masks = np.concatenate([*quadrants, np.zeros(len(parents))]).astype(np.uint8)
        return cls(
            2**height,
            masks,
            *(np.concatenate(c).astype(np.int32) for c in zip(*levels)),
        )

    def to_parts(self) -> list[bytes]:
        """Serialize and compress the cells. Most are small, so their coordinates need few bits."""
        padded = np.pad(self.quadrants, (0, len(self.quadrants) % 2))
        nibbles = (padded[::2] | padded[1::2] << 4).tobytes()
        return [nibbles, *map(compress, (self.rows, self.columns, self.drops))]

    @classmethod
    def from_parts(cls, side: int, parts: list[bytes]) -> Treap:
        """Deserialize a treap from the output of ``to_parts``."""
        rows, columns, drops = (decompress(part).view(np.int32) for part in parts[1:])
        nibbles = np.frombuffer(parts[0], np.uint8)
        quadrants = np.column_stack([nibbles & 15, nibbles >> 4]).ravel()[: len(drops)]
        return cls(side, quadrants, rows, columns, drops)

    @cached_property
    def _first_child(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.quadrants)) + 1

    def _halves(
        self, ranges: _Ranges, paths: _Paths, points: _Points
    ) -> tuple[tuple, ...]:
        """Split each range in half and advance its paths to the quadrants covering their row."""
        side = ranges.side[paths.range]
        half = ranges.side // 2
        row = paths.row & (side - 1)
        matched = _take(paths, np.flatnonzero(self.rows[paths.cell] == row))
        column = ranges.first[matched.range] + self.columns[matched.cell]
        points = _concat(
            points, _Points(matched.range, column, matched.weight * matched.value)
        )
        is_right = (points.column & half[points.range]) > 0
        points = points._replace(range=2 * points.range + is_right)

        # Quadrants are numbered in row-major order, and children are stored in the same order.
        child_mask = self.quadrants[paths.cell]
        left_bit = 1 + 3 * (2 * row >= side).view(np.uint8)
        child_paths = []
        for is_right, quadrant in enumerate((left_bit, 2 * left_bit)):
            indices = np.flatnonzero(child_mask & quadrant)
            active = _take(paths, indices)
            child_offset = np.bitwise_count((child_mask & (quadrant - 1))[indices])
            cell = self._first_child[active.cell] + child_offset
            value = active.value - self.drops[cell]
            child_paths.append(
                active._replace(
                    range=2 * active.range + is_right, cell=cell, value=value
                )
            )
        paths = _concat(*child_paths)

        bound = np.zeros(2 * len(half), np.int64)
        np.add.at(bound, paths.range, paths.weight * paths.value)
        np.add.at(bound, points.range, points.score)
        starts = np.column_stack([ranges.first, ranges.first + half]).ravel()
        return (
            _Ranges(ranges.query.repeat(2), starts, half.repeat(2), bound),
            paths,
            points,
        )

    def search(
        self,
        query: np.ndarray,
        row: np.ndarray,
        weight: np.ndarray,
        doc_ids: np.ndarray,
        top_k: TopKHits,
    ) -> None:
        """Add the columns with the highest weighted sums over each query's rows to ``top_k``.

        ``doc_ids`` maps columns to document IDs and must be ascending. The search uses branch and
        bound: a query's rows are traversed together, and their cell values sum to an upper bound
        for a column range. Each iteration splits the highest-bound half of every query's open
        ranges, and a range is pruned once its bound cannot reach the top k.
        """
        queries, query_index = np.unique(query, return_inverse=True)
        bound, zeros = np.zeros((2, len(queries)), np.int64)
        np.add.at(bound, query_index, weight * self.drops[0])
        ranges = _Ranges(
            queries, zeros, np.full(len(queries), self.side, np.int32), bound
        )
        root = np.zeros(len(row), np.int64)
        paths = _Paths(
            query_index, row.astype(np.int32), weight, root, self.drops[root]
        )
        points = _Points(*np.empty((3, 0), np.int64))

        while len(ranges.query):
            best_case = Hits(
                ranges.query, ranges.bound, doc_ids.take(ranges.first, mode="clip")
            )
            if (is_hit := (ranges.side == 1) & top_k.admit(best_case)).any():
                top_k.add(_take(best_case, is_hit))
            is_open = (ranges.side > 1) & top_k.admit(best_case)
            to_split = _select_best_half(ranges, is_open, top_k.k)
            deferred = is_open & ~to_split
            halves = self._halves(
                _take(ranges, to_split),
                _filter_by_ranges(to_split, paths),
                _filter_by_ranges(to_split, points),
            )
            n_deferred = np.count_nonzero(deferred)
            ranges = _concat(_take(ranges, deferred), halves[0])
            paths, points = (
                _concat(
                    _filter_by_ranges(deferred, old),
                    new._replace(range=new.range + n_deferred),
                )
                for old, new in zip((paths, points), halves[1:])
            )
