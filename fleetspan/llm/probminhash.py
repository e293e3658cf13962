"""Weighted word shingles, their ProbMinHash signatures and their exact probability Jaccard.

The probability Jaccard of two weighted sets (Moulton and Jiang, 2018) is the sum, over their common
elements i, of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. With equal weights it is the usual Jaccard
index. It is also the collision probability of two ProbMinHash registers (Ertl, 2020).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from fleetspan.llm.batches import lengths_to_offsets, splitmix64_mix, iter_slices
from fleetspan.llm.terms import split_terms

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_TOLERANCE = 1e-9
# Splitting texts into words takes over 10x their size in memory, so limit the bytes per slice.
_SPLIT_BYTES = 256 << 10

Weights = TypeVar("Weights", np.ndarray, Column)


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability ``(1 - s**band_size) ** bands``. By
    default that is 6e-5 at the threshold and 3e-11 at 0.9. ``block_load`` is the approximate number
    of shingles per block of texts. It affects only speed and memory.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    block_load: int = 150_000


class Shingles(NamedTuple):
    """A text's distinct shingle hashes in ascending order, and their weights, which sum to 1.

    Shingles unique to this text may be omitted when comparing texts.
    """

    hashes: np.ndarray
    weights: np.ndarray


def shingles_of(texts: pa.Array, width: int) -> list[Shingles]:
    """Return each text's weighted ``width``-word shingles, ignoring case and ASCII punctuation.

    A shorter text yields a single shingle, and a text without words is hashed by its punctuation.
    A shingle that occurs n times has weight ``1 + ln(n)``, so a frequently repeated line counts for
    more without dominating the other shingles.
    """
    return [
        shingles
        for chunk in iter_slices(texts, _SPLIT_BYTES)
        for shingles in _compute_shingles(texts[chunk], width)
    ]


def _compute_shingles(texts: pa.Array, width: int) -> list[Shingles]:
    terms = split_terms(pc.utf8_lower(texts))
    words = terms.values.cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = map(xxh3_64_intdigest, words.dictionary.to_numpy(False))
    hashes = np.fromiter(vocab_hashes, np.uint64)[words.indices.to_numpy()]
    position_multipliers = splitmix64_mix(
        np.arange(1, width + 1, dtype=np.uint64)
    ) | np.uint64(1)

    result = []
    for text, (start, end) in zip(texts, pairwise(terms.bounds.tolist())):
        word_hashes = hashes[start:end]
        if start == end:
            word_hashes = np.array(
                [xxh3_64_intdigest("".join(text.as_py().split()).encode())], np.uint64
            )
        if len(word_hashes) < width:
            word_hashes = np.pad(word_hashes, (0, width - len(word_hashes)))
        shingles, counts = np.unique(
            np.correlate(word_hashes, position_multipliers), return_counts=True
        )
        weights = 1 + np.log(counts)
        result.append(Shingles(shingles, weights / weights.sum()))
    return result


def compute_signatures(texts: Sequence[Shingles], size: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``size`` registers for each text.

    Each shingle generates Poisson arrivals at a rate equal to its weight, each in a random
    register, with both draws seeded by its hash. A register keeps the shingle that arrives first.
    Sampling stops for a shingle once its arrival time exceeds that of every register of its text,
    so a text of n shingles takes about ``n + size * ln(size)`` draws in total.
    """
    hashes, weights = (np.concatenate(arrays) for arrays in zip(*texts))
    text_idx = np.repeat(np.arange(len(texts)), [len(text.hashes) for text in texts])
    min_arrivals = np.full(len(texts) * size, np.inf)
    signatures = np.zeros(len(texts) * size, np.uint64)
    last_arrivals, n_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        # Short texts need many arrivals per shingle, so increase the draws per iteration.
        steps = np.arange(n_draws, n_draws + 1 + n_draws // 2, dtype=np.uint64)[:, None]
        bits = splitmix64_mix(hashes + (steps + np.uint64(1)) * _GOLDEN_GAMMA)
        uniform = ((bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40
        arrivals = last_arrivals - np.log(uniform).cumsum(axis=0) / weights
        registers = text_idx * size + (((bits.view(np.int64) & 0xFFFFFF) * size) >> 24)
        np.minimum.at(min_arrivals, registers.ravel(), arrivals.ravel())
        min_idx = np.flatnonzero(min_arrivals[registers] == arrivals)
        signatures[registers.ravel()[min_idx]] = hashes[min_idx % len(hashes)]

        stop_times = min_arrivals.reshape(-1, size).max(axis=1)
        active = np.flatnonzero(arrivals[-1] < stop_times[text_idx])
        hashes, weights, text_idx, last_arrivals = (
            v[active] for v in (hashes, weights, text_idx, arrivals[-1])
        )
        n_draws += len(steps)
    return signatures.reshape(-1, size)


def compute_band_keys(registers: np.ndarray, bands: int) -> np.ndarray:
    """Return an LSH bucket key per signature and band, hashing the band's index and registers."""
    position_salts = np.arange(registers.shape[1], dtype=np.uint64) * _GOLDEN_GAMMA
    return (
        splitmix64_mix(registers ^ position_salts)
        .reshape(len(registers), bands, -1)
        .sum(2)
        .view(np.int64)
    )


def probability_jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """Compute the probability Jaccard of two texts from the weights of their common shingles.

    After sorting by ``x / y``, each maximum in the formula comes from y before i and from x after.
    """
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(np.sum(1 / ((1 - x.cumsum()) / x + (1 - y.sum() + y.cumsum()) / y)))


def can_reach_threshold(a: Weights, b: Weights, threshold: float) -> Weights:
    """Check whether the upper bound on the similarity of two texts reaches ``threshold``.

    ``a`` and ``b`` are the total weights of the common shingles in each text. However that weight
    is distributed, the similarity is at most ``1 / (1 / a + 1 / b - 1)``.
    """
    return (a > 0) & (a * b >= (threshold - _TOLERANCE) * (a + b - a * b))


def merge_similar_labels(
    texts: Sequence[Shingles], labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the cluster labels after merging all pairs with similarity of at least ``threshold``.

    A merged cluster takes the smallest label. A pair is skipped only if it is already in the same
    cluster, or if the total weight of its common shingles is too small to reach the threshold.
    """
    labels = labels.copy()
    min_similarity = threshold - _TOLERANCE
    hashes, weights = (np.concatenate(arrays) for arrays in zip(*texts))
    text_idx = np.repeat(np.arange(len(texts)), [len(text.hashes) for text in texts])
    _, shingle_ids, doc_freqs = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    keep = (
        is_shared
        & (np.bincount(text_idx, weights * is_shared) >= min_similarity)[text_idx]
    )
    shingle_ids = shingle_ids[keep]
    weights = weights[keep]
    candidates, lengths = np.unique(text_idx[keep], return_counts=True)
    offsets = lengths_to_offsets(lengths)

    dense_weights = np.zeros(len(doc_freqs))
    for i, candidate in enumerate(candidates[:-1]):
        label_differs = labels[candidates[i + 1 :]] != labels[candidate]
        if not label_differs.any():
            continue
        current, tail_offsets = (
            slice(offsets[i], offsets[i + 1]),
            offsets[i + 1 :] - offsets[i + 1],
        )
        dense_weights[shingle_ids[current]] = weights[current]
        x, y = dense_weights[shingle_ids[current.stop :]], weights[current.stop :]
        dense_weights[shingle_ids[current]] = 0
        a, b = (
            np.add.reduceat(common_weights, tail_offsets[:-1])
            for common_weights in (x, y * (x > 0))
        )
        for j in np.flatnonzero(label_differs & can_reach_threshold(a, b, threshold)):
            low, high = sorted(labels[[candidate, candidates[i + 1 + j]]])
            common_idx = tail_offsets[j] + np.flatnonzero(
                x[tail_offsets[j] : tail_offsets[j + 1]]
            )
            if (
                low != high
                and probability_jaccard(x[common_idx], y[common_idx]) >= min_similarity
            ):
                labels[labels == high] = low
    return labels
