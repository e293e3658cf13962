"""Approximate nearest-neighbour search for machines with similar uptime hours.

Similarity is the Jaccard index of two machines' up hours. The fleet is sorted several times by
MinHash keys of those hours, which places similar machines close together, and each ordering is split
into evenly sized blocks. Comparisons stay within a block, so the work per machine is constant.

Recall from blocking alone drops as the fleet grows, so the result is refined with NN-Descent
(Dong et al., 2011), which also compares machines that share a neighbour.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from fleetspan.functions.bits import MASK_BITS, bit_range_mask
from fleetspan.functions.epochs import (
    HOUR,
    HOURS_PER_WEEK,
    period_index,
    overlapping_periods,
    seconds_in_period,
)
from fleetspan.functions.rows import explode_records
from fleetspan.operators.sessions import WEEK_KEYS
from fleetspan.runtime import (
    repartition_by_input_size,
    materialize,
    repartition_across_cores,
)
from fleetspan.stats.groups import with_group_aggregates
from fleetspan.stats.running import with_running_total
from fleetspan.stats.salting import find_skewed_keys, salted_join

# A sort key packs eight 6-bit MinHash values, followed by tie-breaker bits hashed from the node ID.
_KEY_SHIFTS = np.arange(57, 14, -6)
_KEY_RADIX = 64
_TIE_BREAK_RANGE = 1 << 15

# Candidates outside the top k can lead to good neighbours, so the search keeps more than it returns.
_CANDIDATES_PER_NEIGHBOUR = 2
_REVERSE_NEIGHBOURS_PER_BLOCK = 64

# Partition sizing factor: a machine is replicated across many blocks, each with a copy of its hours
# and its own candidate list.
_BLOCK_WEIGHT = 8


def _split_into_hour_runs(pieces: DataFrame) -> DataFrame:
    """Split session pieces into hour runs [``first``, ``last``] with the active ``seconds`` per hour.

    Each piece yields at most three runs: its first and last hours, which other pieces may share,
    and the full hours in between.
    """
    start, end = col("start_s"), col("end_s")
    first_hour = period_index(start, HOUR)
    last_hour = period_index(end - 1, HOUR)
    bounds = (
        (first_hour, first_hour),
        (first_hour + 1, last_hour - 1),
        (greatest(last_hour, first_hour + 1), last_hour),
    )
    runs = explode_records(
        {
            "first": run_start,
            "last": run_end,
            "seconds": seconds_in_period(start, end, run_start, HOUR),
        }
        for run_start, run_end in bounds
    )
    return pieces.select(*WEEK_KEYS, runs).where(col("first") <= col("last"))


def up_hours(pieces: DataFrame, min_seconds: int = HOUR // 2) -> DataFrame:
    """Count each machine's up ``hours`` and encode them as 64-bit ``masks`` indexed by ``spans``."""
    runs = (
        _split_into_hour_runs(pieces)
        .groupBy(*WEEK_KEYS, "first", "last")
        .agg(F.sum("seconds").alias("seconds"))
        .where(col("seconds") >= min_seconds)
    )
    first_hour = col("first")
    last_hour = col("last")
    span_start = col("spans") * MASK_BITS
    low_bit = greatest(first_hour - span_start, lit(0))
    high_bit = least(last_hour - span_start, lit(MASK_BITS - 1))
    return (
        repartition_by_input_size(runs, "node_id")
        .withColumn(
            "spans", explode(overlapping_periods(first_hour, last_hour + 1, MASK_BITS))
        )
        .groupBy("node_id", "spans")
        .agg(
            bit_or(bit_range_mask(low_bit, high_bit)).alias("masks"),
            F.sum(high_bit - low_bit + 1).alias("n"),
        )
        .groupBy("node_id")
        .agg(
            F.sum("n").alias("hours"),
            collect_list(struct("spans", "masks")).alias("up"),
        )
        .select("node_id", "hours", "up.spans", "up.masks")
    )


def _compute_minhash_sort_keys(
    spans: np.ndarray, masks: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    span_idx, bit_idx = np.nonzero((masks[:, None] >> np.arange(MASK_BITS)) & 1)
    hashes = (spans[span_idx] * MASK_BITS + bit_idx).astype(np.uint32)[
        :, None, None
    ] * multipliers
    hashes = (hashes ^ (hashes >> 16)) * multipliers[::-1, ::-1]
    return (hashes.min(axis=0).astype(np.int64) % _KEY_RADIX << _KEY_SHIFTS).sum(axis=1)


def _assign_minhash_blocks(
    machines: DataFrame, num_machines: int, orders: int, block_size: int, seed: int
) -> DataFrame:
    """Assign each machine to one ``block`` per MinHash ordering of the fleet."""
    shape = (orders, len(_KEY_SHIFTS))
    multipliers = (
        np.random.default_rng(seed).integers(2**32, size=shape, dtype=np.uint32) | 1
    )

    @pandas_udf("array<bigint>")
    def sort_keys_udf(spans: pd.Series, masks: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _compute_minhash_sort_keys(*bitmap, multipliers)
                for bitmap in zip(spans, masks)
            ]
        )

    sort_keys = materialize(
        repartition_across_cores(machines, "node_id")
        .select(
            "node_id", posexplode(sort_keys_udf("spans", "masks")).alias("order", "key")
        )
        .withColumn(
            "key", col("key") + pmod(xxhash64("node_id", "order"), _TIE_BREAK_RANGE)
        )
    )
    block_index = floor(
        (col("rank") - 1) / num_machines * math.ceil(num_machines / block_size)
    )
    return (
        with_running_total(sort_keys, "rank", order="key", by=["order"])
        .select("node_id", xxhash64("order", block_index).alias("block"))
        .join(machines, "node_id")
    )


def _build_neighbourhood_blocks(
    machines: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Group each machine's current neighbours and reverse neighbours into a ``block``.

    To limit skew, a machine with many reverse neighbours has them salted across several blocks,
    and its forward neighbours are replicated to all of those blocks.
    """
    directions = (("node_id", "neighbour_id", 0), ("neighbour_id", "node_id", 1))
    edges = candidates.select(
        explode_records(
            {"centre": col(src), "node_id": col(dst), "follows": is_reverse}
            for src, dst, is_reverse in directions
        )
    )
    with_in_degree = with_group_aggregates(
        edges, ["centre"], split_by="node_id", followers=(F.sum, col("follows"))
    )
    num_salts = greatest(ceil(col("followers") / _REVERSE_NEIGHBOURS_PER_BLOCK), lit(1))
    hashed_salt = array(pmod(xxhash64("centre", "node_id"), num_salts))
    salts = when(col("follows") == 1, hashed_salt).otherwise(
        sequence(lit(0), num_salts - 1)
    )
    block_members = (
        with_in_degree.withColumn("part", explode(salts))
        .select("node_id", xxhash64("centre", "part").alias("block"))
        .distinct()
    )
    skewed_keys = find_skewed_keys(
        candidates.select(col("neighbour_id").alias("node_id")), "node_id"
    )
    return salted_join(block_members, machines, materialize(skewed_keys), col("block"))


def _find_top_k_in_block(block: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("node_id")
    node_ids = block["node_id"].to_numpy()
    hours = block["hours"].to_numpy()
    spans, col_idx = np.unique(
        pc.list_flatten(block["spans"]).to_numpy(), return_inverse=True
    )
    masks = np.zeros((len(node_ids), len(spans)), np.uint64)
    row_idx = pc.list_parent_indices(block["spans"]).to_numpy()
    masks[row_idx, col_idx] = pc.list_flatten(block["masks"]).to_numpy().view(np.uint64)

    intersection = np.zeros((len(node_ids), len(node_ids)), np.int64)
    for i, row_masks in enumerate(masks):
        intersection[i, :i] = np.bitwise_count(masks[:i] & row_masks).sum(
            axis=1, dtype=np.uint32
        )
    intersection = intersection + intersection.T
    similarity = intersection / (hours[:, None] + hours - intersection)
    np.fill_diagonal(similarity, -1)
    top_k_idx = np.argsort(-similarity, axis=1, kind="stable")[
        :, : min(k, len(node_ids) - 1)
    ]
    return pa.table(
        {
            "node_id": np.repeat(node_ids, top_k_idx.shape[1]),
            "neighbour_id": node_ids[top_k_idx].ravel(),
            "similarity": np.take_along_axis(similarity, top_k_idx, axis=1).ravel(),
        }
    )


def _compare_within_blocks(block_members: DataFrame, k: int) -> DataFrame:
    """Return each machine's ``k`` nearest neighbours within each ``block`` it belongs to."""
    blocks = repartition_by_input_size(
        block_members, "block", weight=_BLOCK_WEIGHT
    ).groupBy("block")
    return blocks.applyInArrow(
        lambda block: _find_top_k_in_block(block, k),
        "node_id bigint, neighbour_id bigint, similarity double",
    )


def _select_nearest(pairs: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("node_id").orderBy(
        desc("similarity"), "neighbour_id"
    )
    rank = row_number().over(rank_window).alias("place")
    distinct_pairs = repartition_by_input_size(
        pairs, "node_id", "neighbour_id", weight=_BLOCK_WEIGHT
    ).distinct()
    ranked = distinct_pairs.select("node_id", rank, "neighbour_id", "similarity")
    return ranked.where(col("place") <= k)


def find_nearest_neighbours(
    machines: DataFrame,
    k: int = 5,
    orders: int = 12,
    block_size: int = 256,
    refinements: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Find each machine's approximate ``k`` nearest neighbours, ranked by ``place`` from 1.

    ``machines`` is the materialized output of ``up_hours``. Similarities are exact, and ties are
    broken by lowest ID. The search is exhaustive if the fleet fits in one block; otherwise,
    increasing ``orders``, ``block_size`` or ``refinements`` improves recall.
    """
    num_machines = machines.count()
    if num_machines <= block_size:
        return _select_nearest(
            _compare_within_blocks(machines.withColumn("block", lit(0)), k), k
        )
    num_candidates = _CANDIDATES_PER_NEIGHBOUR * k
    pairs = _compare_within_blocks(
        _assign_minhash_blocks(machines, num_machines, orders, block_size, seed),
        num_candidates,
    )
    for _ in range(refinements):
        candidates = materialize(_select_nearest(pairs, num_candidates).drop("place"))
        pairs = candidates.union(
            _compare_within_blocks(
                _build_neighbourhood_blocks(machines, candidates), num_candidates
            )
        )
    return _select_nearest(pairs, k)


def find_similar_machines(
    pieces: DataFrame,
    k: int = 5,
    min_hours: int = HOURS_PER_WEEK,
    **search_options: int,
) -> DataFrame:
    """Run ``find_nearest_neighbours`` with ``search_options`` on machines up at least ``min_hours``."""
    machines = materialize(up_hours(pieces).where(col("hours") >= min_hours))
    return find_nearest_neighbours(machines, k, **search_options)
