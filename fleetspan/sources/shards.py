"""Partition and sort rows by ``node_id`` so that no machine is split across output files."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit, pmod, xxhash64

_BUCKETS_PER_SHARD = 32


def shard_by_machine(df: DataFrame, num_shards: int | None = None) -> DataFrame:
    """Hash-partition by ``node_id`` into at most ``num_shards`` sorted partitions.

    By default Spark chooses the partition count, and input that is already aggregated by machine
    is not shuffled again.
    """
    if num_shards is None:
        return df.repartition("node_id").sortWithinPartitions("node_id")
    _validate_shard_count(num_shards)
    return df.repartition(num_shards, "node_id").sortWithinPartitions("node_id")


def shard_by_machine_balanced(df: DataFrame, num_shards: int) -> DataFrame:
    """Shard like ``shard_by_machine``, but balance row counts when ``node_id`` is skewed.

    Machines are hashed into a fixed number of buckets, which are assigned to shards by size. A hot
    key therefore gets a nearly dedicated shard instead of being added to a full one. Null ids are
    treated as one machine and sort first.
    """
    _validate_shard_count(num_shards)
    bucket_sizes = [0] * (num_shards * _BUCKETS_PER_SHARD)
    bucket = pmod(xxhash64("node_id"), len(bucket_sizes)).cast("int")
    for index, size in df.groupBy(bucket).count().collect():
        bucket_sizes[index] = size
    shard = get(lit(_assign_buckets_to_shards(bucket_sizes, num_shards)), bucket)
    return df.repartitionById(num_shards, shard).sortWithinPartitions("node_id")


def _assign_buckets_to_shards(
    bucket_sizes: Sequence[int], num_shards: int
) -> np.ndarray:
    """Greedily assign each bucket, largest first, to the least-loaded shard."""
    load_heap = [(0, shard) for shard in range(num_shards)]
    assignments = np.zeros(len(bucket_sizes), dtype=np.int32)
    for bucket in sorted(
        range(len(bucket_sizes)), key=lambda index: -bucket_sizes[index]
    ):
        load, shard = load_heap[0]
        assignments[bucket] = shard
        heapq.heapreplace(load_heap, (load + bucket_sizes[bucket], shard))
    return assignments


def _validate_shard_count(num_shards: int) -> None:
    if num_shards < 1:
        raise ValueError(f"the number of shards must be at least 1, not {num_shards}")
