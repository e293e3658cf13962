"""Find groups of machines that repeatedly stop in the same second, implying shared power or network.

Two machines are linked if they share enough stop seconds. A self-join on the stop second would be
quadratic in a fleet-wide outage, so seconds are split by how many machines stop in them:

* A *sparse* second (``quiet``) has few machines and yields a bounded number of pairs per stop.
* Links that rely on *dense* seconds (``crowded``) alone are found between *signatures* (``kind``):
  sets of machines with the same dense stops and the same threshold, which are all linked to each
  other and can be counted without being paired. Two signatures are compared at their rarest common
  stop, in tiles that emit only each signature's link count and a spanning forest. The full edge
  list is never materialized.

Every candidate is verified against all its stops, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fleetspan.functions.numbers import integer_divide
from fleetspan.functions.rows import explode_records
from fleetspan.runtime import materialize, target_task_count
from fleetspan.stats.components import connected_components
from fleetspan.stats.groups import ROW_COUNT, with_group_aggregates
from fleetspan.stats.salting import find_skewed_keys, salted_join

_KINDS_PER_TILE = 1024
_STOPS_PER_PRODUCT = 4096

# Signatures with at most this many dense stops store them in an array and are compared in the tile.
_MAX_LISTED_STOPS = 1024


def find_co_failure_groups(
    pieces: DataFrame,
    trace_close: int,
    min_shared: int = 3,
    min_shared_pct: int = 5,
    quiet_crowd: int = 16,
) -> DataFrame:
    """Return each linked machine's group, identified by its minimum id, and its direct link count.

    A link requires ``min_shared`` common stops that make up ``min_shared_pct`` of each machine's
    stops. ``quiet_crowd`` is the maximum machine count of a sparse second and only affects speed.
    """
    is_stop = col("closes") & (col("end_s") < trace_close)
    stops = materialize(
        pieces.filter(is_stop).select("node_id", col("end_s").alias("second"))
    )
    shared_stops = materialize(
        with_group_aggregates(stops, ["second"], split_by="node_id", crowd=ROW_COUNT)
        .filter(col("crowd") > 1)
        .withColumn("is_crowded", col("crowd") > quiet_crowd)
    )
    machines = materialize(
        _find_candidate_machines(stops, shared_stops, min_shared, min_shared_pct)
    )
    dense_stops = shared_stops.filter("is_crowded").drop("is_crowded")

    edges = materialize(
        _find_sparse_links(
            shared_stops.filter(~col("is_crowded")), dense_stops, machines
        )
    )
    degrees = edges.select(
        explode_records({"node_id": col(side), "links": 1} for side in ("a", "b"))
    )
    dense_machines = machines.filter(col("crowded") >= col("needed"))
    if not dense_machines.isEmpty():
        dense_edges, dense_degrees = _find_dense_links(dense_machines, dense_stops)
        edges = edges.unionByName(dense_edges)
        degrees = degrees.unionByName(dense_degrees)

    members = connected_components(edges).toDF("node_id", "group_id")
    return (
        with_group_aggregates(
            members, ["group_id"], split_by="node_id", group_size=ROW_COUNT
        )
        .join(
            degrees.groupBy("node_id").agg(F.sum("links").alias("link_count")),
            "node_id",
        )
        .select("node_id", "group_id", "group_size", "link_count")
    )


def _find_candidate_machines(
    stops: DataFrame, shared_stops: DataFrame, min_shared: int, min_shared_pct: int
) -> DataFrame:
    """Return machines whose shared stops reach their ``needed`` threshold, with dense stop counts."""
    threshold = greatest(
        lit(min_shared), integer_divide(count("*") * min_shared_pct + 99, 100)
    )
    # A 128-bit fingerprint identifies the set of dense seconds without collecting it into one row.
    fingerprint = (
        bit_xor(when(col("is_crowded"), xxhash64(lit(name), "second"))).alias(name)
        for name in ("print_high", "print_low")
    )
    return (
        shared_stops.groupBy("node_id")
        .agg(
            count("*").alias("shared"),
            count_if("is_crowded").alias("crowded"),
            *fingerprint,
        )
        .join(stops.groupBy("node_id").agg(threshold.alias("needed")), "node_id")
        .filter(col("shared") >= col("needed"))
    )


def _join_machine_stats(
    pairs: DataFrame, machines: DataFrame, skewed_keys: DataFrame
) -> DataFrame:
    """Join ``needed`` and ``crowded`` onto both sides of each pair, salting the ``skewed_keys``."""
    stats = machines.select("node_id", "needed", "crowded")
    for side, other_side in ("ab", "ba"):
        side_stats = stats.toDF(side, f"needed_{side}", f"crowded_{side}")
        pairs = salted_join(
            pairs, side_stats, skewed_keys.toDF(side, "salts"), xxhash64(other_side)
        )
    return pairs


def _filter_linked_pairs(pairs: DataFrame, dense_stops: DataFrame) -> DataFrame:
    """Keep pairs whose sparse count (``quiet``) plus dense ``overlap`` reaches the link threshold."""
    a_has_fewer = col("crowded_a") <= col("crowded_b")
    candidates = pairs.select(
        when(a_has_fewer, col("a")).otherwise(col("b")).alias("a"),
        when(a_has_fewer, col("b")).otherwise(col("a")).alias("b"),
        least("crowded_a", "crowded_b").alias("most_overlap"),
        greatest("needed_a", "needed_b").alias("needed"),
        "quiet",
    ).filter(col("quiet") + col("most_overlap") >= col("needed"))
    stops = dense_stops.select("node_id", "second")
    overlaps = (
        candidates.join(stops.toDF("a", "second"), "a")
        .join(stops.toDF("b", "second"), ["b", "second"], "semi")
        .groupBy("a", "b")
        .agg(count("*").alias("overlap"))
    )
    return (
        candidates.join(overlaps, ["a", "b"], "left")
        .fillna(0, "overlap")
        .filter(col("quiet") + col("overlap") >= col("needed"))
    )


def _find_sparse_links(
    sparse_stops: DataFrame, dense_stops: DataFrame, machines: DataFrame
) -> DataFrame:
    """Return the links that need their sparse seconds to reach the threshold."""
    pairs = (
        sparse_stops.groupBy("second")
        .agg(collect_list("node_id").alias("few"))
        .withColumn("a", explode("few"))
        .withColumn("b", explode("few"))
        .filter(col("a") < col("b"))
        .groupBy("a", "b")
        .agg(count("*").alias("quiet"))
    )
    skewed_keys = materialize(
        find_skewed_keys(sparse_stops, "node_id", weight=col("crowd") - 1)
    )
    links = _filter_linked_pairs(
        _join_machine_stats(pairs, machines, skewed_keys), dense_stops
    )
    return links.filter(col("overlap") < col("needed")).select("a", "b")


def _find_dense_links(
    machines: DataFrame, dense_stops: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return spanning edges and per-machine degrees for links that hold on dense seconds alone."""
    signature_keys = ["print_high", "print_low", "crowded", "needed"]
    members = materialize(
        with_group_aggregates(
            machines,
            signature_keys,
            split_by="node_id",
            kind=(F.min, col("node_id")),
            size=ROW_COUNT,
        )
    )
    signatures = members.filter(col("node_id") == col("kind"))
    edges, neighbor_counts = _link_signatures(signatures, dense_stops)

    # A machine is linked to every other machine with its own signature or a linked one.
    member_counts = members.select("kind", "node_id", lit(1).alias("size"))
    counts = member_counts.unionByName(neighbor_counts, allowMissingColumns=True)
    degrees = (
        with_group_aggregates(
            counts, ["kind"], split_by="node_id", reach=(F.sum, col("size"))
        )
        .dropna(subset="node_id")
        .select("node_id", (col("reach") - 1).alias("links"))
    )
    return edges.union(members.select("node_id", "kind")), degrees


def _link_signatures(
    signatures: DataFrame, dense_stops: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return edges spanning linked signatures, and partial sums of each one's neighbors' ``size``."""
    tile_keys = ["second", "low", "high"]
    compared = materialize(
        _assign_tiles(signatures, dense_stops)
        .repartition(target_task_count(signatures.sparkSession), *tile_keys)
        .groupBy(tile_keys)
        .applyInArrow(_compare_tile, "a bigint, b bigint, size bigint")
        .groupBy("a", "b", col("size").isNotNull().alias("is_checked"))
        .agg(F.sum("size").alias("size"))
    )
    edges = compared.filter("is_checked").drop("is_checked")
    unchecked = compared.filter("NOT is_checked")
    if not unchecked.isEmpty():
        endpoints = unchecked.select(
            explode_records({"b": col(side)} for side in ("a", "b"))
        )
        skewed_keys = materialize(find_skewed_keys(endpoints, "b"))
        pairs = _join_machine_stats(
            unchecked.withColumn("quiet", lit(0)), signatures, skewed_keys
        )
        links = _filter_linked_pairs(pairs, dense_stops)
        symmetric = links.select(
            explode_records({"a": col(a), "b": col(b)} for a, b in ("ab", "ba"))
        )
        sizes = signatures.select(col("kind").alias("b"), "size")
        weighted_edges = salted_join(symmetric, sizes, skewed_keys, xxhash64("a"))
        edges = edges.unionByName(materialize(weighted_edges))
    return edges.select("a", "b"), edges.select(col("a").alias("kind"), "size")


def _assign_tiles(signatures: DataFrame, dense_stops: DataFrame) -> DataFrame:
    """Hash each dense second's signatures into blocks and replicate them to one tile per block pair.

    Uses prefix filtering: linked signatures share ``needed`` stops, so their rarest common stop is
    not among the last ``needed - 1`` of either. Those stops, the largest outages, are skipped.
    """
    stop = struct("crowd", "second")
    stops = signatures.select("node_id", "size", "needed", "crowded").join(
        dense_stops, "node_id"
    )
    keys = stops.drop("crowd", "second").columns
    is_listed = col("crowded") <= _MAX_LISTED_STOPS
    prefix = F.slice("listed", 1, (col("crowded") - col("needed") + 1).cast("int"))
    candidate_stops = (
        stops.filter(is_listed)
        .groupBy(keys)
        .agg(sort_array(collect_list(stop)).alias("listed"))
        .select(
            *keys,
            col("listed.second").alias("stops"),
            posexplode(prefix).alias("place", "stop"),
        )
        .select(*keys, "stops", "place", "stop.*")
        .unionByName(stops.filter(~is_listed), allowMissingColumns=True)
    )
    num_blocks = ceil(col("present") / _KINDS_PER_TILE)
    return (
        with_group_aggregates(
            candidate_stops, ["second"], split_by="node_id", present=ROW_COUNT
        )
        .filter(col("present") > 1)
        .withColumn("block", pmod(xxhash64("node_id"), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )


def _count_shared_stops(
    row_idx: np.ndarray, stops: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Count the stops shared by each pair of distinct ``left`` and ``right`` rows."""
    _, stop_idx, frequency = np.unique(stops, return_inverse=True, return_counts=True)
    is_shared = frequency[stop_idx] > 1
    chunk, column = np.divmod(
        (np.cumsum(frequency > 1) - 1)[stop_idx[is_shared]], _STOPS_PER_PRODUCT
    )
    counts = np.zeros((left.stop, right.stop - right.start), np.float32)
    for in_chunk in (chunk == index for index in np.unique(chunk)):
        incidence = np.zeros((right.stop, column[in_chunk].max() + 1), np.float32)
        incidence[row_idx[is_shared][in_chunk], column[in_chunk]] = 1
        counts += incidence[left] @ incidence[right].T
    return counts


def _label_connected_components(
    is_link: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Label each row of a tile with the lowest row index in its connected component."""
    roots = np.arange(right.stop, dtype=np.int32)
    previous_roots = None
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots.copy()
        for side, other_side, adjacency in (
            (right, left, is_link.T),
            (left, right, is_link),
        ):
            min_root = np.where(adjacency, roots[other_side], np.int32(right.stop)).min(
                axis=1
            )
            roots[side] = np.minimum(roots[side], min_root)
        roots = roots[roots]
    return roots


def _compare_tile(tile: pa.Table) -> pa.Table:
    """Return each linked signature ``a``, its parent ``b`` and its neighbors' total ``size``.

    A link is counted only in the tile of the pair's rarest common stop. A pair in which either
    signature has no stops array is returned with a null size, for the caller to verify.
    """
    tile = tile.sort_by([("block", "ascending"), ("node_id", "ascending")])
    columns = ("node_id", "size", "needed", "crowded", "block", "low", "high")
    ids, sizes, thresholds, dense_counts, block, low, high = (
        tile[name].to_numpy() for name in columns
    )
    left = slice(0, np.sum(block == low))
    right = slice(np.sum(block != high), len(ids))
    if not (len(ids[left]) and len(ids[right])):
        return pa.table(dict.fromkeys(("a", "b", "size"), ids[:0]))

    stop_lists = tile["stops"].combine_chunks()
    row_idx = pc.list_parent_indices(stop_lists).to_numpy()
    stops = stop_lists.flatten().to_numpy()
    positions = np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
    is_rarer = positions < tile["place"].fill_null(0).to_numpy()[row_idx]
    required = np.maximum.outer(thresholds[left], thresholds[right])
    is_distinct = ids[left, None] != ids[right]
    is_link = is_distinct & (
        _count_shared_stops(row_idx, stops, left, right) >= required
    )
    is_counted = is_link & (
        _count_shared_stops(row_idx[is_rarer], stops[is_rarer], left, right) == 0
    )
    neighbor_counts = np.zeros_like(sizes)
    neighbor_counts[left], neighbor_counts[right] = (
        is_counted @ sizes[right],
        sizes[left] @ is_counted,
    )

    # Prefer a parent in the signature's own block, so that other tiles emit the same edge for it.
    roots = _label_connected_components(is_link, left, right)
    _, first_idx, group_idx = np.unique(
        2 * roots + (block == high), return_index=True, return_inverse=True
    )
    parents = first_idx[group_idx]
    parents[first_idx] = roots[first_idx]
    edges = pa.table({"a": ids, "b": ids[parents], "size": neighbor_counts})
    edges = edges.filter((neighbor_counts > 0) | (ids != ids[parents]))
    if not stop_lists.null_count:
        return edges

    is_unlisted = stop_lists.is_null().to_numpy(False)
    is_candidate = is_distinct & (
        np.minimum.outer(dense_counts[left], dense_counts[right]) >= required
    )
    a, b = np.nonzero(is_candidate & (is_unlisted[left, None] | is_unlisted[right]))
    a, b = np.sort([ids[left][a], ids[right][b]], axis=0)
    return pa.concat_tables(
        [edges, pa.table([a, b, pa.nulls(len(a), pa.int64())], edges.column_names)]
    )
