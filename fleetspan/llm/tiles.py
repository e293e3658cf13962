"""Exact pairwise comparison of texts within groups, partitioned into bounded-size tiles.

A *members* DataFrame has one row per ``group`` and ``node``. ``label`` is shared by nodes known to
be in the same connected component, ``load`` is the node's size estimate, and ``met`` is equal for
nodes that have already been compared. A *seats* DataFrame has one row per tile assignment, that
is, per replica of a node in a tile.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fleetspan.llm.joins import look_up
from fleetspan.llm.probminhash import Shingles, merge_similar_labels
from fleetspan.runtime import materialize, target_task_count
from fleetspan.stats.components import connected_components

MEMBER = ["group", "node", "label", "load", "met"]

# A text's load is its shingle count plus this overhead, which also caps the texts per tile.
LOAD_PER_TEXT = 250
# Above this replication factor, it is cheaper to search for a text's rare shingles instead.
MAX_SEATS = 8


def _find_unresolved_groups(members: DataFrame, block_load: int) -> DataFrame:
    """Return the groups that have multiple labels and whose members have not all been compared.

    Each row has ``main``, the label with the largest load, the block counts ``main_blocks`` for
    that label and ``other_blocks`` for the rest, and ``cost``, the estimated load after replication.
    """
    main_load = col("heaviest.load").cast("double")
    other_load = col("others").cast("double")
    return (
        members.groupBy("group", "label")
        .agg(
            F.sum("load").alias("load"),
            F.min("met").alias("low"),
            F.max("met").alias("high"),
        )
        .groupBy("group")
        .agg(
            F.max(struct("load", "label")).alias("heaviest"),
            (F.sum("load") - F.max("load")).alias("others"),
            (F.min("low") == F.max("high")).alias("have_met"),
        )
        .filter((other_load > 0) & ~col("have_met"))
        .select(
            "group",
            col("heaviest.label").alias("main"),
            ceil(main_load / block_load).alias("main_blocks"),
            ceil(other_load / block_load).alias("other_blocks"),
            (
                main_load
                + other_load
                + other_load * (other_load + 2 * main_load) / block_load
            ).alias("cost"),
        )
    )


def plan_group_blocks(members: DataFrame, block_load: int) -> tuple[DataFrame, float]:
    """Return the materialized members of unresolved groups with block counts, and the total cost.

    Loosely similar texts co-occur in many groups with the same main label. Such groups are merged
    whenever that lowers the cost. ``members`` is scanned several times.
    """
    unresolved = materialize(_find_unresolved_groups(members, block_load))
    merged_members = materialize(
        look_up(members, unresolved.select("group", "main"), ["group"], salt_by="node")
        .select(xxhash64(lit("united"), "main").alias("group"), *MEMBER[1:])
        .distinct()
    )
    merged_groups = materialize(
        _find_unresolved_groups(merged_members, block_load)
        .join(
            unresolved.groupBy(col("main").alias("former")).agg(
                F.sum("cost").alias("cost_apart")
            ),
            col("group") == xxhash64(lit("united"), "former"),
        )
        .filter(col("cost") < col("cost_apart"))
    )
    merged_labels = merged_groups.select(col("former").alias("main"), "cost_apart")
    unmerged_groups = look_up(
        unresolved, merged_labels, ["main"], "group", "left"
    ).filter("cost_apart IS NULL")
    groups = materialize(
        merged_groups.select(unresolved.columns).union(
            unmerged_groups.select(unresolved.columns)
        )
    )
    planned = look_up(
        members.select(MEMBER).union(merged_members),
        groups.drop("cost"),
        ["group"],
        "node",
    )
    return materialize(planned), groups.agg(F.sum("cost")).first()[0] or 0.0


def replication_factor() -> Column:
    """Return how many of its group's tiles a member from ``plan_group_blocks`` is copied to."""
    other_blocks = col("other_blocks")
    return when(col("label") == col("main"), other_blocks).otherwise(
        other_blocks + col("main_blocks") - 1
    )


def assign_tiles(members: DataFrame, first_block_only: bool = False) -> DataFrame:
    """Assign members from ``plan_group_blocks`` to tiles, with one tile per pair of blocks.

    Pairs in which both blocks belong to the main label are skipped.
    """
    other_blocks = col("other_blocks")
    is_main = col("label") == col("main")
    node_hash = xxhash64("group", "node")
    block = when(is_main, other_blocks + pmod(node_hash, "main_blocks")).otherwise(
        pmod(node_hash, other_blocks)
    )
    n_replicas = replication_factor()
    if first_block_only:
        n_replicas = when(col("block") == 0, n_replicas).otherwise(1)
    paired_block = col("turn") + (col("turn") >= col("block")).cast("long")
    tile = xxhash64(
        "group", least("block", paired_block), greatest("block", paired_block)
    )
    return (
        members.withColumn("block", block)
        .withColumn("turn", explode(sequence(lit(0).cast("long"), n_replicas - 1)))
        .select(tile.alias("tile"), "node", "label")
    )


def links_in(
    seats: DataFrame, read: Callable[[pa.Array], list[Shingles]], threshold: float
) -> DataFrame:
    """Return materialized edges ``a``, ``b`` between labels connected by similar texts in a tile.

    ``seats`` must have ``tile``, ``label`` and ``content``. ``read`` converts ``content`` to shingles.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        old_labels = tile["label"].to_numpy()
        new_labels = merge_similar_labels(
            read(tile["content"].combine_chunks()), old_labels, threshold
        )
        return pa.table(
            {
                "a": old_labels[old_labels != new_labels],
                "b": new_labels[old_labels != new_labels],
            }
        )

    n_partitions = target_task_count(seats.sparkSession)
    tiles = (
        seats.select("tile", "label", "content")
        .repartition(n_partitions, "tile")
        .groupBy("tile")
    )
    return materialize(tiles.applyInArrow(find_edges, "a bigint, b bigint").distinct())


def propagate_labels(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each ``label`` with the smallest label reachable via the materialized ``edges``."""
    if edges.isEmpty():
        return df
    components = materialize(connected_components(edges).toDF("label", "united"))
    joined = look_up(df, components, ["label"], salt_by="node", how="left")
    return joined.withColumn("label", coalesce("united", "label")).select(df.columns)
