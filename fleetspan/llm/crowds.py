"""Exact second-stage similarity search for texts that fall into oversized LSH buckets.

Pages generated from the same template are all fairly similar, so LSH banding cannot separate them,
but their rarest shingles can. With shingles sorted by ascending frequency, two texts have no
overlap before their first shared shingle. They can therefore only reach the similarity threshold if
that shingle occurs early in both (prefix filtering, Bayardo et al., 2007), so each text only needs
to be compared within one candidate group per prefix shingle.

Groups that are still too large are split recursively using within-group frequencies. Shingles that
are common within the group then sort last and drop out of the prefix. Splitting continues as long
as it at least halves the cost.

Shingles that occur in the same texts with the same weights are merged into one *passage*, which
preserves the probability Jaccard similarity. A templated page reduces to a *profile* of a few
passages, and tiles compare these profiles instead of the full texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from fleetspan.functions.frames import all_rows, rows_so_far
from fleetspan.llm import tiles
from fleetspan.llm.batches import apply_sliced, lengths_to_offsets
from fleetspan.llm.joins import with_group_aggregates, look_up
from fleetspan.llm.probminhash import (
    Shingles,
    SimilaritySettings,
    can_reach_threshold,
    shingles_of,
)
from fleetspan.runtime import materialize


def _explode_shingles(texts_df: DataFrame, width: int) -> DataFrame:
    def compute_weighted_shingles(texts: pa.Array) -> pa.ListArray:
        hashes, weights = zip(*shingles_of(texts, width))
        columns = [np.concatenate(hashes).view(np.int64), np.concatenate(weights)]
        entries = pa.StructArray.from_arrays(columns, ["part", "weight"])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, hashes))), entries
        )

    schema = "array<struct<part: bigint, weight: double>>"
    shingled_df = texts_df.withColumn(
        "parts", apply_sliced(lambda: compute_weighted_shingles, col("text"), schema)
    )
    return shingled_df.select(
        lit(0).alias("group"), "node", "label", "met", inline("parts")
    )


def _find_shared_passages(parts_df: DataFrame) -> DataFrame:
    """Return the passages that each member shares with a differently labelled member of its group.

    ``parts_df`` holds the ``weight`` of each ``part`` of each member. A part must not occur in more
    than one group. Each passage is identified by its smallest ``part``. ``rest`` is the cumulative
    weight of the passage and all of the member's more frequent passages.
    """
    passages = materialize(
        parts_df.groupBy("part")
        .agg(
            (F.min("label") < F.max("label")).alias("is_shared"),
            count("*").alias("holders"),
            bit_xor(xxhash64("group", "node", "weight")).alias("occurrences"),
        )
        .filter("is_shared")
        .groupBy("occurrences", "holders")
        .agg(F.min("part").alias("part"), count("*").alias("parts"))
        .drop("occurrences")
    )
    frequency_window = Window.partitionBy("group", "node").orderBy(
        desc("holders"), "part"
    )
    return (
        look_up(parts_df, passages, ["part"], salt_by="node")
        .withColumn("weight", col("weight") * col("parts"))
        .select(
            *parts_df.drop("group").columns,
            F.sum("weight").over(rows_so_far(frequency_window)).alias("rest"),
            count("*").over(all_rows(frequency_window)).alias("n_passages"),
        )
    )


def _prefix_groups(
    passages: DataFrame, settings: SimilaritySettings
) -> tuple[DataFrame, float]:
    """Group members by each passage that could be the first they share with a similar text."""
    prefix_df = materialize(
        passages.filter(
            can_reach_threshold(col("rest"), lit(1.0), settings.threshold)
        ).select(col("part").alias("group"), *tiles.MEMBER[1:], "rest")
    )
    members_df = with_group_aggregates(
        prefix_df, "group", salt_by="node", most=F.max("rest")
    ).filter(can_reach_threshold(col("rest"), col("most"), settings.threshold))
    return tiles.plan_group_blocks(
        materialize(members_df.select(tiles.MEMBER)), settings.block_load
    )


def _profiles_to_shingles(profiles: pa.ListArray) -> list[Shingles]:
    split_indices = profiles.value_lengths().to_numpy().cumsum()[:-1]
    columns = (
        np.split(column.to_numpy(), split_indices)
        for column in profiles.flatten().flatten()
    )
    return list(map(Shingles, *columns))


def find_large_group_edges(
    texts_df: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return materialized edges connecting the labels of all similar texts, with no false negatives.

    ``texts_df`` must be materialized and have a unique ``node``, plus ``label``, ``met`` and ``text``.
    """
    passages = materialize(
        _find_shared_passages(
            _explode_shingles(texts_df, settings.shingle_words)
        ).withColumn("load", col("n_passages") + tiles.LOAD_PER_TEXT)
    )
    profiles = passages.groupBy("node").agg(
        sort_array(collect_list(struct("part", "weight"))).alias("content")
    )

    def find_edges(assignments_df: DataFrame) -> DataFrame:
        return tiles.links_in(
            assignments_df.join(profiles, "node"),
            _profiles_to_shingles,
            settings.threshold,
        )

    is_large = col("other_blocks") > tiles.MAX_SEATS
    members_df, _ = _prefix_groups(passages, settings)
    small_df = members_df.filter(~is_large)
    large_df = members_df.filter(is_large)
    while cost := large_df.agg(
        F.sum(tiles.replication_factor() * col("load").cast("double"))
    ).first()[0]:
        parts_df = large_df.select(tiles.MEMBER).join(
            passages.select("node", "part", "weight"), "node"
        )
        group_passages_df = _find_shared_passages(
            parts_df.withColumn("part", xxhash64("group", "part"))
        )
        members_df, split_cost = _prefix_groups(group_passages_df, settings)
        if split_cost > cost / 2:
            # Groups that do not split well are often a single connected component. Comparing with
            # the first block then merges most members into the main label, whose pairs are skipped.
            initial_edges_df = find_edges(
                tiles.assign_tiles(large_df, first_block_only=True)
            )
            relabelled_df = materialize(
                tiles.propagate_labels(large_df.select(tiles.MEMBER), initial_edges_df)
            )
            remaining_df, _ = tiles.plan_group_blocks(
                relabelled_df, settings.block_load
            )
            return initial_edges_df.union(
                find_edges(tiles.assign_tiles(small_df.unionByName(remaining_df)))
            )
        small_df = small_df.unionByName(members_df.filter(~is_large))
        large_df = members_df.filter(is_large)
    return find_edges(tiles.assign_tiles(small_df))
