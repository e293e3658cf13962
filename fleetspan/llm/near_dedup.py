"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

Texts whose signatures match in a band share a *bucket*. Two such texts are connected by an edge if
their exact probability Jaccard similarity meets the threshold, and each connected component is a
cluster. Candidate pairs are never materialized. Instead, texts are compared in *tiles* of bounded
size, and each tile emits only the labels it merged:

1. Texts with identical shingles are deduplicated to a single representative.
2. Each text is assigned the most central text in its buckets as its leader, and is compared with
   that leader and some of its other followers. This connects a group of near-duplicates of any
   size in linear work.
3. Buckets that still span several clusters are compared exhaustively, skipping pairs within their
   largest cluster, provided that each text only needs to be replicated a few times.
4. Texts in the remaining buckets fall back to the exact search in ``crowds``, so every pair that
   shares a bucket is resolved.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    ceil,
    col,
    count,
    explode,
    least,
    max_by,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from fleetspan.llm import tiles
from fleetspan.llm.batches import apply_sliced, sanitize_text
from fleetspan.llm.crowds import find_large_group_edges
from fleetspan.llm.joins import (
    broadcast_if_small,
    with_group_aggregates,
    look_up,
    salted_join,
)
from fleetspan.llm.probminhash import (
    SimilaritySettings,
    compute_band_keys,
    shingles_of,
    compute_signatures,
)
from fleetspan.runtime import materialize

_TEXTS_PER_ROUND = 64

# Also matches duplicates with one word in ten changed, which five-word shingles miss.
PARAPHRASE_SETTINGS = SimilaritySettings(
    threshold=0.5, shingle_words=3, bands=64, band_size=3
)


def _compute_sketches(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return each row's ``doc_id``, weighted-shingle ``fingerprint``, ``load`` and ``buckets``."""

    def sketch_batch(texts: pa.Array) -> pa.StructArray:
        shingles = shingles_of(texts, settings.shingle_words)
        signatures = [
            compute_signatures(
                shingles[start : start + _TEXTS_PER_ROUND],
                settings.bands * settings.band_size,
            )
            for start in range(0, len(texts), _TEXTS_PER_ROUND)
        ]
        band_keys = compute_band_keys(np.concatenate(signatures), settings.bands)
        columns = [
            pa.array(
                [
                    xxh3_128_digest(s.hashes.tobytes() + s.weights.tobytes())
                    for s in shingles
                ]
            ),
            pa.array([len(s.hashes) for s in shingles]),
            pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * settings.bands, band_keys.ravel()
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["fingerprint", "load", "buckets"])

    schema = "fingerprint binary, load bigint, buckets array<bigint>"
    return (
        docs.filter(col("doc_id").isNotNull())
        .select(
            "doc_id",
            apply_sliced(lambda: sketch_batch, sanitize_text(), schema).alias("sketch"),
        )
        .select("doc_id", "sketch.*")
        .withColumn("load", col("load") + tiles.LOAD_PER_TEXT)
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one node, with the member count as ``size``."""
    entries = nodes.select("node", "load", explode("buckets").alias("bucket"))
    members = with_group_aggregates(
        entries,
        "bucket",
        salt_by="node",
        having=col("size") > 1,
        size=count("*"),
        members=bit_xor(xxhash64("node")),
    )
    # Near-duplicates share many buckets. Key each by its member hash to deduplicate identical ones.
    return members.select(
        col("members").alias("bucket"), "node", "load", "size"
    ).distinct()


def _assign_follower_tiles(
    members: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Assign each node a ``leader`` and a ``tile`` among that leader's followers.

    Leaders are ranked by total bucket size, which favors the original over its edited copies.
    """
    total_bucket_size = F.sum("size").over(Window.partitionBy("node"))
    ranked = members.withColumn("rank", struct(-total_bucket_size, "node"))
    followers = (
        with_group_aggregates(ranked, "bucket", salt_by="node", best=F.min("rank"))
        .groupBy("node")
        .agg(F.min("best")["node"].alias("leader"), F.max("load").alias("load"))
    )
    num_blocks = ceil(F.sum("load") / settings.block_load)
    tile = xxhash64("leader", pmod(xxhash64("leader", "node"), col("blocks")))
    with_block_counts = with_group_aggregates(
        followers, "leader", salt_by="node", blocks=num_blocks
    )
    return with_block_counts.select("node", "leader", tile.alias("tile"))


def _replicate_leaders_to_tiles(texts: DataFrame) -> DataFrame:
    """Keep each text in its assigned tile and replicate each leader to its followers' tiles."""
    missing_leaders = (
        texts.groupBy("tile", "leader")
        .agg(bool_or(col("node") == col("leader")).alias("is_home"))
        .filter(~col("is_home"))
        .select("tile", col("leader").alias("node"))
    )
    replicas = salted_join(
        missing_leaders, texts.select("node", "text"), ["node"], salt_by="tile"
    )
    return replicas.union(texts.select(replicas.columns)).withColumnRenamed(
        "node", "label"
    )


def _find_edges_in_tiles(
    tiled_texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    shingle_fn = partial(shingles_of, width=settings.shingle_words)
    return tiles.links_in(
        tiled_texts.withColumnRenamed("text", "content"), shingle_fn, settings.threshold
    )


def _find_edges_in_buckets(
    members: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return edges connecting the labels of all similar texts that share a planned bucket."""
    replica_count = F.sum(tiles.replication_factor()).over(Window.partitionBy("node"))
    large_groups = materialize(
        members.select("group", (replica_count > tiles.MAX_SEATS).alias("is_crowded"))
        .filter("is_crowded")
        .distinct()
    )
    flagged = look_up(members, large_groups, ["group"], salt_by="node", how="left")
    tile_assignments = tiles.assign_tiles(flagged.filter("is_crowded IS NULL"))
    edges = _find_edges_in_tiles(tile_assignments.join(texts, "node"), settings)
    if large_groups.isEmpty():
        return edges
    large_group_texts = (
        flagged.filter("is_crowded")
        .select("node", "label", "met")
        .distinct()
        .join(texts, "node")
    )
    # Include the text in the node key so that different texts with the same id stay distinct.
    rekeyed = materialize(
        large_group_texts.withColumn("node", xxhash64("node", "text"))
    )
    return edges.union(find_large_group_edges(rekeyed, settings))


def _compute_component_labels(
    docs: DataFrame,
    nodes: DataFrame,
    settings: SimilaritySettings,
    has_duplicate_ids: bool,
) -> DataFrame:
    """Label each ``node`` that shares a bucket with the smallest node in its connected component."""
    members = materialize(_find_candidate_buckets(nodes))
    assignments = materialize(_assign_follower_tiles(members, settings))
    texts = docs.select(
        col("doc_id").cast("long").alias("node"), sanitize_text().alias("text")
    )
    followers = texts.join(broadcast_if_small(assignments), "node")
    followers = materialize(followers.distinct() if has_duplicate_ids else followers)

    initial_labels = assignments.select(
        "node", col("node").alias("label"), col("tile").alias("met")
    )
    labels = materialize(
        tiles.propagate_labels(
            initial_labels,
            _find_edges_in_tiles(_replicate_leaders_to_tiles(followers), settings),
        )
    )

    buckets = materialize(
        members.withColumnRenamed("bucket", "group").join(labels, "node")
    )
    unresolved, cost = tiles.plan_group_blocks(buckets, settings.block_load)
    if cost:
        edges = _find_edges_in_buckets(
            unresolved, followers.select("node", "text"), settings
        )
        labels = tiles.propagate_labels(labels, edges)
    return labels.select("node", "label")


def find_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near-duplicate documents, returning one row per integer ``doc_id``.

    ``class_id`` is the smallest id in the cluster, and ``kept`` is true for that document. Rows that
    share an id count as one document of ``n_rows`` rows, which gets the smallest ``class_id`` among
    their texts. Rows with a null id are omitted.

    Texts are never truncated. A text shorter than the shingle size is a single shingle, and null
    and empty texts form one cluster. Other columns are ignored, regardless of name.
    """
    sketches = materialize(_compute_sketches(docs, settings))
    nodes = materialize(
        sketches.groupBy("fingerprint", "load", "buckets").agg(
            F.min("doc_id").cast("long").alias("node")
        )
    )
    has_duplicate_ids = (
        not sketches.groupBy("doc_id").count().filter(col("count") > 1).isEmpty()
    )
    clusters = nodes.join(
        _compute_component_labels(docs, nodes, settings, has_duplicate_ids),
        "node",
        "left",
    ).select("fingerprint", least("label", "node").alias("class_id"))
    return (
        salted_join(
            sketches.select("doc_id", "fingerprint"),
            clusters,
            ["fingerprint"],
            "doc_id",
        )
        .groupBy("doc_id")
        .agg(F.min("class_id").alias("class_id"), count("*").alias("n_rows"))
        .select(
            "doc_id",
            "class_id",
            (col("doc_id") == col("class_id")).alias("kept"),
            "n_rows",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one unchanged row per ``find_near_duplicates`` cluster, plus all rows with a null id.

    If several rows share the retained id, one whose text sorts last is kept, so an empty text is
    never chosen over a non-empty one.
    """
    duplicate_ids = materialize(
        find_near_duplicates(docs, settings)
        .filter(~col("kept") | (col("n_rows") > 1))
        .select("doc_id", "kept")
    )
    keyed_docs = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    if not (multi_row_ids := duplicate_ids.filter("kept")).isEmpty():
        rows_by_id = keyed_docs.join(multi_row_ids, "doc_id", "left_semi").groupBy(
            "doc_id"
        )
        deduplicated = deduplicated.union(
            rows_by_id.agg(max_by("row", struct("row.text")))
        )
    return deduplicated.select("row.*")
