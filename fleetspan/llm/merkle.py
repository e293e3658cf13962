"""Merkle manifest for a corpus: a root hash over all rows and an inclusion proof for each row.

Each row is hashed into a *leaf*. The leaves of each source are sorted by id and hashed in groups of
three, level by level, into a *subroot*. The subroots, sorted by source, are hashed into the *root*.

No task holds an entire tree. Each level is split into *pages* of consecutive nodes, a task hashes
each page into one digest, and those digests form the nodes of the next *tier*. Proofs are built
top-down: each page takes its own path to the root and extends it to each of its nodes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from fleetspan.functions.frames import all_rows, preceding_rows_frame
from fleetspan.llm.batches import flat_map_rows
from fleetspan.llm.joins import salted_join
from fleetspan.llm.midstates import ARITY, ParentNode, ProofStep, Subtree, fold
from fleetspan.runtime import (
    materialize,
    create_local_df,
    repartition_across_cores,
    target_task_count,
)
from fleetspan.sources.files import exists

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TREE_OF_SUBROOTS = "*"
_PATHS_SCHEMA = (
    "page string, subroot string, above array<struct<children: string, slot: int>>"
)
_PROOFS_SCHEMA = (
    "doc_id bigint, leaf string, subroot string, siblings string, slots array<tinyint>, "
    "run_sizes array<tinyint>, folded_root string"
)
_SUMMARY_SCHEMA = "root string, fields array<string>, tiers int"


def _hash_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    def add_length_prefix(value: Column) -> Column:
        return coalesce(concat(octet_length(value), lit(":"), value), lit("-"))

    leaf = sha2(
        concat(*(add_length_prefix(col(name).cast("string")) for name in fields)), 256
    )
    source = col("source").cast("string")
    return docs.select(col("doc_id").cast("long"), source, leaf.alias("leaf"))


def _with_positions(nodes: DataFrame, *order_by: str) -> DataFrame:
    """Add each materialized node's ``position`` in its ``tree`` and the node count as ``width``.

    Uses range partitioning and per-partition sorts, so the largest tree is spread over all tasks.
    """
    partitioned = materialize(
        nodes.repartitionByRange(
            target_task_count(nodes.sparkSession), "tree", *order_by
        )
        .sortWithinPartitions("tree", *order_by)
        .withColumns(
            {"range": spark_partition_id(), "row": monotonically_increasing_id()}
        )
    )
    tree_window = Window.partitionBy("tree").orderBy("range")
    preceding_count = zeroifnull(
        F.sum(count("*")).over(preceding_rows_frame(tree_window))
    )
    offsets = partitioned.groupBy("tree", "range").agg(
        (preceding_count - F.min("row")).alias("shift"),
        F.sum(count("*")).over(all_rows(tree_window)).alias("width"),
    )
    position = (col("row") + col("shift")).alias("position")
    return partitioned.join(offsets, ["tree", "range"]).select(
        *nodes.columns, position, "width"
    )


def _assign_pages(nodes: DataFrame, tier: int, page_levels: int) -> DataFrame:
    """Add each positioned node's ``page`` and the page's minimum ``height`` (0 for a top page)."""
    page_index = floor(col("position") / ARITY**page_levels)
    return nodes.withColumns(
        {
            "page": concat_ws("/", "tree", lit(tier), page_index),
            "height": when(col("width") > ARITY**page_levels, page_levels).otherwise(0),
        }
    )


def _group_by_page(paged_nodes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per page, with its ``nodes`` sorted by position."""
    nodes = sort_array(collect_list(struct("position", "node", *extra_cols))).alias(
        "nodes"
    )
    return paged_nodes.groupBy("page", "tree", "width", "height").agg(nodes)


def _build_subtree(page: dict) -> Subtree:
    return Subtree(
        "".join(node["node"] for node in page["nodes"]).encode(), page["height"]
    )


def _hash_pages(pages: DataFrame, page_levels: int) -> DataFrame:
    """Hash each page into a materialized next-tier node with its position and ``child`` page id."""
    page_size = ARITY**page_levels

    def hash_page(page: dict) -> Iterator[tuple]:
        position = page["nodes"][0]["position"] // page_size
        width = -(-page["width"] // page_size)
        yield page["tree"], position, width, _build_subtree(page).digest, page["page"]

    schema = "tree string, position bigint, width bigint, node string, child string"
    return materialize(flat_map_rows(pages, hash_page, schema))


def _reduce_to_roots(
    nodes: DataFrame, page_levels: int, tiers: list[DataFrame]
) -> DataFrame:
    """Reduce each tree in ``nodes`` to its root, appending the intermediate pages to ``tiers``."""
    roots = nodes.filter("width = 1")
    while not (pending := nodes.filter("width > 1")).isEmpty():
        tier = len(tiers) + 1
        pages = materialize(
            _group_by_page(_assign_pages(pending, tier, page_levels), "child")
        )
        tiers.append(pages.withColumn("tier", lit(tier)))
        nodes = _hash_pages(pages, page_levels)
        roots = roots.unionByName(nodes.filter("width = 1"))
    return roots


def write_merkle_manifest(
    docs: DataFrame,
    output_dir: str,
    fields: Sequence[str] = FIELDS,
    page_levels: int = 6,
) -> MerkleManifest:
    """Write a Merkle manifest over the ``fields`` of every row to a new ``output_dir``.

    Document text is never shuffled or stored. A leaf is the hash of a row's fields, each encoded as
    ``<byte length>:<value>``, or as a dash if null. Null and empty strings therefore hash
    differently, and long texts are never truncated.

    Sources are sorted bytewise, nulls first. Null ids also sort first, rows that share an id are
    ordered by leaf hash, and duplicate rows are separate leaves. An empty table has no root. Other
    columns are ignored, regardless of name. ``page_levels`` affects only speed and memory use.
    """
    spark = docs.sparkSession
    if page_levels < 1:
        raise ValueError("a page needs at least one level")
    if exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} already exists")
    tree_key = coalesce(concat(lit("+"), F.hex("source")), lit(""))
    # A unique row id lets range partitioning split identical rows across partitions.
    key_cols = {"tree": tree_key, "copy": monotonically_increasing_id()}
    leaves = materialize(_hash_leaves(docs, fields).withColumns(key_cols))
    entries = _assign_pages(
        _with_positions(leaves, "doc_id", "leaf", "copy"), 0, page_levels
    ).drop("copy")
    entries.write.parquet(f"{output_dir}/entries")

    entries = spark.read.parquet(f"{output_dir}/entries")
    tiers = []
    page_hashes = _hash_pages(
        _group_by_page(entries.withColumnRenamed("leaf", "node")), page_levels
    )
    subroots = _reduce_to_roots(page_hashes, page_levels, tiers).select(
        lit(_TREE_OF_SUBROOTS).alias("tree"),
        col("tree").alias("source"),
        "node",
        "child",
    )
    root_df = _reduce_to_roots(
        materialize(_with_positions(subroots, "source").drop("source")),
        page_levels,
        tiers,
    )
    # Add a final page containing only the root, so that every other page has a parent.
    root_page = _group_by_page(
        _assign_pages(root_df, len(tiers) + 1, page_levels), "child"
    )
    tiers.append(root_page.withColumn("tier", lit(len(tiers) + 1)))
    reduce(DataFrame.unionByName, tiers).write.parquet(f"{output_dir}/pages")

    summary = root_df.agg(F.max("node")).first()[0], list(fields), len(tiers)
    create_local_df(spark, [summary], _SUMMARY_SCHEMA).write.parquet(
        f"{output_dir}/summary"
    )
    return MerkleManifest(spark, output_dir)


def _iter_node_paths(page: dict) -> Iterator[tuple[dict, list[ProofStep]]]:
    """Yield each node of a page with its path to the root, given the page's path in ``above``."""
    subtree = _build_subtree(page)
    page_path = [
        (ParentNode(step["children"].encode()), step["slot"]) for step in page["above"]
    ]
    return ((node, subtree.path(i) + page_path) for i, node in enumerate(page["nodes"]))


def _iter_child_paths(page: dict) -> Iterator[tuple]:
    for node, path in _iter_node_paths(page):
        subroot = node["node"] if page["tree"] == _TREE_OF_SUBROOTS else page["subroot"]
        yield node["child"], subroot, [(parent.children, slot) for parent, slot in path]


def _iter_proofs(page: dict) -> Iterator[tuple]:
    for node, path in _iter_node_paths(page):
        siblings = b"".join(
            part for parent, slot in path for part in parent.siblings[slot]
        )
        slots = [slot for _, slot in path]
        run_sizes = [len(parent.siblings) for parent, _ in path]
        folded_root = node["found"] and fold(path, node["found"].encode())
        yield node["doc_id"], node["node"], page[
            "subroot"
        ], siblings, slots, run_sizes, folded_root


class MerkleManifest:
    """A manifest written by ``write_merkle_manifest``. ``root`` is None if it is empty."""

    def __init__(self, spark: SparkSession, manifest_dir: str) -> None:
        self.root, self._fields, self._tiers = spark.read.parquet(
            f"{manifest_dir}/summary"
        ).first()
        self._entries = spark.read.parquet(f"{manifest_dir}/entries")
        self._upper_pages = spark.read.parquet(f"{manifest_dir}/pages")

    def _page_paths(self) -> DataFrame:
        """Return the ``subroot`` and the path to the root (``above``) of each non-root page."""
        root_page = self._upper_pages.filter(col("tier") == self._tiers).withColumn(
            "above", array()
        )
        paths = materialize(flat_map_rows(root_page, _iter_child_paths, _PATHS_SCHEMA))
        for tier in reversed(range(1, self._tiers)):
            pages = self._upper_pages.filter(col("tier") == tier).join(paths, "page")
            paths = paths.union(
                materialize(flat_map_rows(pages, _iter_child_paths, _PATHS_SCHEMA))
            )
        return paths

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify ``docs``, a later copy of the corpus, returning one row per manifest entry.

        ``doc_id``, ``leaf``, ``subroot`` and ``root`` come from the manifest. The inclusion proof
        consists of ``siblings`` (bottom-up, left to right), plus the node's index (``slots``) and
        its parent's child count (``run_sizes``) at each level. ``folded_root`` is the root
        recomputed from the row's leaf in ``docs``, and ``verified`` is true if it equals ``root``.

        An entry missing from ``docs`` has a null ``folded_root`` and fails verification. If several
        rows share its id, which may be null, an unchanged row is preferred, falling back to the one
        with the smallest leaf hash.
        """
        join_key = struct("doc_id").alias("key")
        current_leaves = materialize(
            _hash_leaves(docs, self._fields).select(join_key, "leaf").distinct()
        )
        leaf_lookup = current_leaves.select("leaf", col("leaf").alias("same"))
        min_leaves = current_leaves.groupBy("key").agg(F.min("leaf").alias("least"))
        entries = self._entries.withColumn("key", join_key)
        entries = materialize(
            salted_join(entries, leaf_lookup, ["leaf"], "position", "left")
        )
        entries = salted_join(
            entries, min_leaves, ["key"], "position", "left"
        ).withColumns({"node": col("leaf"), "found": coalesce("same", "least")})
        pages = _group_by_page(entries, "doc_id", "found").join(
            self._page_paths(), "page"
        )
        root = lit(self.root).cast("string")
        return flat_map_rows(
            repartition_across_cores(pages, "page"), _iter_proofs, _PROOFS_SCHEMA
        ).withColumns({"root": root, "verified": col("folded_root").eqNullSafe(root)})

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the distinct ``doc_id``, ``source`` and ``leaf`` of new or changed rows."""
        manifest_leaves = self._entries.select("leaf").distinct()
        current_leaves = _hash_leaves(docs, self._fields).distinct()
        return current_leaves.join(manifest_leaves, "leaf", "left_anti").select(
            current_leaves.columns
        )
