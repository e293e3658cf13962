"""Exact deduplication that is robust to data skew and hash collisions.

Duplicates are aggregated in three stages, each grouping on the full text as well as its digest:

1. each task partially aggregates its own partition before the shuffle;
2. the partial results are aggregated in ``salts`` groups per digest;
3. the salted groups are merged into a single result.

Regardless of how many duplicates a text has, a stage 2 task receives at most one row from each of a
fraction of the input partitions, and a stage 3 task receives at most ``salts`` rows for that text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from fleetspan.llm.batches import sanitize_text
from fleetspan.llm.joins import salted_join
from fleetspan.runtime import materialize

NUM_SALTS = 256

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_UNNORMALIZED_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

DigestFunction = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of ``content`` as 32 raw bytes."""
    return unhex(sha2(content, 256))


def _with_normalized_content(
    docs_df: DataFrame, digest: DigestFunction, *extra_cols: Column
) -> DataFrame:
    content = regexp_replace(
        sanitize_text(), _UNNORMALIZED_WHITESPACE_PATTERN, " "
    ).alias("content")
    return docs_df.select("doc_id", content, *extra_cols).withColumn(
        "digest", digest(col("content"))
    )


def _aggregate_by_content(df: DataFrame, salts: int, *agg_exprs: Column) -> DataFrame:
    """Aggregate to one row per content. ``agg_exprs`` must be able to re-aggregate their own output.

    All rows in a partition share a salt, so partial aggregation emits one row per content.
    """
    return (
        df.withColumn("salt", spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(*agg_exprs)
        .groupBy("digest", "content")
        .agg(*agg_exprs)
    )


def find_exact_duplicates(
    docs_df: DataFrame, salts: int = NUM_SALTS, digest: DigestFunction = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text ``digest`` for each row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a
    single space. Null and empty texts form one group. ``keep_id`` is the smallest id in the group,
    and is null only if all of its ids are null. Fully identical rows are each counted and produce
    identical output rows. Long texts are compared in full. Other columns are ignored and cannot
    cause name conflicts.
    """
    normalized_df = _with_normalized_content(
        docs_df, digest, lit(1).alias("group_size")
    )
    groups_df = _aggregate_by_content(
        normalized_df,
        salts,
        F.min("doc_id").alias("doc_id"),
        F.sum("group_size").alias("group_size"),
    ).withColumnRenamed("doc_id", "keep_id")

    # If there are no hash collisions, the digest alone can serve as the join key.
    digests_df = materialize(groups_df.drop("content"))
    if digests_df.groupBy("digest").count().filter(col("count") > 1).isEmpty():
        members_df = materialize(normalized_df.select("doc_id", "digest"))
        joined_df = salted_join(members_df, digests_df, ["digest"], salt_by="doc_id")
    else:
        members_df = normalized_df.drop("group_size")
        joined_df = salted_join(
            members_df, groups_df, ["digest", "content"], salt_by="doc_id"
        )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return joined_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs_df: DataFrame, salts: int = NUM_SALTS, digest: DigestFunction = sha256
) -> DataFrame:
    """Return exactly one unchanged ``kept`` row from each ``find_exact_duplicates`` group.

    If rows with the kept id differ in whitespace, a hash of the text breaks the tie independently
    of row order. The full row is carried through the aggregation, so this needs one scan and no join.
    """
    normalized_df = _with_normalized_content(docs_df, digest, struct("*").alias("row"))
    sort_key = struct(col("row.doc_id").isNull(), "row.doc_id", xxhash64("row.text"))
    return _aggregate_by_content(
        normalized_df, salts, min_by("row", sort_key).alias("row")
    ).select("row.*")
