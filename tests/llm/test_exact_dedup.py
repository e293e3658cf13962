"""Tests for exact deduplication."""

import hashlib
import re
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, spark_partition_id, when

from fleetspan.llm import queries
from fleetspan.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm import corpus

LONG_TEXT = corpus.PROSE * 3000
TEXTS = [
    *corpus.EDGE_CASE_TEXTS,
    "a b",
    "a \t\r\nb",
    "a\nb",
    " a b",
    "A b",
    "a\u00a0b",
    LONG_TEXT,
    LONG_TEXT + ".",
]
ROWS = [
    *enumerate(TEXTS),
    (3, "x"),
    (None, "x"),
    (None, "alone"),
    (-5, LONG_TEXT.replace(" ", "  ")),
]


@cache
def content(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def colliding(text):
    return length(text) % 2


def expected_groups():
    for doc_id, text in ROWS:
        ids = [
            other_id
            for other_id, other_text in ROWS
            if content(other_text) == content(text)
        ]
        keep_id = min(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(ids), doc_id == keep_id


@pytest.mark.parametrize("digest", [sha256, colliding])
def test_groups_match_brute_force_despite_hash_collisions(spark, digest):
    docs_df = corpus.with_conflicting_columns(
        corpus.make_documents_with_ids(spark, ROWS).repartition(5)
    )
    expected = Counter(expected_groups())
    actual = (
        find_exact_duplicates(docs_df, salts=3, digest=digest).drop("digest").collect()
    )
    assert Counter(map(tuple, actual)) == expected

    deduped_df = drop_exact_duplicates(docs_df, salts=3, digest=digest)
    assert deduped_df.columns == docs_df.columns
    rows = [tuple(row[:2]) for row in deduped_df.collect()]
    assert set(rows) <= set(ROWS)
    assert sorted(content(text) for _, text in rows) == sorted(
        {content(text) for _, text in ROWS}
    )
    assert {doc_id for doc_id, _ in rows} == {keep_id for _, keep_id, _, _ in expected}


def test_null_text_hashes_as_empty_string(spark):
    assert (
        find_exact_duplicates(corpus.make_documents(spark, [None])).first().digest
        == hashlib.sha256().digest()
    )


def test_skewed_group_is_spread_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    text = when(col("id") % 3 > 0, "copy").otherwise(col("id").cast("string"))
    duplicates_df = find_exact_duplicates(
        spark.range(6000).select(col("id").alias("doc_id"), text.alias("text"))
    )
    partition_stats = (
        duplicates_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("group_size"))
        .collect()
    )
    assert max(n_rows for _, n_rows, _ in partition_stats) < 2500
    assert max(group_size for _, _, group_size in partition_stats) == 4000


def test_handles_empty_table(spark):
    docs_df = corpus.make_documents(spark, [])
    assert (
        find_exact_duplicates(docs_df).collect()
        == drop_exact_duplicates(docs_df).collect()
        == []
    )


def test_query_matches_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    corpus.assert_matches_sql(
        queries.exact_copies(spark, data_dir), queries.EXACT_COPIES_SQL, data_dir
    )


def test_duplicate_id_tie_break_is_independent_of_row_order(spark):
    rows = [(1, "a b"), (1, "a  b"), (1, "a\nb"), (2, "a\tb")]
    forward_result, reversed_result = (
        drop_exact_duplicates(
            corpus.make_documents_with_ids(spark, rows[::step])
        ).collect()
        for step in (1, -1)
    )
    assert forward_result == reversed_result and [
        row.doc_id for row in forward_result
    ] == [1]
