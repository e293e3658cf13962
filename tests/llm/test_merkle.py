"""Tests for Merkle manifests, inclusion proofs and tamper detection. Text edits are synthetic."""

import io
from collections import Counter

import pytest
from pyspark.sql.functions import input_file_name

from fleetspan.llm import queries
from fleetspan.llm.merkle import MerkleManifest, write_merkle_manifest
from fleetspan.llm.midstates import ParentNode, Subtree, fold
from fleetspan.runtime import create_local_df
from tests.llm import by_hand, corpus

DOCUMENT_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def table(spark, rows):
    return corpus.with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA).coalesce(2)
    )


def iter_proof_siblings(row):
    siblings = io.StringIO(row.siblings)
    for slot, size in zip(row.slots, row.run_sizes):
        yield siblings.read(64 * slot), siblings.read(64 * (size - slot - 1))


def test_fold_resumes_from_midstate_without_rereading_left_siblings():
    a, b, c, replacement = (by_hand.sha256(name).encode() for name in "abcd")
    parent = ParentNode(a + b + c)
    parent.children, parent.siblings = None, [
        (None, right) for _, right in parent.siblings
    ]
    for _ in range(2):
        for slot, children in enumerate(
            (replacement + b + c, a + replacement + c, a + b + replacement)
        ):
            assert parent.fold(slot, replacement) == ParentNode(children).digest


@pytest.mark.parametrize("size", [1, 2, 3, 4, 9, 10, 28])
def test_fold_with_replaced_leaf_matches_rebuilt_tree(size):
    nodes = [by_hand.sha256(str(i)).encode() for i in range(size)]
    replacement = b"0" * 64
    tree = Subtree(b"".join(nodes))
    for index in range(size):
        rebuilt = Subtree(b"".join([*nodes[:index], replacement, *nodes[index + 1 :]]))
        assert fold(tree.path(index), replacement) == rebuilt.digest


def test_multi_tier_manifest_matches_reference_on_edge_cases(spark, tmp_path):
    rows_per_source = {
        None: 4,
        "": 1,
        "a": 28,
        "a/0": 9,
        "B": 2,
        "*": 3,
        "￿": 1,
        "\U0001f600": 10,
    }
    sources = [source for source, size in rows_per_source.items() for _ in range(size)]
    texts = [*corpus.EDGE_CASE_TEXTS, corpus.PROSE * 3000]
    rows = [
        (40 - 7 * i, s, None, i, texts[i % len(texts)]) for i, s in enumerate(sources)
    ]
    rows += [(None, "a", "en", None, "x"), *[(99, "a", "", 0, text) for text in "yyz"]]

    def tamper_row(row):
        return (
            (*row[:-1], f"{row[-1]}!")
            if row[0] is not None and row[0] % 2 == 0
            else row
        )

    write_merkle_manifest(table(spark, rows), str(tmp_path / "manifest"), page_levels=1)
    manifest = MerkleManifest(spark, str(tmp_path / "manifest"))
    results = manifest.verify(table(spark, map(tamper_row, reversed(rows)))).collect()
    assert all(
        by_hand.compute_root_from_proof(row.leaf, iter_proof_siblings(row))
        == manifest.root
        for row in results
    )
    assert Counter(
        (
            *row[:3],
            row.root,
            by_hand.sha256(row.siblings),
            row.folded_root,
            row.verified,
        )
        for row in results
    ) == Counter(by_hand.manifest_audit(rows, tamper_row))


def test_detects_missing_moved_and_new_rows(spark, tmp_path):
    rows = [
        (i, "web", "en", 0, text)
        for i, text in enumerate(("kept", "lost", "moved", None))
    ]
    manifest = write_merkle_manifest(table(spark, rows), str(tmp_path / "manifest"))
    modified_df = table(
        spark,
        [
            rows[0],
            (2, "books", "en", 0, "moved"),
            (3, "web", "en", 0, ""),
            (4, "web", "en", 0, ""),
        ],
    )
    results = corpus.collect_by_id(manifest.verify(modified_df))
    assert [results[i].verified for i in range(4)] == [True, False, False, False]
    assert [i for i, row in results.items() if row.folded_root is None] == [1]
    assert set(corpus.collect_by_id(manifest.unlisted(modified_df))) == {2, 3, 4}
    with pytest.raises(FileExistsError):
        write_merkle_manifest(modified_df, str(tmp_path / "manifest"))


def test_single_leaf_is_root_and_empty_table_has_no_root(spark):
    rows = [(1, "web", "en", 1, "x")]
    docs = table(spark, rows)
    (result,) = queries.manifest_audit(docs, docs).collect()
    assert [tuple(result)] == by_hand.manifest_audit(
        rows
    ) and result.root == result.leaf
    assert queries.manifest_audit(docs.limit(0), docs).collect() == []


def test_identical_rows_from_one_source_do_not_skew_partitions(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.enabled", "false")
    rows = [(1, "web", "en", 1, "x")] * 4000
    manifest = write_merkle_manifest(table(spark, rows), str(tmp_path / "manifest"))
    assert manifest.root == by_hand.manifest_audit(rows)[0][3]
    entries_df = spark.read.parquet(str(tmp_path / "manifest/entries"))
    rows_per_file = (
        entries_df.select(input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .collect()
    )
    assert max(row_count for _, row_count in rows_per_file) < 1500
