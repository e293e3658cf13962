"""Tests for the k2-treap index and BM25 ranking. All texts are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from fleetspan.llm import queries
from fleetspan.llm.item_blocks import split_into_blocks
from fleetspan.llm.k2_treap import TopKHits, Treap
from fleetspan.llm.search import build_index, search, store_index
from fleetspan.runtime import new_scratch_path, create_local_df
from tests.llm import corpus

ITEM_SCHEMA = "item_id string, text string"


def reference_ranking(docs, items, k):
    term_counts = [(doc_id, Counter(corpus.terms(text))) for doc_id, text in docs]
    term_counts = [(doc_id, counts) for doc_id, counts in term_counts if counts]
    num_docs = len(term_counts)
    total_terms = sum(counts.total() for _, counts in term_counts)
    doc_freq = Counter(term for _, counts in term_counts for term in counts)

    def bm25_score(terms, counts):
        length_norm = 75 + 25 * counts.total() * num_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + 12 * length_norm))
            for term in terms
        )

    for item_id in {item_id for item_id, _ in items}:
        terms = [
            term
            for i, text in set(items)
            if i == item_id
            for term in corpus.terms(text)
        ]
        scores = sorted(
            (-bm25_score(terms, c), doc_id)
            for doc_id, c in term_counts
            if doc_id is not None
        )
        for rank, (negated_score, doc_id) in enumerate(scores[:k], 1):
            if negated_score:
                yield item_id, rank, doc_id, -negated_score


@pytest.mark.parametrize("seed", range(30))
def test_deserialized_treap_top_k_matches_dense_matrix(seed):
    rng = np.random.default_rng(seed)
    shape = rng.integers(1, 2 + 4 * seed, 2)
    matrix = rng.integers(1, 4 + seed**3, shape) * (rng.random(shape) < rng.random())
    matrix[-1, -1] = 1
    original = Treap.of_points(*matrix.nonzero(), matrix[matrix.nonzero()])
    treap = Treap.from_parts(original.side, original.to_parts())
    assert (
        len(treap.drops) == np.count_nonzero(matrix) and treap.drops[0] == matrix.max()
    )

    weights = rng.integers(0, 5, (6, shape[0])) * (rng.random((6, shape[0])) < 0.3)
    top_k = TopKHits(6, k=3)
    treap.search(
        *weights.nonzero(), weights[weights.nonzero()], np.arange(shape[1]), top_k
    )
    expected = [
        (query, scores[column], column)
        for query, scores in enumerate(weights @ matrix)
        for column in np.argsort(-scores, kind="stable")[:3]
        if scores[column]
    ]
    assert list(zip(*top_k.hits)) == expected


def test_prunes_ranges_that_cannot_reach_top_k(monkeypatch):
    matrix = np.ones((4, 4096), np.int64)
    matrix[:, 1234] = 50
    expanded_counts = []
    original_halves = Treap._halves
    monkeypatch.setattr(
        Treap,
        "_halves",
        lambda *args: expanded_counts.append(len(args[1].query))
        or original_halves(*args),
    )
    treap = Treap.of_points(*matrix.nonzero(), matrix.ravel())
    top_k = TopKHits(1, k=1)
    treap.search(
        np.zeros(4, int), np.arange(4), np.ones(4, int), np.arange(4096), top_k
    )
    assert list(zip(*top_k.hits)) == [(0, 200, 1234)]
    assert sum(expanded_counts) < 4096 / 10


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(1 << 22, 1 << 20), (900, 12_000)]
)
def test_edge_case_ranking_matches_reference_across_shards_and_blocks(
    spark, shard_bytes, block_bytes
):
    rng = random.Random(1)
    vocabulary = [*corpus.words(1, 60), "École", "école", "CAFÉ", "x"]

    def make_text(length):
        return ", ".join(
            rng.choices(vocabulary, range(1, len(vocabulary) + 1), k=length)
        )

    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(make_text(rng.randrange(60)) for _ in range(150)),
        make_text(100_000),
    ]
    docs = [
        *zip(rng.sample(range(-99, 999), len(texts)), texts),
        (None, "x x"),
        (None, "lone"),
    ]
    docs += [
        *((5000 - i, "a tie") for i in range(30)),
        (2**63 - 1, "twice"),
        (2**63 - 1, "twice"),
    ]
    items = [
        (str(i), text)
        for i, text in enumerate([*corpus.EDGE_CASE_TEXTS, *map(make_text, range(12))])
    ]
    items += [("tie", "TIE"), ("tie", "TIE"), (None, "twice"), (None, "lone x")]
    items.append(("long", make_text(2000)))

    index = build_index(
        corpus.with_conflicting_columns(corpus.make_documents_with_ids(spark, docs)),
        shard_bytes=shard_bytes,
    )
    assert "Exchange" not in corpus.get_physical_plan(index)
    stored_index = store_index(index, new_scratch_path(spark, "index"))
    hits_df = search(
        stored_index, create_local_df(spark, items, ITEM_SCHEMA), 7, block_bytes
    )
    assert Counter(map(tuple, hits_df.collect())) == Counter(
        reference_ranking(docs, items, 7)
    )


def test_blocks_are_size_bounded_and_do_not_split_items(spark):
    items_df = create_local_df(
        spark, [(str(i // 2), "word " * (i % 9)) for i in range(200)], ITEM_SCHEMA
    )
    blocks = [block.collect() for block in split_into_blocks(items_df, 6000)]
    assert len(blocks) > 2 and sum(map(len, blocks)) == 200
    assert sum(len({row.item_id for row in block}) for block in blocks) == 100
    assert all(
        sum(len(row.text) + 64 for row in block) < 6000 + 250 for block in blocks
    )


def test_empty_tables(spark):
    items_df = create_local_df(spark, [("a", "x")], ITEM_SCHEMA)
    for texts, query_df in (
        ([], items_df),
        ([None, "?"], items_df),
        (["x", "y"], items_df.limit(0)),
    ):
        assert (
            search(build_index(corpus.make_documents(spark, texts)), query_df).collect()
            == []
        )


def test_query_matches_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    ranked_df = queries.ranked_documents(spark, data_dir)
    corpus.assert_matches_sql(ranked_df, queries.RANKED_DOCUMENTS_SQL, data_dir)
