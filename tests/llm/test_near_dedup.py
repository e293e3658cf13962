"""Tests for ProbMinHash signatures, exact similarity and near-duplicate clustering."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fleetspan.llm import crowds, joins, queries, tiles
from fleetspan.llm.near_dedup import (
    PARAPHRASE_SETTINGS,
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from fleetspan.llm.probminhash import (
    can_reach_threshold,
    merge_similar_labels,
    probability_jaccard,
    shingles_of,
    compute_signatures,
)
from tests.llm import corpus


def weights_by_hand(text):
    text = (text or "").lower()
    words = re.findall(corpus.TERM_PATTERN, text) or ["".join(text.split())]
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(x, y):
    weight_pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        n / sum(m * max(u / a, v / b) for (u, v), m in weight_pair_counts.items())
        for (a, b), n in weight_pair_counts.items()
        if a and b
    )


def reference_classes(texts):
    weights = {i: weights_by_hand(text) for i, text in texts.items()}
    labels = {i: i for i in texts}
    for a, b in combinations(texts, 2):
        low, high = sorted((labels[a], labels[b]))
        if low != high and not weights[a].keys().isdisjoint(weights[b]):
            if reference_similarity(weights[a], weights[b]) >= 0.8 - 1e-9:
                labels = {
                    i: low if label == high else label for i, label in labels.items()
                }
    return labels


def apply_random_edits(words, rng, num_edits):
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"edit{rng.random()}" if i in positions else word
        for i, word in enumerate(words)
    ]


def make_near_duplicate_corpus():
    """Build near-threshold variants, a chain of edits, texts sharing a passage, and edge cases."""
    rng = random.Random(2)
    base = corpus.words(1, 120)
    passage = corpus.words(2, 100)
    chain = [corpus.words(3, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    texts = [
        *(apply_random_edits(base, rng, rng.choice((1, 2, 2, 3))) for _ in range(80)),
        *chain,
        *(passage + corpus.words(10 + i, 5 + i) for i in range(40)),
        *(base[:20] * n + passage[:30] for n in range(1, 6)),
    ]
    texts = [*map(" ".join, texts), *corpus.EDGE_CASE_TEXTS, "X", "two Spaces and tabs"]
    return dict(enumerate(rng.sample(texts, len(texts))))


def test_signature_match_rate_approximates_exact_similarity():
    base = corpus.words(1, 60)
    texts = [
        " ".join(words) for words in (base, base[:45], base[:12] * 9 + base, base[:6])
    ]
    shingles = shingles_of(pa.array(texts), 5)
    signatures = compute_signatures(shingles, 4096)
    assert (compute_signatures(shingles[1:2], 4096) == signatures[1]).all()
    for a, b in combinations(range(len(texts)), 2):
        expected = reference_similarity(
            weights_by_hand(texts[a]), weights_by_hand(texts[b])
        )
        _, indices_a, indices_b = np.intersect1d(
            shingles[a].hashes, shingles[b].hashes, return_indices=True
        )
        exact = probability_jaccard(
            shingles[a].weights[indices_a], shingles[b].weights[indices_b]
        )
        assert exact == pytest.approx(expected)
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.025
        )


def test_similarity_threshold_is_inclusive():
    words = corpus.words(1, 104)
    for length, labels in ((84, [0, 0]), (83, [0, 1])):
        shingles = shingles_of(pa.array([" ".join(words), " ".join(words[:length])]), 5)
        assert merge_similar_labels(shingles, np.arange(2), 0.8).tolist() == labels


def test_shared_weight_bound_has_no_false_negatives():
    rng = random.Random(3)
    vocabulary = corpus.words(1, 2)
    for _ in range(200):
        texts = (
            " ".join(rng.choices(vocabulary, k=rng.randint(30, 200))) for _ in "xy"
        )
        x, y = map(weights_by_hand, texts)
        a, b = (
            sum(w[s] for s in x.keys() & y.keys()) / sum(w.values()) for w in (x, y)
        )
        assert can_reach_threshold(a, b, reference_similarity(x, y))


@pytest.mark.parametrize("block_load", [700, 5_000, 60_000])
def test_clusters_match_reference_for_any_tile_size(spark, block_load):
    texts = make_near_duplicate_corpus()
    clusters_df = find_near_duplicates(
        corpus.make_documents_with_ids(spark, texts.items()),
        SimilaritySettings(block_load=block_load),
    )
    assert {
        i: row.class_id for i, row in corpus.collect_by_id(clusters_df).items()
    } == reference_classes(texts)


@pytest.fixture
def seated(monkeypatch):
    """Record the number of tile assignments in each comparison round."""
    counts, original_links_in = [], tiles.links_in

    def spy_links_in(assignments_df, *args):
        counts.append(assignments_df.count())
        return original_links_in(assignments_df, *args)

    monkeypatch.setattr(tiles, "links_in", spy_links_in)
    return counts


def test_texts_sharing_only_one_passage_are_not_compared(spark, seated):
    passage, num_pairs = corpus.words(1, 150), 400
    rows = [
        (
            2 * i + variant,
            " ".join([*passage, *corpus.words(10 + i, 30), *["again"] * variant]),
        )
        for i in range(num_pairs)
        for variant in (0, 1)
    ]
    clusters_df = find_near_duplicates(
        corpus.make_documents_with_ids(spark, rows),
        SimilaritySettings(block_load=5_000),
    )
    assert {row.doc_id: row.class_id for row in clusters_df.collect()} == {
        i: i - i % 2 for i, _ in rows
    }
    assert sum(seated) < 5 * len(rows)


def make_templated_pages(count, passage_words, num_blocks, blocks_per_page):
    """Build pages from one shared passage and a few shared blocks, with no unique content."""
    rng = random.Random(5)
    passage = " ".join(corpus.words(1, passage_words))
    shared_blocks = [" ".join(corpus.words(10 + i, 20)) for i in range(num_blocks)]
    return [
        " ".join([passage, *rng.sample(shared_blocks, blocks_per_page)])
        for _ in range(count)
    ]


def test_tile_assignments_scale_roughly_linearly_with_templated_pages(spark, seated):
    totals = []
    for count in (1500, 3000, 6000):
        seated.clear()
        pages_df = corpus.make_documents(
            spark, make_templated_pages(count, 700, 300, 10)
        ).repartition(8)
        assert find_near_duplicates(pages_df).filter("NOT kept").isEmpty()
        totals.append(sum(seated))
    assert totals[1] < 2.5 * totals[0] and totals[2] < 2.5 * totals[1]


def test_repeatedly_split_oversized_buckets_match_reference(spark, monkeypatch):
    splits = []
    original_prefix_groups = crowds._prefix_groups
    monkeypatch.setattr(
        crowds,
        "_prefix_groups",
        lambda *args: splits.append(1) or original_prefix_groups(*args),
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    pages = [page.split() for page in make_templated_pages(400, 120, 40, 4)]
    reordered = [
        [*page[:120], *page[160:], *page[120:160], *page[-6:] * 2]
        for page in pages[:100]
    ]
    texts = dict(enumerate(map(" ".join, pages + reordered)))
    rows = [*texts.items(), (7, texts[7])]
    results = corpus.collect_by_id(
        find_near_duplicates(
            corpus.make_documents_with_ids(spark, rows),
            SimilaritySettings(block_load=300),
        )
    )
    expected = reference_classes(texts)
    assert {i: row.class_id for i, row in results.items()} == expected
    assert len(splits) > 1 and 300 < len(set(expected.values())) < 450


@pytest.mark.parametrize(
    ("settings", "share"), [(SimilaritySettings(), 0.015), (PARAPHRASE_SETTINGS, 0.1)]
)
def test_detects_edited_copies_without_false_positives(spark, settings, share):
    rng, texts = random.Random(4), []
    for seed in range(100):
        words = corpus.words(seed, rng.randint(150, 800))
        edited = [
            *apply_random_edits(words, rng, round(share * len(words))),
            "Share",
            "this",
            "page",
        ]
        reformatted = (
            rng.choice((word, word, f"{word},", f'"{word.title()}".'))
            for word in edited
        )
        texts += [" ".join(words), "\n".join(reformatted)]
    results = find_near_duplicates(
        corpus.make_documents(spark, texts), settings
    ).collect()
    assert all(
        row.class_id in (row.doc_id, row.doc_id - row.doc_id % 2) for row in results
    )
    assert sum(not row.kept for row in results) >= 95


def test_keeps_one_row_per_cluster(spark):
    long_doc_words = corpus.words(1, 100_000)
    near_duplicates = [
        (10 + i, " ".join([*long_doc_words[:200], str(i)])) for i in range(600)
    ]
    rows = [
        (5, " ".join(long_doc_words)),
        (4, " ".join(long_doc_words[9:])),
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (None, "a b"),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_with_ids(
            spark, [*rows, (7, None), (8, ""), *near_duplicates]
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [4, 1, None, 7, 10]
    )


@pytest.mark.parametrize("step", [1, -1])
def test_duplicate_id_keeps_same_text_regardless_of_row_order(spark, step):
    rows = [(1, None), (1, "a b"), (1, "A b"), (1, "")]
    assert drop_near_duplicates(
        corpus.make_documents_with_ids(spark, rows[::step])
    ).collect() == [(1, "a b")]


def test_empty_table(spark):
    assert drop_near_duplicates(corpus.make_documents(spark, [])).collect() == []


def test_query_matches_reference(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    )
    results = corpus.collect_by_id(queries.near_copies(spark, data_dir))
    assert {i: row.class_id for i, row in results.items()} == reference_classes(texts)
    assert not all(row.kept for row in results.values())
