"""Tests for token budget allocation and sampling of a training mix."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import array, length, lit, posexplode, xxhash64

from fleetspan.llm import queries
from fleetspan.llm.mixing import Mixture, allocate_budgets, sample_mix, plan_mix
from fleetspan.runtime import create_local_df
from tests.llm import corpus

LEAF_SCHEMA = "domain string, lang string, source string, supply bigint"
DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"


def collect_budgets(spark, leaves, mixture):
    rows = allocate_budgets(
        create_local_df(spark, leaves, LEAF_SCHEMA), mixture
    ).collect()
    return {(row.domain, row.lang, row.source): row.budget for row in rows}


def reference_allocation(path, budget, leaves, mixture):
    """Split the budget by weight, capping children at capacity and redistributing until all fit."""
    if len(path) == 3:
        return {path: budget}
    capacity = Counter()
    for *leaf, supply in leaves:
        if tuple(leaf[: len(path)]) == path:
            capacity[tuple(leaf[: len(path) + 1])] += supply * mixture.max_epochs
    shares, capped = {}, {}
    while weights := {
        c: mixture.weights["/".join(c)] for c in capacity if c not in capped
    }:
        remaining = budget - sum(capped.values())
        shares = {
            child: remaining * weight / sum(weights.values())
            for child, weight in weights.items()
        }
        if not (
            over_capacity := {
                child: capacity[child]
                for child in shares
                if shares[child] > capacity[child]
            }
        ):
            break
        capped |= over_capacity
    child_allocations = (
        reference_allocation(child, share, leaves, mixture)
        for child, share in (shares | capped).items()
    )
    return {
        leaf: share
        for allocation in child_allocations
        for leaf, share in allocation.items()
    }


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    leaves = [
        ("web", "en", "a", 10),
        ("web", "en", "b", 120),
        ("web", "de", "c", 900),
        ("books", "en", "d", 900),
    ]
    budgets = collect_budgets(spark, leaves, Mixture(tokens=400, max_epochs=1))
    assert [budgets[leaf[:3]] for leaf in leaves] == [10, 90, 100, 200]
    budgets = collect_budgets(
        spark, leaves, Mixture({"*/en": 3, "*/*/d": 0}, tokens=5000, max_epochs=2)
    )
    assert [budgets.get(leaf[:3]) for leaf in leaves] == [20, 240, 1800, None]


@pytest.mark.parametrize("tokens", [7, 300_001])
def test_budgets_match_reference_and_sum_to_total(spark, tokens):
    rng = random.Random(tokens)
    leaves = [
        (d, g, s, int(10 ** rng.uniform(1, 4.7)))
        for d in "abc"
        for g in "def"
        for s in "ghij"
    ]
    weights = {
        "/".join(leaf[:n]): rng.uniform(0.1, 3) for leaf in leaves for n in (1, 2, 3)
    }
    mixture = Mixture(weights, tokens=tokens, max_epochs=3)
    budgets = collect_budgets(spark, leaves, mixture)
    assert sum(budgets.values()) == tokens
    assert budgets == pytest.approx(
        reference_allocation((), tokens, leaves, mixture), abs=3
    )


def test_samples_are_prefix_of_seeded_order_per_leaf(spark, set_conf):
    rows = [
        (i, "x" * (1 + i % 17), "en", "rare" if i % 10 == 0 else "hot")
        for i in range(400)
    ]
    docs = create_local_df(spark, rows, DOCUMENT_SCHEMA)
    mixture = Mixture(tokens=1800, max_epochs=4, seed=5)
    plan = corpus.collect_by_id(plan_mix(docs, mixture, length("text")))

    sort_keys = [
        xxhash64(*(lit(n).cast("long") for n in (5, epoch)), "doc_id")
        for epoch in range(4)
    ]
    hashed_rows = docs.select(
        "doc_id", "source", posexplode(array(sort_keys))
    ).collect()
    tokens_used, expected = Counter(), Counter()
    for doc_id, source, _, _ in sorted(hashed_rows, key=lambda row: row[2:]):
        if tokens_used[source] < 900:
            tokens_used[source] += plan[doc_id].n_tokens
            expected[doc_id] += 1
    assert {i: row.draws for i, row in plan.items() if row.draws} == expected
    assert set(expected.values()) == {1, 2, 3}

    set_conf("spark.sql.shuffle.partitions", 13)
    assert (
        corpus.collect_by_id(plan_mix(docs.repartition(3), mixture, length("text")))
        == plan
    )
    assert (
        corpus.collect_by_id(plan_mix(docs, replace(mixture, seed=6), length("text")))
        != plan
    )


def test_sample_mix_handles_edge_case_rows(spark):
    eligible_rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, "c", "en", "s"),
        (2, corpus.PROSE * 2000, "en", None),
    ]
    docs = create_local_df(
        spark,
        [*eligible_rows, (3, None, "en", "s"), (4, "", "de", "t")],
        DOCUMENT_SCHEMA,
    )
    docs = corpus.with_conflicting_columns(docs.coalesce(1))
    sampled_df = sample_mix(docs, Mixture(share=9, max_epochs=2))
    assert sampled_df.columns == docs.columns
    assert Counter(tuple(row[:4]) for row in sampled_df.collect()) == Counter(
        eligible_rows * 2
    )
    assert sample_mix(docs.limit(0), Mixture()).collect() == []


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="non-negative"):
        Mixture({"web": -1})


def test_query_matches_target_domain_weights(spark, data_root):
    sampled_df = queries.training_mix(spark, str(data_root / "sf0.01"))
    tokens = dict(sampled_df.groupBy("domain").sum("n_tokens").collect())
    shares = {domain: count / sum(tokens.values()) for domain, count in tokens.items()}
    assert shares == pytest.approx(
        {"web": 0.5, "reference": 0.3, "forums": 0.2}, abs=0.02
    )
