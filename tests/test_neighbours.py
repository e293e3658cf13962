"""Tests for nearest-neighbour search on uptime hours against a brute-force all-pairs reference."""

import numpy as np
import pytest
from pyspark.sql.functions import collect_list

from fleetspan.operators import neighbours
from fleetspan.operators.neighbours import find_nearest_neighbours
from fleetspan.runtime import materialize, create_local_df
from fleetspan.stats import salting
from tests.building import collect_sorted_rows


def make_fleet_df(spark, is_up):
    masks = np.packbits(is_up, axis=1, bitorder="little").view(np.int64)
    rows = [
        (
            node,
            int(is_up[node].sum()),
            np.flatnonzero(node_masks).tolist(),
            node_masks[node_masks != 0].tolist(),
        )
        for node, node_masks in enumerate(masks)
    ]
    schema = "node_id bigint, hours bigint, spans array<bigint>, masks array<bigint>"
    return materialize(create_local_df(spark, rows, schema))


def reference_nearest_neighbours(is_up, k=5):
    intersections = is_up.astype(float) @ is_up.T
    sizes = is_up.sum(axis=1)
    jaccard = intersections / (sizes[:, None] + sizes - intersections)
    return [
        (node, rank, other, scores[other])
        for node, scores in enumerate(jaccard)
        for rank, other in enumerate(
            [other for other in np.argsort(-scores, kind="stable") if other != node][
                :k
            ],
            1,
        )
    ]


def test_refinement_recovers_neighbours_missed_by_initial_blocking(spark):
    rng = np.random.default_rng(0)
    hours = np.arange(1024)
    start, length = rng.integers(500, size=(2, 1200, 1))
    is_up = (
        (hours >= start)
        & (hours < start + length + 24)
        & (rng.random((1200, 1024)) < 0.95)
    )
    fleet_df = make_fleet_df(spark, is_up)
    expected = reference_nearest_neighbours(is_up)
    true_pairs = {(node, other, score) for node, _, other, score in expected}

    def compute_recall(refinements):
        actual = collect_sorted_rows(
            find_nearest_neighbours(
                fleet_df, orders=4, block_size=16, refinements=refinements
            )
        )
        assert [row[:2] for row in actual] == [row[:2] for row in expected]
        return np.mean(
            [(node, other, score) in true_pairs for node, _, other, score in actual]
        )

    assert compute_recall(refinements=0) < 0.8
    assert compute_recall(refinements=2) > 0.95


@pytest.mark.parametrize("size", [0, 1, 3, 40])
def test_search_is_exact_when_fleet_fits_in_one_block(spark, size):
    # Using few distinct hours produces ties, identical machines and pairs with no overlap.
    is_up = np.zeros((size, 128), bool)
    np.put_along_axis(
        is_up, 20 * np.random.default_rng(0).integers(6, size=(size, 2)), True, 1
    )
    assert collect_sorted_rows(
        find_nearest_neighbours(make_fleet_df(spark, is_up))
    ) == reference_nearest_neighbours(is_up)


def test_reverse_neighbours_of_hub_share_small_blocks_with_its_neighbours(
    spark, monkeypatch
):
    monkeypatch.setattr(salting, "_ROWS_PER_SALT", 100)
    edges = [(0, 1), *((node, 0) for node in range(1, 2000))]
    neighbours_df = create_local_df(spark, edges, "node_id bigint, neighbour_id bigint")
    blocks_df = neighbours._build_neighbourhood_blocks(
        make_fleet_df(spark, np.ones((2000, 64), bool)), neighbours_df
    )
    blocks = [
        ids
        for _, ids in blocks_df.groupBy("block").agg(collect_list("node_id")).collect()
    ]
    assert all(
        len(set(ids)) == len(ids) < 2 * neighbours._REVERSE_NEIGHBOURS_PER_BLOCK
        for ids in blocks
    )
    assert {node for ids in blocks if 1 in ids for node in ids} == set(range(1, 2000))
