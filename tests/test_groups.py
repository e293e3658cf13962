"""Tests for co-failure groups, complementary availability groups and similar machines."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pytest import approx

from fleetspan.functions.epochs import DAY, HOUR, WEEK
from fleetspan.operators import co_failure
from fleetspan.operators.complementary import GroupingPolicy, build_complementary_groups
from fleetspan.operators.intervals import get_active_ranges
from fleetspan.operators.neighbours import find_similar_machines
from fleetspan.operators.sessions import build_sessions, build_session_pieces
from fleetspan.plans.dates import LAST_TWO_WEEKS_START_EPOCH
from fleetspan.runtime import materialize, create_local_df
from fleetspan.sources.tables import read_table
from fleetspan.stats import salting
from fleetspan.stats.components import connected_components
from tests.building import collect_sorted_rows, make_trace_df

TRACE_CLOSE = 10**9


def reference_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components


def collect_co_failure_groups(spark, stops, **kwargs):
    ranges = {
        node: [(second - 1, second) for second in seconds]
        for node, seconds in stops.items()
    }
    pieces_df = build_session_pieces(make_trace_df(spark, ranges))
    return collect_sorted_rows(
        co_failure.find_co_failure_groups(pieces_df, TRACE_CLOSE, **kwargs)
    )


def test_connected_components_handle_long_chains(spark):
    rng = Random(0)
    chain = [*range(-2000, -500), *rng.sample(range(-500, 100), 600)]
    edges = [
        *zip(chain, chain[1:]),
        *(rng.sample(range(200, 300), 2) for _ in range(50)),
    ]
    actual = collect_sorted_rows(
        connected_components(create_local_df(spark, edges, "a bigint, b bigint"))
    )
    assert actual == sorted(
        (v, min(group)) for v, group in reference_components(edges).items()
    )


@pytest.mark.parametrize("quiet_crowd, listed_stops", [(1, 4), (12, 64), (1000, 64)])
def test_co_failure_groups_match_brute_force_across_thresholds(
    spark, monkeypatch, quiet_crowd, listed_stops
):
    monkeypatch.setattr(co_failure, "_MAX_LISTED_STOPS", listed_stops)
    monkeypatch.setattr(co_failure, "_KINDS_PER_TILE", 3)
    monkeypatch.setattr(salting, "_ROWS_PER_SALT", 5)
    rng = Random(0)
    stops = {}
    for node in range(120):
        outages = rng.sample(range(0, 160, 10), rng.choice([0, 1, 2, 3, 3, 5]))
        local_stops = rng.sample(
            range(1000 * (1 + node // 8), 1000 * (2 + node // 8), 200), 2
        )
        unique_stops = range(
            10**6 * (node + 1), 10**6 * (node + 1) + rng.choice([0, 550, 560, 900]), 10
        )
        stops[node] = {*outages, *local_stops, *unique_stops}
    stops.update({node: stops[node % 10] for node in range(120, 140)})

    edges = [
        (a, b)
        for a, b in combinations(stops, 2)
        if len(stops[a] & stops[b]) >= max(3, len(stops[a]) / 20, len(stops[b]) / 20)
    ]
    expected = [
        (node, min(group), len(group), sum(node in edge for edge in edges))
        for node, group in sorted(reference_components(edges).items())
    ]
    stops_with_trace_end = {
        node: {*seconds, TRACE_CLOSE} for node, seconds in stops.items()
    }
    assert (
        collect_co_failure_groups(spark, stops_with_trace_end, quiet_crowd=quiet_crowd)
        == expected
    )


def test_fleet_wide_outages_are_grouped_without_enumerating_200_million_pairs(spark):
    machines = range(20_000)
    stops = {node: [10, 20, 30, 1000 + node // 2 * 10] for node in machines}
    assert collect_co_failure_groups(spark, stops) == [
        (node, 0, 20_000, 19_999) for node in machines
    ]


def test_overlapping_outages_materialize_few_rows_per_machine_instead_of_all_edges(
    spark, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(co_failure, "materialize", materialize_spy)
    in_outage = np.random.default_rng(0).random((3000, 20)) < 0.4
    adjacency = (in_outage.astype(float) @ in_outage.T >= 3) & ~np.eye(
        len(in_outage), dtype=bool
    )
    actual = collect_co_failure_groups(
        spark, {n: 10 * np.flatnonzero(mask) for n, mask in enumerate(in_outage)}
    )
    degrees = [
        (node, degree) for node, degree in enumerate(adjacency.sum(axis=1)) if degree
    ]
    assert actual == [
        (node, degrees[0][0], len(degrees), degree) for node, degree in degrees
    ]
    assert (
        max(df.count() for df in materialized_dfs)
        <= in_outage.sum()
        < adjacency.sum() / 200
    )


def test_groups_machines_with_complementary_daily_schedules(spark):
    def make_daily_ranges(first_hour, hours, days=range(-28, 14)):
        return [
            (d * DAY + first_hour * HOUR, d * DAY + (first_hour + hours) * HOUR)
            for d in days
        ]

    ranges = {node: make_daily_ranges(8 * (node % 3), 8) for node in range(12)}
    ranges |= {
        20: make_daily_ranges(0, 24),
        21: make_daily_ranges(0, 1),
        22: make_daily_ranges(0, 8, days=range(-28, -8)),
    }
    groups = build_complementary_groups(
        make_trace_df(spark, ranges), planned_at=0
    ).toPandas()
    assert sorted(groups.node_id) == list(range(12))
    assert all(
        sorted(ids % 3) == [0, 1, 2] for _, ids in groups.groupby("group_id").node_id
    )
    assert groups.availability.tolist() == approx([1 / 3] * 12, abs=1e-5)
    assert groups.meets_target.all() and (groups.observed_coverage == 1).all()


def test_planned_groups_outperform_random_groups_on_holdout_period(spark, data_root):
    trace_df = read_table(spark, str(data_root / "sf0.1"), "state_intervals")
    policy = GroupingPolicy()
    groups = build_complementary_groups(
        trace_df, LAST_TWO_WEEKS_START_EPOCH, policy=policy
    ).toPandas()
    assert groups.node_id.is_unique and groups.group_size.max() <= policy.max_size
    groups = groups[groups.meets_target]

    is_up = {node: np.zeros(2 * WEEK // 60, dtype=bool) for node in groups.node_id}
    for node, start, end in (
        get_active_ranges(trace_df)
        .where(f"end_s > {LAST_TWO_WEEKS_START_EPOCH}")
        .collect()
    ):
        if node in is_up:
            is_up[node][
                max(start - LAST_TWO_WEEKS_START_EPOCH, 0)
                // 60 : (end - LAST_TWO_WEEKS_START_EPOCH)
                // 60
            ] = True

    def compute_coverage(group_ids):
        members = groups.node_id.groupby(group_ids)
        return members.apply(
            lambda nodes: np.any([is_up[node] for node in nodes], axis=0).mean()
        )

    planned = compute_coverage(groups.group_id)
    shuffled = compute_coverage(np.random.default_rng(0).permutation(groups.group_id))
    observed = groups.groupby("group_id").observed_coverage.first()
    assert observed.tolist() == approx(planned.tolist(), abs=0.005)
    assert planned.mean() > 0.9 and 1 - planned.mean() < 0.75 * (1 - shuffled.mean())


def test_similar_machines_approximate_exact_neighbours_with_small_blocks(
    spark, data_root
):
    trace_df = read_table(spark, str(data_root / "sf0.1"), "state_intervals")
    up_hours = {}
    for node, node_sessions in build_sessions(trace_df).toPandas().groupby("node_id"):
        times = np.sort(
            node_sessions[["start_epoch", "end_epoch"]].to_numpy(), axis=None
        )
        cumulative_uptime = np.cumsum(
            np.diff(times, prepend=times[0]) * (np.arange(len(times)) % 2)
        )
        hours = np.arange(times[0] // HOUR, times[-1] // HOUR + 2)
        up_hours[node] = hours[:-1][
            np.diff(np.interp(hours * HOUR, times, cumulative_uptime)) >= HOUR / 2
        ]
    node_index = {
        node: i
        for i, node in enumerate(
            node for node in up_hours if len(up_hours[node]) >= 168
        )
    }
    all_hours = np.unique(np.concatenate(list(up_hours.values())))
    is_up = np.array(
        [np.isin(all_hours, up_hours[node], kind="table") for node in node_index],
        np.float32,
    )
    intersections = (is_up @ is_up.T).astype(float)
    sizes = is_up.sum(axis=1)
    jaccard = intersections / (sizes[:, None] + sizes - intersections) - 2 * np.eye(
        len(node_index)
    )

    actual = collect_sorted_rows(
        find_similar_machines(build_session_pieces(trace_df), block_size=32)
    )
    assert [row[:2] for row in actual] == [
        (node, rank) for node in node_index for rank in range(1, 6)
    ]
    assert all(
        score == jaccard[node_index[node], node_index[other]]
        for node, _, other, score in actual
    )
    top_scores = -np.sort(-jaccard)[:, :5].ravel()
    assert np.mean([row[3] for row in actual] >= top_scores - 0.05) >= 0.9
