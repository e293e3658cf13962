"""Tests for active time totals, availability profiles, qualification and rankings."""

import math
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from fleetspan.functions.numbers import rounded_ratio
from fleetspan.operators import ranking
from fleetspan.operators.activity import (
    build_availability_profiles,
    compute_total_active_time,
)
from fleetspan.operators.qualification import QualificationRule, qualified_machines
from fleetspan.runtime import create_local_df
from tests.building import (
    THREE_CLUSTER_MACHINES,
    make_profiles_df,
    collect_sorted_rows,
    make_trace_df,
)

# node_id -> (active intervals, expected signed total, expected profile or None)
ARITHMETIC_CASES = {
    1: ([(100, 200)], 100, (24.0, 0.0, 100, 200)),
    2: ([(0.9, 2.1)], 2, (24.0, 0.0, 0, 2)),
    3: ([(-1.9, 1.9)], 2, (24.0, 0.0, -1, 1)),
    4: ([(0, 100), (300, 250)], 50, (9.6, 0.0, 0, 250)),
    5: ([(0, 100), (50, 150)], 200, (32.0, 0.0, 0, 150)),
    6: ([(0, 100), (0, 100)], 200, (48.0, 0.0, 0, 100)),
    7: ([(5.1, 5.9)], 0, None),
    8: ([(200, 100)], -100, None),
    9: ([(0, 10_800)], 10_800, (24.0, 0.13, 0, 10_800)),
    10: ([(0, 12_528)], 12_528, (24.0, 0.15, 0, 12_528)),
    11: (
        [
            (1211524407.906, 1211524417.922),
            (1211524440.312, 1211615915.156),
            (1211616057.031, 1211837707.998),
            (1211837740.186, 1211849805.748),
            (1211867762.312, 1212269739.859),
        ],
        727_177,
        (23.4154, 8.63, 1211524407, 1212269739),
    ),
}

THRESHOLD_CASES = {
    1: [(0, 540_000), (25_380_000, 25_920_000)],
    2: [(0, 539_999), (25_380_000, 25_920_000)],
    3: [(0, 25_919_999)],
    4: [(0, 1_080_037), (25_920_911, 25_920_912)],
}


@pytest.fixture
def arithmetic(spark):
    return make_trace_df(
        spark, {node_id: case[0] for node_id, case in ARITHMETIC_CASES.items()}
    )


def test_totals_sum_signed_durations(arithmetic):
    expected = [(node_id, total) for node_id, (_, total, _) in ARITHMETIC_CASES.items()]
    assert collect_sorted_rows(compute_total_active_time(arithmetic)) == expected


def test_profiles_clamp_reversed_intervals_and_require_positive_span(arithmetic):
    expected = [
        (node_id, *profile)
        for node_id, (_, _, profile) in ARITHMETIC_CASES.items()
        if profile
    ]
    assert collect_sorted_rows(build_availability_profiles(arithmetic)) == expected


def test_profiles_are_unaffected_by_inactive_rows_and_partitioning(arithmetic):
    inactive_df = arithmetic.withColumns({"event_type": lit("0"), "end_time": lit(1e9)})
    mixed_df = inactive_df.union(arithmetic).repartition(5)
    assert collect_sorted_rows(
        build_availability_profiles(mixed_df)
    ) == collect_sorted_rows(build_availability_profiles(arithmetic))


def test_machine_one_second_below_threshold_does_not_qualify(spark):
    trace = make_trace_df(spark, THRESHOLD_CASES)
    assert collect_sorted_rows(qualified_machines(trace), "node_id") == [(1,), (4,)]
    assert collect_sorted_rows(
        qualified_machines(trace, QualificationRule(299, 3601)), "node_id"
    ) == [(3,)]


@pytest.mark.parametrize("thresholds", [(-1, 3600), (300, 0.5)])
def test_thresholds_must_be_non_negative_integers(thresholds):
    with pytest.raises(ValueError, match="whole number"):
        QualificationRule(*thresholds)


@given(
    st.lists(
        st.tuples(st.integers(0, 10**16), st.integers(10**6, 2 * 10**10)), min_size=30
    )
)
def test_rounded_ratio_is_exact_for_large_totals_and_ties(spark, pairs):
    pairs = [*pairs, (1, 480_000), (3, 480_000)]
    df = create_local_df(spark, pairs, "active bigint, span bigint")
    actual = df.select(
        rounded_ratio(col("active"), col("span"), 4, factor=24)
    ).collect()
    scaled_ratios = [
        math.floor(Fraction(240_000 * a, s) + Fraction(1, 2)) for a, s in pairs
    ]
    assert [row[0] for row in actual] == [scaled / 10_000 for scaled in scaled_ratios]


def test_rankings_break_ties_by_id_and_put_missing_hours_last(spark):
    profiles = make_profiles_df(
        spark, [*THREE_CLUSTER_MACHINES, (math.nan, 1, 1), (math.inf, 1, 1)]
    )
    expected = list(enumerate([9, 10, 11, 12, 6], start=1))
    assert (
        collect_sorted_rows(
            ranking.get_top_by_utilization(profiles), "place", "node_id"
        )
        == expected
    )
    assert (
        collect_sorted_rows(ranking.get_top_by_hours(profiles), "place", "node_id")
        == expected
    )


def test_machines_are_sorted_numerically_not_lexicographically(spark):
    sorted_df = ranking.order_by_machine(
        make_profiles_df(spark, THREE_CLUSTER_MACHINES).repartition(4)
    )
    assert [row.node_id for row in sorted_df.collect()] == list(range(1, 13))
