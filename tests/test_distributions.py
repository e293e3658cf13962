"""Test quantiles, ranks, binning and sampling against NumPy and pandas."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pytest import approx

from fleetspan.operators import distributions
from fleetspan.operators.enrichment import QUARTILE_LABELS, with_lifespan_quartile
from fleetspan.runtime import create_local_df
from fleetspan.stats.boxplot import summarize_boxplots, with_boxplot_stats
from fleetspan.stats.distribution import (
    choose_bin_count,
    histogram,
    kernel_density,
    compute_column_stats,
)
from fleetspan.stats.groups import with_group_aggregates
from fleetspan.stats.quantiles import exact_quantiles
from fleetspan.stats.running import with_mean_ranks, with_running_total
from tests.building import make_profiles_df, collect_sorted_rows

PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.75, 1]


def make_values_df(spark, values):
    return create_local_df(spark, zip(values), "v double")


@given(st.lists(st.floats(-1e150, 1e150), min_size=1, max_size=60))
@example([1.0] * 50 + [1.0 + i * 2e-16 for i in range(50)] + [1e12])
@example([i * 5e-324 for i in range(9)])
@example([-1.7e308, -1e308, -5.0, 1.0, 2.0, 3.0, 1e308, 1.7e308])
def test_quantiles_are_exact(spark, values):
    df = make_values_df(spark, [*values, None, math.nan, math.inf])
    actual = exact_quantiles(df, {"all": col("v"), "none": lit(None)}, PROBABILITIES)
    assert actual == {
        "all": approx(np.quantile(values, PROBABILITIES), rel=1e-12, abs=0)
    }


def test_quantiles_are_exact_on_large_skewed_input(spark):
    values = np.random.default_rng(0).lognormal(0, 6, 30_000)
    values[:10_000] = 1.0
    actual = exact_quantiles(
        make_values_df(spark, values), {"v": col("v")}, PROBABILITIES
    )
    assert actual["v"] == approx(np.quantile(values, PROBABILITIES), rel=1e-12)


@pytest.fixture
def tied(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"id": range(600), "key": rng.zipf(1.6, 600).clip(max=9)})
    pdf["v"] = rng.normal(size=600).round(1).clip(max=0.5)
    return pdf, create_local_df(
        spark, pdf.itertuples(index=False), "id int, key int, v double"
    )


def test_running_totals_include_ties(tied):
    pdf, df = tied
    actual_df = with_running_total(df, "total", order="v", weight=col("id"), by=["key"])
    expected = [pdf.id[(pdf.key == k) & (pdf.v <= v)].sum() for _, k, v in pdf.values]
    assert collect_sorted_rows(actual_df, "id", "total") == list(enumerate(expected))


def test_tied_values_share_their_mean_rank(tied):
    pdf, df = tied
    actual = collect_sorted_rows(
        with_mean_ranks(df, ["key", "v"]), "id", "key_rank", "v_rank"
    )
    assert actual == list(zip(pdf.id, pdf.key.rank(), pdf.v.rank()))


def test_group_aggregates_are_added_to_every_row(tied):
    pdf, df = tied
    actual_df = with_group_aggregates(
        df, ["key"], split_by="id", total=(F.sum, col("id"))
    )
    expected = pdf.groupby("key").id.transform("sum")
    assert collect_sorted_rows(actual_df, "id", "total") == list(enumerate(expected))


@pytest.mark.parametrize(
    "values",
    [[7.0, 7.0], [i / 10 for i in range(31)], [h / 10 / 24 * 100 for h in range(481)]],
)
def test_histogram_matches_numpy_for_values_on_bin_edges(spark, values):
    df = make_values_df(spark, values)
    (column_stats,) = compute_column_stats(df, "v")
    counts, edges = np.histogram(values, 30)
    expected = list(zip(range(30), edges, edges[1:], counts))
    assert collect_sorted_rows(histogram(df, "v", column_stats, 30)) == expected
    iqr = np.subtract(*np.quantile(values, [0.75, 0.25]))
    assert (
        choose_bin_count(column_stats, iqr)
        == len(np.histogram_bin_edges(values, "auto")) - 1
    )


def test_kernel_density_is_empty_for_constant_values(spark):
    df = make_values_df(spark, [0.1] * 9)
    assert kernel_density(df, "v", *compute_column_stats(df, "v"), bins=30).isEmpty()


def test_whiskers_end_at_most_extreme_non_outlier_values(spark):
    df = make_values_df(spark, [1.0, 30.0, 42.0, 44.0, 46.0, 48.0, 50.0, 52.0, 100.0])
    boxplot_df = with_boxplot_stats(df.withColumn("g", lit("a")), "g", ["a", "b"], "v")
    assert collect_sorted_rows(summarize_boxplots(boxplot_df, "g", "v")) == [
        ("a", 9, 42, 46, 50, 30, 52, 2)
    ]


def test_equal_spans_share_a_quartile(spark):
    spans = [1, 2, 2, 2, 3, 4, 5, 6]
    labelled_df = with_lifespan_quartile(
        make_profiles_df(spark, [(1, span, 0) for span in spans])
    )
    expected = pd.qcut(spans, 4, labels=list(QUARTILE_LABELS))
    assert collect_sorted_rows(labelled_df, "node_id", "lifespan_quartile") == list(
        enumerate(expected, start=1)
    )


def test_sample_is_deterministic_weighted_and_unbiased(spark):
    profiles = make_profiles_df(
        spark, [(i % 24, 50 if i < 3000 else 150, 0) for i in range(3007)]
    )
    sample = distributions.sample_scatter_points(profiles)
    assert (
        collect_sorted_rows(sample, "span_band", "weight")
        == [(0, 15.0)] * 200 + [(1, 1.0)] * 7
    )
    assert collect_sorted_rows(sample) == collect_sorted_rows(
        distributions.sample_scatter_points(profiles.repartition(3))
    )
    assert collect_sorted_rows(sample) != collect_sorted_rows(
        distributions.sample_scatter_points(profiles, seed=7)
    )
    sampled_ids = np.array(
        collect_sorted_rows(sample.where("span_band = 0"), "node_id")
    )
    assert abs(sampled_ids.mean() - 1500.5) < 4 * np.arange(3000).std() / math.sqrt(200)
