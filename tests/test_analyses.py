"""Test each analysis against its reference SQL on realistic, edge-case and empty tables."""

import inspect

import pytest

from fleetspan.plans.catalog import discover_analyses
from tests.comparing import assert_agrees_with_sql, assert_scalable_plan


def get_reference_sql(name):
    return getattr(
        inspect.getmodule(discover_analyses()[name]), f"{name.upper()}_SQL", None
    )


WITH_SQL = [name for name in discover_analyses() if get_reference_sql(name)]
WITHOUT_SQL = [name for name in discover_analyses() if not get_reference_sql(name)]

# Analyses without reference SQL that return a fixed number of rows regardless of input.
EXPECTED_ROW_COUNTS = {"robust_trend": 1, "forecast_fleet_capacity": 336}


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql(spark, name, data_dirs):
    assert_agrees_with_sql(
        spark, discover_analyses()[name], get_reference_sql(name), data_dirs
    )


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_schema_is_stable_on_edge_case_and_empty_tables(
    spark, name, awkward_dir, empty_dir
):
    edge_case_df, empty_df = (
        discover_analyses()[name](spark, data_dir)
        for data_dir in (awkward_dir, empty_dir)
    )
    assert edge_case_df.dtypes == empty_df.dtypes
    assert len(empty_df.collect()) == EXPECTED_ROW_COUNTS.get(name, 0)
    assert not edge_case_df.drop("node_id").toArrow().to_pandas().isna().any(axis=None)
    assert_scalable_plan(edge_case_df)
