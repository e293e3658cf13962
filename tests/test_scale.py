"""Tests for query plan properties, such as shuffles and skew, that small results cannot reveal."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from fleetspan import runtime
from fleetspan.functions.epochs import WEEK
from fleetspan.operators import co_failure, daily, sessions
from fleetspan.operators.activity import build_availability_profiles
from fleetspan.operators.continuity import compute_interval_gaps
from fleetspan.operators.trace_lines import parse_lenient
from fleetspan.plans import charts, fleet, machines
from fleetspan.sources.shards import shard_by_machine
from fleetspan.sources.tables import read_table
from fleetspan.stats import salting
from fleetspan.stats.groups import ROW_COUNT, with_group_aggregates
from fleetspan.stats.running import with_mean_ranks, with_running_total
from fleetspan.streaming import ledger


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def cluster_like(set_conf):
    """Mimic large-table plans by disabling automatic broadcast joins and AQE partition coalescing."""
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


def test_qualification_uses_one_pruned_scan_and_one_shuffle(
    spark, awkward_dir, set_conf
):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(machines.qualified_machines(spark, awkward_dir))
    assert plan.count("Exchange") == plan.count("FileScan") == 1
    assert (
        "partial_sum" in plan and "EqualTo(event_type,1)" in plan and "seq" not in plan
    )


def test_parsing_and_sharding_use_one_shuffle(spark, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "trace_lines")
    plan = get_physical_plan(
        shard_by_machine(build_availability_profiles(parse_lenient(lines_df)))
    )
    assert plan.count("Exchange") == 1
    assert sum("split(" in node for node in plan.split("+- ")) == 1


def test_daily_aggregation_adds_no_shuffle_after_sessionization(spark, awkward_dir):
    pieces_df = sessions.build_session_pieces(
        read_table(spark, awkward_dir, "state_intervals")
    )
    assert get_physical_plan(daily.machine_days(pieces_df)).count("Exchange") == 2


@pytest.mark.parametrize(
    "analysis", [fleet.monthly_top_machines, charts.scatter_sample]
)
def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, analysis):
    plan_nodes = get_physical_plan(analysis(spark, awkward_dir)).splitlines()
    assert any("WindowGroupLimit" in node and "Partial" in node for node in plan_nodes)


def test_sessionization_spreads_single_machine_across_partitions(spark, cluster_like):
    ranges_df = spark.range(0, 80 * WEEK, 1000).selectExpr(
        "7L node_id", "id start_s", "id + 9 end_s"
    )
    assert (
        largest_partition_share(
            sessions.merge_session_pieces(sessions.sessionize_ranges(ranges_df))
        )
        < 0.3
    )


def test_continuity_audit_spreads_single_machine_across_partitions(
    spark, awkward_dir, cluster_like
):
    df = spark.range(0, 80 * WEEK, 1000).selectExpr(
        "7L node_id", "id start_time", "id + 9 end_time"
    )
    assert (
        largest_partition_share(compute_interval_gaps(df).filter("lead_seconds = 991"))
        < 0.3
    )
    assert (
        get_physical_plan(machines.trace_continuity_audit(spark, awkward_dir)).count(
            "FileScan"
        )
        == 2
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_group_aggregates(df, ["key"], split_by="id", result=ROW_COUNT),
        lambda df: with_running_total(df, "result", order="id", by=["key"]),
        lambda df: with_mean_ranks(df, ["key"]).withColumnRenamed("key_rank", "result"),
    ],
    ids=["group values", "running total", "ranks"],
)
def test_skewed_key_is_spread_across_partitions(spark, cluster_like, operator):
    df = spark.range(20_000).withColumn("key", greatest("id", lit(10_000)))
    assert largest_partition_share(operator(df).filter("result > 0")) < 0.3


@pytest.mark.parametrize("machine", ["id", "7L"], ids=["different rows", "equal rows"])
@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_marker_join_spreads_skewed_seq_across_partitions(
    spark, cluster_like, monkeypatch, broadcast_rows, machine
):
    monkeypatch.setattr(ledger, "MAX_BROADCAST_ROWS", broadcast_rows)
    payload_exprs = (
        f"{machine} node_id",
        "'1' event_type",
        "0d start_time",
        "1d end_time",
    )
    stored_df = spark.range(200_000, numPartitions=64).selectExpr(
        "greatest(id, 150000) seq", *payload_exprs
    )
    markers_df = (
        spark.range(150_002).toDF("seq").withColumn("is_replaced", col("seq") >= 0)
    )
    skewed_keys_df = salting.find_skewed_keys(stored_df, "seq")
    replaced_df = ledger.join_seq_markers(stored_df, markers_df, skewed_keys_df).filter(
        "is_replaced"
    )
    assert replaced_df.count() == 150_002 and largest_partition_share(replaced_df) < 0.3


def test_salting_is_limited_to_most_frequent_seqs_and_preserves_join_results(
    spark, monkeypatch
):
    monkeypatch.setattr(ledger, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(salting, "_MAX_CROWDED_KEYS", 2)
    payload_exprs = "id node_id", "'1' event_type", "0d start_time", "1d end_time"
    stored_df = spark.range(1, 2**13).selectExpr(
        "bigint(length(bin(id)) - 1) seq", *payload_exprs
    )
    skewed_keys_df = salting.find_skewed_keys(stored_df, "seq")
    assert skewed_keys_df.collect() == [(12, 9), (11, 5)]
    markers_df = spark.range(0, 20, 2).selectExpr("id seq", "-id mark")
    counts_df = (
        ledger.join_seq_markers(stored_df, markers_df, skewed_keys_df)
        .groupBy("seq", "mark")
        .count()
    )
    assert sorted(counts_df.collect()) == [
        (n, None if n % 2 else -n, 2**n) for n in range(13)
    ]


def test_co_failure_join_spreads_skewed_machine_across_partitions(spark, cluster_like):
    machines_df = spark.range(40_000).selectExpr(
        "id node_id", "id % 7 needed", "id % 3 crowded"
    )
    pairs_df = spark.range(39_999).selectExpr("id a", "greatest(id, 39999) b")
    skewed_keys_df = salting.find_skewed_keys(pairs_df, "b")
    joined_df = co_failure._join_machine_stats(
        pairs_df, machines_df, skewed_keys_df
    ).filter("needed_a = a % 7")
    assert (
        joined_df.filter("needed_b = b % 7").count() == 39_999
        and largest_partition_share(joined_df) < 0.3
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get(runtime.CHECKPOINT_SETTING))
    outer_df = runtime.materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with runtime.scratch_scope(spark):
        assert runtime.materialize(outer_df).count() == 3
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before and outer_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
