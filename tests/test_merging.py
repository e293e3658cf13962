"""Tests for merging duplicate, out-of-order and interrupted batches into stored tables."""

from datetime import datetime, timezone

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, rand, when

from fleetspan.jobs.merging import IncrementalProfiles, ProfileStore, TraceStore
from fleetspan.plans import storage
from fleetspan.runtime import create_local_df
from fleetspan.sources.batch_table import BatchTable
from fleetspan.sources.tables import FEED_SCHEMA, INTERVAL_SCHEMA, read_table
from fleetspan.stats import salting
from fleetspan.streaming import ledger
from tests.building import THREE_CLUSTER_MACHINES, make_profiles_df, collect_sorted_rows
from tests.comparing import assert_same_rows, run_sql
from tests.stopping import Stopped, stop_at_upsert

SCHEMA = "key int, value string"


@pytest.fixture
def stored(spark, awkward_dir):
    return read_table(spark, awkward_dir, "state_intervals")


@pytest.fixture
def feed(spark, awkward_dir):
    return read_table(spark, awkward_dir, "interval_feed")


def with_task_failure(df):
    """Return a copy of ``df`` that raises an error inside a task when evaluated."""
    error = when(rand() >= 0, raise_error("stopped"))
    return df.repartition(2).filter(error.cast("boolean"))


def expect_job_failure():
    """Expect the injected failure, which Spark wraps in a generic error if two stages hit it at once."""
    return pytest.raises((PySparkException, Py4JJavaError), match="stopped")


def test_upsert_replaces_or_deletes_all_rows_of_matching_keys(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert table.read().isEmpty() and table.next_batch() == 0
    initial_rows = [(None, "n"), (1, "a"), (1, "b"), (2, "c"), (3, "d")]
    table.upsert(create_local_df(spark, initial_rows, SCHEMA), 0)
    changes_df = create_local_df(spark, [(None, "m"), (1, "e"), (2, None)], SCHEMA)
    table.upsert(changes_df, 1, remove=col("value").isNull())
    assert collect_sorted_rows(table.read()) == [(None, "m"), (1, "e"), (3, "d")]
    assert collect_sorted_rows(table.read(before=1)) == initial_rows
    assert collect_sorted_rows(
        table.read(keys=create_local_df(spark, [(2,), (3,)], "key int"))
    ) == [(3, "d")]


def test_failed_batch_is_not_visible_until_rewritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(create_local_df(spark, [(1, "a")], SCHEMA), 0)
    with expect_job_failure():
        table.upsert(with_task_failure(create_local_df(spark, [(1, "b")], SCHEMA)), 1)
    assert collect_sorted_rows(table.read()) == [(1, "a")] and table.next_batch() == 1
    table.upsert(create_local_df(spark, [(2, "c")], SCHEMA), 1)
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "c")]


def test_compaction_preserves_rows_and_folders_from_earlier_runs(spark, tmp_path):
    expected = {key: "first" for key in range(12)}
    earlier_run = BatchTable(spark, str(tmp_path), SCHEMA, ["key"])
    earlier_run.upsert(create_local_df(spark, expected.items(), SCHEMA), 0)
    table = BatchTable(spark, str(tmp_path), SCHEMA, ["key"], fold=2)
    for batch in range(1, 11):
        changes_df = create_local_df(spark, [(0, str(batch)), (batch, None)], SCHEMA)
        table.upsert(changes_df, batch, remove=col("value").isNull())
        assert dict(collect_sorted_rows(table.read(before=batch))) == expected
        expected[0] = str(batch)
        del expected[batch]
    assert dict(collect_sorted_rows(table.read())) == expected
    batch_ranges = sorted(
        tuple(map(int, path.name.split("-"))) for path in tmp_path.iterdir()
    )
    assert batch_ranges == [(0, 0), (0, 7), (8, 8), (8, 9), (9, 9), (10, 10)]
    assert [int(folder[-10:]) for folder in table.superseded_folders()] == [0, 8, 9]


def test_trace_merge_is_idempotent_and_order_independent(
    spark, stored, feed, awkward_dir, tmp_path
):
    TraceStore.create(stored, str(tmp_path))
    for bucket in (2, 0, 1, 0):
        TraceStore(spark, str(tmp_path)).merge(
            feed.filter(col("message_id") % 3 == bucket)
        )
    store = TraceStore(spark, str(tmp_path))
    with expect_job_failure():
        store.merge(with_task_failure(feed))
    assert_same_rows(
        store.read(), run_sql(storage.UPSERT_INTERVAL_FEED_SQL, awkward_dir)
    )
    with pytest.raises(FileExistsError):
        TraceStore.create(stored, str(tmp_path))


def test_trace_merge_without_broadcast_replaces_all_rows_of_skewed_seq(
    stored, feed, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(salting, "_ROWS_PER_SALT", 1)
    assert not salting.find_skewed_keys(stored, "seq").join(feed, "seq").isEmpty()
    store = TraceStore.create(stored, str(tmp_path))
    store.merge(feed)
    assert_same_rows(
        store.read(), run_sql(storage.UPSERT_INTERVAL_FEED_SQL, awkward_dir)
    )


def test_profile_store_is_unchanged_by_repeated_or_failed_merge(spark, tmp_path):
    existing_df = make_profiles_df(spark, THREE_CLUSTER_MACHINES[:2])
    updates_df = make_profiles_df(spark, THREE_CLUSTER_MACHINES[5:8]).filter(
        "node_id > 1"
    )
    store = ProfileStore.create(existing_df, str(tmp_path))
    store.merge(updates_df)
    expected = [(1, 1.2, "kept"), (2, 10.8, "updated"), (3, 12.6, "inserted")]
    assert (
        collect_sorted_rows(store.read(), "node_id", "avg_hours_per_day", "outcome")
        == expected
    )
    merged_rows = collect_sorted_rows(store.read().drop("outcome"))
    store.merge(updates_df)
    with expect_job_failure():
        store.merge(with_task_failure(existing_df))
    assert (
        collect_sorted_rows(ProfileStore(spark, str(tmp_path)).read().drop("outcome"))
        == merged_rows
    )


def test_refresh_resumes_from_interrupted_month(stored, feed, awkward_dir, tmp_path):
    with pytest.raises(Stopped), stop_at_upsert("profiles", batch=2):
        IncrementalProfiles(stored, str(tmp_path)).refresh(feed)
    profiles = IncrementalProfiles(stored, str(tmp_path))
    profiles.refresh(feed)
    profiles.refresh(feed)
    assert len(list((tmp_path / "profiles").iterdir())) == 3
    profiles.apply(feed)
    assert_same_rows(
        profiles.read(), run_sql(storage.INCREMENTAL_PROFILE_REFRESH_SQL, awkward_dir)
    )


def test_refresh_without_broadcast_picks_up_new_messages_in_processed_month(
    stored, feed, awkward_dir, tmp_path, monkeypatch, set_conf
):
    monkeypatch.setattr(ledger, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(salting, "_ROWS_PER_SALT", 1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    profiles = IncrementalProfiles(stored, str(tmp_path))
    profiles.refresh(feed.filter("logged_at < '2023-07-15'"))
    profiles.refresh(feed)
    assert_same_rows(
        profiles.read(), run_sql(storage.INCREMENTAL_PROFILE_REFRESH_SQL, awkward_dir)
    )


def make_message_df(spark, message_id, seq, node, start, end):
    logged_at = datetime(2023, 7, 9, tzinfo=timezone.utc)
    return create_local_df(
        spark, [(message_id, logged_at, seq, node, "1", start, end)], FEED_SCHEMA
    )


def make_three_range_trace(spark):
    """Build a trace of one machine with a ten-second uptime interval in each of three ``seq`` ranges."""
    rows = [
        (n * ledger.SEQS_PER_RANGE, 1, "1", 100.0 * n, 100.0 * n + 10) for n in range(3)
    ]
    return create_local_df(spark, rows, INTERVAL_SCHEMA)


def test_refresh_distinguishes_equal_sized_feeds_and_prunes_partitions(spark, tmp_path):
    profiles = IncrementalProfiles(make_three_range_trace(spark), str(tmp_path))
    profiles.refresh(make_message_df(spark, 1, 5, 2, 0, 50))
    # Corrupt the other two range partitions so that any read of them fails.
    unaffected_files = list(tmp_path.glob("stored/*/*=[12]/part-*"))
    assert len(unaffected_files) == 2
    for file in unaffected_files:
        file.write_text("no Parquet")
    profiles.refresh(make_message_df(spark, 2, 0, 3, 0, 60))
    bounds = collect_sorted_rows(profiles.read(), "node_id", "start_epoch", "end_epoch")
    assert bounds == [(1, 100, 210), (2, 0, 50), (3, 0, 60)]


@pytest.mark.parametrize("broadcast_rows", [ledger.MAX_BROADCAST_ROWS, 0])
def test_corrections_across_partitions_scan_stored_trace_once(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(ledger, "MAX_BROADCAST_ROWS", broadcast_rows)
    step = ledger.SEQS_PER_RANGE // 10
    logged_at = datetime(2023, 7, 9, tzinfo=timezone.utc)
    rows = [(n * step, n % 2, "1", 100.0 * n, 100.0 * n + 10) for n in range(40)]
    profiles = IncrementalProfiles(
        create_local_df(spark, rows, INTERVAL_SCHEMA), str(tmp_path)
    )
    profiles.refresh(create_local_df(spark, [], FEED_SCHEMA))

    rows_read = spark.sparkContext.accumulator(0)
    read_partitions = BatchTable.read_partitions

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_partitions_spy(table, *args, **kwargs):
        df = read_partitions(table, *args, **kwargs)
        return (
            df.mapInArrow(count_rows, df.schema)
            if table.path.endswith("stored")
            else df
        )

    monkeypatch.setattr(BatchTable, "read_partitions", read_partitions_spy)
    for batch, boundary_indices in enumerate(((0, 39), (2, 37)), 1):
        retractions = [
            (100 * batch + n, logged_at, n * step, 0, "0", 0, 1)
            for n in (*boundary_indices, 15, 25)
        ]
        profiles.apply(create_local_df(spark, retractions, FEED_SCHEMA))
        assert rows_read.value == batch * len(rows)
    bounds = collect_sorted_rows(profiles.read(), "node_id", "start_epoch", "end_epoch")
    assert bounds == [(0, 400, 3810), (1, 100, 3510)]


def test_trace_merge_rewrites_one_partition_and_reads_without_shuffle_or_join(
    spark, tmp_path
):
    store = TraceStore.create(make_three_range_trace(spark), str(tmp_path))
    store.merge(make_message_df(spark, 7, ledger.SEQS_PER_RANGE, 2, 0, 50))
    merged_df = store.read()
    assert collect_sorted_rows(merged_df, "node_id", "message_id") == [
        (1, None),
        (1, None),
        (2, 7),
    ]
    assert len(list(tmp_path.glob("*1/*/part-*"))) == 1
    plan = merged_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_profile_merge_writes_only_upserted_rows(spark, tmp_path):
    store = ProfileStore.create(
        make_profiles_df(spark, THREE_CLUSTER_MACHINES), str(tmp_path)
    )
    for node in (1, 2):
        store.merge(
            make_profiles_df(spark, THREE_CLUSTER_MACHINES).filter(
                col("node_id") == node
            )
        )
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 12 + 2
    assert collect_sorted_rows(store.read().filter("outcome != 'kept'"), "node_id") == [
        (2,)
    ]
