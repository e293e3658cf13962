"""Streaming view tests. Most interrupt the second micro-batch and then restart the query."""

import math
import os
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from fleetspan.functions.epochs import DAY, HOUR, WEEK
from fleetspan.runtime import create_local_df
from fleetspan.sources.tables import FEED_SCHEMA, INTERVAL_SCHEMA
from fleetspan.streaming import feed_views, inputs, trace_views
from fleetspan.streaming.ledger import CorrectedTrace
from tests.awkward import write_parquet_file
from tests.building import collect_sorted_rows
from tests.stopping import stop_at_upsert


def make_message(message_id, seq, node, start, end, state="1", day=0):
    logged_at = datetime(2023, 7, 1, tzinfo=timezone.utc) + timedelta(days=day)
    return message_id, logged_at, seq, node, state, start, end


def make_interval(node, start, end):
    return 0, node, "1", start, end


class StreamInputDir:
    """A streaming source directory to which a test writes one file per micro-batch."""

    def __init__(self, spark, input_dir, open_stream):
        self._spark = spark
        self._folder = input_dir
        self._open_stream = open_stream
        input_dir.mkdir()

    def add(self, rows):
        path = self._folder / str(len(list(self._folder.iterdir())))
        if self._open_stream is inputs.stream_lines:
            path.write_text("\n".join(rows))
        else:
            is_feed = self._open_stream is inputs.stream_feed
            write_parquet_file(path, rows, FEED_SCHEMA if is_feed else INTERVAL_SCHEMA)
        return path

    def stream(self):
        return self._open_stream(self._spark, str(self._folder))


@pytest.fixture
def two_batches(spark, tmp_path):
    """Return a runner that collects a view's rows after batch 1 and after a replay of batch 2."""

    def run(make_view, open_stream, last_table, first_batch, second_batch):
        source = StreamInputDir(spark, tmp_path / "in", open_stream)
        view_dir = str(tmp_path / "view")
        source.add(first_batch)
        after_first = collect_sorted_rows(
            make_view(spark, view_dir).catch_up(source.stream())
        )
        os.utime(source.add(second_batch), (10**9, 10**9))
        with stop_at_upsert(last_table, batch=2, after_writing=True):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                make_view(spark, view_dir).catch_up(source.stream())
        return after_first, collect_sorted_rows(
            make_view(spark, view_dir).catch_up(source.stream())
        )

    return run


def test_profiles_update_incrementally_from_new_files(two_batches):
    # The malformed line is synthetic.
    first_batch = [f"0 1 1 0 {100 * DAY}", "1 2 1 5 5", "2 1 1 x 9"]
    second_batch = [f"3 1 1 {250 * DAY} {300 * DAY}", "4 2 1 9 10"]
    view_cls = trace_views.LiveProfiles
    assert two_batches(
        view_cls, inputs.stream_lines, "profiles", first_batch, second_batch
    ) == (
        [(1, 24.0, 100.0, 0, 100 * DAY, False)],
        [(1, 12.0, 300.0, 0, 300 * DAY, True), (2, 4.8, 0.0, 5, 10, False)],
    )


def test_late_rows_update_earlier_days(two_batches):
    first_batch = [make_interval(1, -HOUR, HOUR), make_interval(1, 64 * DAY, 65 * DAY)]
    second_batch = [make_interval(1, -HOUR, 0), make_interval(2, 0, 2 * HOUR)]
    view_cls = trace_views.DailyFleetActivity
    before, after = two_batches(
        view_cls, inputs.stream_intervals, "dates", first_batch, second_batch
    )
    assert before[:2] == [
        (date(1969, 12, 31), 1, HOUR, 1.0),
        (date(1970, 1, 1), 1, HOUR, 1.0),
    ]
    assert [row[1:] for row in after] == [
        (1, 2 * HOUR, 2.0),
        (2, 3 * HOUR, 1.5),
        (1, DAY, 24.0),
    ]


def test_late_row_merges_two_periods(two_batches):
    first_batch = [
        make_interval(1, 0, WEEK - 300),
        make_interval(1, 3 * WEEK, 4 * WEEK),
    ]
    second_batch = [
        make_interval(1, WEEK, 3 * WEEK - 300),
        make_interval(1, 4 * WEEK + 301, 5 * WEEK),
    ]
    view_cls = trace_views.UsablePeriods
    assert two_batches(
        view_cls, inputs.stream_intervals, "periods", first_batch, second_batch
    ) == (
        [(1, 0, WEEK - 300, 1), (1, 3 * WEEK, 4 * WEEK, 1)],
        [(1, 0, 4 * WEEK, 3), (1, 4 * WEEK + 301, 5 * WEEK, 1)],
    )


def test_corrections_reassign_time_between_machines(two_batches):
    first_batch = [
        make_message(5, 1, 1, 0, 10),
        make_message(6, 2, 2, 0, 20),
        make_message(7, 3, 2, 9, 5),
    ]
    second_batch = [
        make_message(1, 1, 3, 0, 11, day=1),
        make_message(4, 2, 2, 0, 99),
        first_batch[2],
    ]
    assert two_batches(
        feed_views.CorrectedTotals,
        inputs.stream_feed,
        "totals",
        first_batch,
        second_batch,
    ) == (
        [(1, 1, 10), (2, 2, 16)],
        [(2, 2, 16), (3, 1, 11)],
    )


def test_qualification_is_gained_lost_and_restored(two_batches):
    stored_rows = [
        (n, n, "1", 0.0, float(days * DAY))
        for n, days in ((1, 299), (2, 300), (3, 400))
    ]

    def make_view(spark, view_dir):
        return feed_views.QualificationChanges(
            create_local_df(spark, stored_rows, INTERVAL_SCHEMA), view_dir
        )

    first_batch = [
        make_message(1, 9, 1, 299 * DAY, 300 * DAY),
        make_message(2, 2, 2, 0, 7),
    ]
    second_batch = [
        make_message(3, 9, 1, 0, 0, state="0"),
        make_message(4, 3, None, 0, 1),
    ]
    assert two_batches(
        make_view, inputs.stream_feed, "changes", first_batch, second_batch
    ) == (
        [(1, "gained", 300 * DAY, 300 * DAY), (2, "lost", 7, 7)],
        [(2, "lost", 7, 7), (3, "lost", None, None)],
    )


def test_stored_snapshot_is_prefiltered_and_excluded_rows_remain_correctable(
    spark, tmp_path
):
    # The invalid rows are synthetic.
    year = 365 * DAY
    included_rows = [(1, 1, "1", 0, year)] * 2 + [
        (2, 2, "1", 0, year),
        (3, 3, "1", year + 9, year),
    ]
    excluded_rows = [
        (1, 1, "0", 0, year),
        (4, 3, "0", 0, 30 * DAY),
        (5, None, "1", 0, year),
        (6, 2, None, 0, year),
        (7, 2, "1", math.nan, year),
        (8, 2, "1", 0, None),
    ]
    stored_df = create_local_df(spark, included_rows + excluded_rows, INTERVAL_SCHEMA)
    source = StreamInputDir(spark, tmp_path / "in", inputs.stream_feed)
    changes = [
        (1, 1, 0, 7),
        (4, 3, 0, 30 * DAY),
        (5, 5, 0, year),
        (6, None, 0, 1),
        (7, 2, 0, 1),
    ]
    source.add(
        [make_message(message_id, *change) for message_id, change in enumerate(changes)]
    )
    view = feed_views.QualificationChanges(stored_df, str(tmp_path / "view"))
    assert collect_sorted_rows(view.catch_up(source.stream())) == [
        (1, "lost", 7, 7),
        (3, "gained", 30 * DAY, year),
        (5, "gained", year, year),
    ]
    snapshot_df = spark.read.parquet(
        str(tmp_path / "view" / "stored"), recursiveFileLookup=True
    )
    assert collect_sorted_rows(snapshot_df, *stored_df.columns) == included_rows


def test_signed_messages_returns_additions_and_retractions_in_one_scan(spark, tmp_path):
    # The invalid messages are synthetic.
    null_fields = {"node": None, "start": None, "end": None, "state": None}
    first_batch = [
        make_message(1, 1, 7, 0, 10),
        make_message(2, 2, **null_fields),
        make_message(3, 3, 7, 0, 30),
    ]
    second_batch = [
        make_message(4, 1, **null_fields),
        make_message(5, 2, 8, 0, 20),
        make_message(6, None, 9, 0, 5),
        first_batch[2],
    ]
    trace = CorrectedTrace(spark, str(tmp_path))
    for batch_id, messages in enumerate((first_batch, second_batch), start=1):
        trace.apply(create_local_df(spark, 2 * messages, FEED_SCHEMA), batch_id)
    signed_df = trace.signed_messages(2)
    assert collect_sorted_rows(signed_df) == [
        (None, 9, "1", 0, 5, 1),
        (1, None, None, None, None, 1),
        (1, 7, "1", 0, 10, -1),
        (2, None, None, None, None, -1),
        (2, 8, "1", 0, 20, 1),
    ]
    trace.apply(create_local_df(spark, first_batch, FEED_SCHEMA), 3)
    assert trace.signed_messages(3).isEmpty()
    assert (
        signed_df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    )


def test_fourth_distinct_start_triggers_flapping_alert(two_batches):
    first_batch = [
        make_message(i, i, 1, start, 0)
        for i, start in enumerate([-900, -900.5, 100, 2699])
    ]
    second_batch = [make_message(8, 8, 1, 200, 0), first_batch[0]]
    assert two_batches(
        feed_views.FlappingAlerts,
        inputs.stream_feed,
        "alerts",
        first_batch,
        second_batch,
    ) == (
        [],
        [(1, -900, 4, -900, 2699)],
    )


def test_machines_are_flagged_stale_as_feed_time_advances(two_batches):
    first_batch = [
        make_message(1, 1, 1, 0, 50),
        make_message(2, 2, 2, 0, 50, state=None),
    ]
    second_batch = [
        make_message(3, 3, 1, 0, 40, state="0", day=1),
        make_message(4, 4, 2, math.nan, 60, day=8),
    ]
    results = two_batches(
        feed_views.StatusBoard, inputs.stream_feed, "status", first_batch, second_batch
    )
    before, after = ([(*row[:3], row[-1]) for row in rows] for rows in results)
    assert before == [(1, 1, True, False), (2, 2, False, False)]
    assert after == [(1, 1, True, False), (2, 2, False, True)]


def test_ingest_writes_each_message_exactly_once_across_restarts(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path / "in", inputs.stream_feed)
    view = feed_views.FeedIngest(spark, str(tmp_path / "view"))
    first_batch = [
        make_message(1, 1, 1, 9, 5, state="UP"),
        make_message(2, 1, None, None, 5, state=None),
    ]
    source.add(first_batch + first_batch)
    view.catch_up(source.stream())
    source.add(
        [
            *first_batch,
            make_message(3, 1, 1, 0, 1, state=None),
            make_message(4, 1, 1, 0, None),
        ]
    )
    view.catch_up(source.stream())
    # Delete the second batch's commit log entry so Spark treats it as incomplete and replays it.
    for commit_file in ("1", ".1.crc"):
        (tmp_path / "view" / "checkpoint" / "commits" / commit_file).unlink()
    view.catch_up(source.stream())
    assert collect_sorted_rows(view.landing(), "message_id") == [(1,)]
    rejected = [(2, "no_machine"), (3, "no_state"), (4, "bad_time")]
    assert collect_sorted_rows(view.quarantine(), "message_id", "status") == rejected


def test_running_view_processes_new_files_and_preserves_session_conf(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path / "in", inputs.stream_lines)
    view = trace_views.LiveProfiles(spark, str(tmp_path / "view"))
    original_conf = spark.conf.getAll
    query = view.start(source.stream(), every="100 milliseconds")
    try:
        (tmp_path / "whole.txt").write_text("0 1 1 0 10\n")
        os.link(tmp_path / "whole.txt", tmp_path / "in" / "whole.txt")
        query.processAllAvailable()
        assert collect_sorted_rows(view.read(), "node_id") == [(1,)]
        assert spark.conf.getAll == original_conf
    finally:
        query.stop()
