"""Test that CLI commands dispatch to the jobs with the correct arguments."""

from datetime import datetime, timezone

import pytest

from fleetspan.cli import main
from fleetspan.functions.epochs import DAY
from fleetspan.jobs.merging import IncrementalProfiles
from fleetspan.sources.profile_csv import HEADER
from fleetspan.sources.tables import FEED_SCHEMA, INTERVAL_SCHEMA
from fleetspan.streaming.feed_views import QualificationChanges
from fleetspan.streaming.trace_views import LiveProfiles
from tests.awkward import write_parquet_file
from tests.building import list_part_files, collect_sorted_rows

PROFILE_LINE = "7,24.0000,2.00,0,172800"


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "trace").mkdir()
    (tmp_path / "trace" / "a.txt").write_text("0 7 1 0 172800\n")
    return lambda command: main(
        [arg.replace("./", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.mark.parametrize(
    "command, text",
    [
        ("profile", PROFILE_LINE),
        ("totals --shards 2", "7\t172800"),
        ("qualified --min-days 2", PROFILE_LINE),
    ],
)
def test_trace_jobs_write_expected_output(run, tmp_path, command, text):
    run(f"{command} ./trace ./out")
    assert (
        "".join(file.read_text() for file in list_part_files(tmp_path / "out"))
        == text + "\n"
    )


@pytest.mark.parametrize(
    "command, message",
    [
        ("profile ./trace ./trace", "already exists"),
        ("totals ./absent ./out", "PATH_NOT_FOUND"),
    ],
)
def test_invalid_path_exits_with_error_message(run, command, message):
    with pytest.raises(SystemExit, match=message):
        run(command)


def test_export_prints_preview_and_report_reads_its_output(run, capsys):
    run("export ./trace ./out")
    assert capsys.readouterr().out.splitlines() == [HEADER, PROFILE_LINE]
    run("report ./out/profiles.csv ./report")
    assert "100.0" in capsys.readouterr().out


def test_table_jobs_read_loaded_trace(run, spark, tmp_path):
    run("load ./trace ./loaded")
    run("shard ./loaded/intervals ./shards --shards 2")
    run("daily ./shards ./daily")
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/daily"), "active_seconds")
        == [(86_400,)] * 2
    )


def test_checks_report_file_name_and_line_number(run, spark, tmp_path):
    # The invalid lines are synthetic test data.
    (tmp_path / "trace" / "b.txt").write_text("# note\n0 7 1 0 x\n")
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{PROFILE_LINE}\n{PROFILE_LINE}\n")
    run("check-trace ./trace ./checked")
    run("check-profiles ./a.csv ./audit")
    line_counts_df, errors_df = (
        spark.read.parquet(f"{tmp_path}/checked/{t}") for t in ("census", "faults")
    )
    assert collect_sorted_rows(line_counts_df, "file_name", "all_lines") == [
        ("a.txt", 1),
        ("b.txt", 2),
    ]
    assert collect_sorted_rows(errors_df.drop("line_id")) == [
        ("b.txt", 2, "bad_end", "x")
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/audit")) == [
        (3, "repeated_id", "a.csv", 7)
    ]


def test_follow_processes_available_data_and_stops(run, spark, tmp_path):
    run("follow profiles ./trace ./view")
    assert collect_sorted_rows(
        LiveProfiles(spark, f"{tmp_path}/view").read(), "node_id"
    ) == [(7,)]


def test_feed_commands_apply_changes_to_stored_trace(run, spark, tmp_path):
    logged_at = datetime(2023, 7, 1, tzinfo=timezone.utc)
    write_parquet_file(
        tmp_path / "stored" / "a", [(1, 7, "1", 0, 100)], INTERVAL_SCHEMA
    )
    write_parquet_file(
        tmp_path / "feed" / "a", [(1, logged_at, 1, 7, "1", 0, 300 * DAY)], FEED_SCHEMA
    )
    run("refresh ./stored ./feed ./profiles")
    run("follow-qualification ./stored ./feed ./view")
    stored_df = spark.read.parquet(f"{tmp_path}/stored")
    profiles = IncrementalProfiles(stored_df, f"{tmp_path}/profiles").read()
    assert collect_sorted_rows(profiles, "active_span_days") == [(300.0,)]
    changes = QualificationChanges(stored_df, f"{tmp_path}/view").read()
    assert collect_sorted_rows(changes, "direction") == [("gained",)]


def test_analyses_are_listed_and_run_by_name(run, spark, tmp_path, capsys, empty_dir):
    run("list")
    assert "profile_count: The number of machines" in capsys.readouterr().out
    run(f"analyze profile_count {empty_dir} --output ./count")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/count")) == [(0,)]
