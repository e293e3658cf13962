"""End-to-end tests of the trace file jobs and their exact output. Malformed lines are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException

from fleetspan.jobs import loading, trace_jobs
from fleetspan.runtime import create_local_df
from fleetspan.sources.profile_csv import HEADER
from fleetspan.sources.tables import INTERVAL_SCHEMA, read_table
from tests.building import (
    list_part_files,
    make_lines_df,
    collect_sorted_rows,
    make_trace_df,
)
from tests.comparing import assert_same_rows

TRACE = """\
# row machine state from until
0\t10\t1\t1000.906\t11800.922
1\t10\t0\t11800.922\t99000.312
2\t9\t1\t0.5\t540000.156
3\t9\t1\t25380000.031\t25920000.998
4\t-3\t1\t200\t100
"""
PROFILE_LINES = ["9,1.0000,300.00,0,25920000", "10,24.0000,0.13,1000,11800"]


@pytest.fixture
def trace(tmp_path):
    (tmp_path / "trace").mkdir()
    (tmp_path / "trace" / "a.txt").write_text(TRACE)
    return tmp_path / "trace"


@pytest.fixture
def damaged_trace(trace):
    (trace / "b.txt").write_text("5\t10\t1\t0\tx\n")
    return trace


@pytest.fixture
def output(tmp_path):
    return tmp_path / "results" / "output"


def read_output_lines(output_dir):
    return [
        line
        for file in list_part_files(output_dir)
        for line in file.read_text().splitlines()
    ]


def test_profile_job_writes_fixed_decimals_and_skips_malformed_lines(
    spark, damaged_trace, output
):
    trace_jobs.run_profile(spark, str(damaged_trace), str(output), shards=1)
    assert read_output_lines(output) == PROFILE_LINES
    assert (output / "_SUCCESS").exists()


def test_totals_job_reads_single_file_and_writes_one_shard_by_default(
    spark, trace, output
):
    trace_jobs.run_totals(spark, str(trace / "a.txt"), str(output))
    (file,) = list_part_files(output)
    assert file.read_text() == "-3\t-100\n9\t1080000\n10\t10800\n"


def test_failed_totals_job_leaves_no_output(spark, damaged_trace, output):
    with pytest.raises(PySparkException, match="malformed active line"):
        trace_jobs.run_totals(spark, str(damaged_trace), str(output))
    assert not output.exists()


@pytest.mark.parametrize("thresholds, kept", [((), 0), ((0, 7200), 1)])
def test_qualified_job_applies_thresholds(
    spark, damaged_trace, output, thresholds, kept
):
    trace_jobs.run_qualified(spark, str(damaged_trace), str(output), *thresholds)
    assert read_output_lines(output) == [PROFILE_LINES[kept]]


@pytest.mark.parametrize("job", ["run_profile", "run_totals", "run_qualified"])
def test_jobs_raise_on_existing_output_without_modifying_it(spark, trace, job):
    with pytest.raises(FileExistsError):
        getattr(trace_jobs, job)(spark, str(trace), str(trace))
    assert [file.read_text() for file in trace.iterdir()] == [TRACE]


@pytest.mark.parametrize("job, separator", [("run_profile", ","), ("run_totals", "\t")])
def test_shards_are_sorted_and_contain_each_machine_once(
    spark, tmp_path, output, job, separator
):
    node_ids = range(-50, 150)
    (tmp_path / "a.txt").write_text(
        "".join(f"0 {m} 1 0 9\n" for m in [*node_ids, *node_ids][::-1])
    )
    getattr(trace_jobs, job)(spark, str(tmp_path / "a.txt"), str(output), shards=3)
    shards = [
        [int(line.split(separator)[0]) for line in file.read_text().splitlines()]
        for file in list_part_files(output)
    ]
    assert len(shards) == 3
    assert all(shard == sorted(shard) for shard in shards)
    assert sorted(sum(shards, [])) == list(node_ids)


def test_export_overwrites_stale_output_and_preserves_unrelated_files(
    spark, damaged_trace, output
):
    (output / "shards" / "_temporary").mkdir(parents=True)
    (output / "shards" / "part-99999.csv").write_text("77,1.0000,1.00,0,86400\n")
    (output / "notes.txt").write_text("kept")
    for _ in range(2):
        export = trace_jobs.run_export(spark, str(damaged_trace), str(output))
        assert export.preview == [HEADER, *PROFILE_LINES]
        assert (output / "profiles.csv").read_text() == "\n".join(
            [HEADER, *PROFILE_LINES, ""]
        )
    assert sorted(read_output_lines(output / "shards")) == sorted(PROFILE_LINES)
    assert (output / "notes.txt").read_text() == "kept"


def test_export_raises_if_output_would_overwrite_input(spark, output):
    (output / "shards").mkdir(parents=True)
    (output / "shards" / "a.txt").write_text(TRACE)
    with pytest.raises(ValueError, match="would destroy the input"):
        trace_jobs.run_export(spark, str(output / "shards" / "a.txt"), str(output))


def test_load_trace_is_idempotent(spark, output):
    lines = ["# note", "", "0 7 up 2.5 1", "0 7 1 10", "0 x 0 1 2", "0 7 0 1 NaN "]
    for _ in range(2):
        loading.load_trace(make_lines_df(spark, lines), str(output))
    assert collect_sorted_rows(spark.read.parquet(f"{output}/intervals")) == [
        (2, "a.txt", 7, "up", 2.5, 1.0)
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/set_aside")) == [
        (3, "a.txt", lines[3], "short_line"),
        (4, "a.txt", lines[4], "bad_id"),
        (5, "a.txt", lines[5], "bad_end"),
    ]


def test_daily_table_is_overwritten_on_rerun(spark, output):
    loading.write_daily_activity(make_trace_df(spark, {1: [(0, 10)]}), str(output))
    loading.write_daily_activity(make_trace_df(spark, {2: [(-5, 7)]}), str(output))
    daily_df = spark.read.parquet(str(output))
    assert collect_sorted_rows(
        daily_df, "node_id", "active_seconds", "sessions_started"
    ) == [(2, 5, 1), (2, 7, 0)]


def test_trace_shards_preserve_all_rows_and_isolate_skewed_key(
    spark, awkward_dir, output
):
    node_ids = [*range(1000, 3000), *[5000] * 1500]
    skewed_df = create_local_df(
        spark, [(0, node, "1", 0.0, 1.0) for node in node_ids], INTERVAL_SCHEMA
    )
    intervals_df = read_table(spark, awkward_dir, "state_intervals").union(skewed_df)
    loading.write_trace_shards(intervals_df, str(output))

    assert_same_rows(spark.read.parquet(str(output)), intervals_df)
    shards = [
        pq.read_table(file)["node_id"].to_pylist() for file in list_part_files(output)
    ]
    assert len(shards) == 10
    assert all(
        ids == sorted(ids, key=lambda node: (node is not None, node)) for ids in shards
    )
    *other_sizes, largest_size = sorted(map(len, shards))
    assert largest_size < 1550 and max(other_sizes) < 1.1 * min(other_sizes)
    inventory = collect_sorted_rows(
        loading.read_shard_inventory(spark, str(output)).drop("active_rows")
    )
    expected = [
        (n, shard, 1, ids.count(n))
        for shard, ids in enumerate(shards)
        for n in set(ids)
    ]
    assert len(inventory) == len(expected) and set(inventory) == set(expected)


def test_trace_shards_are_overwritten_only_with_replace_flag(spark, output):
    loading.write_trace_shards(make_trace_df(spark, {1: [(0, 1)]}), str(output))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        loading.write_trace_shards(make_trace_df(spark, {2: [(0, 1)]}), str(output))
    loading.write_trace_shards(
        make_trace_df(spark, {3: [(0, 1)]}), str(output), replace=True
    )
    assert collect_sorted_rows(spark.read.parquet(str(output)), "node_id") == [(3,)]
