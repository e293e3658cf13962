"""Tests for readers, writers and file handling. The malformed lines are synthetic."""

import gzip
import math
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException

from fleetspan.runtime import create_local_df
from fleetspan.sources import files
from fleetspan.sources.profile_csv import HEADER, export_profile_csv, read_profile_csv
from fleetspan.sources.tables import PROFILE_SCHEMA
from fleetspan.sources.text import read_lines, read_numbered_lines
from tests.building import collect_sorted_rows


def test_reads_lines_and_file_names_from_nested_and_compressed_files(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "a b+c%.txt").write_text("one\n\ntwo")
    (tmp_path / "z.txt.gz").write_bytes(gzip.compress(b"three\n"))
    assert collect_sorted_rows(read_lines(spark, tmp_path)) == [
        ("a b+c%.txt", ""),
        ("a b+c%.txt", "one"),
        ("a b+c%.txt", "two"),
        ("z.txt.gz", "three"),
    ]


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path, set_conf):
    lines = [str(number) * (number % 7) for number in range(2000)]
    (tmp_path / "long.txt").write_text("".join(f"{line}\n" for line in lines))
    set_conf("spark.sql.files.maxPartitionBytes", 1000)
    numbered_df = read_numbered_lines(spark, tmp_path / "long.txt")
    assert collect_sorted_rows(numbered_df, "line_id", "line") == list(
        enumerate(lines, start=1)
    )


def test_profile_fields_are_trimmed_and_nullable(spark, tmp_path):
    lines = [HEADER, " 1 ,2.5,\t3e1,+4,5\r", "", "2,NaN,,7", HEADER, ",48.0", ",48.0"]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    (tmp_path / "only header.csv").write_text(HEADER)
    assert collect_sorted_rows(read_profile_csv(spark, tmp_path)) == [
        ("a.csv", None, 48.0, None, None, None),
        ("a.csv", None, 48.0, None, None, None),
        ("a.csv", 1, 2.5, 30.0, 4, 5),
        ("a.csv", 2, None, None, 7, None),
    ]


@pytest.mark.parametrize(
    "line",
    [
        "1,2,3,4,5,",
        "1, 2,3,4,5, ",
        "1.0,2,3,4,5",
        "1,inf,3,4,5",
        "1,1e999",
        "1,2,3,4.0",
    ],
)
def test_malformed_profile_line_raises(spark, tmp_path, line):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1,2,3,4,5\n{line}\n")
    with pytest.raises(PySparkException, match="unreadable profile line in a.csv"):
        read_profile_csv(spark, tmp_path).filter("node_id + end_epoch > 0").count()


def test_missing_profile_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_profile_csv(spark, tmp_path / "absent.csv")


@pytest.fixture(
    params=["LocalFileSystem", "RawLocalFileSystem"], ids=["copying", "concatenating"]
)
def file_system(request, spark):
    """Set the Hadoop file system. ``RawLocalFileSystem`` supports native concat, like HDFS."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.file.impl", f"org.apache.hadoop.fs.{request.param}")
    conf.set("fs.file.impl.disable.cache", "true")
    yield
    conf.unset("fs.file.impl")
    conf.unset("fs.file.impl.disable.cache")


@pytest.mark.usefixtures("file_system")
def test_export_concatenates_part_files_in_order_and_overwrites_target(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    path = tmp_path / "all machines.csv"
    path.write_text("an earlier export")
    rows = [(node_id, 1.5, math.nan, None, node_id) for node_id in range(300, -300, -1)]
    export_profile_csv(create_local_df(spark, rows, PROFILE_SCHEMA), str(path))
    lines = [f"{node_id},1.5000,,,{node_id}" for node_id in range(-299, 301)]
    assert path.read_text().splitlines() == [HEADER, *lines]
    assert not list(tmp_path.glob(".pending*"))


def test_interrupted_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(KeyboardInterrupt), files.new_output(
        spark, str(tmp_path / "out")
    ) as path:
        files.write_text(spark, f"{path}/part-0", "half a result")
        raise KeyboardInterrupt
    assert not list(tmp_path.iterdir())


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError, match="notes.txt"):
        files.replace_table(spark.range(1), str(tmp_path))


def test_discard_deletes_only_directories_created_in_current_run(spark, tmp_path):
    (tmp_path / "earlier").mkdir()
    managed_dirs = files.ManagedDirectories(spark)
    paths = [managed_dirs.claim(str(tmp_path / name)) for name in ("earlier", "new")]
    Path(paths[1]).mkdir()
    for path in [*paths, str(tmp_path)]:
        managed_dirs.discard(path)
    assert [path.name for path in tmp_path.iterdir()] == ["earlier"]


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path, set_conf):
    (tmp_path / "a.txt").write_text("".join(f"{n}\n" for n in range(1, 5001)))
    set_conf("spark.sql.files.maxPartitionBytes", 3000)
    numbered_df = read_numbered_lines(spark, tmp_path / "a.txt")
    set_conf("spark.sql.files.maxPartitionBytes", 4700)
    assert collect_sorted_rows(numbered_df, "line_id", "line") == [
        (n, str(n)) for n in range(1, 5001)
    ]
