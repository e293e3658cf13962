"""Read and write profile CSVs: five unquoted fields, hours with 4 decimals and days with 2."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    format_string,
    get,
    lit,
    split,
    when,
)

from fleetspan.functions.numbers import (
    finite_or_null,
    is_finite,
    parse_decimal,
    parse_integer,
)
from fleetspan.functions.rows import projection_barrier, assert_no_invalid_rows
from fleetspan.sources import files
from fleetspan.sources.shards import shard_by_machine
from fleetspan.sources.tables import PROFILE_COLUMNS, PROFILE_TYPES
from fleetspan.sources.text import read_lines

HEADER = ",".join(PROFILE_COLUMNS)

_DECIMAL_PLACES = {"avg_hours_per_day": 4, "active_span_days": 2}
_NULL_VALUES = ["", "NaN"]
_PARSERS = {"bigint": parse_integer, "double": parse_decimal}
_WHITESPACE = " \t\n\x0b\f\r"


def _split_and_trim_fields(line: Column) -> Column:
    """Split a line into trimmed fields.

    Trimming is slow, so it is applied only to the rare lines that contain whitespace.
    """
    limit = len(PROFILE_COLUMNS) + 1
    fields = split(line, ",", limit)
    trimmed = (btrim(get(fields, i), lit(_WHITESPACE)) for i in range(limit))
    return when(line.rlike(r"\A\S*+\z"), fields).otherwise(array(*trimmed))


def parse_profile_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into the five profile columns and an ``unreadable`` flag.

    Blank lines and headers are skipped wherever they occur. Empty, missing and ``NaN`` fields
    become null. A field that is not a finite number of its type also becomes null, and marks the
    line as unreadable, as does a sixth field. Lines are split manually because Spark's CSV reader
    cannot distinguish these cases.
    """
    line = col("line")
    data_df = lines_df.filter(
        line.rlike(r"\S") & ~line.startswith(f"{PROFILE_COLUMNS[0]},")
    )
    fields = {name: get("cells", i) for i, name in enumerate(PROFILE_COLUMNS)}
    values = {
        name: _PARSERS[dtype](fields[name]) for name, dtype in PROFILE_TYPES.items()
    }
    parse_errors = [
        col(name).isNull() & ~fields[name].isin(_NULL_VALUES)
        for name in PROFILE_COLUMNS
    ]
    is_malformed = reduce(
        or_, parse_errors, get("cells", len(PROFILE_COLUMNS)).isNotNull()
    )
    return (
        data_df.select("*", projection_barrier(cells=_split_and_trim_fields(line)))
        .select("*", projection_barrier(**values))
        .withColumns({name: finite_or_null(col(name)) for name in _DECIMAL_PLACES})
        .withColumn("unreadable", coalesce(is_malformed, lit(False)))
        .drop("cells")
    )


def read_profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name`` and the profile columns from CSV files with or without a header.

    A missing path fails immediately. A malformed line fails lazily, when the rows are evaluated.
    """
    parsed_df = parse_profile_lines(read_lines(spark, path))
    message = format_string("unreadable profile line in %s: %s", "file_name", "line")
    validated_df = assert_no_invalid_rows(
        parsed_df, col("unreadable"), message, PROFILE_COLUMNS
    )
    return validated_df.select("file_name", *PROFILE_COLUMNS)


def _format_decimals(profiles_df: DataFrame) -> DataFrame:
    return profiles_df.select(PROFILE_COLUMNS).withColumns(
        {
            name: when(is_finite(col(name)), format_string(f"%.{places}f", name))
            for name, places in _DECIMAL_PLACES.items()
        }
    )


def write_profile_csv(
    profiles_df: DataFrame,
    output_dir: str,
    num_shards: int | None = None,
    header: bool = False,
    mode: str = "errorifexists",
) -> None:
    """Write at most ``num_shards`` CSV files, partitioned by ``node_id`` and each sorted by it."""
    formatted_df = _format_decimals(shard_by_machine(profiles_df, num_shards))
    formatted_df.write.option("maxRecordsPerFile", 0).csv(
        output_dir, mode=mode, header=header
    )


def export_profile_csv(profiles_df: DataFrame, path: str) -> None:
    """Create or overwrite a single CSV file with a header, sorted by ``node_id``."""
    with files.joined_file(profiles_df.sparkSession, path, HEADER + "\n") as parts_dir:
        _format_decimals(profiles_df.orderBy("node_id")).write.csv(
            parts_dir, compression="none"
        )
