"""Parse raw trace text into typed intervals, and report on skipped or malformed lines.

A line contains a row index, a machine id, a state, a start and an end, separated by ASCII
whitespace. Leading whitespace counts as an empty row index, and tokens after the fifth are ignored.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    get,
    lit,
    octet_length,
    pmod,
    split,
    when,
)

from fleetspan.functions.bits import MASK_BITS, shift_right, single_bit
from fleetspan.functions.numbers import parse_decimal, parse_integer, is_within_limit
from fleetspan.functions.rows import projection_barrier, assert_no_invalid_rows
from fleetspan.operators.intervals import ACTIVE_STATE, MAX_ABS_TIMESTAMP
from fleetspan.runtime import materialize
from fleetspan.stats.running import with_running_total

# Fast path for typical lines, whose numbers have too few digits to be out of range.
_VALID_LINE_PATTERN = r"\A\d++\t\d{1,18}+\t\d\t\d{1,10}+\.\d++\t\d{1,10}+\.\d++\z"

_IRREGULAR_SEPARATORS = (" ", "\t\t", "\n", "\x0b", "\f", "\r")
_TOKEN_COLUMNS = ("node_token", "event_type", "start_token", "end_token")
_TOKEN_COLUMN_BY_REASON = {
    "bad_id": "node_token",
    "bad_start": "start_token",
    "bad_end": "end_token",
}
_LINE_CLASSES = (
    "comment",
    "blank",
    "short",
    "inactive",
    "bad_id",
    "bad_time",
    "active",
)


def _is_comment() -> Column:
    return col("line").startswith("#")


def _is_blank() -> Column:
    return ~col("line").rlike(r"\S")


def _has_missing_fields() -> Column:
    # Trailing whitespace produces an empty last token, which does not count as a field.
    return coalesce(col("end_token"), lit("")) == ""


def _with_tokens(lines: DataFrame) -> DataFrame:
    line = col("line")
    limit = len(_TOKEN_COLUMNS) + 2
    # Nearly all lines are separated by single tabs, and splitting on tabs is twice as fast.
    tab_tokens = split(line, "\t", limit)
    whitespace_tokens = split(line, r"\s+", limit)
    is_irregular = reduce(or_, map(line.contains, _IRREGULAR_SEPARATORS))
    tokens = when(is_irregular, whitespace_tokens).otherwise(tab_tokens)
    return (
        lines.select("*", projection_barrier(tokens=tokens))
        .withColumns(
            {name: get("tokens", i) for i, name in enumerate(_TOKEN_COLUMNS, start=1)}
        )
        .drop("tokens")
    )


def _with_parsed_numbers(tokenized_lines: DataFrame) -> DataFrame:
    """Add the typed id and times, and ``reason``: the first parse error, or null for a valid line."""

    def is_invalid_time(col_name: str) -> Column:
        return col(col_name).isNull() | ~is_within_limit(
            col(col_name), MAX_ABS_TIMESTAMP
        )

    parsed_cols = projection_barrier(
        node_id=parse_integer(col("node_token")),
        start_time=parse_decimal(col("start_token")),
        end_time=parse_decimal(col("end_token")),
    )
    reason = (
        when(_has_missing_fields(), "short_line")
        .when(col("node_id").isNull(), "bad_id")
        .when(is_invalid_time("start_time"), "bad_start")
        .when(is_invalid_time("end_time"), "bad_end")
    )
    return tokenized_lines.select("*", parsed_cols).withColumn("reason", reason)


def _parse_active_lines(lines: DataFrame) -> DataFrame:
    """Parse active lines, filtering on state first to avoid tokenizing the trace's inactive half."""
    is_active = col("line").rlike(rf"\A\S*+\s++\S++\s++{ACTIVE_STATE}\s")
    return _with_parsed_numbers(split_fields(lines.filter(is_active)))


def _select_interval_columns(parsed_lines: DataFrame) -> DataFrame:
    lineage_cols = [
        name for name in ("line_id", "file_name") if name in parsed_lines.columns
    ]
    return parsed_lines.select(
        *lineage_cols, "node_id", "event_type", "start_time", "end_time"
    )


def drop_comments(lines: DataFrame) -> DataFrame:
    """Drop blank lines and those whose first character is ``#``."""
    return lines.filter(~_is_comment() & ~_is_blank())


def split_fields(lines: DataFrame) -> DataFrame:
    """Add the id, state, start and end as string columns, dropping comments and incomplete lines."""
    return _with_tokens(lines.filter(~_is_comment())).filter(~_has_missing_fields())


def parse_lenient(lines: DataFrame) -> DataFrame:
    """Parse the active intervals in ``lines``, skipping any with a malformed number."""
    return _select_interval_columns(
        _parse_active_lines(lines).filter(col("reason").isNull())
    )


def parse_strict(lines: DataFrame) -> DataFrame:
    """Parse the active intervals in ``lines``, failing the job if any has a malformed number."""
    parsed_lines = _parse_active_lines(lines)
    message = format_string("malformed active line (%s): %s", "reason", "line")
    numeric_cols = ["node_id", "start_time", "end_time"]
    return _select_interval_columns(
        assert_no_invalid_rows(
            parsed_lines, col("reason").isNotNull(), message, numeric_cols
        )
    )


def parse_all_states(lines: DataFrame) -> DataFrame:
    """Parse all intervals in ``lines``, active or not, skipping any with a malformed number."""
    return _select_interval_columns(
        _with_parsed_numbers(split_fields(lines)).filter(col("reason").isNull())
    )


def get_unparseable_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that ``parse_all_states`` skips, each with its ``reason``."""
    candidate_lines = drop_comments(
        lines.filter(~col("line").rlike(_VALID_LINE_PATTERN))
    )
    parsed_lines = _with_parsed_numbers(_with_tokens(candidate_lines))
    return parsed_lines.filter(col("reason").isNotNull()).select(
        *lines.columns, "reason"
    )


def count_lines_by_class(lines: DataFrame) -> DataFrame:
    """Return each file's size and how many of its lines the jobs would use or skip, by reason."""
    line_class = (
        when(_is_comment(), "comment")
        .when(_has_missing_fields(), when(_is_blank(), "blank").otherwise("short"))
        .when(col("event_type") != ACTIVE_STATE, "inactive")
        .when(col("reason") == "bad_id", "bad_id")
        .when(col("reason").isNotNull(), "bad_time")
        .otherwise("active")
    )
    return (
        _with_parsed_numbers(_with_tokens(lines))
        .select("file_name", "line", projection_barrier(line_class=line_class))
        .groupBy("file_name")
        .agg(
            count("*").alias("all_lines"),
            F.sum(octet_length("line") + 1).alias("size_bytes"),
            *(
                count_if(col("line_class") == c).alias(f"{c}_lines")
                for c in _LINE_CLASSES
            ),
        )
    )


def find_malformed_active_lines(lines: DataFrame) -> DataFrame:
    """Locate each line that ``parse_strict`` fails on and ``parse_lenient`` skips.

    ``line_no`` is the 1-based position within the file, ordered by ``line_id``. Line ids are packed
    into bitmasks for counting, so 64 consecutive ids are shuffled as a single row.
    """
    bit_index = pmod("line_id", MASK_BITS)
    first_id = (col("line_id") - bit_index).alias("first_id")
    masks = lines.groupBy("file_name", first_id).agg(
        bit_or(single_bit(bit_index)).alias("ids")
    )
    cumulative_counts = with_running_total(
        materialize(masks),
        "last_no",
        order="first_id",
        weight=bit_count("ids"),
        by=["file_name"],
    )
    line_no = col("last_no") + 1 - bit_count(shift_right(col("ids"), bit_index))
    invalid_tokens = (
        when(col("reason") == reason, col(c))
        for reason, c in _TOKEN_COLUMN_BY_REASON.items()
    )
    return (
        _parse_active_lines(lines)
        .filter(col("reason").isNotNull())
        .select(
            "line_id",
            "file_name",
            first_id,
            "reason",
            coalesce(*invalid_tokens).alias("token"),
        )
        .join(cumulative_counts, ["file_name", "first_id"])
        .select("line_id", "file_name", line_no.alias("line_no"), "reason", "token")
    )
