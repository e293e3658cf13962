"""Tests for trace line parsing and classification. Malformed lines are synthetic."""

import pytest
from pyspark.errors import PySparkException

from fleetspan.operators import trace_lines
from fleetspan.operators.intervals import is_valid_interval
from tests.building import make_lines_df, collect_sorted_rows

VALID_LINES = [
    "0\t7\t1\t10\t20",
    "0\t7\t1\t10.000\t20.0\r",
    "0  7 \t1 10 20 ",
    "x 7 1 10 20 extra tokens",
    "0 +007 1 1e1 2.E+1",
    "\t7\t1\t10\t20",
    "0\x0b7\f1 +10. 200e-1",
]
IGNORED_LINES = {
    "#0\t7\t1\t10\t20": "comment",
    "": "blank",
    " \t": "blank",
    "0 7 1 10 ": "short",
    "0,7,1,10,20": "short",
    "0\xa07\xa01\xa010\xa020": "short",
    " 0 7 1 10 20": "inactive",
    "0 7 01 10 20": "inactive",
    "0 7 1.0 10 20": "inactive",
    "0 bad 0 x y": "inactive",
}
MALFORMED_LINES = {
    "0 7.0 1 x y": ("bad_id", "7.0"),
    "0\t9223372036854775808\t1\t10\t20": ("bad_id", "9223372036854775808"),
    "0 ７ 1 10 20": ("bad_id", "７"),
    "0 7 1 NaN x": ("bad_start", "NaN"),
    "0 7 1 10:20 30": ("bad_start", "10:20"),
    "0 7 1 10d 20": ("bad_start", "10d"),
    "0 7 1 -1e999 20": ("bad_start", "-1e999"),
    "0\t7\t1\t10\t10000000000.1": ("bad_end", "10000000000.1"),
    "0 7 1 10 20\u2028": ("bad_end", "20\u2028"),
}


def test_lenient_parsing_keeps_only_valid_lines(spark):
    parsed_df = trace_lines.parse_lenient(
        make_lines_df(spark, [*VALID_LINES, *IGNORED_LINES, *MALFORMED_LINES])
    )
    expected = [(i, 7, 10.0, 20.0) for i in range(len(VALID_LINES))]
    assert (
        collect_sorted_rows(parsed_df, "line_id", "node_id", "start_time", "end_time")
        == expected
    )


def test_strict_parsing_does_not_validate_inactive_lines(spark):
    assert trace_lines.parse_strict(
        make_lines_df(spark, [*VALID_LINES, *IGNORED_LINES])
    ).count() == len(VALID_LINES)


@pytest.mark.parametrize("line", MALFORMED_LINES)
def test_strict_parsing_raises_on_malformed_line_despite_downstream_filter(spark, line):
    intervals_df = trace_lines.parse_strict(
        make_lines_df(spark, [*VALID_LINES, line]).checkpoint()
    )
    with pytest.raises(
        PySparkException, match=f"malformed active line .{MALFORMED_LINES[line][0]}"
    ):
        intervals_df.filter(is_valid_interval()).count()


def test_malformed_lines_report_line_number_and_first_error(spark):
    malformed_df = trace_lines.find_malformed_active_lines(
        make_lines_df(spark, [*IGNORED_LINES, *MALFORMED_LINES, *VALID_LINES])
    )
    expected = [
        (n, *error)
        for n, error in enumerate(
            MALFORMED_LINES.values(), start=len(IGNORED_LINES) + 1
        )
    ]
    assert collect_sorted_rows(malformed_df, "line_no", "reason", "token") == expected


def test_each_line_is_counted_in_exactly_one_class(spark):
    lines = [*VALID_LINES, *IGNORED_LINES, *MALFORMED_LINES]
    (counts,) = trace_lines.count_lines_by_class(make_lines_df(spark, lines)).collect()
    for line_class in set(IGNORED_LINES.values()):
        assert counts[f"{line_class}_lines"] == list(IGNORED_LINES.values()).count(
            line_class
        )
    assert (counts.bad_id_lines, counts.bad_time_lines) == (3, 6)
    assert (counts.active_lines, counts.all_lines) == (len(VALID_LINES), len(lines))
    assert counts.size_bytes == len("".join(f"{line}\n" for line in lines).encode())


def test_long_tokens_are_not_truncated(spark):
    padding = "0" * 100_000
    lines = [
        f"{padding} {padding}7 1 {padding}10 20.{padding} {padding}",
        f"0 7 1 10 {padding}x",
    ]
    parsed_df = trace_lines.parse_lenient(make_lines_df(spark, lines))
    assert collect_sorted_rows(parsed_df, "node_id", "start_time", "end_time") == [
        (7, 10.0, 20.0)
    ]
