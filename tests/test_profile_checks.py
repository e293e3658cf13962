"""Tests for the audit of exported profile lines. The malformed lines are synthetic test data."""

from fleetspan.operators.profile_checks import audit_profile_lines
from fleetspan.sources.profile_csv import HEADER
from tests.building import make_lines_df, collect_sorted_rows

PROBLEM_CASES = [
    (HEADER, None, []),
    ("1,x,1.00,0,86400", None, ["unreadable"]),
    ("1,24.0,1.00,0,86400", 1, []),
    ("1,24.0,1.00,0,86400,", None, ["unreadable"]),
    ("+1,24.1,1.02,0,86400", 1, ["impossible_hours", "repeated_id", "span_mismatch"]),
    (",NaN,1.00,0,86400", None, ["missing_value"]),
    (",-1,1.00,5,5", None, ["bad_bounds", "impossible_hours", "missing_value"]),
    (f"2,0,1.00,{-(2**63)},{2**63 - 1}", 2, ["span_mismatch"]),
    ("3,1.0,1.00", 3, ["missing_value"]),
]


def test_audit_reports_all_problems_for_each_line(spark):
    audit_df = audit_profile_lines(
        make_lines_df(spark, [line for line, _, _ in PROBLEM_CASES])
    )
    assert collect_sorted_rows(audit_df, "line_id", "problem", "node_id") == [
        (line_id, problem, node)
        for line_id, (_, node, problems) in enumerate(PROBLEM_CASES)
        for problem in problems
    ]
