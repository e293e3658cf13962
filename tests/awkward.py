"""Small tables packed with edge cases. All rows, including malformed ones, are synthetic."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from fleetspan.functions.epochs import DAY, HOUR, WEEK
from fleetspan.plans.dates import TRACE_END_EPOCH
from fleetspan.sources.profile_csv import HEADER
from fleetspan.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_NODE_IDS = [-(2**63), -5, 0, 2**63 - 1, *range(1, 25)]
_EDGE_CASE_STATES = [None, "", "01", "1.0", " 1", "１", "UP"]
_EDGE_CASE_TIMES = [None, math.nan, math.inf, -math.inf, 1e300, 1e10 + 1]
_EDGE_CASE_NUMBERS = [
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "１２",
    "1e999",
    "1,5",
    "10:20",
    ".",
    "7.0",
    "+007",
]
_EDGE_CASE_NUMBERS += [
    "-.5",
    "5.",
    "1E3",
    "9223372036854775808",
    "12\u0085",
    "12\u2028",
    "1e10",
]


def _random_boundary_time(rng: Random, base_epoch: int) -> float:
    """Return a random epoch time on or near an hour, day or week boundary."""
    unit = rng.choice([HOUR, DAY, WEEK])
    return (base_epoch // unit + rng.randint(-3, 3)) * unit + rng.choice(
        [0, 0, 1, -1, 0.9, 300]
    )


def _random_interval(rng: Random) -> tuple:
    node_id = rng.choice([1, 1, None, *rng.choices(_NODE_IDS, k=6)])
    weeks = (
        [-1, 0, 44]
        if node_id in (-5, 0)
        else [TRACE_END_EPOCH // WEEK - w for w in (1, 5, 45, 60)]
    )
    start = _random_boundary_time(rng, rng.choice(weeks) * WEEK)
    times = [
        start,
        rng.choice(
            [_random_boundary_time(rng, int(start)), start + rng.randint(0, 900)]
        ),
    ]
    if node_id == 1:
        times[0] += rng.randint(0, 2 * HOUR)
        times[1] = times[0] + rng.randint(0, 60)
    if rng.random() < 0.05:
        times[rng.randrange(2)] = rng.choice(_EDGE_CASE_TIMES)
    return (
        node_id,
        rng.choice(["1", "1", "1", "0", rng.choice(_EDGE_CASE_STATES)]),
        *times,
    )


def intervals(rng: Random) -> list[tuple]:
    rows = [(rng.randrange(600), *_random_interval(rng)) for _ in range(700)]
    shared_end_times = [TRACE_END_EPOCH - day * DAY for day in range(1, 6)]
    rows += [
        (700, m, "1", t - 50, t)
        for m in range(30, 36)
        for t in rng.sample(shared_end_times, 3)
    ]
    rows += [
        (701, 40, "1", 0, 300 * DAY),
        (702, 41, "1", 0, 300 * DAY - 1),
        (703, 42, "1", 9, 5),
    ]
    return rows + rng.sample(rows, 40)


def feed(rng: Random) -> list[tuple]:
    feed_start = datetime(2023, 7, 1, tzinfo=timezone.utc)
    payloads = [(rng.randrange(400, 700), *_random_interval(rng)) for _ in range(300)]
    payloads += [
        (701, 40, "0", 0, 1),
        (702, 41, "1", 0, 300 * DAY),
        (703, 43, "1", 5, 9),
    ]
    payloads += [(800 + i, 44, "1", -1000 + 250 * i, 0) for i in range(9)]
    ids = rng.sample(range(1000), len(payloads))
    rows = [
        (i, feed_start + timedelta(rng.randrange(40)), *row)
        for i, row in zip(ids, payloads)
    ]
    return rows + rng.sample(rows, 30)


def trace_lines(rng: Random, is_vetted: bool) -> list[tuple]:
    lines = ["", " \t", "# note", " # 7 1 10 20", "0 7 1 10 "]
    lines += [separator.join("07112") for separator in (",", "\xa0")]
    for index, node_id, state, *times in intervals(rng):
        tokens = [str(value) for value in (index, node_id, state or "?", *times)]
        is_corrupted = rng.random() < 0.15
        if is_corrupted:
            tokens[rng.choice([1, 3, 4])] = rng.choice(_EDGE_CASE_NUMBERS)
        if is_vetted and (
            is_corrupted or node_id is None or set(times) & set(_EDGE_CASE_TIMES)
        ):
            tokens[2] = "0"
        if rng.random() < 0.1:
            tokens[0] = ""
        separator = rng.choice(["\t", "\t", "\t", " ", " \t ", "\x0b", "\f"])
        lines.append(
            separator.join(tokens) + rng.choice(["", "", "", " ", "\r", "\tnote é"])
        )
    return _assign_to_files(rng, lines, ["trace 1.txt", "a+b%20é.txt", "c.txt"])


def generate_profiles(rng: Random) -> list[tuple]:
    rows = []
    for node_id in [*_NODE_IDS[:20], *range(100, 250)]:
        start = rng.randrange(-DAY, 400 * DAY)
        seconds = rng.randrange(1, 700 * DAY)
        hours = rng.choice([24.0, 0.0, 1.6, 48.0, *(round(rng.uniform(0, 24), 4),) * 8])
        span = rng.choice([round(seconds / DAY, 2)] * 9 + [30.0])
        values = [hours, span, start, start + seconds]
        if rng.random() < 0.1:
            values[rng.randrange(2)] = rng.choice([math.nan, math.inf, -math.inf, -1.0])
        if rng.random() < 0.1:
            values[rng.randrange(4)] = None
        rows.append((node_id, *values))
    return rows


def profile_lines(rng: Random) -> list[tuple]:
    def format_field(value: float | None) -> str:
        is_missing = value is None or not math.isfinite(value)
        return rng.choice(
            ["", "NaN", " "] if is_missing else [str(value), f" {value}\t"]
        )

    lines = [",".join(map(format_field, row)) for row in generate_profiles(rng)]
    lines += [
        *rng.sample(lines, 10),
        HEADER,
        HEADER,
        "",
        " ",
        ",48.0,1.0,5,4",
        "100,2.0,3.0",
    ]
    return _assign_to_files(rng, lines, ["part 1.csv", "a+b%20é.csv"])


def _assign_to_files(
    rng: Random, lines: list[str], file_names: list[str]
) -> list[tuple]:
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-700, 700), len(lines) - 2)]
    return [
        (line_id, rng.choice(file_names), line) for line_id, line in zip(ids, lines)
    ]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table in a data directory."""
    rng = Random(seed)
    return {
        "state_intervals": intervals(rng),
        "interval_feed": feed(rng),
        "trace_lines": trace_lines(rng, is_vetted=False),
        "vetted_lines": trace_lines(rng, is_vetted=True),
        "saved_profiles": generate_profiles(rng),
        "profile_lines": profile_lines(rng),
    }


def write_parquet_file(path: Path, rows: list[tuple], schema: str) -> None:
    """Write rows to a single Parquet file with the given DDL schema."""
    fields = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [dict(zip(fields, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(fields)), path)


def write_data_dir(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table to a data directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet_file(
            data_dir / f"{name}.parquet", rows_by_table.get(name, []), schema
        )
    return str(data_dir)
