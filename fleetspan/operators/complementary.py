"""Combine part-time machines into small groups in which at least one member is nearly always up."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    zeroifnull,
    zip_with,
)

from fleetspan.functions.epochs import HOUR, HOURS_PER_WEEK, WEEK, period_index
from fleetspan.functions.rows import explode_records
from fleetspan.operators.intervals import get_active_ranges
from fleetspan.operators.sessions import sessionize_ranges
from fleetspan.runtime import materialize, create_local_df
from fleetspan.stats.running import with_running_total

# A pattern key (``habit``) quantizes a machine's uptime in each segment of the day and on its least
# active weekday. There are at most 4 ** 7 keys, regardless of fleet size.
_DAY_SEGMENTS = 6
_QUANTIZATION_LEVELS = 4


@dataclass(frozen=True)
class GroupingPolicy:
    """Availability thresholds for part-time machines, and coverage and size limits for groups."""

    target_coverage: float = 0.95
    max_size: int = 8
    min_availability: float = 0.1
    max_availability: float = 0.9
    half_life_weeks: float = 4.0


def build_complementary_groups(
    intervals: DataFrame,
    planned_at: int,
    trial_weeks: int = 2,
    policy: GroupingPolicy = GroupingPolicy(),
) -> DataFrame:
    """Assign every part-time machine that was up in the week before ``planned_at`` to one group.

    Groups and their ``expected_coverage`` are computed only from data before ``planned_at``.
    ``observed_coverage`` is the fraction of the next ``trial_weeks`` in which any member was up.
    Groups of leftover machines that miss the target are kept, with ``meets_target`` false.

    Optimal grouping is a set-cover problem, so this is a greedy heuristic. It combines availability
    patterns rather than machines: a good combination is repeated as often as the fleet allows, and
    the remaining machines go into later combinations.
    """
    relative_times = {name: col(name) - planned_at for name in ("start_s", "end_s")}
    pieces = sessionize_ranges(get_active_ranges(intervals).withColumns(relative_times))
    weekly_patterns = _compute_weekly_patterns(pieces.where(col("week") < 0), policy)
    schema = "node_id bigint, availability double, down array<double>, habit bigint"
    machines = materialize(weekly_patterns.mapInPandas(_with_pattern_keys, schema))
    groups = materialize(
        _assign_machines_to_slots(machines, _plan_group_slots(machines, policy))
    )

    trial_pieces = pieces.where(col("week").between(0, trial_weeks - 1)).join(
        groups, "node_id"
    )
    group_uptime = (
        sessionize_ranges(
            trial_pieces.select(col("group_id").alias("node_id"), "start_s", "end_s")
        )
        .groupBy(col("node_id").alias("group_id"))
        .agg(F.sum(col("end_s") - col("start_s")).alias("seconds"))
    )
    return groups.join(group_uptime, "group_id", "left").select(
        *groups.columns,
        (zeroifnull("seconds") / (trial_weeks * WEEK)).alias("observed_coverage"),
        (col("expected_coverage") >= policy.target_coverage).alias("meets_target"),
    )


def _compute_weekly_patterns(history: DataFrame, policy: GroupingPolicy) -> DataFrame:
    """Compute the change in each part-time machine's uptime probability at each hour of the week.

    Week indexes are negative, with -1 the latest. Weights decay with the policy's half-life.
    """
    decay = 0.5 ** (1 / policy.half_life_weeks)
    weight = F.pow(decay, -1 - col("week"))
    second = col("second") - col("week") * WEEK
    step = col("step")
    steps = explode_records(
        [
            {"second": col("start_s"), "step": weight},
            {"second": col("end_s"), "step": -weight},
        ]
    )
    exposure = (1 - F.pow(decay, -F.min("first_week"))) / (1 - decay)
    uptime_hours = F.sum(step * (HOURS_PER_WEEK - col("hour")) - col("missed"))
    availability = col("availability")
    return (
        history.select("node_id", "week", steps)
        .groupBy("node_id", period_index(second, HOUR).alias("hour"))
        .agg(
            F.sum(step).alias("step"),
            F.sum(step * pmod(second, HOUR) / HOUR).alias("missed"),
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
        )
        .groupBy("node_id")
        .agg(
            collect_list(struct("hour", "step", "missed")).alias("hours"),
            exposure.alias("exposure"),
            F.round(uptime_hours / exposure / HOURS_PER_WEEK, 6).alias("availability"),
            F.max("last_week").alias("last_week"),
        )
        .where(col("last_week") == -1)
        .where(availability.between(policy.min_availability, policy.max_availability))
        .select(
            "node_id",
            "availability",
            "exposure",
            "hours.hour",
            "hours.step",
            "hours.missed",
        )
    )


def _compute_down_probability(batch: pd.DataFrame) -> np.ndarray:
    """Return a machine by hour-of-week matrix, rounded so summation order cannot affect grouping."""
    steps, missed = np.zeros((2, len(batch), HOURS_PER_WEEK + 1))
    indices = np.repeat(np.arange(len(batch)), batch["hour"].map(len)), np.concatenate(
        batch["hour"]
    )
    steps[indices], missed[indices] = np.concatenate(batch["step"]), np.concatenate(
        batch["missed"]
    )
    up_prob = (steps.cumsum(axis=1) - missed)[:, :-1] / batch[["exposure"]].to_numpy()
    return (1 - up_prob).clip(0, 1).round(6)


def _with_pattern_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        down_prob = _compute_down_probability(batch)
        segments = down_prob.reshape(len(batch), 7, _DAY_SEGMENTS, -1).mean(axis=3)
        features = np.column_stack(
            [segments.mean(axis=1), segments.mean(axis=2).max(axis=1)]
        )
        levels = np.minimum(
            features * _QUANTIZATION_LEVELS, _QUANTIZATION_LEVELS - 1
        ).astype(int)
        pattern_key = levels @ _QUANTIZATION_LEVELS ** np.arange(features.shape[1])
        yield batch[["node_id", "availability"]].assign(
            down=list(down_prob), habit=pattern_key
        )


def _select_next_member(
    gaps: np.ndarray, down_prob: np.ndarray, open_slots: int, max_gap: float
) -> int:
    """Select the candidate that best fits the coverage gaps while keeping the group on target.

    Ranking by fit rather than availability saves highly available machines for groups that need them.
    """
    remaining_gap = (down_prob * gaps).mean(axis=1)
    is_on_target = remaining_gap <= gaps.mean() * (max_gap / gaps.mean()) ** (
        1 / open_slots
    )
    if not is_on_target.any():
        return remaining_gap.argmin()
    fit_score = (gaps.mean() - remaining_gap) / (1 - down_prob.mean(axis=1))
    return np.where(is_on_target, fit_score, -np.inf).argmax()


def _generate_combinations(
    down_prob: np.ndarray, counts: np.ndarray, policy: GroupingPolicy
) -> Iterator[tuple[list[int], int]]:
    """Yield lists of pattern indexes, each with its group count, until all machines are assigned."""
    unassigned = counts.copy()
    max_gap = 1 - policy.target_coverage
    mean_down = down_prob.mean(axis=1)
    while unassigned.any():
        members = []
        gaps = np.ones(HOURS_PER_WEEK)
        available = unassigned.copy()
        while available.any() and len(members) < policy.max_size:
            candidates = np.flatnonzero(available)
            open_slots = policy.max_size - len(members)
            if not members:
                members.append(candidates[mean_down[candidates].argmin()])
            elif gaps.mean() > max_gap:
                members.append(
                    candidates[
                        _select_next_member(
                            gaps, down_prob[candidates], open_slots, max_gap
                        )
                    ]
                )
            else:
                break
            available[members[-1]] -= 1
            gaps = gaps * down_prob[members[-1]]
        num_groups = (unassigned[members] // (unassigned - available)[members]).min()
        unassigned -= num_groups * (unassigned - available)
        yield members, num_groups


def _plan_group_slots(machines: DataFrame, policy: GroupingPolicy) -> DataFrame:
    """Map rank ranges (``first`` to ``last``) within each pattern to a ``combination``.

    Each combination leaves one pattern with too few machines for another such group, so the number
    of patterns bounds the size of this table.
    """
    pattern_stats = (
        machines.select("habit", posexplode("down").alias("hour", "down"))
        .groupBy("habit", "hour")
        .agg(
            avg(col("down").cast("decimal(7, 6)")).cast("double").alias("down"),
            count("*").alias("count"),
        )
        .toArrow()
        .sort_by([("habit", "ascending"), ("hour", "ascending")])
    )
    patterns, down_prob, counts = (
        pattern_stats[name].to_numpy().reshape(-1, HOURS_PER_WEEK)
        for name in ("habit", "down", "count")
    )
    slots, assigned = [], np.zeros(len(patterns), int)
    for index, (members, num_groups) in enumerate(
        _generate_combinations(down_prob, counts[:, 0], policy)
    ):
        for member in members:
            slots.append(
                (
                    patterns[member, 0],
                    index,
                    assigned[member] + 1,
                    assigned[member] + num_groups,
                )
            )
            assigned[member] += num_groups
    schema = "habit bigint, combination bigint, first bigint, last bigint"
    return create_local_df(machines.sparkSession, slots, schema)


def _assign_machines_to_slots(machines: DataFrame, slots: DataFrame) -> DataFrame:
    """Assign machines to groups, computing coverage from actual members, not pattern averages."""
    all_down_prob = aggregate(
        "members.down",
        array_repeat(lit(1.0), HOURS_PER_WEEK),
        lambda acc, down_prob: zip_with(acc, down_prob, lambda a, b: a * b),
    )
    coverage = (
        1 - aggregate(all_down_prob, lit(0.0), lambda acc, x: acc + x) / HOURS_PER_WEEK
    )
    member = struct("node_id", "availability", "down")
    return (
        with_running_total(machines, "rank", order="node_id", by=["habit"])
        .join(broadcast(slots), "habit")
        .where(col("rank").between(col("first"), col("last")))
        .groupBy("combination", col("rank") - col("first"))
        .agg(
            F.min("node_id").alias("group_id"),
            count("*").alias("group_size"),
            sort_array(collect_list(member)).alias("members"),
        )
        .withColumn("expected_coverage", coverage)
        .select("group_id", "group_size", "expected_coverage", inline("members"))
        .select(
            "node_id", "group_id", "group_size", "availability", "expected_coverage"
        )
    )
