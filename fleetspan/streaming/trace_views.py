"""Live views over append-only streams of trace lines or intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bitwise_not,
    col,
    explode,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from fleetspan.functions.bits import MASK_BITS, single_bit
from fleetspan.functions.epochs import (
    DAY,
    HOUR,
    epoch_day_to_date,
    period_index,
    overlapping_periods,
    seconds_in_period,
)
from fleetspan.operators import sessions
from fleetspan.operators.activity import compute_machine_activity, to_profiles
from fleetspan.operators.intervals import get_active_ranges
from fleetspan.operators.qualification import DEFAULT_RULE, QualificationRule
from fleetspan.operators.trace_lines import parse_lenient
from fleetspan.runtime import cached
from fleetspan.sources.batch_table import BatchTable, range_partition_expr
from fleetspan.sources.tables import PROFILE_SCHEMA
from fleetspan.streaming.view import UpsertView


class LiveProfiles(UpsertView):
    """Each machine's profile and qualification status, from a stream of trace lines."""

    def __init__(
        self, spark: SparkSession, folder: str, rule: QualificationRule = DEFAULT_RULE
    ) -> None:
        super().__init__(spark, folder)
        self._rule = rule
        schema = f"{PROFILE_SCHEMA}, qualified boolean"
        self._profiles = BatchTable(spark, f"{folder}/profiles", schema, ["node_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        activity_df = compute_machine_activity(parse_lenient(stream))
        return to_profiles(
            activity_df.withColumn("qualified", self._rule.is_met()), "qualified"
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self._profiles.upsert(batch_df, batch)

    def read(self) -> DataFrame:
        return self._profiles.read()


class DailyFleetActivity(UpsertView):
    """The fleet's distinct active machines and active time per date, from a stream of intervals.

    As in the profile, duplicate and overlapping intervals each add to the active time. The days
    already counted for a machine are tracked as bitmasks, one row per machine and 64-day block.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._counted = BatchTable(
            spark,
            f"{folder}/counted",
            "node_id bigint, block bigint, days bigint, new_days bigint",
            ["node_id", "block"],
            range_partition_expr("block", 1),
        )
        self._dates = BatchTable(
            spark,
            f"{folder}/dates",
            "activity_date date, machines bigint, active_seconds bigint, hours_per_machine double",
            ["activity_date"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_active_ranges(stream)

    def store(self, batch_df: DataFrame, batch: int) -> None:
        with cached(batch_df):
            self._revise_dates(batch_df, batch)

    def _revise_dates(self, batch_df: DataFrame, batch: int) -> None:
        start = col("start_s")
        end = col("end_s")
        day = col("day")
        days_df = batch_df.withColumn(
            "day", explode(overlapping_periods(start, end, DAY))
        )
        sums = [F.sum(name).alias(name) for name in ("machines", "active_seconds")]
        deltas_df = (
            days_df.select(
                epoch_day_to_date(day), lit(0), seconds_in_period(start, end, day, DAY)
            )
            .union(
                self._newcomers(days_df, batch).select(
                    epoch_day_to_date(day), lit(1), lit(0)
                )
            )
            .toDF("activity_date", "machines", "active_seconds")
            .groupBy("activity_date")
            .agg(*sums)
        )
        existing_df = self._dates.read(before=batch).toDF(
            "activity_date", "counted", "summed", "mean"
        )
        machine_count = col("machines") + zeroifnull("counted")
        active_seconds = col("active_seconds") + zeroifnull("summed")
        updated_df = deltas_df.join(existing_df, "activity_date", "left").withColumns(
            {
                "machines": machine_count,
                "active_seconds": active_seconds,
                "hours_per_machine": active_seconds / machine_count / HOUR,
            }
        )
        self._dates.upsert(updated_df, batch)

    def _newcomers(self, days_df: DataFrame, batch: int) -> DataFrame:
        """Record the batch's (machine, day) pairs, and return a ``day`` row for each new pair."""
        day = col("day")
        masks_df = days_df.groupBy(
            "node_id", period_index(day, MASK_BITS).alias("block")
        ).agg(bit_or(single_bit(pmod(day, MASK_BITS))).alias("arrived"))
        existing_mask = zeroifnull("days")
        incoming_mask = col("arrived")
        updated_df = (
            masks_df.join(
                self._counted.read(before=batch, keys=masks_df),
                ["node_id", "block"],
                "left",
            )
            .withColumn(
                "new_days", incoming_mask.bitwiseAND(bitwise_not(existing_mask))
            )
            .withColumn("days", incoming_mask.bitwiseOR(existing_mask))
        )
        self._counted.upsert(updated_df.filter(col("new_days") != 0), batch)
        return (
            self._counted.written_in(batch)
            .withColumn("bit", explode(sequence(lit(0), lit(MASK_BITS - 1))))
            .filter(bit_get("new_days", "bit") == 1)
            .select((col("block") * MASK_BITS + col("bit")).alias("day"))
        )

    def read(self) -> DataFrame:
        return self._dates.read()


class UsablePeriods(UpsertView):
    """Each machine's usable periods, merged across short gaps, from a stream of intervals.

    Spark's session windows would need a watermark and would process each machine in a single task.
    Instead, periods are stored by machine and week, and a batch is merged into the affected weeks.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_gap_seconds: int = 300
    ) -> None:
        super().__init__(spark, folder)
        self._bridge = max_gap_seconds
        self._weeks = BatchTable(
            spark,
            f"{folder}/periods",
            "node_id bigint, week bigint, ordinal bigint, previous_end bigint, "
            "start_s bigint, end_s bigint, row_count bigint, reported_seconds bigint",
            sessions.WEEK_KEYS,
            range_partition_expr("week", 4),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Once padded by the maximum gap, ranges are merged exactly when they overlap or touch.
        padded_df = get_active_ranges(stream).withColumn(
            "end_s", col("end_s") + self._bridge
        )
        return sessions.split_by_week(padded_df)

    def store(self, batch_df: DataFrame, batch: int) -> None:
        with cached(batch_df):
            existing_df = self._weeks.read(
                before=batch, keys=batch_df.select(sessions.WEEK_KEYS).distinct()
            )
            merged_df = sessions.merge_within_weeks(
                existing_df.select(batch_df.columns).union(batch_df)
            )
            self._weeks.upsert(merged_df, batch)

    def read(self) -> DataFrame:
        periods_df = sessions.merge_session_pieces(
            sessions.trim_to_week_bounds(self._weeks.read())
        )
        unpadded_end = (col("end_epoch") - self._bridge).alias("end_epoch")
        return periods_df.select("node_id", "start_epoch", unpadded_end, "row_count")
