"""Calendar arithmetic on epoch seconds. Everything is UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    date_from_unix_date,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    trunc,
    unix_date,
    weekday,
    zip_with,
)

HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY
HOURS_PER_WEEK = WEEK // HOUR


def date_to_epoch(day: date) -> int:
    """Return the start of ``day`` in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


def period_index(epoch: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``epoch``; negative before 1970."""
    return floor(epoch / period_seconds)


def overlapping_periods(start: Column, end: Column, period_seconds: int) -> Column:
    """Return the indices of all periods that overlap the non-empty range [start, end)."""
    return sequence(
        period_index(start, period_seconds), period_index(end - 1, period_seconds)
    )


def overlap_seconds(
    start: Column, end: Column, other_start: Column, other_end: Column
) -> Column:
    """Return the overlap of two intersecting ranges in seconds."""
    return least(end, other_end) - greatest(start, other_start)


def seconds_in_period(
    start: Column, end: Column, period: Column, period_seconds: int
) -> Column:
    """Return the number of seconds of [start, end) within ``period``, which it must overlap."""
    return overlap_seconds(
        start, end, period * period_seconds, (period + 1) * period_seconds
    )


def seconds_by_hour_of_day(start: Column, end: Column) -> Column:
    """Aggregate ranges into a 24-element array of total seconds per hour of day."""
    midnights_crossed = F.sum(period_index(end, DAY) - period_index(start, DAY))
    start_offset = pmod(start, DAY)
    end_offset = pmod(end, DAY)
    # Count a full day per midnight crossed, then correct for the start and end times of day.
    hour_bounds = map(lit, range(0, DAY + 1, HOUR))
    corrections = [
        F.sum(least(end_offset, bound) - least(start_offset, bound))
        for bound in hour_bounds
    ]
    at_hour_start = array(*corrections[:-1])
    at_hour_end = array(*corrections[1:])
    return zip_with(
        at_hour_start,
        at_hour_end,
        lambda before, after: midnights_crossed * HOUR + after - before,
    )


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert a number of days since 1970-01-01 to a date."""
    return date_from_unix_date(epoch_day.cast("int"))


def epoch_day_to_weekday(epoch_day: Column) -> Column:
    """Return the ISO weekday, from 1 for Monday to 7 for Sunday."""
    return weekday(epoch_day_to_date(epoch_day)) + 1


def epoch_to_month_start(epoch: Column) -> Column:
    """Return the first date of the month containing ``epoch``."""
    return trunc(epoch_day_to_date(period_index(epoch, DAY)), "month")


def month_bounds(month_start: Column) -> tuple[Column, Column]:
    """Return a month's inclusive start and exclusive end in epoch seconds."""
    return (
        unix_date(month_start).cast("bigint") * DAY,
        unix_date(add_months(month_start, 1)).cast("bigint") * DAY,
    )
