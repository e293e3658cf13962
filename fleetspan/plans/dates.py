"""Default dates and cutoffs for analyses of the stored trace."""

from datetime import date

from fleetspan.functions.epochs import date_to_epoch

# Intervals still open at this timestamp were truncated to it (right-censored).
TRACE_END_EPOCH = date_to_epoch(date(2023, 7, 1))

# Machines that joined before this timestamp had enough time to qualify by the end of the trace.
EARLY_JOIN_CUTOFF_EPOCH = date_to_epoch(date(2022, 9, 1))

# Holdout periods for model evaluation: the last month or last two weeks of the trace.
LAST_MONTH_RANGE = (date(2023, 6, 1), date(2023, 7, 1))
LAST_TWO_WEEKS_START_EPOCH = date_to_epoch(date(2023, 6, 17))

# First day of each month with at least 300 days of trace data before it and 30 days after.
BACKTEST_DATES = (
    date(2022, 11, 1),
    date(2022, 12, 1),
    *(date(2023, m, 1) for m in range(1, 7)),
)
