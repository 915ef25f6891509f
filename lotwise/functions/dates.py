"""Date helpers for the reporting calendar, all independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_add,
    date_from_unix_date,
    date_sub,
    expr,
    lit,
    sequence,
    timestamp_diff,
    transform,
    trunc,
    unix_date,
    weekday,
    when,
)

from lotwise.functions.numbers import ColumnOrName, as_column

# The reporting window is the five days before the run date: Monday to Friday for a Saturday run.
WINDOW_DAYS = 5
WEEKDAYS = 5


def is_weekday(day: ColumnOrName) -> Column:
    """Return whether the date falls on Monday to Friday."""
    return weekday(day) < WEEKDAYS


def monday_of(day: ColumnOrName) -> Column:
    """Truncate the date to the Monday of its week."""
    return trunc(day, "week")


def friday_of(week_start: ColumnOrName) -> Column:
    """Return the Friday (last trading day) of the week starting on the given Monday."""
    return date_add(week_start, WEEKDAYS - 1)


def sunday_of(week_start: ColumnOrName) -> Column:
    """Return the Sunday of the week starting on the given Monday."""
    return date_add(week_start, 6)


def mondays_between(start_date: Column, end_date: Column) -> Column:
    """Return an array of the Mondays in the inclusive date range, or null if there are none."""
    first_monday = unix_date(monday_of(date_add(start_date, 6)))
    epoch_days = when(
        first_monday <= unix_date(end_date),
        sequence(first_monday, unix_date(end_date), lit(7)),
    )
    return transform(epoch_days, lambda day: date_from_unix_date(day))


def report_window(run_date: ColumnOrName) -> tuple[Column, Column]:
    """Return the inclusive start and end dates of the reporting window for `run_date`."""
    return date_sub(run_date, WINDOW_DAYS), date_sub(run_date, 1)


def run_dates_covering(trade_date: ColumnOrName) -> Column:
    """Return the run dates whose window contains `trade_date`. Explode them to turn a range join into an equi-join."""
    return array(
        *(date_add(trade_date, offset) for offset in range(1, WINDOW_DAYS + 1))
    )


def weeks_in_window(run_date: date) -> list[date]:
    """Return the Mondays of the one or two weeks that have a weekday in the reporting window for `run_date`."""
    days = (run_date - timedelta(offset) for offset in range(1, WINDOW_DAYS + 1))
    return sorted(
        {day - timedelta(day.weekday()) for day in days if day.weekday() < WEEKDAYS}
    )


def covers_whole_week(run_date: date) -> bool:
    """Return whether the reporting window for `run_date` is exactly Monday to Friday."""
    return (run_date - timedelta(WINDOW_DAYS)).weekday() == 0


def is_whole_week(
    week_start: ColumnOrName, start: date | None, end: date | None
) -> Column:
    """Return whether the week's Monday and Friday are both in the inclusive date range. `None` means unbounded."""
    starts_in_range = as_column(week_start) >= start if start else lit(True)
    return starts_in_range & (friday_of(week_start) <= end) if end else starts_in_range


def last_friday_before(run_date: date) -> date:
    """Return the Friday of the latest trading week completed before `run_date`."""
    return run_date - timedelta((run_date.weekday() - WEEKDAYS) % 7 + 1)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ value in UTC to microseconds since the Unix epoch."""
    return timestamp_diff(
        "MICROSECOND", expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp
    )
