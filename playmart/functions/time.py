"""Calendar arithmetic on epoch milliseconds.

All results are in UTC and independent of the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    expr,
    hour,
    lit,
    month,
    pmod,
    timestamp_add,
    to_date,
    trunc,
    weekofyear,
    year,
)

SECOND_MS = 1_000
HOUR_MS = 3_600 * SECOND_MS
DAY_MS = 24 * HOUR_MS


def epoch_ms(day: date) -> int:
    """Return midnight UTC on `day` as epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def epoch_period_index(ms: Column | str, period_ms: int) -> Column:
    """Floor-divide `ms` by `period_ms` to get its period index, which is negative before 1970."""
    ms = col(ms) if isinstance(ms, str) else ms
    return call_function("div", ms - pmod(ms, lit(period_ms)), lit(period_ms))


def seconds_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to TIMESTAMP_NTZ."""
    return timestamp_add("SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Convert `ms` to the star schema's play timestamp, truncating toward zero to whole seconds."""
    return seconds_to_timestamp(call_function("div", ms, lit(SECOND_MS)))


def utc_date(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(epoch_period_index(ms, DAY_MS).cast("int"))


def hour_start(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp floored to the hour."""
    return seconds_to_timestamp(
        epoch_period_index(ms, HOUR_MS) * (HOUR_MS // SECOND_MS)
    )


def hour_of_day(ms: Column | str) -> Column:
    """Extract the hour of day (0 to 23) from epoch milliseconds."""
    return pmod(epoch_period_index(ms, HOUR_MS), lit(24)).cast("int")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before a date or TIMESTAMP_NTZ."""
    return trunc(to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month for a date or TIMESTAMP_NTZ."""
    return trunc(to_date(timestamp), "month")


def weekday(timestamp: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(timestamp) - 1


def calendar_fields(timestamp: Column | str) -> dict[str, Column]:
    """Return the time dimension columns; `week` is the ISO week but `year` is the calendar year."""
    return {
        "hour": hour(timestamp),
        "day": dayofmonth(timestamp),
        "week": weekofyear(timestamp),
        "month": month(timestamp),
        "year": year(timestamp),
        "weekday": weekday(timestamp),
    }
