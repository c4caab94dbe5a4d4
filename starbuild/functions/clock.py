"""UTC calendar fields of epoch milliseconds.

Everything is arithmetic on the epoch value, so neither the session's nor a machine's time zone
has any influence. A value too large to be a timestamp counts as unknown.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    floor,
    lit,
    pmod,
    timestamp_millis,
    timestamp_seconds,
    trunc,
    unix_millis,
    weekofyear,
    when,
)

from starbuild.functions.numbers import column, floor_div, truncating_div

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Timestamps are 64-bit counts of microseconds.
MAX_TIMESTAMP_MS = (2**63 - 1) // 1000


def _valid_millis_or_null(millis: Column | str) -> Column:
    millis = column(millis)
    return when(millis.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), floor(millis))


def millis_to_timestamp(millis: Column | str) -> Column:
    """The timestamp, milliseconds kept."""
    return timestamp_millis(_valid_millis_or_null(millis))


def millis_to_truncated_timestamp(millis: Column | str) -> Column:
    """The timestamp cut toward zero to a whole second, as in `start_time`: -1500 ms is -1 s."""
    return timestamp_seconds(truncating_div(_valid_millis_or_null(millis), SECOND_MS))


def utc_date(millis: Column | str) -> Column:
    return date_from_unix_date(
        floor_div(_valid_millis_or_null(millis), DAY_MS).cast("int")
    )


def utc_hour(millis: Column | str) -> Column:
    return truncating_div(pmod(column(millis), lit(DAY_MS)), HOUR_MS).cast("int")


def week_start(millis: Column | str) -> Column:
    """The Monday of the week."""
    return trunc(utc_date(millis), "week")


def month_start(millis: Column | str) -> Column:
    return trunc(utc_date(millis), "month")


def calendar_fields(timestamp: Column | str) -> dict[str, Column]:
    """The time dimension's fields: ISO week, calendar year, and weekday from 1 for Sunday."""
    millis = unix_millis(timestamp)
    day = utc_date(millis)
    return {
        "hour": utc_hour(millis),
        "day": dayofmonth(day),
        "week": weekofyear(day),
        "month": F.month(day),
        "year": F.year(day),
        "weekday": dayofweek(day),
    }


def midnight_ms(day: date) -> int:
    """Epoch milliseconds at which the UTC day begins, for filters that reach the scan."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def month_filter(millis: Column | str, year: int, month: int) -> Column:
    """Whether `whole_second` of the value lies in the month, as a range that reaches the scan."""
    first = date(year, month, 1)
    following = date(year + month // 12, month % 12 + 1, 1)
    # Up to 1970, cutting toward zero moves a value forward by as much as 999 ms.
    start, end = (
        edge if edge > 0 else edge - 999
        for edge in map(midnight_ms, (first, following))
    )
    return (column(millis) >= start) & (column(millis) < end)
