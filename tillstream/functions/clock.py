"""Date and time helpers. The column expressions ignore the session time zone and never fail on malformed strings.

An order's event time is used in two ways. Its *day* and *hour* come from the till's timestamp string without time
zone conversion, so a sale stays in its local business day. Its *instant* is the same string as a UTC timestamp.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
FEW_DAYS = 2000

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = (
    rf"\A{_DATE}T{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE})\z"
)


def to_day(day: date | str) -> date:
    """Validate `day` and return it as a date. Strings must be valid dates in strict yyyy-MM-dd format."""
    if type(day) is date:
        return day
    if not isinstance(day, str) or not re.fullmatch(_DATE, day):
        raise ValueError(f"not a yyyy-MM-dd date: {day!r}")
    return date.fromisoformat(day)


def to_utc(moment: datetime | None = None) -> datetime:
    """Convert a datetime to UTC, defaulting to the current time. Naive datetimes are assumed to be UTC."""
    if moment is None:
        return datetime.now(timezone.utc)
    return (
        moment.replace(tzinfo=timezone.utc)
        if moment.tzinfo is None
        else moment.astimezone(timezone.utc)
    )


def to_micros(value: timedelta | datetime) -> int:
    """Convert a duration to microseconds, or a datetime to microseconds since the epoch."""
    return (
        to_utc(value) - EPOCH if isinstance(value, datetime) else value
    ) // timedelta(microseconds=1)


def timestamp_lit(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(moment)))


def parse_day(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return F.when(F.length(text) == 10, event_day(text))


def event_day(event_time: Column) -> Column:
    """Extract the business day from characters 1-10, or return null if they are not a valid yyyy-MM-dd date.

    Spark's cast also accepts single-digit months and days, and year 0. A few comparisons reject these more cheaply
    than a regex, which matters because nearly every job evaluates this for every order.
    """
    has_separators = (F.substring(event_time, 5, 1) == "-") & (
        F.substring(event_time, 8, 1) == "-"
    )
    is_well_formed = (
        has_separators & _is_digit(event_time, 10) & ~event_time.startswith("0000")
    )
    return F.when(is_well_formed, F.substring(event_time, 1, 10).try_cast("date"))


def event_hour(event_time: Column) -> Column:
    """Extract the business hour from characters 12-13 if both are digits. The result may exceed 23."""
    return F.when(
        _is_digit(event_time, 12) & _is_digit(event_time, 13),
        F.substring(event_time, 12, 2).try_cast("int"),
    )


def event_instant(event_time: Column) -> Column:
    """Parse a full ISO-8601 timestamp with `Z` or a UTC offset, returning null for anything else.

    The offset is subtracted manually because Spark's cast rejects offsets beyond 18 hours.
    """
    offset_str = F.right(event_time, F.lit(6))
    offset_minutes = F.substring(offset_str, 2, 2).try_cast("long") * 60 + F.substring(
        offset_str, 5, 2
    ).try_cast("long")
    offset_micros = F.when(offset_str.startswith("-"), -offset_minutes).otherwise(
        offset_minutes
    ) * to_micros(MINUTE)
    local_ts = F.concat(
        F.left(event_time, F.length(event_time) - 6), F.lit("Z")
    ).try_cast(TimestampType())
    adjusted_ts = F.timestamp_micros(F.unix_micros(local_ts) - offset_micros)
    utc_ts = F.when(
        event_time.endswith("Z"), event_time.try_cast(TimestampType())
    ).otherwise(adjusted_ts)
    return F.when(event_time.rlike(_TIMESTAMP_PATTERN), utc_ts)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_number(moment: Column, duration: timedelta) -> Column:
    """Return the index of the period of length `duration` that contains a timestamp, counted from the epoch."""
    return floor_div(F.unix_micros(moment), to_micros(duration))


def period_start(moment: Column, duration: timedelta) -> Column:
    """Round a timestamp down to a multiple of `duration` in UTC."""
    return F.timestamp_micros(period_number(moment, duration) * to_micros(duration))


def add_duration(moment: Column, duration: timedelta) -> Column:
    """Add elapsed time to a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(moment) + to_micros(duration))


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds, negative if `end` precedes `start`."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(moment, DAY).cast("int"))


def utc_hour(moment: Column) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return F.pmod(period_number(moment, HOUR), F.lit(HOURS_PER_DAY)).cast("int")


def collect_days_up_to_limit() -> Column:
    """Aggregate the distinct values of `day`, returning null if there are more than `FEW_DAYS`."""
    days = F.collect_set("day")
    return F.when(F.size(days) <= FEW_DAYS, days)


def day_filter(days: Collection[date] | None) -> Column:
    """Build a `day IN (...)` predicate that can be pushed down to the scan. None matches all rows."""
    if not days:
        return F.lit(days is None)
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    return F.expr(f"day IN ({literals})")


def explode_hours() -> Column:
    """Explode each row into one row per hour (0-23)."""
    return F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))


def zero_pad_hour(hour: Column) -> Column:
    """Zero-pad an hour to two characters without truncating longer values."""
    text = hour.cast("string")
    return F.when(hour.between(0, 9), F.concat(F.lit("0"), text)).otherwise(text)


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing `day`."""
    return F.trunc(day, "week")


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def _is_digit(text: Column, position: int) -> Column:
    return F.substring(text, position, 1).between("0", "9")
