"""Time arithmetic on epoch microseconds, so results never depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_UNITS = {
    "microsecond": 1,
    "millisecond": MICROS_PER_MILLI,
    "second": MICROS_PER_SECOND,
    "minute": MICROS_PER_MINUTE,
    "hour": MICROS_PER_HOUR,
    "day": MICROS_PER_DAY,
}


def duration_micros(value) -> int:
    """Accept an int (microseconds) or text such as '5 minutes', '1 hour', '10 seconds'."""
    if isinstance(value, int):
        return value
    amount, unit = str(value).strip().split(None, 1)
    unit = unit.strip().lower().rstrip("s")
    if unit not in _UNITS:
        raise ValueError(f"unknown duration unit in {value!r}")
    return int(float(amount) * _UNITS[unit])


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def bucket_start(ts: Column, width_us: int) -> Column:
    """Start of the epoch-aligned bucket [start, start + width) holding ts."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))


def bucket_index(ts: Column, width_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_us)).cast("long")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_minute_of_day(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_MINUTE)), F.lit(24 * 60)).cast("int")


def millis_between(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from earlier to later (truncated toward negative infinity)."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_MILLI)).cast("long")
