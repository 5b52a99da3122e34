"""Date and time helpers for naive UTC timestamps. The session time zone must be UTC."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = datetime | date

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def to_naive_utc(value: DateLike) -> datetime:
    """Convert to a naive UTC datetime. Naive inputs are assumed UTC; dates map to midnight."""
    if not isinstance(value, datetime):
        return datetime.combine(value, time.min)
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def time_literal(value: DateLike) -> Column:
    """Build a timestamp literal that, unlike ``lit``, is independent of the local time zone."""
    return F.lit(to_naive_utc(value).isoformat()).cast("timestamp_ntz")


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.unix_micros(F.to_timestamp_ltz(timestamp))


def from_micros(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.timestamp_micros(micros).cast("timestamp_ntz")


def truncate_to_millis(timestamp: Column | str) -> Column:
    """Truncate a timestamp to millisecond precision."""
    return F.date_trunc("millisecond", timestamp).cast("timestamp_ntz")


def to_partition_date(timestamp: Column | str) -> Column:
    """Return the partition date, clamped to Python's range as faulty clocks can report year 0."""
    day = F.to_date(timestamp)
    min_date, max_date = (
        F.to_date(F.lit(bound.isoformat())) for bound in (date.min, date.max)
    )
    return (
        F.when(day < min_date, min_date).when(day > max_date, max_date).otherwise(day)
    )


def date_array_literal(days: Iterable[date]) -> Column:
    """Build an ``array<date>`` literal."""
    return F.lit([day.isoformat() for day in days]).cast("array<date>")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (to_micros(end) - to_micros(start)) / MICROS_PER_SECOND


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide using integer arithmetic to avoid the precision loss of doubles."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index, counted from the epoch, of the period containing a timestamp."""
    return F.floor(F.unix_seconds(F.to_timestamp_ltz(timestamp)) / seconds)


def start_of_period(period_index: Column, seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_seconds(period_index * seconds).cast("timestamp_ntz")


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to the start of its period, such as the hour."""
    return start_of_period(period_number(timestamp, seconds), seconds)
