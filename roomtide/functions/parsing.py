"""Parsers for numeric and timestamp strings. Malformed input returns null and never raises."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date and time to the second, with optional fractional seconds and an optional Z or UTC offset.
FULL_ISO_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?\s*$"
)

# A date, optionally followed by a time of any precision with an optional Z or UTC offset.
ISO_TIME_PATTERN = (
    r"^\d{4}-\d\d-\d\d(T\d\d(:\d\d(:\d\d(\.\d+)?)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\s*$"
)

# Spark's cast also accepts Java literals, so it would treat the unit in "70F" as a type suffix.
NUMBER_PATTERN = (
    r"(?i)^\s*[+-]?((\d++\.?\d*+|\.\d++)(e[+-]?\d++)?|nan|inf|infinity)\s*$"
)

# Datetime patterns also accept years such as +999999, which overflow even in try_to_timestamp.
SIGNED_YEAR_PATTERN = r"(?<!\d)[+-]\d{5}|^-"

# The strings the JSON reader returns for unquoted NaN and infinity values.
NON_FINITE_LITERALS = ('"NaN"', '"Infinity"', '"-Infinity"')


def parse_double(text: Column) -> Column:
    """Parse a decimal number, NaN or infinity, ignoring surrounding whitespace."""
    numeric_text = F.when(text.rlike(NUMBER_PATTERN), text).when(
        text.isin(*NON_FINITE_LITERALS), F.btrim(text, F.lit('"'))
    )
    return numeric_text.try_cast("double")


def parse_full_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with at least second precision and convert it to UTC."""
    return _cast_to_utc(F.when(text.rlike(FULL_ISO_TIME_PATTERN), text))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp of any precision and convert it to UTC."""
    return _cast_to_utc(F.when(text.rlike(ISO_TIME_PATTERN), text))


def parse_time_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse a timestamp using the first Spark datetime pattern that matches the entire string."""
    text = F.when(~text.rlike(SIGNED_YEAR_PATTERN), text)
    candidates = [F.try_to_timestamp(text, F.lit(pattern)) for pattern in formats]
    return F.coalesce(*candidates).cast("timestamp_ntz")


def parse_epoch_time(text: Column) -> Column:
    """Parse Unix epoch seconds (exactly 10 digits) or milliseconds (exactly 13 digits)."""
    epoch_value = text.try_cast("bigint")
    return (
        F.when(text.rlike(r"^\d{10}\z"), F.timestamp_seconds(epoch_value))
        .when(text.rlike(r"^\d{13}\z"), F.timestamp_millis(epoch_value))
        .cast("timestamp_ntz")
    )


def _cast_to_utc(text: Column) -> Column:
    # A direct cast to timestamp_ntz would drop the offset instead of applying it.
    return text.try_cast("timestamp_ltz").cast("timestamp_ntz")
