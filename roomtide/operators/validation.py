"""Cast and validate readings, and split them into valid rows and dead letters. No step shuffles."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.parsing import parse_double, parse_full_time, parse_time_formats
from roomtide.functions.shapes import add_optimizer_barrier
from roomtide.functions.times import truncate_to_millis
from roomtide.operators.messages import broker_time, decode_text, decode_typed
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.schemas import MEASURES, READING_SCHEMA, READING_KEY, TYPED_READING_SCHEMA

# Rejection reasons, one per column, in order of precedence.
REJECT_REASONS = (
    "sensor_id_invalid",
    "timestamp_invalid",
    "temperature_out_of_range",
    "humidity_out_of_range",
    "co2_out_of_range",
)

# Timestamp formats accepted by the typed cleaning job, tried in order.
TYPED_TIME_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "yyyy-MM-dd'T'HH:mm:ss")


class ValidationResult(NamedTuple):
    """A disjoint split of all input rows. Both parts have ``dlq_reason``, null for valid rows."""

    rejected: DataFrame
    valid: DataFrame


def add_missing_columns(df: DataFrame) -> DataFrame:
    """Add any missing reading columns as null strings, matching names case-sensitively."""
    missing_columns = [name for name in READING_SCHEMA if name not in df.columns]
    return df.withColumns(
        {name: F.lit(None).cast("string") for name in missing_columns}
    )


def cast_field(name: str, dtype: str = "string") -> Column:
    """Cast a reading column from ``dtype`` to its schema type, yielding null on failure."""
    column = F.col(name)
    if name == "timestamp" and not dtype.startswith("timestamp"):
        return parse_full_time(column.cast("string"))
    if dtype == "string" and READING_SCHEMA[name] == "double":
        return parse_double(column)
    return column.try_cast(READING_SCHEMA[name])


def cast_fields(df: DataFrame) -> DataFrame:
    """Cast the five reading columns to their schema types, leaving other columns unchanged."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {name: cast_field(name, dtypes[name]) for name in READING_SCHEMA}
    )


def normalize_stored_types(readings_df: DataFrame) -> DataFrame:
    """Normalize stored readings to the history's types: millisecond timestamps and no decimals."""
    return readings_df.select(
        "sensor_id",
        truncate_to_millis("timestamp").alias("timestamp"),
        *(F.col(name).cast(READING_SCHEMA[name]) for name in MEASURES),
    )


def out_of_range(measure: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a measure is outside its valid range: true for NaN, null for null."""
    return ~F.col(measure).between(*rules.valid_ranges[measure])


def rule_violations(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Return each check's reason, or null if a typed reading passes it, in order of precedence."""
    failures = [
        *map(F.isnull, READING_KEY),
        *(out_of_range(name, rules) for name in MEASURES),
    ]
    return [
        F.when(failed, reason)
        for failed, reason in zip(failures, REJECT_REASONS, strict=True)
    ]


def with_reject_reason(typed_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the first failed check as ``dlq_reason``. Null measures pass validation."""
    return add_optimizer_barrier(typed_df).withColumn(
        "dlq_reason", F.coalesce(*rule_violations(rules))
    )


def validate(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Conform flat rows to the reading schema and validate them, preserving extra columns."""
    return with_reject_reason(cast_fields(add_missing_columns(df)), rules)


def validate_messages(
    messages_df: DataFrame, *extra_columns: Column | str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Decode and validate raw messages, keeping the broker timestamp as ``kafka_timestamp``."""
    return validate(decode_text(messages_df, broker_time(), *extra_columns), rules)


def validate_typed_messages(
    messages_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    time_formats: tuple[str, ...] = TYPED_TIME_FORMATS,
) -> DataFrame:
    """Decode and validate raw messages strictly: no quoted numbers, and only ``time_formats``."""
    fields = {**TYPED_READING_SCHEMA, "timestamp": "string"}
    decoded_df = decode_typed(messages_df, fields=fields, quoted_infinity=True)
    timestamp = parse_time_formats(F.col("timestamp"), time_formats)
    return with_reject_reason(decoded_df.withColumn("timestamp", timestamp), rules)


def split(df: DataFrame) -> ValidationResult:
    """Split validated rows into dead letters and valid readings."""
    is_valid = F.isnull("dlq_reason")
    return ValidationResult(rejected=df.filter(~is_valid), valid=df.filter(is_valid))


def clean(df: DataFrame, rules: Rules = DEFAULT_RULES) -> ValidationResult:
    """Validate flat rows and split them into dead letters and valid readings."""
    return split(validate(df, rules))
