"""Serialize and deserialize JSON message payloads for batch and streaming DataFrames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.parsing import parse_iso_time
from roomtide.functions.shapes import add_optimizer_barrier, explode_structs
from roomtide.schemas import CLEANED_SCHEMA, READING_SCHEMA, to_ddl

JSON_OPTIONS = {"allowSingleQuotes": "false"}

# Strings that Spark's JSON reader parses as infinity.
QUOTED_INFINITY_PATTERN = r'"[+-]?(?:INF|Infinity)"'

# Published timestamps are UTC and truncated to milliseconds unless a job requests more precision.
MILLISECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def payload() -> Column:
    """Return the message payload as a string."""
    return F.col("value").cast("string").alias("payload")


def broker_time(name: str = "kafka_timestamp") -> Column:
    """Return the broker arrival time, aliased to avoid colliding with the reading's timestamp."""
    return F.col("timestamp").cast("timestamp_ntz").alias(name)


def json_fields(text: Column) -> Column:
    """Parse a JSON object's top-level fields into a string map. Return null for other input."""
    return F.from_json(
        _reject_trailing_content(text), "map<string, string>", JSON_OPTIONS
    )


def decode_text(messages: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Parse the five reading fields as strings, so a malformed field does not affect the others.

    A payload that is not a JSON object yields five nulls. ``extra_columns`` are passed through
    from the message envelope.
    """
    return _decode(
        messages, payload(), dict.fromkeys(READING_SCHEMA, "string"), extra_columns
    )


def decode_typed(
    messages: DataFrame,
    *extra_columns: Column | str,
    fields: Mapping[str, str] = CLEANED_SCHEMA,
    quoted_infinity: bool = False,
) -> DataFrame:
    """Parse each payload using the ``fields`` schema. Missing fields and type mismatches are null.

    The only string accepted as a number is "NaN". With ``quoted_infinity``, "Infinity" is also
    accepted, which is how ``encode`` serializes infinite values in dead-letter messages.
    """
    text = payload() if quoted_infinity else _without_quoted_infinity(payload())
    timestamp_columns = [
        name for name, dtype in fields.items() if dtype == "timestamp_ntz"
    ]
    decoded_df = _decode(
        messages,
        text,
        {**fields, **dict.fromkeys(timestamp_columns, "string")},
        extra_columns,
    )
    return add_optimizer_barrier(
        decoded_df.withColumns(
            {name: parse_iso_time(F.col(name)) for name in timestamp_columns}
        )
    )


def encode(df: DataFrame) -> DataFrame:
    """Serialize each row as compact JSON in the ``value`` column, omitting null fields."""
    options = {
        "ignoreNullFields": "true",
        "timeZone": "UTC",
        "timestampFormat": MILLISECOND_FORMAT,
        "timestampNTZFormat": MILLISECOND_FORMAT,
    }
    return df.select(F.to_json(F.struct("*"), options).alias("value"))


def format_with_microseconds(df: DataFrame, timestamp_column: str) -> DataFrame:
    """Format a timestamp with microsecond precision so that ``encode`` does not truncate it."""
    return df.withColumn(
        timestamp_column, F.date_format(timestamp_column, MICROSECOND_FORMAT)
    )


def _decode(
    messages: DataFrame,
    text: Column,
    fields: Mapping[str, str],
    extra_columns: tuple[Column | str, ...],
) -> DataFrame:
    parsed = F.from_json(_reject_trailing_content(text), to_ddl(fields), JSON_OPTIONS)
    # Unpack with a generator so each message is parsed once, regardless of downstream filters.
    return messages.select(explode_structs([parsed]), *extra_columns)


def _without_quoted_infinity(text: Column) -> Column:
    """Mask quoted infinities. The regex costs more than parsing, so skip strings without an "I"."""
    replaced = F.regexp_replace(text, QUOTED_INFINITY_PATTERN, '"infinite"')
    return F.when(text.contains("I"), replaced).otherwise(text)


def _reject_trailing_content(text: Column) -> Column:
    """Return the text, or null if it has trailing content that ``from_json`` would ignore.

    There is no trailing content if the only closing brace is the last character. Any other text
    must parse as exactly one JSON array element and still allow a second to be appended.
    """
    sanitized_text = F.regexp_replace(text, "[+-]?(?:NaN|INF|Infinity)", "0")

    def count_elements(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), sanitized_text, F.lit(suffix)))

    is_flat = (
        F.octet_length(F.substring_index(text, "}", 1)) == F.octet_length(text) - 1
    )
    return F.when(is_flat, text).when(
        (count_elements("]") == 1) & (count_elements(",0]") == 2), text
    )
