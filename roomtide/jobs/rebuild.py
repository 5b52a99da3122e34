"""Backfill and rebuild the application's outputs from stored data."""

from pyspark.sql import DataFrame

from roomtide.functions.times import to_partition_date
from roomtide.operators.alerting import raise_alerts
from roomtide.operators.curation import curate, add_ingest_timestamp
from roomtide.operators.validation import split, validate, validate_messages
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.schemas import CLEANED_SCHEMA, DEAD_LETTER_SCHEMA, READING_SCHEMA
from roomtide.sources.endpoints import Table, Topic, conform_to_schema
from roomtide.sources.versioned import VersionedTable
from roomtide.workspace import cached


def backfill_readings(
    messages: DataFrame,
    readings_path: str,
    quarantine_path: str,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Backfill a date-partitioned readings table from raw messages, quarantining invalid ones."""
    spark = messages.sparkSession
    readings = VersionedTable(
        spark, readings_path, "timestamp", day_column="reading_date"
    )
    validated = validate_messages(messages, "message_id", rules=rules)
    with cached(validated.select("message_id", *DEAD_LETTER_SCHEMA)) as validated:
        rejected, valid = split(validated)
        readings.replace(
            valid.drop("dlq_reason").withColumn(
                "reading_date", to_partition_date("timestamp")
            )
        )
        VersionedTable(spark, quarantine_path).replace(rejected)


def clean_flat_rows(
    df: DataFrame, valid_path: str, quarantine_path: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Validate rows already parsed into columns and overwrite the valid and quarantine tables."""
    with cached(validate(df, rules)) as validated:
        rejected, valid = split(validated)
        VersionedTable(df.sparkSession, valid_path).replace(valid)
        VersionedTable(df.sparkSession, quarantine_path).replace(rejected)


def rebuild_alerts(
    readings: DataFrame, table: Table, rules: Rules = DEFAULT_RULES
) -> None:
    """Overwrite the alerts table with alerts computed from the full history."""
    table.replace(conform_to_schema(table, raise_alerts(readings, rules)))


def rebuild_metrics(
    readings: DataFrame, table: Table, rules: Rules = DEFAULT_RULES
) -> None:
    """Overwrite the metrics table with the full history, curated as a single batch."""
    metrics = add_ingest_timestamp(curate(readings.select(*READING_SCHEMA), rules))
    table.replace(conform_to_schema(table, metrics))


def republish(readings: DataFrame, topic: Topic) -> None:
    """Publish stored readings using the cleaned schema. Reruns publish duplicates."""
    topic.append(readings.select(*CLEANED_SCHEMA))
