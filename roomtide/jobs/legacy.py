"""Write to the legacy system's tables and migrate its readings into the current history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.shapes import as_double, lookup_value
from roomtide.functions.times import HOUR, floor_div, floor_time, from_micros, to_micros
from roomtide.operators.alerting import raise_alerts
from roomtide.operators.curation import dedup_sort_key, deduplicate_readings
from roomtide.operators.summaries import WINDOW_KEY, summarise
from roomtide.operators.validation import (
    normalize_stored_types,
    split,
    with_reject_reason,
)
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.schemas import AVERAGE_COLUMNS, READING_SCHEMA, READING_KEY
from roomtide.sources.endpoints import Table, conform_to_schema
from roomtide.sources.versioned import VersionedTable
from roomtide.workspace import materialize

ROWS_PER_CHUNK = 2**16


def append_readings(readings: DataFrame, table: Table) -> None:
    """Append readings to the legacy table. It has no key, so reruns create duplicates."""
    table.append(conform_to_schema(table, readings.select(*READING_SCHEMA)))


def append_alerts(
    readings: DataFrame, alert_log: Table, rules: Rules = DEFAULT_RULES
) -> None:
    """Append alerts to the legacy log, using the measure's first letter as ``error_type``.

    The log has no key, so reruns create duplicates.
    """
    reason = F.col("alert_reason")
    error_type = lookup_value(
        {rule.reason: rule.measure[0] for rule in rules.alerts}, reason
    )
    entries = raise_alerts(readings, rules).select(
        *READING_KEY, error_type.alias("error_type"), reason.alias("problem_message")
    )
    alert_log.append(conform_to_schema(alert_log, entries))


def append_averages(readings: DataFrame, table: Table) -> None:
    """Append hourly averages per sensor to the legacy averages table, rounded to its precision.

    The table has no key, so reruns create duplicates.
    """
    hour = floor_time("timestamp", HOUR).alias("window_start")
    averages = (
        deduplicate_readings(readings)
        .groupBy("sensor_id", hour)
        .agg(
            _rounded_mean("temperature", 2).cast("decimal(7,2)").alias("avg_temp"),
            _rounded_mean("humidity", 2).cast("decimal(7,2)").alias("avg_humidity"),
            _rounded_mean("co2", 0).cast("int").alias("avg_co2"),
        )
    )
    table.append(conform_to_schema(table, averages))


def _rounded_mean(name: str, scale: int) -> Column:
    """Average the rounded values, using integer arithmetic to avoid double rounding in ``avg``."""
    units = (F.col(name).cast(f"decimal(12,{scale})") * 10**scale).cast("bigint")
    total = F.sum(units)
    count = F.nullif(F.count(units), F.lit(0))
    rounding_offset = F.when(total < 0, -count).otherwise(count)
    rounded = F.call_function("div", 2 * total + rounding_offset, 2 * count)
    return rounded.cast("decimal(19,0)") / 10**scale


def import_legacy_averages(legacy_averages: DataFrame, path: str) -> None:
    """Initialize the hourly averages table from legacy data, with ``origin`` set to ``stored``."""
    double_cols = {name: as_double(name) for name in AVERAGE_COLUMNS.values()}
    table = VersionedTable(legacy_averages.sparkSession, path, by_day_of="window_start")
    table.replace(
        legacy_averages.withColumns({**double_cols, "origin": F.lit("stored")})
    )


def upsert_averages(readings: DataFrame, path: str) -> None:
    """Upsert exact hourly averages, replacing all stored rows for the same sensor and hour."""
    computed = summarise(deduplicate_readings(readings), HOUR).select(
        *WINDOW_KEY, *AVERAGE_COLUMNS.values(), F.lit("computed").alias("origin")
    )
    table = VersionedTable(readings.sparkSession, path, by_day_of="window_start")
    table.upsert(computed, WINDOW_KEY)


def migrate_readings(
    legacy: DataFrame,
    history: Table,
    report_path: str,
    quarantine_path: str,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Append valid legacy readings missing from the history and report each legacy row's outcome.

    A rerun reports the migrated readings as ``already_present`` and appends nothing.
    """
    spark = legacy.sparkSession
    # Exact duplicates need a row ID, which is only stable across retries once materialized.
    numbered = normalize_stored_types(legacy).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    rejected, valid = split(materialize(with_reject_reason(numbered, rules)))
    rejected = rejected.select(*READING_SCHEMA, "dlq_reason")

    VersionedTable(spark, quarantine_path).replace(rejected)
    report = VersionedTable(spark, report_path)
    report.replace(_classify_legacy_rows(valid, history.read()).union(rejected))
    migrated = report.read().filter(F.col("outcome") == "migrated").drop("outcome")
    history.append(conform_to_schema(history, migrated))


def _classify_legacy_rows(valid: DataFrame, history: DataFrame) -> DataFrame:
    """Assign an outcome to each valid legacy row. Keys are salted by input chunk to limit skew."""
    key = list(READING_KEY)
    salted_key = [*READING_KEY, "piece"]
    valid = valid.withColumn("piece", floor_div(F.col("row_id"), ROWS_PER_CHUNK))
    micros = to_micros("timestamp")
    time_range = (
        from_micros(F.lit(bound))
        for bound in valid.agg(F.min(micros), F.max(micros)).first()
    )
    existing_keys = (
        history.filter(F.col("timestamp").between(*time_range)).select(*key).distinct()
    )

    key_status = (
        valid.groupBy(*salted_key)
        .agg(F.min(dedup_sort_key("row_id")).alias("best"))
        .select(
            *salted_key,
            F.min("best").over(Window.partitionBy(*key))["row_id"].alias("winner"),
        )
        .join(existing_keys.withColumn("present", F.lit(True)), key, "left")
    )
    outcome = (
        F.when(F.col("present"), "already_present")
        .when(F.col("row_id") == F.col("winner"), "migrated")
        .otherwise("duplicate")
    )
    return valid.join(key_status, salted_key).select(
        *READING_SCHEMA, outcome.alias("outcome")
    )
