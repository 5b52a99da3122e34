"""Dashboard queries for the gauges, alert table, chart and sensor picker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.times import HOUR, period_number
from roomtide.operators.balanced import lookup_join, add_global_row_number
from roomtide.operators.curation import deduplicate_readings, last_values
from roomtide.schemas import MEASURES, READING_SCHEMA
from roomtide.workspace import materialize

RECENT_ALERTS_LIMIT = 50

# Up to this many sensors, one timestamp per sensor is small enough to broadcast (under 100 MB).
SMALL_FLEET_THRESHOLD = 1_000_000


def filter_by_sensor(df: DataFrame, sensor_id: int | str | None) -> DataFrame:
    """Filter to one sensor, or return all rows for ``None``. Accepts string IDs from the picker."""
    return df if sensor_id is None else df.filter(F.col("sensor_id") == int(sensor_id))


def latest_reading(
    readings: DataFrame,
    sensor_id: int | str | None = None,
    small_fleet: int = SMALL_FLEET_THRESHOLD,
) -> DataFrame:
    """Return each sensor's latest non-null value per measure, after deduplication."""
    readings = filter_by_sensor(readings, sensor_id).select(*READING_SCHEMA)
    cutoffs_df = materialize(_lookback_cutoffs(readings))
    hour = period_number("timestamp", HOUR)
    joined_df = lookup_join(
        readings, cutoffs_df, ["sensor_id"], hour, "left", small_fleet
    )
    recent_df = joined_df.filter(
        F.coalesce(F.col("timestamp") >= F.col("horizon"), F.lit(True))
    )
    return deduplicate_readings(recent_df).groupBy("sensor_id").agg(*last_values())


def _lookback_cutoffs(readings: DataFrame) -> DataFrame:
    """Find when each sensor last sent every measure it ever reports. Older rows can be skipped."""
    non_null_count = sum(F.isnotnull(name).cast("int") for name in MEASURES)
    reported_measure_count = sum((F.count(name) > 0).cast("int") for name in MEASURES)
    latest_time_by_count = (
        F.max(F.when(non_null_count == n, F.col("timestamp")))
        for n in range(len(MEASURES) + 1)
    )
    cutoff = F.array(*latest_time_by_count)[reported_measure_count].alias("horizon")
    return readings.groupBy("sensor_id").agg(cutoff)


def recent_alerts(alerts: DataFrame, limit: int = RECENT_ALERTS_LIMIT) -> DataFrame:
    """Return the latest alerts across all sensors. Each task emits only its local top N."""
    return (
        alerts.select("sensor_id", "alert_reason", "timestamp")
        .orderBy(F.desc("timestamp"), "sensor_id", "alert_reason")
        .limit(limit)
    )


def average_series(
    readings: DataFrame, sensor_id: int | str | None = None
) -> DataFrame:
    """Return one sensor's mean measures per timestamp, in time order. Defaults to the lowest ID."""
    if sensor_id is None:
        # Collect the ID so the filter is pushed down to the scan, which a join would not allow.
        sensor_id = readings.agg(F.min("sensor_id")).first()[0]
    return (
        filter_by_sensor(readings, sensor_id)
        .groupBy("timestamp")
        .agg(
            F.avg("humidity").alias("humidity"),
            F.avg("temperature").alias("temperature"),
            F.avg("co2").alias("co2_level"),
        )
        .orderBy("timestamp")
    )


def sensor_list(readings: DataFrame) -> DataFrame:
    """Return the distinct sensor IDs as strings, numbered and sorted in numeric order."""
    sensors_df = add_global_row_number(
        readings.select("sensor_id").distinct(), ["sensor_id"], "list_position"
    )
    sensor_id_str = F.col("sensor_id").cast("string")
    return sensors_df.select(sensor_id_str, "list_position").orderBy("list_position")
