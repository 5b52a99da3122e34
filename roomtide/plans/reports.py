"""Reports on data quality, sensor health, alerts and measure statistics."""

from pyspark.sql import DataFrame, SparkSession

from roomtide.analytics import (
    buildings,
    clocks,
    delivery,
    health,
    incidents,
    jumps,
    payloads,
    prevalence,
    smoothing,
    statistics,
    timeseries,
    ventilation,
)
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.sources.dataset import read_distinct_readings, read_messages, read_table
from roomtide.sources.folders import FolderTable
from roomtide.workspace import create_work_folder

TOPICS = ("sensor_raw", "sensor_cleaned")
READING_LOCATION_TABLES = ("readings", "sensor_register")


def field_quality_profile(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count missing, unparseable, out-of-range and valid raw values per day and field."""
    raw_df = read_messages(spark, data_dir, "sensor_raw")
    return payloads.profile_field_quality(raw_df, rules)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types observed in raw payloads."""
    return payloads.profile_schema_drift(read_messages(spark, data_dir, "sensor_raw"))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume, peak rate and partition skew for both topics."""
    return payloads.compute_topic_throughput(
        {name: read_table(spark, data_dir, name) for name in TOPICS}
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings and report how much their values differ."""
    return delivery.duplicate_conflicts(read_table(spark, data_dir, "readings"))


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and lateness of out-of-order readings per sensor."""
    return delivery.out_of_order_arrivals(read_table(spark, data_dir, "readings"))


def clock_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings affected by clock resets, with corrected event times."""
    return clocks.correct_clock_skew(read_table(spark, data_dir, "readings"))


def batch_boundary_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the anomalies that curating in hourly batches would miss or falsely flag."""
    readings_df = read_table(spark, data_dir, "readings")
    return delivery.batch_boundary_audit(readings_df, rules)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than an hour."""
    return health.reporting_gaps(read_table(spark, data_dir, "readings"))


def stuck_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probes that reported a constant value for at least an hour."""
    return health.stuck_measures(read_distinct_readings(spark, data_dir))


def sensor_daily_health(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute daily health metrics per sensor."""
    readings_df = read_table(spark, data_dir, "readings")
    return health.compute_daily_health(readings_df, rules)


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each temperature probe's drift relative to the fleet, in degrees per day."""
    return health.sensor_drift(read_table(spark, data_dir, "readings"))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each sensor's strongest sustained shift in temperature level."""
    return health.level_shifts(read_distinct_readings(spark, data_dir))


def alert_episodes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group alerts into episodes with their start, worst value and recovery."""
    deduplicated_df = read_distinct_readings(spark, data_dir)
    return incidents.find_alert_episodes(deduplicated_df, rules)


def time_in_breach(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute how long each sensor breached each alert threshold per day."""
    deduplicated_df = read_distinct_readings(spark, data_dir)
    return incidents.time_in_breach(deduplicated_df, rules)


def top_alerting_sensors(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ten sensors with the most alerts per day and reason."""
    readings_df = read_table(spark, data_dir, "readings")
    return prevalence.top_alerting_sensors(readings_df, rules)


def alert_jump_overlap(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report which alerts coincided with a sudden jump and which developed gradually."""
    readings_df = read_table(spark, data_dir, "readings")
    return prevalence.alert_jump_overlap(readings_df, rules)


def alert_limit_sweep(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the alert volume that alternative thresholds would have produced."""
    readings_df = read_table(spark, data_dir, "readings")
    return prevalence.sweep_alert_thresholds(readings_df, rules)


def ventilation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each room's air changes per hour."""
    return ventilation.estimate_ventilation_rates(
        read_table(spark, data_dir, "readings")
    )


def building_comfort(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Materialize hourly room conditions and compute each building's daily comfort from them."""
    readings_df, registry_df = (
        read_table(spark, data_dir, name) for name in READING_LOCATION_TABLES
    )
    conditions_table = FolderTable(spark, create_work_folder(spark, "room-conditions"))
    conditions_table.replace(
        buildings.compute_room_conditions(readings_df, registry_df)
    )
    return buildings.building_comfort(conditions_table.read(), rules)


def register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered devices, non-reporting sensors and likely incorrect room assignments."""
    readings_df, registry_df = (
        read_table(spark, data_dir, name) for name in READING_LOCATION_TABLES
    )
    return buildings.audit_sensor_registry(readings_df, registry_df)


def jump_classification(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify jumps as spikes, returns or steps."""
    deduplicated_df = read_distinct_readings(spark, data_dir)
    return jumps.classify_jumps(deduplicated_df, rules).drop("previous_time")


def measure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for each measure per sensor and day, with subtotals and grand totals."""
    return statistics.compute_measure_rollup(read_distinct_readings(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's median and tail quantiles using sketches."""
    return statistics.compute_measure_quantiles(read_table(spark, data_dir, "readings"))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the lag from event time to broker time using sketches."""
    return statistics.compute_ingest_lag(read_table(spark, data_dir, "readings"))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly sketches of active sensors and use them to estimate counts over longer periods."""
    sketch_table = FolderTable(spark, create_work_folder(spark, "sketches"))
    sketch_table.append(
        statistics.build_hourly_sensor_sketches(read_table(spark, data_dir, "readings"))
    )
    return statistics.estimate_active_sensors(sketch_table.read())


def rolling_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its sensor's rolling averages over the preceding hour."""
    return timeseries.rolling_averages(read_distinct_readings(spark, data_dir))


def resample_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all series to a common 15-minute grid."""
    return timeseries.resample(read_distinct_readings(spark, data_dir))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to at most four points per hour for charts, preserving peaks."""
    return timeseries.downsample_for_charts(read_distinct_readings(spark, data_dir))


def forward_fill_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill readings with a 30-minute lookback and include the age of each value."""
    return timeseries.forward_fill(read_distinct_readings(spark, data_dir))


def smoothed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to the measures over each sensor's full history."""
    return smoothing.apply_exponential_smoothing(
        read_distinct_readings(spark, data_dir)
    )
