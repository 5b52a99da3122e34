"""Delivery quality reports: duplicates, late arrivals, batch boundary effects and missing rows."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.times import HOUR, floor_time, period_number, seconds_between
from roomtide.operators.arrivals import has_key
from roomtide.operators.balanced import (
    repartition_by_size,
    exact_median,
    lookup_join,
    split_off_busy_keys,
)
from roomtide.operators.curation import dedup_sort_key, curate
from roomtide.operators.series import apply_series_functions, greatest_before
from roomtide.operators.validation import normalize_stored_types
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.schemas import MEASURES, MEASURE_PREFIXES, READING_SCHEMA, READING_KEY
from roomtide.workspace import materialize


def duplicate_conflicts(readings: DataFrame) -> DataFrame:
    """Return the row count, version count and measure ranges for each duplicated reading.

    Nearly every key is unique, so map-side aggregation would only hold each input split in
    memory. The rows are repartitioned into fixed-size partitions first instead.
    """
    repartitioned = repartition_by_size(
        readings.select(*READING_SCHEMA), readings.count(), READING_KEY
    )
    versions = repartitioned.groupBy(*READING_SCHEMA).agg(F.count("*").alias("copies"))
    spreads = (
        (F.max(name) - F.min(name)).alias(f"{MEASURE_PREFIXES[name]}_spread")
        for name in MEASURES
    )
    return (
        versions.groupBy(*READING_KEY)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("versions"), *spreads)
        .filter(F.col("copies") > 1)
    )


def out_of_order_arrivals(readings: DataFrame) -> DataFrame:
    """Return the out-of-order row count, maximum lateness and median lag per sensor.

    A negative median lag means that the sensor's clock runs ahead.
    """
    arrivals = materialize(
        readings.filter(F.isnotnull("kafka_timestamp"))
        .groupBy(*READING_KEY, "kafka_timestamp")
        .agg(F.count("*").alias("weight"))
    )
    lags = arrivals.withColumn("value", seconds_between("timestamp", "kafka_timestamp"))
    return (
        exact_median(lags, ["sensor_id"])
        .join(_summarize_late_arrivals(arrivals), "sensor_id", "left")
        .select(
            "sensor_id",
            F.col("total").alias("arrivals"),
            F.zeroifnull("late").alias("late_arrivals"),
            F.zeroifnull("lateness").alias("max_lateness_seconds"),
            F.col("median").alias("median_lag_seconds"),
        )
    )


def _summarize_late_arrivals(arrivals: DataFrame) -> DataFrame:
    """Count each sensor's rows that arrived strictly after a newer one, with their max lateness.

    The series has one row per arrival timestamp, so a bulk upload cannot create an oversized slice.
    """
    arrival_key = ["kafka_timestamp", "sensor_id"]
    event_time_ranges = arrivals.groupBy(*arrival_key).agg(
        F.min("timestamp").alias("oldest"), F.max("timestamp").alias("newest")
    )
    high_water_marks = apply_series_functions(
        event_time_ranges,
        {"seen": greatest_before(F.col("newest"))},
        order=arrival_key[:1],
    )
    late_arrivals = materialize(
        high_water_marks.filter(F.col("oldest") < F.col("seen")).select(
            *arrival_key, "seen"
        )
    )
    return (
        lookup_join(
            arrivals, late_arrivals, arrival_key, period_number("timestamp", HOUR)
        )
        .filter(F.col("timestamp") < F.col("seen"))
        .groupBy("sensor_id")
        .agg(
            F.sum("weight").alias("late"),
            F.max(seconds_between("timestamp", "seen")).alias("lateness"),
        )
    )


def batch_boundary_audit(
    readings: DataFrame, rules: Rules = DEFAULT_RULES, batch_seconds: int = HOUR
) -> DataFrame:
    """Count missed and spurious anomalies per sensor when arrival batches are curated separately.

    For non-skewed sensors, one shuffle covers the full curation, the batched curation and their
    comparison. Only sensors with too many rows for one task are curated in slices.
    """
    batch = period_number("kafka_timestamp", batch_seconds).alias("batch")
    regular_rows, _, hot_key_rows = split_off_busy_keys(
        readings.select(*READING_SCHEMA, batch), "sensor_id"
    )
    audit = _audit_batches(regular_rows.repartition("sensor_id"), rules, short=True)
    if hot_key_rows is None:
        return audit
    return audit.unionByName(_audit_batches(hot_key_rows, rules, short=False))


def _audit_batches(readings: DataFrame, rules: Rules, short: bool) -> DataFrame:
    # Emit each reading twice: once for its own batch and once for a batch holding the full dataset.
    batch = F.when(~F.col("whole"), F.col("batch"))
    replicated = readings.withColumn("whole", F.explode(F.lit([True, False]))).select(
        *READING_SCHEMA, "whole", batch.alias("batch")
    )
    is_full_run = F.col("whole")
    is_anomaly = F.col("anomaly")
    count_conditions = {
        "whole_rows": is_full_run,
        "batched_rows": ~is_full_run,
        "whole_anomalies": is_full_run & is_anomaly,
        "batched_anomalies": ~is_full_run & is_anomaly,
    }
    # Only anomalies need comparing by timestamp; a sensor's other rows aggregate into one group.
    comparison = (
        curate(replicated, rules, keys=("sensor_id", "whole", "batch"), short=short)
        .groupBy("sensor_id", F.when(is_anomaly, F.col("timestamp")))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    in_full_run = F.col("whole_anomalies") > 0
    in_batch = F.col("batched_anomalies") > 0
    return comparison.groupBy("sensor_id").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        F.count_if(in_full_run & ~in_batch).alias("missed"),
        F.count_if(in_batch & ~in_full_run).alias("spurious"),
    )


def reconcile_readings(
    legacy: DataFrame, current: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Count legacy-only, current-only, matching and mismatched readings per sensor and hour.

    A single aggregation over the union deduplicates both stores and pairs rows without a join.
    """

    def normalize_and_tag(readings: DataFrame, is_legacy: bool) -> DataFrame:
        return normalize_stored_types(readings.filter(has_key())).withColumn(
            "is_legacy", F.lit(is_legacy)
        )

    def measure_matches(measure: str) -> Column:
        old = F.col(f"old.{measure}")
        new = F.col(f"new.{measure}")
        return F.coalesce(
            F.abs(old.cast("double") - new) < tolerance, old.eqNullSafe(new)
        )

    paired = (
        normalize_and_tag(legacy, True)
        .unionByName(normalize_and_tag(current, False))
        .groupBy("timestamp", "sensor_id")
        .agg(
            F.min(F.when(F.col("is_legacy"), dedup_sort_key())).alias("old"),
            F.min(F.when(~F.col("is_legacy"), dedup_sort_key())).alias("new"),
        )
    )
    in_both = F.isnotnull("old") & F.isnotnull("new")
    all_match = reduce(operator.and_, map(measure_matches, MEASURES))
    return paired.groupBy(
        "sensor_id", floor_time("timestamp", HOUR).alias("hour_start")
    ).agg(
        F.count_if(F.isnull("new")).alias("only_legacy"),
        F.count_if(F.isnull("old")).alias("only_current"),
        F.count_if(in_both & all_match).alias("agreeing"),
        F.count_if(in_both & ~all_match).alias("differing"),
    )
