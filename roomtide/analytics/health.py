"""Sensor faults that jump detection misses: outages, stuck values, slow drift and level shifts."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.shapes import (
    as_double,
    add_optimizer_barrier,
    build_struct,
    explode_measures,
)
from roomtide.functions.times import DAY, HOUR, period_number, seconds_between
from roomtide.operators.alerting import alert_bitmask
from roomtide.operators.balanced import exact_median
from roomtide.operators.curation import deduplicate_readings, fill_and_flag
from roomtide.operators.series import (
    SLICE_COLUMNS,
    WindowFrame,
    apply_series_functions,
    over_whole_series,
    slice_series,
    sum_before,
)
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.schemas import MEASURES, READING_KEY

HOURS_PER_DAY = DAY // HOUR
NEGLIGIBLE_DRIFT = 1e-6


def reporting_gaps(readings: DataFrame, min_seconds: int = HOUR) -> DataFrame:
    """Find gaps longer than ``min_seconds`` between consecutive readings of a sensor.

    No such gap fits inside a period of that length, so only each period's first and last
    timestamps are needed.
    """
    periods = readings.groupBy(
        "sensor_id", period_number("timestamp", min_seconds)
    ).agg(F.min("timestamp").alias("gap_end"), F.max("timestamp").alias("last"))
    gap_start = F.lag("last").over(Window.partitionBy("sensor_id").orderBy("last"))
    return (
        periods.select("sensor_id", gap_start.alias("gap_start"), "gap_end")
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .filter(F.col("gap_seconds") > min_seconds)
    )


def stuck_measures(
    deduped: DataFrame, min_values: int = 5, min_seconds: int = HOUR
) -> DataFrame:
    """Find long runs of a constant value in a measure. Nulls and time gaps do not end a run."""
    series_key = ["sensor_id", "measure"]
    value = F.col("stuck_value")
    # Only the first run of a slice can continue the previous run.
    previous_value = F.lag(value).over(
        Window.partitionBy(*series_key).orderBy("run_start")
    )
    changed = (F.col("run") > 0) | (value != previous_value)
    runs = (
        _find_slice_boundary_runs(deduped, min(min_seconds, HOUR))
        .withColumn("changed", changed)
        .withColumn(
            "run",
            F.count_if("changed").over(
                WindowFrame.UP_TO.window(series_key, "run_start")
            ),
        )
        .groupBy(*series_key, "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.max(value).alias("stuck_value"),
            F.sum("reading_count").alias("reading_count"),
        )
    )
    meets_min_duration = seconds_between("run_start", "run_end") >= min_seconds
    return runs.filter(
        meets_min_duration & (F.col("reading_count") >= min_values)
    ).drop("run")


def _find_slice_boundary_runs(deduped: DataFrame, slice_seconds: int) -> DataFrame:
    """Return each slice's first and last constant run. Interior runs are shorter than a slice."""
    preceding_window, running_window, full_window = (
        frame.window(SLICE_COLUMNS, "timestamp")
        for frame in (WindowFrame.BEFORE, WindowFrame.UP_TO, WindowFrame.ALL)
    )
    change_flags, run_ids = {}, {}
    for name in MEASURES:
        change_flags[f"changed_{name}"] = F.col(name) != F.last(
            name, ignorenulls=True
        ).over(preceding_window)
        run_id, last_run_id = (
            F.count_if(f"changed_{name}").over(window)
            for window in (running_window, full_window)
        )
        run_ids[f"run_{name}"] = F.when(
            F.isnotnull(name) & run_id.isin(0, last_run_id), run_id
        )
    per_measure = explode_measures(
        stuck_value=as_double, run=lambda name: F.col(f"run_{name}")
    )
    return (
        slice_series(deduped, seconds=slice_seconds)
        .withColumns(change_flags)
        .withColumns(run_ids)
        .select(*SLICE_COLUMNS, *READING_KEY, per_measure)
        .filter(F.isnotnull("run"))
        .groupBy(*SLICE_COLUMNS, "sensor_id", "measure", "run")
        .agg(
            F.min("timestamp").alias("run_start"),
            F.max("timestamp").alias("run_end"),
            F.max("stuck_value").alias("stuck_value"),
            F.count("*").alias("reading_count"),
        )
    )


def compute_daily_health(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize coverage, duplicates, missing values, alerts and anomalies per sensor and date."""
    deduped = deduplicate_readings(
        readings,
        received=F.count("*"),
        incomplete=F.count_if(reduce(operator.or_, map(F.isnull, MEASURES))),
        alerts=F.sum(F.bit_count(alert_bitmask(rules))),
    )
    return (
        fill_and_flag(deduped, rules)
        .groupBy("sensor_id", F.to_date("timestamp").alias("reading_date"))
        .agg(
            F.sum("received").alias("received"),
            F.count("*").alias("distinct_readings"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(timestamp))")))
            .cast("bigint")
            .alias("hours_covered"),
            F.sum("incomplete").alias("incomplete"),
            F.sum("alerts").alias("alerts"),
            F.count_if("anomaly").alias("anomalies"),
        )
    )


def sensor_drift(readings: DataFrame, measure: str = "temperature") -> DataFrame:
    """Estimate each sensor's drift per day relative to the fleet.

    A sensor's offset is its hourly mean minus the fleet median. Differencing offsets exactly a
    day apart removes the room's daily seasonality, and the median difference is robust to outliers.
    """
    hourly = add_optimizer_barrier(
        readings.filter(F.isnotnull(measure))
        .groupBy("sensor_id", period_number("timestamp", HOUR).alias("hour"))
        .agg(F.avg(measure).alias("value"))
    )
    fleet_medians = exact_median(hourly.withColumn("weight", F.lit(1)), ["hour"])
    offset = F.col("value") - F.col("median")
    previous_day_window = (
        Window.partitionBy("sensor_id")
        .orderBy("hour")
        .rangeBetween(-HOURS_PER_DAY, -HOURS_PER_DAY)
    )
    # A sensor has at most one change per hour, so the built-in median is safe here.
    drift = F.median("change")
    return (
        hourly.join(fleet_medians, "hour")
        .withColumn("change", offset - F.max(offset).over(previous_day_window))
        .filter(F.isnotnull("change"))
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("hour_pairs"),
            F.when(F.abs(drift) < NEGLIGIBLE_DRIFT, 0.0)
            .otherwise(drift)
            .alias("drift_per_day"),
        )
    )


def level_shifts(
    deduped: DataFrame, measure: str = "temperature", min_segment_size: int = 10
) -> DataFrame:
    """Find each sensor's best mean change point with at least ``min_segment_size`` values per side.

    Splitting n values with sum S after k values with sum s reduces the squared error by
    (n s - k S)^2 / (n k (n - k)), so running sums score every split in one pass. The term
    (n s - k S) is computed in integer millionths, so equally good splits tie exactly and the
    earliest is selected.
    """
    value, one = as_double(measure), F.lit(1)
    scaled_value = F.rint(value * 1e6).cast("bigint")
    splits = apply_series_functions(
        deduped.select(*READING_KEY, measure).filter(F.isnotnull(measure)),
        {
            "count_before": sum_before(one),
            "sum_before": sum_before(value),
            "exact_before": sum_before(scaled_value),
            "count_all": over_whole_series(F.sum, one),
            "sum_all": over_whole_series(F.sum, value),
            "exact_all": over_whole_series(F.sum, scaled_value),
            "lowest": over_whole_series(F.min, value),
            "highest": over_whole_series(F.max, value),
        },
    )
    count_before = F.col("count_before")
    count_after = F.col("count_all") - F.col("count_before")
    contrast = (
        F.col("count_all").cast("decimal(16,0)") * F.col("exact_before")
        - count_before.cast("decimal(16,0)") * F.col("exact_all")
    ).cast("double")
    candidate = build_struct(
        misfit=-F.pow(contrast, 2) / (count_before.cast("double") * count_after),
        shift_time=F.col("timestamp"),
        count_before=count_before,
        count_after=count_after,
        mean_before=F.col("sum_before") / count_before,
        mean_after=(F.col("sum_all") - F.col("sum_before")) / count_after,
    )
    return (
        splits.filter(
            (F.least(count_before, count_after) >= min_segment_size)
            & (F.col("lowest") < F.col("highest"))
        )
        .groupBy("sensor_id")
        .agg(F.min(candidate).alias("best"))
        .select("sensor_id", "best.*")
        .drop("misfit")
    )
