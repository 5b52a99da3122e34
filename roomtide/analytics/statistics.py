"""Exact summary statistics and approximations from bounded-size sketches."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.shapes import as_double, build_struct, explode_measures
from roomtide.functions.times import DAY, HOUR, floor_time, seconds_between
from roomtide.operators.alerting import alert_bitmask
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.schemas import MEASURES

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def compute_measure_rollup(deduped_readings: DataFrame) -> DataFrame:
    """Compute count, min, max, mean and stddev per sensor-day, per sensor, per day and overall.

    Readings are pre-aggregated, so only daily moments are expanded into the four grouping sets.
    """

    def aggregate_moments(name: str) -> Column:
        value = as_double(name)
        return build_struct(
            n=F.count(value),
            low=F.min(value),
            high=F.max(value),
            mean=F.avg(value),
            variance=F.var_pop(value),
        )

    daily_moments = (
        deduped_readings.groupBy(
            "sensor_id", F.to_date("timestamp").alias("reading_date")
        )
        .agg(*(aggregate_moments(name).alias(name) for name in MEASURES))
        .select("sensor_id", "reading_date", explode_measures(moments=F.col))
        .select("sensor_id", "reading_date", "measure", "moments.*")
        .filter(F.col("n") > 0)
    )
    n, mean = F.col("n"), F.col("mean")
    count, total = F.sum(n), F.sum(n * mean)
    between_group_sum_squares = F.when(
        F.count("*") > 1, F.sum(n * mean * mean) - total * total / count
    )
    total_sum_squares = F.sum(n * F.col("variance")) + F.greatest(
        between_group_sum_squares, F.lit(0.0)
    )
    stddev = F.when(F.min("low") == F.max("high"), 0.0).otherwise(
        F.sqrt(F.try_divide(total_sum_squares, count - 1))
    )
    grains = {
        "sensor_day": ["measure", "sensor_id", "reading_date"],
        "sensor": ["measure", "sensor_id"],
        "day": ["measure", "reading_date"],
        "all": ["measure"],
    }
    statistics = {
        "value_count": count,
        "min_value": F.min("low"),
        "max_value": F.max("high"),
        "mean_value": total / count,
        "stddev_value": F.when(count > 1, stddev),
    }
    return (
        daily_moments.groupingSets(list(grains.values()), *grains["sensor_day"])
        .agg(
            F.lit(list(grains))[F.grouping_id()].alias("grain"),
            *(statistic.alias(name) for name, statistic in statistics.items()),
        )
        .select("grain", "sensor_id", "reading_date", "measure", *statistics)
    )


def compute_measure_quantiles(
    readings: DataFrame,
    percentiles: Sequence[int] = (5, 50, 95, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate percentiles per sensor and measure, with relative rank error ``1 / accuracy``."""

    def summarize_measure(name: str) -> Column:
        return build_struct(
            count=F.count(name),
            values=_approx_quantiles(as_double(name), percentiles, accuracy),
        )

    return (
        readings.groupBy("sensor_id")
        .agg(*(summarize_measure(name).alias(name) for name in MEASURES))
        .select("sensor_id", explode_measures(summary=F.col))
        .select(
            "sensor_id",
            "measure",
            F.col("summary.count").alias("value_count"),
            *_alias_quantiles(F.col("summary.values"), percentiles),
        )
        .filter(F.col("value_count") > 0)
    )


def compute_ingest_lag(
    readings: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2500
) -> DataFrame:
    """Compute percentiles of the lag from event time to arrival, in seconds, per arrival hour."""
    lag = seconds_between("timestamp", "kafka_timestamp")
    return (
        readings.filter(F.isnotnull("kafka_timestamp"))
        .groupBy(floor_time("kafka_timestamp", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("arrivals"),
            *_alias_quantiles(
                _approx_quantiles(lag, percentiles, accuracy), percentiles
            ),
            F.max(lag).alias("max_lag"),
        )
    )


def build_hourly_sensor_sketches(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build hourly HyperLogLog sketches of the reporting and alerting sensors."""
    alerting_sensor_id = F.when(alert_bitmask(rules) != 0, F.col("sensor_id"))
    return readings.groupBy(floor_time("timestamp", HOUR).alias("hour_start")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("sensor_id", SKETCH_PRECISION).alias("reporting"),
        F.hll_sketch_agg(alerting_sensor_id, SKETCH_PRECISION).alias("alerting"),
    )


def estimate_active_sensors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct reporting and alerting sensors per hour, day and overall from sketches.

    Sketches for the same hour are merged, so incremental loads can simply append new ones.
    """
    estimates = [
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        *(
            F.zeroifnull(F.hll_sketch_estimate(F.hll_union_agg(name))).alias(
                f"{name}_sensors"
            )
            for name in ("reporting", "alerting")
        ),
    ]
    period_counts = [
        sketches.groupBy(
            F.lit(grain).alias("grain"),
            floor_time("hour_start", seconds).alias("period_start"),
        ).agg(*estimates)
        for grain, seconds in (("hour", HOUR), ("day", DAY))
    ]
    overall_counts = sketches.agg(F.lit("all"), F.lit(None), *estimates)
    return reduce(DataFrame.union, [*period_counts, overall_counts])


def _approx_quantiles(
    value: Column, percentiles: Sequence[int], accuracy: int
) -> Column:
    return F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], accuracy
    )


def _alias_quantiles(values: Column, percentiles: Sequence[int]) -> list[Column]:
    return [
        values[index].alias(f"p{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    ]
