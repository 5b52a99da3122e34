"""Ventilation rate estimates for diagnosing rooms with recurring CO2 alerts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_number,
    to_micros,
)

OUTDOOR_CO2 = 420


def estimate_ventilation_rates(
    readings: DataFrame,
    outdoor_co2: float = OUTDOOR_CO2,
    noise_ppm: float = 50,
    bucket_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Count CO2 decays and estimate air changes per hour for each sensor that reports CO2.

    In an empty room, CO2 in excess of the outdoor level falls by a factor of e per air change.
    A decay is a run of decreasing values, at most an hour apart and within one day, that drops
    by more than ``noise_ppm`` after its peak. The peak itself is excluded because it may be a
    spike or precede ventilation. A sensor baseline shift appears as a single step, so the drop
    from the peak, excluding the largest step, must also exceed half of ``noise_ppm``.

    Remaining occupants can only slow a decay, so the estimate is the 75th percentile of all
    decay rates. It is null for sensors with no decays.
    """
    hours, excess = F.col("hours"), F.col("excess")
    time_of_day = F.pmod(to_micros("timestamp"), DAY * MICROS_PER_SECOND)
    day, bucket = (
        period_number("timestamp", seconds) for seconds in (DAY, bucket_seconds)
    )
    bucket_averages = (
        readings.filter(F.isnotnull("co2"))
        .groupBy("sensor_id", day.alias("day"), bucket.alias("grain"))
        .agg(
            (F.avg(time_of_day) / (HOUR * MICROS_PER_SECOND)).alias("hours"),
            (F.avg("co2") - outdoor_co2).alias("excess"),
        )
    )
    sensor_day_window = Window.partitionBy("sensor_id", "day").orderBy("grain")
    co2_drop = F.lag(excess).over(sensor_day_window) - excess
    is_decreasing = (excess > 0) & (co2_drop > 0)
    is_decaying = F.coalesce(
        is_decreasing & (hours - F.lag(hours).over(sensor_day_window) < 1.001),
        F.lit(False),
    )

    # Weight each point by its excess CO2, since the logarithm of a small excess is mostly noise.
    def weighted_mean(value: Column) -> Column:
        return F.sum(excess * value) / F.sum(excess)

    covariance = weighted_mean(hours * F.log(excess)) - weighted_mean(
        hours
    ) * weighted_mean(F.log(excess))
    slope = F.try_divide(
        covariance, weighted_mean(hours * hours) - weighted_mean(hours) ** 2
    )
    exceeds_noise = F.max(excess) - F.min(excess) > noise_ppm
    is_gradual = F.sum("fall") - F.max("fall") > noise_ppm / 2
    return (
        bucket_averages.withColumns(
            {"falling": is_decaying, "fall": F.when(is_decaying, co2_drop)}
        )
        .withColumn("run", F.count_if(~F.col("falling")).over(sensor_day_window))
        .withColumn("excess", F.when(F.col("falling"), excess))
        .groupBy("sensor_id", "day", "run")
        .agg(F.when(exceeds_noise & is_gradual, -slope).alias("rate"))
        .groupBy("sensor_id")
        .agg(
            F.count("rate").alias("decays"),
            F.percentile("rate", 0.75).alias("air_changes_per_hour"),
        )
    )
