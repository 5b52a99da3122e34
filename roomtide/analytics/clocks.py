"""Event time correction for sensors with large clock skew, such as after a reset.

A skewed clock still advances, so each reading lags the broker by a constant offset plus its own
delivery delay. The minimum lag estimates that offset. Adding it preserves the spacing and order
of the readings, which using the broker timestamp would not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    from_micros,
    period_number,
    to_micros,
)
from roomtide.operators.balanced import spread_join
from roomtide.operators.curation import deduplicate
from roomtide.operators.series import WindowFrame
from roomtide.schemas import READING_SCHEMA
from roomtide.workspace import materialize

# Lags in the same or adjacent bins of this width, like those of on-time readings, form one group.
LAG_BIN_MICROS = 2 * MINUTE * MICROS_PER_SECOND


def correct_clock_skew(
    readings: DataFrame, max_lag_seconds: int = 7 * DAY, lateness_seconds: int = 2 * DAY
) -> DataFrame:
    """Return readings that lag or lead by more than ``max_lag_seconds``, with a ``repaired_time``.

    Exact duplicates are reduced to their earliest arrival. A reading with no arrival time is
    checked against the arrival range of all other readings, and uses the offset of its sensor's
    clock with the nearest event times. If there is no such clock, ``repaired_time`` is null.
    """
    max_lag_micros = max_lag_seconds * MICROS_PER_SECOND
    arrival_time = to_micros("kafka_timestamp")
    event_time = to_micros("timestamp")
    hour = period_number("timestamp", HOUR)
    lower_bound, upper_bound = readings.agg(
        F.min(arrival_time) - max_lag_micros, F.max(arrival_time) + max_lag_micros
    ).first()
    skewed_readings = materialize(
        readings.filter(
            F.coalesce(
                F.abs(arrival_time - event_time) > max_lag_micros,
                ~event_time.between(lower_bound, upper_bound),
            )
        )
        .groupBy(*READING_SCHEMA)
        .agg(F.min(arrival_time - event_time).alias("lag"))
        .withColumn("bin", floor_div(F.col("lag"), LAG_BIN_MICROS))
    )
    readings_with_lag = skewed_readings.filter(F.isnotnull("lag"))
    lag_groups = materialize(
        _with_clock_errors(
            _group_by_lag(readings_with_lag), lateness_seconds * MICROS_PER_SECOND
        )
    )

    bin_offsets = lag_groups.select(
        "sensor_id", "error", F.explode(F.sequence("low", "high")).alias("bin")
    )
    matched_by_lag = spread_join(
        readings_with_lag, bin_offsets, ["sensor_id", "bin"], hour
    ).select(*READING_SCHEMA, "error")
    clock_ranges = lag_groups.groupBy("sensor_id", "error").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    distance = F.greatest(
        F.col("first") - event_time, event_time - F.col("last"), F.lit(0)
    )
    matched_by_time = (
        spread_join(
            skewed_readings.filter(F.isnull("lag")),
            clock_ranges,
            ["sensor_id"],
            hour,
            "left",
        )
        .groupBy(*READING_SCHEMA)
        .agg(F.min(F.struct(distance, "error"))["error"].alias("error"))
    )
    deduped = deduplicate(
        matched_by_lag.unionByName(matched_by_time), ["sensor_id", "error"]
    )
    return deduped.select(
        *READING_SCHEMA, from_micros(event_time + F.col("error")).alias("repaired_time")
    )


def _group_by_lag(readings_with_lag: DataFrame) -> DataFrame:
    """Group each sensor's readings by similar lag and compute each group's time ranges."""
    event_time = to_micros("timestamp")
    arrival_time = event_time + F.col("lag")
    aggregations = {
        "low": (F.min, F.col("bin")),
        "high": (F.max, F.col("bin")),
        "least_lag": (F.min, F.col("lag")),
        "first": (F.min, event_time),
        "last": (F.max, event_time),
        "first_arrival": (F.min, arrival_time),
        "last_arrival": (F.max, arrival_time),
        "readings": (F.sum, F.lit(1)),
    }
    starts_group = (
        F.col("bin")
        - F.max("bin").over(WindowFrame.BEFORE.window(["sensor_id"], "bin"))
        > 1
    )
    return (
        readings_with_lag.groupBy("sensor_id", "bin")
        .agg(
            *(
                agg_fn(value).alias(name)
                for name, (agg_fn, value) in aggregations.items()
            )
        )
        .withColumn("apart", starts_group)
        .withColumn(
            "group",
            F.count_if("apart").over(WindowFrame.UP_TO.window(["sensor_id"], "bin")),
        )
        .groupBy("sensor_id", "group")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregations.items()))
    )


def _with_clock_errors(lag_groups: DataFrame, lateness_micros: int) -> DataFrame:
    """Add each lag group's clock offset as ``error``. Late data inherits the previous offset.

    A group gets a new offset if lateness cannot explain its lag, or if the clock restarted: its
    event times begin where earlier groups began, and it arrives gradually rather than in bulk.
    """

    def over_preceding_groups(aggregate: Column) -> Column:
        return aggregate.over(WindowFrame.BEFORE.window(["sensor_id"], "low"))

    lag = F.col("least_lag")
    span = F.col("last") - F.col("first")
    interval = F.try_divide(span, F.col("readings") - 1)
    restarts_event_time = (
        F.col("first") < over_preceding_groups(F.min("first")) + interval
    )
    arrives_gradually = (span > 0) & (
        2 * (F.col("last_arrival") - F.col("first_arrival")) >= span
    )
    exceeds_lateness = F.coalesce(
        lag - over_preceding_groups(F.max(lag)) > lateness_micros + LAG_BIN_MICROS,
        F.lit(True),
    )
    with_new_offsets = lag_groups.withColumn(
        "error",
        F.when(exceeds_lateness | (restarts_event_time & arrives_gradually), lag),
    )
    return with_new_offsets.withColumn(
        "error", F.coalesce("error", over_preceding_groups(F.max("error")))
    )
