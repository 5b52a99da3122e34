"""Room- and building-level aggregates, and an audit of the sensor registry."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.shapes import explode_measures
from roomtide.functions.times import HOUR, floor_time, period_number
from roomtide.operators.balanced import (
    exact_median,
    salt,
    spread_join,
    with_group_totals,
)
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.schemas import MEASURES
from roomtide.workspace import materialize

ROOM_KEY = ["building_id", "room_id"]
DECIMALS = 6
PEERS_PER_BLOCK = 16


def compute_room_conditions(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the median of the sensor means per room and hour, which is robust to a faulty probe."""
    room_hour_key = [*ROOM_KEY, "hour_start"]
    sensor_means = (
        readings.groupBy("sensor_id", floor_time("timestamp", HOUR).alias("hour_start"))
        .agg(*(F.avg(name).alias(name) for name in MEASURES))
        .join(registry.dropna(subset=ROOM_KEY), "sensor_id")
        .select(*room_hour_key, F.lit(1).alias("weight"), explode_measures(value=F.col))
        .filter(F.isnotnull("value"))
    )
    median = F.round("median", DECIMALS)
    return (
        exact_median(sensor_means, [*room_hour_key, "measure"])
        .groupBy(*room_hour_key)
        .agg(
            *(
                F.max(F.when(F.col("measure") == name, median)).alias(name)
                for name in MEASURES
            )
        )
    )


def building_comfort(
    room_conditions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the share of room-hours within limits and the worst room per building and date."""
    # Room-level CO2 can be fractional, unlike a single reading's, so compare it directly.
    breach_conditions = (
        (F.col(rule.measure) - rule.limit) * rule.sign > 0 for rule in rules.alerts
    )
    breaches = F.col("breaches")
    worst_room = F.min(F.when(breaches > 0, F.struct(-breaches, "room_id")))["room_id"]
    return (
        room_conditions.groupBy(
            *ROOM_KEY, F.to_date("hour_start").alias("reading_date")
        )
        .agg(
            F.count("*").alias("hours"),
            F.count_if(reduce(operator.or_, breach_conditions)).alias("breaches"),
        )
        .groupBy("building_id", "reading_date")
        .agg(
            F.count("*").alias("rooms"),
            F.sum("hours").alias("room_hours"),
            F.sum(breaches).alias("breach_hours"),
            (F.sum(F.col("hours") - breaches) / F.sum("hours")).alias("comfort_share"),
            worst_room.alias("worst_room_id"),
        )
    )


def audit_sensor_registry(
    readings: DataFrame,
    registry: DataFrame,
    min_hours: int = 12,
    tolerance: float = 1.0,
) -> DataFrame:
    """Assign each registered or reporting sensor a ``status`` based on agreement with room peers.

    Two sensors are compared if both have a mean humidity for at least ``min_hours`` of the same
    hours. They agree if their median absolute difference is within ``tolerance``.
    """
    hourly = readings.groupBy(
        "sensor_id", period_number("timestamp", HOUR).alias("hour")
    ).agg(F.avg("humidity").alias("mean"))
    # The map has one entry per hour, regardless of the sensor's reporting frequency.
    humidity_by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour", "mean"))
    ).alias("course")
    registered = registry.select("sensor_id", "room_id", F.lit(True).alias("listed"))
    sensors = materialize(
        hourly.groupBy("sensor_id")
        .agg(humidity_by_hour)
        .join(registered, "sensor_id", "full")
    )

    count_cols = ["compared_mates", "agreeing_mates"]
    status = (
        F.when(F.isnull("listed"), "unregistered")
        .when(F.isnull("course"), "silent")
        .when(F.isnull("room_id"), "unplaced")
        .when(F.col("compared_mates") == 0, "unchecked")
        .when(F.col("agreeing_mates") > 0, "confirmed")
        .otherwise("suspect")
    )
    peer_counts = _compare_room_peers(
        sensors.dropna(subset=["room_id", "course"]), min_hours, tolerance
    )
    audit = sensors.join(peer_counts, "sensor_id", "left").fillna(0, count_cols)
    return audit.select("sensor_id", "room_id", *count_cols, status.alias("status"))


def _compare_room_peers(
    sensors: DataFrame, min_hours: int, tolerance: float
) -> DataFrame:
    """Compare sensors with room peers in blocks, to split large rooms across rows and tasks."""
    with_block_counts = with_group_totals(
        sensors, "room_id", "sensor_id", blocks=F.ceil(F.count("*") / PEERS_PER_BLOCK)
    )
    peer_blocks = with_block_counts.groupBy(
        "room_id", F.pmod(F.xxhash64("sensor_id"), "blocks").alias("block")
    ).agg(F.collect_list(F.struct("sensor_id", "course")).alias("mates"))

    def get_sorted_diffs(peer: Column) -> Column:
        diffs_by_hour = F.map_zip_with(
            "course", peer["course"], lambda _, mean, peer_mean: F.abs(mean - peer_mean)
        )
        return F.sort_array(F.array_compact(F.map_values(diffs_by_hour)))

    def is_median_within_tolerance(sorted_diffs: Column) -> Column:
        low, high = (
            F.get(sorted_diffs, F.shiftright(F.size(sorted_diffs) - n, 1))
            for n in (1, 0)
        )
        return F.round((low + high) / 2, DECIMALS) <= tolerance

    peers = F.filter("mates", lambda peer: peer["sensor_id"] != F.col("sensor_id"))
    peer_diffs = F.filter(
        F.transform(peers, get_sorted_diffs), lambda diffs: F.size(diffs) >= min_hours
    )
    return (
        spread_join(sensors, peer_blocks, ["room_id"], salt("sensor_id"))
        .select(
            "sensor_id",
            F.transform(peer_diffs, is_median_within_tolerance).alias("verdicts"),
        )
        .groupBy("sensor_id")
        .agg(
            F.sum(F.size("verdicts")).alias("compared_mates"),
            F.sum(F.size(F.array_remove("verdicts", False))).alias("agreeing_mates"),
        )
    )
