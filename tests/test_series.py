"""Tests that operators which split skewed keys across tasks match their naive equivalents."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roomtide.analytics.health import level_shifts
from roomtide.analytics.smoothing import apply_exponential_smoothing
from roomtide.operators import series
from roomtide.operators.balanced import (
    exact_median,
    add_global_row_number,
    salt,
    spread_join,
)
from tests.compare import assert_same_rows
from tests.samples import at, make_df


def test_series_functions_match_per_sensor_window_functions(spark):
    rng = random.Random(2)
    timestamps = [
        None,
        *(at(minutes=minute) for minute in rng.sample(range(3000), 150)),
    ]
    rows = [
        (
            sensor,
            timestamp,
            None,
            None,
            rng.randrange(900) if rng.random() < density else None,
        )
        for sensor, density in ((1, 0.9), (2, 0.05), (3, 0), (None, 0.5))
        for timestamp in timestamps
    ]
    readings_df = make_df(spark, rows)
    co2 = F.col("co2")
    actual_df = series.apply_series_functions(
        readings_df,
        {
            "previous": series.previous_non_null(co2),
            "following": series.next_non_null(co2),
            "greatest_before": series.greatest_before(co2),
            "least_after": series.least_after(co2),
            "sum_before": series.sum_before(co2),
            "total": series.over_whole_series(F.sum, co2),
        },
    )
    sensor_window = Window.partitionBy("sensor_id")
    preceding_window = sensor_window.orderBy("timestamp").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = sensor_window.orderBy("timestamp").rowsBetween(
        1, Window.unboundedFollowing
    )
    expected_df = readings_df.select(
        "*",
        F.last(co2, True).over(preceding_window),
        F.first(co2, True).over(following_window),
        F.max(co2).over(preceding_window),
        F.min(co2).over(following_window),
        F.zeroifnull(F.sum(co2).over(preceding_window)),
        F.sum(co2).over(sensor_window),
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("fineness", [1e-9, 1, 1000])
def test_binned_medians_are_exact(spark, fineness):
    rng = random.Random(3)
    rows = [
        (
            key,
            rng.choice([-1.5, 0.0, 2.0, 8e8, rng.uniform(-3, 3)]),
            rng.choice([1, 1, 2, 5]),
        )
        for key in range(40)
        for _ in range(key + 1)
    ]
    weighted_df = make_df(
        spark, rows, {"key": "int", "value": "double", "weight": "int"}
    )
    expected = [
        (
            key,
            statistics.median(
                v for k, v, weight in rows if k == key for _ in range(weight)
            ),
        )
        for key in range(40)
    ]
    assert_same_rows(
        exact_median(weighted_df, ["key"], fineness).select("key", "median"), expected
    )


def test_rows_are_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids = random.Random(4).sample(range(-(10**12), 10**12), 500)
    numbered_df = add_global_row_number(
        make_df(session, [(id_,) for id_ in ids], {"id": "bigint"}), ["id"], "n"
    )
    assert_same_rows(
        numbered_df,
        [(id_, row_number) for row_number, id_ in enumerate(sorted(ids), 1)],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, how):
    skewed_df = make_df(
        spark,
        [([1, 1, 1, 2, 3, None][n % 6], n) for n in range(90)],
        {"key": "int", "n": "int"},
    )
    lookup_df = make_df(
        spark, [(1, "one"), (2, "two"), (4, "four")], {"key": "int", "name": "string"}
    )
    assert_same_rows(
        spread_join(skewed_df, lookup_df, ["key"], salt("n"), how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("weight", [0.001, 0.2, 0.999999])
def test_exponential_smoothing_matches_sequential_recurrence(spark, weight):
    rng = random.Random(6)
    rows, expected = [], []
    for sensor, interval_seconds, count in ((1, 1, 4000), (2, 2000, 1500)):
        level = None
        for step in range(count):
            is_missing = step < 3 or 1100 < step < 1300 or rng.random() < 0.1
            value = None if is_missing else rng.uniform(-10, 50)
            if value is not None:
                level = (
                    value if level is None else weight * value + (1 - weight) * level
                )
            rows.append((sensor, at(seconds=step * interval_seconds), value))
            expected.append((*rows[-1][:2], level, None, None))
    assert_same_rows(
        apply_exponential_smoothing(make_df(spark, rows), weight), expected
    )


def test_level_shift_ties_resolve_to_earliest_timestamp(spark):
    values = [20.1] * 10 + [23.7] * 7 + [20.1] * 10
    rows = [(1, at(minutes=20 * i), value) for i, value in enumerate(values)]
    rows += [(2, at(minutes=i), 20.1) for i in range(30)]
    assert_same_rows(
        level_shifts(make_df(spark, rows)),
        [(1, at(minutes=200), 10, 17, 20.1, statistics.mean(values[10:]))],
    )
