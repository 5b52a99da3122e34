"""Tests that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from roomtide.analytics.statistics import (
    estimate_active_sensors,
    build_hourly_sensor_sketches,
)
from roomtide.plans import reports
from roomtide.plans.statements import load_plain_sql
from tests.compare import assert_same_rows, connect_with_tables


@pytest.fixture(params=["given", "odd"])
def data_dir(request, data_root, odd_data):
    return odd_data if request.param == "odd" else str(data_root / "sf0.1")


def assert_within_rank_error(estimates, quantiles, sorted_values, relative_error):
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = relative_error * len(sorted_values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_measure_quantiles(spark, data_dir):
    exact = connect_with_tables(data_dir).execute(
        "SELECT sensor_id, measure, list(value ORDER BY value)"
        f" FROM ({load_plain_sql('measured_values', 'readings')}) GROUP BY ALL ORDER BY 1, 2"
    )
    rows = sorted(reports.approx_measure_quantiles(spark, data_dir).collect())
    for row, (sensor, measure, values) in zip(rows, exact.fetchall(), strict=True):
        assert row[:3] == (sensor, measure, len(values))
        assert_within_rank_error(row[3:], (0.05, 0.5, 0.95, 0.99), values, 0.005)


def test_ingest_lag(spark, data_dir):
    exact = connect_with_tables(data_dir).execute(
        "SELECT date_trunc('hour', kafka_timestamp),"
        " list_sort(list((epoch_us(kafka_timestamp) - epoch_us(timestamp)) / 1e6))"
        " FROM readings WHERE kafka_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1"
    )
    rows = sorted(reports.approx_ingest_lag(spark, data_dir).collect())
    for row, (hour, lags) in zip(rows, exact.fetchall(), strict=True):
        assert (row.hour_start, row.arrivals, row.max_lag) == (
            hour,
            len(lags),
            lags[-1],
        )
        assert_within_rank_error(row[2:5], (0.5, 0.9, 0.99), lags, 0.002)


def test_active_sensors(spark, data_dir):
    exact = connect_with_tables(data_dir).execute(
        "SELECT ['hour', 'day', 'all'][grouping(hour_start) + grouping(day_start) + 1],"
        " coalesce(hour_start, day_start), count(*) // 5,"
        " count(DISTINCT sensor_id), count(DISTINCT sensor_id) FILTER (fires)"
        " FROM (SELECT *, date_trunc('hour', timestamp) AS hour_start,"
        "              timestamp::DATE::TIMESTAMP AS day_start"
        f"      FROM ({load_plain_sql('rule_checks', 'readings')}))"
        " GROUP BY ROLLUP (day_start, hour_start) ORDER BY 1, 2"
    )
    rows = sorted(reports.approx_active_sensors(spark, data_dir).collect())
    for row, expected in zip(rows, exact.fetchall(), strict=True):
        assert row[:3] == expected[:3]
        for estimate, count in zip(row[3:], expected[3:]):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_high_cardinality_sketches_merge_across_overlapping_loads(spark):
    def build_sketches(start_id, end_id):
        return build_hourly_sensor_sketches(
            spark.range(start_id, end_id).selectExpr(
                "id AS sensor_id",
                "timestamp_ntz'2026-09-15 08:00:00' AS timestamp",
                "if(id < 30000, 30d, 20d) AS temperature",
                "50d AS humidity",
                "500 AS co2",
            )
        )

    counts_df = estimate_active_sensors(
        build_sketches(0, 200_000).union(build_sketches(100_000, 300_000))
    )
    overall = counts_df.filter(F.col("grain") == "all").first()
    assert overall.row_count == 400_000
    assert overall[3:] == pytest.approx((300_000, 30_000), rel=0.05)


def test_empty_input_has_no_active_sensors(spark, empty_data):
    assert_same_rows(
        reports.approx_active_sensors(spark, empty_data), [("all", None, 0, 0, 0)]
    )
