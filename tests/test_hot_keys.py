"""Data skew tests: join groups stay small even when a third of all rows share one key."""

import pytest
from pyspark.sql import functions as F

from roomtide.analytics.delivery import batch_boundary_audit, out_of_order_arrivals
from roomtide.models.ranges import compute_normal_ranges
from roomtide.operators import balanced
from roomtide.schemas import READING_KEY, STORED_SCHEMA
from roomtide.sources import versioned
from roomtide.workspace import materialize
from tests.compare import assert_same_rows
from tests.samples import at, make_df


@pytest.fixture
def largest_groups(monkeypatch):
    """Record each salted join's maximum row count per key and salt, with broadcasts disabled."""
    group_sizes = []
    original_join = balanced.spread_join

    def spy_spread_join(df, lookup, keys, spread, how="inner"):
        group_sizes.append(
            df.groupBy(*keys, spread).count().agg(F.max("count")).first()[0]
        )
        return original_join(df, lookup, keys, spread, how)

    monkeypatch.setattr(balanced, "BROADCAST_ROWS", 0)
    for module in (balanced, versioned):
        monkeypatch.setattr(module, "spread_join", spy_spread_join)
    return group_sizes


def test_bulk_upload_join_is_salted_by_hour(spark, largest_groups):
    def make_reading(sensor, event_time, arrival_time):
        return sensor, event_time, 20.0, None, None, arrival_time

    backlog = [
        make_reading(1, at(minutes=minute), at(days=2)) for minute in range(1200)
    ]
    timestamps = [at(days=1, minutes=-minute) for minute in range(1200)]
    on_time = [make_reading(sensor, ts, ts) for sensor in (2, 3) for ts in timestamps]
    readings_df = make_df(
        spark,
        [make_reading(1, at(days=1), at(days=1)), *backlog, *on_time],
        STORED_SCHEMA,
    )
    assert_same_rows(
        out_of_order_arrivals(readings_df),
        [
            (1, 1201, 1200, 24 * 3600.0, 38 * 3600.0),
            (2, 1200, 0, 0.0, 0.0),
            (3, 1200, 0, 0.0, 0.0),
        ],
    )
    assert largest_groups == [60]


def test_upsert_joins_duplicate_rows_in_bounded_groups(
    spark, tmp_path, monkeypatch, largest_groups
):
    monkeypatch.setattr(versioned, "ROWS_PER_RUN", 16)
    other_rows = [(sensor, at(), 20.0) for sensor in range(2, 2002)]
    table = versioned.VersionedTable(spark, str(tmp_path))
    table.replace(make_df(spark, [(1, at(), 20.0)] * 1000 + other_rows))
    table.upsert(make_df(spark, [(1, at(), 25.0)]), READING_KEY)
    assert_same_rows(table.read(), make_df(spark, [(1, at(), 25.0), *other_rows]))
    assert largest_groups == [16]


def test_sigma_clipping_avoids_shuffle_per_pass_for_large_fleet(spark, largest_groups):
    values = [20.0] * 30 + [21.0, 25.0, 50.0]
    ranges_df = compute_normal_ranges(
        make_df(spark, [(1, at(), value) for value in values])
    )
    assert_same_rows(ranges_df, [(1, "temperature", 30, 3, 20.0, 20.0, 20.0)])
    assert largest_groups == []


@pytest.mark.parametrize("busy_rows", [0, 19, 1000])
def test_sigma_clipping_is_independent_of_hot_key_threshold(
    spark, monkeypatch, busy_rows
):
    monkeypatch.setattr(balanced, "BUSY_KEY_ROWS", busy_rows)
    series = {
        1: [20.0] * 30 + [21.0, 25.0, 50.0],
        2: [21.37] * 17 + [21.3, 21.44],
        3: [None],
    }
    rows = [
        (sensor, at(), value) for sensor, values in series.items() for value in values
    ]
    rows += [(2, at(), None, None, 600), (None, at(), 20.0)]
    assert_same_rows(
        compute_normal_ranges(make_df(spark, rows), max_passes=2),
        [
            (1, "temperature", 31, 2, 20.0, 21.0, 621 / 31),
            (2, "temperature", 19, 0, 21.3, 21.44, 21.37),
            (2, "co2", 1, 0, 600.0, 600.0, 600.0),
        ],
    )


@pytest.mark.parametrize("busy_keys", [[1], [None], [1, None]])
def test_hot_key_split_handles_null_keys_and_pushes_down_filter(
    spark, tmp_path, monkeypatch, capsys, busy_keys
):
    monkeypatch.setattr(balanced, "BUSY_KEY_ROWS", 1)
    regular_rows = [(key,) for key in (1, 2, None) if key not in busy_keys]
    hot_rows = [(key,) for key in busy_keys] * 2
    df = materialize(
        make_df(spark, regular_rows + hot_rows).select("sensor_id"), str(tmp_path)
    )
    regular_df, regular_count, hot_df = balanced.split_off_busy_keys(df, "sensor_id")
    assert_same_rows(regular_df, regular_rows)
    assert_same_rows(hot_df, hot_rows)
    hot_df.explain()
    assert (
        regular_count == len(regular_rows)
        and "PushedFilters: []" not in capsys.readouterr().out
    )


@pytest.mark.parametrize("busy_rows", [0, 5, 1000])
def test_batch_boundary_audit_is_independent_of_hot_key_threshold(
    spark, monkeypatch, busy_rows
):
    monkeypatch.setattr(balanced, "BUSY_KEY_ROWS", busy_rows)
    series = [
        (at(minutes=59), 20.0, None, None, at(minutes=59)),
        (at(minutes=60), 24.0, None, None, at(minutes=60)),
        (at(minutes=61), 26.0, None, None, None),
        (at(minutes=62), 28.0, None, None, at(minutes=62)),
        (at(minutes=62), 28.0, None, None, at(hours=5)),
    ]
    rows = [(sensor, *row) for sensor in (1, 1, 2, None, None) for row in series]
    rows += [(3, None, 10.0), (3, None, 19.0), (3, at(), 20.0), (4, at())]
    counts = (4, 5, 1, 1, 1, 1)
    assert_same_rows(
        batch_boundary_audit(make_df(spark, rows, STORED_SCHEMA)),
        [
            (1, *counts),
            (2, *counts),
            (None, *counts),
            (3, 2, 2, 1, 1, 0, 0),
            (4, 1, 1, 0, 0, 0, 0),
        ],
    )


def test_batch_boundary_audit_is_empty_for_empty_input(spark):
    assert_same_rows(batch_boundary_audit(make_df(spark, [], STORED_SCHEMA)), [])
