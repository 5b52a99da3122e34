import random

import pytest

from roomtide import curate
from roomtide.operators.curation import deduplicate, add_ingest_timestamp
from roomtide.operators.dashboard import average_series, latest_reading, sensor_list
from roomtide.schemas import CURATED_COLUMNS, READING_SCHEMA
from tests.compare import assert_same_rows
from tests.samples import START, at, make_df

NULL_DELTAS_AND_FLAGS = (None,) * 7


@pytest.mark.parametrize(
    "second, judged",
    [
        ((21.1, 39.9, 1250), (0.1, 0.1, 17, False, False, False, False)),
        ((28.0, 60.0, 2000), (7.0, 20.0, 767, True, True, True, True)),
    ],
)
def test_curate_computes_deltas_and_flags_with_string_timestamps(spark, second, judged):
    rows = [
        (1, "2026-01-30T21:00:00.00", 21.0, 40.0, 1233),
        (1, "2026-01-30T21:00:00.01", *second),
    ]
    curated_df = curate(make_df(spark, rows, READING_SCHEMA | {"timestamp": "string"}))
    assert tuple(curated_df.columns) == CURATED_COLUMNS
    assert_same_rows(curated_df, [rows[0] + NULL_DELTAS_AND_FLAGS, rows[1] + judged])


@pytest.mark.parametrize("unit", ["seconds", "days"])
def test_curate_deduplicates_then_forward_fills_then_flags_anomalies(spark, unit):
    steps = [
        ((20.0, None, 500), (20.0, None, 500, None, None, None, None)),
        ((23.0, 50.0, 600), (23.0, 50.0, 600, 3.0, None, 100, None)),
        ((None, 54.0, None), (23.0, 54.0, 600, 0.0, 4.0, 0, False)),
        ((26.004, 54.0, 600), (26.004, 54.0, 600, 3.0, 0.0, 0, False)),
        ((26.004, 54.0, 701), (26.004, 54.0, 701, 0.0, 0.0, 101, True)),
    ]
    keys = [(sensor, step) for sensor in (1, 2) for step in range(len(steps))]
    rows = [(sensor, at(**{unit: step}), *steps[step][0]) for sensor, step in keys] * 2
    random.Random(1).shuffle(rows)
    curated_df = curate(make_df(spark, rows)).drop(
        "temp_anomaly", "humid_anomaly", "co2_anomaly"
    )
    assert_same_rows(
        curated_df,
        [(sensor, at(**{unit: step}), *steps[step][1]) for sensor, step in keys],
    )


def test_curate_groups_null_keys_and_sorts_null_timestamps_first(spark):
    rows = [
        (None, None, 20.0),
        (None, START, None),
        (0, START, None),
        (None, None, None),
    ]
    curated_df = curate(make_df(spark, rows)).select(
        "sensor_id", "timestamp", "temperature", "temp_delta"
    )
    assert_same_rows(
        curated_df,
        [(None, None, 20.0, None), (None, START, 20.0, 0.0), (0, START, None, None)],
    )


def test_co2_delta_does_not_overflow_on_unvalidated_input(spark):
    rows = [(1, START, None, None, -(2**31)), (1, at(seconds=1), None, None, 2**31 - 1)]
    last_row = curate(make_df(spark, rows)).orderBy("timestamp").collect()[-1]
    assert (last_row.co2_delta, last_row.anomaly) == (2**31 - 1, True)


def test_deduplicate_keeps_all_columns_of_top_ranked_row(spark):
    rows = [
        (1, START, None, 10.0, 400, "nulls come last"),
        (1, START, 19.0, None, None, "most nulls"),
        (1, START, 22.0, 41.0, None, "best"),
        (1, START, 22.0, 42.0, None, "higher"),
    ]
    assert deduplicate(
        make_df(spark, rows, READING_SCHEMA | {"note": "string"})
    ).collect() == [rows[2]]


def test_ingest_timestamp_is_non_nullable_and_can_be_overridden(spark):
    df = make_df(spark, [(1, START)])
    assert not add_ingest_timestamp(df).schema["ingest_ts"].nullable
    assert add_ingest_timestamp(df, at(hours=1)).first().ingest_ts == at(hours=1)


def test_dashboard_accepts_string_ids_from_sensor_list(spark):
    df = make_df(
        spark, [(10, START, 20.0, 40.0), (10, at(hours=9), 22.0), (9, START, 30.0)]
    )
    assert sensor_list(df).collect() == [("9", 1), ("10", 2)]
    assert latest_reading(df, "10").collect() == [(10, at(hours=9), 22.0, 40.0, None)]
    assert [row.temperature for row in average_series(df, "10").collect()] == [
        20.0,
        22.0,
    ]
    assert latest_reading(df, 11).isEmpty()


@pytest.mark.parametrize("small_fleet", [0, 1000])
def test_latest_reading_matches_last_curated_row_for_any_fleet_size(spark, small_fleet):
    rng = random.Random(2)
    choices = (
        [None, 20.0, 21.0],
        [None, None, 40.0, 45.0],
        [None, None, None, 500, 600],
    )
    rows = [
        (sensor, at(hours=rng.randrange(4)), *map(rng.choice, choices))
        for sensor in range(300)
        for _ in range(1 + sensor % 9)
    ]
    curated_rows = (
        curate(make_df(spark, rows))
        .select(*READING_SCHEMA)
        .orderBy("timestamp")
        .collect()
    )
    last_rows = {row.sensor_id: row for row in curated_rows}.values()
    assert_same_rows(
        latest_reading(make_df(spark, rows), small_fleet=small_fleet), last_rows
    )
