"""Edge-case tests for reports, checked against hand-calculated expected rows."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from roomtide.plans.catalog import PLANS
from tests.compare import assert_same_rows
from tests.samples import at, write_data_folder

TODAY = date(2026, 9, 15)
TOMORROW = date(2026, 9, 16)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, readings, **tables):
        return PLANS[name](
            spark, write_data_folder(tmp_path, {"readings": readings, **tables})
        )

    return run_report


def test_time_in_breach_splits_at_midnight_and_caps_reading_duration_at_one_hour(
    report,
):
    temperatures = {23.5: 27.0, 26: 26.0, 26.25: None, 26.5: 27.0}
    readings = [(1, at(hours=hour), value) for hour, value in temperatures.items()]
    assert_same_rows(
        report("time_in_breach", readings),
        [
            (1, TODAY, "temperature too high", 1800.0, 1800.0),
            (1, TOMORROW, "temperature too high", 1800.0, 2700.0),
        ],
    )


def test_resample_grid_interpolates_only_gaps_up_to_one_hour(report):
    readings = [
        (1, at(minutes=-10), 20.0, 40.0),
        (1, at(minutes=15), None, None, 600),
        (1, at(minutes=50), 26.0),
        (1, at(minutes=50, milliseconds=1), None, 46.0),
    ]
    assert_same_rows(
        report("resample_grid", readings),
        [
            (1, at(), 21.0, None, None),
            (1, at(minutes=15), 22.5, None, 600.0),
            (1, at(minutes=30), 24.0, None, None),
            (1, at(minutes=45), 25.5, None, None),
        ],
    )


def test_rolling_averages_exclude_reading_exactly_one_hour_old(report):
    readings = [
        (1, at(minutes=-30), 20.0),
        (1, at(minutes=-30), 29.0),
        (1, at(minutes=30, milliseconds=-1), None, 50.0),
        (1, at(minutes=30), 24.0),
    ]
    assert_same_rows(
        report("rolling_averages", readings),
        [
            (1, at(minutes=-30), 1, 20.0, None, None),
            (1, at(minutes=30, milliseconds=-1), 2, 20.0, 50.0, None),
            (1, at(minutes=30), 2, 24.0, 50.0, None),
        ],
    )


@pytest.mark.parametrize("start", [at(), datetime(1969, 12, 31, 20, 59, 59, 999999)])
def test_rolling_averages_span_hour_boundaries(report, start):
    times = [start + timedelta(minutes=20 * step) for step in range(18)]
    assert_same_rows(
        report(
            "rolling_averages",
            [(1, time, float(step)) for step, time in enumerate(times)],
        ),
        [(1, times[0], 1, 0.0, None, None), (1, times[1], 2, 0.5, None, None)]
        + [(1, times[step], 3, step - 1.0, None, None) for step in range(2, 18)],
    )


def test_rolling_averages_keep_readings_with_null_id_timestamp_or_measures(report):
    null_id_rows = [(None, at(minutes=-10), 20.0), (None, at(minutes=10), 22.0)]
    assert_same_rows(
        report(
            "rolling_averages",
            [*null_id_rows * 2, (1, None, 30.0), (1, None, 31.0), (1, at())],
        ),
        [
            (None, at(minutes=-10), 1, 20.0, None, None),
            (None, at(minutes=10), 2, 21.0, None, None),
            (1, None, 1, 30.0, None, None),
            (1, at(), 1, None, None, None),
        ],
    )


def test_rolling_averages_return_no_rows_for_empty_input(report):
    assert_same_rows(report("rolling_averages", []), [])


def test_stuck_measures_require_five_equal_values_spanning_at_least_one_hour(report):
    offsets = {1: [-30, -15, 0, 15, 30], 2: [0, 15, 30, 45, 59], 3: [0, 60, 120, 180]}
    readings = [
        (sensor, at(minutes=m), 20.0)
        for sensor, minutes in offsets.items()
        for m in minutes
    ]
    readings += [(1, at(minutes=5), None), (3, at(), 20.0)]
    assert_same_rows(
        report("stuck_measures", readings),
        [(1, "temperature", at(minutes=-30), at(minutes=30), 20.0, 5)],
    )


def test_jump_classification_labels_each_jump_type(report):
    series = [20.0, 23.004, 30.0, None, 23.0, 27.0, 27.5, 10.0, 10.0, 15.0]
    readings = [(1, at(hours=9 * step), value) for step, value in enumerate(series)]
    assert_same_rows(
        report("jump_classification", readings).drop("sensor_id", "measure"),
        [
            (at(hours=18), 23.004, 30.0, "spike"),
            (at(hours=36), 30.0, 23.0, "return"),
            (at(hours=45), 23.0, 27.0, "return"),
            (at(hours=63), 27.5, 10.0, "step"),
            (at(hours=81), 10.0, 15.0, "open"),
        ],
    )


def test_sensor_drift_is_relative_to_fleet_median(report):
    temps = {
        0: (20, 21, 22),
        24: (21, 22, 25),
        1: (20, 21, 22),
        25: (20, None, 24),
        50: (9, 9, 9),
    }
    readings = [
        (sensor, at(hours=hour), value)
        for hour, values in temps.items()
        for sensor, value in enumerate(values, 1)
    ]
    assert_same_rows(
        report("sensor_drift", readings), [(1, 2, -0.5), (2, 1, 0.0), (3, 2, 1.5)]
    )


def test_batch_audit_counts_missed_jump_at_boundary_and_false_jump_from_late_row(
    report,
):
    def make_reading(minute, temperature, arrival_time):
        return 1, at(minutes=minute), temperature, None, None, arrival_time

    readings = [
        make_reading(59, 20.0, at(minutes=59)),
        make_reading(60, 24.0, at(minutes=60)),
        make_reading(61, 26.0, None),
        make_reading(62, 28.0, at(minutes=62)),
        make_reading(62, 28.0, at(hours=5)),
    ]
    assert_same_rows(report("batch_boundary_audit", readings), [(1, 4, 5, 1, 1, 1, 1)])


def test_out_of_order_arrivals_ignore_arrival_time_ties(report):
    event_and_arrival_seconds = [
        (10, 20),
        (5, 20),
        (10, 30),
        (7.5, 40),
        (7.5, 40),
        (60, 50),
    ]
    readings = [
        (1, at(seconds=event_seconds), None, None, None, at(seconds=arrival_seconds))
        for event_seconds, arrival_seconds in event_and_arrival_seconds
    ]
    result = report("out_of_order_arrivals", [*readings, (1, at(days=-1)), (2, at())])
    assert_same_rows(result, [(1, 6, 2, 2.5, 17.5)])


def test_legacy_reconciliation_matches_timestamps_at_millisecond_precision(report):
    legacy = [
        (1, at(microseconds=999), Decimal("20.00")),
        (1, at(minutes=1), Decimal("20.00")),
        (1, at(minutes=2), Decimal("20.00"), Decimal("50.00")),
        (1, at(hours=1, microseconds=-1)),
        (None, at()),
    ]
    readings = [
        (1, at(minutes=m), value) for m, value in enumerate([20.004, 20.01, 20.0])
    ]
    assert_same_rows(
        report(
            "legacy_reconciliation",
            [*readings, (1, at(hours=1))],
            legacy_readings=legacy,
        ),
        [(1, at(), 1, 0, 1, 2), (1, at(hours=1), 0, 1, 0, 0)],
    )


def test_building_comfort_uses_median_across_room_sensors(report):
    register = [
        (1, 7, 1),
        (2, 7, 1),
        (3, 7, 1),
        (4, 6, 1),
        (5, 6, 1),
        (6, 7, 2),
        (7, None, 1),
    ]
    readings = [
        (1, at(), 26.0),
        (2, at(), 20.0),
        (3, at(), 45.0),
        (1, at(hours=1), 16.99),
    ]
    readings += [
        (4, at(), None, None, 1500),
        (5, at(), None, None, 1501),
        (4, at(hours=2)),
    ]
    readings += [(6, at(hours=24), 17.0), (7, at(), 45.0), (8, at(), 45.0)]
    assert_same_rows(
        report("building_comfort", readings, sensor_register=register),
        [(1, TODAY, 2, 3, 2, 1 / 3, 6), (2, TOMORROW, 1, 1, 0, 1.0, None)],
    )


def test_register_audit_assigns_each_status(report):
    sensor_profiles = {
        1: (50, 12),
        2: (51, 12),
        3: (52.01, 12),
        4: (50, 11),
        5: (50, 12),
        7: (9, 1),
    }
    sensor_profiles |= {100 + n: (50.0, 12) for n in range(40)}
    readings = [
        (sensor, at(hours=hour), None, humidity)
        for sensor, (humidity, num_hours) in sensor_profiles.items()
        for hour in range(num_hours)
    ]
    register = [(1, 9), (2, 9), (3, 9), (4, 9), (5, None), (6, 9)]
    register += [(100 + n, 8) for n in range(40)]
    assert_same_rows(
        report("register_audit", readings, sensor_register=register),
        [
            (1, 9, 2, 1, "confirmed"),
            (2, 9, 2, 1, "confirmed"),
            (3, 9, 2, 0, "suspect"),
            (4, 9, 0, 0, "unchecked"),
            (5, None, 0, 0, "unplaced"),
            (6, 9, 0, 0, "silent"),
            (7, None, 0, 0, "unregistered"),
            *((100 + n, 8, 39, 39, "confirmed") for n in range(40)),
        ],
    )
