"""Tests that estimation reports recover the ground truth of their synthetic input."""

import math
import random
from datetime import datetime, timedelta

import pytest

from roomtide.analytics.clocks import correct_clock_skew
from roomtide.analytics.ventilation import OUTDOOR_CO2, estimate_ventilation_rates
from roomtide.schemas import STORED_SCHEMA
from tests.compare import assert_same_rows
from tests.samples import at, make_df


def test_each_clock_reset_is_corrected_independently(spark):
    rows = [(1, at(days=-2), 20.0, None, None, at()), (1, datetime(2000, 1, 1), 20.0)]
    expected = []
    for reset_time, temperature in (
        (at(minutes=10), 20.0),
        (at(hours=7, minutes=20), 22.0),
    ):
        for seconds, latency in ((0, 9), (5, 0), (5, 30), (10, 2)):
            event_time = reset_time + timedelta(seconds=seconds)
            device_time = datetime(2000, 1, 1, second=seconds)
            rows.append(
                (
                    1,
                    device_time,
                    temperature,
                    None,
                    None,
                    event_time + timedelta(seconds=latency),
                )
            )
            expected.append((event_time,))
    assert_same_rows(
        correct_clock_skew(make_df(spark, rows, STORED_SCHEMA)).select("repaired_time"),
        set(expected),
    )


def test_clock_correction_handles_late_rows_duplicates_and_null_arrival_times(spark):
    def make_reading(minute, delay, sensor=1):
        arrival_time = None if delay is None else at(minutes=minute, hours=delay)
        return (
            sensor,
            datetime(2000, 1, 1, 0, minute),
            20.0 + minute,
            None,
            None,
            arrival_time,
        )

    delays = [24, 0, 0, 47, None, 0, 3, 3, 0, None]
    rows = [make_reading(minute, delay) for minute, delay in enumerate(delays)]
    rows += [
        make_reading(1, 2),
        make_reading(2, 2),
        make_reading(5, None),
        make_reading(0, None, sensor=2),
    ]
    assert_same_rows(
        correct_clock_skew(make_df(spark, rows, STORED_SCHEMA)).select(
            "sensor_id", "repaired_time"
        ),
        [(2, None), *((1, at(minutes=minute)) for minute in range(10))],
    )


def test_air_change_rate_is_estimated_from_co2_decay(spark):
    def make_decay_rows(sensor, rate):
        return [
            (
                sensor,
                at(minutes=m),
                None,
                None,
                OUTDOOR_CO2 + int(3000 * math.exp(-rate * m / 60)),
            )
            for m in range(0, 600, 5)
        ]

    readings_df = make_df(
        spark,
        [
            *make_decay_rows(1, 0.3),
            *make_decay_rows(2, 1.2),
            *make_decay_rows(3, 0),
            (4, at(), 20.0),
        ],
    )
    rates = {
        row[0]: row.air_changes_per_hour
        for row in estimate_ventilation_rates(readings_df).collect()
    }
    assert rates.pop(3) is None
    assert rates == pytest.approx({1: 0.3, 2: 1.2}, rel=0.01)


@pytest.mark.parametrize(
    "every_seconds, noise", [(10, 15), (60, 0), (300, 5), (900, 0)]
)
def test_high_and_low_ventilation_rates_are_estimated_after_plateau(
    spark, every_seconds, noise
):
    rng = random.Random(1)
    expected_rates = dict(enumerate([0.5, 2, 4, 8]))

    def simulate_co2(rate, seconds):
        excess = 1000 * math.exp(-rate * max(seconds - 7330, 0) / 3600)
        spike = 2000 * (seconds == 3600)
        return round(OUTDOOR_CO2 + excess + spike + rng.gauss(0, noise))

    rows = [
        (sensor, at(seconds=seconds), None, None, simulate_co2(rate, seconds))
        for sensor, rate in expected_rates.items()
        for seconds in range(0, 8 * 3600, every_seconds)
    ]
    rates_df = estimate_ventilation_rates(make_df(spark, rows)).drop("decays")
    assert dict(rates_df.collect()) == pytest.approx(expected_rates, rel=0.15)


def test_sensor_level_shift_is_not_treated_as_ventilation(spark):
    level_shift = [912, 907, 483, 481, 486]
    decay = [1220, 820, 620, 520, 470]
    rows = [
        (sensor, at(minutes=5 * step), None, None, co2)
        for sensor, values in enumerate([level_shift, decay])
        for step, co2 in enumerate(values)
    ]
    rates = dict(
        estimate_ventilation_rates(make_df(spark, rows)).drop("decays").collect()
    )
    assert rates == {0: None, 1: pytest.approx(12 * math.log(2))}
