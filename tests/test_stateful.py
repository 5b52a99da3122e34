"""Tests that stateful job output is independent of batch boundaries, restarts and crashes."""

import random
from datetime import timedelta

import pytest

from roomtide.operators import cooldown
from roomtide.operators.cooldown import empty_cooldown_state, apply_cooldown
from roomtide.operators.messages import decode_typed
from roomtide.schemas import NOTIFICATION_SCHEMA
from roomtide.streaming import stateful
from tests.compare import assert_same_rows
from tests.samples import at, make_df, to_json
from tests.streams import StreamHarness

ALERT_SCHEMA = {
    "arrived_at": "timestamp_ntz",
    "message_id": "bigint",
    "sensor_id": "int",
    "alert_reason": "string",
}


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def drain_with_crash_recovery(feed, *job):
    with pytest.raises(Exception, match="simulated crash"):
        feed.drain(*job)
    feed.drain(*job)


def test_deduplicates_across_restarts_and_keeps_late_readings(feed, crash_once):
    topic = feed.topic("first")
    feed.send([to_json(co2=501), to_json(co2=400), to_json(sensor_id=None)])
    feed.drain(stateful.start_deduplication, topic)
    feed.send(
        [
            to_json(co2=402),
            to_json(timestamp=at(days=-400)),
            to_json(timestamp=at(microseconds=1)),
        ]
    )
    crash_once("seen")
    drain_with_crash_recovery(feed, stateful.start_deduplication, topic)

    schema = {"message_id": "bigint", "timestamp": "timestamp_ntz", "co2": "int"}
    assert_same_rows(
        decode_typed(topic.read(), fields=schema),
        [(0, at(), 501), (4, at(days=-400), 500), (5, at(microseconds=1), 500)],
    )


def test_continuous_curation_forward_fills_and_quarantines_rejected_rows(
    feed, crash_once
):
    metrics = feed.table("metrics")
    quarantine = feed.table("aside")
    job = (stateful.start_continuous_curation, [metrics], quarantine)
    feed.send(
        [to_json(1, at(hours=2), co2=500), to_json(1, at(hours=1)), to_json(2, co2=700)]
    )
    feed.drain(*job)
    feed.send([to_json(1, at(hours=2)), to_json(1, at(hours=3), co2=None), "ping"])
    feed.send([to_json(1, at(days=9), co2=601)])
    crash_once("last_values")
    drain_with_crash_recovery(feed, *job)

    assert_same_rows(
        metrics.read().select("sensor_id", "timestamp", "co2", "co2_delta", "anomaly"),
        [
            (1, at(hours=2), 500, None, None),
            (1, at(hours=3), 500, 0, False),
            (1, at(days=9), 601, 101, True),
            (2, at(), 700, None, None),
        ],
    )
    assert_same_rows(
        quarantine.read().select("message_id", "reason"),
        [(1, "late_or_repeated"), (3, "late_or_repeated"), (5, "keyless")],
    )


def test_cooldown_state_and_suppressed_counts_are_restored_after_crash(
    feed, crash_once
):
    topic = feed.topic("notifications")
    high_co2_payload = to_json(co2=2000)
    feed.send([high_co2_payload] * 2, [at(), at(minutes=30)])
    feed.drain(stateful.start_notifications, topic)
    feed.send([high_co2_payload] * 3, [at(minutes=59), at(minutes=60), at(minutes=60)])
    crash_once("waits")
    drain_with_crash_recovery(feed, stateful.start_notifications, topic)

    notifications_df = decode_typed(topic.read(), fields=NOTIFICATION_SCHEMA)
    assert_same_rows(
        notifications_df.select("message_id", "suppressed_before"), [(0, 0), (3, 2)]
    )


def test_cooldown_row_size_is_bounded_for_skewed_sensor(spark):
    alerts_df = spark.range(3 * 69_120).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS sensor_id",
        "'stuffy' AS alert_reason",
        "id DIV 3 * 5000000 AS at",
        "id AS message_id",
        "id DIV 2160 AS slot",
    )
    slots_df = cooldown._build_slots(alerts_df, cooldown.LOOKAHEAD, cooldown.SPAN)
    max_array_size = slots_df.selectExpr("max(size(flatten(slots.head)))").first()[0]
    assert max_array_size <= cooldown.SPAN + 2 * cooldown.LOOKAHEAD


@pytest.mark.parametrize("bounds", [{"lookahead": 3}, {"span": 100}, {}], ids=str)
def test_cooldown_matches_sequential_implementation(spark, tmp_path, bounds):
    rng = random.Random(7)
    alerts = sorted(
        (
            at(minutes=rng.randrange(20, 330)),
            message_id,
            rng.choice([1] * 20 + [2]),
            "stuffy",
        )
        for message_id in range(400)
    )
    expected = []
    last_notified = {}
    suppressed_counts = {}
    for arrival_time, message_id, sensor, reason in alerts:
        if sensor not in last_notified or arrival_time - last_notified[
            sensor
        ] >= timedelta(hours=1):
            expected.append(
                (
                    message_id,
                    reason,
                    sensor,
                    arrival_time,
                    suppressed_counts.get(sensor, 0),
                )
            )
            last_notified[sensor], suppressed_counts[sensor] = arrival_time, 0
        else:
            suppressed_counts[sensor] += 1

    first_batch_df = make_df(spark, alerts[:250], ALERT_SCHEMA)
    second_batch_df = make_df(spark, alerts[250:], ALERT_SCHEMA)
    first_result_df, state_df = apply_cooldown(
        first_batch_df, empty_cooldown_state(first_batch_df), str(tmp_path), **bounds
    )
    second_result_df, _ = apply_cooldown(
        second_batch_df, state_df, str(tmp_path), **bounds
    )
    assert_same_rows(first_result_df.union(second_result_df), expected)
