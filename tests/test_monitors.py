"""Tests for live tables with late data and crash recovery in the second micro-batch."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from roomtide.schemas import MESSAGE_SCHEMA, STORED_SCHEMA
from roomtide.sources.versioned import VersionedTable
from roomtide.streaming import monitors
from roomtide.streaming.stateful import start_deduplication
from tests.compare import assert_same_rows
from tests.samples import at, make_envelopes, to_json
from tests.streams import StreamHarness


@pytest.fixture
def monitored(spark, tmp_path, crash_once):
    def run(start_monitor, first_batch, second_batch, **source_options):
        feed = StreamHarness(spark, tmp_path, **source_options)
        path = str(tmp_path / "live")
        feed.add(first_batch)
        feed.drain(start_monitor, path)
        feed.add(second_batch)
        crash_once("live")
        with pytest.raises(Exception, match="simulated crash"):
            feed.drain(start_monitor, path)
        feed.drain(start_monitor, path)
        return VersionedTable(spark, path)

    return run


def test_late_row_updates_its_window_without_rewriting_other_days(monitored):
    first_batch = [(1, at(minutes=1), 20.0), (1, at(days=30), 25.0)]
    table = monitored(
        monitors.start_window_averages,
        first_batch,
        [(1, at(minutes=14), 23.0)],
        fields=STORED_SCHEMA,
    )
    assert_same_rows(
        table.read().select("window_start", "reading_count", "avg_temp", "avg_co2"),
        [(at(), 2, 21.5, None), (at(days=30), 1, 25.0, None)],
    )
    assert len(table.unused_folders()) == 1


def test_sensor_is_counted_once_per_window_across_batches(monitored):
    second_batch = [(1, at(minutes=2), 31.0), (2, at(minutes=15), 20.0)]
    table = monitored(
        monitors.start_fleet_alert_share,
        [(1, at(), 30.0)],
        second_batch,
        fields=STORED_SCHEMA,
    )
    assert_same_rows(
        table.read().select("window_start", "alerting_sensors", "reporting_sensors"),
        [
            (at(minutes=-45), 1, 1),
            (at(minutes=-30), 1, 2),
            (at(minutes=-15), 1, 2),
            (at(), 1, 2),
        ],
    )


def test_late_alert_merges_incidents_spanning_multiple_days(monitored):
    long_incident = [(1, at(hours=13 + step / 2), 30.0) for step in range(200)]
    first_batch = [(1, at(hours=12), 30.0), *long_incident, (1, at(days=20), 30.0)]
    late_batch = [(1, at(hours=12.5), 10.0, 70.0)]
    table = monitored(
        monitors.start_incidents, first_batch, late_batch, fields=STORED_SCHEMA
    )
    assert_same_rows(
        table.read().drop("reason_bits"),
        [
            (1, at(hours=12), long_incident[-1][1], 203, 3),
            (1, at(days=20), at(days=20), 1, 1),
        ],
    )
    assert len(table.unused_folders()) == 2


def test_malformed_messages_advance_stream_time_for_silence_detection(monitored):
    first_batch = make_envelopes(
        [to_json(1), to_json(2, at(hours=1), co2=600)], 0, [at(), at()]
    )
    second_batch = make_envelopes(
        [to_json(2, at(), co2=999), "ping"], 2, [at(seconds=1), at(seconds=3601)]
    )
    status_df = monitored(
        monitors.start_sensor_status, first_batch, second_batch
    ).read()
    assert_same_rows(
        status_df.select("sensor_id", "co2", "messages", "last_heard", "silent"),
        [(1, 500, 1, at(), True), (2, 600, 2, at(seconds=1), False)],
    )


def test_stream_time_is_persisted_before_any_sensor_reports(monitored):
    first_batch = make_envelopes(["ping"], 0, [at(hours=5)])
    second_batch = make_envelopes([to_json()], 1, [at(hours=1)])
    status_df = monitored(
        monitors.start_sensor_status, first_batch, second_batch
    ).read()
    assert_same_rows(status_df.select("sensor_id", "silent"), [(1, True)])


@pytest.mark.parametrize(
    "job",
    [
        monitors.start_window_averages,
        monitors.start_fleet_alert_share,
        monitors.start_incidents,
        start_deduplication,
    ],
)
def test_late_row_reads_and_rewrites_small_fraction_of_its_day(
    spark, tmp_path, monkeypatch, job
):
    feed = StreamHarness(
        spark, tmp_path, MESSAGE_SCHEMA if job is start_deduplication else STORED_SCHEMA
    )

    def process_batch(rows):
        if job is start_deduplication:
            feed.send([to_json(*row) for row in rows])
            feed.drain(job, feed.topic("first"))
        else:
            feed.add(rows)
            feed.drain(job, str(tmp_path / "live"))

    def count_rows(files):
        return sum(pq.read_metadata(file).num_rows for file in files)

    def read_and_track_files(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        read_files.update(Path(urlparse(uri).path) for uri in df.inputFiles())
        return df

    process_batch(
        [
            (sensor, at(hours=hour), 30.0)
            for sensor in range(200)
            for hour in range(1, 24)
        ]
    )
    initial_files = set(tmp_path.glob("**/_data/**/*.parquet"))
    read_files = set()
    original_read = VersionedTable.read
    monkeypatch.setattr(VersionedTable, "read", read_and_track_files)
    process_batch([(7, at(hours=3, minutes=50), 31.0)])
    new_files = set(tmp_path.glob("**/_data/**/*.parquet")) - initial_files
    assert (
        0 < count_rows(read_files) < count_rows(initial_files) / 8
        and 0 < count_rows(new_files) < count_rows(initial_files) / 8
    )


def test_dead_letter_rate_recomputes_shares_for_new_outcome(monitored):
    first_batch = make_envelopes([to_json()] * 3)
    second_batch = make_envelopes([None], 3)
    assert_same_rows(
        monitored(monitors.start_dead_letter_rate, first_batch, second_batch).read(),
        [(at(), "valid", 3, 0.75), (at(), "sensor_id_invalid", 1, 0.25)],
    )


def test_small_state_uses_fewer_partitions_without_changing_session_config(
    spark, tmp_path
):
    feed = StreamHarness(spark, tmp_path)
    feed.send([to_json()])
    feed.drain(monitors.start_dead_letter_rate, str(tmp_path / "live"))
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_recent_alerts_keeps_latest_across_batches(monitored):
    first_batch, second_batch = (
        make_envelopes(
            [to_json(1, at(minutes=minute), co2=2000) for minute in range(start, 80, 2)]
        )
        for start in (0, 1)
    )
    recent_df = monitored(
        monitors.start_recent_alerts, first_batch, second_batch
    ).read()
    assert_same_rows(
        recent_df.select("timestamp"),
        [(at(minutes=minute),) for minute in range(30, 80)],
    )
