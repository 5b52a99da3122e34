"""Tests for batch job side outputs, idempotency and recovery from partial failures."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from roomtide import curate
from roomtide.jobs import history, incremental, legacy, rebuild
from roomtide.jobs.dead_letters import recover_rejects
from roomtide.jobs.incremental import IncrementalMetrics
from roomtide.operators.messages import decode_typed
from roomtide.schemas import CLEANED_SCHEMA, STORED_SCHEMA
from roomtide.sources.folders import FolderTable, FolderTopic
from roomtide.sources.versioned import VersionedTable
from tests.compare import assert_same_rows
from tests.samples import (
    LEGACY_AVERAGE_SCHEMA,
    LEGACY_READING_SCHEMA,
    START,
    at,
    make_df,
    messages,
    to_json,
)


def read_versioned_table(spark, path):
    return VersionedTable(spark, path).read()


def test_backfill_accounts_for_every_message_and_is_idempotent(spark, tmp_path):
    raw_df = messages(
        spark, [to_json(), to_json(timestamp=at(days=1)), to_json(co2=1), None]
    )
    for _ in range(2):
        rebuild.backfill_readings(
            raw_df, tmp_path / "readings", tmp_path / "quarantine"
        )
    readings_df = read_versioned_table(spark, tmp_path / "readings")
    assert_same_rows(readings_df.select("message_id"), [(0,), (1,)])
    assert {Path(name).parent.name for name in readings_df.inputFiles()} == {
        "reading_date=2026-09-15",
        "reading_date=2026-09-16",
    }
    assert_same_rows(
        read_versioned_table(spark, tmp_path / "quarantine").select(
            "message_id", "dlq_reason"
        ),
        [(2, "co2_out_of_range"), (3, "sensor_id_invalid")],
    )


@pytest.mark.parametrize("job", [rebuild.rebuild_alerts, rebuild.rebuild_metrics])
def test_rebuild_is_idempotent(spark, tmp_path, job):
    for table in [
        VersionedTable(spark, tmp_path / "a"),
        FolderTable(spark, tmp_path / "b"),
    ] * 2:
        job(make_df(spark, [(1, START, 30.0)]), table)
    assert read_versioned_table(spark, tmp_path / "a").count() == 1
    assert spark.read.parquet(str(tmp_path / "b")).count() == 1


def test_recovery_publishes_exactly_once_across_crashes_and_reruns(
    spark, tmp_path, crash_once
):
    cleaned_topic = FolderTopic(spark, tmp_path / "cleaned")
    payloads = [
        to_json(1, "2026-09-15 00:00:00"),
        to_json(2, "15/09/2026"),
        to_json(3, 1789430400),
    ]

    def run_recovery(message_count):
        raw_df = messages(spark, payloads[:message_count])
        recover_rejects(
            raw_df, cleaned_topic, tmp_path / "journal", tmp_path / "quarantine"
        )

    crash_once("quarantine")
    with pytest.raises(RuntimeError, match="simulated crash"):
        run_recovery(2)
    run_recovery(3)
    run_recovery(3)
    assert_same_rows(
        decode_typed(cleaned_topic.read()).select("sensor_id", "timestamp"),
        [(1, START), (3, START)],
    )
    assert_same_rows(
        read_versioned_table(spark, tmp_path / "quarantine").select(
            "sensor_id", "dlq_reason"
        ),
        [(2, "timestamp_invalid")],
    )


def test_upsert_messages_is_idempotent(spark, tmp_path):
    table = history.get_history_table(spark, tmp_path / "history")
    table.replace(
        make_df(
            spark,
            [(1, START, 20.0, 40.0, 500, None, "kept")],
            CLEANED_SCHEMA | {"note": "string"},
        )
    )
    messages_df = messages(
        spark,
        [to_json(co2=600), to_json(co2=None), to_json(2, kafka_timestamp=START), "{}"],
    )
    for _ in range(2):
        history.upsert_messages(
            messages_df, tmp_path / "history", tmp_path / "quarantine"
        )
        assert_same_rows(
            table.read(),
            [
                (1, START, 21.0, 50.0, None, None, "kept"),
                (2, START, 21.0, 50.0, 500, START, None),
            ],
        )
        assert_same_rows(
            read_versioned_table(spark, tmp_path / "quarantine").select("message_id"),
            [(3,)],
        )


def test_retention_does_not_lose_or_double_count_readings(spark, tmp_path, crash_once):
    paths = (tmp_path / "history", tmp_path / "hourly")
    table = history.get_history_table(spark, paths[0])
    table.replace(
        make_df(
            spark,
            [
                (1, at(minutes=m), t)
                for m, t in ((0, 20.0), (0, 20.0), (40, 22.0), (90, 9.0))
            ],
        ),
    )

    crash_once("history")
    with pytest.raises(RuntimeError, match="simulated crash"):
        history.roll_up_old_readings(spark, *paths, at(hours=2))
    history.roll_up_old_readings(spark, *paths, at(minutes=30))
    table.append(make_df(spark, [(1, at(minutes=5), 27.0)]))
    for _ in range(2):
        history.roll_up_old_readings(spark, *paths, at(hours=1))

    assert table.read().count() == 1
    assert_same_rows(
        history.read_tiers(spark, *paths).select(
            "timestamp", "tier", "reading_count", "temperature"
        ),
        [(START, "hourly", 3, 23.0), (at(minutes=90), "full", 1, 9.0)],
    )


def test_retention_does_not_drop_concurrently_appended_reading(
    spark, tmp_path, monkeypatch
):
    paths = (tmp_path / "history", tmp_path / "hourly")
    table = history.get_history_table(spark, paths[0])
    table.replace(make_df(spark, [(1, START, 20.0)]))

    def summarise_with_concurrent_append(*args):
        monkeypatch.undo()
        table.append(make_df(spark, [(1, at(minutes=5), 22.0)]))
        return history.summarise(*args)

    monkeypatch.setattr(history, "summarise", summarise_with_concurrent_append)
    with pytest.raises(RuntimeError, match="another job"):
        history.roll_up_old_readings(spark, *paths, at(days=1))
    history.roll_up_old_readings(spark, *paths, at(days=1))
    assert_same_rows(
        history.read_tiers(spark, *paths), [(1, START, "hourly", 2, 21.0, None, None)]
    )


def test_retention_does_not_double_count_redelivered_readings(spark, tmp_path):
    paths = (tmp_path / "history", tmp_path / "hourly")
    table = history.get_history_table(spark, paths[0])
    recent_row = (1, START, 20.0)
    old_row = (1, at(days=-30), 10.0)
    for rows in (
        [recent_row, old_row],
        [recent_row, old_row, (1, at(minutes=5), 22.0), (2, *old_row[1:])],
    ):
        table.append(make_df(spark, rows))
        history.roll_up_old_readings(spark, *paths, at(days=1))
    assert_same_rows(
        history.read_tiers(spark, *paths).select(
            "sensor_id", "reading_count", "temperature"
        ),
        [(1, 2, 21.0), (1, 1, 10.0), (2, 1, 10.0)],
    )
    assert_same_rows(
        read_versioned_table(spark, paths[1] / "_set_aside"), make_df(spark, [old_row])
    )


def test_late_row_recomputes_only_affected_sensor_and_day(spark, tmp_path):
    metrics = IncrementalMetrics(spark, tmp_path)
    rows = [
        (sensor, at(hours=hour), 20.0)
        for sensor in range(40)
        for hour in range(0, 72, 6)
    ]
    metrics.load(make_df(spark, rows), "on-time")
    before_df = metrics.metrics.read()
    metrics.load(make_df(spark, [(7, at(hours=25), 30.0)]), "late")
    recomputed_df = (
        metrics.metrics.read().subtract(before_df).select("sensor_id", "timestamp")
    )
    assert_same_rows(
        recomputed_df, [(7, at(hours=hour)) for hour in (24, 25, 30, 36, 42)]
    )
    assert len(metrics.metrics.unused_folders()) == 1


def test_load_uses_single_shuffle_for_recomputed_rows_only(
    spark, tmp_path, monkeypatch, capsys
):
    metrics = IncrementalMetrics(spark, tmp_path, buckets=1)
    original_write = DataFrameWriter.parquet
    metrics.load(
        make_df(spark, [(sensor, at(), 20.0) for sensor in range(40)]), "on-time"
    )

    def explain_and_write(writer, path):
        if "/metrics/" in path:
            writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr("roomtide.operators.balanced.BROADCAST_ROWS", 0)
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    metrics.load(make_df(spark, [(7, at(hours=1), 30.0)]), "late")
    plan = capsys.readouterr().out
    assert plan.count("- Exchange ") == 1 and plan.index("Union") < plan.index(
        "- Exchange "
    )


def test_hot_and_regular_keys_are_curated_identically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("roomtide.operators.balanced.BUSY_KEY_ROWS", 10)
    monkeypatch.setattr("roomtide.sources.versioned.ROWS_PER_TASK", 4)
    monkeypatch.setattr("roomtide.jobs.incremental.BROADCAST_MASKS", 0)
    metrics = IncrementalMetrics(spark, tmp_path, buckets=2)
    intervals = {1: 2, -1: 12, 63: 12, 65: 12}
    rows = [
        (sensor, at(hours=hour), None if hour else 20.0, float(hour))
        for sensor, interval_hours in intervals.items()
        for hour in range(0, 72, interval_hours)
    ]
    late_rows = [(sensor, at(hours=36), 30.0, 1.0) for sensor in (1, -1)]
    metrics.load(make_df(spark, rows), "on-time")
    metrics.load(make_df(spark, late_rows), "late")
    assert_same_rows(
        metrics.read().drop("copies"), curate(make_df(spark, rows + late_rows))
    )
    assert_same_rows(
        metrics.read().filter("copies = 2").select("sensor_id"), [(1,), (-1,)]
    )


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts every row read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.coalesce(1).mapInArrow(count_rows, df.schema), rows_read


def test_source_is_not_rescanned_for_every_load(spark, tmp_path):
    rows = [(1, at(days=day), 20.0, None, None, at(days=day)) for day in range(2)]
    source_df, rows_read = with_read_counter(make_df(spark, rows, STORED_SCHEMA))
    for expected_total_scans in (2, 3):
        IncrementalMetrics(spark, tmp_path).load_by_arrival_date(source_df)
        assert rows_read.value == expected_total_scans * len(rows)


def test_load_detects_hot_keys_without_scanning_their_rows(
    spark, tmp_path, monkeypatch
):
    metrics = IncrementalMetrics(spark, tmp_path)
    original_split = incremental.split_off_busy_keys
    split_stats = []
    rows = [(1, at(hours=hour), 20.0) for hour in range(3)] + [
        (2, at(), 9.0),
        (2, at(days=1), 9.0),
    ]
    metrics.load(make_df(spark, rows), "on-time")
    late_df, rows_read = with_read_counter(
        make_df(spark, [(1, at(), 21.0), (2, at(hours=25), 21.0)])
    )

    def spy_split(*args):
        rows_read_before = rows_read.value
        regular_df, regular_count, hot_df = original_split(*args)
        split_stats.append(
            (
                rows_read.value - rows_read_before,
                regular_count,
                regular_df.count(),
                hot_df.count(),
            )
        )
        return regular_df, regular_count, hot_df

    monkeypatch.setattr("roomtide.operators.balanced.BUSY_KEY_ROWS", 3)
    monkeypatch.setattr(incremental, "split_off_busy_keys", spy_split)
    metrics.load(late_df, "late")
    assert split_stats == [(0, 3, 3, 4)]


def test_load_supports_state_table_without_row_count_column(spark, tmp_path):
    metrics = IncrementalMetrics(spark, tmp_path)
    metrics.load(make_df(spark, [(1, at(days=1)), (2, START, 9.0)]), "on-time")
    state_table = VersionedTable(spark, tmp_path / "closings")
    state_table.replace(state_table.read().drop("row_count"))
    metrics.load(make_df(spark, [(1, START, 20.0)]), "late")
    assert_same_rows(metrics.read().select("temperature"), [(20.0,), (20.0,), (9.0,)])


def test_resumed_loads_preserve_duplicate_counts_and_null_key_rows(
    spark, tmp_path, monkeypatch
):
    def make_rows(arrival_time, temperature):
        return [
            (*key, temperature, None, None, arrival_time)
            for key in [(1, START), (2, None)] * 2
        ]

    monkeypatch.setattr(incremental, "LOADS_PER_SCAN", 2)
    metrics = IncrementalMetrics(spark, tmp_path)
    first_load = make_rows(at(days=1, microseconds=-1), 21.0)
    for rows in (
        first_load,
        [
            (None, START, 9.0),
            *make_rows(None, 22.0),
            *make_rows(at(days=1), 20.0),
            *first_load,
        ],
    ):
        metrics.load_by_arrival_date(make_df(spark, rows, STORED_SCHEMA))
    # Rows with a null timestamp are only deduplicated within the same load.
    null_timestamp_rows = [
        (2, None, temperature, 2) for temperature in (20.0, 21.0, 22.0)
    ]
    assert_same_rows(
        metrics.read().select("sensor_id", "timestamp", "temperature", "copies"),
        [(1, START, 20.0, 6), (None, START, 9.0, 1), *null_timestamp_rows],
    )


def test_already_applied_load_is_rejected_if_row_count_grew(spark, tmp_path):
    metrics = IncrementalMetrics(spark, tmp_path)
    row = (1, START, 20.0, None, None, START)
    metrics.load_by_arrival_date(make_df(spark, [row], STORED_SCHEMA))
    with pytest.raises(ValueError, match="had 1 rows, but now has 2"):
        metrics.load_by_arrival_date(make_df(spark, [row, row], STORED_SCHEMA))


def test_load_is_applied_exactly_once_after_crash_between_writes(
    spark, tmp_path, crash_once
):
    metrics = IncrementalMetrics(spark, tmp_path)
    for load_id, row in (("first", (1, at(days=1))), ("late", (1, START, 20.0))):
        crash_once("closings")
        with pytest.raises(RuntimeError, match="simulated crash"):
            metrics.load(make_df(spark, [row]), load_id)
        metrics.load(make_df(spark, [row]), load_id)
    assert_same_rows(metrics.read().select("temperature", "copies"), [(20.0, 1)] * 2)


def test_incremental_metrics_match_full_recompute_after_every_load(
    spark, tmp_path, crash_once
):
    metrics = IncrementalMetrics(spark, tmp_path)
    series = [20.0, None, None, 21.0, 22.0, 22.5]
    loads = [
        [(1, at(days=day), value, 50.0) for day, value in enumerate(series)]
        + [(2, at(days=2), 9.0)],
        # The late reading propagates through two forward-filled days, up to the third day's delta.
        [(1, at(hours=1), 30.0, 50.0), (3, datetime(2000, 1, 1), 5.0)],
        # Replaces a stored row whose forward-filled temperature is lower, discarding its humidity.
        [(1, at(days=1), 35.0, None), (2, at(days=1), None, None, 700)],
    ]
    expected_rewrite_counts = [0, 4, 4]
    loaded_rows = []
    for load_index, rows in enumerate(loads):
        unused_before = len(metrics.metrics.unused_folders())
        if load_index == 1:
            crash_once("metrics")
            with pytest.raises(RuntimeError, match="simulated crash"):
                metrics.load(make_df(spark, rows), f"load-{load_index}")
        for _ in range(2):
            IncrementalMetrics(spark, tmp_path).load(
                make_df(spark, rows), f"load-{load_index}"
            )
        loaded_rows += rows
        assert_same_rows(
            metrics.read().drop("copies"), curate(make_df(spark, loaded_rows))
        )
        assert sum(row.copies for row in metrics.read().collect()) == len(loaded_rows)
        assert (
            len(metrics.metrics.unused_folders()) - unused_before
            == expected_rewrite_counts[load_index]
        )


def test_upsert_averages_is_idempotent(spark, tmp_path):
    legacy_rows = [(1, START, Decimal(5))] * 2 + [(None, START, Decimal(6))] * 2
    legacy.import_legacy_averages(
        make_df(spark, legacy_rows, LEGACY_AVERAGE_SCHEMA), tmp_path
    )
    for _ in range(2):
        legacy.upsert_averages(make_df(spark, [(1, at(minutes=5), 20.0)]), tmp_path)
    assert_same_rows(
        read_versioned_table(spark, tmp_path).select("sensor_id", "avg_temp", "origin"),
        [(1, 20.0, "computed"), (None, 6.0, "stored"), (None, 6.0, "stored")],
    )


def test_migration_deduplicates_and_is_idempotent(spark, tmp_path):
    target_table = FolderTable(spark, tmp_path / "history")
    target_table.append(make_df(spark, [(1, START, 20.0)], STORED_SCHEMA))
    rows = (
        [(1, at(microseconds=5))]
        + [(2, START, Decimal(21))] * 5
        + [(2, START, Decimal(-127))]
    )
    legacy_df = make_df(spark, rows, LEGACY_READING_SCHEMA).repartition(3)
    for expected_outcomes in (
        [
            ("already_present", 1),
            ("migrated", 1),
            ("duplicate", 4),
            ("temperature_out_of_range", 1),
        ],
        [("already_present", 6), ("temperature_out_of_range", 1)],
    ):
        legacy.migrate_readings(
            legacy_df, target_table, tmp_path / "report", tmp_path / "quarantine"
        )
        assert_same_rows(
            read_versioned_table(spark, tmp_path / "report").groupBy("outcome").count(),
            expected_outcomes,
        )
        assert_same_rows(
            target_table.read(),
            make_df(spark, [(1, START, 20.0), (2, START, 21.0)], STORED_SCHEMA),
        )
        assert read_versioned_table(spark, tmp_path / "quarantine").count() == 1
