"""JDBC tests using the embedded Derby database bundled with Spark. No server is required."""

import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest

from roomtide.jobs import panels
from roomtide.jobs.legacy import append_alerts, append_averages, append_readings
from roomtide.jobs.rebuild import rebuild_alerts
from roomtide.sources.addresses import Addresses
from roomtide.sources.endpoints import BatchId
from roomtide.sources.folders import FolderTable
from roomtide.sources.jdbc import JdbcTable, compute_partition_bounds
from roomtide.sources.renamed import (
    LEGACY_ALERT_NAMES,
    LEGACY_AVERAGE_NAMES,
    LEGACY_READING_NAMES,
)
from roomtide.streaming.stages import start_curation
from tests.compare import assert_same_rows
from tests.samples import (
    LEGACY_ALERT_SCHEMA,
    LEGACY_AVERAGE_SCHEMA,
    LEGACY_READING_SCHEMA,
    START,
    at,
    make_df,
    to_json,
)
from tests.streams import FailOnceSink, StreamHarness

LEGACY_READING_ROW = (1, START, Decimal("20.00"), Decimal("40.00"), 500)


@pytest.fixture(scope="module")
def url(spark, tmp_path_factory):
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", str(log_path))
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.mark.parametrize(
    "name, names, fields, row",
    [
        (
            '"Raw_readings"',
            LEGACY_READING_NAMES,
            LEGACY_READING_SCHEMA,
            LEGACY_READING_ROW,
        ),
        (
            '"Aggregated_metrics"',
            LEGACY_AVERAGE_NAMES,
            LEGACY_AVERAGE_SCHEMA,
            LEGACY_READING_ROW,
        ),
        ('"Alerts"', LEGACY_ALERT_NAMES, LEGACY_ALERT_SCHEMA, (1, START, "c", "TEST")),
    ],
)
def test_rows_round_trip_through_legacy_tables(spark, url, name, names, fields, row):
    table = Addresses(spark).table(f"{url}#{name}", names, time=list(fields)[1])
    assert not table.exists()
    table.append(make_df(spark, [row], fields))
    assert table.read().dtypes == list(fields.items())
    assert_same_rows(table.read(), [row])
    assert spark.read.jdbc(url, name).columns == list(names.values())


def test_appended_readings_and_alerts_use_legacy_schema(spark, url):
    readings_table = Addresses(spark).table(f"{url}#old_readings", LEGACY_READING_NAMES)
    alerts_table = Addresses(spark).table(f"{url}#old_log", LEGACY_ALERT_NAMES)
    readings_table.append(make_df(spark, [LEGACY_READING_ROW], LEGACY_READING_SCHEMA))
    readings_df = make_df(spark, [(2, START, -1.005, 50.125, None)])
    append_readings(readings_df, readings_table)
    append_alerts(readings_df, alerts_table)
    assert_same_rows(
        readings_table.read(),
        [LEGACY_READING_ROW, (2, START, Decimal("-1.01"), Decimal("50.13"), None)],
    )
    assert_same_rows(alerts_table.read(), [(2, START, "t", "temperature too low")])


def test_hourly_averages_are_rounded_once_for_legacy_table(spark, url):
    table = Addresses(spark).table(
        f"{url}#old_means", LEGACY_AVERAGE_NAMES, time="window_start"
    )
    table.append(make_df(spark, [LEGACY_READING_ROW], LEGACY_AVERAGE_SCHEMA))
    rows = [
        (1, at(), 21.37, None, 500),
        (1, at(), 30.0),
        (1, at(minutes=59), 21.38, None, 501),
    ]
    rows += [(1, at(hours=1), -1.004, 40.005), (1, at(hours=1.5), -1.01)]
    append_averages(make_df(spark, rows), table)
    assert_same_rows(
        table.read(),
        [
            LEGACY_READING_ROW,
            (1, START, Decimal("21.38"), None, 501),
            (1, at(hours=1), Decimal("-1.01"), Decimal("40.01"), None),
        ],
    )


def test_refresh_panels_fetches_only_required_rows_from_database(
    spark, url, tmp_path, monkeypatch
):
    rows = [
        (sensor, at(minutes=m), 30.0, 70.0, 500)
        for sensor in (10, 11)
        for m in range(100)
    ]
    rows += [
        (9, at(), 21.0, None, 500),
        (9, at(), 21.0, 55.0, 501),
        (9, at(days=-1), 18.0),
    ]
    readings_df = make_df(spark, [*rows, (None, at(days=9), 30.0), (1, None, 30.0)])
    jdbc_tables = JdbcTable(spark, url, "shown_alerts"), JdbcTable(
        spark, url, "shown_metrics"
    )
    folder_tables = FolderTable(spark, tmp_path / "alerts"), FolderTable(
        spark, tmp_path / "metrics"
    )
    for alerts_table, metrics_table in (jdbc_tables, folder_tables, jdbc_tables):
        rebuild_alerts(readings_df, alerts_table)
        metrics_table.replace(readings_df)

    fetched_dfs, original_load = [], JdbcTable._load
    monkeypatch.setattr(
        JdbcTable,
        "_load",
        lambda *args: fetched_dfs.append(original_load(*args)) or fetched_dfs[-1],
    )
    panel_rows = panels.refresh_panels(*jdbc_tables).collect()
    assert [df.count() for df in fetched_dfs] == [1, 3, 1, 2, 50]
    assert panel_rows == panels.refresh_panels(*folder_tables).collect()
    assert [row[:2] for row in panel_rows[:3]] == [
        ("sensors", 9),
        ("sensors", 10),
        ("sensors", 11),
    ]
    assert panel_rows[3:7] == [
        ("gauges", 9, at(), 21.0, 55.0, 501.0, None),
        ("chart", 9, at(days=-1), 18.0, None, None, None),
        ("chart", 9, at(), 21.0, 55.0, 500.5, None),
        ("alerts", 10, at(minutes=99), None, None, None, "humidity too high"),
    ]


def test_failed_insert_drops_staging_table_and_does_not_commit_batch(spark, url):
    table = JdbcTable(spark, url, "strict")
    table.append(spark.range(1))
    with pytest.raises(Exception, match="NULL"):
        table.append(make_df(spark, [(None,)], {"id": "bigint"}), BatchId("job"))
    staging_query = (
        "(SELECT tablename FROM sys.systables WHERE tablename LIKE '%STAGING%') listed"
    )
    assert spark.read.jdbc(url, staging_query).isEmpty()
    table.append(spark.range(1, 2), BatchId("job"))
    assert_same_rows(table.read(), [(0,), (1,)])


def test_partitioned_read_is_complete_and_balanced_despite_clock_resets(spark, url):
    rows = [(1, at(minutes=10 * step)) for step in range(288)]
    rows += [(2, datetime(2000, 1, 1)), (3, None)]
    table = JdbcTable(spark, url, "history", connections=4)
    table.append(make_df(spark, rows))
    assert_same_rows(table.read(), make_df(spark, rows))
    partition_ids_df = table.read().selectExpr("spark_partition_id() AS part")
    partition_sizes = partition_ids_df.groupBy("part").count().collect()
    assert len(partition_sizes) == 4 and max(size for _, size in partition_sizes) < 80


def test_reads_table_with_unvalidated_string_columns(spark, url):
    table = JdbcTable(spark, url, "logger")
    table.append(
        make_df(
            spark, [("7", "yesterday")], {"sensor_id": "string", "timestamp": "string"}
        )
    )
    assert_same_rows(table.read(), [("7", "yesterday")])


def test_partition_bounds_follow_row_distribution():
    assert compute_partition_bounds([], 4) == []
    assert compute_partition_bounds(
        [(date(2026, 9, 15), 80), (date(2000, 1, 1), 20)], 5
    ) == [at(hours=hour) for hour in (0, 6, 12, 18)]


def test_task_retry_does_not_duplicate_rows_in_target_table(spark, url):
    class TaskRetryJdbcTable(JdbcTable):
        losses = 1

        def _insert(self, df, table):
            super()._insert(df, table)
            if "staging" in table and self.losses:
                self.losses -= 1
                super()._insert(df, table)

    table = TaskRetryJdbcTable(spark, url, "retried")
    df = make_df(spark, [(1, START), (1, START)])
    table.append(df, BatchId("job"))
    assert table.losses == 0
    assert_same_rows(table.read(), df)


def test_retried_micro_batch_is_inserted_exactly_once(spark, url, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    table = JdbcTable(spark, url, "metrics")
    sinks = [table, FailOnceSink(harness.topic("metrics"))]
    harness.send([to_json(), to_json(timestamp=at(seconds=1), co2=900)])
    with pytest.raises(Exception, match="simulated crash"):
        harness.drain(start_curation, sinks)
    harness.drain(start_curation, sinks)
    assert_same_rows(
        table.read().select("co2_delta", "anomaly"), [(None, None), (400, True)]
    )


def test_exists_raises_when_database_is_unreachable(spark, url):
    with pytest.raises(Exception, match="not found"):
        JdbcTable(spark, "jdbc:derby:memory:nowhere", "alerts").exists()
