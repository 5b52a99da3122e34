from datetime import date
from pathlib import Path

import pytest

from roomtide.operators.messages import decode_typed
from roomtide.sources.addresses import Addresses
from roomtide.sources.endpoints import BatchId
from roomtide.sources.folders import FolderTable, FolderTopic
from roomtide.sources.jdbc import JdbcTable
from roomtide.sources.kafka import KafkaTopic
from roomtide.sources.versioned import VersionedTable
from roomtide.workspace import SHARED_FOLDER_SETTING, materialize, scratch_folder
from tests.compare import assert_same_rows
from tests.samples import START, at, make_df, messages

TABLE_SCHEMA = {"sensor_id": "int", "timestamp": "timestamp_ntz", "co2": "int"}
FIRST = (1, START, 500)
SECOND = (1, at(days=1), 600)
TIMELESS = (2, None, 700)


def make_readings(spark, *rows):
    return make_df(spark, rows, TABLE_SCHEMA)


def inject_failure(df):
    return df.selectExpr(
        "sensor_id", "timestamp", "if(co2 > 0, raise_error('lost'), co2) AS co2"
    )


@pytest.mark.parametrize("kind", [FolderTable, VersionedTable])
def test_batch_append_is_idempotent_and_atomic(spark, tmp_path, kind):
    table = kind(spark, tmp_path)
    table.append(make_readings(spark, FIRST), BatchId("job", 0))
    with pytest.raises(Exception, match="lost"):
        table.append(
            inject_failure(make_readings(spark, SECOND).repartition(2)),
            BatchId("job", 1),
        )
    assert_same_rows(table.read(), [FIRST])

    reopened = kind(spark, tmp_path)
    reopened.append(make_readings(spark, FIRST), BatchId("job", 0))
    reopened.append(make_readings(spark, SECOND), BatchId("job", 1))
    reopened.append(make_readings(spark, TIMELESS), BatchId("other-job", 0))
    assert_same_rows(table.read(), [FIRST, SECOND, TIMELESS])


def test_upsert_rewrites_only_affected_partitions_with_snapshot_isolation(
    spark, tmp_path
):
    table = VersionedTable(spark, tmp_path, by_day_of="timestamp")
    table.replace(make_readings(spark, FIRST, FIRST, SECOND, TIMELESS))
    snapshot_df = table.read()
    table.upsert(make_readings(spark, (1, START, 555)), ["sensor_id", "timestamp"])

    assert_same_rows(
        VersionedTable(spark, tmp_path).read(), [(1, START, 555), SECOND, TIMELESS]
    )
    assert_same_rows(snapshot_df, [FIRST, FIRST, SECOND, TIMELESS])
    assert table.days() == {date(2026, 9, 15), date(2026, 9, 16), None}
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "day=2026-09-15"
    ]
    assert_same_rows(table.read({None}), [TIMELESS])


def test_replace_does_not_delete_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = VersionedTable(spark, tmp_path)
    table.replace(make_readings(spark, FIRST))
    files = set(tmp_path.rglob("*"))
    table.replace(make_readings(spark))
    assert files <= set(tmp_path.rglob("*"))
    assert table.read().isEmpty()


def test_cleanup_deletes_only_versions_written_by_same_instance(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("roomtide.sources.versioned.GRACE_SECONDS", 0)
    VersionedTable(spark, tmp_path).replace(make_readings(spark, FIRST))
    table = VersionedTable(spark, tmp_path)
    for batch_number in range(6):
        table.replace(
            make_readings(spark, (1, START, batch_number)),
            batch=BatchId("job", batch_number),
        )
    remaining_versions = sorted(
        folder.name.partition("-")[0] for folder in tmp_path.glob("_data/write=*")
    )
    assert remaining_versions == ["write=v1", "write=v5", "write=v6", "write=v7"]
    table.undo(BatchId("job", 5))
    assert_same_rows(table.read(), [(1, START, 4)])


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, by_day_of="timestamp")
    for rows in ([FIRST, SECOND], [FIRST], [FIRST]):
        table.append(make_readings(spark, *rows))
    table.compact(most_folders=2)
    assert {Path(folder).name for folder in table.unused_folders()} == {
        "day=2026-09-15"
    }
    assert_same_rows(table.read(), [FIRST] * 3 + [SECOND])


def test_upsert_handles_timestamps_outside_python_date_range(spark, tmp_path):
    values_sql = (
        "(timestamp_ntz'0000-12-31 23:00:00'), (timestamp_ntz'+10000-01-01 02:00:00')"
    )
    df = spark.sql(f"SELECT * FROM VALUES {values_sql} AS broken(timestamp)")
    table = VersionedTable(spark, tmp_path, by_day_of="timestamp")
    for _ in range(2):
        table.upsert(df, ["timestamp"])
    assert table.days() == {date.min, date.max}
    assert table.read().count() == table.read().intersect(df).count() == 2


def test_only_latest_batch_can_be_rolled_back(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.append(make_readings(spark, FIRST), BatchId("job", 0))
    table.append(make_readings(spark, SECOND), BatchId("job", 1))
    with pytest.raises(ValueError, match="has changed"):
        table.undo(BatchId("job", 0))
    table.undo(BatchId("job", 1))
    assert_same_rows(table.read(), [FIRST])
    assert table.next_batch("job") == BatchId("job", 1)


def test_versioned_upsert_rejects_plain_table(spark, tmp_path):
    FolderTable(spark, tmp_path).append(make_readings(spark, FIRST))
    with pytest.raises(ValueError, match="plain table"):
        VersionedTable(spark, tmp_path).upsert(
            make_readings(spark, SECOND), ["sensor_id"]
        )


def test_plain_read_of_versioned_table_fails_instead_of_returning_duplicates(
    spark, tmp_path
):
    for _ in range(2):
        VersionedTable(spark, tmp_path).replace(make_readings(spark, FIRST))
    for reader in (
        spark.read,
        spark.read.schema("co2 int").option("recursiveFileLookup", True),
    ):
        with pytest.raises(Exception, match="VERSIONED-TABLE"):
            reader.parquet(str(tmp_path)).collect()
    with pytest.raises(ValueError, match="versioned"):
        FolderTable(spark, tmp_path, "co2 int").read_stream("earliest", str(tmp_path))


def test_replacing_plain_table_retains_old_files_and_batch_history(spark, tmp_path):
    table = FolderTable(spark, tmp_path)
    table.append(make_readings(spark, FIRST), BatchId("job"))
    table.replace(make_readings(spark, SECOND))
    table.append(make_readings(spark, FIRST), BatchId("job"))
    assert_same_rows(table.read(), [SECOND])
    assert_same_rows(spark.read.parquet(*table.unused_folders()), [FIRST])
    with pytest.raises(ValueError, match="rebuilt"):
        table.read_stream("earliest", str(tmp_path))


def test_unpartitioned_table_stays_readable_as_parquet_after_append(spark, tmp_path):
    make_readings(spark, FIRST).write.parquet(str(tmp_path / "table"))
    FolderTable(spark, tmp_path / "table").append(make_readings(spark, SECOND))
    assert_same_rows(spark.read.parquet(str(tmp_path / "table")), [FIRST, SECOND])


def test_message_ids_are_unique_and_increase_across_batches(spark, tmp_path):
    messages(spark, ['{"co2": 0}'], first_id=10**9).write.parquet(
        str(tmp_path / "topic")
    )
    for co2, count in ((1, 5), (2, 0), (3, 5)):
        batch_df = make_readings(spark, *[(1, START, co2)] * count).repartition(3)
        FolderTopic(spark, tmp_path / "topic").append(batch_df)
    published_df = decode_typed(
        FolderTopic(spark, tmp_path / "topic").read(), "message_id"
    )
    co2_by_id = dict(sorted(published_df.select("message_id", "co2").collect()))
    assert list(co2_by_id.values()) == [0] + [1] * 5 + [3] * 5


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, tmp_path).read()


def test_intermediate_results_are_materialized_in_shared_folder(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    with scratch_folder(spark) as folder:
        materialized_df = materialize(make_readings(spark, FIRST), folder)
        assert materialized_df.inputFiles() and all(
            shared_folder in uri for uri in materialized_df.inputFiles()
        )
    assert Path(shared_folder).exists() and not Path(folder).exists()


def test_endpoint_type_is_resolved_from_address(spark, tmp_path):
    factory = Addresses(spark)
    VersionedTable(spark, tmp_path / "versioned").replace(make_readings(spark, FIRST))
    assert type(factory.topic("kafka://one:9092,two:9092/sensor_raw")) is KafkaTopic
    assert type(factory.topic(str(tmp_path))) is FolderTopic
    assert type(factory.table("jdbc:postgresql://host/db#alerts")) is JdbcTable
    assert type(factory.table(str(tmp_path / "versioned"))) is VersionedTable
    assert type(factory.table(str(tmp_path / "plain"))) is FolderTable
    for open_endpoint, address in (
        (factory.topic, "kafka://host:9092"),
        (factory.table, "jdbc:derby:x"),
    ):
        with pytest.raises(ValueError):
            open_endpoint(address)
