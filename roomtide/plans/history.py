"""Plans for the stored history: individual curation steps, full jobs and table maintenance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.times import DateLike
from roomtide.jobs.history import (
    get_history_table,
    read_tiers,
    roll_up_old_readings,
    upsert_messages,
)
from roomtide.jobs.incremental import IncrementalMetrics
from roomtide.jobs.rebuild import rebuild_alerts, rebuild_metrics, republish
from roomtide.operators import curation
from roomtide.operators.messages import decode_typed, payload
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.schemas import ANOMALY_COLUMNS, READING_KEY, STORED_SCHEMA
from roomtide.sources.dataset import read_distinct_readings, read_messages, read_table
from roomtide.sources.folders import FolderTable, FolderTopic
from roomtide.workspace import create_work_folder

DEFAULT_RETENTION_CUTOFF = datetime(2026, 9, 17)


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored readings, keeping the top-ranked row per key with all its columns."""
    return curation.deduplicate(read_table(spark, data_dir, "readings"))


def forward_fill(
    spark: SparkSession, data_dir: str, sensor: int | None = None
) -> DataFrame:
    """Forward-fill missing measures in the deduplicated readings."""
    return curation.forward_fill(read_distinct_readings(spark, data_dir, sensor))


def step_deltas(
    spark: SparkSession, data_dir: str, sensor: int | None = None
) -> DataFrame:
    """Return forward-filled readings with each measure's delta from the previous reading."""
    return curation.fill_with_deltas(read_distinct_readings(spark, data_dir, sensor))


def anomaly_flags(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    sensor: int | None = None,
) -> DataFrame:
    """Flag the measures whose delta exceeds the jump threshold in each deduplicated reading."""
    flagged_df = curation.flag_jumps(step_deltas(spark, data_dir, sensor), rules)
    return flagged_df.select(*READING_KEY, *ANOMALY_COLUMNS.values(), "anomaly")


def threshold_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild the alerts table from the full history."""
    table = FolderTable(spark, create_work_folder(spark, "alerts"))
    rebuild_alerts(read_table(spark, data_dir, "readings"), table, rules)
    return table.read()


def curate_readings(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild the metrics table from the full history."""
    table = FolderTable(spark, create_work_folder(spark, "metrics"))
    rebuild_metrics(read_table(spark, data_dir, "readings"), table, rules)
    return table.read().drop("ingest_ts")


def curate_incremental(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the metrics table incrementally, one load per arrival date, correcting earlier rows."""
    metrics = IncrementalMetrics(spark, create_work_folder(spark, "incremental"), rules)
    metrics.load_by_arrival_date(read_table(spark, data_dir, "readings"))
    return metrics.read()


def republish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history as cleaned messages and return each payload with its reading key."""
    topic = FolderTopic(spark, create_work_folder(spark, "republished"))
    republish(read_table(spark, data_dir, "readings"), topic)
    key_schema = {name: STORED_SCHEMA[name] for name in READING_KEY}
    return decode_typed(topic.read(), payload().alias("value"), fields=key_schema)


def readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert cleaned messages into a copy of the history and return each row with its outcome."""
    work_dir = create_work_folder(spark, "upsert")
    history_table = get_history_table(spark, f"{work_dir}/history")
    deduplicated_df = read_distinct_readings(spark, data_dir)
    history_table.replace(deduplicated_df.withColumn("outcome", F.lit("unchanged")))
    cleaned_df = read_messages(spark, data_dir, "sensor_cleaned")
    upsert_messages(cleaned_df, f"{work_dir}/history", f"{work_dir}/quarantine")
    return history_table.read()


def retention_rollup(
    spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_RETENTION_CUTOFF
) -> DataFrame:
    """Roll up readings before ``cutoff`` by hour in a copy of the history and return both tiers."""
    work_dir = create_work_folder(spark, "retention")
    history_path = f"{work_dir}/history"
    hourly_path = f"{work_dir}/hourly"
    get_history_table(spark, history_path).replace(
        read_table(spark, data_dir, "readings")
    )
    roll_up_old_readings(spark, history_path, hourly_path, cutoff)
    return read_tiers(spark, history_path, hourly_path)
