"""Plans that run the streaming jobs until the stored backlogs are fully processed.

Stateless jobs read an archived topic in place. Stateful jobs receive their input table in several
batches, in arrival order, and are stopped and restarted between batches.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.times import HOUR, period_number
from roomtide.jobs import panels
from roomtide.operators.dashboard import recent_alerts
from roomtide.operators.messages import decode_typed
from roomtide.operators.summaries import WINDOW_KEY
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.schemas import (
    AVERAGE_COLUMNS,
    DEAD_LETTER_SCHEMA,
    NOTIFICATION_SCHEMA,
    READING_SCHEMA,
    TYPED_READING_SCHEMA,
)
from roomtide.sources.dataset import open_archived_topic, read_table
from roomtide.sources.folders import FolderTable, FolderTopic
from roomtide.sources.versioned import VersionedTable
from roomtide.streaming import monitors, stages, stateful
from roomtide.streaming.replay import (
    StartJob,
    equal_duration_blocks,
    replay_live,
    replay_with_restarts,
)
from roomtide.streaming.runner import RunConfig
from roomtide.workspace import create_work_folder

REPLAY_BATCHES = 2
BLOCK_SECONDS = 6 * HOUR

# The column holding the broker arrival time in each table.
ARRIVAL_TIME_COLUMNS = {
    "sensor_raw": "timestamp",
    "sensor_cleaned": "timestamp",
    "readings": "kafka_timestamp",
}


def stream_clean(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the cleaning job and return the published valid readings and dead letters."""
    raw_topic = open_archived_topic(spark, data_dir, "sensor_raw")
    cleaned_topic = _new_topic(spark, "cleaned")
    dlq_topic = _new_topic(spark, "dead-letters")
    stages.start_cleaning(
        raw_topic, _new_drain_config(spark), cleaned_topic, dlq_topic, rules
    ).awaitTermination()
    published_df = cleaned_topic.read().unionByName(dlq_topic.read())
    return decode_typed(published_df, fields=DEAD_LETTER_SCHEMA, quoted_infinity=True)


def stream_clean_typed(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the typed cleaning job and return the published readings."""
    raw_topic = open_archived_topic(spark, data_dir, "sensor_raw")
    cleaned_topic = _new_topic(spark, "cleaned")
    stages.start_typed_cleaning(
        raw_topic, _new_drain_config(spark), cleaned_topic, rules
    ).awaitTermination()
    return decode_typed(cleaned_topic.read(), fields=TYPED_READING_SCHEMA)


def stream_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the alert job with table and topic sinks, and return the alerts table."""
    cleaned_topic = open_archived_topic(spark, data_dir, "sensor_cleaned")
    table, topic = _new_outputs(spark, "alerts")
    stages.start_alerting(
        cleaned_topic, _new_drain_config(spark), [table, topic], rules
    ).awaitTermination()
    return table.read()


def stream_curate(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the curation job on the full backlog as one micro-batch and return the metrics table."""
    cleaned_topic = open_archived_topic(spark, data_dir, "sensor_cleaned")
    table, topic = _new_outputs(spark, "metrics")
    stages.start_curation(
        cleaned_topic, _new_drain_config(spark), [table, topic], rules
    ).awaitTermination()
    return table.read().drop("ingest_ts")


def stream_curate_resumed(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the curation job on consecutive six-hour blocks, restarting it between blocks."""
    table, topic = _new_outputs(spark, "metrics")
    _curate_in_blocks(spark, data_dir, [table, topic], rules)
    return table.read().drop("ingest_ts")


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    sensor: int | None = None,
) -> DataFrame:
    """Run the alert and curation jobs, then refresh all dashboard panels from their tables."""
    alerts_table = _new_table(spark, "alerts")
    metrics_table = _new_table(spark, "metrics")
    cleaned_topic = open_archived_topic(spark, data_dir, "sensor_cleaned")
    stages.start_alerting(
        cleaned_topic, _new_drain_config(spark), [alerts_table], rules
    ).awaitTermination()
    _curate_in_blocks(spark, data_dir, [metrics_table], rules)
    return panels.refresh_panels(alerts_table, metrics_table, sensor)


def stream_curate_live(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep the curation job running as messages arrive; ``ingest_ts`` marks each micro-batch."""
    messages_df = read_table(spark, data_dir, "sensor_cleaned")
    table, topic = _new_outputs(spark, "metrics")
    job = partial(stages.start_curation, outputs=[table, topic], rules=rules)
    replay_live(messages_df, period_number("timestamp", BLOCK_SECONDS), job)
    return table.read()


def stream_end_to_end(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the full pipeline on the raw backlog and return the union of its three outputs."""
    dlq_topic = _new_topic(spark, "dead-letters")
    alert_sinks = _new_outputs(spark, "alerts")
    metric_sinks = _new_outputs(spark, "metrics")
    raw_topic = open_archived_topic(spark, data_dir, "sensor_raw")
    endpoints = stages.PipelineEndpoints(
        raw_topic, _new_topic(spark, "cleaned"), dlq_topic, alert_sinks, metric_sinks
    )
    stages.run_application(endpoints, _new_drain_config(spark), rules)

    def label_output(name: str, df: DataFrame, extra_column: str) -> DataFrame:
        labeled_df = df.select(
            F.lit(name).alias("output_name"), *READING_SCHEMA, extra_column
        )
        return labeled_df.withColumnsRenamed(
            {"dlq_reason": "reason", "alert_reason": "reason"}
        )

    rejected_df = decode_typed(
        dlq_topic.read(), fields=DEAD_LETTER_SCHEMA, quoted_infinity=True
    )
    outputs = [
        label_output("dead_letter", rejected_df, "dlq_reason"),
        label_output("alert", alert_sinks[0].read(), "alert_reason"),
        label_output("metric", metric_sinks[0].read(), "anomaly"),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), outputs)


def stream_curate_continuous(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run curation with state kept across batches and restarts, and return the metrics table."""
    table = _new_table(spark, "metrics")
    side_output = _new_table(spark, "set-aside")
    job = partial(
        stateful.start_continuous_curation,
        outputs=[table],
        set_aside=side_output,
        rules=rules,
    )
    _replay(spark, data_dir, "sensor_cleaned", job)
    return table.read().drop("ingest_ts")


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of readings and return the published messages."""
    topic = _new_topic(spark, "first-copies")
    _replay(
        spark,
        data_dir,
        "sensor_cleaned",
        partial(stateful.start_deduplication, output=topic),
    )
    return decode_typed(topic.read(), fields={"message_id": "bigint", **READING_SCHEMA})


def stream_alert_cooldown(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Throttle alerts to one per sensor, reason and hour, and return the notifications sent."""
    topic = _new_topic(spark, "notifications")
    job = partial(stateful.start_notifications, output=topic, rules=rules)
    _replay(spark, data_dir, "sensor_cleaned", job)
    return decode_typed(topic.read(), fields=NOTIFICATION_SCHEMA)


def stream_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each sensor's averages over 15-minute windows."""
    averages_df = _run_monitor(
        spark, data_dir, "readings", monitors.start_window_averages
    )
    return averages_df.select(*WINDOW_KEY, "reading_count", *AVERAGE_COLUMNS.values())


def stream_fleet_alert_share(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Maintain the share of reporting sensors with alerts over a one-hour sliding window."""
    monitor = partial(monitors.start_fleet_alert_share, rules=rules)
    return _run_monitor(spark, data_dir, "readings", monitor)


def stream_alert_sessions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sessionize each sensor's alerts into incidents, using a 30-minute inactivity gap."""
    monitor = partial(monitors.start_incidents, rules=rules)
    return _run_monitor(spark, data_dir, "readings", monitor).drop("reason_bits")


def stream_sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one row per sensor with its latest reading and whether it has stopped reporting."""
    return _run_monitor(
        spark, data_dir, "sensor_cleaned", monitors.start_sensor_status
    ).drop("as_of")


def stream_dead_letter_rate(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Maintain the hourly count and share of raw messages by validation outcome."""
    monitor = partial(monitors.start_dead_letter_rate, rules=rules)
    return _run_monitor(spark, data_dir, "sensor_raw", monitor)


def stream_recent_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Maintain the dashboard's latest alerts directly from raw messages."""
    monitor = partial(monitors.start_recent_alerts, rules=rules)
    return recent_alerts(_run_monitor(spark, data_dir, "sensor_raw", monitor))


def _new_drain_config(spark: SparkSession) -> RunConfig:
    return RunConfig(create_work_folder(spark, "checkpoint"), drain=True)


def _new_topic(spark: SparkSession, name: str) -> FolderTopic:
    return FolderTopic(spark, create_work_folder(spark, f"{name}-topic"))


def _new_table(spark: SparkSession, name: str) -> FolderTable:
    return FolderTable(spark, create_work_folder(spark, f"{name}-table"))


def _new_outputs(spark: SparkSession, name: str) -> tuple[FolderTable, FolderTopic]:
    return _new_table(spark, name), _new_topic(spark, name)


def _curate_in_blocks(
    spark: SparkSession, data_dir: str, outputs: list[FolderTable], rules: Rules
) -> None:
    job = partial(
        stages.start_curation, outputs=outputs, rules=rules, block_seconds=BLOCK_SECONDS
    )
    messages_df = read_table(spark, data_dir, "sensor_cleaned")
    replay_with_restarts(messages_df, period_number("timestamp", BLOCK_SECONDS), job)


def _replay(spark: SparkSession, data_dir: str, table: str, job: StartJob) -> None:
    df = read_table(spark, data_dir, table)
    replay_with_restarts(
        df, equal_duration_blocks(df, ARRIVAL_TIME_COLUMNS[table], REPLAY_BATCHES), job
    )


def _run_monitor(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_monitor: Callable[..., StreamingQuery],
) -> DataFrame:
    path = create_work_folder(spark, "monitor")
    _replay(spark, data_dir, table, partial(start_monitor, path=path))
    return VersionedTable(spark, path).read()
