"""Commands that run streaming jobs until they are stopped, fail, or have drained their input."""

from argparse import Namespace

from roomtide.cli.context import CommandRegistry, Context
from roomtide.schemas import STORED_SCHEMA, to_ddl
from roomtide.sources.endpoints import Sink
from roomtide.sources.folders import FolderTable
from roomtide.streaming import monitors, stages, stateful
from roomtide.streaming.runner import RunConfig

COMMANDS = CommandRegistry()

RUN_OPTIONS = {
    "checkpoint": "shared folder in which the job keeps its position",
    "drain": {"action": "store_true", "help": "work off what has arrived, then end"},
    "interval": {"help": "time between micro-batches, such as '5 seconds'"},
    "start": {
        "choices": ("earliest", "latest"),
        "default": "earliest",
        "help": "where to begin when there is no checkpoint yet",
    },
    "sensor_buckets": {
        "type": int,
        "default": 1,
        "help": "parts into which each hour of a job's state is cut; one per 100,000 sensors",
    },
}
RAW_TOPIC_HELP = "topic of raw messages"
CLEANED_TOPIC_HELP = "topic of cleaned messages"
DEAD_LETTER_TOPIC_HELP = "topic for rejected messages"

READING_MONITORS = {
    "window-averages": monitors.start_window_averages,
    "fleet-alert-share": monitors.start_fleet_alert_share,
    "incidents": monitors.start_incidents,
}
MESSAGE_MONITORS = {
    "sensor-status": monitors.start_sensor_status,
    "dead-letter-rate": monitors.start_dead_letter_rate,
    "recent-alerts": monitors.start_recent_alerts,
}


@COMMANDS.declare(
    source=RAW_TOPIC_HELP,
    cleaned=CLEANED_TOPIC_HELP,
    dead_letters=DEAD_LETTER_TOPIC_HELP,
    alerts_table="table for alerts",
    alerts_topic="topic for alerts",
    metrics_table="table for curated readings",
    metrics_topic="topic for curated readings",
    **RUN_OPTIONS,
)
def application(context: Context, args: Namespace) -> None:
    """Run cleaning, alerting and curation together."""
    endpoints = stages.PipelineEndpoints(
        raw=context.at.topic(args.source),
        cleaned=context.at.topic(args.cleaned),
        dead_letters=context.at.topic(args.dead_letters),
        alerts=_outputs(context, args.alerts_table, args.alerts_topic),
        metrics=_outputs(context, args.metrics_table, args.metrics_topic),
    )
    stages.run_application(endpoints, _build_run_config(args), context.rules)


@COMMANDS.declare(
    source=RAW_TOPIC_HELP,
    cleaned=CLEANED_TOPIC_HELP,
    dead_letters=DEAD_LETTER_TOPIC_HELP,
    keep_payload={
        "action": "store_true",
        "help": "put the original text into dead letters",
    },
    **RUN_OPTIONS,
)
def clean(context: Context, args: Namespace) -> None:
    """Split raw messages into valid readings and dead letters."""
    raw_topic, cleaned_topic, dead_letter_topic = map(
        context.at.topic, (args.source, args.cleaned, args.dead_letters)
    )
    stages.start_cleaning(
        raw_topic,
        _build_run_config(args),
        cleaned_topic,
        dead_letter_topic,
        context.rules,
        args.keep_payload,
    ).awaitTermination()


@COMMANDS.declare(source=RAW_TOPIC_HELP, cleaned=CLEANED_TOPIC_HELP, **RUN_OPTIONS)
def clean_typed(context: Context, args: Namespace) -> None:
    """Publish only raw messages that pass strict type checks and validation."""
    raw_topic, cleaned_topic = map(context.at.topic, (args.source, args.cleaned))
    stages.start_typed_cleaning(
        raw_topic, _build_run_config(args), cleaned_topic, context.rules
    ).awaitTermination()


@COMMANDS.declare(
    source=CLEANED_TOPIC_HELP,
    table="table for alerts",
    topic="topic for alerts",
    **RUN_OPTIONS,
)
def alert(context: Context, args: Namespace) -> None:
    """Raise an alert for every comfort threshold violation."""
    cleaned_topic = context.at.topic(args.source)
    sinks = _outputs(context, args.table, args.topic)
    stages.start_alerting(
        cleaned_topic, _build_run_config(args), sinks, context.rules
    ).awaitTermination()


@COMMANDS.declare(
    source=CLEANED_TOPIC_HELP,
    table="table for metrics",
    topic="topic for metrics",
    **RUN_OPTIONS,
)
def curate(context: Context, args: Namespace) -> None:
    """Deduplicate, fill missing values and flag sudden changes within each micro-batch."""
    cleaned_topic = context.at.topic(args.source)
    sinks = _outputs(context, args.table, args.topic)
    stages.start_curation(
        cleaned_topic, _build_run_config(args), sinks, context.rules
    ).awaitTermination()


@COMMANDS.declare(
    source=CLEANED_TOPIC_HELP,
    table="table for metrics",
    topic="topic for metrics",
    set_aside="table for late, repeated and keyless messages",
    **RUN_OPTIONS,
)
def curate_continuous(context: Context, args: Namespace) -> None:
    """Curate readings, keeping each sensor's latest values as state across micro-batches."""
    cleaned_topic = context.at.topic(args.source)
    sinks = _outputs(context, args.table, args.topic)
    stateful.start_continuous_curation(
        cleaned_topic,
        _build_run_config(args),
        sinks,
        context.at.table(args.set_aside),
        context.rules,
    ).awaitTermination()


@COMMANDS.declare(
    source=CLEANED_TOPIC_HELP, topic="topic for first copies", **RUN_OPTIONS
)
def dedup(context: Context, args: Namespace) -> None:
    """Deduplicate the stream, publishing the first occurrence of each reading."""
    cleaned_topic, sink = map(context.at.topic, (args.source, args.topic))
    stateful.start_deduplication(
        cleaned_topic, _build_run_config(args), sink
    ).awaitTermination()


@COMMANDS.declare(
    source=CLEANED_TOPIC_HELP, topic="topic for notifications", **RUN_OPTIONS
)
def notify(context: Context, args: Namespace) -> None:
    """Notify at most once an hour per sensor and reason."""
    cleaned_topic, sink = map(context.at.topic, (args.source, args.topic))
    stateful.start_notifications(
        cleaned_topic, _build_run_config(args), sink, context.rules
    ).awaitTermination()


@COMMANDS.declare(
    kind={"choices": (*READING_MONITORS, *MESSAGE_MONITORS), "required": True},
    source="plain Parquet folder of readings for the first three kinds, the cleaned topic for"
    " sensor-status, and the raw topic for the last two",
    output="folder of the table to keep current",
    **RUN_OPTIONS,
)
def monitor(context: Context, args: Namespace) -> None:
    """Continuously update the selected monitoring table."""
    if args.kind in READING_MONITORS:
        start_monitor = READING_MONITORS[args.kind]
        source = FolderTable(context.spark, args.source, to_ddl(STORED_SCHEMA))
    else:
        start_monitor = MESSAGE_MONITORS[args.kind]
        source = context.at.topic(args.source)
    monitor_kwargs = (
        {}
        if args.kind in ("window-averages", "sensor-status")
        else {"rules": context.rules}
    )
    start_monitor(
        source, _build_run_config(args), args.output, **monitor_kwargs
    ).awaitTermination()


def _build_run_config(args: Namespace) -> RunConfig:
    return RunConfig(
        args.checkpoint, args.drain, args.interval, args.start, args.sensor_buckets
    )


def _outputs(context: Context, table: str, topic: str) -> list[Sink]:
    return [context.at.table(table), context.at.topic(topic)]
