"""Batch commands that build and maintain tables."""

import json
from argparse import Namespace
from datetime import datetime

from roomtide.cli.context import CommandRegistry, Context
from roomtide.jobs import dead_letters, history, legacy, rebuild
from roomtide.jobs.incremental import IncrementalMetrics
from roomtide.sources.renamed import (
    LEGACY_ALERT_NAMES,
    LEGACY_AVERAGE_NAMES,
    LEGACY_READING_NAMES,
)
from roomtide.sources.versioned import VersionedTable

COMMANDS = CommandRegistry()

RAW_TOPIC_HELP = "topic of raw messages"
READINGS_HELP = "table of readings"
HISTORY_HELP = "folder of the history, as made by backfill or adopt-history"
QUARANTINE_HELP = "folder for rejected rows"
OUTPUT_HELP = "folder of the table to write"
COLUMNS_OPTION = {
    "type": json.loads,
    "default": {},
    "help": 'stored column names, where not the older system\'s, as JSON such as {"co2": "ppm"}',
}


@COMMANDS.declare(source=RAW_TOPIC_HELP, output=OUTPUT_HELP, quarantine=QUARANTINE_HELP)
def backfill(context: Context, args: Namespace) -> None:
    """Clean a backlog of raw messages into a date-partitioned table."""
    messages = context.at.topic(args.source).read()
    rebuild.backfill_readings(messages, args.output, args.quarantine, context.rules)


@COMMANDS.declare(
    source="table of unchecked rows", output=OUTPUT_HELP, quarantine=QUARANTINE_HELP
)
def clean_rows(context: Context, args: Namespace) -> None:
    """Validate flat rows, such as data logger exports."""
    raw_rows = context.at.table(args.source).read()
    rebuild.clean_flat_rows(raw_rows, args.output, args.quarantine, context.rules)


@COMMANDS.declare(source=RAW_TOPIC_HELP, output=OUTPUT_HELP)
def explain_rejects(context: Context, args: Namespace) -> None:
    """Quarantine each rejected message with its payload and all rule violations."""
    messages = context.at.topic(args.source).read()
    dead_letters.quarantine_rejects(messages, args.output, context.rules)


@COMMANDS.declare(
    source=RAW_TOPIC_HELP,
    cleaned="topic for recovered readings",
    journal="folder that remembers which messages were retried",
    quarantine=QUARANTINE_HELP,
)
def recover_rejects(context: Context, args: Namespace) -> None:
    """Publish rejected messages that pass validation with a fallback timestamp format."""
    raw_topic, cleaned_topic = map(context.at.topic, (args.source, args.cleaned))
    dead_letters.recover_rejects(
        raw_topic.read(), cleaned_topic, args.journal, args.quarantine, context.rules
    )


@COMMANDS.declare(
    source=READINGS_HELP, output="the alerts table, in a database or a folder"
)
def rebuild_alerts(context: Context, args: Namespace) -> None:
    """Rebuild the alerts table from the full history."""
    source, output = map(context.at.table, (args.source, args.output))
    rebuild.rebuild_alerts(source.read(), output, context.rules)


@COMMANDS.declare(
    source=READINGS_HELP, output="the metrics table, in a database or a folder"
)
def rebuild_metrics(context: Context, args: Namespace) -> None:
    """Rebuild the metrics table from the full history."""
    source, output = map(context.at.table, (args.source, args.output))
    rebuild.rebuild_metrics(source.read(), output, context.rules)


@COMMANDS.declare(
    source=READINGS_HELP,
    output="folder under which the table 'metrics' is kept",
    name={
        "help": "apply the source as one load of this name, instead of one per arrival date"
    },
    buckets={
        "type": int,
        "default": 8,
        "help": "parts into which a new table cuts each day",
    },
)
def load_metrics(context: Context, args: Namespace) -> None:
    """Load the metrics table incrementally, correcting rows affected by late-arriving readings."""
    metrics = IncrementalMetrics(
        context.spark, args.output, context.rules, args.buckets
    )
    readings = context.at.table(args.source).read()
    if args.name:
        metrics.load(readings, args.name)
    else:
        metrics.load_by_arrival_date(readings)


@COMMANDS.declare(source=READINGS_HELP, topic="topic of cleaned messages")
def republish(context: Context, args: Namespace) -> None:
    """Republish stored readings as cleaned messages."""
    rebuild.republish(
        context.at.table(args.source).read(), context.at.topic(args.topic)
    )


@COMMANDS.declare(source=READINGS_HELP, output=OUTPUT_HELP)
def adopt_history(context: Context, args: Namespace) -> None:
    """Copy readings into a history table that supports upserts and retention rollups."""
    history.get_history_table(context.spark, args.output).replace(
        context.at.table(args.source).read()
    )


@COMMANDS.declare(
    source="topic of cleaned messages", history=HISTORY_HELP, quarantine=QUARANTINE_HELP
)
def upsert_readings(context: Context, args: Namespace) -> None:
    """Upsert resent and corrected readings into the history table."""
    history.upsert_messages(
        context.at.topic(args.source).read(), args.history, args.quarantine
    )


@COMMANDS.declare(
    history=HISTORY_HELP,
    hourly="folder of the hourly summaries",
    cutoff={
        "type": datetime.fromisoformat,
        "required": True,
        "help": "ISO time, by default UTC",
    },
)
def roll_up(context: Context, args: Namespace) -> None:
    """Replace readings older than the cutoff with hourly aggregates."""
    history.roll_up_old_readings(context.spark, args.history, args.hourly, args.cutoff)


@COMMANDS.declare(
    source=READINGS_HELP, target="the older table of readings", columns=COLUMNS_OPTION
)
def legacy_append_readings(context: Context, args: Namespace) -> None:
    """Append readings to the legacy readings table."""
    target = context.at.table(args.target, LEGACY_READING_NAMES | args.columns)
    legacy.append_readings(context.at.table(args.source).read(), target)


@COMMANDS.declare(
    source=READINGS_HELP, target="the older problem log", columns=COLUMNS_OPTION
)
def legacy_append_alerts(context: Context, args: Namespace) -> None:
    """Generate alerts from readings and append them to the legacy alert log."""
    target = context.at.table(args.target, LEGACY_ALERT_NAMES | args.columns)
    legacy.append_alerts(context.at.table(args.source).read(), target, context.rules)


@COMMANDS.declare(
    source=READINGS_HELP, target="the older table of averages", columns=COLUMNS_OPTION
)
def legacy_append_averages(context: Context, args: Namespace) -> None:
    """Append hourly averages to the legacy averages table."""
    target = context.at.table(
        args.target, LEGACY_AVERAGE_NAMES | args.columns, time="window_start"
    )
    legacy.append_averages(context.at.table(args.source).read(), target)


@COMMANDS.declare(
    source=READINGS_HELP,
    output=OUTPUT_HELP,
    start_from={
        "help": "the older table of averages, copied if the output does not exist yet"
    },
    columns=COLUMNS_OPTION,
)
def legacy_upsert_averages(context: Context, args: Namespace) -> None:
    """Upsert exact hourly averages into a table of window averages."""
    if args.start_from and not VersionedTable(context.spark, args.output).exists():
        column_mapping = LEGACY_AVERAGE_NAMES | args.columns
        legacy_table = context.at.table(
            args.start_from, column_mapping, time="window_start"
        )
        legacy.import_legacy_averages(legacy_table.read(), args.output)
    legacy.upsert_averages(context.at.table(args.source).read(), args.output)


@COMMANDS.declare(
    source="the older table of readings",
    history=READINGS_HELP,
    report="folder for the outcome of every old row",
    quarantine=QUARANTINE_HELP,
    columns=COLUMNS_OPTION,
)
def legacy_migrate(context: Context, args: Namespace) -> None:
    """Migrate valid legacy readings into the history table."""
    legacy_readings = context.at.table(
        args.source, LEGACY_READING_NAMES | args.columns
    ).read()
    history_table = context.at.table(args.history)
    legacy.migrate_readings(
        legacy_readings, history_table, args.report, args.quarantine, context.rules
    )


@COMMANDS.declare(table="folder of a table that this library maintains")
def unused_folders(context: Context, args: Namespace) -> None:
    """List the folders of superseded table versions for storage cleanup."""
    for folder in context.at.folder(args.table).unused_folders():
        print(folder)
