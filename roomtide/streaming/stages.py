"""The three pipeline stages: cleaning, alerting and curation.

Each stage is a single query that decodes each message once and writes to all of its sinks, so
the sinks stay in sync and a failure in any of them stops the stage.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.times import floor_time
from roomtide.operators.alerting import raise_alerts
from roomtide.operators.curation import curate, add_ingest_timestamp
from roomtide.operators.messages import decode_typed, payload
from roomtide.operators.validation import (
    split,
    validate_messages,
    validate_typed_messages,
)
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.schemas import CURATED_COLUMNS, READING_SCHEMA
from roomtide.sources.endpoints import BatchId, Sink, StreamSource, Topic
from roomtide.sources.folders import FolderTopic
from roomtide.streaming.runner import RunConfig, await_any_termination, write_to_sinks
from roomtide.workspace import cached


def start_cleaning(
    raw: StreamSource,
    run: RunConfig,
    cleaned: Sink,
    dead_letters: Sink,
    rules: Rules = DEFAULT_RULES,
    keep_payload: bool = False,
) -> StreamingQuery:
    """Validate raw messages and publish valid readings and dead letters separately.

    Dead letters contain the parsed values, plus the raw payload if ``keep_payload`` is set.
    """

    def process_batch(validated_df: DataFrame, batch_id: BatchId) -> None:
        with cached(validated_df):
            rejected_df, valid_df = split(validated_df)
            cleaned.append(valid_df.drop("dlq_reason", "payload"), batch_id)
            dead_letters.append(rejected_df, batch_id)

    extra_cols = [payload()] if keep_payload else []
    return run.for_each_batch(
        validate_messages(run.follow(raw), *extra_cols, rules=rules), process_batch
    )


def start_typed_cleaning(
    raw: StreamSource, run: RunConfig, cleaned: Sink, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Publish only the raw messages that pass strict type checks and validation.

    CO2 values remain fractional, so the alerting and curation stages would parse them as null.
    """
    valid_df = split(validate_typed_messages(run.follow(raw), rules)).valid
    return run.publish(valid_df.drop("dlq_reason"), [cleaned])


def start_alerting(
    cleaned: StreamSource,
    run: RunConfig,
    outputs: Sequence[Sink],
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Generate alerts from cleaned messages and write them to all outputs."""
    return run.publish(raise_alerts(decode_typed(run.follow(cleaned)), rules), outputs)


def start_curation(
    cleaned: StreamSource,
    run: RunConfig,
    outputs: Sequence[Sink],
    rules: Rules = DEFAULT_RULES,
    block_seconds: int | None = None,
) -> StreamingQuery:
    """Curate each micro-batch independently and write it to all outputs.

    ``ingest_ts`` is the checkpointed micro-batch timestamp, so it matches across outputs even
    after a retry. If the source delivers blocks spanning ``block_seconds`` of broker time, each
    row also gets its block's start time as ``batch_start``.
    """
    extra_cols = (
        {"batch_start": floor_time("timestamp", block_seconds)} if block_seconds else {}
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        metrics = curate(batch_df, rules).select(
            *extra_cols, *CURATED_COLUMNS, "ingest_ts"
        )
        write_to_sinks(metrics, outputs, batch_id)

    readings = decode_typed(
        run.follow(cleaned).withColumns(extra_cols), *extra_cols, fields=READING_SCHEMA
    )
    return run.for_each_batch(add_ingest_timestamp(readings), process_batch)


@dataclass(frozen=True)
class PipelineEndpoints:
    """The pipeline's source, intermediate topic and sinks."""

    raw: StreamSource
    cleaned: Topic
    dead_letters: Sink
    alerts: Sequence[Sink]
    metrics: Sequence[Sink]


def run_application(
    endpoints: PipelineEndpoints, run: RunConfig, rules: Rules = DEFAULT_RULES
) -> None:
    """Run all three stages, each with its own checkpoint, until drained or until one stops."""
    cleaned = endpoints.cleaned
    dead_letters = endpoints.dead_letters
    if isinstance(cleaned, FolderTopic):
        # Create the folder up front, since consumers start before anything is published.
        cleaned.path.make_folder()
    with ExitStack() as stack:

        def stop_on_exit(query: StreamingQuery) -> StreamingQuery:
            stack.callback(query.stop)
            return query

        cleaning = stop_on_exit(
            start_cleaning(
                endpoints.raw, run.stage("clean"), cleaned, dead_letters, rules
            )
        )
        if run.drain:
            # An availableNow query only reads data present at startup, so finish cleaning first.
            cleaning.awaitTermination()
        consumers = [
            stop_on_exit(
                start_alerting(cleaned, run.stage("alert"), endpoints.alerts, rules)
            ),
            stop_on_exit(
                start_curation(cleaned, run.stage("curate"), endpoints.metrics, rules)
            ),
        ]
        if run.drain:
            for query in consumers:
                query.awaitTermination()
        else:
            await_any_termination([cleaning, *consumers])
