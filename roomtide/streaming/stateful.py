"""Stateful jobs whose results do not depend on micro-batch boundaries or restarts.

State is stored in a table alongside the checkpoint rather than as per-key Spark state, which
would send all of a high-volume sensor's messages to one task. The state table is always written
last, so a retried batch reads the same state and produces the same output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.times import HOUR
from roomtide.operators.alerting import raise_alerts
from roomtide.operators.arrivals import (
    ARRIVAL,
    decode_arrivals,
    first_copies,
    has_key,
    in_order_only,
)
from roomtide.operators.cooldown import empty_cooldown_state, apply_cooldown
from roomtide.operators.curation import fill_and_flag, last_values, add_ingest_timestamp
from roomtide.operators.messages import format_with_microseconds
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.schemas import CURATED_COLUMNS, READING_SCHEMA, READING_KEY
from roomtide.sources.endpoints import BatchId, Sink, StreamSource, Topic
from roomtide.streaming.runner import RunConfig
from roomtide.workspace import cached, materialize, scratch_folder


def start_deduplication(
    cleaned: StreamSource, run: RunConfig, output: Topic
) -> StreamingQuery:
    """Deduplicate readings, publishing the first occurrence of each with no limit on lateness.

    Seen keys are partitioned by hour, and each micro-batch reads only the hours it contains.
    """
    arrivals = decode_arrivals(run.follow(cleaned))
    state = run.state_table(
        arrivals.sparkSession, "seen", **run.by_hour_of("timestamp")
    )

    def process_batch(messages: DataFrame, batch_id: BatchId) -> None:
        if state.has(batch_id):
            return
        with cached(first_copies(messages)) as deduped_df:
            keys = deduped_df.select(*READING_KEY)
            # The semi join lets Spark broadcast a small batch and avoid shuffling the stored keys.
            seen_keys = state.read(state.pieces_of(keys), like=keys).join(
                keys, keys.columns, "left_semi"
            )
            with cached(
                deduped_df.join(seen_keys, keys.columns, "left_anti")
            ) as new_df:
                # Keep microseconds: truncating to milliseconds could make distinct keys collide.
                formatted_df = format_with_microseconds(new_df, "timestamp")
                output.append(
                    formatted_df.select("message_id", *READING_SCHEMA), batch_id
                )
                state.append(new_df.select(*READING_KEY), batch_id)
        state.compact()

    return run.for_each_batch(arrivals, process_batch)


def start_continuous_curation(
    cleaned: StreamSource,
    run: RunConfig,
    outputs: Sequence[Sink],
    set_aside: Sink,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Curate readings, carrying each sensor's last values forward across micro-batches.

    Output is append-only, so a message that is not newer than all previous messages from its
    sensor is routed to ``set_aside``, as is any message missing a sensor ID or timestamp.
    """
    arrivals = add_ingest_timestamp(decode_arrivals(run.follow(cleaned)))
    state = run.state_table(arrivals.sparkSession, "last_values")
    reject_reason = F.when(has_key(), "late_or_repeated").otherwise("keyless")

    def process_batch(messages: DataFrame, batch_id: BatchId) -> None:
        if state.has(batch_id):
            return
        with scratch_folder(messages.sparkSession) as folder:
            messages = materialize(messages, folder)
            # Each sensor's state row has null arrival columns, so it sorts first. It filters out
            # older readings and seeds the forward fill and delta for newer ones.
            previous_df = state.read(like=messages.select(*READING_SCHEMA))
            accepted_df = in_order_only(
                messages.unionByName(previous_df, allowMissingColumns=True)
            )
            curated_df = materialize(fill_and_flag(accepted_df, rules), folder)
            new_df = curated_df.filter(F.isnotnull("message_id"))
            for output in outputs:
                output.append(new_df.select(*CURATED_COLUMNS, "ingest_ts"), batch_id)
            rejected_df = messages.join(
                new_df.select(*ARRIVAL), list(ARRIVAL), "left_anti"
            )
            set_aside.append(rejected_df.withColumn("reason", reject_reason), batch_id)
            state.replace(
                curated_df.groupBy("sensor_id").agg(*last_values()), batch=batch_id
            )

    return run.for_each_batch(arrivals, process_batch)


def start_notifications(
    cleaned: StreamSource,
    run: RunConfig,
    output: Topic,
    rules: Rules = DEFAULT_RULES,
    cooldown_seconds: int = HOUR,
) -> StreamingQuery:
    """Publish at most one notification per sensor, reason and cooldown period (in broker time)."""
    alert_stream = raise_alerts(
        decode_arrivals(run.follow(cleaned)).dropna(subset="sensor_id"), rules
    )
    state = run.state_table(alert_stream.sparkSession, "waits")

    def process_batch(alerts: DataFrame, batch_id: BatchId) -> None:
        if state.has(batch_id):
            return
        with cached(alerts), scratch_folder(alerts.sparkSession) as folder:
            cooldowns = state.read(like=empty_cooldown_state(alerts))
            notifications, cooldowns = apply_cooldown(
                alerts, cooldowns, folder, cooldown_seconds
            )
            output.append(
                format_with_microseconds(notifications, "notified_at"), batch_id
            )
            state.replace(cooldowns, batch=batch_id)

    return run.for_each_batch(
        alert_stream.select("sensor_id", "alert_reason", *ARRIVAL), process_batch
    )
