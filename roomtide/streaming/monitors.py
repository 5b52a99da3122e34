"""Streaming jobs that each maintain one ``VersionedTable``. Late data is never dropped.

Without a watermark, Spark never evicts state, so the state store is only used for small state:
one row per sensor or per hour. State that grows with both sensor count and time is stored in
tables, and each micro-batch reads and rewrites only the affected hours and sensor buckets.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomtide.analytics.incidents import aggregate_alert_bursts, merge_incidents
from roomtide.analytics.prevalence import (
    merge_counts,
    compute_alert_shares,
    merge_window_alerts,
    compute_count_deltas,
    aggregate_window_alerts,
)
from roomtide.functions.shapes import build_struct, explode_structs
from roomtide.functions.times import (
    HOUR,
    MINUTE,
    QUARTER_HOUR,
    truncate_to_millis,
    to_partition_date,
    floor_time,
    from_micros,
    seconds_between,
    to_micros,
)
from roomtide.operators.alerting import raise_alerts
from roomtide.operators.arrivals import decode_arrivals, has_key
from roomtide.operators.dashboard import RECENT_ALERTS_LIMIT, recent_alerts
from roomtide.operators.summaries import add_summaries, summarise
from roomtide.operators.validation import REJECT_REASONS, split, validate_messages
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.schemas import MEASURES
from roomtide.sources.endpoints import BatchId, StreamSource
from roomtide.sources.versioned import PartitionKey, VersionedTable
from roomtide.streaming.runner import RunConfig
from roomtide.workspace import cached

INCIDENT_BUCKETS = 16


def start_window_averages(
    readings: StreamSource,
    run: RunConfig,
    path: str,
    window_seconds: int = QUARTER_HOUR,
) -> StreamingQuery:
    """Maintain a table of averages per sensor and window."""
    stream = run.follow(readings)
    table = VersionedTable(stream.sparkSession, path, **run.by_hour_of("window_start"))

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.merge(summarise(batch_df, window_seconds), add_summaries, batch_id)

    return run.for_each_batch(stream, process_batch)


def start_fleet_alert_share(
    readings: StreamSource, run: RunConfig, path: str, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain the exact share of reporting sensors with alerts, per sliding hour and reason."""
    stream = run.follow(readings)
    spark = stream.sparkSession
    partitioning = run.by_hour_of("window_start")
    sensor_state = run.state_table(spark, "window_alerts", **partitioning)
    # These two tables hold only a few rows per window, regardless of fleet size.
    counts = run.state_table(spark, "window_counts", by_day_of="window_start")
    table = VersionedTable(spark, path, by_day_of="window_start")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        # Write the per-sensor state last so that a retried batch computes the same deltas.
        with cached(aggregate_window_alerts(batch_df, rules)) as new_df:
            partitions = sensor_state.pieces_of(new_df)
            existing_df = sensor_state.read(partitions, like=new_df)
            days = {day for day, _ in partitions}
            deltas = compute_count_deltas(existing_df, new_df, rules)
            counts.replace(
                merge_counts(counts.read(days, like=deltas), deltas), days, batch_id
            )
            table.replace(
                compute_alert_shares(counts.read(days), rules), days, batch_id
            )
            sensor_state.replace(
                merge_window_alerts(existing_df, new_df), partitions, batch_id
            )

    return run.for_each_batch(stream, process_batch)


def start_incidents(
    readings: StreamSource,
    run: RunConfig,
    path: str,
    rules: Rules = DEFAULT_RULES,
    quiet_seconds: int = 30 * MINUTE,
) -> StreamingQuery:
    """Sessionize each sensor's alerts into incidents, with ``quiet_seconds`` as the session gap."""
    stream = run.follow(readings)
    # An incident can span many hours, so daily partitions are split by sensor bucket only.
    buckets = INCIDENT_BUCKETS * run.sensor_buckets
    table = VersionedTable(
        stream.sparkSession, path, by_day_of="last_alert_at", buckets=buckets
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(aggregate_alert_bursts(batch_df, quiet_seconds, rules)) as bursts:
            partitions = _find_affected_partitions(
                table, bursts, timedelta(seconds=quiet_seconds)
            )
            combined_df = (
                table.read(partitions, like=bursts)
                .select(*bursts.columns)
                .unionByName(bursts)
            )
            table.replace(
                merge_incidents(combined_df, quiet_seconds), partitions, batch_id
            )

    return run.for_each_batch(stream, process_batch)


def _find_affected_partitions(
    table: VersionedTable, bursts: DataFrame, gap: timedelta
) -> set[PartitionKey]:
    """Return the partitions of the bursts and of any stored incidents they may merge with.

    A matching incident can end weeks after the burst.
    """
    first = F.col("first_alert_at")
    last = F.col("last_alert_at")
    burst_partitions = table.pieces_of(bursts)
    min_day_by_bucket = {}
    for day, bucket in sorted(burst_partitions, reverse=True):
        # A burst spans less than one gap and can merge with an incident up to one gap earlier.
        min_day_by_bucket[bucket] = day.toordinal() - (2 * gap).days - 1
    candidate_partitions = {
        (day, bucket)
        for day, bucket in table.pieces() - burst_partitions
        if bucket in min_day_by_bucket and day.toordinal() >= min_day_by_bucket[bucket]
    }
    if not candidate_partitions:
        return burst_partitions

    def explode_days(df: DataFrame, margin: timedelta) -> DataFrame:
        days = F.sequence(
            to_partition_date(first - margin), to_partition_date(last + margin)
        )
        return df.withColumn("reached", F.explode(days))

    incidents = explode_days(table.read(candidate_partitions), timedelta())
    join_keys = ["sensor_id", "reached"]
    return burst_partitions | table.pieces_of(
        incidents.join(explode_days(bursts, gap), join_keys, "left_semi")
    )


def start_sensor_status(
    cleaned: StreamSource,
    run: RunConfig,
    path: str,
    silent_seconds: int = HOUR,
    state_partitions: int = 16,
) -> StreamingQuery:
    """Maintain each sensor's latest reading, last arrival time and ``silent`` flag.

    Inactivity is measured against ``as_of``, the stream's maximum broker timestamp, so a job
    processing a backlog does not flag the whole fleet as silent. Set ``state_partitions`` to
    one per million sensors; the value is fixed on the first run.
    """
    arrivals = decode_arrivals(run.follow(cleaned))
    table = VersionedTable(arrivals.sparkSession, path)
    clock = run.state_table(arrivals.sparkSession, "clock")
    # Messages without a key fall into the null group, which only advances ``as_of``.
    sensor_stats = arrivals.groupBy(
        F.when(has_key(), F.col("sensor_id")).alias("sensor_id")
    ).agg(
        F.max(F.struct("timestamp", "message_id", *MEASURES)).alias("newest"),
        F.count("*").alias("messages"),
        F.max("arrived_at").alias("last_heard"),
    )
    status = sensor_stats.select(
        "sensor_id", "newest.*", "messages", "last_heard"
    ).drop("message_id")

    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = existing_df.join(updates_df, "sensor_id", "left_anti").select(
            *updates_df.columns
        )
        times = updates_df.select(to_micros("last_heard").alias("micros"))
        clock.replace(
            clock.read(like=times).union(times).agg(F.max("micros").alias("micros"))
        )
        as_of = from_micros(F.lit(clock.read().first().micros))
        is_silent = seconds_between("last_heard", as_of) > silent_seconds
        merged_df = unchanged_df.unionByName(updates_df).filter(
            F.isnotnull("sensor_id")
        )
        return merged_df.withColumns({"as_of": as_of, "silent": is_silent})

    def process_updates(updates_df: DataFrame) -> None:
        table.merge(updates_df, upsert)

    return run.for_each_update(status, process_updates, state_partitions)


def start_dead_letter_rate(
    raw: StreamSource, run: RunConfig, path: str, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain message counts and shares per validation outcome and hour of broker time."""
    validated_df = validate_messages(run.follow(raw), rules=rules)
    table = VersionedTable(validated_df.sparkSession, path, by_day_of="hour_start")
    outcomes = ("valid", *REJECT_REASONS)
    outcome = F.coalesce("dlq_reason", F.lit("valid"))
    # Keep one state row per hour so each update includes all counts needed to compute the shares.
    hourly_counts = validated_df.groupBy(
        floor_time("kafka_timestamp", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("total"),
        *(F.count_if(outcome == name).alias(name) for name in outcomes)
    )
    shares = explode_structs(
        build_struct(
            outcome=name,
            messages=F.col(name),
            message_share=F.col(name) / F.col("total"),
        )
        for name in outcomes
    )

    def process_updates(updates_df: DataFrame) -> None:
        table.upsert(updates_df.filter(F.col("messages") > 0), ["hour_start"])

    return run.for_each_update(
        hourly_counts.select("hour_start", shares), process_updates, most_partitions=4
    )


def start_recent_alerts(
    raw: StreamSource,
    run: RunConfig,
    path: str,
    rules: Rules = DEFAULT_RULES,
    count: int = RECENT_ALERTS_LIMIT,
) -> StreamingQuery:
    """Maintain the dashboard's latest alerts by merging each micro-batch with the stored alerts."""
    valid_df = split(validate_messages(run.follow(raw), rules=rules)).valid
    alerts = raise_alerts(valid_df, rules).select(
        "sensor_id", "alert_reason", truncate_to_millis("timestamp").alias("timestamp")
    )
    table = VersionedTable(alerts.sparkSession, path)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.replace(
            recent_alerts(table.read(like=batch_df).unionByName(batch_df), count),
            batch=batch_id,
        )

    return run.for_each_batch(alerts, process_batch)
