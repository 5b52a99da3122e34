"""Run configuration and lifecycle helpers for streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roomtide.sources.endpoints import BatchId, Sink, StartingOffsets, StreamSource
from roomtide.sources.kafka import KafkaTopic
from roomtide.sources.versioned import VersionedTable
from roomtide.workspace import cached

QUERY_ID_PROPERTY = "sql.streaming.queryId"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
POLL_SECONDS = 0.2

_SESSION_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class RunConfig:
    """Checkpoint, trigger and state settings for a streaming job.

    A job restarted with the same ``checkpoint`` resumes where it stopped; ``start`` applies only
    to the first run. With ``drain``, the job processes all available data and stops. Otherwise it
    triggers a micro-batch every ``interval`` or, if unset, as soon as the previous one finishes.

    Hourly state partitions are split into ``sensor_buckets`` so that a late row affects only part
    of its hour. Use one bucket per 100,000 sensors; the value is fixed on the first run.
    """

    checkpoint: str
    drain: bool = False
    interval: str | None = None
    start: StartingOffsets = "earliest"
    sensor_buckets: int = 1

    def stage(self, name: str) -> RunConfig:
        """Return a copy of this config with a separate checkpoint for the named stage."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def follow(self, source: StreamSource) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        return source.read_stream(self.start, self.checkpoint)

    def by_hour_of(self, time_col: str) -> dict[str, Any]:
        """Return ``VersionedTable`` options that partition by hour and sensor bucket.

        Use these for tables that grow with both sensor count and time.
        """
        return {"by_day_of": time_col, "hourly": True, "buckets": self.sensor_buckets}

    def state_table(
        self, spark: SparkSession, name: str, **partitioning: Any
    ) -> VersionedTable:
        """Return a state table for this job, stored under its checkpoint directory."""
        return VersionedTable(spark, f"{self.checkpoint}/tables/{name}", **partitioning)

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, BatchId], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` per micro-batch; retries keep their rows and ID."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            # The query ID is stored in the checkpoint, so it survives restarts. It distinguishes
            # this job's batches from those of other jobs that write to the same sink.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                QUERY_ID_PROPERTY
            )
            handler(batch_df, BatchId(query_id, batch_number))

        return self._launch(
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def for_each_update(
        self,
        agg_df: DataFrame,
        handler: Callable[[DataFrame], None],
        most_partitions: int,
    ) -> StreamingQuery:
        """Start an update-mode query that calls ``handler`` with each micro-batch's changed rows.

        Shuffle partitions are capped at ``most_partitions``. Every state partition writes files in
        every micro-batch, so the session setting, sized for the full history, is too high for
        small state.
        """
        conf = agg_df.sparkSession.conf
        with _SESSION_SETTINGS_LOCK:
            original_partitions = conf.get(SHUFFLE_PARTITIONS)
            conf.set(SHUFFLE_PARTITIONS, min(int(original_partitions), most_partitions))
            try:
                # The query copies the session config at startup, so it is safe to restore it after.
                return self.for_each_batch(
                    agg_df, lambda df, _batch_id: handler(df), "update"
                )
            finally:
                conf.set(SHUFFLE_PARTITIONS, original_partitions)

    def publish(self, stream: DataFrame, sinks: Sequence[Sink]) -> StreamingQuery:
        """Start a query that writes the stream to all sinks."""
        if len(sinks) == 1 and isinstance(sinks[0], KafkaTopic):
            return self._launch(sinks[0].stream_writer(stream))
        return self.for_each_batch(
            stream, lambda df, batch_id: write_to_sinks(df, sinks, batch_id)
        )

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        if self.drain:
            writer = writer.trigger(availableNow=True)
        elif self.interval:
            writer = writer.trigger(processingTime=self.interval)
        return writer.start(checkpointLocation=self.checkpoint)


def write_to_sinks(df: DataFrame, sinks: Sequence[Sink], batch_id: BatchId) -> None:
    """Compute ``df`` once and append it to every sink. Any sink failure fails the whole job."""
    if len(sinks) == 1:
        sinks[0].append(df, batch_id)
        return
    with cached(df):
        for sink in sinks:
            sink.append(df, batch_id)


def await_any_termination(queries: Sequence[StreamingQuery]) -> None:
    """Block until any of the queries terminates, raising its exception if it failed."""
    while not any(query.awaitTermination(POLL_SECONDS) for query in queries):
        continue
