"""Kafka topics. Requires Spark's Kafka connector (spark-sql-kafka-0-10) on the classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roomtide.operators.messages import encode
from roomtide.sources.endpoints import BatchId, StartingOffsets

MAX_PARTITIONS = 2**16


class KafkaTopic:
    """A topic of JSON messages without keys.

    Delivery is at least once: a retried batch or task resends its messages.
    ``options`` are passed to the connector, for example ``maxOffsetsPerTrigger`` to limit
    micro-batch size when processing a backlog, or ``kafka.``-prefixed security settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topic: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._topic = topic
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def read(self) -> DataFrame:
        """Read all messages retained in the topic."""
        reader = self._spark.read.format("kafka")
        return to_envelope(
            reader.options(subscribe=self._topic, **self._options).load()
        )

    def read_stream(
        self, starting_offsets: StartingOffsets, checkpoint: str
    ) -> DataFrame:
        """Stream messages as they arrive. The connector tracks its offsets in the checkpoint."""
        options = {
            "subscribe": self._topic,
            "startingOffsets": starting_offsets,
            **self._options,
        }
        return to_envelope(
            self._spark.readStream.format("kafka").options(**options).load()
        )

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Publish each row as a JSON message."""
        encode(rows).write.format("kafka").options(
            topic=self._topic, **self._options
        ).save()

    def stream_writer(self, rows: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream without a Python callback per micro-batch."""
        return (
            encode(rows)
            .writeStream.format("kafka")
            .options(topic=self._topic, **self._options)
        )


def to_envelope(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to message envelopes whose IDs preserve per-partition order."""
    return records_df.select(
        (F.col("offset") * MAX_PARTITIONS + F.col("partition")).alias("message_id"),
        F.col("partition").alias("kafka_partition"),
        "value",
        F.col("timestamp").cast("timestamp_ntz"),
    )
