"""No broker is available, so these tests check the arguments passed to Spark's Kafka connector."""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from roomtide.schemas import MESSAGE_SCHEMA
from roomtide.sources.addresses import Addresses
from roomtide.streaming.runner import RunConfig
from tests.samples import START, make_df

CONNECTION_OPTIONS = {
    "format": "kafka",
    "kafka.bootstrap.servers": "one:9092,two:9092",
    "kafka.acks": "all",
}


@pytest.fixture
def topic(spark):
    factory = Addresses(spark, kafka={"options": {"kafka.acks": "all"}})
    return factory.topic("kafka://one:9092,two:9092/sensor_raw")


@pytest.fixture
def records(spark):
    return spark.sql(
        "SELECT binary('{}') AS value, *, timestamp'2026-09-15 00:00:00Z' AS timestamp"
        " FROM VALUES (0, 7L), (5, 7L), (0, 8L) AS records(partition, offset)"
    )


@pytest.fixture
def intercept(monkeypatch):
    """Return a function that captures reader or writer options and stubs the terminal method."""

    def patch_builder(builder_cls, terminal_method, return_value=None):
        captured = {}

        def capture_options(self, **options):
            captured.update(options)
            return self

        def stub_terminal_method(self, **options):
            capture_options(self, **options)
            if return_value is None:
                capture_options(self, columns=self._df.columns)
            return return_value

        monkeypatch.setattr(
            builder_cls, "format", lambda self, name: capture_options(self, format=name)
        )
        monkeypatch.setattr(builder_cls, "options", capture_options)
        monkeypatch.setattr(builder_cls, terminal_method, stub_terminal_method)
        return captured

    return patch_builder


@pytest.mark.parametrize("start", ["earliest", "latest"])
def test_stream_subscribes_from_configured_starting_offsets(
    topic, records, intercept, start
):
    captured = intercept(DataStreamReader, "load", records)
    assert RunConfig("checkpoint", start=start).follow(topic).dtypes == list(
        MESSAGE_SCHEMA.items()
    )
    assert captured == CONNECTION_OPTIONS | {
        "subscribe": "sensor_raw",
        "startingOffsets": start,
    }


def test_batch_read_returns_messages_with_unique_ordered_ids(topic, records, intercept):
    captured = intercept(DataFrameReader, "load", records)
    first, second, third = topic.read().collect()
    assert captured == CONNECTION_OPTIONS | {"subscribe": "sensor_raw"}
    assert first.message_id < second.message_id < third.message_id
    assert second[1:] == (5, b"{}", START)


def test_batch_write_publishes_values_without_keys(spark, topic, intercept):
    captured = intercept(DataFrameWriter, "save")
    topic.append(make_df(spark, [(1, START)]))
    assert captured == CONNECTION_OPTIONS | {
        "topic": "sensor_raw",
        "columns": ["value"],
    }


def test_single_topic_stream_uses_native_kafka_sink(spark, topic, intercept):
    stream_df = spark.readStream.format("rate").load()
    captured = intercept(DataStreamWriter, "start")
    RunConfig("position").publish(stream_df, [topic])
    expected = {
        "topic": "sensor_raw",
        "checkpointLocation": "position",
        "columns": ["value"],
    }
    assert captured == CONNECTION_OPTIONS | expected
