import json

import pytest

from roomtide.operators.messages import decode_typed
from roomtide.sources.folders import FolderTopic
from roomtide.streaming import stages
from roomtide.streaming.runner import RunConfig
from tests.compare import assert_same_rows
from tests.samples import at, to_json
from tests.streams import FailOnceSink, StreamHarness


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def published(topic):
    return [
        json.loads(row.value)
        for row in topic.read().orderBy("timestamp", "message_id").collect()
    ]


def test_cleaning_publishes_exactly_once_after_crash(feed):
    cleaned_topic = feed.topic("cleaned")
    dead_letter_topic = feed.topic("dead")
    failing_sink = FailOnceSink(dead_letter_topic)
    feed.send([to_json(88, "2026-03-06T18:32:17.692773", 18.58, None, 481), "ping"])
    with pytest.raises(Exception, match="simulated crash"):
        feed.drain(
            stages.start_cleaning, cleaned_topic, failing_sink, keep_payload=True
        )
    feed.drain(stages.start_cleaning, cleaned_topic, failing_sink, keep_payload=True)

    assert published(cleaned_topic) == [
        {
            "sensor_id": 88,
            "timestamp": "2026-03-06T18:32:17.692Z",
            "temperature": 18.58,
            "co2": 481,
            "kafka_timestamp": "2026-09-15T00:00:00.000Z",
        }
    ]
    assert published(dead_letter_topic) == [
        {
            "kafka_timestamp": "2026-09-15T00:00:01.000Z",
            "payload": "ping",
            "dlq_reason": "sensor_id_invalid",
        }
    ]


def test_missing_source_raises_path_not_found(feed):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        feed.drain(stages.start_alerting, [feed.table("alerts")])
    assert not feed.source.exists()


def test_starting_from_latest_skips_backlog_only_on_first_run(feed):
    cleaned_topic = feed.topic("cleaned")
    for sensor in (1, 2, 3):
        feed.send([to_json(sensor)])
        feed.drain(stages.start_typed_cleaning, cleaned_topic, start="latest")
    assert [message["sensor_id"] for message in published(cleaned_topic)] == [2, 3]


def test_alerting_writes_to_both_sinks_without_duplicates_on_restart(feed):
    table = feed.table("alerts")
    topic = feed.topic("alerts")
    for payloads in (
        [to_json(1, temperature=31.0, humidity=90.0, co2=3500)],
        [to_json(2, co2=1501)],
    ):
        feed.send(payloads)
        feed.drain(stages.start_alerting, [table, topic])
    assert [
        (message["sensor_id"], message["alert_reason"]) for message in published(topic)
    ] == [
        (1, "temperature too high"),
        (1, "co2 level too high"),
        (1, "humidity too high"),
        (2, "co2 level too high"),
    ]
    assert_same_rows(
        decode_typed(topic.read(), fields=dict(table.read().dtypes)), table.read()
    )


def test_ingest_timestamp_is_consistent_across_sinks_after_crash(feed):
    table = feed.table("metrics")
    topic = feed.topic("metrics")
    sinks = [table, FailOnceSink(topic)]
    feed.send(
        [
            to_json(1, at(), 31.0, 90.0, 3500),
            to_json(1, at(seconds=1), 35.0, 60.0, 2500),
        ]
    )
    with pytest.raises(Exception, match="simulated crash"):
        feed.drain(stages.start_curation, sinks)
    feed.drain(stages.start_curation, sinks)

    metrics_df = table.read()
    assert_same_rows(
        decode_typed(topic.read(), fields=dict(metrics_df.dtypes)), metrics_df
    )
    assert_same_rows(
        metrics_df.filter("ingest_ts IS NOT NULL").select(
            "temp_delta", "humid_delta", "co2_delta", "anomaly"
        ),
        [(None, None, None, None), (4.0, 30.0, 1000, True)],
    )


def test_micro_batches_are_curated_independently(spark, feed):
    feed.send([to_json(co2=500)])
    feed.send([to_json(timestamp=at(seconds=1), co2=900)])
    rate_limited_source = FolderTopic(spark, feed.source.path, max_files_per_batch=1)
    table = feed.table("metrics")
    stages.start_curation(
        rate_limited_source, RunConfig(feed.checkpoint, drain=True), [table]
    ).awaitTermination()
    assert_same_rows(table.read().select("co2", "anomaly"), [(500, None), (900, None)])


def test_application_stops_all_stages_on_failure_and_resumes_from_checkpoints(
    spark, feed
):
    alerts = feed.table("alerts")
    metrics = feed.table("metrics")
    endpoints = stages.PipelineEndpoints(
        feed.source,
        feed.topic("cleaned"),
        feed.topic("dead"),
        [alerts],
        [FailOnceSink(metrics)],
    )
    feed.send([to_json(co2=2000), to_json(co2=2000), to_json(co2=9000)])
    with pytest.raises(Exception, match="simulated crash"):
        stages.run_application(
            endpoints, RunConfig(feed.checkpoint, interval="200 milliseconds")
        )
    assert not spark.streams.active

    stages.run_application(endpoints, RunConfig(feed.checkpoint, drain=True))
    counts = [sink.read().count() for sink in (endpoints.dead_letters, alerts, metrics)]
    assert counts == [1, 2, 1]
