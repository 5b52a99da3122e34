import math
from datetime import datetime

from pyspark.sql import functions as F

from roomtide import curate
from roomtide.analytics.payloads import profile_schema_drift
from roomtide.jobs.dead_letters import explain_rejects
from roomtide.operators.messages import decode_typed, encode, format_with_microseconds
from roomtide.operators.validation import validate_messages, validate_typed_messages
from roomtide.schemas import READING_SCHEMA
from tests.compare import assert_same_rows
from tests.samples import MALFORMED_PAYLOADS, START, at, make_df, messages, to_json


def test_encode_truncates_to_milliseconds_and_omits_nulls(spark):
    df = make_df(
        spark, [(88, datetime(2026, 3, 6, 18, 32, 17, 692773), 21.0, None, 481)]
    )
    assert encode(df).first().value == (
        '{"sensor_id":88,"timestamp":"2026-03-06T18:32:17.692Z","temperature":21.0,"co2":481}'
    )


def test_timestamp_can_be_encoded_with_microsecond_precision(spark):
    df = make_df(spark, [(1, at(microseconds=1234), 21.37, 50.0, None)])
    encoded_df = encode(format_with_microseconds(df, "timestamp"))
    assert_same_rows(decode_typed(encoded_df, fields=READING_SCHEMA), df)


def test_typical_payloads_are_decoded_without_regex_rewrite(spark, monkeypatch):
    def fail_on_rewrite(text, _pattern, _replacement):
        return F.raise_error(text).cast("string")

    monkeypatch.setattr(F, "regexp_replace", fail_on_rewrite)
    df = make_df(spark, [(1, at(), 21.37, 50.0, 600), (2, at(), None, None, None)])
    assert_same_rows(decode_typed(encode(df), fields=READING_SCHEMA), df)


def test_readings_in_same_millisecond_become_duplicates_after_round_trip(spark):
    df = make_df(
        spark, [(1, at(microseconds=100), 21.0), (1, at(microseconds=200), 22.0)]
    )
    assert curate(df).count() == 2
    assert curate(decode_typed(encode(df), fields=READING_SCHEMA)).count() == 1


def test_type_mismatch_does_not_affect_other_fields(spark):
    payloads = [
        to_json(co2=612.0),
        to_json(sensor_id="1", temperature={"humidity": 3}),
        to_json(timestamp=1789430400, humidity="50"),
        to_json(temperature="NaN"),
    ]
    rows = decode_typed(messages(spark, payloads), fields=READING_SCHEMA).collect()
    assert rows[:3] == [
        (1, START, 21.0, 50.0, None),
        (None, START, None, 50.0, 500),
        (1, None, 21.0, None, 500),
    ]
    assert math.isnan(rows[3].temperature)


def test_each_malformed_payload_decodes_to_one_null_row(spark):
    rows = decode_typed(messages(spark, MALFORMED_PAYLOADS)).collect()
    assert rows == [(None,) * 6] * len(MALFORMED_PAYLOADS)


def test_trailing_content_after_json_object_produces_one_dead_letter(spark):
    flat = to_json()
    nested = to_json(note={"says": "}", "level": math.nan})
    suffixes = [" junk", flat, "}", "]", ",0]", ' "}', ", 1"]
    payloads = [flat, nested, '{"a":1}']
    malformed_df = messages(
        spark, [payload + suffix for payload in payloads for suffix in suffixes]
    )
    rejects_df = explain_rejects(malformed_df).select(
        "message_id", "dlq_reason", "malformed"
    )
    assert_same_rows(
        rejects_df,
        [(message_id, "sensor_id_invalid", True) for message_id in range(21)],
    )
    assert decode_typed(malformed_df).collect() == [(None,) * 6] * 21
    assert profile_schema_drift(malformed_df).isEmpty()

    valid_df = messages(spark, [flat, nested, f" {flat}\r\n", f"{nested} "])
    assert (
        validate_messages(valid_df).select(*READING_SCHEMA).collect()
        == [(1, START, 21.0, 50.0, 500)] * 4
    )


def test_decode_typed_requires_iso_timestamps(spark):
    expected_by_input = {
        "2026-09-15 01:02:03": None,
        "2026-09-15T01:02:03 Europe/Paris": None,
        "2026-09-15T01:02:03+01:00": at(minutes=2, seconds=3),
        "2026-09-15T01:02": at(hours=1, minutes=2),
        "2026-09-15": START,
    }
    decoded_df = decode_typed(
        messages(spark, [to_json(timestamp=text) for text in expected_by_input])
    )
    assert [row.timestamp for row in decoded_df.collect()] == list(
        expected_by_input.values()
    )


def test_quoted_infinity_decodes_to_null_but_fails_typed_range_validation(spark):
    messages_df = messages(spark, [to_json(temperature="Infinity", humidity="-INF")])
    assert decode_typed(messages_df, fields=READING_SCHEMA).collect() == [
        (1, START, None, None, 500)
    ]
    assert (
        validate_typed_messages(messages_df).first().dlq_reason
        == "temperature_out_of_range"
    )


def test_schema_drift_infers_types_from_json_syntax(spark):
    long_text = 'a \\"quoted\\" word ' * 3000
    payloads = [
        '{"a": 1, "a": 2, "b": 1.0, "c": 1e2, "d": 123456789012345678901234567890}',
        '{"a": "1", "A ": "true", "": "{", "~": "", "e": null, "f": {"g": 1}, "h": [], "i": true}',
        '{"\\u0061": "%s"}' % long_text,
        '{"cut": "%s' % long_text,
    ]
    assert_same_rows(
        profile_schema_drift(messages(spark, payloads)).select(
            "field_name", "json_type", "messages"
        ),
        [
            ("a", "integer", 1),
            ("a", "string", 2),
            ("b", "decimal", 1),
            ("c", "decimal", 1),
            ("d", "integer", 1),
            ("A ", "string", 1),
            ("", "string", 1),
            ("~", "string", 1),
            ("e", "null", 1),
            ("f", "object", 1),
            ("h", "array", 1),
            ("i", "boolean", 1),
        ],
    )
