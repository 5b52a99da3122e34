"""Tests that no payload crashes a job, since a stream would replay a poison message on every restart."""

import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from roomtide import curate, raise_alerts
from roomtide.analytics.payloads import profile_field_quality, profile_schema_drift
from roomtide.jobs.dead_letters import explain_rejects, retry_time_formats
from roomtide.operators.messages import decode_typed, encode
from roomtide.operators.validation import (
    split,
    validate_messages,
    validate_typed_messages,
)
from roomtide.schemas import MESSAGE_SCHEMA, READING_SCHEMA
from tests.samples import START, make_df, to_json

# Synthetic values that exercise the parsers' edge cases.
ADVERSARIAL_TIMESTAMPS = [
    "0000-01-01T00:00:00",
    "0001-01-01T00:00:00+14:00",
    "9999-12-31T23:59:59-14:00",
    "1582-10-10T00:00:00",
    "+999999-01-01T00:00:00",
    "-999999-01-01T00:00:00.5",
    "2026-09-15T00:00:00+99:99",
    "2026-09-15T00:00:00." + "9" * 400,
    "2026-13-45 25:61:61",
    "٢٠٢٦-٠٩-١٥T٠٠:٠٠:٠٠",
    9999999999999,
]
ADVERSARIAL_NUMBERS = [
    1.7e308,
    -1.7e308,
    5e-324,
    10**400,
    "1e999",
    "9" * 30_000,
    "NaN",
    "-Infinity",
]
ADVERSARIAL_PAYLOADS = [
    *(to_json(timestamp=time).encode() for time in ADVERSARIAL_TIMESTAMPS),
    *(
        to_json(1, f"2026-09-15T00:00:0{second}", number, number, number).encode()
        for second, number in enumerate(ADVERSARIAL_NUMBERS)
    ),
    b'{"co2": ' + b"[" * 5000 + b"]" * 5000 + b"}",
    b'{"co2": ' + b"9" * 5000 + b"}",
    b'{"sensor_id": 1, "note": "\xff\xfe\x00"}',
    b'{"note": "' + b"\\\\" * 50_000 + b'"}',
    "﻿{}".encode(),
]

VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats()
    | st.text()
    | st.datetimes().map(str),
    lambda children: st.lists(children, max_size=2),
    max_leaves=3,
)
OBJECTS = st.fixed_dictionaries({}, optional=dict.fromkeys(READING_SCHEMA, VALUES))
PAYLOADS = st.binary() | OBJECTS.map(lambda fields: json.dumps(fields).encode())


def assert_all_steps_succeed(spark, payloads):
    messages_df = make_df(
        spark,
        [(i, 0, payload, START) for i, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )
    messages_df = messages_df.coalesce(1)
    for validated_df in (
        validate_messages(messages_df),
        validate_typed_messages(messages_df),
    ):
        assert sum(len(encode(df).collect()) for df in split(validated_df)) == len(
            payloads
        )
    assert {sum(row[2:]) for row in profile_field_quality(messages_df).collect()} == {
        len(payloads)
    }
    readings_df = decode_typed(messages_df)
    for result_df in (
        encode(raise_alerts(readings_df)),
        encode(curate(readings_df)),
        explain_rejects(messages_df),
        retry_time_formats(messages_df),
        profile_schema_drift(messages_df),
    ):
        result_df.write.format("noop").mode("append").save()


def test_adversarial_payloads(spark):
    assert_all_steps_succeed(spark, ADVERSARIAL_PAYLOADS)


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(PAYLOADS, min_size=60, max_size=100))
def test_arbitrary_payloads(spark, payloads):
    assert_all_steps_succeed(spark, payloads)
