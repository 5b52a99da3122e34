from datetime import datetime

import pytest

from roomtide import DEFAULT_RULES, AlertRule, clean
from roomtide.operators.validation import (
    validate,
    validate_messages,
    validate_typed_messages,
)
from roomtide.schemas import READING_SCHEMA
from tests.samples import MALFORMED_PAYLOADS, START, make_df, messages, to_json

STRING_SCHEMA = dict.fromkeys(READING_SCHEMA, "string")
VALID_READING = dict(
    zip(READING_SCHEMA, ("1", "2026-01-30T21:00:00", "21.0", "50.0", "500"))
)
VALID_TIMESTAMP = datetime(2026, 1, 30, 21)


def validate_with_overrides(spark, overrides, rules=DEFAULT_RULES):
    rows = [tuple((VALID_READING | override).values()) for override in overrides]
    return validate(make_df(spark, rows, STRING_SCHEMA), rules).collect()


def test_only_first_failed_rule_is_reported(spark):
    cases = [
        ({}, None),
        ({"sensor_id": None}, "sensor_id_invalid"),
        ({"sensor_id": "a", "timestamp": None}, "sensor_id_invalid"),
        ({"timestamp": None, "temperature": "125"}, "timestamp_invalid"),
        ({"temperature": "21312", "humidity": "101"}, "temperature_out_of_range"),
        ({"humidity": "500000.0", "co2": "-10"}, "humidity_out_of_range"),
        ({"co2": "349"}, "co2_out_of_range"),
    ]
    overrides, reasons = zip(*cases)
    assert (
        tuple(row.dlq_reason for row in validate_with_overrides(spark, overrides))
        == reasons
    )


@pytest.mark.parametrize(
    "measure, passing, failing",
    [
        (
            "temperature",
            ["-10", "50", None, "abc"],
            ["-10.01", "50.01", "NaN", "-Infinity"],
        ),
        ("humidity", ["0", "100", None, ""], ["-0.01", "100.01", "Infinity"]),
        ("co2", ["350", "5000", None, "1.5"], ["349", "5001"]),
    ],
)
def test_range_checks_are_inclusive_and_allow_nulls(spark, measure, passing, failing):
    reasons = [
        row.dlq_reason
        for row in validate_with_overrides(
            spark, [{measure: v} for v in passing + failing]
        )
    ]
    assert reasons == [None] * len(passing) + [f"{measure}_out_of_range"] * len(failing)


@pytest.mark.parametrize(
    "field, parsed",
    [
        (
            "sensor_id",
            {" 5 ": 5, "0021": 21, "1.0": None, "2147483648": None, "": None},
        ),
        (
            "co2",
            {"563 ": 563, "500.5": None, "500.0": None, "1e2": None, "470 ppm": None},
        ),
        (
            "temperature",
            {" 21.5": 21.5, "2e1": 20.0, ".5": 0.5, "21,5": None, "21F": None},
        ),
        (
            "timestamp",
            {
                "2026-01-30T21:00:00.520382": VALID_TIMESTAMP.replace(
                    microsecond=520382
                ),
                "2026-01-30T21:00:00.00": VALID_TIMESTAMP,
                "2026-01-30T21:00:00Z": VALID_TIMESTAMP,
                "2026-01-30T23:00:00+02:00": VALID_TIMESTAMP,
                "2026-01-30T17:30:00-03:30": VALID_TIMESTAMP,
                "2026-01-30": None,
                "2": None,
                "2026-01-30 21:00:00": None,
                " 2026-01-30T21:00:00": None,
                "2026-01-30T21:00": None,
                "2026-02-30T21:00:00": None,
                "2026-01-30T24:00:00": None,
                "2026-01-30T21:00:00#sync": None,
            },
        ),
    ],
)
def test_text_is_parsed_or_becomes_null(spark, field, parsed):
    rows = validate_with_overrides(spark, [{field: text} for text in parsed])
    assert dict(zip(parsed, (row[field] for row in rows))) == parsed


def test_clean_preserves_column_order_and_casts_typed_input(spark):
    schema = {
        "co2": "double",
        "humidity": "double",
        "sensor_id": "bigint",
        "timestamp": "string",
    }
    df = make_df(
        spark,
        [(500.7, 50.0, 1, VALID_READING["timestamp"], "x")],
        schema | {"fw.rev": "string"},
    )
    rejected_df, valid_df = clean(df)
    assert (
        valid_df.columns
        == rejected_df.columns
        == [*schema, "fw.rev", "temperature", "dlq_reason"]
    )
    assert valid_df.collect() == [(500, 50.0, 1, VALID_TIMESTAMP, "x", None, None)]
    assert rejected_df.isEmpty()


@pytest.mark.parametrize(
    "names", [["sensor_d", *list(READING_SCHEMA)[1:]], list("abcde")]
)
def test_rows_without_sensor_id_column_are_rejected(spark, names):
    rejected_df, valid_df = clean(
        make_df(spark, [tuple(VALID_READING.values())], dict.fromkeys(names, "string"))
    )
    assert [row.dlq_reason for row in rejected_df.collect()] == ["sensor_id_invalid"]
    assert valid_df.isEmpty()


def test_malformed_payloads_are_rejected_as_invalid_sensor_id(spark):
    rows = validate_messages(messages(spark, MALFORMED_PAYLOADS)).collect()
    assert [row.dlq_reason for row in rows] == ["sensor_id_invalid"] * len(
        MALFORMED_PAYLOADS
    )


def test_nan_is_out_of_range_with_or_without_quotes(spark):
    messages_df = messages(
        spark, [to_json(temperature="NaN"), to_json(temperature=float("nan"))]
    )
    for validated_df in (
        validate_messages(messages_df),
        validate_typed_messages(messages_df),
    ):
        assert {row.dlq_reason for row in validated_df.collect()} == {
            "temperature_out_of_range"
        }


def test_typed_validation_enforces_types_and_formats(spark):
    payloads = [
        to_json(co2=612.5, humidity="55"),
        to_json(sensor_id="1"),
        to_json(timestamp="2026-09-15T00:00:00Z"),
        to_json(timestamp="2026-09-15T00:00:00.1234567"),
        to_json(timestamp="2026-09-15T00:00:00.5"),
    ]
    rows = validate_typed_messages(messages(spark, payloads)).collect()
    assert rows[0] == (1, START, 21.0, None, 612.5, None)
    reasons = [row.dlq_reason for row in rows[1:4]]
    assert reasons == ["sensor_id_invalid"] + ["timestamp_invalid"] * 2
    assert rows[4].timestamp == START.replace(microsecond=500_000)


def test_valid_ranges_can_be_overridden(spark):
    cold_storage_rules = DEFAULT_RULES.overridden(
        {"valid_ranges": {"temperature": [-40, 10]}}
    )
    rows = validate_with_overrides(
        spark, [{"temperature": "-25"}, {}], cold_storage_rules
    )
    assert [row.dlq_reason for row in rows] == [None, "temperature_out_of_range"]


@pytest.mark.parametrize(
    "settings", [{"ranges": {}}, {"jump_limits": {"noise": 3}}, {"alerts": []}], ids=str
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        DEFAULT_RULES.overridden(settings)


def test_invalid_alert_rules_are_rejected():
    with pytest.raises(ValueError, match="side"):
        AlertRule("stuffy", "co2", "over", 1000)
