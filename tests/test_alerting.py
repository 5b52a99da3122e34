import pytest

from roomtide import DEFAULT_RULES, raise_alerts
from roomtide.analytics.incidents import find_alert_episodes
from roomtide.schemas import MEASURES, READING_SCHEMA
from tests.compare import assert_same_rows
from tests.samples import at, make_df


@pytest.mark.parametrize(
    "measures, reasons",
    [
        ((20.0, 50.0, 200), []),
        ((17.0, 40.0, 1500), []),
        ((26.0, 60.0, None), []),
        ((None, None, None), []),
        ((300.0, 50.0, 200), ["temperature too high"]),
        ((float("nan"), None, None), ["temperature too high"]),
        ((20.0, 80.0, 200), ["humidity too high"]),
        ((20.0, 50.0, 3000), ["co2 level too high"]),
        ((16.99, 39.99, 500), ["temperature too low", "humidity too low"]),
        (
            (200.0, 80.0, 3200),
            ["temperature too high", "co2 level too high", "humidity too high"],
        ),
    ],
)
def test_each_threshold_violation_raises_an_alert_in_order(spark, measures, reasons):
    df = make_df(spark, [measures], {name: READING_SCHEMA[name] for name in MEASURES})
    assert [row.alert_reason for row in raise_alerts(df).collect()] == reasons


def test_handles_numeric_and_non_numeric_string_measures(spark):
    df = make_df(spark, [("31.0", "wet", "3500")], dict.fromkeys(MEASURES, "string"))
    assert raise_alerts(df).collect() == [
        ("31.0", "wet", "3500", "temperature too high"),
        ("31.0", "wet", "3500", "co2 level too high"),
    ]


def test_overlapping_custom_rules_produce_separate_episodes(spark):
    limits = {"stuffy": 1000, "unhealthy": 2000}
    alerts = [
        dict(reason=name, measure="co2", side="above", limit=n)
        for name, n in limits.items()
    ]
    series = [1100, 2100, None, 2500, 1200, 900, 1300]
    df = make_df(
        spark,
        [(1, at(minutes=25 * i), None, None, co2) for i, co2 in enumerate(series)],
    )
    assert_same_rows(
        find_alert_episodes(df, DEFAULT_RULES.overridden({"alerts": alerts})),
        [
            (1, "stuffy", at(minutes=0), at(minutes=100), at(minutes=125), 4, 2500.0),
            (1, "stuffy", at(minutes=150), at(minutes=150), None, 1, 1300.0),
            (
                1,
                "unhealthy",
                at(minutes=25),
                at(minutes=75),
                at(minutes=100),
                2,
                2500.0,
            ),
        ],
    )
