"""Tests for the physical plan properties required to run at scale."""

import re

import pytest

from roomtide.plans.catalog import PLANS

SLICED_PLANS = [
    "anomaly_flags",
    "alert_jump_overlap",
    "batch_boundary_audit",
    "forward_fill_limited",
    "jump_classification",
    "level_shifts",
    "sensor_daily_health",
    "smoothed_readings",
    "time_in_breach",
]


@pytest.fixture
def executed(spark, odd_data, capsys):
    """Return a function that runs a query and captures its final physical plan.

    Automatic broadcast joins are disabled to simulate tables too large to broadcast.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def run_and_explain(name, data_dir=odd_data, **parameters):
        result_df = PLANS[name](session, str(data_dir), **parameters)
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return run_and_explain


@pytest.mark.parametrize("name", ["clean_valid", "clean_dead_letters", "clean_typed"])
def test_validation_parses_each_payload_once_and_never_shuffles(executed, name):
    plan = executed(name)
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_validation_does_not_shuffle_larger_topic(executed, data_root):
    assert "Exchange" not in executed("clean_valid", data_root / "sf0.1")


@pytest.mark.parametrize("name", SLICED_PLANS)
def test_sliced_plans_scan_and_repartition_once(executed, name):
    plan = executed(name)
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"- Exchange .*REPARTITION_BY_COL", plan)) == 1
    assert not re.search("SinglePartition|Cartesian|Broadcast|Python", plan)


def test_sensor_filter_is_pushed_down_and_columns_are_pruned(executed):
    for name in ("latest_reading", "sensor_average_series", "anomaly_flags"):
        plan = executed(name, sensor=9)
        assert "EqualTo(sensor_id,9)" in plan and "kafka_timestamp" not in plan
    assert "struct<sensor_id:bigint,timestamp:timestamp_ntz>" in executed(
        "reporting_gaps"
    )


def test_alert_threshold_filters_are_pushed_down(executed):
    pushed_filters = executed("recent_alerts").partition("PushedFilters")[2]
    assert (
        "GreaterThan(co2,1500)" in pushed_filters
        and "LessThan(temperature,17.0)" in pushed_filters
    )


def test_top_n_limits_are_applied_per_partition_first(executed):
    assert "TakeOrderedAndProject" in executed("recent_alerts")
    assert re.search(r"WindowGroupLimit .*Partial", executed("top_alerting_sensors"))


def test_deduplication_partially_aggregates_before_shuffle(executed):
    assert re.search(r"Exchange .*\n.*partial_min", executed("dedup_readings"))


def test_duplicate_conflicts_aggregate_only_after_repartition_by_size(
    executed, data_root, monkeypatch
):
    monkeypatch.setattr("roomtide.operators.balanced.ROWS_PER_TASK", 20)
    plan = executed("duplicate_conflicts", data_root / "sf0.001")
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan) == ["200"]
    assert "Aggregate" not in plan.partition("Exchange")[2]


def test_batch_boundary_audit_shuffles_once_before_explode_and_sorts_once(executed):
    plan = executed("batch_boundary_audit")
    assert plan.count("- Exchange ") == 1 and plan.count(" Sort [") == 1
    assert "explode" not in plan.partition("- Exchange ")[2]


def test_rolling_averages_add_columns_only_after_shuffle_and_sort(executed):
    plan = executed("rolling_averages")
    assert plan.count("FileScan") == 1 and plan.count("- Exchange ") == 2
    assert "enters" not in plan.partition("- Exchange ")[2]
    assert "CASE WHEN enters" not in plan.partition(" Sort [")[2]
