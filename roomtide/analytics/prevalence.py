"""Alert prevalence: counts, top alerting sensors and threshold sensitivity."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.shapes import (
    add_optimizer_barrier,
    build_struct,
    explode_structs,
)
from roomtide.functions.times import HOUR, QUARTER_HOUR, period_number, start_of_period
from roomtide.operators.alerting import alert_bitmask, has_alert, raise_alerts
from roomtide.operators.curation import deduplicate_readings, fill_and_flag
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.schemas import ANOMALY_COLUMNS

# Step size between candidate thresholds for each measure.
SWEEP_STEPS = {"temperature": 1, "humidity": 5, "co2": 250}


def top_alerting_sensors(
    readings: DataFrame, rules: Rules = DEFAULT_RULES, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` sensors by alert count, with their alert share, per date and reason."""
    group_cols = ["reading_date", "alert_reason"]
    per_sensor = add_optimizer_barrier(
        raise_alerts(readings.withColumn("reading_date", F.to_date("timestamp")), rules)
        .groupBy(*group_cols, "sensor_id")
        .agg(F.count("*").alias("alerts"))
    )
    # Compute totals outside the window so Spark can apply the rank limit before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("alerts"), "sensor_id")
    )
    top_sensors = per_sensor.withColumn("sensor_rank", rank).filter(
        F.col("sensor_rank") <= top_n
    )
    totals = per_sensor.groupBy(*group_cols).agg(F.sum("alerts").alias("total"))
    share = (F.col("alerts") / F.col("total")).alias("alert_share")
    return top_sensors.join(totals, group_cols).select(
        *group_cols, "sensor_rank", "sensor_id", "alerts", share
    )


def sweep_alert_thresholds(
    readings: DataFrame,
    rules: Rules = DEFAULT_RULES,
    step_sizes: Mapping[str, float] = SWEEP_STEPS,
    steps_per_side: int = 3,
) -> DataFrame:
    """Count alerts, sensors and sensor-hours for candidate thresholds around the current ones."""
    shifted_rules = [
        replace(rule, limit=rule.limit + shift * step_sizes[rule.measure])
        for rule in rules.alerts
        for shift in range(-steps_per_side, steps_per_side + 1)
    ]
    candidates = {
        f"candidate_{index}": rule for index, rule in enumerate(shifted_rules)
    }
    key_cols = ["alert_reason", "limit_value"]
    hourly = readings.groupBy("sensor_id", period_number("timestamp", HOUR)).agg(
        *(F.count_if(rule.fires()).alias(name) for name, rule in candidates.items())
    )
    per_sensor = (
        hourly.select(
            "sensor_id", F.posexplode(F.array(*candidates)).alias("candidate", "alerts")
        )
        .filter(F.col("alerts") > 0)
        .groupBy("candidate", "sensor_id")
        .agg(F.sum("alerts").alias("alerts"), F.count("*").alias("sensor_hours"))
    )
    totals = per_sensor.groupBy("candidate").agg(
        F.sum("alerts").alias("alerts"),
        F.count("*").alias("sensors"),
        F.sum("sensor_hours").alias("sensor_hours"),
    )
    index = F.col("id").cast("int")
    candidate_lookup = readings.sparkSession.range(
        len(candidates), numPartitions=1
    ).select(
        index.alias("candidate"),
        F.lit([rule.reason for rule in candidates.values()])[index].alias(
            "alert_reason"
        ),
        F.lit([rule.limit for rule in candidates.values()])[index].alias("limit_value"),
    )
    count_cols = ["alerts", "sensors", "sensor_hours"]
    return (
        candidate_lookup.join(totals, "candidate", "left")
        .fillna(0, count_cols)
        .select(*key_cols, *count_cols)
    )


def alert_jump_overlap(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count alerts with and without a jump in their measure, per sensor and reason.

    Alerts on duplicate rows are counted during deduplication to avoid joining them back.
    """
    rules_by_col = {f"alerts_{index}": rule for index, rule in enumerate(rules.alerts)}
    count_aggs = {name: F.count_if(rule.fires()) for name, rule in rules_by_col.items()}
    per_rule = explode_structs(
        build_struct(
            alert_reason=rule.reason,
            raised=F.col(name),
            jumped=F.col(ANOMALY_COLUMNS[rule.measure]),
        )
        for name, rule in rules_by_col.items()
    )
    alert_count = F.col("raised")
    has_jump = F.col("jumped")
    conditions = {
        "with_jump": has_jump,
        "without_jump": ~has_jump,
        "undecided": has_jump.isNull(),
    }
    return (
        fill_and_flag(deduplicate_readings(readings, **count_aggs), rules)
        .select("sensor_id", per_rule)
        .filter(alert_count > 0)
        .groupBy("sensor_id", "alert_reason")
        .agg(
            F.sum(alert_count).alias("alerts"),
            *(
                F.sum(F.when(condition, alert_count).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )


def aggregate_window_alerts(
    readings: DataFrame,
    rules: Rules = DEFAULT_RULES,
    slide_seconds: int = QUARTER_HOUR,
    slides_per_window: int = 4,
) -> DataFrame:
    """Return the bitmask of raised alerts per sliding window and reporting sensor.

    Readings are pre-aggregated per slide, so only those aggregates are exploded into windows.
    """
    slides = readings.groupBy(
        "sensor_id", period_number("timestamp", slide_seconds).alias("slide")
    ).agg(F.bit_or(alert_bitmask(rules)).alias("reason_bits"))
    window_start_slides = F.sequence(F.col("slide") - slides_per_window + 1, "slide")
    return _aggregate_by_window_and_sensor(
        slides.withColumn("first", F.explode(window_start_slides)).withColumn(
            "window_start", start_of_period(F.col("first"), slide_seconds)
        )
    )


def merge_window_alerts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two ``aggregate_window_alerts`` results into the result for their combined readings."""
    return _aggregate_by_window_and_sensor(left.unionByName(right))


def compute_count_deltas(
    existing_alerts: DataFrame, new_alerts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count newly reporting and alerting sensors per window in ``aggregate_window_alerts`` output."""
    previous_alerts = existing_alerts.withColumnRenamed("reason_bits", "before")
    added_bits = F.col("reason_bits").bitwiseAND(F.bitwise_not(F.zeroifnull("before")))
    rule_indices = range(len(rules.alerts))
    return (
        new_alerts.join(previous_alerts, ["window_start", "sensor_id"], "left")
        .groupBy("window_start")
        .agg(
            F.count_if(F.isnull("before")).alias("reporting_sensors"),
            *(
                F.count_if(has_alert(added_bits, i)).alias(f"alerting_{i}")
                for i in rule_indices
            ),
        )
    )


def merge_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum two ``compute_count_deltas`` results per window."""
    sums = (F.sum(name).alias(name) for name in left.drop("window_start").columns)
    return left.unionByName(right).groupBy("window_start").agg(*sums)


def compute_alert_shares(counts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Convert merged counts to the share of reporting sensors that alert, per window and reason."""
    per_rule = explode_structs(
        build_struct(alert_reason=rule.reason, alerting_sensors=F.col(f"alerting_{i}"))
        for i, rule in enumerate(rules.alerts)
    )
    return (
        counts.select("window_start", per_rule, "reporting_sensors")
        .filter(F.col("alerting_sensors") > 0)
        .withColumn(
            "alert_share", F.col("alerting_sensors") / F.col("reporting_sensors")
        )
    )


def _aggregate_by_window_and_sensor(df: DataFrame) -> DataFrame:
    reason_bits = F.bit_or("reason_bits").alias("reason_bits")
    return df.groupBy("window_start", "sensor_id").agg(reason_bits)
