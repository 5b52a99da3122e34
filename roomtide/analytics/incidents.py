"""Alert intervals: episodes, incidents and time in breach of a threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.shapes import as_double, build_struct, explode_structs
from roomtide.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    floor_div,
    period_number,
    seconds_between,
    to_micros,
)
from roomtide.operators.alerting import alert_bitmask
from roomtide.operators.series import (
    SLICE_COLUMNS,
    WindowFrame,
    apply_series_functions,
    next_non_null,
    slice_series,
)
from roomtide.rules import DEFAULT_RULES, Rules


def find_alert_episodes(deduped: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find runs of consecutive readings with the same alert, with their worst value and end time.

    Readings where the rule's measure is null are skipped, and time gaps do not end a run.
    """
    # A run that starts and clears within one slice is complete and gets its own window partition,
    # so at most two partial episodes per slice need merging in the sensor's shared partition.
    completed_run_start = F.when(
        (F.col("all_clears") > 0) & F.isnotnull("cleared_at"), F.col("position")
    )
    partition_cols = ["sensor_id", "rule", "finished"]
    episodes = (
        _find_partial_episodes(deduped, rules)
        .withColumn("finished", completed_run_start)
        .withColumn(
            "episode",
            F.count("cleared_at").over(
                WindowFrame.BEFORE.window(partition_cols, "position")
            ),
        )
        .groupBy(*partition_cols, "episode")
        .agg(
            F.min("position").alias("started_at"),
            F.max("last_alert_at").alias("last_alert_at"),
            F.max("cleared_at").alias("cleared_at"),
            F.sum("reading_count").alias("reading_count"),
            F.max("severity").alias("severity"),
        )
    )
    reason = F.lit([rule.reason for rule in rules.alerts])[F.col("rule")]
    sign = F.lit([rule.sign for rule in rules.alerts])[F.col("rule")]
    return episodes.filter(F.col("reading_count") > 0).select(
        "sensor_id",
        reason.alias("alert_reason"),
        "started_at",
        "last_alert_at",
        "cleared_at",
        "reading_count",
        (sign * F.col("severity")).alias("worst_value"),
    )


def _find_partial_episodes(deduped: DataFrame, rules: Rules) -> DataFrame:
    """Summarize each alert run (possibly empty) and its clearing reading per slice and rule."""
    preceding_window = WindowFrame.BEFORE.window(SLICE_COLUMNS, "timestamp")
    rule_states = {
        f"rule_{index}": build_struct(
            rule=index,
            fires=rule.fires(),
            fired_before=F.last(rule.fires(), ignorenulls=True).over(preceding_window),
            all_clears=F.count_if(~rule.fires()).over(preceding_window),
            severity=as_double(rule.measure) * rule.sign,
        )
        for index, rule in enumerate(rules.alerts)
    }
    fires = F.col("fires")
    event_time = F.col("timestamp")
    may_clear = ~fires & F.coalesce("fired_before", F.lit(True))
    return (
        slice_series(deduped)
        .withColumns(rule_states)
        .select(
            *SLICE_COLUMNS,
            "sensor_id",
            event_time,
            explode_structs(map(F.col, rule_states)),
        )
        .filter(fires | may_clear)
        .groupBy(*SLICE_COLUMNS, "sensor_id", "rule", "all_clears")
        .agg(
            F.min(event_time).alias("position"),
            F.max(F.when(fires, event_time)).alias("last_alert_at"),
            F.max(F.when(~fires, event_time)).alias("cleared_at"),
            F.count_if(fires).alias("reading_count"),
            F.max(F.when(fires, F.col("severity"))).alias("severity"),
        )
    )


def time_in_breach(
    deduped: DataFrame, rules: Rules = DEFAULT_RULES, max_hold_seconds: int = HOUR
) -> DataFrame:
    """Return the seconds in breach and total seconds observed per sensor, date and alert reason.

    Each reading is carried forward until the sensor's next one, for at most ``max_hold_seconds``,
    so the results do not depend on reporting frequency.
    """
    day_micros = DAY * MICROS_PER_SECOND
    start = F.col("start")
    end = F.col("end")
    day = F.col("day")
    overlap_micros = F.least(end, (day + 1) * day_micros) - F.greatest(
        start, day * day_micros
    )
    with_start = deduped.withColumn("start", to_micros("timestamp"))
    daily_intervals = (
        apply_series_functions(with_start, {"next_start": next_non_null(start)})
        .filter(F.isnotnull("next_start"))
        .withColumn(
            "end", F.least("next_start", start + max_hold_seconds * MICROS_PER_SECOND)
        )
        .withColumn(
            "day",
            F.explode(
                F.sequence(floor_div(start, day_micros), floor_div(end, day_micros))
            ),
        )
        .withColumn("held", overlap_micros)
    )

    def sum_seconds_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("held"))) / MICROS_PER_SECOND

    totals = {
        f"rule_{index}": build_struct(
            alert_reason=rule.reason,
            breach_seconds=sum_seconds_if(rule.fires()),
            observed_seconds=sum_seconds_if(F.isnotnull(rule.measure)),
        )
        for index, rule in enumerate(rules.alerts)
    }
    return (
        daily_intervals.groupBy(
            "sensor_id", F.date_from_unix_date(day.cast("int")).alias("breach_date")
        )
        .agg(*(total.alias(name) for name, total in totals.items()))
        .select("sensor_id", "breach_date", explode_structs(map(F.col, totals)))
        .filter(F.col("breach_seconds") > 0)
    )


def aggregate_alert_bursts(
    readings: DataFrame, max_gap_seconds: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate alerts per sensor and ``max_gap_seconds`` period, which cannot span two incidents."""
    bitmask = F.col("reason_bits")
    return (
        readings.withColumn("reason_bits", alert_bitmask(rules))
        .filter(bitmask != 0)
        .groupBy(
            "sensor_id", period_number("timestamp", max_gap_seconds).alias("period")
        )
        .agg(
            F.min("timestamp").alias("first_alert_at"),
            F.max("timestamp").alias("last_alert_at"),
            F.sum(F.bit_count(bitmask)).alias("alerts"),
            F.bit_or(bitmask).alias("reason_bits"),
        )
        .drop("period")
    )


def merge_incidents(intervals: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Merge bursts and existing incidents that overlap or are at most ``max_gap_seconds`` apart."""
    order_cols = ("first_alert_at", "last_alert_at")
    previous_end = F.max("last_alert_at").over(
        WindowFrame.BEFORE.window(["sensor_id"], *order_cols)
    )
    starts_incident = seconds_between(previous_end, "first_alert_at") > max_gap_seconds
    return (
        intervals.withColumn("opens", starts_incident)
        .withColumn(
            "incident",
            F.count_if("opens").over(
                WindowFrame.UP_TO.window(["sensor_id"], *order_cols)
            ),
        )
        .groupBy("sensor_id", "incident")
        .agg(
            F.min("first_alert_at").alias("first_alert_at"),
            F.max("last_alert_at").alias("last_alert_at"),
            F.sum("alerts").alias("alerts"),
            F.bit_count(F.bit_or("reason_bits")).alias("reason_count"),
            F.bit_or("reason_bits").alias("reason_bits"),
        )
        .drop("incident")
    )
