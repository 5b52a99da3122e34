"""Throttle alerts so that notifications per sensor and reason are at least one cooldown apart.

Each notification determines when the next is allowed, so selection is sequential, but one sensor
may raise a third of all alerts. To handle this skew, alerts are bucketed into cooldown-length
slots, each yielding at most one notification. The sequential scan reads only each slot's count
and its first ``lookahead`` alerts. If a cooldown expires among a slot's remaining alerts, the
scan halts and the next pass resumes with slots aligned to that expiry time. The scan also halts
after ``span`` alerts, so that a large backlog is never collected into a single row.
The result is exact for any ``lookahead`` and ``span``; larger values only reduce the pass count.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.shapes import build_struct
from roomtide.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    floor_div,
    from_micros,
    to_micros,
)
from roomtide.operators.balanced import lookup_join
from roomtide.operators.series import WindowFrame
from roomtide.workspace import materialize

COOLDOWN_KEY = ["sensor_id", "alert_reason"]
SLOT_KEY = [*COOLDOWN_KEY, "slot"]

# Up to this many rows per group, Spark applies the window group limit before the shuffle.
LOOKAHEAD = 1000
SPAN = 16_000
# Each slot counts as at least this many alerts, which also bounds the notifications per scan.
SLOT_WEIGHT = 50
NO_COOLDOWN = -(2**62)
NOTIFICATIONS_TYPE = (
    "array<struct<message_id: bigint, at: bigint, suppressed_before: bigint>>"
)


def empty_cooldown_state(alerts: DataFrame) -> DataFrame:
    """Return an empty state table of cooldown expiry and suppressed count per sensor and reason."""
    state = build_struct(wait_until=NO_COOLDOWN, suppressed=F.lit(0).cast("bigint"))
    return (
        alerts.select(*COOLDOWN_KEY, state.alias("state"))
        .select(*COOLDOWN_KEY, "state.*")
        .limit(0)
    )


def apply_cooldown(
    alerts: DataFrame,
    cooldown_state: DataFrame,
    work_dir: str,
    cooldown_seconds: int = HOUR,
    lookahead: int = LOOKAHEAD,
    span: int = SPAN,
) -> tuple[DataFrame, DataFrame]:
    """Throttle ``alerts`` given ``cooldown_state`` and return the notifications and updated state.

    Alerts are processed in order of ``arrived_at`` and ``message_id``. Both results are backed by
    tables materialized under ``work_dir``.
    """
    cooldown_micros = cooldown_seconds * MICROS_PER_SECOND
    alerts = alerts.select(
        *COOLDOWN_KEY, to_micros("arrived_at").alias("at"), "message_id"
    )
    epoch_slot = floor_div(F.col("at"), cooldown_micros)
    pending_df = alerts.withColumn("slot", epoch_slot)
    notification_dfs = []
    while True:
        scanned_df = materialize(
            _scan_slots(
                _build_slots(pending_df, lookahead, span),
                cooldown_state,
                cooldown_micros,
            ),
            work_dir,
        )
        notification_dfs.append(scanned_df.select(*COOLDOWN_KEY, F.inline("sent")))
        cooldown_state = scanned_df.select(*COOLDOWN_KEY, "wait_until", "suppressed")
        halted_df = scanned_df.filter(F.isnotnull("halted_at")).select(
            *COOLDOWN_KEY, "halted_at", "wait_until"
        )
        if halted_df.isEmpty():
            break
        is_unprocessed = F.col("at") >= F.col("halted_at")
        remaining_df = lookup_join(
            pending_df, halted_df, COOLDOWN_KEY, epoch_slot
        ).filter(is_unprocessed)
        slot = floor_div(F.col("at") - F.col("wait_until"), cooldown_micros).alias(
            "slot"
        )
        pending_df = materialize(remaining_df.select(*alerts.columns, slot), work_dir)
    notifications_df = reduce(DataFrame.unionByName, notification_dfs).select(
        "message_id",
        "alert_reason",
        "sensor_id",
        from_micros("at").alias("notified_at"),
        "suppressed_before",
    )
    return notifications_df, cooldown_state


def _build_slots(alerts: DataFrame, lookahead: int, span: int) -> DataFrame:
    """Collect each key's earliest slots up to ``span``, plus the next slot flagged as ``beyond``."""
    row_number = F.row_number().over(
        Window.partitionBy(*SLOT_KEY).orderBy("at", "message_id")
    )
    first_alerts_df = (
        alerts.withColumn("position", row_number)
        .filter(F.col("position") <= lookahead)
        .groupBy(*SLOT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("at", "message_id"))).alias("head"))
    )
    slot_stats_df = alerts.groupBy(*SLOT_KEY).agg(
        F.count("*").alias("total"), F.max("at").alias("last_at")
    )
    preceding_window = WindowFrame.BEFORE.window(COOLDOWN_KEY, "slot")
    weight_before = F.sum(F.greatest(F.size("head"), F.lit(SLOT_WEIGHT))).over(
        preceding_window
    )
    slot = F.struct("slot", "total", "last_at", "head", "beyond")
    return (
        first_alerts_df.join(slot_stats_df, SLOT_KEY)
        .withColumn("beyond", F.zeroifnull(weight_before) >= span)
        .withColumn("further", F.count_if("beyond").over(preceding_window))
        .filter(F.col("further") == 0)
        .groupBy(*COOLDOWN_KEY)
        .agg(F.sort_array(F.collect_list(slot)).alias("slots"))
    )


def _scan_slots(
    slots: DataFrame, cooldown_state: DataFrame, cooldown_micros: int
) -> DataFrame:
    def process_slot(state: Column, slot: Column) -> Column:
        num_suppressed = F.size(
            F.filter(slot["head"], lambda alert: alert["at"] < state["wait_until"])
        )
        first_eligible = F.get(slot["head"], num_suppressed)
        notification = build_struct(
            message_id=first_eligible["message_id"],
            at=first_eligible["at"],
            suppressed_before=state["suppressed"] + num_suppressed,
        )
        notified_state = build_struct(
            wait_until=first_eligible["at"] + cooldown_micros,
            suppressed=slot["total"] - num_suppressed - 1,
            halted_at=state["halted_at"],
            sent=F.concat(state["sent"], F.array(notification)),
        )
        suppressed_state = state.withField(
            "suppressed", state["suppressed"] + slot["total"]
        )
        return (
            F.when(state["halted_at"].isNotNull(), state)
            .when(
                ~slot["beyond"] & (slot["last_at"] < state["wait_until"]),
                suppressed_state,
            )
            .when(~slot["beyond"] & first_eligible.isNotNull(), notified_state)
            .otherwise(state.withField("halted_at", slot["head"][0]["at"]))
        )

    initial_state = build_struct(
        wait_until=F.coalesce("wait_until", F.lit(NO_COOLDOWN)),
        suppressed=F.zeroifnull("suppressed"),
        halted_at=F.lit(None).cast("bigint"),
        sent=F.array().cast(NOTIFICATIONS_TYPE),
    )
    final_state = F.coalesce(
        F.aggregate("slots", initial_state, process_slot), initial_state
    )
    return (
        slots.join(cooldown_state, COOLDOWN_KEY, "full")
        .select(*COOLDOWN_KEY, final_state.alias("end"))
        .select(*COOLDOWN_KEY, "end.*")
    )
