"""Curate validated readings into metrics: deduplicate, forward-fill nulls and flag jumps."""

import operator
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.shapes import quoted
from roomtide.functions.times import time_literal
from roomtide.operators.series import (
    WindowFrame,
    apply_series_functions,
    previous_non_null,
)
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.schemas import DELTA_COLUMNS, ANOMALY_COLUMNS, MEASURES, READING_SCHEMA

DELTA_DECIMALS = 2
MAX_INT = 2**31 - 1


def dedup_sort_key(*tie_breakers: Column | str) -> Column:
    """Build a sort key struct whose minimum is the preferred record among duplicates.

    Records are ordered by fewest null measures, then by ascending measure values, nulls last.
    """
    null_flags = {measure: F.isnull(measure).cast("int") for measure in MEASURES}
    fields = [reduce(operator.add, null_flags.values()).alias("_missing")]
    for measure in MEASURES:
        fields += [null_flags[measure].alias(f"_no_{measure}"), measure]
    return F.struct(*fields, *tie_breakers)


def deduplicate(
    readings: DataFrame,
    keys: Sequence[str] = ("sensor_id",),
    short: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Deterministically keep the preferred record per series and timestamp, with all its columns.

    ``aggregates`` are computed over all duplicates. Partial aggregation runs before the shuffle,
    so a reading costs at most one row per input task, no matter how often it was resent.
    """
    # Group by timestamp first: this is a sort aggregate, and high-cardinality values sort fastest.
    # Series that fit in one task use the forward-fill sort order instead, avoiding a second sort.
    dedup_keys = [*keys, "timestamp"] if short else ["timestamp", *keys]
    columns = [name for name in readings.columns if name not in aggregates]
    extra_columns = [
        quoted(name) for name in columns if name not in (*dedup_keys, *MEASURES)
    ]
    deduped_df = readings.groupBy(*dedup_keys).agg(
        F.min(dedup_sort_key(*extra_columns)).alias("_best"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    output_columns = (
        name if name in dedup_keys else f"_best.{quoted(name)}" for name in columns
    )
    return deduped_df.select(*output_columns, *aggregates)


def deduplicate_readings(readings: DataFrame, **aggregates: Column) -> DataFrame:
    """Select the five reading columns and apply ``deduplicate``."""
    return deduplicate(readings.select(*READING_SCHEMA), **aggregates)


def last_values() -> list[Column]:
    """Return aggregates for the latest timestamp and non-null measures of deduplicated readings."""
    timestamp = F.col("timestamp")
    return [
        F.max(timestamp).alias("timestamp"),
        *(
            F.max_by(name, F.when(F.isnotnull(name), timestamp)).alias(name)
            for name in MEASURES
        ),
    ]


def forward_fill(
    deduped_readings: DataFrame, keys: Sequence[str] = ("sensor_id",)
) -> DataFrame:
    """Fill null measures with the series' previous non-null value, with no lookback limit."""
    return _forward_fill_measures(deduped_readings, keys).select(
        *map(quoted, deduped_readings.columns)
    )


def fill_with_deltas(
    deduped_readings: DataFrame,
    keys: Sequence[str] = ("sensor_id",),
    short: bool = False,
) -> DataFrame:
    """Forward-fill and add each measure's absolute change from the previous row (0 if filled).

    The previous row's filled value is the last non-null value, so both steps share one window.
    Set ``short`` if every series fits in one task, to skip slicing and preserve partitioning.
    """
    deltas = []
    for measure in MEASURES:
        value = F.col(measure)
        previous_value = F.col(f"_last_{measure}")
        if READING_SCHEMA[measure] == "int":
            # The difference between unvalidated values can overflow an int.
            delta = F.abs(value.cast("bigint") - previous_value)
            delta = F.when(delta > MAX_INT, MAX_INT).otherwise(delta).cast("int")
        else:
            delta = rounded_abs_diff(value, previous_value)
        deltas.append(delta.alias(DELTA_COLUMNS[measure]))
    return _forward_fill_measures(deduped_readings, keys, short).select(
        *map(quoted, deduped_readings.columns), *deltas
    )


def rounded_abs_diff(value: Column, other: Column) -> Column:
    """Return the absolute difference, rounded to the precision used for jump detection."""
    return F.round(F.abs(value - other), DELTA_DECIMALS)


def flag_jumps(
    readings_with_deltas: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag deltas above their thresholds. Nulls propagate, and ``anomaly`` is a three-valued OR."""
    flags = {
        ANOMALY_COLUMNS[name]: F.col(DELTA_COLUMNS[name]) > rules.jump_limits[name]
        for name in MEASURES
    }
    return readings_with_deltas.withColumns(
        {**flags, "anomaly": reduce(operator.or_, flags.values())}
    )


def fill_and_flag(
    deduped_readings: DataFrame,
    rules: Rules = DEFAULT_RULES,
    keys: Sequence[str] = ("sensor_id",),
    short: bool = False,
) -> DataFrame:
    """Forward-fill and flag jumps in readings that are already deduplicated."""
    return flag_jumps(fill_with_deltas(deduped_readings, keys, short), rules)


def curate(
    readings: DataFrame,
    rules: Rules = DEFAULT_RULES,
    keys: Sequence[str] = ("sensor_id",),
    short: bool = False,
) -> DataFrame:
    """Deduplicate, forward-fill null measures and flag jumps. Extra columns pass through.

    With ``short`` (every series fits in one task), input partitioned by one of the keys needs
    no shuffle.
    """
    return fill_and_flag(deduplicate(readings, keys, short), rules, keys, short)


def add_ingest_timestamp(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add the processing time as ``ingest_ts``. Pass ``now`` to share a timestamp across outputs."""
    return df.withColumn("ingest_ts", time_literal(now) if now else F.localtimestamp())


def _forward_fill_measures(
    deduped_readings: DataFrame, keys: Sequence[str], short: bool = False
) -> DataFrame:
    filled_values = {
        measure: F.coalesce(measure, f"_last_{measure}") for measure in MEASURES
    }
    if short:
        preceding_window = WindowFrame.BEFORE.window(keys, "timestamp")
        previous_values = {
            f"_last_{name}": F.last(name, ignorenulls=True).over(preceding_window)
            for name in MEASURES
        }
        return deduped_readings.withColumns(previous_values).withColumns(filled_values)
    previous_values = {
        f"_last_{measure}": previous_non_null(F.col(measure)) for measure in MEASURES
    }
    return apply_series_functions(deduped_readings, previous_values, keys).withColumns(
        filled_values
    )
