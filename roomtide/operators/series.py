"""Skew-resistant window functions that never process an entire time series in one task.

``Window.partitionBy("sensor_id")`` sends a sensor's entire history to one task, and one sensor
may produce a third of all readings. This module splits each series into hourly slices instead.
One window runs within each slice, a second runs over one summary row per slice, and their results
are combined. The result is exact, with no limit on lookback or lookahead.

After deduplication, a slice has at most one row per timestamp and a series has at most 8,784
summary rows per year, so both windows are bounded regardless of skew across sensors.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roomtide.functions.shapes import add_optimizer_barrier, quoted
from roomtide.functions.times import HOUR, period_number, to_micros

# The struct identifies a slice even if a key or the timestamp is null. The hash comes first
# because Spark sorts much faster when the leading column is numeric.
SLICE_COLUMNS = ("_slice_hash", "_slice")

MIN_TIME_SENTINEL = -(2**63)


class WindowFrame(Enum):
    """The window frame of a series function, relative to the current row.

    ``NEXT`` has no explicit frame and is for ``lead``; ``AFTER`` aggregates all following rows.
    """

    BEFORE = auto()
    UP_TO = auto()
    NEXT = auto()
    AFTER = auto()
    ALL = auto()

    def window(self, partition_by: Sequence[Column | str], *order: str) -> WindowSpec:
        """Build a window spec with this frame."""
        window = Window.partitionBy(*partition_by)
        if self is WindowFrame.NEXT:
            return window.orderBy(*order)
        if self is WindowFrame.AFTER:
            # Spark updates a growing frame incrementally but fully recomputes a shrinking one.
            descending_window = window.orderBy(*(F.desc(name) for name in order))
            return descending_window.rowsBetween(Window.unboundedPreceding, -1)
        frame_end = {
            WindowFrame.BEFORE: -1,
            WindowFrame.UP_TO: 0,
            WindowFrame.ALL: Window.unboundedFollowing,
        }[self]
        return window.orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)


@dataclass(frozen=True)
class SeriesFunction:
    """A window aggregate that can be computed from partial results.

    ``fold`` is applied to ``value`` within a slice and to ``summary``, the per-slice aggregate,
    across slices. ``combine`` merges the two results, in that order. Both take column names.
    """

    value: Column
    summary: Column
    fold: Callable[[str], Column]
    combine: Callable[[str, str], Column]
    reach: WindowFrame


def previous_non_null(value: Column) -> SeriesFunction:
    """Find the previous non-null value in the series."""
    summary = F.max_by(value, F.when(value.isNotNull(), F.col("_time")))
    return SeriesFunction(
        value, summary, _last_ignore_nulls, F.coalesce, WindowFrame.BEFORE
    )


def next_non_null(value: Column) -> SeriesFunction:
    """Find the next non-null value in the series."""
    summary = F.min_by(value, F.when(value.isNotNull(), F.col("_time")))
    return SeriesFunction(
        value, summary, _lead_ignore_nulls, F.coalesce, WindowFrame.NEXT
    )


def greatest_before(value: Column) -> SeriesFunction:
    """Compute the maximum over all preceding rows."""
    return SeriesFunction(value, F.max(value), F.max, F.greatest, WindowFrame.BEFORE)


def least_after(value: Column) -> SeriesFunction:
    """Compute the minimum over all following rows."""
    return SeriesFunction(value, F.min(value), F.min, F.least, WindowFrame.AFTER)


def sum_before(value: Column) -> SeriesFunction:
    """Compute the sum over all preceding rows, defaulting to 0."""
    return SeriesFunction(
        value, F.sum(value), F.sum, _add_partial_sums, WindowFrame.BEFORE
    )


def over_whole_series(
    agg_func: Callable[[Column | str], Column], value: Column
) -> SeriesFunction:
    """Compute the ``sum``, ``min`` or ``max`` over the entire series."""
    return SeriesFunction(
        value, agg_func(value), agg_func, _across_only, WindowFrame.ALL
    )


def previous_slice_aggregate(summary: Column) -> SeriesFunction:
    """Find the nearest non-null ``summary`` aggregate among the preceding slices."""
    return SeriesFunction(
        F.lit(None), summary, _last_ignore_nulls, _across_only, WindowFrame.BEFORE
    )


def next_slice_aggregate(summary: Column) -> SeriesFunction:
    """Find the nearest non-null ``summary`` aggregate among the following slices."""
    return SeriesFunction(
        F.lit(None), summary, _lead_ignore_nulls, _across_only, WindowFrame.NEXT
    )


def apply_series_functions(
    df: DataFrame,
    functions: Mapping[str, SeriesFunction],
    keys: Sequence[str] = ("sensor_id",),
    order: Sequence[str] = ("timestamp",),
) -> DataFrame:
    """Add one column per function, evaluated over each series identified by ``keys``.

    ``order`` must start with a timestamp column and be unique within a series. A null key forms
    its own series and null timestamps sort first. Rows are shuffled once, with all their columns.
    """
    return apply_across_slices(
        slice_series(df, keys, order[0]), functions, keys, order
    ).drop(*SLICE_COLUMNS)


def slice_series(
    df: DataFrame,
    keys: Sequence[str] = ("sensor_id",),
    timestamp_column: str = "timestamp",
    seconds: int = HOUR,
) -> DataFrame:
    """Add ``SLICE_COLUMNS`` and repartition by them, in one shuffle reused by all consumers."""
    slice_key = F.struct(
        *keys, period_number(timestamp_column, seconds).alias("period")
    )
    sliced_df = df.withColumns(
        dict(zip(SLICE_COLUMNS, (F.xxhash64(slice_key), slice_key)))
    )
    return add_optimizer_barrier(
        sliced_df.repartition(*SLICE_COLUMNS), untouched=SLICE_COLUMNS
    )


def apply_across_slices(
    sliced_df: DataFrame,
    functions: Mapping[str, SeriesFunction],
    keys: Sequence[str] = ("sensor_id",),
    order: Sequence[str] = ("timestamp",),
) -> DataFrame:
    """Like ``apply_series_functions``, but take ``slice_series`` output and keep it sliced."""
    series_keys = [f"_slice.{key}" for key in keys]
    frames = {function.reach for function in functions.values()}
    slice_windows = {frame: frame.window(SLICE_COLUMNS, *order) for frame in frames}
    series_windows = {
        frame: frame.window(series_keys, "_slice.period") for frame in frames
    }

    values = {}
    summaries = []
    inside_exprs = {}
    across_exprs = []
    combined_exprs = []
    for name, function in functions.items():
        inside_column = f"_inside_{name}"
        across_column = f"_across_{name}"
        values[inside_column] = function.value
        summaries.append(function.summary.alias(across_column))
        inside_exprs[inside_column] = function.fold(inside_column).over(
            slice_windows[function.reach]
        )
        across_exprs.append(
            function.fold(across_column)
            .over(series_windows[function.reach])
            .alias(across_column)
        )
        combined_exprs.append(
            function.combine(inside_column, across_column).alias(name)
        )

    across_slices_df = (
        sliced_df.withColumn(
            "_time", F.coalesce(to_micros(order[0]), F.lit(MIN_TIME_SENTINEL))
        )
        .groupBy(*SLICE_COLUMNS)
        .agg(*summaries)
        .select(*SLICE_COLUMNS, *across_exprs)
    )
    joined_df = (
        sliced_df.withColumns(values)
        .withColumns(inside_exprs)
        .join(across_slices_df, list(SLICE_COLUMNS), "left")
    )
    return joined_df.select(*map(quoted, sliced_df.columns), *combined_exprs)


def _last_ignore_nulls(name: str) -> Column:
    return F.last(name, ignorenulls=True)


def _lead_ignore_nulls(name: str) -> Column:
    # lead with IGNORE NULLS is only available in SQL. It avoids a second, descending sort.
    return F.expr(f"lead({quoted(name)}) IGNORE NULLS")


def _add_partial_sums(inside: str, across: str) -> Column:
    return F.zeroifnull(inside) + F.zeroifnull(across)


def _across_only(_inside: str, across: str) -> Column:
    return F.col(across)
