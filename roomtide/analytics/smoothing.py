"""Exponential smoothing over full sensor histories, using cumulative sums instead of iteration.

With decay d = 1 - alpha, the recurrence s <- alpha x + d s has the closed form
d^k (s_0 + sum of alpha x_j d^-j) after k values. The factors d^-j would overflow, so slices are
split into blocks short enough to keep them finite, and each block's initial level s_0 is computed
from a sum over earlier blocks.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.times import floor_div
from roomtide.operators.series import SLICE_COLUMNS, WindowFrame, slice_series
from roomtide.schemas import MEASURES, READING_KEY, MEASURE_SUFFIXES

# Fraction of a value's weight remaining after one full block, far below double precision.
BLOCK_DECAY = 1e-100
BLOCK_KEY = [*SLICE_COLUMNS, "block"]


def apply_exponential_smoothing(
    deduped_readings: DataFrame, alpha: float = 0.2
) -> DataFrame:
    """Smooth each measure with smoothing factor ``alpha``. Nulls leave the level unchanged."""
    if not 0 < alpha < 1:
        raise ValueError("weight must lie strictly between 0 and 1")
    decay = 1 - alpha
    block_size = int(math.log(BLOCK_DECAY, decay))

    block_window = WindowFrame.UP_TO.window(BLOCK_KEY, "timestamp")
    position = F.count("*").over(WindowFrame.BEFORE.window(SLICE_COLUMNS, "timestamp"))
    rows = (
        slice_series(deduped_readings)
        .withColumn("position", position)
        .withColumn("block", floor_div(F.col("position"), block_size))
        .withColumns(
            {f"steps_{name}": F.count(name).over(block_window) for name in MEASURES}
        )
    )
    block_aggs = []
    running_columns = {}
    smoothed_columns = []
    for name in MEASURES:
        steps = F.col(f"steps_{name}")
        weighted_sum = F.sum(alpha * F.col(name) * F.pow(decay, -steps))
        first_value = F.max(F.when(steps == 1, F.col(name)))
        block_aggs += [
            F.count(name).alias(f"steps_{name}"),
            weighted_sum.alias(f"terms_{name}"),
            first_value.alias(f"first_{name}"),
        ]
        running_columns |= {
            f"terms_{name}": weighted_sum.over(block_window),
            f"first_{name}": first_value.over(block_window),
        }
        # Initialize each series with its first value, so the first smoothed value equals it.
        initial_level = F.coalesce(f"opening_{name}", f"first_{name}")
        level = (initial_level + F.zeroifnull(f"terms_{name}")) * F.pow(decay, steps)
        smoothed_columns.append(level.alias(f"smooth_{MEASURE_SUFFIXES[name]}"))

    blocks = rows.groupBy(*BLOCK_KEY, "sensor_id").agg(
        F.min("timestamp").alias("start"), *block_aggs
    )
    initial_levels = _compute_initial_levels(blocks, decay, block_size)
    return (
        rows.withColumns(running_columns)
        .join(initial_levels, BLOCK_KEY, "left")
        .select(*READING_KEY, *smoothed_columns)
    )


def _compute_initial_levels(
    blocks: DataFrame, decay: float, block_size: int
) -> DataFrame:
    """Return the smoothed levels just before each block, or null before a series' first value.

    Blocks are grouped into eras of ``block_size`` values. Each level is a decayed sum over only
    the current and previous era, because older values have a weight below ``BLOCK_DECAY``.
    """
    cumulative_window = WindowFrame.UP_TO.window(["sensor_id"], "start")

    def compute_final_level(name: str) -> Column:
        steps = F.col(f"steps_{name}")
        cumulative_count = F.col(f"seen_{name}")
        era_column = f"era_{name}"
        seed_value = F.when(
            cumulative_count == steps, F.col(f"first_{name}")
        ).otherwise(0)
        era_offset = cumulative_count % block_size
        weighted_sum = F.sum(
            (seed_value + F.col(f"terms_{name}")) * F.pow(decay, steps - era_offset)
        )
        current_era_sum = weighted_sum.over(
            WindowFrame.UP_TO.window(["sensor_id", era_column], "start")
        )
        previous_era_sum = weighted_sum.over(
            Window.partitionBy("sensor_id").orderBy(era_column).rangeBetween(-1, -1)
        )
        return (
            current_era_sum + F.zeroifnull(previous_era_sum) * decay**block_size
        ) * F.pow(decay, era_offset)

    sensor_window = Window.partitionBy("sensor_id").orderBy("start")
    cumulative_counts = {
        f"seen_{name}": F.sum(f"steps_{name}").over(cumulative_window)
        for name in MEASURES
    }
    eras = {
        f"era_{name}": floor_div(F.col(f"seen_{name}"), block_size) for name in MEASURES
    }
    final_levels = {f"closing_{name}": compute_final_level(name) for name in MEASURES}
    initial_levels = {
        f"opening_{name}": F.lag(f"closing_{name}").over(sensor_window)
        for name in MEASURES
    }
    for columns in (cumulative_counts, eras, final_levels, initial_levels):
        blocks = blocks.withColumns(columns)
    return blocks.select(*BLOCK_KEY, *initial_levels)
