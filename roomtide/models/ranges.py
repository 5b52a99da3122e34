"""Estimate each sensor's normal operating range by sigma clipping.

For most sensors, readings are shuffled once and a single task runs every pass. Sensors with too
many rows for one task (hot keys) are clipped on distributed histograms that store the count
(``n``) of each ``value``. Hot keys are few, so each pass broadcasts their bounds to avoid
shuffling the histograms.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtide.functions.shapes import as_double, explode_measures
from roomtide.operators.balanced import (
    repartition_by_size,
    lookup_join,
    salt,
    split_off_busy_keys,
)
from roomtide.schemas import MEASURES
from roomtide.shipping import ship_library
from roomtide.workspace import materialize

SERIES_KEY = ["sensor_id", "measure"]


def compute_normal_ranges(
    readings: DataFrame, num_sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute the normal range of each sensor and measure by iterative sigma clipping."""
    # Add a tolerance so values exactly at the threshold are kept despite floating-point error.
    num_sigmas *= 1 + 1e-10
    values_df = readings.select(
        "sensor_id", *(as_double(name).alias(name) for name in MEASURES)
    )
    regular_df, row_count, hot_df = split_off_busy_keys(
        values_df.dropna(subset="sensor_id"), "sensor_id"
    )
    ranges_df = _sigma_clip_by_sensor(
        repartition_by_size(regular_df, row_count, ["sensor_id"]),
        num_sigmas,
        max_passes,
    )
    if hot_df is None:
        return ranges_df
    return ranges_df.unionByName(_sigma_clip_histograms(hot_df, num_sigmas, max_passes))


def _sigma_clip_by_sensor(
    readings: DataFrame, num_sigmas: float, max_passes: int
) -> DataFrame:
    ship_library(readings.sparkSession)
    schema = StructType.fromDDL(
        f"sensor_id {dict(readings.dtypes)['sensor_id']}, measure string, kept bigint,"
        " removed bigint, normal_low double, normal_high double, normal_mean double"
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_sensor_ranges(sensor_table: pa.Table) -> pa.Table:
        rows = []
        for measure in MEASURES:
            values = sensor_table[measure].drop_null().to_numpy()
            if len(values):
                inliers = _sigma_clip(values, num_sigmas, max_passes)
                range_stats = (
                    (inliers[0], inliers[-1], inliers.mean())
                    if len(inliers)
                    else (None,) * 3
                )
                counts = len(inliers), len(values) - len(inliers)
                rows.append(
                    (
                        sensor_table["sensor_id"][0].as_py(),
                        measure,
                        *counts,
                        *range_stats,
                    )
                )
        return pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )

    return readings.groupBy("sensor_id").applyInArrow(compute_sensor_ranges, schema)


def _sigma_clip(values: np.ndarray, num_sigmas: float, max_passes: int) -> np.ndarray:
    """Return the values that remain after sigma clipping, in ascending order."""
    values = np.sort(values)
    for _ in range(max_passes):
        if not len(values) or values[0] == values[-1]:
            break
        is_outlier = np.abs(values - values.mean()) > num_sigmas * values.std(ddof=1)
        if not is_outlier.any():
            break
        values = values[~is_outlier]
    return values


def _sigma_clip_histograms(
    readings: DataFrame, num_sigmas: float, max_passes: int
) -> DataFrame:
    histogram_df = materialize(
        readings.select("sensor_id", explode_measures(value=as_double))
        .where(F.isnotnull("value"))
        .groupBy(*SERIES_KEY, "value")
        .agg(F.count("*").alias("n"))
    )
    value = F.col("value")
    n = F.col("n")
    mean = F.col("normal_mean")
    ranges_df = histogram_df.groupBy(*SERIES_KEY).agg(
        F.sum(n).alias("kept"),
        F.min(value).alias("normal_low"),
        F.max(value).alias("normal_high"),
        (F.sum(n * value) / F.sum(n)).alias("normal_mean"),
        F.lit(float("inf")).alias("reach"),
    )
    ranges_df = materialize(ranges_df)
    low = F.col("normal_low")
    high = F.col("normal_high")
    is_inlier = value.between(low, high) & (
        (F.abs(value - mean) <= F.col("reach")) | (low == high)
    )
    # Compute moments about the previous mean for numerical stability.
    moments = (n * (value - mean) ** power for power in range(3))
    inlier_count, deviation_sum, sum_of_squares = (
        F.sum(F.when(is_inlier, moment)) for moment in moments
    )
    variance = F.greatest(
        F.try_divide(
            sum_of_squares - deviation_sum**2 / inlier_count, inlier_count - 1
        ),
        F.lit(0.0),
    )
    # The clipping threshold (`reach`) starts at infinity, so iteration 0 only computes statistics.
    for iteration in range(max_passes + 1):
        ranges_df = materialize(
            lookup_join(histogram_df, ranges_df, SERIES_KEY, salt("value"))
            .groupBy(*SERIES_KEY)
            .agg(
                F.sum(F.when(is_inlier, n)).alias("kept"),
                F.sum(F.when(is_inlier, 0).otherwise(n)).alias("removed"),
                F.min(F.when(is_inlier, value)).alias("normal_low"),
                F.max(F.when(is_inlier, value)).alias("normal_high"),
                (F.max(mean) + deviation_sum / inlier_count).alias("normal_mean"),
                (num_sigmas * F.sqrt(variance)).alias("reach"),
                (inlier_count < F.max("kept")).alias("shrank"),
            )
        )
        if iteration and ranges_df.where("shrank").isEmpty():
            break
    return ranges_df.drop("reach", "shrank")
