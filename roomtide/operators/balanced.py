"""Skew-resistant joins, rankings and medians."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.shapes import add_optimizer_barrier, lookup_value
from roomtide.operators.series import WindowFrame
from roomtide.workspace import materialize

SALT_BUCKETS = 1024
AGGREGATION_BUCKETS = 64
# Broadcast threshold for lookup tables with fixed-width or short rows, about 10 MB.
BROADCAST_ROWS = 100_000
# Number of narrow rows that one task can sort or group without spilling.
ROWS_PER_TASK = 1 << 19
# Keys with more rows than this are hot keys and are never processed in a single task.
BUSY_KEY_ROWS = 1 << 18


def salt(column: str) -> Column:
    """Hash a column into a deterministic salt, for use as ``spread`` on rows with no timestamp."""
    return F.pmod(F.xxhash64(column), SALT_BUCKETS)


def repartition_by_size(rows: DataFrame, size: int, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions with the row count ``size``."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(math.ceil(size / ROWS_PER_TASK), parallelism), *keys)


def split_off_busy_keys(
    rows: DataFrame, key: str, counts: DataFrame | None = None
) -> tuple[DataFrame, int, DataFrame | None]:
    """Return the rows of keys that fit in one task, their count, and the hot-key rows or ``None``.

    Only hot keys are collected to the driver, and there is at most one per ``BUSY_KEY_ROWS`` rows.
    To avoid scanning ``rows``, pass ``counts``, whose ``count`` column sums to each key's row count.
    """
    if counts is None:
        counts = rows.select(key, F.lit(1).alias("count"))
    fits_in_task = F.col("count") <= BUSY_KEY_ROWS
    regular_count, hot_key_structs = (
        counts.groupBy(key)
        .agg(F.sum("count").alias("count"))
        .agg(
            F.sum(F.when(fits_in_task, F.col("count"))),
            F.collect_list(F.when(~fits_in_task, F.struct(key))),
        )
        .first()
    )
    if not hot_key_structs:
        return rows, regular_count or 0, None
    hot_keys = {row[key] for row in hot_key_structs}
    # Simple predicates are pushed down to the scan, which can then skip data with no hot keys.
    in_hot_keys = F.col(key).isin(hot_keys - {None})
    is_hot = (
        F.isnull(key) | in_hot_keys
        if None in hot_keys
        else F.isnotnull(key) & in_hot_keys
    )
    return rows.filter(~is_hot), regular_count or 0, rows.filter(is_hot)


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread: Column,
    how: str = "inner",
) -> DataFrame:
    """Run a salted join between skewed ``rows`` and a ``lookup`` with few rows per key.

    ``spread`` is the salt expression, such as a reading's hour. Lookup rows are replicated only
    to the salt values that occur for their key, rather than broadcast or copied to every bucket.
    """
    salted_keys = [*keys, "_piece"]
    salted_df = add_optimizer_barrier(
        rows.withColumn("_piece", spread).repartition(*salted_keys),
        untouched=salted_keys,
    )
    replicated_df = salted_df.select(*salted_keys).distinct().join(lookup, list(keys))
    return salted_df.join(replicated_df, salted_keys, how).drop("_piece")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread: Column,
    how: str = "inner",
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Broadcast-join a narrow, materialized lookup if it is small; otherwise use ``spread_join``."""
    if lookup.count() <= (
        BROADCAST_ROWS if max_broadcast_rows is None else max_broadcast_rows
    ):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return spread_join(rows, lookup, keys, spread, how)


def with_group_totals(
    rows: DataFrame,
    key: str,
    spread: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add per-key ``aggregates`` to each row, as a skew-resistant alternative to a window.

    Rows are hashed into buckets by the ``spread`` column. A single aggregation computes both the
    aggregates and a bitmask of each key's buckets, so results are replicated only to those buckets.
    Only keys whose aggregates satisfy ``having`` are returned. ``rows`` is read twice.
    """
    salted_df = rows.withColumn(
        "_lane", F.pmod(F.xxhash64(spread), AGGREGATION_BUCKETS).cast("int")
    )
    bucket_mask = F.expr("bit_or(shiftleft(1L, _lane))").alias("_lanes")
    aggregated_df = salted_df.groupBy(key).agg(
        bucket_mask, *(expr.alias(name) for name, expr in aggregates.items())
    )
    replicated_df = (
        (aggregated_df if having is None else aggregated_df.filter(having))
        .withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), F.lit(AGGREGATION_BUCKETS - 1)))
        )
        .filter(F.bit_get("_lanes", F.col("_lane")) == 1)
    )
    return salted_df.join(replicated_df, [key, "_lane"]).drop("_lane", "_lanes")


def add_global_row_number(
    rows: DataFrame, order: Sequence[str], name: str
) -> DataFrame:
    """Add a global 1-based row number for a total ordering, without a single-partition window.

    After a distributed sort, rows are numbered per partition and offset by earlier partition sizes.
    """
    sorted_df = materialize(
        rows.orderBy(*order).withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    offsets, next_row_number = {}, 1
    partition_stats = (
        sorted_df.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    row_number = F.col("_id") + lookup_value(offsets or {0: 0}, F.col("_part"))
    return sorted_df.select(*rows.columns, row_number.alias(name))


def exact_median(
    weighted_values: DataFrame, keys: Sequence[str], bin_resolution: float = 1000
) -> DataFrame:
    """Return each key's exact ``median`` of ``value``, weighted by ``weight``, and ``total`` weight.

    Spark's built-in median holds a group's values in one task's memory. This uses bin counts to
    find the bins containing the median and sorts only those. Bins are log-scaled with a relative
    width of ``1 / bin_resolution``, so even extreme values produce few bins. Inputs must be non-null.
    """
    log_value = F.signum("value") * F.log1p(F.abs("value"))
    bin_key = [*keys, "bin"]
    binned_df = (
        weighted_values.groupBy(*keys, "value")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("bin", F.floor(log_value * bin_resolution))
    )
    binned_df = add_optimizer_barrier(binned_df)

    total_weight = F.sum("weight").over(WindowFrame.ALL.window(keys, "bin"))
    weight_below = F.zeroifnull(
        F.sum("weight").over(WindowFrame.BEFORE.window(keys, "bin"))
    )
    # For total weight n, the one or two middle values have a cumulative range that includes n / 2.
    contains_median = (F.col("total") / 2).between(
        F.col("below"), F.col("below") + F.col("weight")
    )
    median_bins_df = (
        binned_df.groupBy(*bin_key)
        .agg(F.sum("weight").alias("weight"))
        .withColumns({"total": total_weight, "below": weight_below})
        .filter(contains_median)
        .drop("weight")
    )
    weight_below_in_bin = F.zeroifnull(
        F.sum("weight").over(WindowFrame.BEFORE.window(bin_key, "value"))
    )
    return (
        binned_df.join(median_bins_df, bin_key)
        .withColumn("below", F.col("below") + weight_below_in_bin)
        .filter(contains_median)
        .groupBy(*keys, "total")
        .agg(F.avg("value").alias("median"))
    )
