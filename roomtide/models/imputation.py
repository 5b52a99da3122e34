"""Impute humidity from neighbouring readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.times import DateLike, seconds_between, time_literal
from roomtide.models.linear import fit_correction
from roomtide.operators.series import (
    SLICE_COLUMNS,
    apply_across_slices,
    next_non_null,
    next_slice_aggregate,
    previous_slice_aggregate,
    previous_non_null,
    slice_series,
)
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.schemas import READING_KEY
from roomtide.workspace import materialize

NEIGHBOUR_ROWS = 4


def estimate_humidity(
    deduplicated: DataFrame, train_until: DateLike, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the estimated and forward-filled humidity for readings from ``train_until`` on.

    Forward filling propagates spikes. The estimate instead uses a baseline, the median of the
    previous value, the next value and the adjacent hours' mean, and adds a learned fraction of each
    neighbour's deviation from it. The reading's own humidity is never an input, so rows that have
    one can be used to evaluate the estimate.
    """
    humidity = F.col("humidity")
    measured_at = F.when(humidity.isNotNull(), F.col("timestamp"))
    slice_window = Window.partitionBy(*SLICE_COLUMNS).orderBy("timestamp")
    sliced = slice_series(deduplicated.select(*READING_KEY, humidity)).withColumns(
        {
            "rows_before": F.avg(humidity).over(
                slice_window.rowsBetween(-NEIGHBOUR_ROWS, -1)
            ),
            "rows_after": F.avg(humidity).over(
                slice_window.rowsBetween(1, NEIGHBOUR_ROWS)
            ),
        }
    )
    with_neighbours = apply_across_slices(
        sliced,
        {
            "carried_humidity": previous_non_null(humidity),
            "carried_from": previous_non_null(measured_at),
            "next_humidity": next_non_null(humidity),
            "next_at": next_non_null(measured_at),
            "hour_before": previous_slice_aggregate(_trimmed_mean(humidity)),
            "hour_after": next_slice_aggregate(_trimmed_mean(humidity)),
            "hour_after_ends": next_slice_aggregate(F.max(measured_at)),
        },
    )

    prev_value = F.col("carried_humidity")
    next_value = F.coalesce("next_humidity", prev_value)
    adjacent_mean = F.coalesce(
        (F.col("hour_before") + F.col("hour_after")) / 2,
        "hour_before",
        "hour_after",
        prev_value,
    )
    gap_seconds = seconds_between("carried_from", "next_at")
    gap_fraction = seconds_between("carried_from", "timestamp") / gap_seconds

    def deviation(neighbour: Column) -> Column:
        """Return a neighbour's difference from the baseline, or 0 if it exceeds the jump limit."""
        difference = neighbour - F.col("level")
        return F.when(
            F.abs(difference) <= rules.jump_limits["humidity"], difference
        ).otherwise(0.0)

    features = {
        "midpoint": deviation(prev_value) + deviation(next_value),
        "slope": (deviation(next_value) - deviation(prev_value))
        * F.zeroifnull(gap_fraction - 0.5),
        "nearby": F.tanh(deviation((F.col("rows_before") + F.col("rows_after")) / 2)),
        "hours": F.tanh(deviation(adjacent_mean)),
    }
    features_df = materialize(
        with_neighbours.filter(prev_value.isNotNull())
        .withColumn(
            "level",
            _clamp(
                adjacent_mean,
                F.least(prev_value, next_value),
                F.greatest(prev_value, next_value),
            ),
        )
        .withColumns(features)
        .select(
            *READING_KEY, humidity, prev_value, "level", "hour_after_ends", *features
        )
    )
    cutoff = time_literal(train_until)
    # Features use the next hour with humidity data, which must precede the cutoff to avoid leakage.
    train_df = features_df.filter(
        humidity.isNotNull() & (F.col("hour_after_ends") < cutoff)
    )
    estimate = F.col("level") + fit_correction(
        train_df, list(features), humidity - F.col("level")
    )
    bounds = (F.lit(float(bound)) for bound in rules.valid_ranges["humidity"])
    return features_df.filter(F.col("timestamp") >= cutoff).select(
        *READING_KEY,
        humidity,
        prev_value,
        _clamp(estimate, *bounds).alias("estimated_humidity")
    )


def _trimmed_mean(value: Column) -> Column:
    """Return the mean without the min and max: nearly as robust as a median, and far cheaper."""
    # Round to integer thousandths so the sum is independent of row order.
    scaled = F.rint(value * 1000)
    count = F.count(value)
    trimmed = (F.sum(scaled) - F.min(scaled) - F.max(scaled)) / (count - 2)
    return F.when(count > 2, trimmed).otherwise(F.avg(scaled)) / 1000


def _clamp(value: Column, low: Column, high: Column) -> Column:
    return F.greatest(low, F.least(high, value))
