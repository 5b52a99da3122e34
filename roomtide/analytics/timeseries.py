"""Rolling averages, resampling, downsampling, forward fill and as-of joins for irregular series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.shapes import (
    as_double,
    build_struct,
    explode_measures,
    explode_structs,
)
from roomtide.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    QUARTER_HOUR,
    floor_div,
    from_micros,
    period_number,
    seconds_between,
    to_micros,
)
from roomtide.operators.arrivals import has_key
from roomtide.operators.balanced import salt, spread_join
from roomtide.operators.series import (
    SLICE_COLUMNS,
    WindowFrame,
    apply_series_functions,
    previous_non_null,
    slice_series,
)
from roomtide.schemas import AVERAGE_COLUMNS, MEASURES, MEASURE_PREFIXES, READING_KEY
from roomtide.workspace import materialize

# Larger blocks would shuffle fewer readings twice, but increase task skew for high-volume sensors.
PERIODS_PER_BLOCK = 2


def rolling_averages(
    deduped_readings: DataFrame, window_seconds: int = HOUR
) -> DataFrame:
    """Compute per-sensor averages over the ``window_seconds`` up to and including each reading.

    Spark recomputes a sliding frame for every row, which is quadratic for a high-volume sensor.
    Instead, each reading emits an entry event in its own period and an exit event at the same
    offset in the next, so cumulative sums within a period give every window total in linear time.

    Readings are repartitioned into blocks of periods before being exploded into these events,
    so only those whose exit event falls in the next block are shuffled twice.
    """
    window_micros = window_seconds * MICROS_PER_SECOND
    period = period_number("timestamp", window_seconds)
    blocks = F.array(
        *(
            floor_div(period_index, PERIODS_PER_BLOCK)
            for period_index in (period, period + 1)
        )
    )
    partition_keys = ["sensor_id", "block", "period"]
    sort_keys = ["offset", "enters"]
    events = (
        deduped_readings.withColumn("block", F.explode(F.array_distinct(blocks)))
        .repartition("sensor_id", "block")
        .select(
            "sensor_id",
            "block",
            *MEASURES,
            F.pmod(to_micros("timestamp"), window_micros).alias("offset"),
            explode_structs(
                [
                    build_struct(period=period, enters=True),
                    build_struct(period=period + 1, enters=False),
                ]
            ),
        )
        .filter(
            floor_div(F.col("period"), PERIODS_PER_BLOCK).eqNullSafe(F.col("block"))
        )
        # Sort explicitly: the window's implicit sort would carry an extra column for each sum.
        .sortWithinPartitions(*partition_keys, *sort_keys)
    )
    cumulative_window, full_window = (
        frame.window(partition_keys, *sort_keys)
        for frame in (WindowFrame.UP_TO, WindowFrame.ALL)
    )
    is_entry = F.col("enters")

    def compute_rolling_sum(value: Column) -> Column:
        entry_sum = F.sum(F.when(is_entry, value).otherwise(0))
        exit_sum = F.sum(F.when(is_entry, 0).otherwise(value))
        return entry_sum.over(cumulative_window) + (
            exit_sum.over(full_window) - exit_sum.over(cumulative_window)
        )

    averages = (
        F.try_divide(
            compute_rolling_sum(F.zeroifnull(name)),
            compute_rolling_sum(F.isnotnull(name).cast("int")),
        ).alias(AVERAGE_COLUMNS[name])
        for name in MEASURES
    )
    count = compute_rolling_sum(F.lit(1)).alias("reading_count")
    timestamp = from_micros(F.col("period") * window_micros + F.col("offset")).alias(
        "timestamp"
    )
    return (
        events.select("sensor_id", timestamp, count, *averages, is_entry)
        .filter(is_entry)
        .drop("enters")
    )


def resample(
    deduped_readings: DataFrame,
    step_seconds: int = QUARTER_HOUR,
    max_gap_seconds: int = HOUR,
) -> DataFrame:
    """Resample each sensor's measures to a regular grid, interpolating linearly over short gaps.

    Only the first and last value in each interval can be adjacent to a grid point, so the
    others are dropped up front.
    """
    step_micros = step_seconds * MICROS_PER_SECOND
    preceding_window = WindowFrame.BEFORE.window(["sensor_id"], "cell")
    boundary_aggs, previous_points = [], {}
    for name in MEASURES:
        value = as_double(name)
        measured_at = F.when(F.isnotnull(name), to_micros("timestamp"))
        boundary_aggs += [
            build_struct(
                at=F.min(measured_at), value=F.min_by(value, measured_at)
            ).alias(f"first_{name}"),
            F.when(
                F.count(name) > 0,
                build_struct(at=F.max(measured_at), value=F.max_by(value, measured_at)),
            ).alias(f"last_{name}"),
        ]
        previous_points[f"before_{name}"] = F.last(
            f"last_{name}", ignorenulls=True
        ).over(preceding_window)
    measure_segments = explode_measures(
        start=lambda name: F.col(f"before_{name}"),
        end=lambda name: F.col(f"first_{name}"),
    )
    start = F.col("start")
    end = F.col("end")
    grid_micros = F.col("point") * step_micros
    gap_micros = end["at"] - start["at"]
    first_point = F.when(
        gap_micros <= max_gap_seconds * MICROS_PER_SECOND,
        floor_div(start["at"], step_micros) + 1,
    ).when(end["at"] == F.col("cell") * step_micros, F.col("cell"))
    interpolated = F.when(end["at"] == grid_micros, end["value"]).otherwise(
        start["value"]
        + (end["value"] - start["value"]) * (grid_micros - start["at"]) / gap_micros
    )
    return (
        deduped_readings.groupBy(
            "sensor_id", period_number("timestamp", step_seconds).alias("cell")
        )
        .agg(*boundary_aggs)
        .withColumns(previous_points)
        .select("sensor_id", "cell", measure_segments)
        .withColumn("point", F.explode(F.sequence(first_point, "cell")))
        .groupBy("sensor_id", from_micros(grid_micros).alias("grid_time"))
        .agg(
            *(
                F.max(F.when(F.col("measure") == name, interpolated)).alias(name)
                for name in MEASURES
            )
        )
    )


def downsample_for_charts(
    deduped_readings: DataFrame, period_seconds: int = HOUR
) -> DataFrame:
    """Return the first, last, minimum and maximum point per sensor, measure and period.

    With one period per pixel column, these four points render the same line as the full series
    (Jugel et al., "M4: A Visualization-Oriented Time Series Data Aggregation", 2014).
    """

    def select_m4_points(name: str) -> Column:
        value = as_double(name)
        point = build_struct(timestamp=F.col("timestamp"), point_value=value)

        def mask_missing(candidate: Column) -> Column:
            return F.when(value.isNotNull(), candidate)

        extremes = (
            F.min(mask_missing(build_struct(rank=sort_key, point=point)))
            for sort_key in (value, -value)
        )
        return F.array_distinct(
            F.array(
                F.min(mask_missing(point)),
                F.max(mask_missing(point)),
                *(extreme["point"] for extreme in extremes),
            )
        )

    return (
        slice_series(deduped_readings, seconds=period_seconds)
        .groupBy(*SLICE_COLUMNS, "sensor_id")
        .agg(*(select_m4_points(name).alias(name) for name in MEASURES))
        .select("sensor_id", explode_measures(points=F.col))
        .select("sensor_id", "measure", F.inline("points"))
        .filter(F.isnotnull("point_value"))
    )


def forward_fill(
    deduped_readings: DataFrame, max_age_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Forward-fill measures for up to ``max_age_seconds`` and add each last known value's age."""
    previous_columns = {}
    filled_columns = []
    age_columns = []
    for name in MEASURES:
        measured_at = F.when(F.isnotnull(name), F.col("timestamp"))
        previous_columns[f"last_{name}"] = previous_non_null(F.col(name))
        previous_columns[f"last_time_{name}"] = previous_non_null(measured_at)
        age = seconds_between(F.coalesce(measured_at, f"last_time_{name}"), "timestamp")
        filled_columns.append(
            F.when(age <= max_age_seconds, F.coalesce(name, f"last_{name}")).alias(name)
        )
        age_columns.append(age.alias(f"{MEASURE_PREFIXES[name]}_age_seconds"))
    return apply_series_functions(deduped_readings, previous_columns).select(
        *READING_KEY, *filled_columns, *age_columns
    )


def join_readings_asof(
    events: DataFrame, deduped_readings: DataFrame, max_age_seconds: int = HOUR
) -> DataFrame:
    """Join each event to its sensor's latest reading at or before it, within ``max_age_seconds``.

    Event timestamps are unioned and sorted with the readings, so each event is paired with at
    most one reading and the join never fans out.
    """
    event_columns = events.columns
    # Exact duplicates can only be salted by row ID. Materialize it so it is stable across retries.
    events = materialize(events.withColumn("_row", F.monotonically_increasing_id()))
    event_keys = (
        events.filter(has_key())
        .select(*READING_KEY, F.lit(True).alias("is_event"))
        .distinct()
    )
    timeline = deduped_readings.withColumn("is_event", F.lit(False)).unionByName(
        event_keys, allowMissingColumns=True
    )
    is_event = F.col("is_event")
    reading = F.when(
        ~is_event, F.struct(F.col("timestamp").alias("reading_time"), *MEASURES)
    )
    matched_readings = (
        apply_series_functions(
            timeline,
            {"reading": previous_non_null(reading)},
            order=("timestamp", "is_event"),
        )
        .filter(
            is_event
            & (seconds_between("reading.reading_time", "timestamp") <= max_age_seconds)
        )
        .select(*READING_KEY, "reading")
    )
    joined = spread_join(events, matched_readings, READING_KEY, salt("_row"), "left")
    return joined.select(*event_columns, "reading.*")
