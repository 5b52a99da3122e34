"""An incremental metrics table that matches a full recompute, even with late-arriving rows.

A sensor-day depends on earlier days only through the sensor's last value of each measure. A state
table stores these closing values per sensor and day, along with their measurement times and the
day's row count. A load recomputes the sensor-days it has rows for, plus any later ones whose
forward-filled values may change, however far ahead. The metrics table is partitioned by day and
sensor bucket, and only the affected partitions are rewritten.

Non-skewed sensors are deduplicated, filled and written with a single shuffle, and the rest of each
partition is copied without shuffling. Only sensors too large for one task are curated in slices.
"""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.shapes import add_optimizer_barrier
from roomtide.functions.times import (
    HOUR,
    to_partition_date,
    period_number,
    time_literal,
)
from roomtide.operators.balanced import lookup_join, split_off_busy_keys
from roomtide.operators.curation import (
    deduplicate,
    fill_and_flag,
    last_values,
    add_ingest_timestamp,
)
from roomtide.operators.series import WindowFrame
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.schemas import (
    CURATED_COLUMNS,
    MEASURES,
    MEASURE_PREFIXES,
    READING_SCHEMA,
    READING_KEY,
)
from roomtide.sources.endpoints import BatchId
from roomtide.sources.versioned import MAX_OPEN_FILES, Day, VersionedTable
from roomtide.workspace import materialize, scratch_folder

# Stored with each measure so that a filled value never competes with a late-arriving measurement.
MEASURED_FLAG_COLUMNS = {
    measure: f"{MEASURE_PREFIXES[measure]}_measured" for measure in MEASURES
}
MEASURED_AT_COLUMNS = {
    measure: f"{MEASURE_PREFIXES[measure]}_measured_at" for measure in MEASURES
}
SENSOR_DAY_KEY = ["sensor_id", "sensor_day"]
# Maximum number of affected-sensor bitmasks to broadcast. Each row holds 20 bytes of values.
BROADCAST_MASKS = 1_000_000
# Number of loads staged per source scan, kept low enough to write them without a sort.
LOADS_PER_SCAN = MAX_OPEN_FILES - 1


class IncrementalMetrics:
    """Maintains the metrics table and its state table of closing values, both under ``path``.

    The first load fixes the number of ``buckets``; aim for a few hundred MB per bucket per day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules = DEFAULT_RULES,
        buckets: int = 8,
    ) -> None:
        self.metrics = VersionedTable(
            spark, f"{path}/metrics", "timestamp", buckets=buckets
        )
        self._closings = VersionedTable(spark, f"{path}/closings", "timestamp")
        self._rules = rules

    def read(self) -> DataFrame:
        """Return the curated rows, each with the number of ``copies`` that were loaded."""
        return self.metrics.read().select(*CURATED_COLUMNS, "copies")

    def load_by_arrival_date(self, readings: DataFrame) -> None:
        """Apply one load per arrival date in ascending order, with null dates last."""
        arrivals_df = readings.select(
            *READING_SCHEMA, F.to_date("kafka_timestamp").alias("arrival")
        )
        row_counts = arrivals_df.groupBy("arrival").count().collect()
        row_counts.sort(key=lambda row: (row.arrival is None, row.arrival))
        for start in range(0, len(row_counts), LOADS_PER_SCAN):
            self._load_dates(
                arrivals_df, dict(row_counts[start : start + LOADS_PER_SCAN])
            )
        if not row_counts:
            # An empty load still creates the table.
            self.load(readings, "nothing-arrived")

    def load(self, readings: DataFrame, name: str, size: int | None = None) -> None:
        """Idempotently load ``size`` readings, each of which must have a sensor ID and timestamp.

        Raises ``ValueError`` if the load was already applied with a different row count, because
        skipping it would silently lose rows.
        """
        batch = BatchId(name, readings.count() if size is None else size)
        applied_batch = self._closings.last_batch(name)
        if applied_batch is None:
            self._apply(readings, batch)
        elif applied_batch != batch:
            raise ValueError(
                f"load {name} had {applied_batch.number} rows, but now has {batch.number}"
            )

    def _load_dates(self, arrivals_df: DataFrame, row_counts: dict[Day, int]) -> None:
        """Stage pending loads partitioned by date and apply them, avoiding a full scan per load."""
        load_names = {
            day: f"arrived-{day}" if day else "arrival-unknown" for day in row_counts
        }
        pending_days = {
            day
            for day, name in load_names.items()
            if self._closings.last_batch(name) is None
        }
        has_pending_date = F.col("arrival").isin(
            [time_literal(day) for day in pending_days - {None}]
        )
        is_pending = F.when(F.isnull("arrival"), None in pending_days).otherwise(
            has_pending_date
        )
        with scratch_folder(arrivals_df.sparkSession) as scratch_dir:
            staging_table = VersionedTable(
                arrivals_df.sparkSession, scratch_dir, "arrival"
            )
            if pending_days:
                staging_table.replace(arrivals_df.filter(is_pending), gathered=True)
            for day, size in row_counts.items():
                self.load(
                    staging_table.read([day], like=arrivals_df), load_names[day], size
                )

    def _apply(self, readings: DataFrame, batch: BatchId) -> None:
        # The state table is committed last, so roll back any metrics from an interrupted load.
        metrics_batch = BatchId("closings-version", self._closings.version())
        self.metrics.undo(metrics_batch)
        base_version = self.metrics.version()

        new_df = readings.select(
            *READING_SCHEMA, F.lit(1).cast("bigint").alias("copies")
        )
        with scratch_folder(readings.sparkSession) as scratch_dir:
            affected_df = materialize(self._affected(new_df), scratch_dir)
            partitions = self.metrics.pieces_of(affected_df)
            if self.metrics.exists():
                stale_df, unaffected_df = _split_affected_rows(
                    self.metrics.read(partitions), affected_df, scratch_dir
                )
                curated_df = self._curate(
                    new_df.unionByName(_restore_unfilled_readings(stale_df)),
                    affected_df,
                )
                output_df = unaffected_df.unionByName(curated_df)
            else:
                output_df = self._curate(new_df, affected_df)
            self.metrics.replace(
                output_df,
                partitions,
                metrics_batch,
                based_on=base_version,
                gathered=True,
            )

        updates_df = _closings(self.metrics.read(partitions))
        days = {day for day, _ in partitions}
        existing_df = self._closings.read(days, like=updates_df)
        unchanged_df = _with_sensor_day(existing_df).join(
            _with_sensor_day(updates_df), SENSOR_DAY_KEY, "left_anti"
        )
        closings_df = unchanged_df.select(*existing_df.columns).unionByName(
            updates_df.select(*existing_df.columns)
        )
        self._closings.replace(closings_df, days, batch, based_on=metrics_batch.number)

    def _affected(self, new_df: DataFrame) -> DataFrame:
        """Return the sensor-days to recompute.

        ``opening`` holds the closing values of the sensor's most recent earlier unaffected day.
        ``count`` is the number of rows to curate, included only if the state table has row counts.
        """
        incoming_df = _closings(_with_measured_flags(new_df))
        existing_df = _with_sensor_day(self._closings.read(like=incoming_df))
        sensor_days_df = existing_df.join(incoming_df, "sensor_id", "left_semi").join(
            _with_sensor_day(incoming_df).select(
                *SENSOR_DAY_KEY, F.struct(*incoming_df.columns).alias("load")
            ),
            SENSOR_DAY_KEY,
            "full",
        )
        prior_days_window = WindowFrame.BEFORE.window(["sensor_id"], "sensor_day")
        conditions = [F.isnotnull("load")]
        for time_col in MEASURED_AT_COLUMNS.values():
            # A load can replace or follow a day's last measured value. A day with no stored or new
            # measurement evaluates to null, so the flag from earlier days carries forward.
            is_superseded = F.coalesce(
                F.col("load.timestamp") >= F.col(time_col), F.lit(False)
            )
            may_change = F.when(F.isnotnull(time_col), is_superseded).when(
                F.isnotnull(f"load.{time_col}"), True
            )
            conditions.append(
                F.last(may_change, ignorenulls=True).over(prior_days_window)
            )
        is_affected = F.coalesce(reduce(operator.or_, conditions), F.lit(False))
        unaffected_closing = F.when(~F.col("affected"), F.struct(*READING_SCHEMA))
        columns = [*SENSOR_DAY_KEY, "timestamp", "opening"]
        if "row_count" in existing_df.columns:
            row_count = F.zeroifnull("row_count") + F.zeroifnull("load.row_count")
            columns.append(
                (row_count + F.isnotnull("opening").cast("int")).alias("count")
            )
        return (
            sensor_days_df.withColumn("affected", is_affected)
            .withColumn("opening", F.last(unaffected_closing).over(prior_days_window))
            .filter("affected")
            .withColumn("timestamp", F.coalesce("timestamp", "load.timestamp"))
            .select(*columns)
        )

    def _curate(self, rows: DataFrame, affected_df: DataFrame) -> DataFrame:
        """Curate ``rows``, seeding the forward fill with opening values in place of earlier data.

        Seed rows are identified by a null ``copies`` and are dropped from the result.
        """
        seed_df = affected_df.filter(F.isnotnull("opening")).select("opening.*")
        series_df = rows.unionByName(seed_df, allowMissingColumns=True)

        def curate(df: DataFrame, keys: list[str], short: bool) -> DataFrame:
            deduplicated_df = _with_measured_flags(
                deduplicate(df, keys, copies=F.sum("copies"))
            )
            return fill_and_flag(deduplicated_df, self._rules, keys, short).filter(
                F.isnotnull("copies")
            )

        counts_df = affected_df if "count" in affected_df.columns else None
        non_skewed_df, size, skewed_df = split_off_busy_keys(
            series_df, "sensor_id", counts_df
        )
        non_skewed_df = self.metrics.gather_sensors(non_skewed_df, size, "_task")
        curated_df = curate(non_skewed_df, ["sensor_id", "_task"], short=True).drop(
            "_task"
        )
        if skewed_df is not None:
            curated_skewed_df = curate(skewed_df, ["sensor_id"], short=False)
            curated_df = curated_df.unionByName(self.metrics.gather(curated_skewed_df))
        return add_ingest_timestamp(curated_df)


def _split_affected_rows(
    rows: DataFrame, affected_df: DataFrame, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (affected, unaffected) by sensor-day, with one bitmask per 64 sensors."""
    position_cols = {
        "word": F.shiftright("sensor_id", 6),
        "bit": F.pmod("sensor_id", 64).cast("int"),
    }
    join_keys = ["word", "sensor_day"]
    mask = F.expr("bit_or(shiftleft(1L, bit))").alias("mask")
    masks_df = materialize(
        affected_df.withColumns(position_cols).groupBy(*join_keys).agg(mask),
        scratch_dir,
    )
    keyed_df = _with_sensor_day(rows).withColumns(position_cols)
    hour = period_number("timestamp", HOUR)
    joined_df = lookup_join(
        keyed_df, masks_df, join_keys, hour, "left", BROADCAST_MASKS
    )
    is_affected = F.bit_get(F.zeroifnull("mask"), F.col("bit")) == 1
    return joined_df.filter(is_affected).select(*rows.columns), joined_df.filter(
        ~is_affected
    ).select(*rows.columns)


def _closings(rows: DataFrame) -> DataFrame:
    """Return each sensor-day's last timestamp, last values, their measurement times and row count.

    A plan that uses the result twice still scans ``rows`` only once.
    """
    measured_at_aggs = (
        F.max(F.when(F.col(MEASURED_FLAG_COLUMNS[name]), F.col("timestamp"))).alias(
            MEASURED_AT_COLUMNS[name]
        )
        for name in MEASURES
    )
    row_count = F.count("*").alias("row_count")
    closings_df = (
        _with_sensor_day(rows)
        .groupBy(*SENSOR_DAY_KEY)
        .agg(*last_values(), *measured_at_aggs, row_count)
    )
    return add_optimizer_barrier(closings_df.drop("sensor_day"))


def _with_sensor_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("sensor_day", to_partition_date("timestamp"))


def _with_measured_flags(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {MEASURED_FLAG_COLUMNS[name]: F.isnotnull(name) for name in MEASURES}
    )


def _restore_unfilled_readings(metrics: DataFrame) -> DataFrame:
    unfilled_cols = (
        F.when(F.col(MEASURED_FLAG_COLUMNS[name]), F.col(name)).alias(name)
        for name in MEASURES
    )
    return metrics.select(*READING_KEY, *unfilled_cols, "copies")
