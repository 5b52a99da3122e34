"""Apply corrections and retention to the readings history table."""

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.shapes import as_double
from roomtide.functions.times import (
    HOUR,
    DateLike,
    to_partition_date,
    date_array_literal,
    floor_time,
    to_naive_utc,
    time_literal,
)
from roomtide.operators.arrivals import ARRIVAL, decode_arrivals, has_key, last_copies
from roomtide.operators.curation import dedup_sort_key, deduplicate_readings
from roomtide.operators.summaries import WINDOW_KEY, add_summaries, summarise
from roomtide.schemas import (
    AVERAGE_COLUMNS,
    CLEANED_SCHEMA,
    MEASURES,
    READING_SCHEMA,
    READING_KEY,
)
from roomtide.sources.versioned import VersionedTable
from roomtide.workspace import cached


def get_history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the readings history table, partitioned by event date."""
    return VersionedTable(spark, path, by_day_of="timestamp")


def apply_corrections(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """Deduplicate the stored readings and upsert ``winners``, which has one message per key.

    ``outcome`` marks each row as inserted, updated or unchanged. Columns missing from the
    messages keep their stored values.
    """
    columns = [name for name in stored.columns if name != "outcome"]
    extra_cols = [name for name in columns if name not in READING_SCHEMA]
    update_cols = [name for name in (*MEASURES, *extra_cols) if name in winners.columns]
    combined = stored.select(
        *READING_KEY, dedup_sort_key(*extra_cols).alias("old")
    ).unionByName(
        winners.select(*READING_KEY, F.struct(*update_cols).alias("new")),
        allowMissingColumns=True,
    )
    old, new = F.col("old"), F.col("new")
    measures_match = reduce(
        operator.and_, (old[name].eqNullSafe(new[name]) for name in MEASURES)
    )
    outcome = F.when(old.isNull(), "inserted").when(
        new.isNull() | measures_match, "unchanged"
    )
    merged = {name: old[name] for name in extra_cols}
    merged |= {
        name: F.when(new.isNull(), old[name]).otherwise(new[name])
        for name in update_cols
    }
    return (
        combined.groupBy("timestamp", "sensor_id")
        .agg(F.min(old).alias("old"), F.min(new).alias("new"))
        .withColumns({**merged, "outcome": outcome.otherwise("updated")})
        .select(*columns, "outcome")
    )


def upsert_messages(
    messages: DataFrame, history_path: str, quarantine_path: str
) -> None:
    """Upsert cleaned messages into the history, keeping the latest arrival for each reading.

    Only date partitions present in the messages are rewritten. If the history has an ``outcome``
    column, it records each row's result from the latest merge into its partition.
    """
    spark = messages.sparkSession
    with cached(decode_arrivals(messages, CLEANED_SCHEMA)) as arrivals:
        VersionedTable(spark, quarantine_path).upsert(
            arrivals.filter(~has_key()), ARRIVAL
        )
        latest = last_copies(arrivals).drop(*ARRIVAL)
        get_history_table(spark, history_path).merge(latest, apply_corrections)


def roll_up_old_readings(
    spark: SparkSession,
    history_path: str,
    hourly_path: str,
    cutoff: DateLike,
    lateness: timedelta = timedelta(days=7),
) -> None:
    """Roll up readings before ``cutoff`` into hourly summaries and delete them from the history.

    No reading is counted twice. Keys within ``lateness`` before the cutoff are retained to detect
    duplicates. A reading for a summary whose keys have expired cannot be deduplicated, so it is
    written to the ``_set_aside`` table under ``hourly_path``.

    The history is pruned last. Writes from a run that failed before that step are rolled back,
    since its readings are still in the history.
    """
    history = get_history_table(spark, history_path)
    hourly = VersionedTable(spark, hourly_path, by_day_of="window_start")
    seen_keys = VersionedTable(spark, f"{hourly_path}/_keys", by_day_of="timestamp")
    quarantine = VersionedTable(spark, f"{hourly_path}/_set_aside")
    batch = history.next_batch(f"retention-{history.identity()}")
    for table in (hourly, seen_keys, quarantine):
        table.undo(batch)

    version = history.version()
    watermark = (to_naive_utc(cutoff) - lateness).date()
    days = {
        day
        for day in history.days()
        if day is not None and to_naive_utc(day) < to_naive_utc(cutoff)
    }
    expired_key_days = days & (hourly.days() - seen_keys.days())
    retained_key_days = date_array_literal(
        day for day in days - expired_key_days if day >= watermark
    )
    readings = history.read(days)
    is_old = F.col("timestamp") < time_literal(cutoff)
    old_readings = deduplicate_readings(readings.filter(is_old))
    closed_windows = hourly.read(expired_key_days, like=summarise(old_readings, HOUR))
    unseen = (
        old_readings.join(
            seen_keys.read(days, like=old_readings), list(READING_KEY), "left_anti"
        )
        .withColumn("window_start", floor_time("timestamp", HOUR))
        .join(
            closed_windows.select(*WINDOW_KEY, F.lit(True).alias("closed")),
            list(WINDOW_KEY),
            "left",
        )
    )
    with cached(unseen):
        to_roll_up = unseen.filter(F.isnull("closed")).select(*READING_SCHEMA)
        quarantine.append(unseen.filter("closed").select(*READING_SCHEMA), batch)
        hourly.merge(summarise(to_roll_up, HOUR), add_summaries, batch)
        new_keys = to_roll_up.filter(
            F.array_contains(retained_key_days, to_partition_date("timestamp"))
        ).select(*READING_KEY)
        seen_keys.replace(
            new_keys, {day for day in seen_keys.days() if day < watermark}, batch
        )
    history.replace(readings.filter(~is_old), days, batch, based_on=version)


def read_tiers(spark: SparkSession, history_path: str, hourly_path: str) -> DataFrame:
    """Union hourly summaries and recent readings into one time series per sensor."""
    hourly = VersionedTable(spark, hourly_path).read()
    recent = deduplicate_readings(get_history_table(spark, history_path).read())
    return hourly.select(
        "sensor_id",
        F.col("window_start").alias("timestamp"),
        F.lit("hourly").alias("tier"),
        "reading_count",
        *(F.col(AVERAGE_COLUMNS[name]).alias(name) for name in MEASURES),
    ).union(
        recent.select(*READING_KEY, F.lit("full"), F.lit(1), *map(as_double, MEASURES))
    )
