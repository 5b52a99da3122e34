"""Readers for a data directory that holds one Parquet file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession

from roomtide.operators.curation import deduplicate_readings
from roomtide.operators.dashboard import filter_by_sensor
from roomtide.session import prepare_session
from roomtide.sources.folders import FolderTopic


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Prepare the session and read a table from the data directory."""
    return prepare_session(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def read_distinct_readings(
    spark: SparkSession, data_dir: str, sensor_id: int | None = None
) -> DataFrame:
    """Load readings for one or all sensors, deduplicated by sensor and timestamp."""
    return deduplicate_readings(
        filter_by_sensor(read_table(spark, data_dir, "readings"), sensor_id)
    )


def open_archived_topic(
    spark: SparkSession, data_dir: str, table_name: str
) -> FolderTopic:
    """Open a message table as a topic that streaming jobs can read in place."""
    return FolderTopic(prepare_session(spark), f"{data_dir}/{table_name}.parquet")


def read_messages(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of raw messages for decoding."""
    return open_archived_topic(spark, data_dir, table_name).read()
