"""Plans that clean stored messages and rows: individual steps for inspection, and full jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.parsing import parse_full_time, parse_time_formats
from roomtide.jobs.dead_letters import quarantine_rejects, recover_rejects
from roomtide.jobs.rebuild import backfill_readings, clean_flat_rows
from roomtide.operators import messages, validation
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.schemas import MEASURES, READING_SCHEMA, STORED_SCHEMA
from roomtide.sources.dataset import read_messages, read_table
from roomtide.sources.folders import FolderTopic
from roomtide.sources.versioned import VersionedTable
from roomtide.workspace import create_work_folder


def decode_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the five reading fields of each raw message as unparsed strings."""
    raw_df = read_messages(spark, data_dir, "sensor_raw")
    return messages.decode_text(raw_df, messages.broker_time(), "message_id")


def decode_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode cleaned messages with the schema used by the alert and curation jobs."""
    return messages.decode_typed(
        read_messages(spark, data_dir, "sensor_cleaned"), "message_id"
    )


def encode_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize stored readings to JSON and deserialize them as a consumer would."""
    encoded_df = messages.encode(read_table(spark, data_dir, "readings"))
    return messages.decode_typed(encoded_df, fields=STORED_SCHEMA)


def complete_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logger rows with any missing reading columns added as nulls."""
    return validation.add_missing_columns(read_table(spark, data_dir, "logger_rows"))


def safe_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw message's sensor ID and measures to numbers, yielding null on failure."""
    typed_df = validation.cast_fields(decode_raw(spark, data_dir))
    return typed_df.select("message_id", "sensor_id", *MEASURES)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp string and its value as parsed by the cleaning job."""
    return _read_raw_timestamps(spark, data_dir).withColumn(
        "timestamp", parse_full_time(F.col("sent"))
    )


def parse_timestamp_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp string and its value as parsed by the typed cleaning job."""
    timestamp = parse_time_formats(F.col("sent"), validation.TYPED_TIME_FORMATS)
    return _read_raw_timestamps(spark, data_dir).withColumn("timestamp", timestamp)


def reject_reason(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each raw message's rejection reason, or null if it is valid."""
    return _validate_raw_messages(spark, data_dir, rules).select(
        "message_id", "dlq_reason"
    )


def clean_valid(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the raw messages that pass validation, parsed as readings."""
    return validation.split(_validate_raw_messages(spark, data_dir, rules)).valid


def clean_dead_letters(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the invalid raw messages with their parsed values and first rejection reason."""
    return validation.split(_validate_raw_messages(spark, data_dir, rules)).rejected


def clean_typed(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate raw messages as the typed cleaning job does, keeping the rows it would drop."""
    raw_df = read_messages(spark, data_dir, "sensor_raw")
    return validation.validate_typed_messages(raw_df, rules)


def clean_backfill(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Clean the raw backlog in a single run and write it to a date-partitioned table."""
    work_dir = create_work_folder(spark, "backfill")
    raw_df = read_messages(spark, data_dir, "sensor_raw")
    backfill_readings(raw_df, f"{work_dir}/readings", f"{work_dir}/quarantine", rules)
    return VersionedTable(spark, f"{work_dir}/readings").read()


def clean_logger_rows(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write valid and rejected logger rows to separate tables and return their union."""
    work_dir = create_work_folder(spark, "logger")
    valid_path = f"{work_dir}/valid"
    rejected_path = f"{work_dir}/rejected"
    clean_flat_rows(
        read_table(spark, data_dir, "logger_rows"), valid_path, rejected_path, rules
    )
    return (
        VersionedTable(spark, valid_path)
        .read()
        .unionByName(VersionedTable(spark, rejected_path).read())
    )


def dead_letter_details(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Quarantine each rejected message with its payload and all of its rule violations."""
    path = create_work_folder(spark, "quarantine")
    quarantine_rejects(read_messages(spark, data_dir, "sensor_raw"), path, rules)
    return VersionedTable(spark, path).read()


def dead_letter_replay(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Retry messages rejected for their timestamp with more formats and return each outcome."""
    work_dir = create_work_folder(spark, "recovery")
    raw_df = read_messages(spark, data_dir, "sensor_raw")
    cleaned_topic = FolderTopic(spark, f"{work_dir}/cleaned")
    recover_rejects(
        raw_df, cleaned_topic, f"{work_dir}/journal", f"{work_dir}/quarantine", rules
    )
    journal_df = VersionedTable(spark, f"{work_dir}/journal").read()
    return journal_df.select("message_id", *READING_SCHEMA, "dlq_reason")


def _read_raw_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_raw(spark, data_dir).select(
        "message_id", F.col("timestamp").alias("sent")
    )


def _validate_raw_messages(
    spark: SparkSession, data_dir: str, rules: Rules
) -> DataFrame:
    return validation.validate(decode_raw(spark, data_dir), rules)
