"""Plans for the legacy system's tables. Writes always go to copies."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from roomtide.analytics.delivery import reconcile_readings
from roomtide.analytics.timeseries import join_readings_asof
from roomtide.jobs import legacy
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.sources.dataset import read_distinct_readings, read_table
from roomtide.sources.endpoints import Table
from roomtide.sources.folders import FolderTable
from roomtide.sources.renamed import (
    LEGACY_ALERT_NAMES,
    LEGACY_AVERAGE_NAMES,
    LEGACY_READING_NAMES,
    RenamedTable,
)
from roomtide.sources.versioned import VersionedTable
from roomtide.workspace import create_work_folder


def table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legacy window averages under their legacy column names and read them back."""
    return _copy_table(spark, data_dir, "legacy_averages", LEGACY_AVERAGE_NAMES).read()


def legacy_readings_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the history to the legacy readings table, cast to that table's types."""
    table = _copy_table(spark, data_dir, "legacy_readings", LEGACY_READING_NAMES)
    legacy.append_readings(read_table(spark, data_dir, "readings"), table)
    return table.read()


def legacy_alerts_append(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Append the history's alerts to the legacy alerts table."""
    table = _copy_table(spark, data_dir, "legacy_alerts", LEGACY_ALERT_NAMES)
    legacy.append_alerts(read_table(spark, data_dir, "readings"), table, rules)
    return table.read()


def legacy_averages_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the history's hourly averages to the legacy averages table, cast to its types."""
    table = _copy_table(spark, data_dir, "legacy_averages", LEGACY_AVERAGE_NAMES)
    legacy.append_averages(read_table(spark, data_dir, "readings"), table)
    return table.read()


def legacy_averages_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert exact hourly averages of the history into the legacy averages table."""
    path = create_work_folder(spark, "averages")
    legacy.import_legacy_averages(read_table(spark, data_dir, "legacy_averages"), path)
    legacy.upsert_averages(read_table(spark, data_dir, "readings"), path)
    return VersionedTable(spark, path).read()


def legacy_migration(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Migrate legacy readings into the history and return the outcome of each legacy row."""
    work_dir = create_work_folder(spark, "migration")
    history_table = _copy_table(spark, data_dir, "readings", {})
    legacy_df = read_table(spark, data_dir, "legacy_readings")
    legacy.migrate_readings(
        legacy_df, history_table, f"{work_dir}/report", f"{work_dir}/quarantine", rules
    )
    return VersionedTable(spark, f"{work_dir}/report").read()


def legacy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and mismatched rows in legacy vs. current readings, per sensor and hour."""
    legacy_df = read_table(spark, data_dir, "legacy_readings")
    return reconcile_readings(legacy_df, read_table(spark, data_dir, "readings"))


def legacy_alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each legacy alert to its sensor's latest preceding reading (as-of join)."""
    alerts_df = read_table(spark, data_dir, "legacy_alerts")
    return join_readings_asof(alerts_df, read_distinct_readings(spark, data_dir))


def _copy_table(
    spark: SparkSession, data_dir: str, name: str, columns: Mapping[str, str]
) -> Table:
    table_copy = RenamedTable(
        FolderTable(spark, create_work_folder(spark, name)), columns
    )
    table_copy.append(read_table(spark, data_dir, name))
    return table_copy
