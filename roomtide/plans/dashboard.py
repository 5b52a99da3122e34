"""Dashboard panel queries over the stored history."""

from pyspark.sql import DataFrame, SparkSession

from roomtide.operators import dashboard
from roomtide.operators.alerting import raise_alerts
from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.sources.dataset import read_table


def latest_reading(
    spark: SparkSession, data_dir: str, sensor: int | None = None
) -> DataFrame:
    """Return the latest measures of one or all sensors, for the gauges."""
    return dashboard.latest_reading(read_table(spark, data_dir, "readings"), sensor)


def recent_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest alerts across all sensors, for the alert table."""
    return dashboard.recent_alerts(
        raise_alerts(read_table(spark, data_dir, "readings"), rules)
    )


def sensor_average_series(
    spark: SparkSession, data_dir: str, sensor: int | None = None
) -> DataFrame:
    """Return one sensor's mean measures per timestamp, for the chart.

    Defaults to the first sensor in the picker.
    """
    return dashboard.average_series(read_table(spark, data_dir, "readings"), sensor)


def sensor_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sensor IDs in numeric order, for the sensor picker."""
    return dashboard.sensor_list(read_table(spark, data_dir, "readings"))
