"""Dashboard panel queries over the tables written by the streaming jobs.

Rows are used as stored, except that those with a null sensor ID or timestamp are ignored. For JDBC
tables, each query is pushed down to the database so only the displayed rows are fetched.
``sensor_id`` defaults to the lowest listed ID.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.operators.arrivals import has_key
from roomtide.operators.dashboard import (
    RECENT_ALERTS_LIMIT,
    filter_by_sensor,
    recent_alerts,
)
from roomtide.schemas import MEASURES, READING_SCHEMA, READING_KEY
from roomtide.sources.endpoints import Table
from roomtide.sources.jdbc import JdbcTable

NON_NULL_KEY_CLAUSE = (
    'FROM $table WHERE "sensor_id" IS NOT NULL AND "timestamp" IS NOT NULL'
)


def refresh_panels(
    alerts: Table, metrics: Table, sensor_id: int | None = None
) -> DataFrame:
    """Union all four panels, each in its own sort order and identified by the ``panel`` column."""
    sensor_id = _resolve_sensor_id(metrics, sensor_id)
    panels = {
        "sensors": list_sensors(metrics),
        "gauges": get_gauge_values(metrics, sensor_id),
        "chart": get_chart_series(metrics, sensor_id),
        "alerts": get_latest_alerts(alerts),
    }
    tagged = (df.withColumn("panel", F.lit(name)) for name, df in panels.items())
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
    return combined.select("panel", *READING_SCHEMA, "alert_reason")


def list_sensors(metrics: Table) -> DataFrame:
    """Return the distinct sensor IDs in numeric order for the sensor picker."""
    sql = f'SELECT DISTINCT "sensor_id" {NON_NULL_KEY_CLAUSE}'
    sensors = _run_query(metrics, sql, lambda df: df.select("sensor_id").distinct())
    return sensors.orderBy("sensor_id")


def get_gauge_values(metrics: Table, sensor_id: int | None = None) -> DataFrame:
    """Return a sensor's latest row, breaking ties by ascending measures with nulls last."""
    sensor_id = _resolve_sensor_id(metrics, sensor_id)
    sql = f"""
        SELECT "sensor_id", "timestamp", {_format_measure_sql("{0}")} {NON_NULL_KEY_CLAUSE}
        AND "sensor_id" = {sensor_id}
        ORDER BY "timestamp" DESC, {_format_measure_sql("{0} NULLS LAST")} FETCH FIRST 1 ROWS ONLY
    """

    def get_latest_row(df: DataFrame) -> DataFrame:
        order = F.desc("timestamp"), *map(F.asc_nulls_last, MEASURES)
        return (
            filter_by_sensor(df, sensor_id)
            .select(*READING_SCHEMA)
            .orderBy(*order)
            .limit(1)
        )

    return _run_query(metrics, sql, get_latest_row)


def get_chart_series(metrics: Table, sensor_id: int | None = None) -> DataFrame:
    """Return a sensor's average measures per timestamp, in chronological order."""
    sensor_id = _resolve_sensor_id(metrics, sensor_id)
    averages = _format_measure_sql("AVG(CAST({0} AS DOUBLE PRECISION)) AS {0}")
    sql = f"""
        SELECT "sensor_id", "timestamp", {averages} {NON_NULL_KEY_CLAUSE}
        AND "sensor_id" = {sensor_id} GROUP BY "sensor_id", "timestamp"
    """

    def average_by_timestamp(df: DataFrame) -> DataFrame:
        grouped = filter_by_sensor(df, sensor_id).groupBy(*READING_KEY)
        return grouped.agg(*(F.avg(name).alias(name) for name in MEASURES))

    return _run_query(metrics, sql, average_by_timestamp).orderBy("timestamp")


def get_latest_alerts(alerts: Table, limit: int = RECENT_ALERTS_LIMIT) -> DataFrame:
    """Return the latest alerts across all sensors, newest first."""
    # Cast to VARCHAR because some databases cannot sort large text types such as CLOB.
    sql = f"""
        SELECT "sensor_id", CAST("alert_reason" AS VARCHAR(1000)) AS "alert_reason", "timestamp"
        {NON_NULL_KEY_CLAUSE} ORDER BY 3 DESC, 1, 2 FETCH FIRST {int(limit)} ROWS ONLY
    """
    return recent_alerts(_run_query(alerts, sql, lambda df: df), limit)


def _resolve_sensor_id(metrics: Table, sensor_id: int | None) -> int:
    """Return ``sensor_id``, defaulting to the lowest ID, or an arbitrary 0 if there is none."""
    if sensor_id is None:
        sql = f'SELECT MIN("sensor_id") AS lowest {NON_NULL_KEY_CLAUSE}'
        sensor_id = _run_query(
            metrics, sql, lambda df: df.agg(F.min("sensor_id"))
        ).first()[0]
    return int(sensor_id or 0)


def _run_query(
    table: Table, sql: str, spark_fallback: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    if isinstance(table, JdbcTable):
        return table.query(sql)
    return spark_fallback(table.read().filter(has_key()))


def _format_measure_sql(template: str) -> str:
    return ", ".join(template.format(f'"{name}"') for name in MEASURES)
