"""Column name mapping for tables with other naming conventions, such as legacy tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from roomtide.sources.endpoints import BatchId, Table

# Column names in the legacy tables of raw readings, window averages and alerts.
LEGACY_READING_NAMES = {
    "sensor_id": "Sensor_id",
    "timestamp": "TimeStamp",
    "temperature": "Temperature",
    "humidity": "Humidity",
    "co2": "Co2",
}
LEGACY_AVERAGE_NAMES = {
    "sensor_id": "Sensor_id",
    "window_start": "Window_start",
    "avg_temp": "avg_Temp",
    "avg_humidity": "avg_Humidity",
    "avg_co2": "avg_Co2",
}
LEGACY_ALERT_NAMES = {
    "sensor_id": "Sensor_id",
    "timestamp": "TimeStamp",
    "error_type": "error_Type",
    "problem_message": "Problem_message",
}


class RenamedTable:
    """A table adapter; ``column_mapping`` maps this library's column names to the stored names."""

    def __init__(self, table: Table, column_mapping: Mapping[str, str]) -> None:
        self._table = table
        self._names = dict(column_mapping)

    def exists(self) -> bool:
        """Return whether the underlying table exists."""
        return self._table.exists()

    def read(self) -> DataFrame:
        """Read all rows using this library's column names."""
        inverse_mapping = {
            stored_name: name for name, stored_name in self._names.items()
        }
        return self._table.read().withColumnsRenamed(inverse_mapping)

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Append rows using the stored column names."""
        self._table.append(rows.withColumnsRenamed(self._names), batch)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` using the stored column names."""
        self._table.replace(rows.withColumnsRenamed(self._names))
