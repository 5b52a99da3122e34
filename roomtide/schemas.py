"""Schemas and column names for readings and messages. All timestamps are timezone-naive UTC."""

from collections.abc import Mapping

MEASURES = ("temperature", "humidity", "co2")
READING_KEY = ("sensor_id", "timestamp")

READING_SCHEMA = {
    "sensor_id": "int",
    "timestamp": "timestamp_ntz",
    "temperature": "double",
    "humidity": "double",
    "co2": "int",
}

# Output schemas of the cleaning job; kafka_timestamp is when the raw message reached the broker.
CLEANED_SCHEMA = {**READING_SCHEMA, "kafka_timestamp": "timestamp_ntz"}
DEAD_LETTER_SCHEMA = {**CLEANED_SCHEMA, "dlq_reason": "string"}

# Schema of the history table, which uses a wider sensor_id type than messages do.
STORED_SCHEMA = {**CLEANED_SCHEMA, "sensor_id": "bigint"}

# Output schema of the typed cleaning job, which preserves fractional CO2 values.
TYPED_READING_SCHEMA = {**READING_SCHEMA, "co2": "double"}

NOTIFICATION_SCHEMA = {
    "message_id": "bigint",
    "alert_reason": "string",
    "sensor_id": "int",
    "notified_at": "timestamp_ntz",
    "suppressed_before": "bigint",
}

# Message envelope shared by all topics; timestamp is the broker timestamp.
MESSAGE_SCHEMA = {
    "message_id": "bigint",
    "kafka_partition": "int",
    "value": "binary",
    "timestamp": "timestamp_ntz",
}

# Prefix and suffix used for each measure in derived column names.
MEASURE_PREFIXES = {"temperature": "temp", "humidity": "humid", "co2": "co2"}
MEASURE_SUFFIXES = {"temperature": "temp", "humidity": "humidity", "co2": "co2"}

DELTA_COLUMNS = {measure: f"{MEASURE_PREFIXES[measure]}_delta" for measure in MEASURES}
ANOMALY_COLUMNS = {
    measure: f"{MEASURE_PREFIXES[measure]}_anomaly" for measure in MEASURES
}
AVERAGE_COLUMNS = {measure: f"avg_{MEASURE_SUFFIXES[measure]}" for measure in MEASURES}

CURATED_COLUMNS = (
    *READING_SCHEMA,
    *DELTA_COLUMNS.values(),
    *ANOMALY_COLUMNS.values(),
    "anomaly",
)


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())
