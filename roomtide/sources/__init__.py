"""Data sources and sinks: Kafka topics, JDBC tables and Parquet directories."""
