"""Resolve addresses to topics and tables.

- ``kafka://host:9092,other:9092/topic`` is a Kafka topic.
- ``jdbc:postgresql://host/database#table`` is a JDBC table.
- Anything else is a directory, such as ``hdfs:///telemetry/alerts``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from roomtide.sources.endpoints import Table, Topic
from roomtide.sources.folders import FolderTable, FolderTopic
from roomtide.sources.jdbc import JdbcTable
from roomtide.sources.kafka import KafkaTopic
from roomtide.sources.renamed import RenamedTable
from roomtide.sources.versioned import VersionedTable

KAFKA_PREFIX = "kafka://"
JDBC_PREFIX = "jdbc:"


@dataclass(frozen=True)
class Addresses:
    """Creates endpoints from addresses, forwarding the keyword arguments for each type."""

    spark: SparkSession
    kafka: Mapping[str, Any] = field(default_factory=dict)
    jdbc: Mapping[str, Any] = field(default_factory=dict)
    folder_topics: Mapping[str, Any] = field(default_factory=dict)

    def topic(self, address: str) -> Topic:
        """Return the Kafka or file-backed topic at ``address``."""
        if address.startswith(JDBC_PREFIX):
            raise ValueError("a database table cannot serve as a topic")
        if not address.startswith(KAFKA_PREFIX):
            return FolderTopic(self.spark, address, **self.folder_topics)
        servers, _, topic = address.removeprefix(KAFKA_PREFIX).partition("/")
        if not servers or not topic:
            raise ValueError(f"expected {KAFKA_PREFIX}host:port/topic, got {address!r}")
        return KafkaTopic(self.spark, servers, topic, **self.kafka)

    def table(
        self,
        address: str,
        column_mapping: Mapping[str, str] | None = None,
        time: str = "timestamp",
    ) -> Table:
        """Return the JDBC, plain Parquet or versioned table at ``address``.

        ``column_mapping`` maps this library's column names to the stored names.
        """
        column_mapping = column_mapping or {}
        if address.startswith(KAFKA_PREFIX):
            raise ValueError("a Kafka topic cannot serve as a table")
        if address.startswith(JDBC_PREFIX):
            url, _, name = address.rpartition("#")
            if not url or not name:
                raise ValueError("a database address must end in #table")
            table = JdbcTable(
                self.spark,
                url,
                name,
                time_column=column_mapping.get(time, time),
                **self.jdbc,
            )
        else:
            table = self.folder(address)
        return RenamedTable(table, column_mapping) if column_mapping else table

    def folder(self, address: str) -> FolderTable | VersionedTable:
        """Return a versioned table if one exists at ``address``, otherwise a plain table."""
        versioned = VersionedTable(self.spark, address)
        is_versioned = not versioned.path.is_file() and versioned.exists()
        return versioned if is_versioned else FolderTable(self.spark, address)
