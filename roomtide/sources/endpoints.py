"""Protocols for job sources and sinks."""

from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

StartingOffsets = Literal["earliest", "latest"]


@dataclass(frozen=True)
class BatchId:
    """An idempotency key that lets a sink distinguish a retried write from new data.

    Each writer, such as a streaming query, numbers its batches in ascending order.
    """

    writer: str
    number: int = 0

    def __str__(self) -> str:
        return f"{self.writer}-{self.number:010d}"


class StreamSource(Protocol):
    """A source that supports streaming reads."""

    def read_stream(
        self, starting_offsets: StartingOffsets, checkpoint: str
    ) -> DataFrame:
        """Stream all rows, or with ``latest``, those added since the checkpoint's first run."""


class Sink(Protocol):
    """A destination that supports appends. Topics publish rows as JSON messages."""

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Append rows, skipping an already committed batch if the sink can detect it."""


class Table(Sink, Protocol):
    """A sink whose rows can be read back."""

    def exists(self) -> bool:
        """Return whether the table has been created."""

    def read(self) -> DataFrame:
        """Read all rows."""

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""


class Topic(StreamSource, Sink, Protocol):
    """An endpoint that accepts rows and delivers them as message envelopes with JSON payloads."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""


def conform_to_schema(table: Table, rows: DataFrame) -> DataFrame:
    """Select and cast columns to match the table, if it exists; missing columns become null.

    Casts to decimal round half away from zero.
    """
    if not table.exists():
        return rows
    schema = table.read().schema
    missing_columns = {
        name: F.lit(None) for name in schema.names if name not in rows.columns
    }
    cast_columns = (F.col(column.name).cast(column.dataType) for column in schema)
    return rows.withColumns(missing_columns).select(*cast_columns)
