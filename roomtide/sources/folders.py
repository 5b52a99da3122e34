"""Append-only tables and message topics backed by plain Parquet directories."""

import uuid
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomtide.operators.messages import encode
from roomtide.schemas import MESSAGE_SCHEMA, to_ddl
from roomtide.sources.endpoints import BatchId, StartingOffsets
from roomtide.sources.paths import HadoopPath
from roomtide.sources.versioned import NOTICE_FILE

SUPERSEDED_DIR = "_superseded"

# Maximum number of write tasks that the message ID encoding supports.
MAX_PARTITIONS = 2**20


class FolderTable:
    """A directory tree of Parquet files, compatible with any Parquet reader.

    Each batch is written to a hidden staging directory and then renamed to a subdirectory named
    after the batch, so it commits atomically and exactly once. This requires atomic renames, as
    on HDFS; on storage without them, use a ``VersionedTable``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> None:
        self._spark = spark
        self._schema = schema
        self.path = HadoopPath(spark, path)

    def exists(self) -> bool:
        """Return whether anything has been written, even an empty DataFrame."""
        return any(not name.startswith(("_", ".")) for name in self.path.names())

    def has(self, batch: BatchId) -> bool:
        """Return whether the batch has been appended."""
        batch_dir = self._folder_of(batch)
        return (
            batch_dir.exists() or (self.path / SUPERSEDED_DIR / batch_dir.name).exists()
        )

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Append rows, unless the batch has already been committed."""
        if batch is not None and self.has(batch):
            return
        staging_dir = self._draft(rows)
        if batch is None and any(
            name.endswith(".parquet") for name in self.path.names()
        ):
            # Adding a subdirectory would make plain Parquet readers ignore the top-level files.
            for name in staging_dir.names("part-"):
                (staging_dir / name).move_to(self.path / name)
            staging_dir.file_system.delete(staging_dir.java_path, True)
        else:
            staging_dir.move_to(self._folder_of(batch or BatchId(uuid.uuid4().hex)))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, moving the old data to a hidden directory.

        Readers see a partial table during the final renames, or until the next run if the
        renames are interrupted. They never see a mix of old and new rows.
        """
        old_names = [
            name
            for name in self.path.names()
            if name.endswith(".parquet") or "=" in name
        ]
        staging_dir = self._draft(rows)
        superseded_dir = self.path / SUPERSEDED_DIR
        superseded_dir.make_folder()
        for name in old_names:
            (self.path / name).move_to(superseded_dir / name)
        staging_dir.move_to(self._folder_of(BatchId(uuid.uuid4().hex)))

    def unused_folders(self) -> list[str]:
        """List the paths superseded by ``replace``, for storage cleanup."""
        superseded_dir = self.path / SUPERSEDED_DIR
        return [f"{superseded_dir}/{name}" for name in superseded_dir.names()]

    def read(self) -> DataFrame:
        """Read all rows."""
        self._refuse_versioned_table()
        reader = self._spark.read.option("recursiveFileLookup", True)
        return (reader.schema(self._schema) if self._schema else reader).parquet(
            str(self.path)
        )

    def read_stream(
        self, starting_offsets: StartingOffsets, checkpoint: str
    ) -> DataFrame:
        """Stream files as they arrive; ``latest`` skips files older than the query's first run."""
        self._refuse_versioned_table()
        if self.unused_folders():
            raise ValueError(
                f"{self.path} gets rebuilt, so following it would count rows twice"
            )
        location = str(self.path)
        if self.path.is_file():
            # The file stream source requires a directory or glob, so match the file with a glob.
            location = f"{self.path.parent}/{{{self.path.name}}}"
        stream_df = (
            self._spark.readStream.schema(self._schema or self.read().schema)
            .options(recursiveFileLookup=True, **self._stream_options())
            .parquet(location)
        )
        if starting_offsets == "earliest":
            return stream_df
        start_time_file = HadoopPath(self._spark, checkpoint) / "first-start"
        if not start_time_file.exists():
            start_time_file.create_text(datetime.now(UTC).isoformat())
        start_time = datetime.fromisoformat(start_time_file.read_text())
        return stream_df.filter(F.col("_metadata.file_modification_time") >= start_time)

    def _draft(self, rows: DataFrame) -> HadoopPath:
        self._refuse_versioned_table()
        staging_dir = self.path / f"_draft-{uuid.uuid4().hex}"
        rows.write.parquet(str(staging_dir))
        return staging_dir

    def _refuse_versioned_table(self) -> None:
        if not self.path.is_file() and (self.path / NOTICE_FILE).exists():
            raise ValueError(
                f"{self.path} is a versioned table, whose files are not just its rows"
            )

    def _stream_options(self) -> dict[str, int]:
        return {}

    def _folder_of(self, batch: BatchId) -> HadoopPath:
        return self.path / f"batch={batch}"


class FolderTopic(FolderTable):
    """A directory of message envelopes, used as a topic archive or a brokerless topic.

    Messages use the publish time as their broker timestamp. Their IDs are unique and greater
    than all earlier IDs, but not consecutive. ``max_files_per_batch`` limits micro-batch size
    when processing a backlog.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_files_per_batch: int | None = None
    ) -> None:
        super().__init__(spark, path, to_ddl(MESSAGE_SCHEMA))
        self._max_files_per_batch = max_files_per_batch

    def _draft(self, rows: DataFrame) -> HadoopPath:
        """Stage rows as JSON messages and reserve their ID range.

        Reservations are sequentially numbered files. If a concurrent writer creates the next
        file first, the write is retried.
        """
        reservations_dir = self.path / "_ids"
        # The low 33 bits of this ID hold the row index within the partition.
        row_index = F.monotonically_increasing_id() % 2**33
        partition_id = F.spark_partition_id()
        while True:
            reservations = reservations_dir.names("claim-")
            first_id = (
                int((reservations_dir / reservations[-1]).read_text())
                if reservations
                else self._id_after(self.path, 0)
            )
            messages_df = encode(rows).select(
                (first_id + row_index * MAX_PARTITIONS + partition_id).alias(
                    "message_id"
                ),
                partition_id.alias("kafka_partition"),
                F.col("value").cast("binary"),
                F.localtimestamp().alias("timestamp"),
            )
            staging_dir = super()._draft(messages_df)
            with suppress(FileExistsError):
                (reservations_dir / f"claim-{len(reservations):010d}").create_text(
                    str(self._id_after(staging_dir, first_id))
                )
                return staging_dir

    def _id_after(self, directory: HadoopPath, default: int) -> int:
        table = FolderTable(self._spark, str(directory), "message_id bigint")
        max_id_row = (
            table.read().orderBy(F.desc("message_id")).first()
            if table.exists()
            else None
        )
        return max_id_row.message_id + 1 if max_id_row else default

    def _stream_options(self) -> dict[str, int]:
        limit = self._max_files_per_batch
        return {"maxFilesPerTrigger": limit} if limit else {}
