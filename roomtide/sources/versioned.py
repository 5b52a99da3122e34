"""Parquet tables that can be safely rebuilt or updated during concurrent reads.

Overwriting a directory in place loses data if the job fails midway, and breaks active readers.
Instead, each write goes to a new subdirectory, and a small manifest records the current
subdirectories and the batches they include. The subdirectories are hidden and a marker file is
placed in the table root, so that a plain Parquet reader fails instead of reading superseded rows.

A long-running job deletes the subdirectories it wrote an hour after they are superseded.
Those from earlier runs are retained; ``unused_folders`` lists the ones eligible for cleanup.
"""

from __future__ import annotations

import dataclasses
import json
import math
import time
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomtide.functions.times import HOUR, to_partition_date, floor_div
from roomtide.operators.balanced import ROWS_PER_TASK, spread_join
from roomtide.sources.endpoints import BatchId
from roomtide.sources.paths import HadoopPath
from roomtide.workspace import cached, materialize, scratch_folder

Day = date | None
# A date and a subpartition number. In a selection, a bare date matches all its subpartitions.
PartitionKey = tuple[Day, int]
PartitionSelection = Collection[Day | PartitionKey]

VERSIONS_DIR = "_versions"
DATA_DIR = "_data"
NOTICE_FILE = "VERSIONED-TABLE.txt"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# How long a reader may keep using a superseded version.
GRACE_SECONDS = HOUR

WRITERS_PER_DAY = 16
ROWS_PER_RUN = 2**16
# A task that writes to more partitions than this falls back to sorting the remaining rows.
MAX_OPEN_FILES = 32

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class _Manifest:
    """Metadata describing one table version."""

    schema: dict | None = None
    by_day_of: str | None = None
    day_column: str = "day"
    hourly: bool = False
    buckets: int = 1
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    identity: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def parts(self) -> int:
        return self.buckets * (24 if self.hourly else 1)


class VersionedTable:
    """A single-writer Parquet table with atomic commits.

    With ``by_day_of``, rows are partitioned by the date of that timestamp column, and an update
    rewrites only the affected dates. The partition column is named ``day_column`` and is read
    back only if the written rows included it. Dates can be subpartitioned by hour (``hourly``)
    and by sensor hash (``buckets``). An existing table keeps its partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by_day_of: str | None = None,
        day_column: str = "day",
        hourly: bool = False,
        buckets: int = 1,
    ) -> None:
        self._spark = spark
        self.path = HadoopPath(spark, path)
        self._data = self.path / DATA_DIR
        self._version = 0
        self._contents = _Manifest(None, by_day_of, day_column, hourly, buckets)
        self._own_writes: dict[str, float | None] = {}

    def exists(self) -> bool:
        """Return whether anything has been written, even an empty DataFrame."""
        return self._current().schema is not None

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        self._current()
        return self._version

    def identity(self) -> str:
        """Return the table's permanent random ID, used in the batch IDs of its jobs."""
        return self._current().identity

    def has(self, batch: BatchId | None) -> bool:
        """Return whether the batch has been committed."""
        return batch is not None and batch.number < self.next_batch(batch.writer).number

    def last_batch(self, writer: str) -> BatchId | None:
        """Return the ID of the writer's latest committed batch, if any."""
        batch_number = self._current().last_batches.get(writer)
        return None if batch_number is None else BatchId(writer, batch_number)

    def next_batch(self, writer: str) -> BatchId:
        """Return the ID of the writer's next uncommitted batch."""
        last = self.last_batch(writer)
        return BatchId(writer, last.number + 1 if last else 0)

    def days(self) -> set[Day]:
        """Return the dates that have rows; ``None`` represents null timestamps."""
        return {day for day, _ in self.pieces()}

    def pieces(self) -> set[PartitionKey]:
        """Return the keys of all non-empty partitions."""
        self._time_column()
        return set(map(_parse_partition_key, self._contents.folders))

    def pieces_of(self, rows: DataFrame) -> set[PartitionKey]:
        """Return the keys of the partitions that ``rows`` would be written to."""
        partitions_df = rows.select(
            to_partition_date(self._time_column()), self._part()
        ).distinct()
        return set(map(tuple, partitions_df.collect()))

    def read(
        self, pieces: PartitionSelection | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read all rows, or only the partitions selected by ``pieces``.

        If the table does not exist yet, return an empty DataFrame with the schema of ``like``.
        """
        manifest = self._current()
        if manifest.schema is None and like is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = (
            like.schema
            if manifest.schema is None
            else StructType.fromJson(manifest.schema)
        )
        data_dirs = manifest.folders
        if pieces is not None:
            data_dirs = [
                name for name in data_dirs if _is_partition_selected(name, pieces)
            ]
        if not data_dirs:
            nulls = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            return self._spark.range(1).select(*nulls).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", str(self._data))
        return reader.parquet(*(f"{self._data}/{name}" for name in data_dirs)).select(
            *schema.names
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition key, so that tasks do not each open a file for every partition."""
        manifest = self._contents
        salt = F.spark_partition_id() % max(WRITERS_PER_DAY // manifest.parts, 1)
        shuffle_keys = {
            "_day": to_partition_date(manifest.by_day_of),
            "_part": self._part(),
            "_writer": salt,
        }
        # The hint lets Spark split skewed partitions and coalesce small ones.
        return (
            rows.withColumns(shuffle_keys)
            .hint("rebalance", *shuffle_keys)
            .drop(*shuffle_keys)
        )

    def gather_sensors(self, rows: DataFrame, size: int, name: str) -> DataFrame:
        """Repartition so that each sensor's rows share a task and no task spans multiple buckets.

        ``size`` is the row count, and the partition ID is added as column ``name``. Neither
        grouping on keys that include this column nor writing the result needs another shuffle.
        """
        buckets = self._current().buckets
        tasks_per_bucket = max(math.ceil(size / (buckets * ROWS_PER_TASK)), 1)
        partition_id = self._bucket() * tasks_per_bucket + F.pmod(
            F.hash("sensor_id"), tasks_per_bucket
        )
        return rows.withColumn(name, partition_id.cast("int")).repartitionById(
            buckets * tasks_per_bucket, name
        )

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Append rows, casting them to the table's schema."""
        self.replace(rows, pieces=(), batch=batch)

    def replace(
        self,
        rows: DataFrame,
        pieces: PartitionSelection | None = None,
        batch: BatchId | None = None,
        based_on: int | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite the whole table, or the partitions selected by ``pieces``, with ``rows``.

        If the rows derive from this table, pass the version read as ``based_on`` to avoid
        overwriting a concurrent write. Set ``gathered`` to skip the shuffle for rows already
        clustered by partition, either by this table's methods or by being read from it.
        """
        if self.has(batch):
            return
        previous = self._current()
        if based_on not in (None, self._version):
            raise RuntimeError(
                f"another job changed {self.path} meanwhile; run this one again"
            )
        if not self._version:
            self._claim_folder()
        retained_dirs = []
        if pieces is not None and previous.schema is not None:
            retained_dirs = [
                name
                for name in previous.folders
                if not (pieces and _is_partition_selected(name, pieces))
            ]
            schema = StructType.fromJson(previous.schema)
            rows = rows.select(
                *(F.col(column.name).cast(column.dataType) for column in schema)
            )
        name = f"write=v{self._version + 1}-{uuid.uuid4().hex[:12]}"
        self._write(rows, name, gathered)
        self._commit(
            dataclasses.replace(
                previous,
                schema=rows.schema.jsonValue(),
                folders=retained_dirs + self._leaves(name),
                last_batches=previous.last_batches
                | ({batch.writer: batch.number} if batch else {}),
            )
        )
        self._own_writes[name] = None
        self._remove_own_superseded(previous)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: BatchId | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``."""
        if self.has(batch):
            return
        with cached(updates_df):
            partitions = (
                self.pieces_of(updates_df) if self._current().by_day_of else None
            )
            version = self.version()
            self.replace(
                merge_fn(self.read(partitions, like=updates_df), updates_df),
                partitions,
                batch,
                version,
            )

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing all rows with matching keys. Keys must determine the partition."""

        def replace_matching_rows(
            existing_df: DataFrame, new_df: DataFrame
        ) -> DataFrame:
            # Exact duplicates differ only by position, which is stable once materialized.
            chunk_id = floor_div(F.monotonically_increasing_id(), ROWS_PER_RUN)
            chunked_df = materialize(
                existing_df.withColumn("_run", chunk_id), scratch_dir
            )
            new_keys_df = new_df.select(*keys, F.lit(True).alias("_taken")).distinct()
            joined_df = spread_join(
                chunked_df, new_keys_df, keys, F.col("_run"), "left"
            )
            return (
                joined_df.filter(F.isnull("_taken"))
                .select(*new_df.columns)
                .unionByName(new_df)
            )

        with scratch_folder(self._spark) as scratch_dir:
            self.merge(updates_df, replace_matching_rows)

    def compact(self, most_folders: int = 16) -> None:
        """Compact partitions fragmented across more than ``most_folders`` directories."""
        self._time_column()
        version = self._version
        dir_counts = Counter(map(_parse_partition_key, self._contents.folders))
        if fragmented := {
            key for key, count in dir_counts.items() if count > most_folders
        }:
            self.replace(self.read(fragmented), fragmented, based_on=version)

    def undo(self, batch: BatchId) -> None:
        """Roll back ``batch`` if it has been committed. It must be the latest commit."""
        if not self.has(batch):
            return
        previous = self._load(self._version - 1)
        if previous.last_batches.get(batch.writer, -1) >= batch.number:
            raise ValueError(f"{self.path} has changed since batch {batch}")
        self._commit(previous)

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned directories, deletable once no job uses an older version."""
        manifest = self._current()
        all_dirs = [
            leaf for name in self._data.names("write=") for leaf in self._leaves(name)
        ]
        return [
            f"{self._data}/{name}"
            for name in sorted(set(all_dirs) - set(manifest.folders))
        ]

    def _claim_folder(self) -> None:
        """Create the marker file, raising if the first version would hide plain Parquet data."""
        names = self.path.names()
        if any(name.endswith(".parquet") or "=" in name for name in names):
            raise ValueError(
                f"{self.path} holds a plain table; copy it into a new folder"
            )
        if NOTICE_FILE not in names:
            (self.path / NOTICE_FILE).create_text(
                "Read this folder with roomtide's VersionedTable.\n"
            )

    def _write(self, rows: DataFrame, name: str, gathered: bool) -> None:
        manifest = self._contents
        target = f"{self._data}/{name}"
        if not manifest.by_day_of:
            rows.write.parquet(target)
            return
        partition_columns = {manifest.day_column: to_partition_date(manifest.by_day_of)}
        partition_columns |= {"part": self._part()} if manifest.parts > 1 else {}
        if not gathered:
            self.gather(rows).withColumns(partition_columns).write.partitionBy(
                *partition_columns
            ).parquet(target)
            return
        # Each task writes few partitions, so keeping a file open for each avoids sorts and spills.
        original_limit = self._spark.conf.get(_OPEN_FILES_SETTING)
        self._spark.conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)
        try:
            rows.withColumns(partition_columns).write.partitionBy(
                *partition_columns
            ).parquet(target)
        finally:
            self._spark.conf.set(_OPEN_FILES_SETTING, original_limit)

    def _part(self) -> Column:
        manifest = self._contents
        hour = F.zeroifnull(F.hour(manifest.by_day_of)) if manifest.hourly else F.lit(0)
        if manifest.buckets == 1:
            return hour
        return hour * manifest.buckets + self._bucket()

    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(F.col("sensor_id").cast("bigint")), self._contents.buckets
        )

    def _remove_own_superseded(self, previous: _Manifest) -> None:
        """Delete data written by this instance once neither readers nor ``undo`` can need it."""
        referenced = {
            leaf.partition("/")[0] for leaf in previous.folders + self._contents.folders
        }
        now = time.monotonic()
        for name, unused_since in list(self._own_writes.items()):
            if name in referenced:
                self._own_writes[name] = None
            elif unused_since is None:
                self._own_writes[name] = now
            elif now - unused_since >= GRACE_SECONDS:
                expired_dir = self._data / name
                expired_dir.file_system.delete(expired_dir.java_path, True)
                del self._own_writes[name]

    def _leaves(self, name: str) -> list[str]:
        if not self._contents.by_day_of:
            return [name]
        days = (self._data / name).names(f"{self._contents.day_column}=")
        day_dirs = [f"{name}/{day}" for day in days]
        if self._contents.hourly or self._contents.buckets > 1:
            return [
                f"{day}/{part}"
                for day in day_dirs
                for part in (self._data / day).names("part=")
            ]
        return day_dirs

    def _time_column(self) -> str:
        time_column = self._current().by_day_of
        if time_column is None:
            raise ValueError(f"the table at {self.path} is not laid out by day")
        return time_column

    def _current(self) -> _Manifest:
        # Versions are consecutive, so exponential search finds the latest without listing files.
        latest_version, step = self._version, 1
        while step:
            if self._version_file(latest_version + step).exists():
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        if latest_version != self._version:
            self._version, self._contents = latest_version, self._load(latest_version)
        return self._contents

    def _load(self, version: int) -> _Manifest:
        if version == 0:
            return dataclasses.replace(
                self._contents, schema=None, folders=[], last_batches={}
            )
        return _Manifest(**json.loads(self._version_file(version).read_text()))

    def _commit(self, manifest: _Manifest) -> None:
        self._version_file(self._version + 1).create_text(
            json.dumps(dataclasses.asdict(manifest))
        )
        self._version, self._contents = self._version + 1, manifest

    def _version_file(self, version: int) -> HadoopPath:
        return self.path / f"{VERSIONS_DIR}/{version:010d}.json"


def _parse_partition_key(folder: str) -> PartitionKey:
    _, day, *part = (segment.partition("=")[2] for segment in folder.split("/"))
    return None if day == NULL_PARTITION else date.fromisoformat(day), (
        int(part[0]) if part else 0
    )


def _is_partition_selected(folder: str, selection: PartitionSelection) -> bool:
    partition_key = _parse_partition_key(folder)
    return partition_key in selection or partition_key[0] in selection
