"""Storage for intermediate results that survives executor loss.

Results are written as Parquet under the shared folder set by ``spark.checkpoint.dir``. Cleanup
only deletes the uniquely named folders that this module creates.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roomtide.sources.paths import HadoopPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def create_work_folder(spark: SparkSession, name: str) -> str:
    """Create an empty folder that all executors can access and that is deleted on application exit."""
    folder = _new_folder(spark, name)
    folder.file_system.deleteOnExit(folder.java_path)
    return str(folder)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a work folder and delete it on context exit, so long-running jobs do not leak files."""
    folder = _new_folder(spark, "scratch")
    try:
        yield str(folder)
    finally:
        folder.file_system.delete(folder.java_path, True)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, computing them once and truncating lineage."""
    spark = rows.sparkSession
    path = f"{folder or create_work_folder(spark, 'step')}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost partitions are recomputed.

    Spark does not reuse shuffles downstream of a cache, so prefer ``materialize`` for the input
    to time series operations.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _new_folder(spark: SparkSession, name: str) -> HadoopPath:
    folder = (
        HadoopPath(spark, _shared_folder(spark)) / f"roomtide-{name}-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    return folder


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )
