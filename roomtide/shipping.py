"""Distribute files to all current and future executors through shared storage."""

import io
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from roomtide.sources.paths import HadoopPath
from roomtide.workspace import create_work_folder

_PACKAGE_DIR = Path(__file__).parent
_SHIPPED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_file(spark: SparkSession, content: bytes) -> str:
    """Distribute a file to executors and return the name to pass to ``SparkFiles.get``."""
    path = _write_shared_file(spark, content, ".bin")
    spark.sparkContext.addFile(str(path))
    return path.name


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on Python workers, even when run from a local checkout."""
    if spark.sparkContext in _SHIPPED_CONTEXTS or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            zf.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(
        str(_write_shared_file(spark, buffer.getvalue(), ".zip"))
    )
    _SHIPPED_CONTEXTS.add(spark.sparkContext)


def _write_shared_file(spark: SparkSession, content: bytes, suffix: str) -> HadoopPath:
    filename = f"roomtide-{uuid.uuid4().hex}{suffix}"
    path = HadoopPath(spark, create_work_folder(spark, "file")).qualified / filename
    path.create_bytes(content)
    return path
