"""Paths on any file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory path with the operations needed to commit output."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")
        self.java_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self.file_system = self.java_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.java_path.getName()

    @property
    def qualified(self) -> HadoopPath:
        """The fully qualified path, including the file system scheme."""
        return HadoopPath(
            self._spark, self.file_system.makeQualified(self.java_path).toString()
        )

    @property
    def parent(self) -> HadoopPath:
        """The parent directory."""
        return HadoopPath(self._spark, self.qualified.java_path.getParent().toString())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self.file_system.exists(self.java_path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self.file_system.isFile(self.java_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self.file_system.getContentSummary(self.java_path).getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self.file_system.mkdirs(self.java_path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of directory entries that start with ``prefix``."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.java_path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self.file_system.rename(self.java_path, target.java_path):
            raise OSError(f"could not rename {self} to {target}")

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self.file_system.open(self.java_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Atomically create a small file, failing if it already exists."""
        temp_path = self.parent / f".draft-{uuid.uuid4().hex}"
        stream = self.file_system.create(temp_path.java_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_path.move_to(self)
