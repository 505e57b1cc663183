"""File utilities for any file system Spark is configured for: HDFS, S3, local disk."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same path in every session."""
        return self._file_system().makeQualified(self.hadoop_path()).toString()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system().getContentSummary(self.hadoop_path()).getLength()

    def exists(self) -> bool:
        return self._file_system().exists(self.hadoop_path())

    def children(self) -> list[str]:
        """Return sorted entry names, skipping those that start with ``_`` or ``.`` as Spark does."""
        if not self.exists():
            return []
        entries = self._file_system().listStatus(self.hadoop_path())
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._file_system().mkdirs(self.hadoop_path())

    def read_text(self) -> str:
        stream = self._file_system().open(self.hadoop_path())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create this file with the given text; it must not exist yet."""
        stream = self._file_system().create(self.hadoop_path(), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system().rename(self.hadoop_path(), target.hadoop_path()):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def _file_system(self):
        return self.hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedPath(Location):
    """A file or directory created by this process. Only owned paths are ever deleted."""

    def own_child(self, name: str) -> OwnedPath:
        return OwnedPath(self.spark, (self / name).path)

    def remove(self) -> bool:
        """Delete this path recursively and return whether anything was deleted."""
        return self._file_system().delete(self.hadoop_path(), True)


class OwnedFolder(OwnedPath):
    """An owned directory with a unique, randomly generated name."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid4().hex}").path)

    def remove_when_spark_exits(self) -> None:
        self.make_folder()
        self._file_system().deleteOnExit(self.hadoop_path())
