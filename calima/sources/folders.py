"""Directory listings and small marker files on any Hadoop-compatible file system."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on the cluster's storage: local, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def move_to(self, target: "Location") -> None:
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def add_file(self, name: str, text: str = "") -> None:
        """Atomically create a new file in this directory by writing a temporary file and renaming it."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
