"""Directory and small-file utilities for any file system that Spark supports."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Location:
    """A path or URI, accessed through Hadoop's ``FileSystem``."""

    spark: SparkSession
    path: str

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path.

        The catalog would resolve a relative path against its own directory.
        """
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path, or 0 if missing."""
        file_system, path = self._resolve()
        return (
            file_system.getContentSummary(path).getLength()
            if file_system.exists(path)
            else 0
        )

    def modified_at(self) -> int:
        """Return the file's modification time in epoch milliseconds."""
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).getModificationTime()

    def set_modified_at(self, mtime_ms: int) -> None:
        file_system, path = self._resolve()
        file_system.setTimes(path, mtime_ms, -1)
        if self.modified_at() != mtime_ms:
            raise OSError(
                f"the file system of {self.path} does not keep times of modification"
            )

    def data_files(self) -> list["Location"]:
        """List files non-recursively, sorted by name and excluding marker and checksum files."""
        file_system, path = self._resolve()
        names = sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )
        return [
            Location(self.spark, f"{self.path}/{name}")
            for name in names
            if name[0] not in "._"
        ]

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        if not file_system.mkdirs(path):
            raise OSError(f"cannot create {self.path}")

    def make_temporary_folder(self) -> Callable[[], object]:
        """Create a new directory that is deleted on exit. Return a callback to delete it sooner."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)
        return lambda: file_system.delete(path, True)

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        file_system, path = self._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively as ``(path, size_bytes)``, excluding marker and checksum files."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files.select("path", F.col("length").alias("size_bytes"))
