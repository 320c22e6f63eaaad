"""Read and write binary part files from Spark tasks, on any file system that Arrow supports.

Files are written to a temporary path and renamed when complete. The final name depends on the
partition rather than the attempt, so a retried task overwrites its files instead of adding more.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from storelens.sources.files import Location

_BUFFER_BYTES = 1 << 20


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    file_system, path = _resolve(uri)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, path)


def generate_part_paths(folder: str, suffix: str) -> Iterator[str]:
    """Generate file paths for the current task that sort by partition, then by write order."""
    partition_id = TaskContext.get().partitionId()
    return (
        f"{folder}/part-{partition_id:07d}-{file_index:05d}{suffix}"
        for file_index in count()
    )


def prepare_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder if it is missing and return its fully qualified URI for use in tasks."""
    location = Location(spark, folder)
    location.make_folder()
    return location.qualified()


def write_with_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Run the tasks that write ``files`` and save the file list as the folder's manifest.

    Fails before writing any file if the folder already has a manifest.
    """
    files.write.parquet(f"{folder}/manifest")
    return read_manifest(files.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a completed output folder, with one row per file."""
    return spark.read.parquet(f"{folder}/manifest")


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a file list to about one file per partition.

    The list itself is tiny, but each ``path`` is expensive to process.
    """
    return files.repartitionByRange(max(files.count(), 1), "path")
