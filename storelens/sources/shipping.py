"""Distribute this library to the executors, so it does not need to be installed on them."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from storelens.sources.files import Location
from storelens.sources.scratch import create_scratch_dir

_supplied, _lock = WeakSet(), Lock()


def _zip_modules() -> bytes:
    package = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Ship the library once per application. Call before defining executor-side Python code."""
    sc = spark.sparkContext
    with _lock:
        # A library loaded from an archive was already distributed with the application.
        if sc not in _supplied and Path(__file__).is_file():
            target = Location(
                spark, f"{create_scratch_dir(spark)}/storelens-modules.zip"
            )
            target.write_bytes(_zip_modules())
            sc.addPyFile(target.qualified())
            _supplied.add(sc)
