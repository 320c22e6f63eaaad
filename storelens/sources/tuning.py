"""Writer options and session settings that keep a job's disk usage proportional to its row count."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_TASK_BYTES = str(16 << 20)

# Feed rows that one task can sort in memory. Much smaller tasks would produce many small files.
ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_TASK = 20_000

# Row hashes dominate table size. Zstandard halves these hex strings; Snappy doesn't compress them.
# Higher Zstandard levels compress them worse, as they waste bytes encoding coincidental matches.
_FILE_OPTIONS = {
    "parquet": {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "1",
        "parquet.block.size": _TASK_BYTES,
        # Delta-encodes ids and timestamps, and stores hash lengths separately from the values.
        "parquet.writer.version": "PARQUET_2_0",
    },
    "orc": {
        "compression": "zstd",
        "orc.compression.zstd.level": "1",
        "orc.stripe.size": _TASK_BYTES,
    },
}

WRITE_SETTINGS = {
    # Sorting feed rows takes about 30x their on-disk size, so larger tasks would spill.
    "spark.sql.files.maxPartitionBytes": _TASK_BYTES,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": _TASK_BYTES,
    # Otherwise shuffle files from completed writes stay on disk until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_holders, _lock = Counter(), Lock()


def file_options(table_format: str) -> dict[str, str]:
    """Return writer options that produce compact, splittable files."""
    return _FILE_OPTIONS.get(table_format, {})


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the tasks needed to sort ``rows`` rows without spilling or leaving cores idle."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK)
    return max(1, parallelism, math.ceil(rows / ROWS_PER_TASK))


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    Contexts may overlap, including across threads. Each setting is reference-counted and unset
    when the last context using it exits.
    """
    with _lock:
        managed_keys = [
            k for k in settings if _holders[spark, k] or spark.conf.get(k, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _holders[spark, key] += 1
    try:
        yield
    finally:
        with _lock:
            for key in managed_keys:
                _holders[spark, key] -= 1
                if not _holders[spark, key]:
                    del _holders[spark, key]
                    spark.conf.unset(key)


@contextmanager
def shuffles_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily raise the initial shuffle partition count if it is too low for ``rows`` rows.

    Adaptive execution coalesces small partitions, but can't split those of a sort or aggregation.
    """
    task_count = estimate_task_count(spark, rows)
    needs_more_partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) < task_count
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(task_count)
    }
    with session_defaults(spark, settings if needs_more_partitions else {}):
        yield
