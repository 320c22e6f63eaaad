"""Helpers for running Python functions on executors over size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storelens.sources.shipping import ship_library

SLICE_BYTES = 2 << 20
_ROW_BYTES = 256


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of up to ``SLICE_BYTES``. An oversized text gets its own slice."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    start = 0
    while start < len(texts):
        limit = (cumulative_bytes[start - 1] if start else 0) + SLICE_BYTES
        stop = max(
            start + 1, int(np.searchsorted(cumulative_bytes, limit, side="right"))
        )
        yield slice(start, stop)
        start = stop


def batched_text_udf(
    spark: SparkSession, batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to size-bounded slices of a text column.

    The texts must be non-null, and ``batch_fn`` must return one value per text.
    """
    ship_library(spark)

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts):
                yield batch_fn(texts[text_slice])

    return F.arrow_udf(process_slices, return_type)


def text_struct_udf(
    spark: SparkSession, text_fn: Callable[[str], dict[str, Any]], schema_ddl: str
) -> Callable[[Column], Column]:
    """Create a :func:`batched_text_udf` from a function that maps one text to struct fields."""
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema_ddl)))
    return batched_text_udf(
        spark,
        lambda texts: pa.array(map(text_fn, texts.to_pylist()), struct_type),
        schema_ddl,
    )


def map_batches(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[dict[str, Any]]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition and emit its records in size-bounded batches."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for record in partition_fn(batches):
            buffer.append(record)
            buffer_size += _ROW_BYTES + sum(
                len(v) for v in record.values() if hasattr(v, "__len__")
            )
            if buffer_size >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def records(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 64
) -> Iterator[dict[str, Any]]:
    """Yield each row as a dictionary, converting ``chunk_size`` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()
