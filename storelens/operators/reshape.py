"""Operators for combining, repartitioning and reshaping DataFrames."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), feeds
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition before a step that multiplies rows or is expensive relative to its input size.

    The partition count is explicit so that AQE does not coalesce the small partitions.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def prevent_filter_pushdown(df: DataFrame, *col_names: str) -> DataFrame:
    """Prevent downstream filters from re-evaluating expensive columns on every reference.

    Spark pushes filters through a projection by inlining its expressions, but not through a
    generator, even one that yields exactly one row.
    """
    other_cols = [name for name in df.columns if name not in col_names]
    return df.select(*other_cols, F.inline(F.array(F.struct(*col_names)))).select(
        *df.columns
    )


def expand_counts(
    df: DataFrame, count_col: str, index_col: str, chunk: int = 10_000
) -> DataFrame:
    """Explode each row with a count of n into n rows, numbered 1 to n in ``index_col``.

    Large counts are split into chunks and repartitioned before exploding, so no single task or
    array has to hold a row's full expansion.
    """
    count = F.col(count_col).cast("bigint")
    chunk_starts = F.sequence(
        F.lit(1).cast("bigint"), count, F.lit(chunk).cast("bigint")
    )
    chunks = df.filter(count > 0).withColumn("_first", F.explode(chunk_starts))
    indices = F.sequence("_first", F.least(F.col("_first") + (chunk - 1), count))
    return (
        spread(chunks, *chunks.columns)
        .withColumn(index_col, F.explode(indices))
        .drop("_first")
    )


def compute_metrics(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute global aggregates in one pass and return them as ``(metric, value)`` rows."""
    metrics = df.agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    return metrics.unpivot([], list(aggregates), "metric", "value")


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one ``(table_name, row_count)`` row per table."""
    return union_feeds(
        *[
            table.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
            for name, table in tables.items()
        ]
    )
