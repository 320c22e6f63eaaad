"""Exact ranks, running totals and percentiles without sorting a whole group in one task.

Rows are partitioned into ordered blocks. Cumulative sums are computed within each block, then
offset by the totals of the preceding blocks.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from storelens.operators.joins import lookup_join
from storelens.sources.scratch import materialize

_BLOCKS_PER_DOUBLING = 4


def _cumulative_window(
    partition_cols: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _assign_range_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition into similarly sized blocks, materialized because the bounds are sampled."""
    return materialize(
        df.repartitionByRange(*order).withColumn("_block", F.spark_partition_id())
    )


def running_totals(
    df: DataFrame, order: Sequence[Column | str], **weights: Column
) -> DataFrame:
    """Compute global running totals of non-null weights. ``order`` must have no ties.

    Each weight ``name`` adds two columns: ``name``, the inclusive running total, and
    ``name_total``, the grand total. Only block totals are collected to the driver, at most one row
    per shuffle partition.
    """
    partitioned = _assign_range_blocks(df, order)
    block_totals = partitioned.groupBy("_block").agg(
        *[F.sum(w).alias(name) for name, w in weights.items()]
    )
    totals_by_block = {row["_block"]: row for row in block_totals.collect()}
    block_ids = range(max(totals_by_block, default=0) + 1)

    columns = {}
    for name, weight in weights.items():
        dtype = block_totals.schema[name].dataType.simpleString()
        subtotals = (
            totals_by_block[block_id][name] if block_id in totals_by_block else 0
            for block_id in block_ids
        )
        prefix_sums = list(accumulate(subtotals, initial=0))
        offsets = F.lit(prefix_sums).cast(f"array<{dtype}>")
        columns[name] = offsets[F.col("_block")] + F.sum(weight).over(
            _cumulative_window(["_block"], order)
        )
        columns[f"{name}_total"] = F.lit(prefix_sums[-1]).cast(dtype)
    return partitioned.withColumns(columns).drop("_block")


def with_index(
    df: DataFrame, order: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a global zero-based row index. ``order`` must have no ties."""
    numbered = running_totals(df, order, _position=F.lit(1))
    return numbered.select(*df.columns, (F.col("_position") - 1).alias(index_col))


def with_previous_row(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``previous``: the preceding row's ``order`` columns, or null for a group's first row.

    The last row of each block is copied into the next block, so a group can span multiple blocks.
    """
    group_keys = ["_group_hash", *group_cols]
    partitioned = _assign_range_blocks(
        df.withColumn("_group_hash", F.xxhash64(*group_cols)), [*group_keys, *order]
    )
    block_ids = F.lit(sorted(partitioned.agg(F.collect_set("_block")).first()[0])).cast(
        "array<int>"
    )
    next_block = F.get(
        block_ids, F.array_position(block_ids, F.col("_block")).cast("int")
    )
    boundary_rows = (
        partitioned.groupBy("_block")
        .agg(F.max(F.struct(*group_keys, *order)).alias("last"))
        .select("last.*", next_block.alias("_block"), F.lit(True).alias("_is_copy"))
    )
    window = Window.partitionBy(*group_keys, "_block").orderBy(
        F.desc("_is_copy"), *order
    )
    return (
        partitioned.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn("previous", F.lag(F.struct(*order)).over(window))
        .filter(F.isnull("_is_copy"))
        .select(*df.columns, "previous")
    )


def _accumulate_counts(
    counts: DataFrame, group_cols: Sequence[str], order: Column
) -> DataFrame:
    block_keys = [*group_cols, "_block"]
    offsets = (
        counts.groupBy(*block_keys)
        .agg(F.sum("count").alias("_size"))
        .select(
            *block_keys,
            (
                F.sum("_size").over(_cumulative_window(group_cols, ["_block"]))
                - F.col("_size")
            ).alias("_offset"),
            F.sum("_size").over(Window.partitionBy(*group_cols)).alias("group_count"),
        )
    )
    local_counts = counts.withColumn(
        "_within", F.sum("count").over(_cumulative_window(block_keys, [order]))
    )
    return (
        lookup_join(local_counts, offsets, block_keys, nulls_match=True)
        .withColumn("count_through", F.col("_offset") + F.col("_within"))
        .drop("_block", "_offset", "_within")
    )


def cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the cumulative distribution of a non-null numeric column within each group.

    The result has one row per distinct value, with its ``count``, the inclusive ascending running
    count ``count_through`` and the ``group_count``. Blocks are logarithmic buckets, so each group
    has at most a few hundred.
    """
    signed_log = F.signum(value_col) * F.log2(1 + F.abs(value_col))
    counts = df.groupBy(*group_cols, value_col).count()
    bucketed = counts.withColumn("_block", F.floor(signed_log * _BLOCKS_PER_DOUBLING))
    return _accumulate_counts(bucketed, group_cols, F.col(value_col))


def percentile_of(value_col: str, percent: int) -> Column:
    """Build a nearest-rank percentile aggregate over the output of :func:`cumulative_counts`.

    It selects the value at position ``ceil(n * percent / 100)``.
    """
    reaches_percentile = F.col("count_through") * 100 >= F.col("group_count") * percent
    return F.min(F.when(reaches_percentile, F.col(value_col)))


def with_rank(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Add ``rank``: one plus the number of rows in the group with a greater value."""
    counts = _assign_range_blocks(
        df.groupBy(*group_cols, value_col).count(), [*group_cols, F.desc(value_col)]
    )
    ranks = _accumulate_counts(counts, group_cols, F.desc(value_col)).select(
        *group_cols,
        value_col,
        (F.col("count_through") - F.col("count") + 1).alias("rank"),
    )
    return lookup_join(df, ranks, [*group_cols, value_col], nulls_match=True)
