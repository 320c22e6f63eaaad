"""Joins that tolerate key skew on the left side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join a skewed ``df`` to a ``lookup`` table that has few rows per key.

    No broadcast hint is used: Spark broadcasts ``lookup`` if it is under the size threshold.
    Otherwise, adaptive query execution (AQE) splits the skewed partitions of ``df``, but only if
    neither of the join's shuffles is shared with an adjacent aggregate on the same keys. Adding a
    hash to the join keys prevents that sharing. The hash is only 32 bits because it doesn't
    compress.

    The result has the columns of ``df``, followed by the remaining columns of ``lookup``.
    """
    join_keys = {"_key_hash": F.hash(*keys)}
    if nulls_match:
        join_keys["_key"] = F.struct(*keys)
        right, on = lookup.withColumns(join_keys).drop(*keys), [*join_keys]
    else:
        right, on = lookup.withColumns(join_keys), [*join_keys, *keys]
    joined = df.withColumns(join_keys).join(right, on, how)
    left_cols = df.columns
    return joined.select(
        *left_cols, *[name for name in joined.columns if name not in [*left_cols, *on]]
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Join each row to the latest version of its key that took effect at or before ``time_col``.

    Both sides are unioned and forward-filled per key, so the cost scales with the sum of their
    sizes rather than the product. Aggregate ``df`` to one row per key and time first, because each
    key is sorted by a single task.
    """
    value_cols = [
        name for name in versions.columns if name not in (*keys, valid_from_col)
    ]
    changes = versions.select(
        *keys,
        F.col(valid_from_col).alias(time_col),
        F.struct(*value_cols).alias("_version")
    ).distinct()
    is_left_row = F.col("_version").isNull()
    window = (
        Window.partitionBy(*keys)
        .orderBy(time_col, is_left_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(changes, allowMissingColumns=True)
        .withColumn("_current", F.last("_version", ignorenulls=True).over(window))
        .filter(is_left_row)
        .select(*df.columns, "_current.*")
    )
