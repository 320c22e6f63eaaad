"""Deduplication and top-N selection by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.sources.tuning import estimate_task_count

Columns = Sequence[Column | str]

# Large enough for the top-k sketch to find every key that has more than 0.1% of the rows.
_MAX_TRACKED_KEYS = 4_096
_HOT_KEY_THRESHOLD = 1_000


def top_per_key(df: DataFrame, keys: Columns, order: Columns, n: int) -> DataFrame:
    """Return the top ``n`` rows per key, numbered in ``position``. Null keys compare equal.

    Spark applies a row number limit both before and after the shuffle, so a hot key shuffles at
    most ``n`` rows per input task.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("position", F.row_number().over(window))
    return ranked.filter(F.col("position") <= n)


def first_per_key(df: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Return the first row for each key."""
    return top_per_key(df, keys, order, 1).drop("position")


def pack_hash(df: DataFrame, derived_hash: Column | None = None) -> DataFrame:
    """Convert ``_row_hash`` to binary for a shuffle: it is the widest column and doesn't compress.

    A hash equal to ``derived_hash``, an expression over the other columns, is stored as empty
    bytes. If the column is already binary, the DataFrame is returned unchanged.
    """
    if ("_row_hash", "binary") in df.dtypes:
        return df
    packed = F.unhex("_row_hash")
    if derived_hash is not None:
        packed = F.when(F.col("_row_hash") == derived_hash, F.lit(b"")).otherwise(
            packed
        )
    return df.withColumn("_row_hash", packed)


def unpack_hash(df: DataFrame, derived_hash: Column | None = None) -> DataFrame:
    """Reverse :func:`pack_hash`, given the same ``derived_hash``."""
    hex_hash = F.lower(F.hex("_row_hash"))
    if derived_hash is not None:
        hex_hash = F.when(F.length("_row_hash") == 0, derived_hash).otherwise(hex_hash)
    return df.withColumn("_row_hash", hex_hash)


def dedup_latest(
    df: DataFrame, keys: Columns = ("bill_id",), tiebreakers: Columns = ()
) -> DataFrame:
    """Keep the most recently ingested row for each key.

    Rows from the same load share an ingestion time, so ties are broken by the smallest row hash.
    This makes the result deterministic under any partitioning. Use ``tiebreakers`` to order exact
    duplicates as well.
    """
    order = [F.desc("_ingested_at"), "_row_hash", *tiebreakers]
    return unpack_hash(first_per_key(pack_hash(df), keys, order))


def repartition_for_dedup(
    df: DataFrame,
    key: str,
    derived_hash: Column,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Range-partition by ``key`` so that :func:`dedup_latest` needs no additional shuffle.

    An eager first pass determines the partition count and detects hot keys, which are deduplicated
    before repartitioning. If ``derived_hash`` reproduces every row's hash, the hash column is
    dropped before the shuffle and recomputed afterwards. ``enrich`` adds columns before the
    shuffle, since a later join could reshuffle the rows along with their hashes.
    """
    key_hash = F.xxhash64(key)
    max_tracked = F.lit(_MAX_TRACKED_KEYS)
    # Compare outside the aggregate so Spark can optimize it away when both sides are identical.
    hash_checks = df.select(
        key, F.col("_row_hash").eqNullSafe(derived_hash).alias("_derivable")
    )
    row_count, frequent_keys, all_derivable = hash_checks.agg(
        F.count("*"),
        F.call_function("approx_top_k", key_hash, max_tracked, max_tracked),
        F.bool_and("_derivable"),
    ).first()
    if hot_keys := [
        value for value, count in frequent_keys if count >= _HOT_KEY_THRESHOLD
    ]:
        is_hot = key_hash.isin(hot_keys)
        df = enrich(df.filter(~is_hot)).unionByName(
            dedup_latest(enrich(df.filter(is_hot)), [key])
        )
    else:
        df = enrich(df)
    num_partitions = estimate_task_count(df.sparkSession, row_count)
    if not all_derivable:
        return unpack_hash(pack_hash(df).repartitionByRange(num_partitions, key))
    partitioned = df.drop("_row_hash").repartitionByRange(num_partitions, key)
    return partitioned.withColumn("_row_hash", derived_hash)


def supersedes(other: Column) -> Column:
    """Check whether :func:`dedup_latest` prefers this row to ``other``, a struct with lineage."""
    ingested_at = F.col("_ingested_at")
    return (ingested_at > other["_ingested_at"]) | (
        (ingested_at == other["_ingested_at"])
        & (F.col("_row_hash") < other["_row_hash"])
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return duplicate keys with their row count in ``copies`` and any extra ``aggregates``."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("copies"), *aggregates)
        .filter("copies > 1")
    )
