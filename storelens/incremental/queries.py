"""Incremental jobs over a directory of raw feeds whose rows include their arrival time.

Each job writes its tables to its own directory under ``root``, which defaults to scratch space.
Rerunning with the same root merges batches that have new rows and skips the rest.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens import schemas
from storelens.functions.clock import week_start
from storelens.functions.hashing import content_fingerprint
from storelens.functions.money import money_total, round_money
from storelens.incremental.store_history import StoreHistory
from storelens.layers.bills import outcome
from storelens.layers.store_hours import usable_sum
from storelens.rules import LATEST_WEEK, Period
from storelens.sources.lake import open_lake
from storelens.sources.parallel import run_concurrently
from storelens.views import Chain

BACKFILL_PERIOD = Period(date(2024, 3, 21), 7)


def _build_load_name(prefix: str, *feeds: DataFrame) -> str:
    """Build a load name from content fingerprints, so a load with new rows is reprocessed."""
    actions = [df.agg(content_fingerprint(df.columns)).first for df in feeds]
    return "_".join(
        [prefix, *(row[0] for row in run_concurrently(feeds[0].sparkSession, *actions))]
    )


def _aggregate_by_week(history: DataFrame) -> DataFrame:
    """Roll up the ledger's per-load history to one row per week."""
    total_columns = "silver_rows", "silver_amount"
    load_window, week_window = (
        Window.partitionBy(F.lit(0)).orderBy(name) for name in ("number", "load_week")
    )
    deltas = {
        name: F.col(name) - F.lag(name, default=0).over(load_window)
        for name in total_columns
    }
    return (
        history.withColumns(deltas)
        .groupBy(F.substring_index("batch", "_", 1).cast("date").alias("load_week"))
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("inserted", "updated", "deleted", *total_columns)
            ]
        )
        .withColumns({name: F.sum(name).over(week_window) for name in total_columns})
        .withColumn("silver_amount", round_money("silver_amount"))
    )


def store_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 store history from earlier snapshots, then merge the latest one."""
    snapshots = Chain(spark, data_dir).feed("store_snapshots")
    latest_date = snapshots.agg(F.max("listed_on")).first()[0]
    history = StoreHistory(open_lake(spark, root).within("stores"))
    history.merge(snapshots.filter(F.col("listed_on") < latest_date))
    history.merge(snapshots.filter(F.col("listed_on") == latest_date))
    return history.table.read()
