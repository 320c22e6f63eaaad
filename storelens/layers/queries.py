"""Standalone queries that build intermediate tables from a directory of raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from storelens.layers import stores
from storelens.layers.store_hours import numbered_bills
from storelens.layers.uploads import combine_bill_feeds
from storelens.rules import REPORTING_PERIOD, Period
from storelens.views import Chain


def hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accepted bills by store and hour, whether or not a counter reading exists."""
    return Chain(spark, data_dir).hourly_sales()


def store_hour_grid(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Generate every store, date and trading hour of a period, to check for missing readings."""
    return stores.store_hour_grid(Chain(spark, data_dir).stores(), period)


def union_bill_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the main bill feed and till uploads of any column layout into one raw feed."""
    chain = Chain(spark, data_dir)
    return combine_bill_feeds(chain.feed("raw_bills"), chain.feed("bill_files"))


def expand_bill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode hourly counts into one numbered row per bill, for tools that need that grain."""
    return numbered_bills(Chain(spark, data_dir).trusted())
