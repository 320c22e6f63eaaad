"""Business report queries over a directory of raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from storelens import schemas
from storelens.analytics import baskets, refits, sketches
from storelens.sources.lake import open_lake
from storelens.sources.scratch import materialize, materialize_compact
from storelens.views import Chain


def format_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the conversion lift from a format change, using unchanged stores as controls."""
    chain = Chain(spark, data_dir)
    return refits.format_change_lift(chain.trusted(), chain.feed("store_snapshots"))


def basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down bills and revenue by store format and basket size."""
    return baskets.basket_size_distribution(Chain(spark, data_dir).bills_with_stores())


def bill_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and upper percentiles of bill amounts per store."""
    return baskets.amount_percentiles(Chain(spark, data_dir).silver_bills())


def bill_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bills with unusually high amounts for their store, which may be data entry errors."""
    bills = Chain(spark, data_dir).silver_bills()
    return baskets.amount_outliers(materialize(bills.select(*schemas.BILL)))


def bill_audit_sample(
    spark: SparkSession, data_dir: str, per_store: int = 20
) -> DataFrame:
    """Draw a deterministic sample of each store's bills, with weights, for a manual audit."""
    bills = Chain(spark, data_dir).silver_bills().select(*schemas.BILL, "_row_hash")
    return baskets.audit_sample(materialize_compact(bills), per_store)


def peak_checkout_load(
    spark: SparkSession, data_dir: str, window_minutes: int = 15
) -> DataFrame:
    """Find the peak checkout load per store and day, which hourly aggregates hide."""
    return baskets.checkout_peaks(Chain(spark, data_dir).silver_bills(), window_minutes)


def approx_distinct_bills(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate distinct bills per day, per week and overall for low-cost duplicate monitoring."""
    daily_sketches = sketches.daily_id_sketches(
        Chain(spark, data_dir).feed("raw_bills")
    )
    return sketches.distinct_bills(
        open_lake(spark, root).store("gold/bill_id_sketches", daily_sketches)
    )


def approx_bill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper-percentile bill amounts per format and week in bounded memory."""
    return sketches.amount_quantiles(Chain(spark, data_dir).bills_with_stores())


def frequent_bill_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent bill amounts per format in bounded memory."""
    return sketches.frequent_amounts(Chain(spark, data_dir).bills_with_stores())
