"""Gold: footfall joined with sales, per store and hour.

Hourly sales have about as many rows as the readings, so joins use sort-merge rather than broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens import schemas
from storelens.functions.clock import is_weekend
from storelens.functions.money import exact_total, money_total
from storelens.layers.bills import with_time_buckets
from storelens.layers.readings import has_visitors
from storelens.layers.stores import enrich_with_stores, known_stores
from storelens.operators.joins import lookup_join
from storelens.operators.reshape import expand_counts
from storelens.rules import STORE_HOUR


def hourly_sales(bills: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate ``bills``, ``revenue`` and any extra ``measures`` per store-hour.

    A bill with a null id adds to the revenue but not to the count.
    """
    return (
        with_time_buckets(bills)
        .groupBy(*STORE_HOUR)
        .agg(
            F.count("bill_id").alias("bills"),
            money_total("bill_amount").alias("revenue"),
            *measures,
        )
    )


def exact_bill_totals() -> list[Column]:
    """Return reconciliation aggregates: ``bill_rows``, including null ids, and their ``amount``."""
    return [F.count("*").alias("bill_rows"), exact_total("bill_amount").alias("amount")]


def conform_footfall(silver: DataFrame) -> DataFrame:
    """Project readings to their Gold columns. Here ``sensor_ok`` depends only on the count."""
    return silver.select(
        *STORE_HOUR,
        is_weekend().alias("is_weekend"),
        "footfall",
        has_visitors().alias("sensor_ok"),
    )


def fill_missing_sales(hours: DataFrame) -> DataFrame:
    """Fill null ``bills`` and ``revenue`` with zero, as an hour without a match had no sales."""
    return hours.fillna({"bills": 0, "revenue": 0.0})


def join_hourly_sales(hours: DataFrame, sales: DataFrame) -> DataFrame:
    """Left join sales to rows that are unique by store-hour, reusing the shuffles of both sides."""
    return fill_missing_sales(hours.join(sales.hint("merge"), STORE_HOUR, "left"))


def with_conversion_rate(hours: DataFrame) -> DataFrame:
    """Add bills per visitor, as a ratio that may exceed 1. It is null for an unusable hour."""
    rate = F.when(F.col("sensor_ok"), F.col("bills") / F.col("footfall"))
    return hours.withColumn("conversion_rate", rate)


def filter_usable_hours(hours: DataFrame, usable: bool = True) -> DataFrame:
    """Filter to the hours in which the counter worked, or failed if ``usable`` is false."""
    return hours.filter(F.col("sensor_ok") == usable)


def usable_sum(count_col: str) -> Column:
    """Return an aggregate that sums a count over the usable hours, or zero if none is usable."""
    return F.sum(F.when(F.col("sensor_ok"), F.col(count_col)).otherwise(0))


def build_store_hour(
    silver: DataFrame, sales: DataFrame, stores: DataFrame
) -> DataFrame:
    """Build the Gold table: every reading joined to its store and its hour's accepted sales.

    Duplicate readings are kept, each with the hour's full sales. Unknown stores are also kept.
    """
    with_sales = fill_missing_sales(
        lookup_join(conform_footfall(silver), sales.hint("merge"), STORE_HOUR)
    )
    return with_conversion_rate(enrich_with_stores(with_sales, stores)).select(
        *schemas.GOLD
    )


def trusted_readings(deduped_readings: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the trusted table without sales columns, for queries that don't need bills."""
    return lookup_join(
        conform_footfall(deduped_readings), known_stores(stores), ["store_id"], "inner"
    )


def build_trusted_store_hours(
    deduped_readings: DataFrame, sales: DataFrame, stores: DataFrame
) -> DataFrame:
    """Build Gold rows with a unique key: the latest reading per trading hour of known stores.

    Columns of ``sales`` that aren't in the Gold schema are appended at the end.
    """
    with_sales = join_hourly_sales(conform_footfall(deduped_readings), sales)
    hours = lookup_join(with_sales, known_stores(stores), ["store_id"], "inner")
    extra_cols = [name for name in sales.columns if name not in schemas.GOLD]
    return with_conversion_rate(hours).select(*schemas.GOLD, *extra_cols)


def numbered_bills(hours: DataFrame) -> DataFrame:
    """Explode each hour's ``bills`` count into one row per bill, with a 1-based ``bill_number``."""
    counts = hours.select(*STORE_HOUR, "bills")
    return expand_counts(counts, "bills", "bill_number").select(
        *STORE_HOUR, "bill_number", "bills"
    )
