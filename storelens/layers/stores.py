"""Store dimension lookups and the grid of store trading hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens import schemas
from storelens.functions.clock import is_weekend
from storelens.operators.joins import lookup_join
from storelens.operators.reshape import spread
from storelens.operators.screening import bloom_might_contain
from storelens.rules import TRADING_HOURS, Period, TradingHours


def known_stores(stores: DataFrame) -> DataFrame:
    """Return the stores with a non-null city. Only their sales are accepted."""
    return stores.filter(F.col("city").isNotNull()).select(*schemas.STORES)


def filter_to_known_stores(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Keep the rows of known stores."""
    return lookup_join(rows, known_stores(stores), ["store_id"], "left_semi")


def enrich_with_stores(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``city`` and ``format``, which are null for stores missing from the store table."""
    return lookup_join(rows, stores.select(*schemas.STORES), ["store_id"])


def needs_store_lookup(rows: DataFrame, stores: DataFrame) -> Column:
    """Return a predicate on ``rows`` that matches missing, duplicated or null-city stores.

    It uses a Bloom filter, so false positives are possible. Building it eagerly scans the store ids.
    """
    # Any partition may contain every store, so fewer partitions shuffle fewer ids.
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    unresolved_stores = (
        enrich_with_stores(
            rows.select("store_id").coalesce(num_partitions).distinct(), stores
        )
        .groupBy("store_id")
        .agg(F.count("*").alias("entries"), F.count("city").alias("cities"))
        .filter("entries > 1 OR cities = 0")
    )
    return bloom_might_contain(unresolved_stores, "store_id")


def with_listings(rows: DataFrame, stores: DataFrame, wanted: Column) -> DataFrame:
    """Add ``listings``, the city and format of each matching store record, to ``wanted`` rows.

    Other rows get null and bypass the join, so they aren't shuffled even if ``stores`` is large.
    """
    wanted = wanted.eqNullSafe(True)
    listings = F.collect_list(F.struct("city", "format")).alias("listings")
    enriched = lookup_join(
        rows.filter(wanted), stores.groupBy("store_id").agg(listings), ["store_id"]
    )
    enriched = enriched.withColumn("listings", F.ifnull("listings", F.array()))
    return rows.filter(~wanted).unionByName(enriched, allowMissingColumns=True)


def store_hour_grid(
    stores: DataFrame, period: Period, hours: TradingHours = TRADING_HOURS
) -> DataFrame:
    """Generate one row per store, date and trading hour: the full set of expected readings."""
    day_offsets = F.sequence(F.lit(0), F.lit(period.days - 1))
    dates = F.transform(
        day_offsets, lambda offset: F.date_add(F.lit(period.start), offset)
    )
    return (
        spread(stores, "store_id")
        .withColumn("trade_date", F.explode(dates))
        .withColumn("hour", F.explode(F.lit(list(hours.each))))
        .withColumn("is_weekend", is_weekend())
    )
