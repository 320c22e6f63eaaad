"""Deterministic fault injection, so the expected fault count is known in advance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens import schemas
from storelens.layers.bills import with_time_buckets
from storelens.operators.dedup import first_per_key
from storelens.operators.joins import lookup_join
from storelens.operators.ranking import with_index
from storelens.operators.reshape import union_feeds
from storelens.rules import ERROR_CODE, OFFLINE, TRADING_HOURS, Period, TradingHours

# Fault schedules, as (modulus, remainder) pairs applied to a sequence number.
OFFLINE_HOURS = [(54, 0)]
ERROR_HOURS = [(54, 1), (216, 2)]
DUPLICATE_DAYS = (8, 3)
DUPLICATE_HOUR = 12


def _matches_schedule(ordinal: Column, schedule: list[tuple[int, int]]) -> Column:
    matches = [
        F.pmod(ordinal, F.lit(modulus)) == remainder for modulus, remainder in schedule
    ]
    return F.array_contains(F.array(*matches), True)


def with_store_index(stores: DataFrame) -> DataFrame:
    """Add a zero-based ``store_index``, ordered by store ID."""
    return with_index(stores, ["store_id"], "store_index")


def store_day_number(period: Period) -> Column:
    """Return the sequence number of each store-day in the period, ordered by store and date."""
    return F.col("store_index") * period.days + F.datediff(
        "trade_date", F.lit(period.start)
    )


def store_hour_number(period: Period, hours: TradingHours = TRADING_HOURS) -> Column:
    """Return the sequence number of each trading hour in the period, by store, date and hour."""
    return store_day_number(period) * hours.per_day + F.col("hour") - hours.first


def add_sensor_faults(readings: DataFrame, ordinal: Column) -> DataFrame:
    """Convert valid counts to raw ``counter_status`` and ``footfall`` strings, injecting faults."""
    is_offline = _matches_schedule(ordinal, OFFLINE_HOURS)
    footfall_text = (
        F.when(is_offline, "0")
        .when(_matches_schedule(ordinal, ERROR_HOURS), ERROR_CODE)
        .otherwise(F.col("footfall").cast("string"))
    )
    return readings.select(
        *readings.drop("counter_status", "footfall").columns,
        F.when(is_offline, OFFLINE).otherwise("OK").alias("counter_status"),
        footfall_text.alias("footfall"),
    )


def in_duplicated_hour(period: Period) -> Column:
    """Return whether a row falls in an hour whose first bill is scheduled for duplication."""
    return (F.col("hour") == DUPLICATE_HOUR) & _matches_schedule(
        store_day_number(period), [DUPLICATE_DAYS]
    )


def add_duplicate_bills(
    bills: DataFrame, indexed_stores: DataFrame, period: Period
) -> DataFrame:
    """Append a duplicate of the first bill in each scheduled hour, flagged with ``is_copy``."""
    store_indices = indexed_stores.select("store_id", "store_index")
    indexed_bills = lookup_join(
        with_time_buckets(bills), store_indices, ["store_id"], "inner"
    )
    duplicates = first_per_key(
        indexed_bills.filter(in_duplicated_hour(period)),
        ["store_id", "trade_date"],
        ["bill_ts", "bill_id"],
    )
    return union_feeds(
        bills.select(*schemas.BILL, F.lit(False).alias("is_copy")),
        duplicates.select(*schemas.BILL, F.lit(True).alias("is_copy")),
    )
