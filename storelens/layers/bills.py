"""Silver bills: typed, deduplicated, and either accepted or rejected with a reason."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens import schemas
from storelens.functions.hashing import row_hash, row_hash_from_values
from storelens.functions.parsing import read_amount, read_integer, read_time
from storelens.layers.stores import (
    enrich_with_stores,
    needs_store_lookup,
    with_listings,
)
from storelens.operators.dedup import dedup_latest, repartition_for_dedup
from storelens.rules import (
    ACCEPTED,
    OUTSIDE_TRADING_HOURS,
    REJECTED,
    TRADING_HOURS,
    UNKNOWN_STORE,
    TradingHours,
)


def cast_bill_columns(bronze: DataFrame) -> DataFrame:
    """Cast the timestamp, item count and amount. Unparseable values become null."""
    return bronze.withColumns(
        {
            "bill_ts": read_time("bill_ts"),
            "items": read_integer("items"),
            "bill_amount": read_amount("bill_amount"),
        }
    )


def canonical_bill_hash() -> Column:
    """Return the row hash of a typed bill in canonical text form, with a two-decimal amount."""
    amount = F.col("bill_amount").try_cast("decimal(18,2)")
    return row_hash_from_values(
        *map(F.col, ["bill_id", "store_id", "bill_ts", "items"]), amount
    )


def _hash_raw_columns(bronze: DataFrame) -> Column:
    return row_hash(
        name
        for name, dtype in bronze.drop(*schemas.LINEAGE).dtypes
        if dtype == "string"
    )


def deduplicate_bills(bronze: DataFrame, in_id_order: bool = False) -> DataFrame:
    """Return the latest typed record for each bill id. Null ids are treated as one id.

    Ids from the same till share a long prefix and are slow to sort, so their hash is the first key.
    Prefer ``in_id_order`` when the result will be written. It costs extra scans, one of them
    eager, but shuffles far fewer bytes and produces smaller files.
    """
    if in_id_order:
        return dedup_latest(
            cast_bill_columns(
                repartition_for_dedup(bronze, "bill_id", _hash_raw_columns(bronze))
            )
        )
    return dedup_latest(cast_bill_columns(bronze), [F.xxhash64("bill_id"), "bill_id"])


def with_time_buckets(bills: DataFrame, timestamp_col: str = "bill_ts") -> DataFrame:
    """Add the ``trade_date`` and the ``hour`` of the sale."""
    return bills.withColumns(
        {"trade_date": F.col(timestamp_col).cast("date"), "hour": F.hour(timestamp_col)}
    )


def reject_reason(hour_col: str, hours: TradingHours = TRADING_HOURS) -> Column:
    """Return a bill's reject reason, or null if it is valid. Requires the store's ``city``.

    An unparseable timestamp alone doesn't reject a bill.
    """
    is_outside_hours = ~F.col(hour_col).between(hours.first, hours.last)
    return F.when(F.isnull("city"), UNKNOWN_STORE).when(
        is_outside_hours, OUTSIDE_TRADING_HOURS
    )


def classify_bills(
    bills: DataFrame,
    stores: DataFrame,
    hours: TradingHours = TRADING_HOURS,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``reject_reason`` and its diagnostic columns to typed bills, retaining ``extra_cols``."""
    return (
        enrich_with_stores(bills.select(*schemas.SILVER_BILLS, *extra_cols), stores)
        .withColumn("bill_hour", F.hour("bill_ts"))
        .withColumn("reject_reason", reject_reason("bill_hour", hours))
        .select(*schemas.BILL_REJECTS, *extra_cols)
    )


def validate_bills(
    bronze: DataFrame,
    stores: DataFrame,
    hours: TradingHours = TRADING_HOURS,
    in_id_order: bool = False,
) -> DataFrame:
    """Validate the latest record of each bill. Older records are ignored, even if valid.

    With ``in_id_order``, intended for writes, only rejects get a ``city`` and a ``format``.
    Accepted bills are then shuffled once, even when the store table is too large to broadcast.
    """
    if not in_id_order:
        return classify_bills(deduplicate_bills(bronze), stores, hours)
    # A plain cast parses every timestamp that read_time does, and is cheaper.
    is_outside_hours = ~F.hour(F.col("bill_ts").try_cast("timestamp_ntz")).isin(
        *hours.each
    )
    add_listings = partial(
        with_listings,
        stores=stores,
        wanted=is_outside_hours | needs_store_lookup(bronze, stores),
    )
    repartitioned = repartition_for_dedup(
        bronze, "bill_id", _hash_raw_columns(bronze), add_listings
    )
    reason = F.when(F.isnotnull("listings"), reject_reason("bill_hour", hours))
    is_rejected = F.isnotnull("reject_reason")
    return (
        dedup_latest(cast_bill_columns(repartitioned))
        .select(*schemas.SILVER_BILLS, "listings", F.inline_outer("listings"))
        .withColumn("bill_hour", F.hour("bill_ts"))
        .withColumn("reject_reason", reason)
        .withColumns(
            {name: F.when(is_rejected, F.col(name)) for name in ("city", "format")}
        )
        .select(*schemas.BILL_REJECTS)
    )


def accepted_bills(validated: DataFrame) -> DataFrame:
    return validated.filter(F.isnull("reject_reason")).select(*schemas.SILVER_BILLS)


def rejected_bills(validated: DataFrame) -> DataFrame:
    return validated.filter(F.isnotnull("reject_reason")).select(*schemas.BILL_REJECTS)


def with_verdict(validated: DataFrame) -> DataFrame:
    """Add the ``verdict`` partition column and null the diagnostic columns of accepted bills."""
    is_rejected = F.isnotnull("reject_reason")
    diagnostic_cols = [
        name for name in schemas.BILL_REJECTS if name not in schemas.SILVER_BILLS
    ]
    masked = validated.withColumns(
        {name: F.when(is_rejected, F.col(name)) for name in diagnostic_cols}
    )
    return masked.withColumn(
        "verdict", F.when(is_rejected, REJECTED).otherwise(ACCEPTED)
    )


def clean_bills(
    bronze: DataFrame, stores: DataFrame, hours: TradingHours = TRADING_HOURS
) -> tuple[DataFrame, DataFrame]:
    """Return the Silver bills and the rejects. Every bill id is in exactly one of them."""
    validated = validate_bills(bronze, stores, hours)
    return accepted_bills(validated), rejected_bills(validated)


def outcome() -> Column:
    """Return the outcome label of a validated bill: its reject reason, or ``accepted``."""
    return F.coalesce("reject_reason", F.lit(ACCEPTED)).alias("outcome")


def reject_reason_counts() -> dict[str, Column]:
    """Return aggregates over validated bills that count the rejects for each reason."""
    reasons = UNKNOWN_STORE, OUTSIDE_TRADING_HOURS
    return {reason: F.count_if(F.col("reject_reason") == reason) for reason in reasons}
