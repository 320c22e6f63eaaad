"""Exact bill-level statistics. Avoids full per-store sorts, as one store may have a third of all rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens import schemas
from storelens.functions.clock import MICROS_PER_MINUTE, epoch_micros
from storelens.functions.money import exact, exact_total, round_money
from storelens.operators.dedup import top_per_key
from storelens.operators.joins import lookup_join
from storelens.operators.ranking import cumulative_counts, percentile_of
from storelens.operators.runs import overlapping_slots
from storelens.sources.scratch import materialize


def basket_size_distribution(bills: DataFrame, large_basket_size: int = 9) -> DataFrame:
    """Aggregate bills and revenue by ``format`` and basket size, bucketing refunds separately."""
    items = F.col("items")
    size_bucket = (
        F.when(items.isNull(), "unknown")
        .when(items < 0, "refund")
        .when(items >= large_basket_size, f"{large_basket_size}+")
        .otherwise(items.cast("string"))
    )
    format_bill_count = F.sum("bills").over(Window.partitionBy("format"))
    return (
        bills.groupBy("format", size_bucket.alias("basket"))
        .agg(
            F.count("*").alias("bills"),
            F.count("bill_amount").alias("priced"),
            exact_total("bill_amount").alias("amount"),
        )
        .select(
            "format",
            "basket",
            "bills",
            (F.col("bills") / format_bill_count).alias("bill_share"),
            round_money("amount").alias("revenue"),
            F.try_divide(F.col("amount").cast("double"), "priced").alias(
                "avg_bill_amount"
            ),
        )
    )


def amount_percentiles(
    bills: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute discrete (non-interpolated) percentiles of bill amounts per store."""
    return (
        cumulative_counts(
            bills.filter(F.isnotnull("bill_amount")), ["store_id"], "bill_amount"
        )
        .groupBy("store_id")
        .agg(
            F.sum("count").alias("bills"),
            F.min("bill_amount").alias("min_amount"),
            *[
                percentile_of("bill_amount", pct).alias(f"p{pct}")
                for pct in percentiles
            ],
            F.max("bill_amount").alias("max_amount"),
        )
    )


def amount_outliers(bills: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return sales above their store's upper Tukey fence, ``Q3 + iqr_multiplier * IQR``."""
    sales = bills.filter(F.col("bill_amount") > 0).select(*schemas.BILL)
    q1, q3 = (exact(percentile_of("bill_amount", pct)) for pct in (25, 75))
    upper_fences = (
        cumulative_counts(sales, ["store_id"], "bill_amount")
        .groupBy("store_id")
        .agg((q3 + iqr_multiplier * (q3 - q1)).alias("upper_fence"))
    )
    return (
        lookup_join(sales, upper_fences, ["store_id"], "inner")
        .filter(exact("bill_amount") > F.col("upper_fence"))
        .withColumn("upper_fence", F.col("upper_fence").cast("double"))
    )


def _sample_candidates(bills: DataFrame, per_store: int) -> DataFrame:
    """Prefilter to at least each store's ``per_store`` lowest-hash bills and add ``store_bills``.

    Hashes are uniformly distributed, so a store's row count gives a hash threshold expected to
    retain twice the sample size. Stores with too few rows below the threshold keep all their bills.
    """

    def filter_by_hash(thresholds: DataFrame) -> DataFrame:
        is_candidate = F.coalesce(F.col("_row_hash") < F.col("bound"), F.lit(True))
        return lookup_join(bills, thresholds, ["store_id"], "inner").filter(
            is_candidate
        )

    store_counts = materialize(
        bills.groupBy("store_id").agg(F.count("*").alias("store_bills"))
    )
    fraction = 2 * per_store / F.col("store_bills")
    threshold = F.when(
        fraction < 1, F.lpad(F.lower(F.hex(F.floor(fraction * 16**12))), 12, "0")
    )
    candidate_counts = (
        filter_by_hash(store_counts.withColumn("bound", threshold))
        .groupBy("store_id")
        .count()
    )
    has_enough_rows = (F.col("count") >= per_store).alias("enough")
    store_stats = materialize(
        store_counts.join(candidate_counts, "store_id", "left").select(
            *store_counts.columns, has_enough_rows
        )
    )
    return filter_by_hash(
        store_stats.withColumn("bound", F.when(F.col("enough"), threshold))
    )


def audit_sample(bills: DataFrame, per_store: int = 20) -> DataFrame:
    """Draw a deterministic, hash-based sample stratified by store, with sampling weights.

    ``bills`` is scanned several times, so pass a materialized DataFrame.
    """
    candidates = _sample_candidates(bills.select(*schemas.BILL, "_row_hash"), per_store)
    sampled_df = top_per_key(
        candidates, ["store_id"], ["_row_hash", "bill_id"], per_store
    )
    weight = F.col("store_bills") / F.least("store_bills", F.lit(per_store))
    return sampled_df.select(
        *schemas.BILL, "_row_hash", "store_bills", weight.alias("weight")
    )


def checkout_peaks(bills: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Find the busiest sliding window per store and day. A window can start at any bill timestamp.

    Each count is the difference of two cumulative sums, so its cost does not grow with window size.
    """
    window_micros = window_minutes * MICROS_PER_MINUTE
    store_day_keys = ["store_id", "trade_date"]
    timestamp_counts = (
        bills.filter(F.isnotnull("bill_ts"))
        .groupBy("store_id", "bill_ts")
        .count()
        .withColumns(
            {"trade_date": F.to_date("bill_ts"), "at": epoch_micros(F.col("bill_ts"))}
        )
    )
    slot_window = Window.partitionBy(*store_day_keys, "slot").orderBy("at")
    count_before_end, count_before_start = (
        F.zeroifnull(
            F.sum("count").over(
                slot_window.rangeBetween(Window.unboundedPreceding, frame_end)
            )
        )
        for frame_end in (window_micros - 1, -1)
    )
    return (
        overlapping_slots(timestamp_counts, "at", look_ahead=window_micros)
        .withColumn("in_span", count_before_end - count_before_start)
        .filter("in_slot")
        .groupBy(*store_day_keys)
        .agg(
            F.sum("count").alias("day_bills"),
            F.max("in_span").alias("peak_bills"),
            F.max_by("bill_ts", F.struct("in_span", -F.col("at"))).alias("peak_start"),
        )
    )
