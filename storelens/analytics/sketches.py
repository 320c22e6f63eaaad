"""Approximate aggregations using fixed-size, mergeable sketches. Only the sketches are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.clock import week_start


def daily_id_sketches(raw_bills: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of bill ids per received date. The default error is about 0.8%."""
    return (
        raw_bills.filter(F.isnotnull("bill_id"))
        .groupBy(F.to_date("received_at").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("bill_id"), lg_config_k).alias("sketch"),
        )
    )


def distinct_bills(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bills per day, per week and overall using only the daily sketches."""
    period = (
        F.when(F.isnotnull("day"), "day")
        .when(F.isnotnull("week"), "week")
        .otherwise("all")
    )
    return (
        sketches.withColumn("week", week_start("day"))
        .rollup("week", "day")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        .select(
            period.alias("period"),
            F.coalesce("day", "week").alias("period_start"),
            "row_count",
            F.least(F.hll_sketch_estimate("sketch"), "row_count").alias(
                "distinct_bills"
            ),
        )
    )


def amount_quantiles(
    bills: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99), accuracy: int = 2_000
) -> DataFrame:
    """Estimate amount percentiles per ``format`` and week, with rank error at most 1 / accuracy."""
    probabilities = [pct / 100 for pct in percentiles]
    quantiles = F.percentile_approx("bill_amount", probabilities, accuracy)
    return (
        bills.dropna(subset=["bill_ts", "bill_amount"])
        .groupBy("format", week_start(F.to_date("bill_ts")).alias("week_start"))
        .agg(
            F.count("*").alias("bills"),
            *[
                quantiles[index].alias(f"p{pct}")
                for index, pct in enumerate(percentiles)
            ],
        )
    )


def frequent_amounts(bills: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all amounts that appear on at least ``min_share`` of a ``format``'s bills.

    The frequent-items sketch is sized for an error below a tenth of ``min_share``. The threshold
    is lowered by the same margin, so amounts slightly below ``min_share`` may be included.
    """
    max_error = min_share / 10
    threshold = min_share - max_error
    top_k_amounts = F.call_function(
        "approx_top_k",
        F.col("bill_amount"),
        F.lit(int(2 / threshold)),
        F.lit(int(5 / max_error)),
    )
    return (
        bills.filter(F.isnotnull("bill_amount"))
        .groupBy("format")
        .agg(top_k_amounts.alias("amounts"), F.count("*").alias("format_bills"))
        .select(
            "format",
            F.inline("amounts").alias("bill_amount", "estimated_bills"),
            "format_bills",
        )
        .filter(F.col("estimated_bills") >= threshold * F.col("format_bills"))
    )
