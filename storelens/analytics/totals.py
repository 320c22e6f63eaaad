"""Base aggregations shared by most reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.money import exact_total, round_money
from storelens.layers.store_hours import filter_usable_hours

_TOTAL_COLUMNS = ("store_hours", "total_footfall", "total_bills", "total_revenue")


def aggregate_usable_hours(store_hours: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate row count, footfall, bills and exact revenue over usable hours by ``keys``.

    Hours with a failed footfall sensor are excluded, as their sales have no matching visitor count.
    """
    agg_exprs = F.count("*"), F.sum("footfall"), F.sum("bills"), exact_total("revenue")
    aliased_exprs = [
        expr.alias(name) for expr, name in zip(agg_exprs, _TOTAL_COLUMNS, strict=True)
    ]
    return filter_usable_hours(store_hours).groupBy(*keys).agg(*aliased_exprs)


def rollup_aggregates() -> list[Column]:
    """Return expressions that roll up :func:`aggregate_usable_hours` to a coarser grain."""
    return [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]


def pooled_conversion_rate() -> Column:
    """Compute conversion as total bills over total footfall, weighting each visitor equally."""
    return F.col("total_bills") / F.col("total_footfall")


def report_total_columns() -> list[Column | str]:
    """Return the report columns: totals with revenue rounded, followed by the conversion rate."""
    return [
        *_TOTAL_COLUMNS[:-1],
        round_money("total_revenue").alias("total_revenue"),
        pooled_conversion_rate().alias("conversion_rate"),
    ]
