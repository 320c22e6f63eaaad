"""Conversion lift from store format changes, using stores that kept the old format as controls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.analytics.totals import aggregate_usable_hours
from storelens.operators.joins import lookup_join
from storelens.sources.scratch import materialize

_COHORT_KEYS = ["old_format", "change_date"]
_PERIODS = ("before", "after")
_SUM_COLUMNS = [
    f"{metric}_{period}" for metric in ("bills", "footfall") for period in _PERIODS
]


def _summarize_format_changes(snapshots: DataFrame) -> DataFrame:
    """Return each store's initial format, number of format ``changes`` and first change."""
    store_formats = (
        snapshots.select("store_id", "listed_on", "format").dropna().distinct()
    )
    previous_format = F.lag("format").over(
        Window.partitionBy("store_id").orderBy("listed_on")
    )
    changed_on = F.when(F.col("format") != previous_format, F.col("listed_on"))
    return (
        store_formats.withColumn("changed_on", changed_on)
        .groupBy("store_id")
        .agg(
            F.min("changed_on").alias("change_date"),
            F.min_by("format", "listed_on").alias("old_format"),
            F.min_by("format", "changed_on").alias("new_format"),
            F.count("changed_on").alias("changes"),
        )
    )


def _sum_before_and_after(daily_totals: DataFrame) -> DataFrame:
    """Sum metrics per store and cohort before and on/after ``change_date``; null for empty periods."""
    is_before = F.col("trade_date") < F.col("change_date")
    agg_exprs = [
        F.sum(
            F.when(is_before == (period == "before"), F.col(f"total_{metric}"))
        ).alias(name)
        for name in _SUM_COLUMNS
        for metric, period in [name.split("_")]
    ]
    return daily_totals.groupBy("store_id", *_COHORT_KEYS).agg(*agg_exprs)


def _conversion_rate_columns(prefix: str) -> list[Column]:
    return [
        F.try_divide(f"bills_{p}", f"footfall_{p}").alias(f"{prefix}_{p}")
        for p in _PERIODS
    ]


def format_change_lift(trusted: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute treated and control conversion rates and ``lift`` per store with one format change.

    Stores with the same old format and change date form a cohort whose controls are aggregated
    once. Each control store belongs to at most one cohort per snapshot.
    """
    format_changes = materialize(_summarize_format_changes(snapshots))
    daily_totals = materialize(
        aggregate_usable_hours(trusted, "store_id", "trade_date").join(
            format_changes, "store_id"
        )
    )
    treated_stores = format_changes.filter("changes = 1").drop("changes")
    treated_rates = _sum_before_and_after(daily_totals.filter("changes = 1")).select(
        "store_id", *_conversion_rate_columns("rate")
    )

    control_days = daily_totals.filter("changes = 0").drop("change_date")
    control_rates = (
        _sum_before_and_after(
            lookup_join(
                control_days,
                treated_stores.select(*_COHORT_KEYS).distinct(),
                ["old_format"],
            )
        )
        .dropna(subset=_SUM_COLUMNS)
        .groupBy(*_COHORT_KEYS)
        .agg(
            F.count("*").alias("control_stores"),
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
        )
        .select(*_COHORT_KEYS, "control_stores", *_conversion_rate_columns("control"))
    )
    growth_ratios = [
        F.try_divide(f"{prefix}_after", f"{prefix}_before")
        for prefix in ("rate", "control")
    ]
    return lookup_join(
        treated_stores.join(treated_rates, "store_id", "left"),
        control_rates,
        _COHORT_KEYS,
    ).select(
        *treated_stores.columns,
        F.zeroifnull("control_stores").alias("control_stores"),
        *[
            f"{prefix}_{period}"
            for prefix in ("rate", "control")
            for period in _PERIODS
        ],
        F.try_divide(*growth_ratios).alias("lift"),
    )
