"""Reports built from the persisted store-hour tables, without reading raw, Bronze or Silver data."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.analytics import answers, segments, stores, trends
from storelens.layers.store_hours import numbered_bills
from storelens.models import forecasts
from storelens.models.bootstrap import bootstrap_intervals
from storelens.models.clusters import cluster_profiles
from storelens.models.diagnosis import explain_weekly_change
from storelens.models.drift import drifting_counters
from storelens.models.elasticity import elasticities
from storelens.models.fault_risk import fault_risk
from storelens.models.neighbours import nearest_stores
from storelens.models.profiles import traffic_profiles
from storelens.models.repair import repaired_rates
from storelens.models.shrinkage import shrunk_rates
from storelens.models.visitor_mix import adjust_for_timing
from storelens.plans import stages, tables
from storelens.quality import audit, counters
from storelens.quality.checks import check_row_count, enforce, run_checks
from storelens.rules import STORE_HOUR, Period
from storelens.sources.lake import Lake
from storelens.sources.parallel import run_concurrently
from storelens.sources.scratch import scratch_scope


def _repeated_hours(gold: DataFrame) -> DataFrame:
    return counters.repeated_hours(
        gold, gold.select(*STORE_HOUR, "bills", "revenue").distinct()
    )


_GOLD_REPORTS = {
    "store_conversion": answers.store_conversion,
    "top_stores": answers.top_stores,
    "day_type_conversion": answers.day_type_conversion,
    "top_revenue_hours": answers.top_revenue_hours,
    "first_store_hours": answers.first_store_hours,
    "sensor_coverage": audit.sensor_coverage,
    "duplicate_store_hours": _repeated_hours,
}
_TRUSTED_REPORTS = {
    "store_day_summary": trends.daily_summary,
    "rolling_conversion": trends.rolling_week,
    "like_for_like_growth": trends.like_for_like,
    "revenue_driver_split": trends.split_revenue_change,
    "conversion_change_points": trends.change_points,
    "weekday_hour_conversion": segments.by_weekday_and_hour,
    "conversion_cube": segments.cube,
    "conversion_by_crowding": segments.by_crowding,
    "store_peer_ranking": stores.peer_ranking,
    "store_peak_hours": stores.peak_hours,
    "lost_sales_hours": stores.weak_hours,
    "footfall_sales_correlation": stores.sales_against_footfall,
    "expand_bill_counts": numbered_bills,
    "counter_outages": counters.outages,
    "stuck_counters": counters.stuck_runs,
    "implausible_store_hours": counters.implausible_hours,
    "footfall_anomalies": counters.anomalous_readings,
    "footfall_imputation": counters.impute_footfall,
    "adjusted_store_conversion": lambda df: adjust_for_timing(df)[0],
    "store_conversion_shrinkage": shrunk_rates,
    "conversion_bootstrap_interval": bootstrap_intervals,
    "traffic_elasticity": elasticities,
    "similar_stores": lambda df: nearest_stores(traffic_profiles(df)),
    "store_traffic_clusters": lambda df: cluster_profiles(traffic_profiles(df))[0],
    "counter_drift_detection": drifting_counters,
    "repaired_store_conversion": repaired_rates,
    "conversion_drop_diagnosis": explain_weekly_change,
}
# These reports train on the days before the forecast period and predict that period.
_FORECAST_REPORTS = {
    "footfall_forecast": forecasts.forecast_footfall,
    "expected_bills_model": lambda df, period: forecasts.expected_bills(
        df, period.start
    ),
    "counter_fault_risk": lambda df, period: fault_risk(df, period.start),
}

SOURCE_TABLES = {
    **dict.fromkeys(_GOLD_REPORTS, tables.GOLD),
    **dict.fromkeys([*_TRUSTED_REPORTS, *_FORECAST_REPORTS], tables.TRUSTED),
}


def _get_report_builder(
    name: str, forecast_period: Period | None
) -> Callable[[DataFrame], DataFrame]:
    if name not in _FORECAST_REPORTS:
        return (_GOLD_REPORTS | _TRUSTED_REPORTS)[name]
    if forecast_period is None:
        raise ValueError(f"{name} needs the period to predict")
    return lambda df: _FORECAST_REPORTS[name](df, forecast_period)


def _read_source(
    lake: Lake, table: str, period: Period | None, expected_rows: int | None
) -> DataFrame:
    tables.require_tables(lake, f"{table}/_SUCCESS")
    if table == tables.GOLD and stages.is_open(lake, "gold"):
        raise tables.MissingTable(f"a refresh has not finished {lake.path(table)}")
    df = tables.read(lake, table)
    if expected_rows is not None:
        enforce(run_checks(df, check_row_count(expected_rows)))
    return (
        df.filter(F.col("trade_date").between(period.start, period.last))
        if period
        else df
    )


def write_reports(
    lake: Lake,
    names: Sequence[str],
    period: Period | None = None,
    expected_rows: Mapping[str, int | None] | None = None,
    forecast_period: Period | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the ``reports/<name>`` tables and return the persisted reports by name.

    Reports use the data in ``period``, or all dates if it is omitted. Nothing is written if a
    required table in ``SOURCE_TABLES`` is missing, incomplete or fails its ``expected_rows`` check.
    """
    builders = {name: _get_report_builder(name, forecast_period) for name in names}
    sources = {
        table: _read_source(lake, table, period, (expected_rows or {}).get(table))
        for table in {SOURCE_TABLES[name] for name in names}
    }

    def write_report(name: str) -> DataFrame:
        with scratch_scope():
            return lake.store(
                f"reports/{name}", builders[name](sources[SOURCE_TABLES[name]])
            )

    reports = run_concurrently(
        lake.spark, *[partial(write_report, name) for name in builders]
    )
    return dict(zip(builders, reports, strict=True))


def control_totals(report: DataFrame) -> DataFrame:
    """Return the ``row_count``, non-null ``value_count`` and ``total`` of each numeric column."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(name).alias("value_count"),
            F.zeroifnull(F.sum(F.col(name).cast("double"))).alias("total"),
        )
        for name, dtype in report.dtypes
        if dtype in ("int", "bigint", "double")
    ]
    return report.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
