"""Data quality reports for a directory of raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from storelens.layers.bills import deduplicate_bills
from storelens.layers.readings import quarantine_footfall
from storelens.layers.store_hours import (
    build_store_hour,
    exact_bill_totals,
    hourly_sales,
)
from storelens.layers.stores import store_hour_grid
from storelens.layers.uploads import audit_files
from storelens.operators import reshape
from storelens.quality import feeds, tills
from storelens.rules import REPORTING_PERIOD, Period
from storelens.sources.scratch import materialize
from storelens.views import Chain


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of the three main feeds to detect source data drift."""
    chain = Chain(spark, data_dir)
    feed_names = "raw_stores", "raw_footfall", "raw_bills"
    return feeds.profile_columns({name: chain.feed(name) for name in feed_names})


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delivery delays per trading day to determine when a day's data is complete."""
    chain = Chain(spark, data_dir)
    return feeds.delivery_delays(chain.feed("raw_footfall"), chain.feed("raw_bills"))


def unknown_store_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List store IDs missing from the store list, with the affected amount and a likely match."""
    chain = Chain(spark, data_dir)
    footfall = chain.feed("raw_footfall")
    bills = chain.feed("raw_bills")
    return feeds.find_unknown_stores(footfall, bills, chain.stores())


def bill_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status, rejection reason and malformed line count of each till upload."""
    return audit_files(Chain(spark, data_dir).feed("bill_files"))


def repeated_bill_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate bill IDs, distinguishing resends from conflicting versions."""
    return tills.find_duplicate_ids(Chain(spark, data_dir).feed("raw_bills"))


def suspected_double_charges(
    spark: SparkSession, data_dir: str, within_seconds: int = 60
) -> DataFrame:
    """Find sales recorded twice under different IDs, which overstate conversion."""
    return tills.find_double_charges(
        Chain(spark, data_dir).silver_bills(), within_seconds
    )


def till_clock_errors(
    spark: SparkSession, data_dir: str, max_delay_days: int = 90
) -> DataFrame:
    """Find fast or reset till clocks, distinguishing them from isolated timestamp errors."""
    return tills.find_clock_errors(
        deduplicate_bills(Chain(spark, data_dir).bronze_bills()), max_delay_days
    )


def bill_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipt numbers that a till issued but that never arrived."""
    return tills.find_sequence_gaps(Chain(spark, data_dir).feed("raw_bills"))
