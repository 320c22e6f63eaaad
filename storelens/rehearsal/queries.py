"""Fault injection datasets built from a directory of raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import schemas
from storelens.layers.store_hours import filter_usable_hours
from storelens.operators.joins import lookup_join
from storelens.rehearsal import faults
from storelens.rules import REPORTING_PERIOD, STORE_HOUR, Period
from storelens.sources.scratch import materialize
from storelens.views import Chain


def inject_sensor_faults(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Inject offline and error readings into valid data to verify that cleaning detects them."""
    chain = Chain(spark, data_dir)
    store_indices = faults.with_store_index(chain.stores().select("store_id"))
    readings = lookup_join(
        filter_usable_hours(chain.trusted_readings()), store_indices, ["store_id"]
    ).select(*STORE_HOUR, faults.store_hour_number(period).alias("ordinal"), "footfall")
    return faults.add_sensor_faults(readings, F.col("ordinal"))


def inject_duplicate_bills(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Duplicate some clean bills to verify that deduplication removes exactly those copies."""
    chain = Chain(spark, data_dir)
    bills = materialize(chain.silver_bills().select(*schemas.BILL))
    store_indices = faults.with_store_index(chain.stores().select("store_id"))
    return faults.add_duplicate_bills(bills, store_indices, period)
