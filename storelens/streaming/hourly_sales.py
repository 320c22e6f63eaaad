"""Streaming bill counts and revenue per store and hour."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from storelens import schemas
from storelens.functions.clock import hour_start
from storelens.functions.money import exact, exact_total, round_money
from storelens.functions.parsing import read_time
from storelens.layers.bills import with_time_buckets
from storelens.layers.lineage import with_row_hash
from storelens.layers.readings import in_trading_hours
from storelens.layers.stores import filter_to_known_stores
from storelens.operators.joins import lookup_join
from storelens.operators.merge import add_up, upsert
from storelens.rules import STORE_HOUR, TRADING_HOURS, TradingHours
from storelens.sources.lake import Lake
from storelens.sources.parallel import run_concurrently
from storelens.sources.partitioned import Batch, PartitionedTable
from storelens.streaming.batches import (
    append_to,
    earlier_copies,
    merge_updates,
    on_time,
    on_time_bills,
    tally_copies,
)

_BILL_HOUR_KEY = [*STORE_HOUR, "bill_id"]
_TOTALS_SCHEMA = {
    **schemas.STORE_HOUR_KEY,
    "bills": "bigint",
    "amount": "decimal(38,6)",
}
_REVISIONS_SCHEMA = {**schemas.STORE_HOUR_KEY, "bill_id": "string", "revised": "double"}


class HourlySalesStream:
    """Counts each on-time bill once per store-hour, using the amount of its latest version.

    Spark's state store tracks the relevant versions while the hour can still change, and each batch
    only adds deltas to the stored totals. The previously counted amount comes from the state for
    bills with one version, and from a small revisions table for the few with more.
    """

    def __init__(
        self, lake: Lake, stores: DataFrame, hours: TradingHours = TRADING_HOURS
    ) -> None:
        self.lake = lake
        self.stores = stores
        self.hours = hours
        self.totals = PartitionedTable(lake, "hourly_sales", _TOTALS_SCHEMA)
        self.revisions = PartitionedTable(lake, "revisions", _REVISIONS_SCHEMA)

    def writers(self, raw_bills: DataFrame) -> list[DataStreamWriter]:
        quarantined_bills = raw_bills.filter(~on_time(read_time("bill_ts")))
        prepare_updates = partial(earlier_copies, keys=_BILL_HOUR_KEY)
        return [
            merge_updates(
                self.lake, self._newest_copies(raw_bills), self._merge, prepare_updates
            ),
            append_to(self.lake, "untimely_bills", quarantined_bills),
        ]

    def read(self) -> DataFrame:
        return self.totals.read().select(
            *STORE_HOUR, "bills", round_money("amount").alias("revenue")
        )

    def quarantined(self) -> DataFrame:
        """Return raw rows that arrived too late, too early or with an unparseable timestamp."""
        return self.lake.read(
            "untimely_bills", {**schemas.RAW_BILLS, "_source_file": "string"}
        )

    def _newest_copies(self, raw_bills: DataFrame) -> DataFrame:
        timely_bills = on_time_bills(with_row_hash(raw_bills, schemas.BILL_TEXT))
        bills = with_time_buckets(timely_bills).filter(in_trading_hours(self.hours))
        # The minimum struct is the last version received, with ties broken by the smallest hash.
        version = F.struct(
            (hour_start() - F.col("received_at")).alias("lead"),
            F.unhex("_row_hash").alias("hash"),
            F.zeroifnull("bill_amount").alias("amount"),
        )
        return tally_copies(
            bills, _BILL_HOUR_KEY, hour_start(), amount=F.min(version)["amount"]
        )

    def _merge(self, batch: Batch, updates: DataFrame) -> None:
        dates = self.totals.partitions_in(updates)
        revisions = self.revisions.read(dates)
        new_revisions = updates.filter("copies > 1").withColumnRenamed(
            "amount", "revised"
        )
        previous_amount = F.coalesce(exact("revised"), "earlier_amounts")
        deltas = (
            lookup_join(updates, revisions, _BILL_HOUR_KEY)
            .groupBy(*STORE_HOUR)
            .agg(
                F.count_if(F.col("earlier_copies") == 0).alias("bills"),
                (exact_total("amount") - exact_total(previous_amount)).alias("amount"),
            )
        )
        totals = add_up(
            self.totals.read(dates),
            filter_to_known_stores(deltas, self.stores),
            STORE_HOUR,
        )
        run_concurrently(
            self.lake.spark,
            lambda: batch.stage(
                self.revisions, upsert(revisions, new_revisions, _BILL_HOUR_KEY), dates
            ),
            lambda: batch.stage(self.totals, totals, dates),
        )
