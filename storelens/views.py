"""Lazy views of each layer over a directory of raw feeds, for reports that persist nothing."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.clock import timestamp_ntz_literal
from storelens.layers import bills, readings, store_hours
from storelens.layers.lineage import with_lineage
from storelens.layers.stores import filter_to_known_stores
from storelens.operators.reshape import union_feeds
from storelens.rules import TRADING_HOURS, Period, TradingHours
from storelens.sources.feeds import read_feed


@dataclass(frozen=True)
class Chain:
    """A retail chain's feeds, optionally filtered to a ``received_at`` range."""

    spark: SparkSession
    data_dir: str
    hours: TradingHours = TRADING_HOURS
    since: date | None = None
    before: date | None = None
    in_id_order: bool = False

    def for_storage(self) -> "Chain":
        """Return a copy that orders bills by id, which is not lazy; see ``deduplicate_bills``."""
        return replace(self, in_id_order=True)

    def delivered(
        self, since: date | None = None, before: date | None = None
    ) -> "Chain":
        """Return a copy filtered to rows with ``since <= received_at < before``."""
        return replace(self, since=since, before=before)

    def reaching(self, period: Period) -> "Chain":
        """Return a copy that skips rows received before the first arrival dated in ``period``.

        Those rows can't supersede a later version, so the period's store-hours are unchanged.
        """
        events = union_feeds(
            readings.cast_reading_keys(self.feed("raw_footfall")),
            bills.with_time_buckets(bills.cast_bill_columns(self.feed("raw_bills"))),
        )
        period_events = events.filter(F.col("trade_date").isin(period.each))
        first_received_at = period_events.agg(F.min("received_at")).first()[0]
        return replace(self, since=first_received_at or self.since)

    def feed(self, name: str) -> DataFrame:
        df = read_feed(self.spark, self.data_dir, name)
        if self.since and "received_at" in df.columns:
            df = df.filter(F.col("received_at") >= timestamp_ntz_literal(self.since))
        if self.before and "received_at" in df.columns:
            df = df.filter(F.col("received_at") < timestamp_ntz_literal(self.before))
        return df

    def stores(self) -> DataFrame:
        return self.feed("raw_stores")

    def bronze_stores(self) -> DataFrame:
        return with_lineage(self.stores())

    def bronze_footfall(self) -> DataFrame:
        return with_lineage(self.feed("raw_footfall"))

    def bronze_bills(self) -> DataFrame:
        return with_lineage(self.feed("raw_bills"))

    def silver_footfall(self) -> DataFrame:
        return readings.clean_footfall(self.bronze_footfall())

    def latest_readings(self) -> DataFrame:
        return readings.latest_readings(self.silver_footfall(), self.hours)

    def judged_bills(self) -> DataFrame:
        return bills.validate_bills(
            self.bronze_bills(), self.stores(), self.hours, self.in_id_order
        )

    def silver_bills(self) -> DataFrame:
        return bills.accepted_bills(self.judged_bills())

    def bill_rejects(self) -> DataFrame:
        return bills.rejected_bills(self.judged_bills())

    def bills_with_stores(self) -> DataFrame:
        """Return Silver bills with the ``city`` and ``format`` joined during validation."""
        validated_bills = replace(self, in_id_order=False).judged_bills()
        return validated_bills.filter(F.isnull("reject_reason")).drop("reject_reason")

    def hourly_sales(self) -> DataFrame:
        """Return accepted sales per store-hour."""
        return filter_to_known_stores(self._trading_sales(), self.stores())

    def gold(self) -> DataFrame:
        return store_hours.build_store_hour(
            self.silver_footfall(), self.hourly_sales(), self.stores()
        )

    def trusted_readings(self) -> DataFrame:
        return store_hours.trusted_readings(self.latest_readings(), self.stores())

    def trusted(self) -> DataFrame:
        return store_hours.build_trusted_store_hours(
            self.latest_readings(), self._trading_sales(), self.stores()
        )

    def _trading_sales(self) -> DataFrame:
        """Aggregate sales before any join; a store-hour's bills pass or fail validation together."""
        sales = store_hours.hourly_sales(
            bills.deduplicate_bills(self.bronze_bills(), self.in_id_order)
        )
        return sales.filter(readings.in_trading_hours(self.hours))
