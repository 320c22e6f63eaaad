"""Streaming alerts for door counters that fail for several consecutive hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from storelens.functions.clock import hour_start
from storelens.layers.readings import (
    in_trading_hours,
    mask_offline,
    cast_footfall_columns,
)
from storelens.operators.merge import upsert
from storelens.operators.runs import consecutive_runs
from storelens.rules import TRADING_HOURS, TradingHours
from storelens.sources.lake import Lake
from storelens.sources.partitioned import Batch, PartitionedTable
from storelens.streaming.batches import merge_updates, on_time, with_event_time

_STORE_DAY_KEY = ["store_id", "trade_date"]
_ALERTS_SCHEMA = {
    "store_id": "string",
    "trade_date": "date",
    "first_hour": "int",
    "last_hour": "int",
    "hours": "int",
}


class CounterAlertStream:
    """Maintains one alert per run of at least ``min_hours`` failed hours within a store-day.

    The state of a store-day is a bitmask with one bit per hour. When it changes, the day's alerts
    are recomputed and replace the stored ones, which extends or merges existing alerts.
    """

    def __init__(
        self, lake: Lake, min_hours: int = 3, hours: TradingHours = TRADING_HOURS
    ) -> None:
        self.lake = lake
        self.min_hours = min_hours
        self.hours = hours
        self.table = PartitionedTable(lake, "counter_alerts", _ALERTS_SCHEMA)

    def writers(self, raw_footfall: DataFrame) -> list[DataStreamWriter]:
        is_eligible = F.when(in_trading_hours(self.hours), on_time(hour_start()))
        failures = mask_offline(cast_footfall_columns(raw_footfall)).filter(
            F.isnull("footfall") & is_eligible
        )
        failure_masks = (
            with_event_time(
                failures, F.col("trade_date").cast("timestamp_ntz"), length_hours=24
            )
            .groupBy("event_time", *_STORE_DAY_KEY)
            .agg(F.bit_or(F.expr("shiftleft(1, hour)")).alias("failed_hours"))
        )
        return [merge_updates(self.lake, failure_masks, self._merge, self._alerts)]

    def read(self) -> DataFrame:
        return self.table.read()

    def _alerts(self, failure_masks: DataFrame) -> DataFrame:
        store_hours = failure_masks.withColumn(
            "hour", F.explode(F.lit(list(self.hours.each)))
        )
        failed_hours = store_hours.filter(F.getbit("failed_hours", "hour") == 1)
        return (
            consecutive_runs(failed_hours, _STORE_DAY_KEY, F.col("hour"))
            .agg(
                F.min("hour").alias("first_hour"),
                F.max("hour").alias("last_hour"),
                F.count("*").cast("int").alias("hours"),
            )
            .filter(F.col("hours") >= self.min_hours)
        )

    def _merge(self, batch: Batch, alerts: DataFrame) -> None:
        dates = self.table.partitions_in(alerts)
        batch.stage(
            self.table, upsert(self.table.read(dates), alerts, _STORE_DAY_KEY), dates
        )
