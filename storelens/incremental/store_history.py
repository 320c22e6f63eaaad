"""Slowly changing dimension (SCD Type 2) for stores, with a validity period for each version."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens import schemas
from storelens.operators.reshape import union_feeds
from storelens.operators.runs import consecutive_runs
from storelens.sources.lake import Lake, Report
from storelens.sources.partitioned import (
    NULL_PARTITION,
    Batch,
    PartitionedTable,
    apply_once,
)

STORE_VERSIONS_SCHEMA = {
    "store_id": "string",
    "version": "int",
    "city": "string",
    "format": "string",
    "valid_from": "date",
    "valid_to": "date",
    "is_current": "boolean",
}


def compute_scd2_changes(
    history: DataFrame, snapshots: DataFrame, dates: list[date]
) -> DataFrame:
    """Apply the snapshots for ``dates`` and return the updated current versions plus new ones.

    The current versions act as snapshot zero. Each version is a run of consecutive snapshots in
    which a store is unchanged, so any number of snapshots can be merged in one pass.
    """
    snapshot_dates = F.lit(dates)
    incoming_df = (
        snapshots.filter(F.col("listed_on").isin(dates))
        .select(*schemas.STORES, F.col("listed_on").alias("valid_from"))
        .distinct()
        .withColumn(
            "list", F.array_position(snapshot_dates, F.col("valid_from")).cast("int")
        )
    )
    current_df = history.filter(F.isnull("valid_to")).withColumn("list", F.lit(0))
    versions = consecutive_runs(
        union_feeds(current_df, incoming_df), [*schemas.STORES], F.col("list")
    ).agg(
        F.max("version").alias("version"),
        F.min("valid_from").alias("valid_from"),
        F.get(snapshot_dates, F.max("list")).alias("valid_to"),
    )
    max_versions = history.groupBy("store_id").agg(F.max("version").alias("earlier"))
    version_offset = F.count_if(F.isnull("version")).over(
        Window.partitionBy("store_id").orderBy("valid_from")
    )
    return (
        versions.join(max_versions, "store_id", "left")
        .withColumn(
            "version",
            F.coalesce("version", F.zeroifnull("earlier") + version_offset.cast("int")),
        )
        .withColumn("is_current", F.isnull("valid_to"))
        .select(*STORE_VERSIONS_SCHEMA)
    )


class StoreHistory:
    """SCD Type 2 store table, partitioned by ``valid_to`` so closed versions are written once."""

    def __init__(self, lake: Lake) -> None:
        self.table = PartitionedTable(
            lake, "store_history", STORE_VERSIONS_SCHEMA, ["valid_to"]
        )

    def merge(self, snapshots: DataFrame) -> Report:
        """Merge full snapshots, ignoring any dated on or before the last merged snapshot."""

        def stage_changes(batch: Batch) -> Report:
            watermark = batch.previous_report.get("last_list")
            new_snapshots = (
                snapshots.filter(F.col("listed_on") > watermark)
                if watermark
                else snapshots
            )
            dates = sorted(new_snapshots.agg(F.collect_set("listed_on")).first()[0])
            if not dates:
                return {"last_list": watermark}
            versions = compute_scd2_changes(self.table.read(), snapshots, dates)
            batch.stage(self.table, versions, [NULL_PARTITION])
            return {"last_list": dates[-1].isoformat()}

        return apply_once(self.table.lake, None, stage_changes)
