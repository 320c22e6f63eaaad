"""The retail chain's raw feeds, stored as ``<name>.parquet`` in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from storelens import schemas

FEED_SCHEMAS = {
    "raw_stores": schemas.STORES,
    "raw_footfall": schemas.RAW_FOOTFALL,
    "raw_bills": schemas.RAW_BILLS,
    "bill_files": schemas.BILL_FILES,
    "store_snapshots": schemas.STORE_SNAPSHOTS,
}


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed with its declared schema."""
    return spark.read.schema(schemas.to_ddl(FEED_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )
