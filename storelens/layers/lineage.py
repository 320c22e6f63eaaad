"""Bronze: unmodified raw text plus lineage columns for source file, ingestion time and row hash."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.clock import timestamp_ntz_literal
from storelens.functions.hashing import row_hash


def with_source_file(df: DataFrame) -> DataFrame:
    """Add the path of the file that each row was read from."""
    return df.withColumn("_source_file", df.metadataColumn("_metadata")["file_path"])


def with_ingested_at(df: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Add the ingestion time: the feed's ``received_at`` column, else ``ingested_at``, else now."""
    load_time = (
        F.localtimestamp()
        if ingested_at is None
        else timestamp_ntz_literal(ingested_at)
    )
    if "received_at" in df.columns:
        load_time = F.col("received_at").cast("timestamp_ntz")
    return df.withColumn("_ingested_at", load_time).drop("received_at")


def with_row_hash(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add a hash of the given raw text columns."""
    return df.withColumn("_row_hash", row_hash(columns))


def with_lineage(raw: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Add the Bronze lineage columns. The input must be a file scan or have a ``_source_file``."""
    data_cols = [
        name for name in raw.columns if name not in ("received_at", "_source_file")
    ]
    with_source = raw if "_source_file" in raw.columns else with_source_file(raw)
    return with_row_hash(with_ingested_at(with_source, ingested_at), data_cols)
