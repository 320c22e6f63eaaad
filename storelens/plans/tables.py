"""Table paths used by the batch jobs, relative to the lake root."""

from pyspark.sql import DataFrame

from storelens import schemas
from storelens.sources.lake import Lake

BRONZE_STORES = "bronze/stores"
BRONZE_FOOTFALL = "bronze/footfall"
BRONZE_BILLS = "bronze/bills"
BRONZE_UPLOADS = "bronze/uploaded_bills"
REJECTED_UPLOADS = "bronze/refused_uploads"

SILVER_FOOTFALL = "silver/footfall"
FOOTFALL_QUARANTINE = "silver/footfall_quarantine"

# Accepted and rejected bills are two partitions produced by a single write.
VALIDATED_BILLS = "silver/bills"
SILVER_BILLS = f"{VALIDATED_BILLS}/verdict=accepted"
BILL_REJECTS = f"{VALIDATED_BILLS}/verdict=rejected"

GOLD = "gold/store_hour"
GOLD_CHECKS = "gold/store_hour_checks"
STORE_CONVERSION = "gold/store_conversion"
DAY_TYPE_CONVERSION = "gold/day_type_conversion"
TOP_REVENUE_HOURS = "gold/top_revenue_hours"

TRUSTED = "gold/trusted_store_hour"
TRUSTED_CHECKS = "gold/trusted_store_hour_checks"
UNUSED_READINGS = "gold/unused_readings"
UNMATCHED_BILLS = "gold/unplaced_bills"

SORTED_EXPORT = "export/gold_csv"
DAILY_EXPORT = "export/gold_by_date"
DAILY_MANIFEST = "export/gold_by_date_manifest"

_SCHEMAS = {
    SILVER_FOOTFALL: schemas.SILVER_FOOTFALL,
    FOOTFALL_QUARANTINE: schemas.FOOTFALL_QUARANTINE,
    SILVER_BILLS: schemas.SILVER_BILLS,
    BILL_REJECTS: schemas.BILL_REJECTS,
}


class MissingTable(Exception):
    """Raised when a required table is missing or was only partially written."""


def require_tables(lake: Lake, *names: str) -> None:
    if missing := [lake.path(name) for name in names if not lake.exists(name)]:
        raise MissingTable(f"not stored: {', '.join(missing)}")


def read(lake: Lake, name: str) -> DataFrame:
    """Read a required table, using the declared schema for Silver and the stored one otherwise."""
    require_tables(lake, name)
    return lake.read(name, _SCHEMAS.get(name))
