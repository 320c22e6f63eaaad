"""Schemas of the feeds and stored tables, with columns in storage order."""

Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def _string_columns(*names: str) -> Schema:
    return dict.fromkeys(names, "string")


STORES = _string_columns("store_id", "city", "format")
FOOTFALL_TEXT = _string_columns(
    "store_id", "trade_date", "hour", "counter_status", "footfall"
)
BILL_TEXT = _string_columns("bill_id", "store_id", "bill_ts", "items", "bill_amount")

RAW_FOOTFALL = {**FOOTFALL_TEXT, "received_at": "timestamp_ntz"}
RAW_BILLS = {**BILL_TEXT, "received_at": "timestamp_ntz"}
STORE_SNAPSHOTS = {**STORES, "listed_on": "date"}
BILL_FILES = {
    "file_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp_ntz",
    "content": "string",
}

LINEAGE = {
    "_source_file": "string",
    "_ingested_at": "timestamp_ntz",
    "_row_hash": "string",
}
STORE_HOUR_KEY = {"store_id": "string", "trade_date": "date", "hour": "int"}

SILVER_FOOTFALL = {
    **STORE_HOUR_KEY,
    "counter_status": "string",
    "footfall": "int",
    **LINEAGE,
    "sensor_ok": "boolean",
}
FOOTFALL_QUARANTINE = {
    **STORE_HOUR_KEY,
    **_string_columns("counter_status", "footfall"),
    **LINEAGE,
    "reason": "string",
}

BILL = {
    **_string_columns("bill_id", "store_id"),
    "bill_ts": "timestamp_ntz",
    "items": "int",
    "bill_amount": "double",
}
SILVER_BILLS = {**BILL, **LINEAGE}
BILL_REJECTS = {
    "store_id": "string",
    **SILVER_BILLS,
    "bill_hour": "int",
    **_string_columns("city", "format", "reject_reason"),
}

GOLD = {
    **STORES,
    "trade_date": "date",
    "hour": "int",
    "is_weekend": "boolean",
    "footfall": "int",
    "bills": "bigint",
    "revenue": "double",
    "conversion_rate": "double",
    "sensor_ok": "boolean",
}
