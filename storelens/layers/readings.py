"""Silver door-counter readings. A counter failure must never be treated as zero footfall."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens import schemas
from storelens.functions.hashing import row_hash
from storelens.functions.parsing import read_date, read_integer
from storelens.operators.dedup import dedup_latest
from storelens.operators.reshape import prevent_filter_pushdown
from storelens.rules import ERROR_CODE, OFFLINE, STORE_HOUR, TRADING_HOURS, TradingHours


def fault_counts() -> dict[str, Column]:
    """Return aggregates that count faults in raw or Bronze readings. A row can count in both."""
    return {
        "offline_readings": F.count_if(F.col("counter_status") == OFFLINE),
        "err_readings": F.count_if(F.col("footfall") == ERROR_CODE),
    }


def cast_reading_keys(bronze: DataFrame) -> DataFrame:
    """Cast the date and hour, leaving the count as raw text."""
    return bronze.withColumns(
        {"trade_date": read_date("trade_date"), "hour": read_integer("hour")}
    )


def reading_time() -> Column:
    """Return the start of a raw reading's hour, or null if its date or hour is invalid."""
    hour = read_integer("hour")
    since_midnight = F.make_dt_interval(hours=F.when(hour.between(0, 23), hour))
    return read_date("trade_date").cast("timestamp_ntz") + since_midnight


def cast_footfall_columns(bronze: DataFrame) -> DataFrame:
    """Cast the date, hour and count. Unparseable values become null."""
    return cast_reading_keys(bronze).withColumn("footfall", read_integer("footfall"))


def canonical_reading_hash() -> Column:
    """Return the row hash of a typed reading in canonical text form."""
    return row_hash(schemas.FOOTFALL_TEXT)


def mask_offline(readings: DataFrame, offline_status: str = OFFLINE) -> DataFrame:
    """Set the count to null for offline counters, regardless of the reported value."""
    is_not_offline = ~F.col("counter_status").eqNullSafe(offline_status)
    return readings.withColumn("footfall", F.when(is_not_offline, F.col("footfall")))


def has_visitors() -> Column:
    """Return whether a cleaned count is positive, and so safe to divide by. Never null."""
    return F.coalesce(F.col("footfall") > 0, F.lit(False))


def flag_sensor_ok(readings: DataFrame, offline_status: str = OFFLINE) -> DataFrame:
    """Add ``sensor_ok``. It is null when the count is positive and the counter status is null."""
    return readings.withColumn(
        "sensor_ok", has_visitors() & (F.col("counter_status") != offline_status)
    )


def clean_footfall(bronze: DataFrame) -> DataFrame:
    """Cast, mask and flag every reading. No rows are dropped."""
    return flag_sensor_ok(mask_offline(cast_footfall_columns(bronze))).select(
        *schemas.SILVER_FOOTFALL
    )


def quarantine_footfall(
    bronze: DataFrame, sentinel: str | None = ERROR_CODE
) -> DataFrame:
    """Return quarantine copies of readings whose count is the error code, keeping the raw text.

    With ``sentinel=None``, every non-null count that fails to parse is included.
    """
    raw_count = F.col("footfall")
    is_candidate = raw_count.isNotNull() if sentinel is None else raw_count == sentinel
    return (
        cast_reading_keys(
            bronze.filter(is_candidate & read_integer("footfall").isNull())
        )
        .withColumn("reason", F.lit("unparseable_footfall"))
        .select(*schemas.FOOTFALL_QUARANTINE)
    )


def in_trading_hours(hours: TradingHours = TRADING_HOURS) -> Column:
    """Return whether a typed row has a store id and a date, and falls within trading hours."""
    has_store_and_date = F.col("store_id").isNotNull() & F.col("trade_date").isNotNull()
    return has_store_and_date & F.col("hour").isin(*hours.each)


def latest_readings(
    silver: DataFrame, hours: TradingHours = TRADING_HOURS
) -> DataFrame:
    """Return the latest reading for each store, date and trading hour, even if it is unusable."""
    trading_readings = prevent_filter_pushdown(silver, "trade_date", "hour").filter(
        in_trading_hours(hours)
    )
    return dedup_latest(trading_readings, STORE_HOUR)
