"""Date and time helpers for store-local timestamps, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def timestamp_ntz_literal(value: date) -> Column:
    """Build a ``timestamp_ntz`` literal from a datetime, or from a date at the start of the day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def minute_interval(minutes: Column | int) -> Column:
    """Build an interval of ``minutes`` that can be added to a timestamp."""
    return F.make_dt_interval(mins=F.lit(minutes))


def hour_start(date_col: str = "trade_date", hour_col: str = "hour") -> Column:
    """Return the start timestamp for the given date and hour."""
    return F.col(date_col).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.col(hour_col)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact signed number of seconds from ``start`` to ``end``, including fractions."""
    return (end - start).cast("decimal(18,6)")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds for use in range frames and time slots."""
    return (
        seconds_between(timestamp_ntz_literal(date(1970, 1, 1)), timestamp)
        * MICROS_PER_SECOND
    ).cast("bigint")


def slot_start(micros: Column, slot_micros: int) -> Column:
    """Round epoch microseconds down to the start of a slot of length ``slot_micros``."""
    return micros - F.pmod(micros, F.lit(slot_micros))


def floor_to_minutes(timestamp: Column, minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``minutes`` since midnight."""
    minute_of_day = 60 * F.hour(timestamp) + F.minute(timestamp)
    return timestamp.cast("date").cast("timestamp_ntz") + minute_interval(
        minute_of_day - minute_of_day % minutes
    )


def week_start(date_col: Column | str = "trade_date") -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date_col, F.weekday(date_col))


def iso_weekday(date_col: Column | str = "trade_date") -> Column:
    """Return the ISO ``weekday``, from 1 for Monday to 7 for Sunday."""
    return (F.weekday(date_col) + 1).alias("weekday")


def is_weekend(date_col: Column | str = "trade_date") -> Column:
    """Return whether a date is a Saturday or Sunday, or null for a null date."""
    return F.weekday(date_col) >= 5


def day_type() -> Column:
    """Map the ``is_weekend`` flag to a label. A null date counts as a weekday."""
    return F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday")
