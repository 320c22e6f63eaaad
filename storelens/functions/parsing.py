"""Safe parsing of raw string columns: malformed values become null instead of raising an error.

Spark's casts are more lenient than the feed formats (``2024-03`` as a date, ``NaN`` as an amount),
so values are validated against a regex first. Surrounding ASCII whitespace is ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"[+-]?\d+"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_AMOUNT_PATTERN = r"[+-]?(?:0*\d{1,15}(?:\.\d*)?|\.\d+)"


def _read(name: str, pattern: str, data_type: str) -> Column:
    raw_value = F.col(name)
    return F.when(
        raw_value.rlike(rf"\A\s*{pattern}\s*\z"), raw_value.try_cast(data_type)
    )


def read_integer(name: str) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return _read(name, _INTEGER_PATTERN, "int")


def read_date(name: str) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return _read(name, _DATE_PATTERN, "date")


def read_time(name: str) -> Column:
    """Parse a local timestamp: date, space or ``T``, ``HH:mm:ss``, optional fractional seconds."""
    return _read(name, _TIMESTAMP_PATTERN, "timestamp_ntz")


def read_amount(name: str) -> Column:
    """Parse an amount with up to 15 integer digits. Adding zero normalizes ``-0.00`` to ``0.0``."""
    return _read(name, _AMOUNT_PATTERN, "double") + 0.0
