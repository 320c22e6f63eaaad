"""Row hashes and table fingerprints."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(column_names: Iterable[str]) -> Column:
    """Return the SHA-256 of columns joined by ``||``, treating null as empty. Not a unique key."""
    return row_hash_from_values(*[F.col(f"`{name}`") for name in column_names])


def row_hash_from_values(*values: Column) -> Column:
    """Compute :func:`row_hash` from column expressions, using Spark's string representation."""
    fields = [F.ifnull(value.cast("string"), F.lit("")) for value in values]
    return F.sha2(F.concat_ws("||", *fields), 256)


def content_fingerprint(column_names: Iterable[str]) -> Column:
    """Aggregate all rows, including duplicates, into a short order-independent checksum."""
    columns = [F.col(f"`{name}`") for name in column_names]
    hashes = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20,0)")
    return F.substring(F.md5(F.concat_ws(" ", F.count("*"), F.sum(hashes))), 1, 16)
