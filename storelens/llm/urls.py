"""Lenient URL host and path parsing. Malformed input never raises, and the scheme is optional."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"^\s*(?:(?:[a-zA-Z][\w+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#]*+)"


def host_labels(url: Column) -> Column:
    """Return the lowercase host labels, excluding user info, port and any trailing dot."""
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
    )


def extract_host(url: Column) -> Column:
    """Return the host, or null if the URL has none."""
    return F.nullif(F.array_join(host_labels(url), "."), F.lit(""))


def path_segments(url: Column) -> Column:
    """Return the non-empty path segments verbatim, excluding the query and fragment."""
    return F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url, _URL_PATTERN, 2)), "/"), ""
    )
