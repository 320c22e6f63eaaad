"""Helpers for parsing CSV content stored in a column into lines and fields.

``from_csv`` requires a fixed schema, but uploads can have any number of columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def is_blank(content: Column) -> Column:
    """Check whether a file contains only an optional byte-order mark, spaces and line endings."""
    return content.rlike(r"\A\uFEFF?[ \r\n]*+\z")


def first_line(content: Column) -> Column:
    """Return the first line without its byte-order mark or line ending. The rest is not decoded."""
    return F.regexp_replace(F.substring_index(content, "\n", 1), r"\A\uFEFF|\r\z", "")


def split_lines(text: Column) -> Column:
    return F.split(text, r"\r?\n")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Commas inside quotes are not delimiters."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(rf",({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)")
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def field_value(field: Column) -> Column:
    """Unquote and unescape a field without trimming it. Empty fields become null."""
    length = F.length(field)
    is_quoted = field.startswith('"') & field.endswith('"') & (length > 1)
    unquoted = F.replace(F.substr(field, F.lit(2), length - 2), F.lit('""'), F.lit('"'))
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
