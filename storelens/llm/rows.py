"""Helpers for processing document text and joining annotations back onto rows of any schema."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and repair invalid UTF-8 in a text column."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def document_key(*context: Column) -> Column:
    """Build a join key from the document ``id`` and a ``content`` hash of its text and context.

    The key still matches when the id is null, and distinguishes different texts with the same id.
    """
    return F.struct(
        F.col("doc_id").alias("id"),
        F.xxhash64(sanitize_text(), *context).alias("content"),
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Referencing it directly in a higher-order function would re-evaluate it for every element.
    """
    return F.transform(F.array(value), func)[0]


def unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_annotations(
    df: DataFrame,
    key: Column,
    annotations: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``annotations`` onto ``df`` and set the columns returned by ``derive_columns``.

    ``derive_columns`` receives each row's annotation as a struct, which is null for unmatched rows.
    ``annotations`` must have at most one row per ``key``. Also joining on a hash of the key gives
    the join its own shuffles, so that adaptive query execution can split skewed partitions.
    """
    temp_col = unused_column_name(df, "_note")
    annotation = F.col(temp_col)
    join_condition = (F.xxhash64(key) == F.xxhash64(annotation["key"])) & (
        key == annotation["key"]
    )
    joined = df.join(
        annotations.select(F.struct("*").alias(temp_col)), join_condition, "left"
    )
    return joined.withColumns(derive_columns(annotation)).drop(temp_col)


def explode_lines(docs: DataFrame, **columns: Column) -> DataFrame:
    """Explode ``text`` into one row per ``line``, with its zero-based ``number``.

    The extra ``columns`` are computed once per document.
    """
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    texts = docs.select(*aliased_cols, sanitize_text().alias("text"))
    return texts.select(
        *columns, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from ``text``, or return it unchanged if ``line_numbers`` is null."""

    def rebuild_text(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(kept_indices, lambda index: lines[index]), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), rebuild_text)
    )
