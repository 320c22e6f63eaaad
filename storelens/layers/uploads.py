"""CSV files uploaded by stand-alone tills, stored as one file per row of ``bill_files``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import csv_text
from storelens.layers.lineage import with_row_hash
from storelens.operators.joins import lookup_join
from storelens.operators.reshape import union_feeds
from storelens.schemas import BILL_TEXT
from storelens.sources.scratch import materialize

LOADED = "loaded"


def _parse_header() -> Column:
    fields = csv_text.split_fields(csv_text.first_line(F.col("content")))
    return F.transform(fields, csv_text.field_value)


def _is_data_line(line: Column, offset: Column) -> Column:
    return (offset > 0) & (F.trim(line) != "")


def _explode_data_lines(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per non-blank line after the header, with ``line_number`` and ``fields``."""
    lines = F.posexplode(csv_text.split_lines(F.col("content"))).alias("offset", "line")
    return (
        files.select(*extra_cols, lines)
        .filter(_is_data_line(F.col("line"), F.col("offset")))
        .select(
            *extra_cols,
            (F.col("offset") + 1).alias("line_number"),
            csv_text.split_fields(F.col("line")).alias("fields"),
        )
    )


def _field_at(position: Column | int) -> Column:
    return csv_text.field_value(F.get("fields", position))


def classify_files(files: DataFrame, *measures: Column) -> DataFrame:
    """Assign each file a ``status``: ``empty``, ``bad_header``, ``repeat`` or ``loaded``.

    A repeat duplicates the content of the earlier upload in ``repeat_of``; file names are ignored.
    Contents are scanned once, for their digests and any aliased ``measures``, and never shuffled.
    """
    validation_error = (
        F.when(_parse_header().eqNullSafe(F.lit(list(BILL_TEXT))), None)
        .when(csv_text.is_blank(F.col("content")), "empty")
        .otherwise("bad_header")
    )
    summary_cols = (
        F.sha2("content", 256).alias("digest"),
        validation_error.alias("defect"),
        *measures,
    )
    uploads = materialize(
        files.select("file_id", "file_name", "received_at", *summary_cols)
    )
    originals = uploads.groupBy("digest").agg(
        F.min_by("file_id", F.struct("received_at", "file_id")).alias("original")
    )
    is_duplicate = F.isnull("defect") & (F.col("original") != F.col("file_id"))
    return lookup_join(uploads, originals, ["digest"]).select(
        "file_id",
        "file_name",
        F.coalesce("defect", F.when(is_duplicate, "repeat"), F.lit(LOADED)).alias(
            "status"
        ),
        F.when(is_duplicate, F.col("original")).alias("repeat_of"),
        *files.select(*measures).columns,
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's status, with counts of data lines and lines with the wrong field count."""
    lines = F.filter(csv_text.split_lines(F.col("content")), _is_data_line)
    field_counts = F.transform(lines, lambda line: F.size(csv_text.split_fields(line)))
    line_groups = {
        "data_lines": F.col("widths"),
        "short_lines": F.filter(
            "widths", lambda num_fields: num_fields < len(BILL_TEXT)
        ),
        "long_lines": F.filter(
            "widths", lambda num_fields: num_fields > len(BILL_TEXT)
        ),
    }
    line_counts = [
        F.size(group).cast("bigint").alias(name) for name, group in line_groups.items()
    ]
    return classify_files(files.withColumn("widths", field_counts), *line_counts)


def uploaded_bills(files: DataFrame) -> DataFrame:
    """Parse standard-header files into Bronze rows. Short lines are padded, long ones truncated."""
    parsed = _explode_data_lines(files, "file_id", "file_name", "received_at").select(
        "file_id",
        "line_number",
        *[_field_at(position).alias(name) for position, name in enumerate(BILL_TEXT)],
        F.col("file_name").alias("_source_file"),
        F.col("received_at").alias("_ingested_at"),
    )
    return with_row_hash(parsed, BILL_TEXT)


def combine_bill_feeds(raw_bills: DataFrame, files: DataFrame) -> DataFrame:
    """Union the main feed with every upload that has a ``bill_id`` column, by header name."""
    positions = F.array(
        *[F.array_position("header", name).cast("int") - 1 for name in BILL_TEXT]
    )
    with_positions = (
        files.withColumn("header", _parse_header())
        .filter(F.array_contains("header", "bill_id"))
        .withColumn("positions", positions)
    )
    uploaded = _explode_data_lines(
        with_positions, "file_id", "received_at", "positions"
    ).select(
        *[
            _field_at(F.col("positions")[index]).alias(name)
            for index, name in enumerate(BILL_TEXT)
        ],
        "received_at",
        "file_id",
    )
    return union_feeds(raw_bills, uploaded)
