"""Read and write CSV directories with headers, using a dialect that preserves text exactly."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from storelens.schemas import Schema, to_ddl
from storelens.sources.tuning import WRITE_SETTINGS, session_defaults

ROWS_PER_FILE = 1_000_000

# Multiline CSV files are not splittable anyway, so gzip does not reduce read parallelism.
GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Spark's defaults would trim whitespace, escape quotes with backslashes and truncate timestamps to
# milliseconds.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {**_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# With enforceSchema off, a file whose header differs fails instead of being read by position.
_READ_OPTIONS = {**_DIALECT, "enforceSchema": False, "multiLine": True}
_TYPED_READ_OPTIONS = {**_READ_OPTIONS, "mode": "FAILFAST", "recursiveFileLookup": True}


def csv_writer(
    df: DataFrame, rows_per_file: int | None = ROWS_PER_FILE
) -> DataFrameWriter:
    """Return an overwrite-mode CSV writer. Without ``rows_per_file``, each task writes one file."""
    options = {
        "maxRecordsPerFile": rows_per_file or 0,
        "partitionOverwriteMode": "static",
    }
    return df.write.format("csv").mode("overwrite").options(**_WRITE_OPTIONS, **options)


def write_csv(df: DataFrame, folder: str, append: bool = False) -> None:
    """Overwrite or append to a directory of gzipped CSV files, limiting the rows per file."""
    with session_defaults(df.sparkSession, WRITE_SETTINGS):
        csv_writer(df).save(folder, mode="append" if append else "overwrite", **GZIP)


def read_raw_csv(spark: SparkSession, folder: str, multiline: bool = True) -> DataFrame:
    """Read a CSV directory as string columns, taking column names from the header.

    Multiline files cannot be split across tasks. Disable ``multiline`` for sources that send very
    large files with no embedded line breaks.
    """
    return spark.read.options(**_READ_OPTIONS).csv(folder, multiLine=multiline)


def read_typed_csv(
    spark: SparkSession, folder: str | list[str], schema: Schema, multiline: bool = True
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a header mismatch or malformed value."""
    return spark.read.options(**_TYPED_READ_OPTIONS).csv(
        folder, to_ddl(schema), multiLine=multiline
    )


def stream_typed_csv(
    spark: SparkSession, folder: str, schema: Schema, **options: int
) -> DataFrame:
    """Like :func:`read_typed_csv`, but stream files as they arrive in the directory."""
    # By default, Spark would skip files more than a week older than the newest one.
    reader = spark.readStream.options(
        **_TYPED_READ_OPTIONS, maxFileAge="36500d", **options
    )
    return reader.csv(folder, to_ddl(schema))
