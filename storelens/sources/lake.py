"""Data lake storage: Bronze, Silver, Gold and export tables as directories under one root."""

import hashlib
import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from storelens.schemas import Schema, to_ddl
from storelens.sources.files import Location
from storelens.sources.scratch import create_scratch_dir
from storelens.sources.tuning import WRITE_SETTINGS, file_options, session_defaults

log = logging.getLogger(__name__)

Report = dict[str, Any]

LAYERS = ("bronze", "silver", "gold", "export")


@dataclass(frozen=True)
class Lake:
    """A data lake with tables addressed by their path under ``root``, such as ``silver/bills``."""

    spark: SparkSession
    root: str
    format: str = "parquet"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def within(self, folder: str) -> "Lake":
        """Return a lake in a subdirectory, for jobs that must not share tables or a journal."""
        return replace(self, root=self.path(folder))

    def exists(self, table: str) -> bool:
        return Location(self.spark, self.path(table)).exists()

    def ensure_namespace(self, name: str | None = None) -> str:
        """Create the layer directories and a catalog schema if missing; return the schema's name.

        The default name is derived from the root, so that two lakes never share a schema.
        """
        location = Location(self.spark, self.path("warehouse")).qualified()
        name = name or f"storelens_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
        for layer in LAYERS:
            Location(self.spark, self.path(layer)).make_folder()
        self.spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": name, "location": location},
        )
        return name

    def read(self, table: str, schema: Schema | None = None) -> DataFrame:
        """Read a table. If it is missing and ``schema`` is given, return an empty DataFrame."""
        if schema and not self.exists(table):
            columns = [
                F.lit(None).cast(dtype).alias(name) for name, dtype in schema.items()
            ]
            return self.spark.range(1).select(*columns).limit(0)
        return self.spark.read.load(
            self.path(table), self.format, schema and to_ddl(schema)
        )

    def write(
        self,
        table: str,
        df: DataFrame,
        /,
        partition_by: Sequence[str] = (),
        **metrics: Column,
    ) -> Report:
        """Overwrite a table. Return the ``rows`` count and ``metrics`` observed while writing."""
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        writer = df.observe(
            observation, F.count("*").alias("rows"), *metric_columns
        ).write
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static"
        )
        self.save(table, writer)
        return observation.get

    def save(self, table: str, writer: DataFrameWriter) -> None:
        """Overwrite a table using a configured writer, as compact files in the lake's format."""
        with session_defaults(self.spark, WRITE_SETTINGS):
            writer.save(
                self.path(table), self.format, "overwrite", **file_options(self.format)
            )

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Like :meth:`write`, but read the table back and return it."""
        self.write(table, df)
        return self.spark.read.load(self.path(table), self.format, df.schema)

    def record(self, entry: str, content: Report) -> None:
        """Write job progress to a JSON journal entry alongside the tables."""
        self._journal(entry).write_text(json.dumps(content, default=str))

    def report(self, subject: str, content: Report) -> Report:
        """Log a job report and save it as the journal entry ``reports/<subject>``."""
        log.info("%s: %s", subject, content)
        self.record(f"reports/{subject}", content)
        return content

    def recall(self, entry: str) -> Report | None:
        """Read an entry saved by :meth:`record`. Return None if missing or partially written."""
        entry_file = self._journal(entry)
        try:
            return json.loads(entry_file.read_text()) if entry_file.exists() else None
        except json.JSONDecodeError:
            return None

    def _journal(self, entry: str) -> Location:
        return Location(self.spark, self.path(f"journal/{entry}.json"))


def open_lake(
    spark: SparkSession, root: str | None = None, table_format: str = "parquet"
) -> Lake:
    """Open the lake at ``root``, defaulting to an empty temporary lake in scratch storage."""
    return Lake(spark, root or create_scratch_dir(spark), table_format)
