"""Batch jobs that run on a directory of raw feeds.

Each job writes its tables under ``root`` and returns the written data. Without a root, the tables
go to scratch storage and are kept for the lifetime of the application.
"""

from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import schemas
from storelens.functions.hashing import content_fingerprint
from storelens.operators.reshape import union_feeds
from storelens.plans import tables
from storelens.sources.lake import Lake, Report, open_lake
from storelens.sources.scratch import materialize_compact, scratch_scope
from storelens.sources.tuning import shuffles_sized_for
from storelens.views import Chain

LOAD_TIME = datetime(2024, 4, 4)


class SimulatedFailure(Exception):
    """Raised deliberately to test recovery after a restart."""


@dataclass(frozen=True)
class FailingLake(Lake):
    """A lake for recovery tests that fails after a partial write of ``failing_table``."""

    failing_table: str = tables.GOLD

    def within(self, folder: str) -> Lake:
        return Lake(self.spark, self.path(folder), self.format)

    def write(self, table: str, df: DataFrame, /, *layout, **metrics) -> Report:
        if table != self.failing_table:
            return super().write(table, df, *layout, **metrics)
        super().write(table, df.filter(F.xxhash64("*") % 2 == 0), *layout)
        raise SimulatedFailure(table)
