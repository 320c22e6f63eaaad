"""Run the models on a directory of raw feeds, writing tables and reports under ``root``."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from storelens.rules import LATEST_WEEK, Period
from storelens.sources.lake import Lake, open_lake
from storelens.views import Chain


def _write_scored_table(
    lake: Lake, table_name: str, df: DataFrame, metrics: dict[str, Column]
) -> DataFrame:
    lake.report(table_name, lake.write(f"gold/{table_name}", df, **metrics))
    return lake.read(f"gold/{table_name}", dict(df.dtypes))
