"""Helpers for comparing Spark results with the reference SQL and with each other."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from storelens.definitions import build_definition_sql
from storelens.sources.feeds import FEED_SCHEMAS


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against a directory of feeds."""
    with duckdb.connect() as connection:
        for feed in FEED_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{feed}.parquet").create_view(feed)
        return connection.sql(build_definition_sql(name)).to_arrow_table()


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted ascending with nulls first."""
    selected = df.select(*columns) if columns else df
    rows = map(tuple, selected.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def file_mtimes(folder: str) -> dict[Path, int]:
    """Map each file under ``folder`` to its modification time in nanoseconds."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


def data_file_mtimes(folder: str) -> dict[Path, int]:
    """Like :func:`file_mtimes`, but exclude marker, checksum and metadata files."""
    return {
        file: mtime
        for file, mtime in file_mtimes(folder).items()
        if file.match("part-*")
    }


def _to_sorted_table(data: pa.Table | DataFrame) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a float tolerance of 1e-9."""
    actual_table = _to_sorted_table(actual)
    expected_table = _to_sorted_table(expected)
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    assert actual_table.num_rows == expected_table.num_rows
    for name in expected_table.schema.names:
        actual_col = actual_table[name]
        expected_col = expected_table[name]
        if pa.types.is_floating(expected_col.type):
            assert pc.is_null(actual_col).equals(pc.is_null(expected_col)), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name
