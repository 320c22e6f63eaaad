"""Helpers for building small test corpora. All words, documents and pages are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from storelens.definitions import build_definition_sql

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
PAGES_SCHEMA = "page_id long, url string, html string"

# Column names the operators use internally. Tests add them to inputs to check for collisions.
INTERNAL_COLUMN_NAMES = [
    "key",
    "_note",
    "_NOTE_",
    "_own",
    "_key",
    "_copy",
    "_page",
    "_clean",
    "_block",
]
INTERNAL_COLUMN_NAMES += ["row", "line", "number", "host", "group", "place", "a.b"]

EDGE_CASE_TEXTS = [
    "",
    " ",
    "\n\n",
    "one",
    "Two words",
    "a\tb\x0bc\x0cd\r\ne",
    "no\xa0break here",
]
EDGE_CASE_TEXTS += [
    "ÀÉ İ ß ΣΑΣ é ́x",
    "霧 \U0001f6d2 \x00 \x1c\x85",
    "it's 3.14,or... <|endoftext|>",
]


def random_text(seed: int, num_words: int = 60) -> str:
    """Generate a line of random words without digits. Different seeds rarely share words."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return document rows that cover edge cases.

    Includes nulls in each column, empty and long texts, a duplicate row and an ID with two texts.
    """
    rows = [(100 + index, text, "odd") for index, text in enumerate(EDGE_CASE_TEXTS)]
    long_text = "\n".join(random_text(seed, 50) for seed in range(9000, 9800))
    rows += [
        (None, random_text(901), "odd"),
        (None, None, None),
        (200, None, "odd"),
        (201, long_text, None),
    ]
    return (
        rows + [(202, random_text(902), "odd")] * 2 + [(202, random_text(903), "odd")]
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def write_table(
    folder: Path, table_name: str, rows: list[tuple], schema_ddl: str
) -> str:
    """Write rows to ``<table_name>.parquet`` in ``folder`` and return the folder path."""
    arrow_types = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema(
        {
            field: arrow_types[dtype]
            for field, dtype in map(str.split, schema_ddl.split(","))
        }
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), folder / f"{table_name}.parquet"
    )
    return str(folder)


def run_reference_sql(query_name: str, data_dir: str, table_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against one Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(build_definition_sql(query_name)).to_arrow_table()
