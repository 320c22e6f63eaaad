"""Reference implementations of the queries in DuckDB SQL over the raw feeds.

They specify each query's expected output without regard to scale, and tests compare the Spark jobs
against them. Each lives in its package's ``sql`` directory and can reference the others by name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_MACRO = re.compile(r"@(\w+)\(([\w.]+)\)")
_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")

# Cast via VARCHAR, because a direct cast would preserve a large double's floating-point error.
_DECIMAL_CAST_SQL = "CAST(CAST(<x> AS VARCHAR) AS DECIMAL(24, 6))"


def _regex_cast_sql(pattern: str, data_type: str) -> str:
    return rf"try_cast(regexp_extract(<x>, '^[\s\v]*({pattern})[\s\v]*$', 1) AS {data_type})"


# SQL macros, invoked in a definition as ``@name(column)``.
_MACROS = {
    "integer": _regex_cast_sql(r"[+-]?\d+", "INTEGER"),
    "date": _regex_cast_sql(r"\d{4}-\d\d-\d\d", "DATE"),
    "time": _regex_cast_sql(
        r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?", "TIMESTAMP"
    ),
    "amount": _regex_cast_sql(r"[+-]?(\d+\.?\d*|\.\d+)", "DOUBLE"),
    "exact": _DECIMAL_CAST_SQL,
    "total": "CAST(coalesce(sum(<x>), 0) AS BIGINT)",
    "money": f"CAST(coalesce(round(sum({_DECIMAL_CAST_SQL}), 2), 0) AS DOUBLE)",
}


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def defined_names() -> set[str]:
    return set(_load_statements())


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement with dependencies as CTEs and macros expanded."""
    statements = _load_statements()
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(_RELATION.findall(statements[current])) & statements.keys()
        )
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = [
        f"{cte_name} AS (\n{statements[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    sql = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return _MACRO.sub(lambda match: _MACROS[match[1]].replace("<x>", match[2]), sql)
