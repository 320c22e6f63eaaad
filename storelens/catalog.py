"""Registry of queries by name, used by the CLI and by tools that run every query."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "layers",
    "analytics",
    "quality",
    "models",
    "incremental",
    "streaming",
    "upkeep",
    "rehearsal",
)


def discover_queries(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return an area's public ``queries`` functions. Each takes a session and a data directory."""
    module = import_module(f"storelens.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query for area in AREAS for name, query in discover_queries(area).items()
    }
