"""Every report that can be asked for by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "cleaning",
    "plans",
    "quality",
    "dashboards",
    "rfm",
    "finance",
    "network",
    "models",
    "jobs",
    "streaming",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """The functions of one package's ``queries`` module. Each takes a session and a data folder."""
    module = import_module(f"sponsorlens.{area}.queries")
    defined_there = (
        member
        for member in vars(module).values()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    )
    return {
        query.__name__: query
        for query in defined_there
        if not query.__name__.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """The queries of all areas."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
