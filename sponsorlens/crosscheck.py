"""Independent reference implementations of each report, as DuckDB SQL over the raw tables.

The statements live in each package's ``sql`` directory. They follow the report definitions directly
and are not optimized for scale, so they serve as documentation and as a check on the Spark code.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Return all SQL statements, keyed by name. A statement may reference others by name."""
    sql_files = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in sql_files}


def build_duckdb_sql(name: str) -> str:
    """Return the named statement as a self-contained query over the raw tables."""
    return prepend_dependency_ctes(statements()[name])


def prepend_dependency_ctes(query: str) -> str:
    """Prepend the statements that a query depends on as CTEs, in dependency order."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in statements() and name not in dependencies:
                collect_dependencies(statements()[name])
                dependencies[name] = statements()[name]

    collect_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in (dependencies | {"answer": query}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM answer"
