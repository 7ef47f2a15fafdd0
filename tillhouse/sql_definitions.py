"""Reference SQL queries that the tests use to validate the Spark results.

Each is a `sql/<name>.sql` file next to the query's code, written for DuckDB over the input tables.
A query may reference another by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _find_sql_files()


def get_sql(name: str) -> str:
    """Return the named query with all of its dependencies included."""
    return prepend_dependencies(_find_sql_files()[name].read_text())


def prepend_dependencies(statement: str) -> str:
    """Prepend the named queries that `statement` depends on as CTEs, in dependency order."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if has_sql(name) and name not in ctes:
                cte_sql = _find_sql_files()[name].read_text()
                collect_dependencies(cte_sql)
                ctes[name] = f"{name} AS (\n{cte_sql})"

    collect_dependencies(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement}\n)"
