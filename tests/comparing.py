"""Helpers for order-insensitive row comparison and for running SQL against a data directory."""

import math
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.plans.warehouse import TABLES_BY_LAYER
from tillhouse.sources.schemas import INPUT_SCHEMAS
from tillhouse.sql_definitions import prepend_dependencies


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a data directory."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
    return connection


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    """Run SQL against a data directory and return the rows. The SQL may reference named queries."""
    return connect_duckdb(data_dir).sql(prepend_dependencies(statement)).fetchall()


def expected_inventory(connection: duckdb.DuckDBPyConnection) -> list[tuple]:
    """Compute the expected warehouse control totals from the database's five raw tables."""
    sales_expr = "coalesce(sum(qty::DECIMAL(20, 0) * unit_price), 0)"
    unmatched_expr = "count(*) FILTER (cust_key IS NULL)"
    aggregates_by_table = {
        "crm_sales_details": f"{sales_expr}, NULL",
        "fact_orders": f"{sales_expr}, {unmatched_expr}",
        "sales_analytics": f"{sales_expr}, {unmatched_expr}",
    }
    queries = [
        f"SELECT '{layer}', '{table}', count(*), {aggregates_by_table.get(table, 'NULL, NULL')} "
        f"FROM {table if layer == 'bronze' else f'{layer}_{table}'}"
        for layer, tables in TABLES_BY_LAYER.items()
        for table in tables
    ]
    return connection.sql(prepend_dependencies(" UNION ALL ".join(queries))).fetchall()


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, nulls first."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sorted(zip(*columns), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain` in formatted mode."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert the rows match in any order: floats within a tolerance, other values exactly."""
    if isinstance(expected, DataFrame):
        expected = collect_sorted(expected)
    actual_rows = collect_sorted(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert the DataFrame has the same column names and rows as the SQL result."""
    result = connection.sql(sql)
    assert actual.columns == result.columns
    assert_same_rows(actual, result.fetchall())


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.8g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
