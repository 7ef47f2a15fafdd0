"""Helpers for building small test tables from rows that specify only the relevant columns."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.extracts import Sources, create_local_dataframe
from tillhouse.sources.schemas import (
    BIGINT,
    DATE,
    INPUT_SCHEMAS,
    INT,
    MONEY,
    TEXT,
    TIMESTAMP,
    build_schema,
)

GOLD_SALES_SCHEMA = build_schema(
    order_id=BIGINT,
    cust_key=TEXT,
    prd_key=TEXT,
    customer_name=TEXT,
    gender=TEXT,
    birthdate=DATE,
    customer_age=INT,
    age_group=TEXT,
    province=TEXT,
    customer_segment=TEXT,
    product_name=TEXT,
    category=TEXT,
    price_tier=TEXT,
    qty=INT,
    unit_price=MONEY,
    cost=MONEY,
    order_date=DATE,
    order_channel=TEXT,
)

_PARSERS = {MONEY: Decimal, DATE: date.fromisoformat, TIMESTAMP: datetime.fromisoformat}


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return create_local_dataframe(
        spark, (dict(zip(schema.names, row)) for row in rows), schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping] = ()) -> DataFrame:
    """Create the named input table. Decimals, dates and timestamps may be passed as strings."""
    return create_local_dataframe(
        spark, _cast_rows(rows, INPUT_SCHEMAS[name]), INPUT_SCHEMAS[name]
    )


def sources(spark: SparkSession, **rows: Iterable[Mapping]) -> Sources:
    """Create the five raw source tables; omitted tables are empty."""
    return Sources(
        *(table(spark, name, rows.get(name, ())) for name in Sources._fields)
    )


def sales(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create gold sales line items, with `qty` defaulting to 1."""
    return create_local_dataframe(
        spark,
        _cast_rows(({"qty": 1, **row} for row in rows), GOLD_SALES_SCHEMA),
        GOLD_SALES_SCHEMA,
    )


def write_data_dir(path: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write each table to a data directory as Parquet and return the directory path."""
    for name, rows in tables.items():
        add_parquet_file(path, name, rows)
    return str(path)


def add_parquet_file(data_dir: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet part file to a table in a data directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = INPUT_SCHEMAS[name]
    arrow_table = pa.Table.from_pylist(
        _cast_rows(rows, schema), to_arrow_schema(schema)
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def _cast_rows(rows: Iterable[Mapping], schema: StructType) -> list[dict]:
    def cast_value(column: str, value: object) -> object:
        parse = _PARSERS.get(schema[column].dataType)
        return parse(str(value)) if parse and value is not None else value

    return [
        {column: cast_value(column, value) for column, value in row.items()}
        for row in rows
    ]
