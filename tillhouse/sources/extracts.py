"""Typed Parquet extracts, stored as one `<table>.parquet` file or folder each in a data folder."""

from collections.abc import Iterable, Mapping
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.schemas import INPUT_SCHEMAS


class Sources(NamedTuple):
    """The five raw tables from which the warehouse is built."""

    crm_cust_info: DataFrame
    crm_prd_info: DataFrame
    crm_sales_details: DataFrame
    erp_cust_info: DataFrame
    erp_locations: DataFrame


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from `data_dir` using its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the five raw source tables from `data_dir`."""
    return Sources(*(read_table(spark, data_dir, table) for table in Sources._fields))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a table from `data_dir` as a stream of existing and newly arriving files."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    # The file source accepts a single file only through a glob, which also matches a folder.
    pattern = f"{data_dir}/{{{table}.parquet}}"
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(pattern)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
