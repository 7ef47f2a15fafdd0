"""Helpers for combining DataFrames without a join."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row, letting Spark compute them in parallel."""
    union_df = union_by_name(dfs)
    return union_df.agg(*(F.max(column).alias(column) for column in union_df.columns))
