"""Idempotency check for repeated loads of the same export."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when, xxhash64

from tillhouse.operators.stacking import union_by_name
from tillhouse.sources.schemas import LOAD_TIMESTAMP_COLUMN

Tables = Mapping[tuple[str, str], DataFrame]


def compare_loads(before: Tables, after: Tables) -> DataFrame:
    """Return each table's row count in two warehouse snapshots and whether it is unchanged.

    Tables are compared by checksum (the sum of their row hashes), which is order-independent and
    avoids shuffling rows. The load timestamp is excluded.
    """
    sign = col("sign")
    checksums = union_by_name(
        _compute_table_checksum(*table_key, df).withColumn("sign", lit(sign_value))
        for sign_value, tables in {-1: before, 1: after}.items()
        for table_key, df in tables.items()
    )
    return checksums.groupBy("layer", "object_name").agg(
        F.sum(when(sign < 0, col("row_count"))).alias("rows_before"),
        F.sum(when(sign > 0, col("row_count"))).alias("rows_after"),
        ((F.sum(sign) == 0) & (F.sum(sign * col("hash_total")) == 0)).alias(
            "unchanged"
        ),
    )


def _compute_table_checksum(layer: str, table: str, df: DataFrame) -> DataFrame:
    columns = [column for column in df.columns if column != LOAD_TIMESTAMP_COLUMN]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(28)")
    return df.agg(
        lit(layer).alias("layer"),
        lit(table).alias("object_name"),
        count("*").alias("row_count"),
        coalesce(F.sum(row_hash), lit(0)).alias("hash_total"),
    )
