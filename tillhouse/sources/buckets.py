"""Bucketed Parquet storage, so a table shuffled once can be joined again without reshuffling it.

After a join on customer, each partition holds its own customers' lines plus a share of the hot
keys. Stored as a bucket, those lines are read back by one task, and only the matching customers
are shuffled to it. Any other bucketing gives the same rows but replicates customers to more tasks.

Spark tracks bucketing only in its catalog, so files are temporarily registered as an external table.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    lit,
    pmod,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tillhouse.operators.sizing import worth_broadcasting

BUCKET_COLUMN = "_bucket"

_BUCKETED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


@contextmanager
def keeping_buckets(spark: SparkSession) -> Iterator[None]:
    """Within the block, read each bucket in one task and keep that partitioning for `left_join_bucketed`."""
    previous_settings = {key: spark.conf.get(key) for key in _BUCKETED_JOIN_SETTINGS}
    try:
        for key, value in _BUCKETED_JOIN_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)


def with_bucket(rows: DataFrame, buckets: int, *hash_columns: Column) -> DataFrame:
    """Add BUCKET_COLUMN based on each row's partition ID.

    If the column exists, keep its values and fill nulls by hashing partition ID and `hash_columns`.
    """
    # Spark hashes the column, so pick one value that hashes to each bucket to fill them evenly.
    candidates_df = rows.sparkSession.range(32 * buckets, numPartitions=1)
    bucket_mapping = (
        candidates_df.groupBy(pmod(F.hash("id"), lit(buckets))).min("id").collect()
    )
    bucket_values = expr(
        f"array({', '.join(f'{value}L' for _, value in sorted(bucket_mapping))})"
    )
    partition_id = spark_partition_id()
    bucket_count = lit(len(bucket_mapping))
    if BUCKET_COLUMN not in rows.columns:
        return rows.withColumn(
            BUCKET_COLUMN, bucket_values[pmod(partition_id, bucket_count)]
        )
    fallback_bucket = bucket_values[
        pmod(F.hash(partition_id, *hash_columns), bucket_count)
    ]
    return rows.withColumn(BUCKET_COLUMN, coalesce(BUCKET_COLUMN, fallback_bucket))


def write_bucketed(
    spark: SparkSession, writer: DataFrameWriter, uri: str, buckets: int
) -> None:
    """Write rows prepared by `with_bucket` to `uri` as bucketed files."""
    with _temporary_external_table(spark) as table_name:
        writer.bucketBy(buckets, BUCKET_COLUMN).option("path", uri).saveAsTable(
            table_name
        )


def read_bucketed(
    spark: SparkSession, files: str, schema: StructType, buckets: int
) -> DataFrame:
    """Read `write_bucketed` output from the folders matching a glob, including BUCKET_COLUMN."""
    with _temporary_external_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}, {BUCKET_COLUMN} BIGINT) USING parquet "
            f"CLUSTERED BY ({BUCKET_COLUMN}) INTO {buckets} BUCKETS LOCATION :files",
            args={"files": files},
        )
        return spark.table(table_name).withMetadata(BUCKET_COLUMN, {"buckets": buckets})


def left_join_bucketed(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join `read_bucketed` rows to `table`; on the left side only join keys are shuffled."""
    if worth_broadcasting(table, rows):
        return rows.join(broadcast(table), key, "left")
    lookup_df = rows.select(key, BUCKET_COLUMN).distinct().join(table, key)
    copartitioned_df = lookup_df.repartition(
        rows.schema[BUCKET_COLUMN].metadata["buckets"], BUCKET_COLUMN
    )
    return rows.join(
        copartitioned_df.hint("shuffle_hash"), [key, BUCKET_COLUMN], "left"
    )


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit, keeping its data files."""
    table_name = f"tillhouse_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
