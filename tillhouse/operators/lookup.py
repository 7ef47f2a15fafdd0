"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from collections.abc import Sequence
from math import ceil
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.operators.sizing import (
    input_bytes,
    get_shuffle_partitions,
    estimate_task_count,
    worth_broadcasting,
)
from tillhouse.sources.extracts import create_local_dataframe
from tillhouse.sources.schemas import INT, build_schema

# Salt buckets are this many times smaller than a partition, so hashing distributes them evenly.
SALT_BUCKETS_PER_PARTITION = 16

# About a thousand order lines.
SAMPLE_BYTES_PER_PARTITION = 16 << 10

JoinType = Literal["left", "inner", "left_semi", "left_anti"]


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    how: JoinType = "left",
) -> DataFrame:
    """Return the same rows as `rows.join(table, key, how)`, where `table` has few rows per key.

    A table known to be small is broadcast. A larger one uses a shuffle join, with hot keys salted
    by `salt_columns`. If `rows` is small, such as a delta or a micro-batch, its keys are used to
    filter the table before the shuffle.
    """
    if worth_broadcasting(table, rows):
        return rows.join(broadcast(table), key, how)
    if worth_broadcasting(rows, table):
        table = table.join(broadcast(rows.select(key).distinct()), key, "left_semi")
    return salted_join(rows, table, key, salt_columns, how)


def lookup_join_many(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    id_column: str,
    salt_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the same rows as a left join, where `table` may have very many rows for one key.

    Hot keys in `table` are salted by `id_column`, and matching `rows` are replicated per salt.
    Without `salt_columns`, `rows` is assumed to have few rows per key and is not checked for skew.
    """

    def join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
        return (
            lookup_join(left, right, on, salt_columns)
            if salt_columns
            else left.join(right, on, "left")
        )

    if worth_broadcasting(table, rows) or not (hot_keys := find_hot_keys(table, key)):
        return join(rows, table, key)

    def build_salted_key(salt: Column) -> Column:
        salted_key = struct(key, salt.cast("int").alias("number"))
        return when(isnotnull(key), salted_key).alias("_piece")

    bucket_counts = _salt_buckets_per_key(table, key, hot_keys).withColumnRenamed(
        "_pieces", "_cuts"
    )
    num_buckets = coalesce("_cuts", lit(1))
    salted_df = table.join(bucket_counts, key, "left").select(
        build_salted_key(pmod(F.hash(id_column), num_buckets)),
        *table.drop(key).columns,
        lit(True).alias("_found"),
    )
    replicated_df = rows.join(bucket_counts, key, "left")
    replicated_df = replicated_df.withColumn(
        "_piece", explode(sequence(lit(0), num_buckets - 1))
    )
    joined_df = join(
        replicated_df.withColumn("_piece", build_salted_key(col("_piece"))),
        salted_df,
        "_piece",
    )
    # A hot key always has matches, so an empty salt bucket must not produce an unmatched row.
    return joined_df.filter("_found OR _cuts IS NULL").drop("_piece", "_cuts", "_found")


def find_hot_keys(rows: DataFrame, key: str) -> list[tuple[Any, float]]:
    """Return each key that would fill over half a shuffle partition, with its fraction of the rows.

    This threshold yields fewer than two hot keys per partition. They are detected from a sample,
    which affects only how work is distributed, never the join result.
    """
    num_partitions = _get_partition_count(rows)
    keys = rows.select(key).dropna()
    sample_fraction = min(
        1.0, num_partitions * SAMPLE_BYTES_PER_PARTITION / max(1, input_bytes(keys))
    )
    counts = keys.sample(sample_fraction, seed=0).rollup(key).count()
    top_counts = counts.orderBy(desc("count")).head(2 * num_partitions)
    sample_size = max((count for _, count in top_counts), default=0)
    key_fractions = [
        (value, count / sample_size) for value, count in top_counts if value is not None
    ]
    return [
        (value, fraction)
        for value, fraction in key_fractions
        if fraction * num_partitions > 0.5
    ]


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    how: JoinType = "left",
) -> DataFrame:
    """Join with hot and null keys salted, replicating matching `table` rows to each salt bucket.

    The salt is a hash of `salt_columns` and the source partition ID, which also spreads exact
    duplicates. It does not depend on row order or randomness, so a retried task sends every row to
    the same partition. For large inputs, the task count scales with input size.
    """
    bucket_counts = _salt_buckets_per_key(rows, key, find_hot_keys(rows, key))
    total_buckets = _get_partition_count(rows) * SALT_BUCKETS_PER_PARTITION
    num_buckets = when(isnull(key), total_buckets).otherwise(
        coalesce("_pieces", lit(1))
    )

    row_salt = pmod(F.hash(*salt_columns, spark_partition_id()), num_buckets).alias(
        "_salt"
    )
    all_salts = explode(sequence(lit(0), num_buckets - 1)).alias("_salt")
    salted_df = rows.join(bucket_counts, key, "left").select(*rows.columns, row_salt)
    replicated_df = (
        table.dropna(subset=key)
        .join(bucket_counts, key, "left")
        .select(*table.columns, all_salts)
    )
    join_inputs = salted_df, replicated_df
    if num_tasks := estimate_task_count(rows, table):
        join_inputs = (df.repartition(num_tasks, key, "_salt") for df in join_inputs)
    # Spark would raise a repartition directly below a join to the session's shuffle partition count.
    left, right = (df.withColumnRenamed("_salt", "_share") for df in join_inputs)
    return left.join(right, [key, "_share"], how).drop("_share")


def _get_partition_count(rows: DataFrame) -> int:
    return max(
        get_shuffle_partitions(rows.sparkSession), estimate_task_count(rows) or 0
    )


def _salt_buckets_per_key(
    rows: DataFrame, key: str, hot_keys: Sequence[tuple[Any, float]]
) -> DataFrame:
    """Build a small broadcast table of hot keys and their salt bucket counts (`_pieces`)."""
    spark = rows.sparkSession
    total_buckets = _get_partition_count(rows) * SALT_BUCKETS_PER_PARTITION
    bucket_counts = [
        {key: value, "_pieces": ceil(fraction * total_buckets)}
        for value, fraction in hot_keys
    ]
    return broadcast(
        create_local_dataframe(
            spark, bucket_counts, build_schema(rows.schema[key], _pieces=INT)
        )
    )
