"""Size estimates for broadcasts and task counts. They use file sizes, so they trigger no job."""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

# Session config key for the maximum total size of a broadcast table's input files.
# The files are compressed, so the table itself may be several times as large.
BROADCAST_LIMIT_KEY = "spark.tillhouse.maxBroadcastInputBytes"
DEFAULT_BROADCAST_LIMIT_BYTES = 32 << 20

# Below this, a broadcast is cheaper than a shuffle even if the other side is no larger.
_NEGLIGIBLE_BYTES = 4 << 20

# Session config key for input file bytes per sort or aggregation task (default: ~1M order lines).
TASK_INPUT_BYTES_KEY = "spark.tillhouse.taskInputBytes"
DEFAULT_TASK_INPUT_BYTES = 16 << 20

# Inputs that need at most this many tasks are small enough to leave partitioning to Spark.
_SMALL_INPUT_TASK_THRESHOLD = 8

# Spark's maximum number of buckets per table.
_MAX_TASKS = 100_000

# Spark reports the maximum representable size for an input of unknown size.
_UNKNOWN_BYTES = 1 << 62


def worth_broadcasting(table: DataFrame, other_df: DataFrame) -> bool:
    """Check whether `table` is within the broadcast limit and small enough relative to `other_df`.

    The table's plan must not fan out rows: it may only filter, aggregate or join one-to-one, so
    that its input files bound its size. The optimizer's own estimate multiplies the sizes of joined
    tables, so it would never broadcast a dimension built from several sources.
    """
    conf = table.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    size_bytes = input_bytes(table)
    if size_bytes > int(
        conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT_BYTES))
    ):
        return False
    return size_bytes <= _NEGLIGIBLE_BYTES or size_bytes < input_bytes(other_df)


def estimate_task_count(*tables: DataFrame) -> int | None:
    """Estimate the task count for the largest table; return None if it is small or of unknown size.

    TASK_INPUT_BYTES_KEY sets the input size per task. Spark itself sizes tasks by compressed shuffle
    bytes and never exceeds the session's shuffle partition count. Narrow rows compress so well that
    this puts millions of them in one task.
    """
    size_bytes = max(map(input_bytes, tables))
    num_tasks = ceil(size_bytes / _get_task_input_bytes(tables[0].sparkSession))
    return (
        min(num_tasks, _MAX_TASKS)
        if num_tasks > _SMALL_INPUT_TASK_THRESHOLD and size_bytes < _UNKNOWN_BYTES
        else None
    )


@contextmanager
def smaller_tasks(spark: SparkSession, times: int) -> Iterator[None]:
    """Scale `estimate_task_count` by `times` for plans built within this context."""
    original_bytes = _get_task_input_bytes(spark)
    spark.conf.set(TASK_INPUT_BYTES_KEY, ceil(original_bytes / times))
    try:
        yield
    finally:
        spark.conf.set(TASK_INPUT_BYTES_KEY, original_bytes)


def repartition_by_keys(
    rows: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition by `keys`, letting Spark choose the partition count if none is given."""
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def input_bytes(rows: DataFrame) -> int:
    """Return the total stored size of the plan's inputs, or a huge value if any size is unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).computeStats().sizeInBytes()
        for index in range(leaves.size())
    )


def _get_task_input_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_INPUT_BYTES_KEY, str(DEFAULT_TASK_INPUT_BYTES)))
