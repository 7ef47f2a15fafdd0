"""Scratch space on shared storage, so intermediate results survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Allocate a unique scratch folder that is deleted when the application exits.

    It is located under `spark.checkpoint.dir` or, if that is unset, the SQL warehouse directory.
    """
    return TemporaryFolder(
        spark, _get_application_folder(spark, _get_scratch_root(spark)), label
    )


def materialize(
    rows: DataFrame,
    within: TemporaryFolder | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so they are computed only once.

    This truncates lineage and gives the optimizer accurate size statistics. Use `workspace` to
    reclaim the space before the application exits. A `partition_by` column moves to the end of the
    schema, and filters on it benefit from partition pruning.
    """
    spark = rows.sparkSession
    folder = (
        TemporaryFolder(spark, within.path, "rows")
        if within
        else create_scratch_folder(spark, "rows")
    )
    rows.write.parquet(folder.path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a job-scoped `materialize` function whose tables are deleted on exit.

    Inside the block, each step's shuffle files are cleaned up as soon as its table is written, so
    executors only need enough disk for the largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with create_scratch_folder(spark, label) as folder:
            yield partial(materialize, within=folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _get_scratch_root(spark: SparkSession) -> str:
    return (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )


@cache
def _get_application_folder(spark: SparkSession, root: str) -> str:
    folder = TemporaryFolder(spark, root, "tillhouse")
    folder.remove_on_exit()
    return folder.path
