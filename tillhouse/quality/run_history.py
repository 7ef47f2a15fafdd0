"""Load history from the run log, which grows by a few rows per night regardless of data volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, lag, struct, when

from tillhouse.functions.money import or_zero, ratio_or_null


def summarise_runs(run_log: DataFrame) -> DataFrame:
    """Return each run's outcome, elapsed time, rows loaded and first unsuccessful step."""
    succeeded = col("status") == "succeeded"
    started_at = F.min("started_at")
    ended_at = F.max("ended_at")
    outcome = (
        when(bool_or(col("status") == "failed"), "failed")
        .when(bool_and(succeeded), "succeeded")
        .otherwise("unfinished")
    )
    first_unsuccessful_step = F.min(
        when(~succeeded, struct("started_at", "procedure_name"))
    )
    return (
        run_log.distinct()
        .groupBy("run_id")
        .agg(
            count("*").alias("step_count"),
            started_at.alias("started_at"),
            ended_at.alias("ended_at"),
            (ended_at - started_at).cast("bigint").alias("elapsed_seconds"),
            or_zero(F.sum(when(succeeded, col("row_count")))).alias("rows_loaded"),
            outcome.alias("outcome"),
            first_unsuccessful_step["procedure_name"].alias("stopped_at_step"),
        )
    )


def compute_row_count_drift(run_log: DataFrame) -> DataFrame:
    """Compare each step's row count between successful runs to detect truncated or duplicated files."""
    row_count = col("row_count")
    previous_count = col("previous_row_count")
    step_keys = ("layer", "procedure_name")
    sort_keys = ("started_at", "run_id", "row_count")
    successful_steps = run_log.filter(
        (col("status") == "succeeded") & row_count.isNotNull()
    )
    step_window = Window.partitionBy(*step_keys).orderBy(*sort_keys)
    return (
        successful_steps.select(*step_keys, *sort_keys)
        .distinct()
        .withColumn("previous_row_count", lag(row_count).over(step_window))
        .withColumn(
            "relative_change",
            ratio_or_null(
                row_count.cast("decimal(20)") - previous_count, previous_count
            ),
        )
    )
