"""Streaming ingestion of CSV export lines into the bronze layer."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.stacking import union_by_name
from tillhouse.plans.bronze import QUARANTINE_TABLE
from tillhouse.sources.csv_exports import REJECTION_REASONS, parse_archive
from tillhouse.sources.extracts import Sources
from tillhouse.sources.layers import Draft, Layer, Release
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.streaming.sinks import start_stream


def ingest_export_lines(
    lines: DataFrame, bronze: Layer, every: str | None = None
) -> StreamingQuery:
    """Append valid lines, with their file name, to the raw tables and quarantine invalid lines.

    `lines` has source_table, file_name, line_no and raw_line. A stream never sees a whole file, so
    no error threshold applies. Each batch is parsed once and committed to all six tables atomically.
    """

    def write_batch(draft: Draft, parsed_df: DataFrame) -> None:
        with create_scratch_folder(bronze.spark, "batch") as scratch:
            tables = _split_by_target_table(materialize(parsed_df, scratch))
            run_concurrently(
                bronze.spark, *(partial(draft.append, t, tables[t]) for t in tables)
            )

    return start_stream(
        parse_archive(lines), bronze, "export_lines", write_batch, every=every
    )


def build_ingest_report(bronze: Release) -> DataFrame:
    """Count the lines loaded so far and the lines rejected for each reason, per file."""
    loaded_dfs = [
        bronze.read(table).select(lit(table).alias("source_table"), "file_name")
        for table in Sources._fields
    ]
    reason = col("reason")
    return (
        union_by_name([*loaded_dfs, bronze.read(QUARANTINE_TABLE)])
        .dropna(subset="file_name")
        .groupBy("source_table", "file_name")
        .agg(
            count_if(reason.isNull()).alias("rows_loaded"),
            *(
                count_if(reason == name).alias(f"{name}_lines")
                for name in REJECTION_REASONS
            ),
        )
    )


def _split_by_target_table(parsed_df: DataFrame) -> dict[str, DataFrame]:
    is_valid = col("reason").isNull()
    source_table = col("source_table")
    tables = {
        table: parsed_df.filter(is_valid & (source_table == table)).select(
            f"{table}.*", "file_name"
        )
        for table in Sources._fields
    }
    rejected_df = parsed_df.filter(~is_valid).select(
        source_table, "file_name", "line_text", "reason"
    )
    return {**tables, QUARANTINE_TABLE: rejected_df}
