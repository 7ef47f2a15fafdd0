"""Bronze: the five raw tables, typed but otherwise exactly as the sources exported them."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
)

from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.stacking import union_by_name
from tillhouse.plans.run_log import RunLog, build_load_actions
from tillhouse.sources.csv_exports import (
    EXPORT_KEY,
    parse_lines,
    read_lines,
    list_unread_files,
)
from tillhouse.sources.extracts import Sources, create_local_dataframe
from tillhouse.sources.layers import Draft, Layer
from tillhouse.sources.schemas import TEXT, build_schema
from tillhouse.sources.scratch import materialize, create_scratch_folder

LAYER = "bronze"
QUARANTINE_TABLE = "rejected_lines"
FILE_REPORT_TABLE = "loaded_files"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvExports:
    """A folder of CSV exports and its load options.

    A file with more than `error_budget` malformed lines is rejected entirely. Unless `allow_missing`
    is set, a table with no files fails the load rather than being overwritten with empty data.
    """

    folder: str
    tables: Sequence[str] = Sources._fields
    error_budget: int = 10
    allow_missing: bool = False


def load_sources(bronze: Layer, sources: Sources, log: RunLog) -> None:
    """Overwrite the raw tables with already typed extracts."""
    null_file_name = lit(None).cast("string").alias("file_name")
    tables = {
        name: df.select("*", null_file_name) for name, df in sources._asdict().items()
    }
    with bronze.draft() as draft:
        draft.drop(QUARANTINE_TABLE, FILE_REPORT_TABLE)
        log.run(LAYER, build_load_actions(draft, tables))
        log.run(LAYER, {"publish_bronze": draft.publish})


def load_exports(bronze: Layer, exports: CsvExports, log: RunLog) -> DataFrame:
    """Overwrite raw tables and their quarantined lines from CSV files and return a per-file report.

    The text is parsed once into a scratch table partitioned by source table. A column-pruned scan
    identifies headers and rejected files. Each load then reads its own partition and writes the
    valid lines to the target table without a shuffle.
    """
    spark = bronze.spark
    landing = create_scratch_folder(spark, "landing")
    with landing, bronze.draft() as draft:
        with log.step(LAYER, "check_exports"):
            lines = materialize(_parse_lines(spark, exports), landing, "source_table")
            file_stats = materialize(_audit_files(lines, exports.error_budget), landing)
            valid_lines = _select_valid_lines(lines, file_stats)
        tables = {
            table: valid_lines.filter(col("source_table") == table).select(
                f"{table}.*", "file_name"
            )
            for table in exports.tables
        }
        report = union_by_name(
            [_build_file_report(file_stats), _list_unread_files(spark, exports)]
        ).fillna(0)
        audit_tables = {
            QUARANTINE_TABLE: _select_rejected_lines(lines, file_stats),
            FILE_REPORT_TABLE: report,
        }
        audit_actions = {
            f"record_{name}": partial(
                _replace_audit_records, draft, name, df, exports.tables
            )
            for name, df in audit_tables.items()
        }
        row_counts = dict(
            zip(
                tables,
                log.run(LAYER, build_load_actions(draft, tables) | audit_actions),
            )
        )
        log.run(LAYER, {"publish_bronze": draft.publish})
    row_count_exprs = [
        when(col("source_table") == table, count) for table, count in row_counts.items()
    ]
    report = draft.read(FILE_REPORT_TABLE).filter(col("source_table").isin(*row_counts))
    return report.withColumn("table_rows", coalesce(*row_count_exprs).cast("bigint"))


def _parse_lines(spark: SparkSession, exports: CsvExports) -> DataFrame:
    """Parse and validate all lines, adding a `position` that increases within each file block."""

    def parse_table(table: str) -> DataFrame:
        lines = read_lines(
            spark, exports.folder, table, required=not exports.allow_missing
        )
        return parse_lines(lines.withColumn("source_table", lit(table)), table)

    lines = union_by_name(map(parse_table, exports.tables))
    return lines.withColumn("position", monotonically_increasing_id())


def _audit_files(lines: DataFrame, error_budget: int) -> DataFrame:
    """Return each physical file's header position, line counts and export rejection status."""
    is_malformed = col("reason").isNotNull()
    first_block_position = when(col("in_first_block"), col("position"))
    header_is_malformed = F.min(first_block_position).eqNullSafe(
        F.min(when(is_malformed, first_block_position))
    )
    file_stats = lines.groupBy(*EXPORT_KEY, "path").agg(
        F.min(first_block_position).alias("header_position"),
        (~header_is_malformed).alias("header_reads_as_data"),
        (F.count("*") - 1).alias("data_lines"),
        (count_if(is_malformed) - header_is_malformed.cast("int")).alias("bad_lines"),
    )
    export_errors = F.sum("bad_lines").over(Window.partitionBy(*EXPORT_KEY))
    return file_stats.withColumn("refused", export_errors > error_budget)


def _select_valid_lines(lines: DataFrame, file_stats: DataFrame) -> DataFrame:
    """Return well-formed lines, excluding rejected files and headers that parse as data."""
    flagged_files = file_stats.filter("refused OR header_reads_as_data")
    exclusions = flagged_files.select("path", "refused", "header_position")
    well_formed_lines = lookup_join(
        lines.filter(col("reason").isNull()), exclusions, "path", ["position"]
    )
    is_excluded = col("refused") | (col("position") == col("header_position"))
    return well_formed_lines.filter(~is_excluded.eqNullSafe(True))


def _select_rejected_lines(lines: DataFrame, file_stats: DataFrame) -> DataFrame:
    headers = file_stats.select(col("header_position").alias("position"))
    rejected_lines = lines.filter(col("reason").isNotNull()).join(
        headers, "position", "left_anti"
    )
    return rejected_lines.select(*EXPORT_KEY, "line_text", "reason")


def _build_file_report(file_stats: DataFrame) -> DataFrame:
    rows_loaded = when(col("refused"), 0).otherwise(
        col("data_lines") - col("bad_lines")
    )
    return file_stats.groupBy(*EXPORT_KEY).agg(
        F.sum("data_lines").alias("data_lines"),
        F.sum("bad_lines").alias("bad_lines"),
        F.sum(rows_loaded).alias("rows_loaded"),
        when(bool_or("refused"), "refused").otherwise("loaded").alias("status"),
    )


def _list_unread_files(spark: SparkSession, exports: CsvExports) -> DataFrame:
    unread_files = list_unread_files(spark, exports.folder, exports.tables)
    for file in unread_files:
        logger.warning("%s/%s is %s", exports.folder, file["file_name"], file["status"])
    return create_local_dataframe(
        spark,
        unread_files,
        build_schema(source_table=TEXT, file_name=TEXT, status=TEXT),
    )


def _replace_audit_records(
    draft: Draft, name: str, rows: DataFrame, tables: Sequence[str]
) -> None:
    """Replace the audit records for the given source tables, preserving those of other tables."""
    if name in draft.tables:
        rows = rows.unionByName(
            draft.read(name).filter(~col("source_table").isin(*tables))
        )
    draft.replace(name, rows)
