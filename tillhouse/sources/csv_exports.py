"""Read, validate and restore CSV exports from the CRM and ERP.

The format is strict: commas separate fields, nothing is quoted or escaped, and an empty field is
null. Spark's CSV reader would silently skip empty lines, strip quotes and leniently parse numbers
and dates, so the files are read as splittable text and each line is validated here.

An export folder may hold, for each source table,

- plain files `<table>*.csv`, compressed or not, at its root or in a subfolder such as `crm/`;
- multipart exports, each part with a header line, under
  `source_table=<table>/file_name=<export>/`. The parts of one export count as one file.

An *archive* stores the same text in table form: source_table, file_name, line_no and raw_line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    pmod,
    size,
    split,
    struct,
    when,
)

from tillhouse.operators.sizing import get_shuffle_partitions
from tillhouse.operators.stacking import union_by_name
from tillhouse.sources.extracts import create_local_dataframe
from tillhouse.sources.files import Folder
from tillhouse.sources.schemas import (
    BIGINT,
    DATE,
    BOOLEAN,
    INT,
    MONEY,
    SOURCE_SCHEMAS,
    TEXT,
    TEXT_WIDTHS,
    TIMESTAMP,
    build_schema,
    get_text_columns,
)

EXPORT_KEY = ("source_table", "file_name")
LINES_PER_CHUNK = 100_000
REJECTION_REASONS = ("field_count", "bad_value", "too_long")

# Required format for each data type. Numeric ranges and calendar dates are validated by the cast.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
VALUE_PATTERNS = {
    TEXT: r"[^,]++",
    INT: r"-?\d++",
    BIGINT: r"-?\d++",
    MONEY: r"-?\d{1,8}+(?:\.\d\d?)?",
    DATE: _DATE_PATTERN,
    TIMESTAMP: _DATE_PATTERN + r"(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?",
}

_FILE_LINES_SCHEMA = build_schema(
    file_name=TEXT, path=TEXT, in_first_block=BOOLEAN, raw_line=TEXT
)


def read_lines(
    spark: SparkSession, folder: str, table: str, required: bool = True
) -> DataFrame:
    """Read all lines of a table's files, including headers, in file order within each partition.

    Raises FileNotFoundError if a `required` table has no files, or only zero-byte files.
    """
    exports = Folder(spark, folder)
    reader = spark.read.option("lineSep", "\n")
    line_columns = [
        col("_metadata.file_path").alias("path"),
        (col("_metadata.file_block_start") == 0).alias("in_first_block"),
        col("value").alias("raw_line"),
    ]
    line_dfs = []
    nonempty_globs = (
        glob for glob in _export_globs(table) if any(exports.file_sizes(glob).values())
    )
    csv_paths = [f"{exports.path}/{glob}" for glob in nonempty_globs]
    if csv_paths:
        line_dfs.append(
            reader.text(csv_paths).select("_metadata.file_name", *line_columns)
        )
    if exports.matches(f"source_table={table}/file_name=*"):
        multipart_reader = reader.schema("value string, file_name string")
        file_name = coalesce("file_name", lit("")).alias("file_name")
        line_dfs.append(
            multipart_reader.text(f"{exports.path}/source_table={table}").select(
                file_name, *line_columns
            )
        )
    if required and not line_dfs:
        raise FileNotFoundError(f"{folder} holds no export of {table}")
    return (
        union_by_name(line_dfs)
        if line_dfs
        else create_local_dataframe(spark, [], _FILE_LINES_SCHEMA)
    )


def list_unread_files(
    spark: SparkSession, folder: str, tables: Sequence[str]
) -> list[dict[str, str]]:
    """List files prefixed with a table name that contribute no rows to `read_lines`.

    The `status` is `empty` for zero-byte files, and `skipped` for non-CSV or too deeply nested files.
    """
    exports, sizes, depth_prefix = Folder(spark, folder), {}, ""
    while exports.matches(f"{depth_prefix}*"):
        sizes |= exports.file_sizes(f"{depth_prefix}{{{','.join(tables)}}}*")
        depth_prefix += "*/"
    unread_files = []
    for table in tables:
        table_files = [
            name for name in sizes if name.rpartition("/")[2].startswith(table)
        ]
        matched_files = table_files and {
            name for glob in _export_globs(table) for name in exports.names(glob)
        }
        for name in table_files:
            if name not in matched_files or not sizes[name]:
                status = "empty" if name in matched_files else "skipped"
                unread_files.append(
                    {"source_table": table, "file_name": name, "status": status}
                )
    return unread_files


def _export_globs(table: str) -> tuple[str, str]:
    pattern = f"{table}*.[cC][sS][vV]{{,.gz,.bz2,.zst}}"
    return pattern, f"*/{pattern}"


def parse_lines(lines: DataFrame, table: str) -> DataFrame:
    """Parse and validate each `raw_line` against a table's schema; other columns pass through.

    Valid lines get their typed values in a struct named after the table. Invalid lines get their
    `line_text` and the first `reason` that applies: field_count, bad_value or too_long.
    """
    schema = SOURCE_SCHEMAS[table]
    passthrough_columns = [column for column in lines.columns if column != "raw_line"]
    line_text_sql = "if(endswith(raw_line, chr(13)), left(raw_line, length(raw_line) - 1), raw_line)"
    casts_sql = ", ".join(
        f"try_cast(nullif(get(_fields, {index}), '') AS {field.dataType.simpleString()})"
        f" AS {field.name}"
        for index, field in enumerate(schema)
    )
    return (
        lines.selectExpr(*passthrough_columns, f"{line_text_sql} AS line_text")
        .withColumn("_fields", split("line_text", ","))
        .withColumn("_values", expr(f"struct({casts_sql})"))
        .withColumn("reason", _get_rejection_reason(table))
        .selectExpr(
            *passthrough_columns,
            "reason",
            "if(reason IS NULL, NULL, line_text) AS line_text",
            f"if(reason IS NULL, _values, NULL) AS {table}",
        )
    )


def parse_archive(archive: DataFrame) -> DataFrame:
    """Apply `parse_lines` to an archive's data lines, using each line's source table schema."""
    lines = archive.filter("line_no > 1").drop("line_no")
    source_table = col("source_table")
    return union_by_name(
        parse_lines(lines.filter(source_table == table), table)
        for table in SOURCE_SCHEMAS
    )


def get_rejected_lines(archive: DataFrame) -> DataFrame:
    """Return an archive's data lines that fail schema validation, each with its `reason`."""
    # A plain filter would be pushed down below the parsing and re-split the line for every field.
    rejections = when(isnotnull("reason"), array(struct("line_text", "reason")))
    return parse_archive(archive).select(*EXPORT_KEY, inline(rejections))


def restore_exports(
    archive: DataFrame, folder: str, lines_per_run: int = LINES_PER_CHUNK
) -> None:
    """Write an archive as a new export folder, with the table's header line in each part file.

    Lines are distributed across partitions in contiguous chunks to write large exports in parallel.
    """
    num_partitions = get_shuffle_partitions(archive.sparkSession)
    chunk_index = floor(col("line_no") / lines_per_run)
    known_tables_df = archive.filter(col("source_table").isin(*SOURCE_SCHEMAS))
    lines = known_tables_df.withColumn(
        "task", pmod(F.hash(*EXPORT_KEY) + chunk_index, num_partitions).cast("int")
    )
    header_cases = [
        when(col("source_table") == table, ",".join(schema.names))
        for table, schema in SOURCE_SCHEMAS.items()
    ]
    parts = lines.select(*EXPORT_KEY, "task").distinct()
    headers = parts.withColumns(
        {"line_no": lit(1), "raw_line": coalesce(*header_cases)}
    )
    (
        headers.unionByName(lines.filter("line_no > 1"))
        .repartitionById(num_partitions, "task")
        .sortWithinPartitions(*EXPORT_KEY, "line_no")
        .select(*EXPORT_KEY, "raw_line")
        .write.partitionBy(*EXPORT_KEY)
        .text(folder, lineSep="\n")
    )


def _get_rejection_reason(table: str) -> Column:
    """Return the first of REJECTION_REASONS that applies to `line_text`, `_fields` and `_values`."""
    schema = SOURCE_SCHEMAS[table]
    text_columns = get_text_columns(table)
    line_pattern = ",".join(
        f"(?:{VALUE_PATTERNS[field.dataType]})?" for field in schema
    )
    cast_failed_sql = " OR ".join(
        f"(get(_fields, {index}) <> '' AND _values.{name} IS NULL)"
        for index, name in enumerate(schema.names)
        if name not in text_columns
    )
    too_long_sql = " OR ".join(
        f"length(_values.{name}) > {TEXT_WIDTHS[name]}" for name in text_columns
    )
    is_malformed = ~col("line_text").rlike(rf"\A{line_pattern}\z") | expr(
        cast_failed_sql or "FALSE"
    )
    return (
        when(size("_fields") != len(schema), "field_count")
        .when(is_malformed, "bad_value")
        .when(expr(too_long_sql), "too_long")
    )
