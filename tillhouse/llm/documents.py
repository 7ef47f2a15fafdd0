"""Shared helpers for corpus operators: word splitting, document keys and column pass-through."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    from_json,
    isnull,
    lit,
    split,
    struct,
    to_json,
    xxhash64,
)

# The columns that identify a row. Sorting by them orders rows by id, with null ids last.
DOC_KEY = ["order", "row_hash"]
NULL_ID_SENTINEL = 2**63 - 1


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return array_remove(split(or_empty(text), r"\s+"), "")


def pack_rows(rows: DataFrame) -> DataFrame:
    """Pack all columns into a `row` struct so temporary columns cannot collide with the caller's."""
    return rows.select(struct("*").alias("row"))


def unpack_rows(rows: DataFrame, /, **results: Column | str) -> DataFrame:
    """Expand the `row` struct and add the `results` columns, replacing any with the same name."""
    result_columns = {
        name: col(value) if isinstance(value, str) else value
        for name, value in results.items()
    }
    columns = {}
    for name in rows.schema["row"].dataType.names:
        columns[name.lower() if name.lower() in result_columns else name] = col("row")[
            name
        ]
    return rows.select(
        *(value.alias(name) for name, value in (columns | result_columns).items())
    )


def pack_with_doc_key(docs: DataFrame) -> DataFrame:
    """Pack documents with `pack_rows` and add the non-null `DOC_KEY` columns.

    Ids may be null or duplicated, so the key includes a content hash: two rows share a key only if
    they are equal in every column. The key does not depend on partitioning or row order.
    """
    metadata_json = to_json(col("row").dropFields("text"))
    return pack_rows(docs).select(
        "row",
        coalesce(col("row.doc_id").cast("long"), lit(NULL_ID_SENTINEL)).alias("order"),
        xxhash64(metadata_json, isnull("row.text"), "row.text").alias("row_hash"),
    )


def constant_array(values: list[int]) -> Column:
    """Build a constant integer array for index lookups, sent to the JVM as a single string."""
    return from_json(lit(str(values)), "array<long>")
