"""Lightweight profiling of the raw source tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
)

from tillhouse.functions.sketches import distinct_sketch
from tillhouse.operators.stacking import union_by_name
from tillhouse.sources.extracts import Sources


def profile_sources(sources: Sources) -> DataFrame:
    """Return row, null and approximate distinct counts per column, scanning each table once."""

    def profile_column(column: str) -> Column:
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(column).isNull()).alias("null_count"),
            hll_sketch_estimate(distinct_sketch(column)).alias("approx_distinct"),
        )

    table_profiles = union_by_name(
        df.agg(
            lit(table).alias("source_table"),
            array(*map(profile_column, df.columns)).alias("columns"),
        )
        for table, df in sources._asdict().items()
    )
    return table_profiles.select("source_table", inline("columns"))
