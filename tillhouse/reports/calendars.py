"""Contiguous date dimensions, each built from one min/max aggregate and bounded by its date range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_format,
    dayofmonth,
    explode,
    format_string,
    inline,
    lit,
    make_date,
    month,
    monthname,
    quarter,
    sequence,
    struct,
    trunc,
    year,
)

from tillhouse.functions.dates import day_of
from tillhouse.operators.lookup import lookup_join


def order_calendar(sales: DataFrame) -> DataFrame:
    """Build a date dimension with one row per day from the earliest to the latest order date."""
    order_date = day_of("order_date")
    calendar_date = col("calendar_date")
    date_range = sales.agg(
        F.min(order_date).alias("first"), F.max(order_date).alias("last")
    )
    return date_range.select(_explode_date_range("first", "last")).select(
        calendar_date,
        year(calendar_date).alias("order_year"),
        month(calendar_date).alias("month_number"),
        monthname(calendar_date).alias("month_name"),
        format_string("%04d-%02d", year(calendar_date), month(calendar_date)).alias(
            "year_month"
        ),
        concat(lit("Q"), quarter(calendar_date)).alias("quarter_name"),
    )


def padded_calendars(sales: DataFrame, **date_columns: str) -> DataFrame:
    """Build a daily calendar for each named date column, padding its date range to full years."""
    range_structs = [
        struct(
            lit(name).alias("calendar_name"),
            trunc(F.min(column), "year").alias("first"),
            make_date(year(F.max(column)), lit(12), lit(31)).alias("last"),
        )
        for name, column in date_columns.items()
    ]
    date_ranges = sales.agg(array(*range_structs).alias("spans")).select(
        inline("spans")
    )
    calendar_date = col("calendar_date")
    return date_ranges.select(
        "calendar_name", _explode_date_range("first", "last")
    ).select(
        "calendar_name",
        calendar_date,
        year(calendar_date).alias("calendar_year"),
        quarter(calendar_date).alias("quarter_number"),
        concat(lit("Qtr "), quarter(calendar_date)).alias("quarter_name"),
        month(calendar_date).alias("month_number"),
        date_format(trunc(calendar_date, "month"), "MMMM").alias("month_name"),
        dayofmonth(calendar_date).alias("day_of_month"),
    )


def with_calendar(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join calendar attributes to sales by order date. Rows with a null date get null attributes."""
    keyed_sales = sales.withColumn("calendar_date", day_of("order_date"))
    return lookup_join(keyed_sales, calendar, "calendar_date", ["order_id"])


def _explode_date_range(start_col: str, end_col: str) -> Column:
    return explode(sequence(start_col, end_col)).alias("calendar_date")
