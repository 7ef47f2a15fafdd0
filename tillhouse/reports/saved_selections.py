"""Reports for a table of saved filter selections, computed in a single scan of the sales."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    lit,
    size,
    struct,
    year,
)

from tillhouse.functions.money import or_zero
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.sizing import smaller_tasks
from tillhouse.plans.star import LINE_SALT_COLUMNS
from tillhouse.reports.filters import NO_FILTERS
from tillhouse.reports.measures import summarise
from tillhouse.reports.visuals import get_top_customers_by_profit

# Sentinel join key for "all years"; it is outside the int range, so no real year collides with it.
_ANY_YEAR = 1 << 32

# A default-sized task can handle the row fan-out from this many selections.
_MAX_SELECTIONS_PER_TASK = 8

SELECTION_MEASURES = (
    "line_count",
    "total_sales",
    "gross_profit",
    "total_orders",
    "unique_customers",
    "profit_margin",
)


def size_partitions_for(selections: DataFrame) -> AbstractContextManager[None]:
    """Size partitions of sales joined in this block for the `join_lines_to_selections` fan-out."""
    split_factor = max(1, ceil(selections.count() / _MAX_SELECTIONS_PER_TASK))
    return smaller_tasks(selections.sparkSession, split_factor)


def join_lines_to_selections(sales: DataFrame, selections: DataFrame) -> DataFrame:
    """Return one row per sales line and matching selection, tagged with its `selection_id`.

    Uses a hash join on the year: each line joins only to selections for its own year or with no
    year filter. The remaining filters are applied to the joined rows.
    """
    filters = selections.select(
        "selection_id",
        coalesce("order_year", lit(_ANY_YEAR)).alias("_year"),
        struct("*").alias("_chosen"),
    )
    year_join_key = explode(array(year("order_date"), lit(_ANY_YEAR)))
    lines = NO_FILTERS.apply(sales).withColumn("_year", year_join_key)
    selection = col("_chosen")
    matches_filters = (
        _matches_list_filter(
            "province",
            selection["provinces"],
            selection["provinces_inverted"].eqNullSafe(True),
        )
        & _matches_list_filter("customer_segment", selection["segments"])
        & _matches_list_filter("price_tier", selection["price_tiers"])
        & _matches_cross_filter("order_channel", selection["clicked_channel"])
        & _matches_cross_filter("category", selection["clicked_category"])
    )
    joined_df = lookup_join(lines, filters, "_year", LINE_SALT_COLUMNS, "inner")
    return joined_df.filter(matches_filters).select("selection_id", *sales.columns)


def selection_kpis(
    sales: DataFrame,
    selections: DataFrame,
    measures: Sequence[str] = SELECTION_MEASURES,
) -> DataFrame:
    """Compute the measures for each selection, returning zeros if no lines match."""
    kpis_df = summarise(
        join_lines_to_selections(sales, selections), ["selection_id"], measures
    )
    all_selections_df = selections.select("selection_id").join(
        kpis_df, "selection_id", "left"
    )
    return all_selections_df.select(
        "selection_id", *(or_zero(name).alias(name) for name in measures)
    )


def selection_top_customers(sales: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the top customer names by profit, ranked within each selection."""
    return get_top_customers_by_profit(
        join_lines_to_selections(sales, selections), ["selection_id"]
    )


def selection_products(sales: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each selection's products whose sales meet its `min_sales` threshold, if set."""
    group_keys = ["selection_id", "category", "product_name"]
    products = summarise(
        join_lines_to_selections(sales, selections),
        group_keys,
        ["total_sales", "total_orders"],
    )
    min_sales = col("min_sales")
    joined_df = products.join(
        selections.select("selection_id", min_sales), "selection_id"
    )
    return joined_df.filter(
        min_sales.isNull() | (col("total_sales") >= min_sales)
    ).drop("min_sales")


def _matches_list_filter(
    column: str, values: Column, inverted: Column | bool = False
) -> Column:
    is_unset = values.isNull() | (size(values) == 0)
    is_listed = array_contains(values, col(column)).eqNullSafe(True)
    return is_unset | (is_listed != inverted)


def _matches_cross_filter(column: str, value: Column) -> Column:
    return value.isNull() | (value == col(column))
