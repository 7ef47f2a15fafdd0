"""The dashboard's charts and tables, each computed for all years at once.

Every function takes gold sales lines already filtered by a `Selection`. Window functions
here rank and sum aggregated rows, never individual lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions.dates import month_name
from tillhouse.functions.money import ratio_or_zero
from tillhouse.operators.ranking import rank_by, top_n_with_ties
from tillhouse.reports.measures import is_rolled_up, summarise, summarise_levels

TOP_CUSTOMER_COUNT = 10

# The columns of the age and gender matrix.
GENDER_COLUMNS = {"Female": "female", "Male": "male", "Unknown": "unknown_gender"}
NO_CUSTOMER_COLUMN = "no_customer"
ROW_TOTAL_COLUMN = "all_genders"

_YEAR_KEYS = ("order_year",)
_MONTH_KEYS = ("order_year", "month_number")


def sales_by_province(sales: DataFrame) -> DataFrame:
    """Rank provinces by sales within each year."""
    provinces = summarise(sales, [*_YEAR_KEYS, "province"], ["total_sales"])
    return provinces.withColumn("sales_rank", rank_by("total_sales", _YEAR_KEYS))


def order_channel_mix(sales: DataFrame) -> DataFrame:
    """Aggregate orders by year and channel; an order with lines in two channels counts in both."""
    measures = ["total_orders", "avg_order_value", "categorised_lines"]
    return summarise(sales, [*_YEAR_KEYS, "order_channel"], measures).select(
        *_YEAR_KEYS,
        "order_channel",
        "total_orders",
        _share_of_total("total_orders", _YEAR_KEYS).alias("order_share"),
        "avg_order_value",
        "categorised_lines",
        rank_by("total_orders", _YEAR_KEYS).alias("orders_rank"),
    )


def monthly_unit_economics(sales: DataFrame) -> DataFrame:
    """Compute monthly sales per customer and average selling price."""
    return _aggregate_by_month(sales, [], ["sales_per_customer", "avg_selling_price"])


def monthly_sales_margin(sales: DataFrame) -> DataFrame:
    """Compute monthly sales, gross profit and profit margin."""
    return _aggregate_by_month(
        sales, [], ["total_sales", "gross_profit", "profit_margin"]
    )


def monthly_customer_value(sales: DataFrame) -> DataFrame:
    """Compute monthly unique customers and profit per customer."""
    return _aggregate_by_month(sales, [], ["unique_customers", "profit_per_customer"])


def get_top_customers_by_profit(sales: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return the top customer names by profit in each group, including ties at the cutoff.

    The chart displays names, so customers with the same name are merged and lines without a
    customer are ranked under the empty name. Filter on `cust_key` first to exclude those lines.
    """
    customer_totals = summarise(
        sales, [*within, "customer_name"], ["gross_profit", "total_sales"]
    )
    return top_n_with_ties(
        customer_totals, TOP_CUSTOMER_COUNT, "gross_profit", within, "profit_rank"
    )


def top_customers_by_profit(sales: DataFrame) -> DataFrame:
    """Return each year's top customer names by profit, with a sales rank within that set."""
    top_customers = get_top_customers_by_profit(sales, _YEAR_KEYS)
    return top_customers.withColumn("sales_rank", rank_by("total_sales", _YEAR_KEYS))


def age_gender_matrix(sales: DataFrame) -> DataFrame:
    """Pivot sales per customer by age group and gender, computing row totals from the lines."""
    row_keys = (*_YEAR_KEYS, "age_group")
    grouping_sets = [(*row_keys, "gender"), row_keys]
    summary_df = summarise_levels(sales, grouping_sets, ["sales_per_customer"])
    pivot_column = when(
        is_rolled_up("gender", grouping_sets), ROW_TOTAL_COLUMN
    ).otherwise(get_gender_pivot_column())
    aggregations = [
        F.max(when(pivot_column == name, col("sales_per_customer"))).alias(name)
        for name in (*GENDER_COLUMNS.values(), NO_CUSTOMER_COLUMN, ROW_TOTAL_COLUMN)
    ]
    return summary_df.groupBy(*row_keys).agg(*aggregations)


def get_gender_pivot_column() -> Column:
    """Map `gender` to its column name in the age and gender matrix."""
    cases = [
        when(col("gender") == gender, name) for gender, name in GENDER_COLUMNS.items()
    ]
    return coalesce(*cases, lit(NO_CUSTOMER_COLUMN))


def segment_sales_by_month(sales: DataFrame) -> DataFrame:
    """Compute each customer segment's share of monthly sales."""
    segments = _aggregate_by_month(sales, ["customer_segment"], ["total_sales"])
    return segments.withColumn(
        "sales_share", _share_of_total("total_sales", _MONTH_KEYS)
    )


def product_performance_matrix(sales: DataFrame) -> DataFrame:
    """Compute sales, average selling price and margin by year, product name and price tier."""
    measures = ["total_sales", "avg_selling_price", "profit_margin"]
    return summarise(sales, [*_YEAR_KEYS, "product_name", "price_tier"], measures)


def product_catalogue_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales and orders by category and product; yearly totals count each order once."""
    grouping_sets = [(*_YEAR_KEYS, "category", "product_name"), _YEAR_KEYS]
    summary_df = summarise_levels(sales, grouping_sets, ["total_sales", "total_orders"])
    rank = rank_by("total_sales", [*_YEAR_KEYS, "is_total"])
    return summary_df.withColumn(
        "is_total", is_rolled_up("category", grouping_sets)
    ).select(
        *_YEAR_KEYS,
        "is_total",
        "category",
        "product_name",
        "total_sales",
        "total_orders",
        when(~col("is_total"), rank).alias("sales_rank"),
    )


def orders_by_category(sales: DataFrame) -> DataFrame:
    """Rank categories within each year by the number of orders that include them."""
    categories = summarise(sales, [*_YEAR_KEYS, "category"], ["total_orders"])
    return categories.withColumn("orders_rank", rank_by("total_orders", _YEAR_KEYS))


def price_tier_composition(sales: DataFrame) -> DataFrame:
    """Rank price tiers by sales within each month."""
    tiers = _aggregate_by_month(sales, ["price_tier"], ["total_sales"])
    return tiers.withColumn("sales_rank", rank_by("total_sales", _MONTH_KEYS))


def _aggregate_by_month(
    sales: DataFrame, dimensions: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    monthly_df = summarise(sales, [*_MONTH_KEYS, *dimensions], measures)
    month_label = month_name("month_number").alias("month_name")
    return monthly_df.select(*_MONTH_KEYS, month_label, *dimensions, *measures)


def _share_of_total(measure: str, within: Sequence[str]) -> Column:
    return ratio_or_zero(measure, F.sum(measure).over(Window.partitionBy(*within)))
