"""Named dashboard queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.money import AMOUNT
from tillhouse.incremental.nightly import merge_deltas
from tillhouse.on_demand import OnDemandTables
from tillhouse.plans.gold import CUSTOMER_ATTRIBUTES, REPORTING_DATE
from tillhouse.plans.warehouse import Warehouse
from tillhouse.reports import (
    calendars,
    kpis,
    model_export,
    pages,
    saved_selections,
    visuals,
)
from tillhouse.reports.drilldown import (
    BIRTHDATE_HIERARCHY,
    ORDER_DATE_HIERARCHY,
    build_drilldown,
)
from tillhouse.reports.filters import NO_FILTERS, DEFAULT_SELECTION, Selection
from tillhouse.reports.prior_year import daily_year_over_year, year_over_year
from tillhouse.reports.stored import build_report_pack
from tillhouse.sources.extracts import read_sources, read_table
from tillhouse.sources.schemas import MONEY
from tillhouse.sources.scratch import create_scratch_folder

_MONTH_KEYS = ("order_year", "month_number")


def report_executive_page(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return all data points for the executive overview page.

    Summarises sales, margin and growth for management, with breakdowns by province, channel and
    month. The same selection applies to every visual.
    """
    tables = OnDemandTables(
        spark, data_dir, dates=selection.compared_dates("order_date")
    )
    calendar = calendars.order_calendar(tables.table("crm_sales_details"))
    return pages.executive_page(tables.sales(), selection, calendar)


def report_customer_page(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return all data points for the customer analysis page.

    Covers top customers, age and gender, customer value, and segments.
    """
    non_customer_filter_columns = [
        name for name in selection.chosen_values() if name not in CUSTOMER_ATTRIBUTES
    ]
    tables = OnDemandTables.shown(spark, data_dir, selection)
    # The page needs only customer-month grain, so `month_start` can replace `order_date`.
    monthly_sales = tables.sales_per_customer(
        "month_start", *non_customer_filter_columns
    )
    return pages.customer_page(
        monthly_sales.withColumnRenamed("month_start", "order_date"), selection
    )


def report_product_page(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return all data points for the product analysis page.

    Covers sales and margin across products, categories and price tiers.
    """
    tables = OnDemandTables.shown(spark, data_dir, selection)
    has_customer_filter = any(
        name in CUSTOMER_ATTRIBUTES for name in selection.chosen_values()
    )
    sales = tables.sales() if has_customer_filter else tables.sales_without_customers()
    return pages.product_page(sales, selection)


def report_pack_from_gold(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load a warehouse, merge deltas, then build all three pages for every year from the gold layer.

    The reports read one published snapshot and no source tables, so they are consistent with each
    other and with analysts' SQL queries.
    """
    warehouse = Warehouse.at(spark, target)
    warehouse.run(read_sources(spark, data_dir), REPORTING_DATE)
    deltas = [
        read_table(spark, data_dir, table)
        for table in ("crm_cust_delta", "crm_sales_delta")
    ]
    merge_deltas(warehouse, *deltas, REPORTING_DATE)
    return build_report_pack(warehouse)


def report_model_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the dashboard extract, then read it back and join sales to the calendar.

    A dashboard tool imports these files instead of querying the cluster. Reading them back shows
    that every row with an order date has a matching calendar row.
    """
    export_path = target or create_scratch_folder(spark, "model").path
    table_paths = model_export.export_model(
        OnDemandTables(spark, data_dir).sales(), export_path
    )
    sales, calendar = map(spark.read.parquet, table_paths.values())
    unit_profit = col("unit_price").cast(MONEY) - col("cost").cast(MONEY)
    return calendars.with_calendar(sales, calendar).select(
        "order_id",
        "cust_key",
        "prd_key",
        "province",
        "customer_age",
        "qty",
        "unit_price",
        "cost",
        "order_date",
        (unit_profit * col("qty")).cast(AMOUNT).alias("line_gross_profit"),
        "order_year",
        "month_name",
        "year_month",
        "quarter_name",
    )


def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day from the earliest to the latest order date.

    Days without sales are included so that time axes and prior-year periods have no gaps.
    """
    return calendars.order_calendar(read_table(spark, data_dir, "crm_sales_details"))


def padded_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full-year calendars for the order date and birthdate hierarchies.

    Each calendar starts on 1 January and ends on 31 December, so a drilldown never shows a partial
    year.
    """
    sales = OnDemandTables(spark, data_dir).sales_per_customer("year_start")
    return calendars.padded_calendars(sales, order="year_start", birth="birthdate")


def sales_date_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit, orders and customers at every level of the order date hierarchy.

    Supports drilling from years down to days without another scan. Distinct order and customer
    counts are non-additive across periods, so they are computed separately for each row.
    """
    measures = ["total_sales", "gross_profit", "total_orders", "unique_customers"]
    sales = OnDemandTables(spark, data_dir).sales()
    return build_drilldown(sales, ORDER_DATE_HIERARCHY, measures, "undated", "total")


def sales_birthdate_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, orders and customers at every level of the customer birthdate hierarchy.

    This is more granular than age groups and helps identify placeholder birthdates.
    """
    measures = ["total_sales", "total_orders", "unique_customers"]
    sales = OnDemandTables(spark, data_dir).sales()
    return build_drilldown(sales, BIRTHDATE_HIERARCHY, measures, "unknown")


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine core measures per year.

    All other reports must reconcile to these figures. Profit treats a null cost as 0.
    """
    sales = OnDemandTables.shown(spark, data_dir).sales()
    return kpis.kpi_cards(sales)


def kpi_slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core measures per year for every combination of province, segment and price tier.

    A dashboard can serve any single-value choice per slicer from this cube alone. Rollup flags
    distinguish a slicer set to "all" from a null value.
    """
    sales = OnDemandTables.shown(spark, data_dir).sales()
    return kpis.build_slicer_cube(sales)


def kpi_sql_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics per category under SQL null semantics, alongside the dashboard's profit.

    Explains why ad hoc SQL reports less profit than the dashboard: it skips rows with a null
    cost.
    """
    return kpis.compare_sql_metrics(OnDemandTables(spark, data_dir).sales())


def default_column_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals of the numeric sales columns per year and channel.

    The sums are for reconciliation only. A tool that imports the same rows must report the same
    totals.
    """
    return kpis.compute_column_totals(OnDemandTables(spark, data_dir).sales())


def slicer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the four slicers.

    Provinces, segments and tiers come from the visible sales rows, so none of them produces an
    empty report.
    """
    visible_calendar = order_calendar(spark, data_dir).filter(
        NO_FILTERS.date_filter("calendar_date")
    )
    sales = OnDemandTables.shown(spark, data_dir).sales_per_customer(
        "order_year", "price_tier"
    )
    return kpis.slicer_values(sales, visible_calendar)


def yoy_growth_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each year's sales with the same period of the prior year.

    Comparing year-to-date sales with a full prior year would understate growth.
    """
    sales = OnDemandTables(spark, data_dir).sales_without_customers()
    return year_over_year(sales, order_calendar(spark, data_dir), ["order_year"])


def yoy_monthly_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each province's monthly sales with the same month of the prior year.

    Shows regional growth while controlling for seasonality. A province with only prior-year sales
    still has a row.
    """
    sales = OnDemandTables(spark, data_dir).sales()
    return year_over_year(
        sales, order_calendar(spark, data_dir), _MONTH_KEYS, by=["province"]
    )


def yoy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's sales with the same date in the prior year.

    Useful for tracking campaigns and holidays. A leap day is compared with 28 February.
    """
    sales = OnDemandTables(spark, data_dir).sales_without_customers()
    return daily_year_over_year(sales, order_calendar(spark, data_dir))


def sales_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces by sales within each year.

    Shows which regions contribute most. Sales with an unknown province get a separate row, so the
    rows sum to the yearly total.
    """
    sales = OnDemandTables.shown(spark, data_dir).sales_per_customer("order_year")
    return visuals.sales_by_province(sales)


def order_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and average order value per year and channel.

    Shows whether a channel's sales are driven by order volume or order size.
    """
    sales = OnDemandTables.shown(spark, data_dir).sales_without_customers()
    return visuals.order_channel_mix(sales)


def monthly_unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per customer and per unit.

    Distinguishes higher customer spend from higher product prices.
    """
    sales = OnDemandTables.shown(spark, data_dir).sales_per_customer(*_MONTH_KEYS)
    return visuals.monthly_unit_economics(sales)


def monthly_sales_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, profit and margin.

    Highlights months in which sales came at the expense of margin.
    """
    sales = OnDemandTables.shown(spark, data_dir).sales_without_customers()
    return visuals.monthly_sales_margin(sales)


def top_customers_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customer names by profit for each year.

    Customers are ranked by profit and shown with their sales, since the largest account may not be
    the most profitable. Ties for tenth place are included.
    """
    sales = OnDemandTables.shown(spark, data_dir).sales_per_customer("order_year")
    return visuals.top_customers_by_profit(sales)


def age_gender_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per customer by age group and gender.

    Useful for campaign targeting. Row totals recompute the ratio rather than averaging the cells.
    """
    sales = OnDemandTables.shown(spark, data_dir).sales_per_customer("order_year")
    return visuals.age_gender_matrix(sales)


def monthly_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly count of purchasing customers and profit per customer.

    Shows whether a strong month was driven by customer value or customer count.
    """
    sales = OnDemandTables.shown(spark, data_dir).sales_per_customer(*_MONTH_KEYS)
    return visuals.monthly_customer_value(sales)


def segment_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly sales by new, regular and loyal customers.

    Shows how much the business depends on existing customers. Sales are attributed to each
    customer's current segment.
    """
    sales = OnDemandTables.shown(spark, data_dir).sales_per_customer(*_MONTH_KEYS)
    return visuals.segment_sales_by_month(sales)


def product_performance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, selling price and margin per product and price tier.

    Distinguishes low-margin best sellers from high-margin niche products.
    """
    sales = OnDemandTables.shown(spark, data_dir).sales_without_customers()
    return visuals.product_performance_matrix(sales)


def product_catalogue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and orders per category and product, with a total row for each year.

    Provides the full listing for product managers. The total counts distinct orders, so it can be
    less than the sum of the rows.
    """
    sales = OnDemandTables.shown(spark, data_dir).sales_without_customers()
    return visuals.product_catalogue_totals(sales)


def orders_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by distinct order count within each year.

    Shows which categories drive demand, regardless of price. An order spanning several categories
    counts once in each.
    """
    sales = OnDemandTables.shown(spark, data_dir).product_lines()
    return visuals.orders_by_category(sales)


def price_tier_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank price tiers by sales within each month.

    Shows when customers shift to higher or lower price tiers.
    """
    sales = OnDemandTables.shown(spark, data_dir).sales_without_customers()
    return visuals.price_tier_composition(sales)


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main measures for each saved selection.

    Refreshes all user bookmarks in one scan. A selection with no matching rows returns zeros.
    """
    return saved_selections.selection_kpis(*_load_sales_and_selections(spark, data_dir))


def selection_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customer names by profit for each saved selection.

    Each selection is ranked separately, since the top customers in a province or tier rarely match
    the overall top customers.
    """
    return saved_selections.selection_top_customers(
        *_load_sales_and_selections(spark, data_dir)
    )


def selection_product_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that meet each saved selection's minimum sales threshold.

    Excludes the long tail from a bookmarked product list. The threshold applies to product totals.
    """
    return saved_selections.selection_products(
        *_load_sales_and_selections(spark, data_dir)
    )


def _load_sales_and_selections(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = OnDemandTables.shown(spark, data_dir)
    selections = tables.table("report_selections")
    with saved_selections.size_partitions_for(selections):
        return tables.sales(), selections
