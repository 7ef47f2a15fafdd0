"""Named analysis queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analysis import customers, estimates, fulfilment, products
from tillhouse.analysis.bundles import find_frequent_bundles
from tillhouse.analysis.growth import growth_bridge
from tillhouse.analysis.trends import weekly_trend
from tillhouse.on_demand import OnDemandTables
from tillhouse.plans.gold import REPORTING_DATE
from tillhouse.plans.warehouse import Warehouse
from tillhouse.reports.calendars import order_calendar
from tillhouse.sources.extracts import read_table


def weekly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and previous-week sales by province, price tier and segment.

    Shows trend changes earlier than the monthly charts. Weeks start on Monday.
    """
    return weekly_trend(OnDemandTables(spark, data_dir).sales())


def sales_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year growth into volume, mix, price and assortment.

    Explains the figure on the growth KPI card. The five effects sum exactly to the total change.
    """
    tables = OnDemandTables(spark, data_dir)
    return growth_bridge(
        tables.sales_without_customers(), order_calendar(tables.order_lines)
    )


def net_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's yearly sales before and after cancellations and returns.

    The gold layer has no order status, so this is the only query that reconciles reported sales to
    net sales.
    """
    tables = OnDemandTables(spark, data_dir)
    lines_at_gold_grain = tables.repeated(tables.table("crm_sales_details"), "cust_id")
    return fulfilment.net_sales(lines_at_gold_grain, tables.dim_product)


def monthly_shipping_punctuality(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return average days to ship and late and overdue line counts per month and channel.

    Identifies the seasons and channels in which fulfilment misses due dates.
    """
    return fulfilment.shipping_punctuality(
        read_table(spark, data_dir, "crm_sales_details"), as_of
    )


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines and sales ordered but not yet shipped, per channel and day.

    A steadily growing backlog indicates unprocessed orders or missing status updates.
    """
    return fulfilment.open_backlog(read_table(spark, data_dir, "crm_sales_details"))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by sales, with cumulative shares of sales and customers.

    Measures dependence on a few large accounts. Tied customers have the same rank and shares.
    """
    return customers.sales_concentration(
        OnDemandTables.shown(spark, data_dir).sales_per_customer()
    )


def customer_segment_migration(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return customers and sales by segment and age group before and after the next year rollover.

    Both attributes are based on calendar years, so the charts shift on 1 January even if the data
    is unchanged. This query quantifies that shift.
    """
    tables = OnDemandTables(spark, data_dir)
    dim_customer = tables.dim_customer
    sales = tables.sales_per_customer()
    return customers.segment_migration(
        dim_customer, sales, as_of, date(as_of.year + 1, 1, 1)
    )


def segment_sales_when_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales by customer segment at order time and current segment.

    The dashboard uses current segments, which reset with each new CRM record. This query shows how
    much of the sales history is reclassified as a result.
    """
    tables = OnDemandTables(spark, data_dir)
    sales = tables.sales_per_customer("order_year")
    crm_records = tables.table("crm_cust_info")
    return customers.segments_at_order_time(sales, crm_records)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention by first-purchase cohort.

    Shows how quickly customers churn and whether recent cohorts stay longer than earlier ones.
    """
    return customers.cohort_retention(
        OnDemandTables(spark, data_dir).sales_per_customer("month_start")
    )


def sku_margin_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of discounts and below-cost sales on each product's yearly margin.

    Intended for price reviews. Lines missing a quantity, price or cost are excluded because their
    margin is undefined.
    """
    tables = OnDemandTables(spark, data_dir)
    return products.margin_pressure(
        tables.sales_without_customers(), tables.dim_product_info
    )


def product_aging(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each product's age and recent demand.

    Helps identify stock to clear and launches to promote. Includes products with no sales.
    """
    tables = OnDemandTables(spark, data_dir)
    return products.aging(tables.dim_product, tables.sales_without_customers(), as_of)


def profit_at_historic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's yearly profit at historic cost and at current cost.

    The fact table uses current cost, so a cost change restates all past profit. This query
    quantifies the restatement.
    """
    lines = read_table(spark, data_dir, "crm_sales_details")
    return products.profit_at_historic_cost(
        lines, read_table(spark, data_dir, "crm_prd_info")
    )


def frequent_product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of products frequently ordered together, with their support and lift.

    Identifies candidates for bundle offers. A lift near 1 means the products co-occur only because
    each is popular on its own.
    """
    return find_frequent_bundles(read_table(spark, data_dir, "crm_sales_details"))


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store sketches per month and province, and estimate orders and customers at every level.

    Distinct counts are not additive, but sketches are mergeable, so coarser levels do not rescan
    the order lines. The error is about one percent.
    """
    gold = Warehouse.at(spark, target).gold
    sketches = estimates.monthly_sketches(OnDemandTables(spark, data_dir).sales())
    return estimates.rollup_sketches(gold.replace(estimates.MONTHLY_SKETCHES, sketches))


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per year and channel.

    A few very large orders skew the mean, making it a poor measure of typical order value.
    """
    tables = OnDemandTables.shown(spark, data_dir)
    return estimates.order_value_percentiles(tables.sales_without_customers())
