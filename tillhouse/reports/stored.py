"""Dashboard reports built from a warehouse's published gold layer, without reading its sources."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillhouse.operators.stacking import union_by_name
from tillhouse.plans.warehouse import Warehouse
from tillhouse.reports import kpis, pages, visuals
from tillhouse.reports.calendars import order_calendar
from tillhouse.reports.filters import NO_FILTERS
from tillhouse.reports.prior_year import year_over_year

GROWTH_CARD = "yoy_growth_card"

_VISIBLE_SALES_REPORTS = {
    report.__name__: report
    for report in (
        kpis.kpi_cards,
        visuals.sales_by_province,
        visuals.order_channel_mix,
        visuals.monthly_unit_economics,
        visuals.monthly_sales_margin,
        visuals.top_customers_by_profit,
        visuals.age_gender_matrix,
        visuals.monthly_customer_value,
        visuals.segment_sales_by_month,
        visuals.product_performance_matrix,
        visuals.product_catalogue_totals,
        visuals.orders_by_category,
        visuals.price_tier_composition,
    )
}
REPORTS = (GROWTH_CARD, *_VISIBLE_SALES_REPORTS)

_PAGES = {
    "executive": pages.EXECUTIVE_CHARTS,
    "customer": pages.CUSTOMER_CHARTS,
    "product": pages.PRODUCT_CHARTS,
}


def build_stored_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Build one of the REPORTS, with the same rows and columns as the matching named query."""
    sales = warehouse.read_sales()
    if name == GROWTH_CARD:
        return _build_growth_card(sales)
    return _VISIBLE_SALES_REPORTS[name](NO_FILTERS.apply(sales))


def build_report_pack(
    warehouse: Warehouse, names: Collection[str] = REPORTS
) -> DataFrame:
    """Compute the given REPORTS' data points for all years from one gold snapshot, one scan per page."""
    if not names or not set(names) <= set(REPORTS):
        raise ValueError(f"the reports must be among {', '.join(REPORTS)}")
    sales, report_dfs = warehouse.read_sales(), []
    for page, charts in _PAGES.items():
        if requested_charts := [chart for chart in charts if chart.visual in names]:
            chart_df = pages.compute_chart_data(
                NO_FILTERS.apply(sales), requested_charts, within=("order_year",)
            )
            report_dfs.append(chart_df.select(lit(page).alias("page"), "*"))
    if GROWTH_CARD in names:
        report_dfs.append(
            _build_growth_card(sales).selectExpr(
                "'executive' AS page",
                "order_year",
                f"'{GROWTH_CARD}' AS visual",
                "string(NULL) AS label",
                "string(NULL) AS series",
                "FALSE AS is_total",
                "'yoy_growth' AS measure",
                "yoy_growth AS measure_value",
            )
        )
    is_row_total = col("is_total") & (col("page") == "customer")
    return union_by_name(report_dfs).withColumns(
        {
            "series": when(is_row_total, visuals.ROW_TOTAL_COLUMN).otherwise(
                col("series")
            ),
            "is_total": col("is_total") & ~is_row_total,
        }
    )


def _build_growth_card(sales: DataFrame) -> DataFrame:
    return year_over_year(sales, order_calendar(sales), ["order_year"])
