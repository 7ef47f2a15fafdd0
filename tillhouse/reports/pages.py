"""Whole dashboard pages under one selection, as rows of visual, label, series and measure.

All charts of a page are grouping sets of one aggregate, so the page costs one scan of the selected
lines and its charts agree with each other.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from tillhouse.functions.dates import month_name
from tillhouse.operators.aggregation import GROUPING_NO, Keys
from tillhouse.operators.ranking import top_n_with_ties
from tillhouse.reports.calendars import order_calendar
from tillhouse.reports.filters import Selection
from tillhouse.reports.measures import summarise_groupings
from tillhouse.reports.prior_year import growth_rate, year_over_year
from tillhouse.reports.visuals import (
    ROW_TOTAL_COLUMN,
    TOP_CUSTOMER_COUNT,
    get_gender_pivot_column,
)


class Chart(NamedTuple):
    """Measures shown per value of the `label` column and, within that, of the `series` column."""

    visual: str
    measures: Sequence[str]
    label: str | None = None
    series: str | None = None
    is_total: bool = False
    top_by: str | None = None

    @property
    def keys(self) -> Keys:
        """The columns that the chart groups by."""
        return tuple(column for column in (self.label, self.series) if column)


EXECUTIVE_CHARTS = (
    Chart("kpi_cards", ["total_sales", "profit_margin"]),
    Chart("sales_by_province", ["total_sales"], "province"),
    Chart("order_channel_mix", ["total_orders", "avg_order_value"], "order_channel"),
    Chart(
        "monthly_unit_economics",
        ["sales_per_customer", "avg_selling_price"],
        "month_number",
    ),
    Chart("monthly_sales_margin", ["total_sales", "profit_margin"], "month_number"),
)
CUSTOMER_CHARTS = (
    Chart(
        "top_customers_by_profit",
        ["total_sales"],
        "customer_name",
        top_by="gross_profit",
    ),
    Chart(
        "monthly_customer_value",
        ["profit_per_customer", "unique_customers"],
        "month_number",
    ),
    Chart(
        "segment_sales_by_month", ["total_sales"], "month_number", "customer_segment"
    ),
    Chart("age_gender_matrix", ["sales_per_customer"], "age_group", "gender"),
    Chart("age_gender_matrix", ["sales_per_customer"], "age_group", is_total=True),
)
PRODUCT_CHARTS = (
    Chart(
        "product_performance_matrix",
        ["total_sales", "avg_selling_price", "profit_margin"],
        "product_name",
        "price_tier",
    ),
    Chart(
        "product_catalogue_totals",
        ["total_sales", "total_orders"],
        "product_name",
        "category",
    ),
    Chart("product_catalogue_totals", ["total_sales", "total_orders"], is_total=True),
    Chart("orders_by_category", ["total_orders"], "category"),
    Chart("price_tier_composition", ["total_sales"], "month_number", "price_tier"),
)


def executive_page(
    sales: DataFrame, selection: Selection, calendar: DataFrame | None = None
) -> DataFrame:
    """The executive overview. Its growth card also reads the year before the selected one.

    If `sales` holds just these two years, pass the `calendar` of all orders as well.
    """
    charts = compute_chart_data(selection.apply(sales), EXECUTIVE_CHARTS).drop(
        "series", "is_total"
    )
    days = order_calendar(sales) if calendar is None else calendar
    years = year_over_year(sales, days, ["order_year"], selection=selection)
    card = years.groupBy(lit("yoy_growth_card").alias("visual")).agg(
        lit("yoy_growth").alias("measure"),
        growth_rate(F.sum("total_sales"), F.sum("prior_year_sales")).alias(
            "measure_value"
        ),
    )
    return charts.unionByName(card, allowMissingColumns=True)


def customer_page(sales: DataFrame, selection: Selection) -> DataFrame:
    """The customer analysis. The matrix's row totals appear as one more series."""
    series = when(col("is_total"), ROW_TOTAL_COLUMN).otherwise(col("series"))
    charts = compute_chart_data(selection.apply(sales), CUSTOMER_CHARTS)
    return charts.withColumn("series", series).drop("is_total")


def product_page(sales: DataFrame, selection: Selection) -> DataFrame:
    """The product analysis."""
    return compute_chart_data(selection.apply(sales), PRODUCT_CHARTS)


def compute_chart_data(
    sales: DataFrame, charts: Sequence[Chart], within: Keys = ()
) -> DataFrame:
    """Every data point of the charts, for each group of `within`.

    A chart with `top_by` keeps only its leaders by that measure.
    """
    wanted: dict[Keys, list[str]] = defaultdict(list)
    points: dict[Keys, list[Column]] = defaultdict(list)
    for chart in charts:
        keys = within + chart.keys
        wanted[keys] += [*chart.measures, *filter(None, [chart.top_by])]
        points[keys] += [
            _build_data_point(chart, measure) for measure in chart.measures
        ]
    grouping = col(GROUPING_NO)
    shown = [
        when(grouping == no, array(*points[keys])) for no, keys in enumerate(wanted)
    ]
    answers = summarise_groupings(sales, wanted).select(
        *within, inline(coalesce(*shown))
    )
    if any(chart.top_by for chart in charts):
        # The points of all other charts have no standing, so they tie for first place and stay.
        contests = [*within, "visual", "measure"]
        answers = top_n_with_ties(
            answers, TOP_CUSTOMER_COUNT, "standing", contests, "place"
        )
    return answers.drop("standing", "place")


def _build_data_point(chart: Chart, measure: str) -> Column:
    return struct(
        lit(chart.visual).alias("visual"),
        _format_label(chart.label).alias("label"),
        _format_label(chart.series).alias("series"),
        lit(chart.is_total).alias("is_total"),
        lit(measure).alias("measure"),
        col(measure).cast("double").alias("measure_value"),
        (col(chart.top_by) if chart.top_by else lit(None)).alias("standing"),
    )


def _format_label(column: str | None) -> Column:
    """How the value of a grouping column is shown."""
    match column:
        case None:
            return lit(None).cast("string")
        case "month_number":
            return month_name(column)
        case "gender":
            return get_gender_pivot_column()
        case _:
            return col(column)
