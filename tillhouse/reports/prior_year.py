"""Year-over-year comparisons of sales against the same period of the prior year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    create_map,
    explode,
    expr,
    last_day,
    lit,
    sequence,
    when,
)

from tillhouse.functions.money import ratio_or_zero
from tillhouse.reports.filters import NO_FILTERS, Selection
from tillhouse.reports.measures import summarise


def with_prior_year(
    sales: DataFrame,
    calendar: DataFrame,
    period_keys: Sequence[str],
    by: Sequence[str],
    measures: Sequence[str],
    selection: Selection = NO_FILTERS,
) -> DataFrame:
    """Aggregate additive measures by `period_keys` and `by`, adding a `prior_` column for each.

    A period covers its selected calendar dates, and its prior period covers the same dates one
    year earlier, so a partial year is compared with the same part of the prior year. The prior
    period ignores the selection's date filter but applies its attribute filters.
    Without `by`, every period has a row; with it, only groups with sales in either period do.

    Sales are scanned once and aggregated by day; all later steps run at daily grain.
    """
    filtered_sales = sales.filter(
        selection.compared_dates("order_date") & selection.attribute_filter()
    )
    daily_totals = summarise(filtered_sales, ["order_date", *by], measures)
    comparison_days = _get_comparison_days(
        calendar.filter(selection.date_filter("calendar_date")), period_keys
    )
    current_exprs = [
        f"coalesce(sum({name}) FILTER (WHERE NOT is_prior), 0) AS {name}"
        for name in measures
    ]
    prior_exprs = [
        f"coalesce(sum({name}) FILTER (WHERE is_prior), 0) AS prior_{name}"
        for name in measures
    ]
    joined = comparison_days.join(daily_totals, "order_date", "inner" if by else "left")
    return joined.groupBy(*period_keys, *by).agg(
        *map(expr, current_exprs + prior_exprs)
    )


def year_over_year(
    sales: DataFrame,
    calendar: DataFrame,
    period_keys: Sequence[str],
    by: Sequence[str] = (),
    selection: Selection = NO_FILTERS,
) -> DataFrame:
    """Compute sales, prior-year sales and growth per period and group. See `with_prior_year`."""
    comparison = with_prior_year(
        sales, calendar, period_keys, by, ["total_sales"], selection
    )
    return comparison.withColumnRenamed(
        "prior_total_sales", "prior_year_sales"
    ).withColumn("yoy_growth", growth_rate(col("total_sales"), col("prior_year_sales")))


def daily_year_over_year(
    sales: DataFrame, calendar: DataFrame, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Compute `year_over_year` for each day, including the prior-year comparison date."""
    daily_yoy = year_over_year(sales, calendar, ["calendar_date"], selection=selection)
    prior_date = _subtract_one_year("calendar_date").alias("prior_date")
    return daily_yoy.select("calendar_date", prior_date, *daily_yoy.columns[1:])


def growth_rate(current: Column, prior: Column) -> Column:
    """Return the change as a fraction of `prior`, or 0 if `prior` is 0."""
    return ratio_or_zero(current - prior, prior)


def _get_comparison_days(calendar: DataFrame, period_keys: Sequence[str]) -> DataFrame:
    """Explode each period into its current and prior-year dates, flagged by `is_prior`."""
    date_ranges = calendar.groupBy(*period_keys).agg(
        F.min("calendar_date").alias("first"), F.max("calendar_date").alias("last")
    )
    prior_end = _subtract_one_year("last")
    if "calendar_date" not in period_keys:
        # Align month ends so a full February includes the leap day. Daily comparisons stay one-to-one.
        is_month_end = col("last") == last_day("last")
        prior_end = when(is_month_end, last_day(prior_end)).otherwise(prior_end)
    current_dates = sequence("first", "last")
    prior_dates = sequence(_subtract_one_year("first"), prior_end)
    flagged_dates = explode(
        create_map(lit(False), current_dates, lit(True), prior_dates)
    )
    return date_ranges.select(
        *period_keys, flagged_dates.alias("is_prior", "days")
    ).select(*period_keys, "is_prior", explode("days").alias("order_date"))


def _subtract_one_year(date_col: str) -> Column:
    return add_months(date_col, -12)
