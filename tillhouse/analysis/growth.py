"""Price-volume-mix analysis of year-over-year sales growth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillhouse.functions.money import AMOUNT, ratio_or_zero, total
from tillhouse.reports.filters import NO_FILTERS, Selection
from tillhouse.reports.prior_year import with_prior_year


def growth_bridge(
    sales: DataFrame, calendar: DataFrame, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Decompose the year-over-year sales change into five effects per year and category.

    Products with units sold in both periods contribute to `volume_effect` (change in units at the
    prior average price), `mix_effect` (shift between higher- and lower-priced products) and
    `price_effect` (change in each product's price). All other products count as new or dropped.
    The periods match the growth KPI card, and the effects sum exactly to the total change.
    """
    product_keys = ["category", "prd_key"]
    measures = ["total_sales", "units"]
    products = with_prior_year(
        sales, calendar, ["order_year"], product_keys, measures, selection
    )
    current_sales = col("total_sales")
    prior_sales = col("prior_total_sales")
    units = col("units")
    prior_units = col("prior_units")
    is_continuing = (units > 0) & (prior_units > 0)
    sales_at_prior_price = (units * ratio_or_zero(prior_sales, prior_units)).cast(
        AMOUNT
    )

    baseline_sales = total(when(is_continuing, prior_sales))
    volume_ratio = ratio_or_zero(
        *(F.sum(when(is_continuing, c)) for c in (units, prior_units))
    )
    volume_adjusted_sales = (baseline_sales * volume_ratio).cast(AMOUNT)
    mix_adjusted_sales = total(when(is_continuing, sales_at_prior_price))
    return products.groupBy("order_year", "category").agg(
        total(prior_sales).alias("prior_year_sales"),
        (volume_adjusted_sales - baseline_sales).alias("volume_effect"),
        (mix_adjusted_sales - volume_adjusted_sales).alias("mix_effect"),
        (total(when(is_continuing, current_sales)) - mix_adjusted_sales).alias(
            "price_effect"
        ),
        total(
            when((units > 0) & (prior_units <= 0), current_sales - prior_sales)
        ).alias("new_products"),
        total(when(units <= 0, current_sales - prior_sales)).alias("dropped_products"),
        total(current_sales).alias("total_sales"),
    )
