"""Product margin, aging and cost history. Order lines are aggregated before joining to products."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    lit,
    nvl2,
    struct,
    when,
    year,
)

from tillhouse.functions.dates import day_of
from tillhouse.functions.money import PROFIT, SALES, or_zero, ratio_or_null, total
from tillhouse.operators.latest import get_top_record_per_key, flatten_ranking
from tillhouse.operators.ordered import as_of_join, prior_period_value
from tillhouse.plans.star import (
    PRODUCT_RANKING,
    dim_product,
    order_lines,
    standardize_product_records,
)


def margin_pressure(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute margin, list price realisation and below-cost line counts per product and year."""
    complete_lines = sales.dropna(subset=["order_date", "qty", "unit_price", "cost"])
    yearly_sales = complete_lines.groupBy(
        "prd_key", year("order_date").alias("order_year")
    ).agg(
        SALES.total().alias("total_sales"),
        ratio_or_null(PROFIT.total(), SALES.total()).alias("profit_margin"),
        F.sum("qty").alias("units"),
        count_if(col("unit_price") < col("cost")).alias("lines_below_cost"),
    )
    sales_at_list_price = col("units") * col("list_price")
    return yearly_sales.join(
        products.select("prd_key", "list_price"), "prd_key", "left"
    ).select(
        "prd_key",
        "order_year",
        "total_sales",
        "profit_margin",
        ratio_or_null("total_sales", sales_at_list_price).alias("price_realisation"),
        "lines_below_cost",
        prior_period_value("profit_margin", ["prd_key"], "order_year").alias(
            "prior_year_margin"
        ),
    )


def aging(products: DataFrame, sales: DataFrame, as_of: date) -> DataFrame:
    """Return each product's age, days since last sale and trailing 12-month units at `as_of`."""
    as_of_date = lit(as_of)
    order_date = col("order_date")
    qty = col("qty")
    demand = (
        sales.filter(order_date < as_of_date)
        .groupBy("prd_key")
        .agg(
            F.max(when(qty > 0, order_date)).alias("last_sold_date"),
            F.sum(when(order_date >= add_months(as_of_date, -12), qty)).alias("units"),
        )
    )
    return products.join(demand, "prd_key", "left").select(
        "prd_key",
        "category",
        "is_active",
        datediff(as_of_date, "launch_date").alias("age_days"),
        "last_sold_date",
        datediff(as_of_date, "last_sold_date").alias("idle_days"),
        or_zero("units").alias("units_last_year"),
    )


def profit_at_historic_cost(crm_lines: DataFrame, crm_products: DataFrame) -> DataFrame:
    """Compute yearly profit per product at current cost and at the cost as of each order date.

    Lines that predate a product's first dated version fall back to the current cost. Profit is
    linear in cost, so lines are pre-aggregated by day before the cost lookup.
    """
    daily_sales = (
        order_lines(crm_lines)
        .filter(col("order_date").isNotNull())
        .groupBy("prd_key", day_of("order_date").alias("day"))
        .agg(
            count("*").alias("lines"),
            SALES.total().alias("sales"),
            or_zero(F.sum("qty")).alias("units"),
        )
    )
    with_version = as_of_join(
        daily_sales, _cost_changes(crm_products), "prd_key", "day", "version"
    )
    with_costs = with_version.join(
        dim_product(crm_products).select("prd_key", "cost"), "prd_key"
    )

    current_cost = col("cost")
    historic_cost = nvl2("version", col("version.cost"), current_cost)

    def sum_profit(cost: Column) -> Column:
        return total(col("sales") - col("units") * or_zero(cost))

    restated_lines = when(current_cost.eqNullSafe(historic_cost), 0).otherwise(
        col("lines")
    )
    return with_costs.groupBy("prd_key", year("day").alias("order_year")).agg(
        F.sum("lines").alias("line_count"),
        F.sum(restated_lines).alias("restated_lines"),
        sum_profit(current_cost).alias("current_cost_profit"),
        sum_profit(historic_cost).alias("historic_cost_profit"),
    )


def _cost_changes(crm_products: DataFrame) -> DataFrame:
    """Return cost per product and launch date, in a struct so a null still counts as a change."""
    _, *tie_breakers = flatten_ranking(PRODUCT_RANKING)
    dated_records = standardize_product_records(crm_products).filter(
        col("launch_date").isNotNull()
    )
    versions = get_top_record_per_key(
        dated_records, ["prd_key", "launch_date"], [tie_breakers]
    )
    effective_date = col("launch_date").alias("day")
    version = struct("cost").alias("version")
    return versions.select("prd_key", effective_date, version)
