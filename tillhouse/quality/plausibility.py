"""Anomaly checks for order lines that pass row-level rules but are inconsistent with other lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lag, lit, struct, when, year

from tillhouse.functions.dates import day_of
from tillhouse.functions.money import AMOUNT, or_zero
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ordered import weighted_median
from tillhouse.plans.star import order_lines
from tillhouse.sources.scratch import materialize

# A price that deviates by more than this factor suggests a data entry error, not a discount.
PRICE_OUTLIER_FACTOR = 3


def find_price_outliers(crm_lines: DataFrame) -> DataFrame:
    """Return prices that are outliers relative to the product's median price for the same year.

    `sales_effect` is the sales impact of the lines at that price compared with `usual_price`, the
    lower median over the product's `year_lines` (no minimum sample size). Zero and negative prices
    are left to the value rules. Lines are pre-aggregated by price, so the exact median sorts
    distinct prices rather than individual lines.
    """
    group_keys = ["prd_key", "order_year"]
    price = col("unit_price")
    median_price = col("usual_price")
    priced_lines = (
        order_lines(crm_lines)
        .filter(price > 0)
        .dropna(subset=["prd_key", "order_date"])
    )
    price_counts = materialize(
        priced_lines.withColumn("order_year", year("order_date"))
        .groupBy(*group_keys, price)
        .agg(count("*").alias("order_lines"), or_zero(F.sum("qty")).alias("units"))
    )
    medians = weighted_median(price_counts, group_keys, "unit_price", "order_lines")
    sales_effect = (
        (col("units") * (price - median_price)).cast(AMOUNT).alias("sales_effect")
    )
    return (
        price_counts.join(
            medians.toDF(*group_keys, "usual_price", "year_lines"), group_keys
        )
        .filter(
            (price > median_price * PRICE_OUTLIER_FACTOR)
            | (price * PRICE_OUTLIER_FACTOR < median_price)
        )
        .select(
            *group_keys, price, median_price, "order_lines", sales_effect, "year_lines"
        )
    )


def find_excess_returns(crm_lines: DataFrame) -> DataFrame:
    """Find days on which a customer's returns of a product exceeded their net purchases to date.

    A negative quantity is a return, and same-day purchases are applied before returns. Excess
    units are reported once and are not offset against later purchases.
    Daily running balances are computed only for customer-product pairs that have a return.
    """
    customer_product = struct("customer_id", "prd_key").alias("holding")
    qty = col("qty")
    complete_lines = order_lines(crm_lines).dropna(
        subset=["customer_id", "prd_key", "order_date", "qty"]
    )
    lines = complete_lines.select(
        customer_product, day_of("order_date").alias("day"), qty
    )
    pairs_with_returns = materialize(lines.filter(qty < 0).select("holding").distinct())
    daily_units = (
        lookup_join(lines, pairs_with_returns, "holding", ["day"], "left_semi")
        .groupBy("holding", "day")
        .agg(
            F.sum(qty).alias("units"),
            (-F.sum(when(qty < 0, qty))).alias("returned_units"),
        )
    )

    # Cumulative excess returns equal the largest deficit in the running balance to date.
    running_window = Window.partitionBy("holding").orderBy("day")
    shortfall = col("shortfall")
    return (
        daily_units.withColumn("balance", F.sum("units").over(running_window))
        .withColumn(
            "shortfall", greatest(-F.min("balance").over(running_window), lit(0))
        )
        .select(
            col("holding.customer_id").alias("cust_id"),
            "holding.prd_key",
            col("day").alias("return_date"),
            "returned_units",
            (shortfall - lag(shortfall, default=0).over(running_window)).alias(
                "unbacked_units"
            ),
        )
        .filter(col("unbacked_units") > 0)
    )
