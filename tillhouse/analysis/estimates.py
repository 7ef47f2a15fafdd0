"""Sketch-based approximate distinct counts and percentiles, for when exact ones are too costly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    month,
    percentile_approx,
    struct,
    when,
    year,
)

from tillhouse.functions.sketches import distinct_sketch
from tillhouse.operators.lookup import lookup_join
from tillhouse.reports.measures import summarise
from tillhouse.sources.scratch import materialize

MONTHLY_SKETCHES = "monthly_province_sketches"

ROLLUP_LEVELS = {
    "month": ("order_year", "month_number", "province"),
    "year": ("order_year", "province"),
    "province": ("province",),
    "total": (),
}
PERCENTILES = {"p50_value": 0.5, "p90_value": 0.9, "p99_value": 0.99}

# A percentile's rank error is at most the order count divided by this value.
PERCENTILE_ACCURACY = 10_000


def monthly_sketches(sales: DataFrame) -> DataFrame:
    """Build line counts and mergeable order and customer HLL sketches per month and province."""
    month_cols = year("order_date").alias("order_year"), month("order_date").alias(
        "month_number"
    )
    return (
        sales.filter(col("order_date").isNotNull())
        .groupBy(*month_cols, "province")
        .agg(
            count("*").alias("line_count"),
            distinct_sketch("order_id").alias("orders"),
            distinct_sketch("cust_key").alias("customers"),
        )
    )


def rollup_sketches(sketches: DataFrame) -> DataFrame:
    """Merge `monthly_sketches` output into order and customer estimates at each rollup level."""
    finest_grain = ROLLUP_LEVELS["month"]
    grouping_sets = [
        struct(
            lit(level).alias("rollup_level"),
            *(
                (col(key) if key in keys else lit(None)).alias(key)
                for key in finest_grain
            ),
        )
        for level, keys in ROLLUP_LEVELS.items()
    ]
    return (
        sketches.select(
            inline(array(*grouping_sets)), "line_count", "orders", "customers"
        )
        .groupBy("rollup_level", *finest_grain)
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def order_value_percentiles(sales: DataFrame) -> DataFrame:
    """Compute the order count and approximate order value percentiles per year and channel.

    The sketch operates on doubles, so each estimate is mapped back to an order's exact value.
    """
    group_cols = ["order_year", "order_channel"]
    lines_with_order_id = sales.filter(col("order_id").isNotNull())
    orders = summarise(lines_with_order_id, [*group_cols, "order_id"], ["total_sales"])
    orders = materialize(
        orders.select(struct(*group_cols).alias("group"), "total_sales")
    )
    exact_value = col("total_sales")
    double_value = col("total_sales").cast("double")
    percentiles = percentile_approx(
        double_value, list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    estimates = materialize(orders.groupBy("group").agg(percentiles.alias("estimates")))
    percentile_cols = [
        F.min(when(double_value == col("estimates")[index], exact_value)).alias(name)
        for index, name in enumerate(PERCENTILES)
    ]
    return (
        lookup_join(orders, estimates, "group", ["total_sales"])
        .groupBy("group")
        .agg(count("*").alias("order_count"), *percentile_cols)
        .select("group.*", "order_count", *PERCENTILES)
    )
