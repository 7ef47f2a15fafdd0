"""Core measures as KPI cards, as a precomputed cube, and under SQL null semantics."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    col,
    count,
    inline,
    lit,
    row_number,
    struct,
    when,
    year,
)

from tillhouse.functions.money import AMOUNT, or_zero
from tillhouse.reports.measures import (
    is_rolled_up,
    summarise,
    summarise_levels,
    with_date_parts,
)

CORE_MEASURES = (
    "total_sales",
    "gross_profit",
    "total_orders",
    "unique_customers",
    "profit_margin",
    "sales_per_customer",
    "profit_per_customer",
    "avg_selling_price",
    "avg_order_value",
)

# Maps each slicer column to the flag indicating that it is rolled up (set to "all").
SLICER_ROLLUP_FLAGS = {
    "province": "all_provinces",
    "customer_segment": "all_segments",
    "price_tier": "all_tiers",
}


def kpi_cards(sales: DataFrame) -> DataFrame:
    """Compute the nine core measures per year."""
    return summarise(sales, ["order_year"], CORE_MEASURES)


def build_slicer_cube(sales: DataFrame) -> DataFrame:
    """Build a cube of the core measures per year, with each slicer set to one value or "all"."""
    levels = [
        ("order_year", *subset)
        for size in range(len(SLICER_ROLLUP_FLAGS) + 1)
        for subset in combinations(SLICER_ROLLUP_FLAGS, size)
    ]
    rollup_flags = [
        is_rolled_up(column, levels).alias(flag)
        for column, flag in SLICER_ROLLUP_FLAGS.items()
    ]
    cube = summarise_levels(sales, levels, CORE_MEASURES)
    return cube.select(
        "order_year", *SLICER_ROLLUP_FLAGS, *rollup_flags, *CORE_MEASURES
    )


def slicer_values(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """List each slicer's options: years from the calendar and distinct values from sales."""
    is_undated = col("order_year").isNull().alias("undated")
    option_structs = [
        struct(lit(c).alias("slicer"), col(c).alias("slicer_value"))
        for c in SLICER_ROLLUP_FLAGS
    ]
    null_year_option = struct(
        lit("year").alias("slicer"), lit(None).alias("slicer_value")
    )
    sales_options = (
        with_date_parts(sales, ["order_year"])
        .select(*SLICER_ROLLUP_FLAGS, is_undated)
        .distinct()
        .select(
            inline(
                array_compact(
                    array(*option_structs, when(col("undated"), null_year_option))
                )
            )
        )
    )
    year_options = calendar.select(lit("year"), col("order_year").cast("string"))
    slicer_window = Window.partitionBy("slicer").orderBy(
        asc_nulls_first("slicer_value")
    )
    all_options = sales_options.union(year_options).distinct()
    return all_options.withColumn("list_position", row_number().over(slicer_window))


def compare_sql_metrics(sales: DataFrame) -> DataFrame:
    """Compute metrics per category under SQL null semantics and compare profit with the dashboard.

    Profit differs on rows with a null price or cost, which SQL skips and the dashboard includes.
    """
    metrics = (
        "total_sales",
        "gross_profit",
        "profit_margin",
        "total_orders",
        "unique_customers",
    )
    category_metrics = summarise(
        sales, ["category"], [*(f"sql_{name}" for name in metrics), "gross_profit"]
    )
    return category_metrics.select(
        "category",
        *(col(f"sql_{name}").alias(name) for name in metrics),
        col("gross_profit").alias("dashboard_profit"),
        (col("gross_profit") - or_zero("sql_gross_profit"))
        .cast(AMOUNT)
        .alias("profit_gap"),
    )


def compute_column_totals(sales: DataFrame) -> DataFrame:
    """Sum every numeric column per year and channel, as control totals for reconciling an import."""
    return sales.groupBy(year("order_date").alias("order_year"), "order_channel").agg(
        count("*").alias("line_count"),
        F.sum(col("order_id").cast("decimal(38,0)")).alias("order_id_sum"),
        F.sum("qty").alias("qty_sum"),
        F.sum("unit_price").cast(AMOUNT).alias("unit_price_sum"),
        F.sum("cost").cast(AMOUNT).alias("cost_sum"),
        F.sum("customer_age").alias("customer_age_sum"),
    )
