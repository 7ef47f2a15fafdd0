"""Customer analyses: sales concentration, segment migration and cohort retention."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, year

from tillhouse.functions import bands
from tillhouse.functions.dates import month_index
from tillhouse.functions.money import ratio_or_zero, total
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ordered import magnitude_bucket, with_running_totals
from tillhouse.plans.star import standardize_customer_records
from tillhouse.reports.measures import summarise
from tillhouse.sources.scratch import materialize


def sales_concentration(sales: DataFrame) -> DataFrame:
    """Rank all customers by sales, with cumulative shares of sales and customers.

    To avoid a single-partition sort of all customers, ties are aggregated to one row per amount and
    running totals are computed in narrow range buckets. Each bucket's size is bounded by the number
    of distinct cent values in its range.
    """
    customer_sales = materialize(_sales_per_customer(sales))
    totals_by_amount = customer_sales.groupBy("total_sales").agg(
        count("*").alias("tied"), F.sum("total_sales").alias("tied_sales")
    )
    running_totals = with_running_totals(
        totals_by_amount.withColumn("descending", -col("total_sales")),
        keys=[],
        order="descending",
        slice_by=magnitude_bucket("descending"),
        totals={"customers": col("tied"), "sales": col("tied_sales")},
    )
    rank_lookup = running_totals.select(
        "total_sales",
        (col("customers") - col("tied") + 1).alias("sales_rank"),
        ratio_or_zero("sales", "sales_overall").alias("cumulative_sales_share"),
        ratio_or_zero("customers", "customers_overall").alias(
            "cumulative_customer_share"
        ),
    )
    ranked_customers = lookup_join(
        customer_sales, rank_lookup, "total_sales", ["cust_key"]
    )
    return ranked_customers.select("cust_key", *rank_lookup.columns)


def segment_migration(
    customers: DataFrame, sales: DataFrame, from_date: date, to_date: date
) -> DataFrame:
    """Aggregate customers and sales by segment and age group at two as-of dates on the same data.

    With the data fixed, both attributes depend only on the as-of date, so the result shows what
    republishing the gold layer would reclassify.
    """
    group_cols = [
        bands.customer_segment("created_date", from_date).alias("segment_before"),
        bands.customer_segment("created_date", to_date).alias("segment_after"),
        bands.age_group("birthdate", from_date).alias("age_group_before"),
        bands.age_group("birthdate", to_date).alias("age_group_after"),
    ]
    return (
        customers.join(_sales_per_customer(sales), "cust_key", "left")
        .groupBy(*group_cols)
        .agg(count("*").alias("customers"), total("total_sales").alias("total_sales"))
    )


def segments_at_order_time(sales: DataFrame, crm_records: DataFrame) -> DataFrame:
    """Aggregate yearly customers and sales by current segment and segment at order time.

    The dashboard measures tenure from a customer's latest record to today, so historical sales are
    reclassified as Loyal over time and an address change resets them to New. `segment_when_ordered`
    measures tenure from the earliest record to the order year.
    """
    first_year = year(F.min("created_date")).alias("first_year")
    signup_years = (
        standardize_customer_records(crm_records).groupBy("cust_key").agg(first_year)
    )
    yearly_sales = summarise(
        sales, ["cust_key", "customer_segment", "order_year"], ["total_sales"]
    )
    segment_at_order = bands.segment_for_tenure("order_year - first_year").alias(
        "segment_when_ordered"
    )
    return (
        yearly_sales.dropna()
        .join(signup_years, "cust_key")
        .groupBy("order_year", "customer_segment", segment_at_order)
        .agg(count("*").alias("customers"), total("total_sales").alias("total_sales"))
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute retention and sales by first-purchase month and months since first purchase.

    Lines are pre-aggregated by month, so window size does not depend on a customer's line count.
    """
    active_months = summarise(
        sales, ["cust_key", "month_start"], ["total_sales"]
    ).dropna()
    cohort_month = F.min("month_start").over(Window.partitionBy("cust_key"))
    months_since = month_index("month_start") - month_index("cohort_month")
    cohort_activity = (
        active_months.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            total("total_sales").alias("total_sales"),
        )
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_customers", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "active_customers",
        ratio_or_zero("active_customers", "cohort_customers").alias("retention"),
        "total_sales",
    )


def _sales_per_customer(sales: DataFrame) -> DataFrame:
    return summarise(
        sales.filter(col("cust_key").isNotNull()), ["cust_key"], ["total_sales"]
    )
