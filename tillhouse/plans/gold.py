"""Gold layer: reporting dimensions with business classifications and a denormalized sales table."""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.functions import bands
from tillhouse.functions.text import full_name
from tillhouse.operators.lookup import lookup_join, lookup_join_many
from tillhouse.plans.fact_changes import month_key
from tillhouse.plans.run_log import RunLog, build_load_actions
from tillhouse.plans.star import LINE_SALT_COLUMNS, StarSchema
from tillhouse.sources.buckets import BUCKET_COLUMN, keeping_buckets, left_join_bucketed
from tillhouse.sources.layers import Draft, Layer

LAYER = "gold"
SALES_TABLE = "sales_analytics"

# Metadata keys for the silver release that gold was built from and the year of its as-of date.
SILVER_RELEASE_KEY = "built_from_silver"
AS_OF_YEAR_KEY = "stated_in_year"

# Default as-of date for ages and tenures in the named queries, fixed for reproducible results.
REPORTING_DATE = date(2024, 10, 1)

CUSTOMER_ATTRIBUTES = (
    "gender",
    "birthdate",
    "customer_age",
    "age_group",
    "province",
    "customer_segment",
)
PRODUCT_ATTRIBUTES = ("product_name", "category", "price_tier")


class GoldTables(NamedTuple):
    """The three gold tables."""

    dim_customer_info: DataFrame
    dim_product_info: DataFrame
    sales_analytics: DataFrame


# Callback that validates the gold tables after they are written and before they are published.
# It receives the tables and the run ID, and raises an error to block publishing.
Audit = Callable[[GoldTables, str], None]


def dim_customer_info(customers: DataFrame, as_of: date) -> DataFrame:
    """Return each customer with full name, age, age group, tenure and segment as of a date."""
    return customers.select(
        "cust_key",
        "customer_id",
        "first_name",
        "last_name",
        full_name("first_name", "last_name").alias("customer_name"),
        "gender",
        "birthdate",
        bands.age("birthdate", as_of).alias("customer_age"),
        bands.age_group("birthdate", as_of).alias("age_group"),
        "province",
        "created_date",
        bands.tenure_days("created_date", as_of).alias("customer_tenure_days"),
        bands.tenure_years("created_date", as_of).alias("customer_tenure_years"),
        bands.customer_segment("created_date", as_of).alias("customer_segment"),
    )


def dim_product_info(products: DataFrame) -> DataFrame:
    """Return each product with its price tier."""
    return products.select(
        "prd_key",
        "product_id",
        "product_name",
        "category",
        "cost",
        "list_price",
        bands.price_tier("list_price").alias("price_tier"),
    )


def sales_analytics(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich order lines with customer and product attributes from the gold dimensions.

    `lines` can be fact rows or `order_lines` output, which gets its customer key and cost from the
    same two joins. Unmatched lines are kept with null attributes; a missing customer name becomes
    an empty string.
    """
    if BUCKET_COLUMN in lines.columns:
        with_customers = left_join_bucketed(lines, customers, "cust_key")
        product_lookup = products.drop("cost")
    elif "cust_key" in lines.columns:
        with_customers = lookup_join(lines, customers, "cust_key", LINE_SALT_COLUMNS)
        product_lookup = products.drop("cost")
    else:
        with_customers = lookup_join_many(
            lines, customers, "customer_id", "cust_key", LINE_SALT_COLUMNS
        )
        product_lookup = products
    return lookup_join(
        with_customers, product_lookup, "prd_key", LINE_SALT_COLUMNS
    ).selectExpr(
        "order_id",
        "cust_key",
        "prd_key",
        "coalesce(customer_name, '') AS customer_name",
        *CUSTOMER_ATTRIBUTES,
        *PRODUCT_ATTRIBUTES,
        "qty",
        "unit_price",
        "cost",
        "CAST(order_date AS DATE) AS order_date",
        "order_channel",
    )


def build_dimensions(star: StarSchema, as_of: date) -> dict[str, DataFrame]:
    """Build the two gold dimensions, keyed by table name."""
    return {
        "dim_customer_info": dim_customer_info(star.dim_customer, as_of),
        "dim_product_info": dim_product_info(star.dim_product),
    }


def publish_gold(
    gold: Layer,
    star: StarSchema,
    as_of: date,
    log: RunLog,
    audit: Audit | None = None,
    silver_release: int = 0,
) -> None:
    """Atomically replace the three gold tables, unless the optional `audit` fails.

    The tables are materialized rather than exposed as views, so reports do not repeat the joins.
    Sales are partitioned by month, so date filters skip whole files and merges rewrite few files.
    """
    with gold.draft() as draft:
        dimensions = build_dimensions(star, as_of)

        def load_sales() -> int:
            sales = sales_analytics(star.fact_orders, *map(draft.read, dimensions))
            with keeping_buckets(gold.spark):
                return draft.replace(SALES_TABLE, sales, month_key("order_date"))

        log.run(LAYER, build_load_actions(draft, dimensions))
        log.run(LAYER, {"load_sales_analytics": load_sales})
        record_build_metadata(draft, as_of, silver_release)
        if audit:
            with log.step(LAYER, "audit_gold"):
                audit(GoldTables(*map(draft.read, GoldTables._fields)), log.run_id)
        log.run(LAYER, {"publish_gold": draft.publish})


def record_build_metadata(draft: Draft, as_of: date, silver_release: int) -> None:
    """Record a draft's source silver release and as-of year.

    Ages in the sales table are computed on read, so updating them does not rewrite any rows.
    """
    draft.notes |= {SILVER_RELEASE_KEY: silver_release, AS_OF_YEAR_KEY: as_of.year}
    draft.compute_on_read(SALES_TABLE, customer_age=bands.age_sql("birthdate", as_of))
