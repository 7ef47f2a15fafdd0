"""Incremental runs between full loads. Every step is idempotent, so failed runs can be retried."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tillhouse.functions.money import or_zero
from tillhouse.incremental.dimensions import upsert_customers, upsert_products
from tillhouse.incremental.gold import refresh_gold
from tillhouse.incremental.monthly_sales import refresh_monthly_sales
from tillhouse.incremental.orders import merge_orders
from tillhouse.plans.gold import GoldTables
from tillhouse.plans.run_log import RunLog
from tillhouse.plans.warehouse import Warehouse
from tillhouse.reports.measures import summarise


def merge_deltas(
    warehouse: Warehouse, customer_delta: DataFrame, order_delta: DataFrame, as_of: date
) -> str:
    """Merge the customer and order deltas into silver, refresh gold, and return the run ID.

    Both layers end up with the same rows as a full load of the same data.
    """
    sources = warehouse.read_sources()
    silver = warehouse.silver
    with warehouse.logged_run() as log:
        log.announce("silver")
        with log.step("silver", "upsert_customers") as step:
            changes = upsert_customers(
                silver, customer_delta, sources.erp_cust_info, sources.erp_locations
            )
            step.row_count = changes.count()
        with log.step("silver", "merge_orders") as step:
            customers, products, _ = warehouse.read_star()
            step.row_count = merge_orders(
                silver, order_delta, customers, products
            ).lines
        _sync_gold_with_silver(warehouse, as_of, log)
    return log.run_id


def merge_products(
    warehouse: Warehouse, product_delta: DataFrame, as_of: date
) -> DataFrame:
    """Upsert product records into silver, refresh gold, and return the impact on each product.

    Historical order lines use the current cost and tier, so reported profits may be restated. The
    result has each product's `change_type`, line count, and tier and profit before and after.
    """
    gold_before = warehouse.read_gold()
    with warehouse.logged_run() as log:
        log.announce("silver")
        with log.step("silver", "upsert_products") as step:
            changes = upsert_products(warehouse.silver, product_delta)
            step.row_count = changes.count()
        _sync_gold_with_silver(warehouse, as_of, log)
    return (
        _product_snapshot(warehouse.read_gold(), "after")
        .join(_product_snapshot(gold_before, "before"), "prd_key", "left")
        .join(changes.select("prd_key", "change_type"), "prd_key", "left")
        .filter("tier_after IS NOT NULL")
        .select(
            "prd_key",
            coalesce("change_type", lit("unchanged")).alias("change_type"),
            "tier_before",
            "tier_after",
            or_zero("lines_after").alias("line_count"),
            *(or_zero(name).alias(name) for name in ("profit_before", "profit_after")),
        )
    )


def _sync_gold_with_silver(warehouse: Warehouse, as_of: date, log: RunLog) -> None:
    log.announce("gold")
    refresh_gold(warehouse.gold, warehouse.silver, as_of, log)
    with log.step("gold", "refresh_monthly_sales"):
        refresh_monthly_sales(warehouse.gold, warehouse.silver)


def _product_snapshot(gold: GoldTables, suffix: str) -> DataFrame:
    tiers = gold.dim_product_info.select("prd_key", "price_tier")
    product_sales = summarise(
        gold.sales_analytics, ["prd_key"], ["line_count", "gross_profit"]
    )
    joined = tiers.join(product_sales, "prd_key", "full")
    return joined.toDF(
        "prd_key", f"tier_{suffix}", f"lines_{suffix}", f"profit_{suffix}"
    )
