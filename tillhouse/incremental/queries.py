"""Named queries that run the incremental merges against a data directory.

Each merge loads its initial tables from the full extracts into the warehouse at `target` (a
temporary one by default), then applies the directory's deltas.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental import history, monthly_sales, orphans
from tillhouse.incremental.audit import export_changes
from tillhouse.incremental.dimensions import upsert_customers
from tillhouse.incremental.nightly import merge_deltas
from tillhouse.incremental.orders import merge_orders
from tillhouse.plans.gold import REPORTING_DATE
from tillhouse.plans.silver import CUSTOMERS, PRODUCTS, load_dimension, load_facts
from tillhouse.plans.star import get_latest_customer_records
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.extracts import Sources, read_sources, read_table
from tillhouse.sources.layers import Layer
from tillhouse.sources.schemas import LOAD_TIMESTAMP_COLUMN


def warehouse_nightly_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Apply the customer and order deltas to silver and gold, and return the control totals.

    This is the nightly run between full exports. Bronze retains the last full export, while silver
    and gold match the result of a full load, including the lines of late-arriving customers.
    """
    warehouse = Warehouse.at(spark, target)
    warehouse.run(read_sources(spark, data_dir), as_of)
    customer_delta = read_table(spark, data_dir, "crm_cust_delta")
    merge_deltas(
        warehouse, customer_delta, read_table(spark, data_dir, "crm_sales_delta"), as_of
    )
    return warehouse.inventory()


def dim_customer_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the nightly delta and return the customer dimension with each row's `change_type`.

    The result matches a full load regardless of arrival order, so stale or duplicate records are
    safe to apply.
    """
    silver = Warehouse.at(spark, target).silver
    sources = read_sources(spark, data_dir)
    load_dimension(silver, sources, CUSTOMERS)
    delta = read_table(spark, data_dir, "crm_cust_delta")
    changes = upsert_customers(
        silver, delta, sources.erp_cust_info, sources.erp_locations
    )
    merged = silver.read("dim_customer").drop(LOAD_TIMESTAMP_COLUMN)
    with_change_type = merged.join(
        changes.select("cust_key", "change_type"), "cust_key", "left"
    )
    return with_change_type.fillna({"change_type": "unchanged"})


def customer_version_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the SCD2 customer history from the full extract and the nightly delta.

    The dimension holds only the current state; the history supports point-in-time queries.
    """
    silver = Warehouse.at(spark, target).silver
    for table in ("crm_cust_info", "crm_cust_delta"):
        history.record_versions(silver, read_table(spark, data_dir, table))
    return silver.read(history.CUSTOMER_HISTORY)


def late_customer_repair(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Repair orphaned order lines using the nightly customer delta, and summarise per customer.

    Orders are often exported before their customer record. Their lines are quarantined with the
    customer ID and repaired once that customer arrives.
    """
    silver = Warehouse.at(spark, target).silver
    lines, records, delta = (
        read_table(spark, data_dir, table)
        for table in ("crm_sales_details", "crm_cust_info", "crm_cust_delta")
    )
    orphans.quarantine_orphans(silver, lines, get_latest_customer_records(records))
    customers = get_latest_customer_records(
        records.unionByName(delta.drop("exported_at"))
    )
    return orphans.summarise_repairs(orphans.repair_orphans(silver, customers))


def fact_orders_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the nightly order exports and return the updated fact table.

    Lines have no merge key and a correction may delete some, so each restated order is replaced in
    full.
    """
    silver = Warehouse.at(spark, target).silver
    sources = read_sources(spark, data_dir)
    load_facts(silver, sources)
    _apply_order_delta(silver, sources, data_dir)
    return silver.read("fact_orders").drop("customer_id", LOAD_TIMESTAMP_COLUMN)


def monthly_sales_restatement(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compare sales by month and channel before and after merging the nightly order exports.

    Late-arriving and corrected orders restate previously reported months. Finance needs to know
    which months changed and by how much.
    """
    warehouse = Warehouse.at(spark, target)
    sources = read_sources(spark, data_dir)
    load_facts(warehouse.silver, sources)
    monthly_sales.refresh_monthly_sales(warehouse.gold, warehouse.silver)
    before = warehouse.gold.read(monthly_sales.MONTHLY_SALES)
    _apply_order_delta(warehouse.silver, sources, data_dir)
    monthly_sales.refresh_monthly_sales(warehouse.gold, warehouse.silver)
    return monthly_sales.compare_summaries(
        before, warehouse.gold.read(monthly_sales.MONTHLY_SALES)
    )


def nightly_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the new, late and restated orders, lines and sales in each nightly export.

    This query is read-only, so it can be used to spot an anomalous export before merging it.
    """
    lines = read_table(spark, data_dir, "crm_sales_details")
    return export_changes(lines, read_table(spark, data_dir, "crm_sales_delta"))


def _apply_order_delta(silver: Layer, sources: Sources, data_dir: str) -> None:
    delta = read_table(silver.spark, data_dir, "crm_sales_delta")
    customers = get_latest_customer_records(sources.crm_cust_info)
    merge_orders(silver, delta, customers, PRODUCTS.rows(sources))
