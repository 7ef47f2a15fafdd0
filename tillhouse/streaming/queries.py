"""Streaming jobs exposed as named queries over a data folder.

Each query processes the available files and returns its output table. Rerunning it with the same
`target` resumes from the checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.on_demand import OnDemandTables
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.extracts import stream_table
from tillhouse.streaming import customers, ingest, orders, sales


def stream_export_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Route incoming CSV lines to bronze or quarantine and return line counts per file.

    For exports that arrive incrementally. Files are never known to be complete, so no file is
    rejected as a whole.
    """
    bronze = Warehouse.at(spark, target).bronze
    lines = stream_table(spark, data_dir, "export_lines")
    ingest.ingest_export_lines(lines, bronze).awaitTermination()
    return ingest.build_ingest_report(bronze.current())


def stream_sales_enrichment(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append incoming order lines to the gold sales table, building dimensions on the first run.

    Makes today's orders available to reports before the nightly batch, with the same rows that a
    full load would produce.
    """
    gold = Warehouse.at(spark, target).gold
    derived = OnDemandTables(spark, data_dir)
    published = gold.current().tables
    if "dim_customer_info" not in published:
        gold.replace("dim_customer_info", derived.dim_customer_info)
    if "dim_product_info" not in published:
        gold.replace("dim_product_info", derived.dim_product_info)
    lines = stream_table(spark, data_dir, "crm_sales_details")
    sales.enrich_sales(lines, gold).awaitTermination()
    return gold.read(sales.ENRICHED_SALES)


def stream_daily_channel_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update daily sales and profit per channel from incoming order lines.

    Intended for live dashboards. Late-arriving lines always count toward their order date.
    """
    gold = Warehouse.at(spark, target).gold
    lines = stream_table(spark, data_dir, "crm_sales_details")
    products = OnDemandTables(spark, data_dir).dim_product
    sales.track_daily_sales(lines, products, gold).awaitTermination()
    return gold.read(sales.DAILY_SALES)


def stream_latest_customer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the latest record per customer from CRM records that may arrive out of order.

    For consumers that need current contact details. A late-arriving older record never overwrites
    a newer one.
    """
    silver = Warehouse.at(spark, target).silver
    records = stream_table(spark, data_dir, "crm_cust_info")
    customers.track_latest_customers(records, silver).awaitTermination()
    return customers.LATEST_CUSTOMERS.read(silver.current())


def stream_order_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain each order's current value from nightly exports that supersede earlier ones.

    Uses only an order's latest export, since summing all lines would double-count corrected orders.
    """
    silver = Warehouse.at(spark, target).silver
    lines = stream_table(spark, data_dir, "crm_sales_delta")
    orders.track_order_totals(lines, silver).awaitTermination()
    return orders.ORDER_TOTALS.read(silver.current())
