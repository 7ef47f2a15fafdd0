"""Warehouse loads exposed as named queries over a data directory.

Each query loads the warehouse at `target` (temporary by default) and returns what it published.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.on_demand import OnDemandTables
from tillhouse.plans import bronze, silver
from tillhouse.plans.gold import REPORTING_DATE, publish_gold
from tillhouse.plans.run_log import RunLog
from tillhouse.plans.star import StarSchema
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.totals import summarise_load
from tillhouse.sources.csv_exports import get_rejected_lines, restore_exports
from tillhouse.sources.extracts import Sources, read_sources, read_table
from tillhouse.sources.schemas import LOAD_TIMESTAMP_COLUMN
from tillhouse.sources.scratch import create_scratch_folder


def warehouse_first_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build the whole warehouse from the archived CSV exports and return its control totals.

    Demonstrates the end-to-end pipeline in one call. The result has one row for each of the eleven
    tables, and total sales must reconcile between the fact table and gold.
    """
    warehouse = Warehouse.at(spark, target)
    with _archived_exports(spark, data_dir, *Sources._fields) as exports:
        warehouse.run(exports, as_of)
    return warehouse.inventory().drop("unmatched_lines")


def bronze_load_exports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the archived CSV exports and return the load status of each file.

    A few malformed lines should not block a nightly load, but a corrupt file should not be
    partially loaded. Files with more than ten malformed lines are rejected; the others still load.
    """
    return _load_bronze(Warehouse.at(spark, target), data_dir, *Sources._fields)


def bronze_rejected_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine malformed lines from the archived CSV exports without loading the valid ones.

    Gives source system owners each line's raw text, its file and its first validation error:
    field_count, bad_value or too_long.
    """
    rejected = get_rejected_lines(read_table(spark, data_dir, "export_lines"))
    return Warehouse.at(spark, target).bronze.replace(bronze.QUARANTINE_TABLE, rejected)


def bronze_crm_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the CRM customer exports into their raw table.

    All versions and records with missing keys are kept, so silver can be rebuilt without the files.
    """
    return _bronze_table(Warehouse.at(spark, target), data_dir, "crm_cust_info")


def bronze_crm_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the CRM product exports into their raw table.

    Quotes are parsed as literal characters because product names use them for inches.
    """
    return _bronze_table(Warehouse.at(spark, target), data_dir, "crm_prd_info")


def bronze_crm_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the CRM order line exports into their raw table.

    Only value formats are validated here. Negative amounts and implausible dates are loaded and
    left for the data quality checks to report.
    """
    return _bronze_table(Warehouse.at(spark, target), data_dir, "crm_sales_details")


def bronze_erp_birthdates(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the ERP birthdate exports into their raw table.

    They are the only source of customer ages. Conflicting rows are resolved in silver.
    """
    return _bronze_table(Warehouse.at(spark, target), data_dir, "erp_cust_info")


def bronze_erp_locations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the ERP address exports into their raw table.

    They supply the province used in reports. Fields are unquoted, so a comma in an address makes
    the line malformed.
    """
    return _bronze_table(Warehouse.at(spark, target), data_dir, "erp_locations")


def silver_load_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the star schema and return the counts of source, loaded and incomplete rows.

    Dimensions and facts are published atomically, so readers never join new order lines to stale
    customers. An increase in incomplete rows indicates a lagging ERP or product export.
    """
    warehouse = Warehouse.at(spark, target)
    sources = read_sources(spark, data_dir)
    with RunLog(warehouse.ops) as log:
        silver.load_star_schema(warehouse.silver, sources, log)
    return summarise_load(sources, warehouse.read_star())


def silver_dim_customer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the customer dimension: the latest record per key, enriched with ERP data.

    The CRM writes a new record for each change, but reports need one row per customer. Conflicting
    ERP values are set to null rather than resolved arbitrarily.
    """
    return _silver_dimension(Warehouse.at(spark, target), data_dir, silver.CUSTOMERS)


def silver_dim_product(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the product dimension: the latest version per key.

    It supplies the cost for all profit metrics. Any discontinued date, even a future one, marks a
    product as inactive.
    """
    return _silver_dimension(Warehouse.at(spark, target), data_dir, silver.PRODUCTS)


def silver_fact_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the fact table: each order line with its customer key and product cost.

    Unmatched lines are kept so that no sales are lost. If two customers share an ID, its order
    lines appear once for each customer.
    """
    warehouse = Warehouse.at(spark, target)
    silver.load_facts(warehouse.silver, read_sources(spark, data_dir))
    return warehouse.silver.read("fact_orders").drop(
        "customer_id", "exported_at", LOAD_TIMESTAMP_COLUMN
    )


def gold_dim_customer_info(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Publish the customers with their age, tenure and segment as of a given date.

    These classifications are defined once so that all reports are consistent. Pass an earlier
    `as_of` date to reproduce a historical report.
    """
    customers = OnDemandTables(spark, data_dir, as_of).dim_customer_info
    return Warehouse.at(spark, target).gold.replace("dim_customer_info", customers)


def gold_dim_product_info(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the products with their price tier.

    The tier is based on the list price, so discounts do not affect it.
    """
    products = OnDemandTables(spark, data_dir).dim_product_info
    return Warehouse.at(spark, target).gold.replace("dim_product_info", products)


def gold_sales_analytics(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Publish all gold tables and return the denormalized sales table that every report reads.

    Each order line includes its customer and product attributes, so reports need no joins. The
    attributes are null where there is no match.
    """
    warehouse = Warehouse.at(spark, target)
    derived = OnDemandTables(spark, data_dir)
    star = StarSchema(derived.dim_customer, derived.dim_product, derived.order_lines)
    with RunLog(warehouse.ops) as log:
        publish_gold(warehouse.gold, star, as_of, log)
    return warehouse.gold.read("sales_analytics")


@contextmanager
def _archived_exports(
    spark: SparkSession, data_dir: str, *tables: str
) -> Iterator[bronze.CsvExports]:
    """Restore the archived exports for `tables` as temporary CSV files, deleted on exit."""
    archive = read_table(spark, data_dir, "export_lines")
    with create_scratch_folder(spark, "exports") as folder:
        restore_exports(archive.filter(col("source_table").isin(*tables)), folder.path)
        yield bronze.CsvExports(folder.path, tables, allow_missing=True)


def _load_bronze(warehouse: Warehouse, data_dir: str, *tables: str) -> DataFrame:
    with (
        _archived_exports(warehouse.spark, data_dir, *tables) as exports,
        RunLog(warehouse.ops) as log,
    ):
        return bronze.load_exports(warehouse.bronze, exports, log)


def _bronze_table(warehouse: Warehouse, data_dir: str, table: str) -> DataFrame:
    _load_bronze(warehouse, data_dir, table)
    return warehouse.bronze.read(table).drop("file_name")


def _silver_dimension(
    warehouse: Warehouse, data_dir: str, dimension: silver.Dimension
) -> DataFrame:
    silver.load_dimension(
        warehouse.silver, read_sources(warehouse.spark, data_dir), dimension
    )
    return warehouse.silver.read(dimension.table).drop(LOAD_TIMESTAMP_COLUMN)
