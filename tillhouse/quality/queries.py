"""Data quality checks exposed as named queries over a data directory."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.on_demand import OnDemandTables
from tillhouse.plans.gold import REPORTING_DATE
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality import gate, grain, keys, profile, run_history, totals, values
from tillhouse.quality.coverage import find_erp_coverage_gaps
from tillhouse.quality.plausibility import find_price_outliers, find_excess_returns
from tillhouse.quality.reruns import compare_loads
from tillhouse.quality.volume import check_daily_volume
from tillhouse.sources.extracts import read_sources, read_table


def post_run_quick_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row count per layer, plus total sales and gross profit.

    Use this as the first sanity check after a load. The totals follow SQL null semantics, so they
    can be verified with any tool.
    """
    tables = OnDemandTables(spark, data_dir)
    crm_customers = tables.table("crm_cust_info")
    sales = tables.sales_without_customers()
    return totals.quick_checks(crm_customers, tables.dim_customer, sales)


def dq_release_gate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run all checks, store their results and report whether the load can be released.

    Gives a scheduler a single pass/fail result. All ten checks run even if one fails, so every
    failure is reported in the same run.
    """
    tables = OnDemandTables(spark, data_dir).with_stored_dimensions()
    violations = gate.count_violations(
        *tables.layers(), tables.table("kpi_thresholds"), {}
    )
    return gate.evaluate_release_gate(
        violations, Warehouse.at(spark, target).ops, str(uuid4())
    ).checks


def dq_orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with no matching customer or product.

    These lines are included in every total but appear under a blank value in breakdowns. The match
    status is `missing` if the line's key is null, and `unknown` if it is not in the dimension.
    """
    tables = OnDemandTables(spark, data_dir)
    crm_lines = tables.table("crm_sales_details")
    return keys.find_orphan_lines(crm_lines, tables.dim_customer, tables.dim_product)


def dq_orphan_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cause of each unmatched customer ID, with the affected lines and sales.

    Distinguishes IDs that the next merge may resolve from those that need a manual fix in the CRM.
    """
    tables = OnDemandTables(spark, data_dir)
    customer_sources = tables.table("crm_cust_info"), tables.table("crm_cust_delta")
    return keys.classify_orphan_causes(
        tables.table("crm_sales_details"), tables.dim_customer, *customer_sources
    )


def dq_crm_erp_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers missing from the CRM or ERP, or with empty or conflicting ERP attributes.

    Their sales are reported without an age or province, so the largest are worth investigating.
    """
    sales = OnDemandTables(spark, data_dir).sales_per_customer()
    return find_erp_coverage_gaps(read_sources(spark, data_dir), sales)


def dq_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price outliers and their impact on sales.

    A mistyped price passes every row-level rule. `year_lines` is the sample size behind the
    median price.
    """
    return find_price_outliers(read_table(spark, data_dir, "crm_sales_details"))


def dq_unbacked_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns that exceed the quantity the customer had purchased.

    These indicate a purchase booked to another account, or a refund that should not have been
    paid.
    """
    return find_excess_returns(read_table(spark, data_dir, "crm_sales_details"))


def dq_sales_value_rules(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write valid and invalid order lines to separate tables and return the invalid lines.

    A valid line has a positive quantity, a non-negative price and an amount that fits a money column.
    """
    silver = Warehouse.at(spark, target).silver
    values.split_by_value_rules(
        read_table(spark, data_dir, "crm_sales_details"), silver
    )
    output_columns = [
        "ord_id",
        "prd_key",
        "qty",
        "unit_price",
        "line_amount",
        *values.VALUE_FLAGS,
    ]
    return silver.read(values.INVALID_LINES_TABLE).select(*output_columns)


def dq_order_date_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose ship date or due date precedes the order date.

    These dates come from data entry errors or incorrect clocks, and would distort delivery time
    metrics.
    """
    return values.find_line_date_violations(
        read_table(spark, data_dir, "crm_sales_details")
    )


def dq_product_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product records whose discontinued date precedes the launch date.

    Each record includes the product's order line count to help prioritise fixes.
    """
    crm_products = read_table(spark, data_dir, "crm_prd_info")
    return values.find_product_date_violations(
        crm_products, read_table(spark, data_dir, "crm_sales_details")
    )


def dq_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and duplicate customer IDs, with any double-counted sales.

    Lines join to customers on the ID, so an ID that maps to two keys inflates every report.
    """
    tables = OnDemandTables(spark, data_dir)
    crm_customers = tables.table("crm_cust_info")
    crm_lines = tables.table("crm_sales_details")
    return keys.summarise_customer_id_issues(
        crm_customers, tables.dim_customer, crm_lines
    )


def dq_key_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key violations that would abort a strict silver load.

    Resolve these before enabling strict loads: CRM records with a null key, and customers with
    multiple rows in an ERP table.
    """
    return keys.find_key_violations(read_sources(spark, data_dir))


def dq_width_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each text column's maximum length with its declared width.

    Parquet accepts strings of any length, but downstream systems may truncate or reject them.
    """
    return values.check_column_widths(read_sources(spark, data_dir))


def dq_order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with duplicate lines or conflicting customer, order day or channel values.

    Order lines have no primary key, so nothing else detects a line exported twice or a reused
    order ID.
    """
    return grain.find_inconsistent_orders(
        read_table(spark, data_dir, "crm_sales_details")
    )


def dq_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts across bronze, silver and gold, breaking down differences by cause.

    Some differences between layers are expected. This separates them from lost records and
    duplicated lines.
    """
    return totals.reconcile_layers(*OnDemandTables(spark, data_dir).layers())


def dq_kpi_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the top-line metrics against analyst-defined thresholds.

    Catches loads that are well formed but incorrect, such as one with a year of data missing.
    """
    tables = OnDemandTables(spark, data_dir)
    scope_totals = totals.compute_scope_totals(tables.sales())
    return totals.evaluate_thresholds(scope_totals, tables.table("kpi_thresholds"))


def dq_daily_volume(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compare daily order line counts with a baseline to detect missing or duplicated days.

    Yearly totals mask single-day anomalies. The baseline is the median for the same weekday over
    the previous six weeks. The range extends to the day before `as_of` to detect a stalled feed.
    """
    return check_daily_volume(read_table(spark, data_dir, "crm_sales_details"), as_of)


def dq_rerun_stability(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the same extracts twice and report whether each table is unchanged.

    Every failure is recovered by rerunning the load, so loads must be idempotent.
    """
    warehouse = Warehouse.at(spark, target)
    sources = read_sources(spark, data_dir)
    warehouse.run(sources, REPORTING_DATE)
    first_snapshot = warehouse.read_all()
    warehouse.run(sources, REPORTING_DATE)
    return compare_loads(first_snapshot, warehouse.read_all())


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for every raw column.

    A lightweight pre-load check that reveals empty or constant columns.
    """
    return profile.profile_sources(read_sources(spark, data_dir))


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, duration and row count of each logged load.

    An operational overview. For a failed or unfinished run, it identifies the step to investigate.
    """
    return run_history.summarise_runs(read_table(spark, data_dir, "etl_run_log"))


def run_log_row_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load step's row count with its previous successful run.

    A step still succeeds on a truncated file, so the change in row count is the only signal.
    """
    return run_history.compute_row_count_drift(
        read_table(spark, data_dir, "etl_run_log")
    )
