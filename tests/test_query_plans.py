"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from tests.comparing import get_physical_plan
from tillhouse.catalogue import QUERIES
from tillhouse.on_demand import OnDemandTables
from tillhouse.quality.gate import count_violations


@pytest.fixture
def plan(spark, configure, small_dir):
    configure("spark.sql.maxMetadataStringLength", "10000")
    return lambda name: get_physical_plan(QUERIES[name](spark, small_dir))


def find_scans(physical_plan, table_name):
    """Return the text of each plan node that scans the given table."""
    return [
        node for node in physical_plan.split("\n\n") if f"/{table_name}.parquet" in node
    ]


def columns_read(scan):
    return set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]))


@pytest.mark.parametrize(
    "name",
    [
        "kpi_cards",
        "kpi_slicer_cube",
        "sales_date_drilldown",
        "report_customer_page",
        "report_product_page",
        "selection_kpis",
        "selection_top_customers",
        "weekly_sales_trend",
        "customer_cohort_retention",
        "profit_at_historic_cost",
        "dq_kpi_thresholds",
    ],
)
def test_plan_scans_sales_once_without_python_udfs_or_nested_loop_joins(plan, name):
    physical_plan = plan(name)
    assert len(find_scans(physical_plan, "crm_sales_details")) == 1
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", physical_plan
    )


def test_report_prunes_unused_tables_and_columns(plan):
    physical_plan = plan("sales_by_province")
    (sales_scan,), (customer_scan,) = find_scans(
        physical_plan, "crm_sales_details"
    ), find_scans(physical_plan, "crm_cust_info")
    assert columns_read(sales_scan) == {"cust_id", "qty", "unit_price", "order_date"}
    assert columns_read(customer_scan) == {"cust_id", "cust_key", "cust_create_date"}
    assert (
        find_scans(physical_plan, "crm_prd_info")
        == find_scans(physical_plan, "erp_cust_info")
        == []
    )


def test_page_year_filter_is_pushed_down_to_scan(plan):
    (sales_scan,) = find_scans(plan("report_customer_page"), "crm_sales_details")
    assert "GreaterThanOrEqual(order_date,2021-01-01" in sales_scan
    assert "LessThan(order_date,2022-01-01" in sales_scan


@pytest.mark.usefixtures("no_broadcast")
def test_executive_page_unfiltered_scan_reads_only_order_date(plan):
    scans = find_scans(plan("report_executive_page"), "crm_sales_details")
    (unfiltered,) = (
        scan for scan in scans if "LessThan(order_date,2022-01-01" not in scan
    )
    assert columns_read(unfiltered) == {"order_date"}


@pytest.mark.parametrize(
    "name", ["kpi_slicer_cube", "sales_date_drilldown", "dq_kpi_thresholds"]
)
def test_cube_expand_has_only_two_projections(plan, name):
    (expand_args,) = re.findall(r"\) Expand\n.*\nArguments: (.*)", plan(name))
    assert expand_args.partition("]]")[0].count("], [") + 1 == 2


def test_quality_gate_reads_raw_sales_once(spark, small_dir):
    tables = OnDemandTables(spark, small_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw, star, gold = tables.layers()
    lines = raw.crm_sales_details
    instrumented = raw._replace(
        crm_sales_details=lines.mapInArrow(count_rows, lines.schema)
    )
    count_violations(instrumented, star, gold, tables.table("kpi_thresholds"), {})
    assert rows_read.value == lines.count()
