"""Test that every query with a SQL definition returns exactly the same rows as DuckDB."""

from functools import partial

import pytest

from tests.comparing import assert_matches_sql, connect_duckdb
from tillhouse.catalogue import QUERIES
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.sql_definitions import has_sql, get_sql


def check(spark, name, data_dir):
    try:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), connect_duckdb(data_dir), get_sql(name)
        )
    except Exception as error:
        error.add_note(f"over {data_dir}")
        raise


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_matches_sql_on_typical_and_edge_case_data(spark, small_dir, awkward_dir, name):
    run_concurrently(
        spark, *(partial(check, spark, name, path) for path in (small_dir, awkward_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "bronze_load_exports",
        "silver_load_star",
        "sales_date_drilldown",
        "report_executive_page",
        "frequent_product_bundles",
        "post_run_quick_checks",
        "stream_order_totals",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "name",
    [
        "bronze_crm_sales",
        "gold_sales_analytics",
        "monthly_sales_margin",
        "customer_concentration",
        "dq_orphan_lines",
        "dq_unbacked_returns",
        "fact_orders_merge",
        "late_customer_repair",
        "stream_sales_enrichment",
    ],
)
def test_matches_sql_with_broadcast_disabled(spark, awkward_dir, name):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    ["bronze_crm_sales", "gold_dim_customer_info", "yoy_daily", "run_log_summary"],
)
def test_matches_sql_in_daylight_saving_time_zone(spark, configure, awkward_dir, name):
    configure("spark.sql.session.timeZone", "America/Toronto")
    check(spark, name, awkward_dir)
