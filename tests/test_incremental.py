from datetime import date, datetime

import pytest

from tests.building import write_data_dir, sources, table
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    expected_inventory,
    collect_sorted,
    run_sql,
)
from tests.shop import AS_OF, CLEAN_TABLES, make_customer, make_order_line
from tillhouse.incremental import orphans
from tillhouse.incremental.dimensions import upsert_customers
from tillhouse.incremental.history import CUSTOMER_HISTORY, record_versions
from tillhouse.incremental.monthly_sales import MONTHLY_SALES, refresh_monthly_sales
from tillhouse.incremental.nightly import merge_deltas, merge_products
from tillhouse.incremental.orders import merge_orders
from tillhouse.incremental.queries import late_customer_repair, warehouse_nightly_merge
from tillhouse.plans.quarantine import CUSTOMER_QUARANTINE, ORDER_QUARANTINE
from tillhouse.plans.silver import CUSTOMERS, PRODUCTS, load_dimension, load_facts
from tillhouse.plans.star import get_latest_customer_records
from tillhouse.quality.gate import check_warehouse
from tillhouse.streaming.queries import stream_sales_enrichment

MONDAY = {"exported_at": "2024-09-02"}
TUESDAY = {"exported_at": "2024-09-03"}


@pytest.fixture
def raw(spark):
    return sources(spark, **CLEAN_TABLES)


@pytest.fixture
def merge(spark, warehouse, raw):
    """Load the fact table and return a function that merges order lines into it."""
    load_facts(warehouse.silver, raw)
    dimensions = CUSTOMERS.rows(raw), PRODUCTS.rows(raw)

    def merge_lines(*lines):
        delta_df = table(spark, "crm_sales_delta", lines)
        return merge_orders(warehouse.silver, delta_df, *dimensions).months

    return merge_lines


def test_upsert_ignores_stale_and_replayed_customer_records(spark, warehouse, raw):
    load_dimension(warehouse.silver, raw, CUSTOMERS)
    records = [
        make_customer("a", 1, "2024-09-01", "Newer"),
        make_customer("B", 2, "2019-01-01", "Stale"),
        make_customer("C", 3, None, "New"),
        make_customer(None, 4, "2024-09-01", "Keyless"),
    ]
    inputs = (
        table(spark, "crm_cust_delta", records),
        raw.erp_cust_info,
        raw.erp_locations,
    )

    changes_df = upsert_customers(warehouse.silver, *inputs).select(
        "cust_key", "change_type"
    )
    assert collect_sorted(changes_df) == [("A", "updated"), ("C", "inserted")]
    merged_df = warehouse.silver.read("dim_customer")
    actual = collect_sorted(merged_df.select("cust_key", "last_name", "province"))
    assert actual == [("A", "Newer", "NO"), ("B", "Bay", "SO"), ("C", "New", None)]

    assert upsert_customers(warehouse.silver, *inputs).isEmpty()
    assert_same_rows(warehouse.silver.read("dim_customer"), merged_df)
    assert warehouse.silver.read(CUSTOMER_QUARANTINE).count() == 1


def test_stale_or_replayed_export_does_not_overwrite_newer_data(warehouse, merge):
    unchanged_paths = warehouse.silver.current().paths("fact_orders", [202203])
    newer_lines = [
        *[make_order_line(1, 1, "2023-05-05", qty=7, **TUESDAY)] * 2,
        make_order_line(None, 1, None, **TUESDAY),
    ]
    assert merge(*newer_lines) == [202103, 202305]
    assert (
        merge(make_order_line(1, 1, "2021-03-01", qty=5, **MONDAY), *newer_lines) == []
    )
    assert merge(make_order_line(1, 1, "2021-03-01", qty=5, **MONDAY)) == []

    silver = warehouse.silver.current()
    assert collect_sorted(silver.read("fact_orders").select("order_id", "qty")) == [
        (1, 7),
        (1, 7),
        (2, 3),
    ]
    assert silver.paths("fact_orders", [202203]) == unchanged_paths
    assert silver.read(ORDER_QUARANTINE).count() == 1


def test_monthly_sales_refresh_reflects_multiple_merges_and_full_load(
    warehouse, raw, merge
):
    def refresh():
        months = refresh_monthly_sales(warehouse.gold, warehouse.silver)
        summary_df = warehouse.gold.read(MONTHLY_SALES).select(
            "month_start", "total_sales"
        )
        return months, dict(collect_sorted(summary_df))

    initial_result = None, {date(2021, 3, 1): 20, date(2022, 3, 1): 30}
    assert refresh() == initial_result
    merge(make_order_line(1, 1, "2021-04-30", **MONDAY))
    merge(make_order_line(5, 1, None, qty=4, **TUESDAY))
    merged_totals = {None: 40, date(2021, 4, 1): 10, date(2022, 3, 1): 30}
    assert refresh() == ([0, 202103, 202104], merged_totals)
    assert refresh() == ([], merged_totals)
    load_facts(warehouse.silver, raw)
    assert refresh() == initial_result


def test_late_arriving_version_is_inserted_between_existing_versions(spark, warehouse):
    existing_records = [
        make_customer("A", 1, None),
        make_customer("A", 1, "2024-01-01"),
        make_customer("B", 2, None),
    ]
    late_records = [
        make_customer("a", 1, "2022-01-01"),
        make_customer("A", 1, "2024-01-01"),
    ]
    for records in (existing_records, late_records):
        record_versions(warehouse.silver, table(spark, "crm_cust_info", records))
    history_df = warehouse.silver.read(CUSTOMER_HISTORY)
    assert collect_sorted(
        history_df.select("cust_key", "version_no", "valid_to", "is_current")
    ) == [
        ("A", 1, datetime(2022, 1, 1), False),
        ("A", 2, datetime(2024, 1, 1), False),
        ("A", 3, None, True),
        ("B", 1, None, True),
    ]


def test_each_orphan_is_repaired_once_when_its_customer_arrives(spark, warehouse):
    def make_customers_df(*cust_ids):
        records = [make_customer(f"K{cust_id}", cust_id, None) for cust_id in cust_ids]
        return get_latest_customer_records(table(spark, "crm_cust_info", records))

    lines = [make_order_line(1, cust_id, None) for cust_id in (1, 2, 2, 3, 4, None)]
    orphans.quarantine_orphans(
        warehouse.silver, table(spark, "crm_sales_details", lines), make_customers_df(1)
    )
    assert (
        orphans.repair_orphans(warehouse.silver, make_customers_df(1, 2)).count() == 2
    )
    assert (
        orphans.repair_orphans(warehouse.silver, make_customers_df(1, 2, 3)).count()
        == 1
    )
    repaired_df = warehouse.silver.read(orphans.REPAIRED_LINES).select("cust_key")
    assert collect_sorted(repaired_df) == [("K2",), ("K2",), ("K3",)]
    assert collect_sorted(
        warehouse.silver.read(orphans.ORPHAN_LINES).select("cust_id")
    ) == [(4,)]


def test_late_customer_repair_is_idempotent(spark, warehouse, tmp_path):
    overrides = {
        "crm_sales_details": [make_order_line(1, 7, None)],
        "crm_cust_delta": [make_customer("L", 7, None)],
    }
    data_dir = write_data_dir(tmp_path / "data", CLEAN_TABLES | overrides)
    for _ in range(2):
        late_customer_repair(spark, data_dir, warehouse.path)
    assert warehouse.silver.read(orphans.REPAIRED_LINES).count() == 1


def test_single_version_rewrites_one_history_bucket(spark, warehouse):
    customers = [make_customer(f"K{cust_id}", cust_id, None) for cust_id in range(40)]
    record_versions(
        warehouse.silver, table(spark, "crm_cust_info", customers), buckets=4
    )
    paths_before = set(warehouse.silver.current().paths(CUSTOMER_HISTORY))
    record_versions(warehouse.silver, table(spark, "crm_cust_info", customers[:1]))
    assert (
        len(paths_before & set(warehouse.silver.current().paths(CUSTOMER_HISTORY))) == 3
    )


def test_nightly_merge_matches_full_load(spark, warehouse, tmp_path):
    late_customer = make_customer("L", 7, "2024-09-01", "Late")
    shared_id_customer = make_customer("S", 1, "2020-01-01", "Sharer")
    changed_id_customer = make_customer("S", 2, "2024-09-01", "Sharer")
    delta_customers = [
        late_customer,
        changed_id_customer,
        make_customer("A", 1, "2024-09-01", "Renamed"),
    ]
    unchanged_lines = [
        *[make_order_line(5, 1, "2021-07-01")] * 2,
        make_order_line(6, 7, "2023-01-01"),
        make_order_line(None, 2, None),
    ]
    delta_lines = [
        make_order_line(2, 2, "2022-04-01", qty=9),
        make_order_line(3, 7, "2024-09-01"),
        make_order_line(4, 99, None),
    ]
    existing_customers = [*CLEAN_TABLES["crm_cust_info"], shared_id_customer]
    nightly_tables = CLEAN_TABLES | {
        "crm_cust_info": existing_customers,
        "crm_sales_details": [*unchanged_lines, make_order_line(2, 2, "2022-03-01")],
        "crm_cust_delta": [record | MONDAY for record in delta_customers] * 2,
        "crm_sales_delta": [line | MONDAY for line in delta_lines],
    }
    full_load_tables = CLEAN_TABLES | {
        "crm_cust_info": existing_customers + delta_customers,
        "crm_sales_details": unchanged_lines + delta_lines,
    }
    full_load_dir = write_data_dir(
        tmp_path / "full", full_load_tables | {"crm_cust_delta": []}
    )

    nightly_dir = write_data_dir(tmp_path / "nightly", nightly_tables)
    inventory_df = warehouse_nightly_merge(spark, nightly_dir, warehouse.path)
    expected_totals = [
        row
        for row in expected_inventory(connect_duckdb(full_load_dir))
        if row[0] != "bronze"
    ]
    assert_same_rows(inventory_df.filter("layer <> 'bronze'"), expected_totals)
    catalog_sales_df = spark.table(f"{warehouse.name}_gold.sales_analytics")
    assert_same_rows(
        catalog_sales_df, run_sql(full_load_dir, "SELECT * FROM gold_sales_analytics")
    )
    assert warehouse.gold.read(MONTHLY_SALES).count() == 5


def test_merge_rewrites_only_affected_partitions_and_keeps_streamed_lines(
    spark, warehouse, raw, tmp_path
):
    def run_merge(*lines, as_of=AS_OF):
        def get_data_paths():
            fact_paths = warehouse.silver.current().paths("fact_orders")
            return {*fact_paths, *warehouse.gold.current().paths("sales_analytics")}

        paths_before = get_data_paths()
        delta_df = table(spark, "crm_sales_delta", lines)
        merge_deltas(warehouse, table(spark, "crm_cust_delta"), delta_df, as_of)
        return [
            path.rpartition("part=")[2]
            for path in get_data_paths() - paths_before
            if "part=" in path
        ]

    warehouse.run(raw, AS_OF)
    stream_tables = {
        "crm_sales_details": [
            make_order_line(8, 1, "2022-03-09"),
            make_order_line(9, 1, "2024-09-01"),
        ]
    }
    stream_sales_enrichment(
        spark, write_data_dir(tmp_path / "stream", stream_tables), warehouse.path
    )

    assert run_merge(make_order_line(8, 1, "2022-03-09", qty=4, **MONDAY)) == [
        "202203",
        "202203",
    ]
    assert run_merge(as_of=date(2024, 12, 31)) == []
    actual = collect_sorted(warehouse.read_sales().select("order_id", "qty"))
    assert actual == [(1, 2), (2, 3), (8, 4), (9, 1)]
    assert check_warehouse(warehouse, table(spark, "kpi_thresholds")).release_ok


def test_new_product_versions_restate_historical_lines_once(spark, warehouse, raw):
    updated_product = {
        "prd_key": "p1",
        "prd_cost": "8",
        "prd_list_price": "1200",
        "prd_launch_date": AS_OF,
    }
    products_df = table(
        spark, "crm_prd_info", [updated_product, {"prd_key": "P2"}, {"prd_key": " "}]
    )
    warehouse.run(raw, date(2023, 12, 31))
    assert collect_sorted(merge_products(warehouse, products_df, AS_OF)) == [
        ("P1", "updated", "Budget", "Mid-Range", 2, 20, 10),
        ("P2", "inserted", None, "Budget", 0, 0, 0),
    ]
    rerun_df = merge_products(warehouse, products_df, AS_OF).select(
        "change_type", "profit_after"
    )
    assert collect_sorted(rerun_df) == [("unchanged", 0), ("unchanged", 10)]
    assert collect_sorted(warehouse.read_sales().select("customer_age")) == [
        (None,),
        (34,),
    ]
