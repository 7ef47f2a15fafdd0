"""Test large-warehouse query plans by forcing them on a small dataset. All customers are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.building import write_data_dir, table
from tests.comparing import assert_same_rows, get_shuffle_columns
from tests.shop import AS_OF, DIRTY_TABLES, make_customer, make_order_line
from tillhouse.incremental.dimensions import upsert_products
from tillhouse.incremental.nightly import merge_deltas, merge_products
from tillhouse.operators import lookup
from tillhouse.operators.sizing import TASK_INPUT_BYTES_KEY, input_bytes
from tillhouse.plans.run_log import StepFailedError
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.reruns import compare_loads
from tillhouse.reports.model_export import SALES_TABLE, export_model
from tillhouse.sources import buckets
from tillhouse.sources.extracts import read_sources, read_table
from tillhouse.sources.layers import MAX_FILE_WRITERS_KEY, Layer
from tillhouse.sources.schemas import LOAD_TIMESTAMP_COLUMN

NIGHTLY_EXPORT = {"exported_at": "2024-09-02"}


@pytest.fixture
def data_dir(tmp_path):
    """Write source data with nightly deltas and 60 customers, one holding a third of the order lines."""
    order_dates = ["2021-03-01", None]
    customer_ids = [*range(10, 70), *[10] * 30, 2, 99, None]
    order_lines = [
        make_order_line(
            n, customer_ids[n % len(customer_ids)], order_dates[n % 2], price=str(n)
        )
        for n in range(10, 400)
    ]
    customers = [
        make_customer(f"K{n}", n, "2020-01-01", f"Name {n}") for n in range(10, 70)
    ]
    tables = {
        "crm_sales_details": DIRTY_TABLES["crm_sales_details"]
        + order_lines
        + order_lines[:5],
        "crm_cust_info": DIRTY_TABLES["crm_cust_info"] + customers,
        "crm_cust_delta": [
            make_customer("Late", 99, None),
            make_customer("K11", 12, "2024-09-01", "Moved"),
        ],
        "crm_sales_delta": [
            make_order_line(20, 10, "2023-05-05", **NIGHTLY_EXPORT),
            make_order_line(900, 99, None, **NIGHTLY_EXPORT),
        ],
    }
    return write_data_dir(tmp_path / "data", DIRTY_TABLES | tables)


@pytest.fixture
def raw(spark, data_dir):
    return read_sources(spark, data_dir)


@pytest.fixture
def as_if_large(spark, tmp_path, configure, monkeypatch, raw):
    """Return a function that simulates a large fact table and a customer table too big to broadcast.

    The function returns a list that records the table name whenever a write shuffles order lines.
    """
    shuffles = []
    original_observe = type(raw.crm_sales_details).observe

    def mock_should_broadcast(lookup_df, _other_df):
        return lookup_df.columns == ["cust_key"] or "cust_key" not in lookup_df.columns

    def observe_spy(df, *args):
        if "part" in df.columns:
            table_name = (
                "fact_orders"
                if LOAD_TIMESTAMP_COLUMN in df.columns
                else "sales_analytics"
            )
            shuffles.extend(
                table_name for columns in get_shuffle_columns(df) if "qty" in columns
            )
        return original_observe(df, *args)

    def simulate_large_load():
        stored_df = Layer(spark, str(tmp_path / "sized")).replace(
            "lines", raw.crm_sales_details
        )
        configure(TASK_INPUT_BYTES_KEY, str(input_bytes(stored_df) // 9))
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        for module in (lookup, buckets):
            monkeypatch.setattr(module, "worth_broadcasting", mock_should_broadcast)
        monkeypatch.setattr(type(raw.crm_sales_details), "observe", observe_spy)
        return shuffles

    return simulate_large_load


@pytest.fixture
def small(spark, tmp_path, raw):
    """Return a warehouse loaded using the query plans for small datasets."""
    small_warehouse = Warehouse(spark, str(tmp_path / "small"))
    small_warehouse.run(raw, AS_OF)
    return small_warehouse


def assert_same_lines(actual, expected):
    assert_same_rows(
        *(
            warehouse.read_star().fact_orders.drop(LOAD_TIMESTAMP_COLUMN)
            for warehouse in (actual, expected)
        )
    )
    assert_same_rows(actual.read_sales(), expected.read_sales())
    assert_same_rows(
        actual.spark.table(f"{actual.name}_gold.sales_analytics"), expected.read_sales()
    )


def test_load_shuffles_order_lines_once(spark, warehouse, raw, small, as_if_large):
    tables = spark.catalog.listTables()
    shuffles = as_if_large()
    warehouse.run(raw, AS_OF)
    assert shuffles == ["fact_orders"]
    assert_same_lines(warehouse, small)
    assert spark.catalog.listTables() == tables


def test_tables_and_extracts_use_zstd_regardless_of_session_codec(
    configure, tmp_path, warehouse, raw
):
    configure("spark.sql.parquet.compression.codec", "snappy")
    warehouse.run(raw, AS_OF)
    extract_path = export_model(warehouse.read_sales(), str(tmp_path / "model"))[
        SALES_TABLE
    ]
    for folder in (extract_path, *warehouse.gold.current().paths(SALES_TABLE)):
        order_id_metadata = (
            pq.read_metadata(next(Path(folder).glob("*.parquet")))
            .row_group(0)
            .column(0)
        )
        assert (
            order_id_metadata.compression,
            order_id_metadata.has_dictionary_page,
        ) == ("ZSTD", False)


def test_merge_does_not_shuffle_existing_order_lines(
    spark, warehouse, data_dir, raw, small, as_if_large
):
    deltas = [
        read_table(spark, data_dir, name)
        for name in ("crm_cust_delta", "crm_sales_delta")
    ]
    merge_deltas(small, *deltas, AS_OF)
    shuffles = as_if_large()
    warehouse.run(raw, AS_OF)
    shuffles.clear()
    merge_deltas(warehouse, *deltas, AS_OF)
    assert shuffles == []
    assert_same_lines(warehouse, small)


def test_refresh_after_data_growth_shuffles_order_lines_once(raw, small, as_if_large):
    tables_before = small.read_all()
    shuffles = as_if_large()
    assert small.run(raw, AS_OF).mode == "refresh"
    assert shuffles == ["fact_orders"]
    comparison_rows = compare_loads(tables_before, small.read_all()).collect()
    assert [row.unchanged for row in comparison_rows] == [True] * 11


def test_rebuild_shuffles_order_lines_once(small, as_if_large):
    before_df = small.read_sales()
    shuffles = as_if_large()
    small.rebuild(AS_OF)
    assert shuffles == ["fact_orders"]
    assert_same_rows(small.read_sales(), before_df)


def test_cost_update_does_not_shuffle_existing_order_lines(
    spark, warehouse, raw, small, as_if_large
):
    updated_product = {
        "prd_key": "P1",
        "prd_cost": "7",
        "prd_launch_date": "2024-02-01",
    }
    updates_df = table(spark, "crm_prd_info", [updated_product])
    expected_df = merge_products(small, updates_df, AS_OF)
    shuffles = as_if_large()
    warehouse.run(raw, AS_OF)
    shuffles.clear()
    assert_same_rows(merge_products(warehouse, updates_df, AS_OF), expected_df)
    assert shuffles == []
    assert_same_lines(warehouse, small)


@pytest.mark.parametrize("cost", [7, None])
def test_cost_update_preserves_bucket_assignments(
    spark, warehouse, raw, as_if_large, cost
):
    def read_bucketed_facts():
        return warehouse.silver.current().read_in_buckets("fact_orders")

    as_if_large()
    warehouse.run(raw, AS_OF)
    before_df = read_bucketed_facts()
    updated_product = {
        "prd_key": "P1",
        "prd_cost": cost and str(cost),
        "prd_launch_date": "2024-02-01",
    }
    upsert_products(warehouse.silver, table(spark, "crm_prd_info", [updated_product]))
    after_df = read_bucketed_facts()

    assert buckets.BUCKET_COLUMN in after_df.columns
    assert_same_rows(
        *(df.drop("cost", LOAD_TIMESTAMP_COLUMN) for df in (after_df, before_df))
    )
    assert_same_rows(*(df.filter("prd_key <> 'P1'") for df in (after_df, before_df)))
    (updated_row,) = (
        after_df.filter("prd_key = 'P1'")
        .select("cost", LOAD_TIMESTAMP_COLUMN)
        .distinct()
        .collect()
    )
    assert updated_row.cost == cost
    assert updated_row[LOAD_TIMESTAMP_COLUMN] > before_df.first()[LOAD_TIMESTAMP_COLUMN]


def test_restart_shuffles_order_lines_once(warehouse, raw, as_if_large):
    def fail_before_fact_load(step):
        if (step.procedure_name, step.status) == ("load_fact_orders", "running"):
            raise RuntimeError

    shuffles = as_if_large()
    with pytest.raises(StepFailedError):
        warehouse.run(raw, AS_OF, on_step=fail_before_fact_load)
    assert warehouse.run(raw, AS_OF).mode == "setup"
    assert shuffles == ["fact_orders"]


@pytest.fixture
def writes(spark, configure, monkeypatch, as_if_large):
    """Return a list recording whether each month-partitioned write would sort a task's five years of rows."""
    write_strategies = []
    partitioned_writers = []
    original_partition_by = DataFrameWriter.partitionBy

    def partition_by_spy(writer, *columns):
        partitioned_writers.extend(writer for _ in columns)
        return original_partition_by(writer, *columns)

    def make_save_spy(original_save):
        def save_spy(writer, target):
            if writer in partitioned_writers:
                write_strategies.append(
                    "direct"
                    if int(spark.conf.get(MAX_FILE_WRITERS_KEY)) > 60
                    else "sorted"
                )
            original_save(writer, target)

        return save_spy

    as_if_large()
    configure(MAX_FILE_WRITERS_KEY, "0")
    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    for name in ("save", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, make_save_spy(getattr(DataFrameWriter, name))
        )
    return write_strategies


def test_refresh_writes_order_lines_without_sorting(spark, raw, small, writes):
    assert small.run(raw, AS_OF).mode == "refresh"
    assert writes == ["direct", "direct"]
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"


def test_rerun_without_sorting_is_idempotent(raw, small, writes):
    tables_before = small.read_all()
    small.run(raw, AS_OF)
    assert writes == ["direct", "direct"]
    assert (
        compare_loads(tables_before, small.read_all()).filter("unchanged").count() == 11
    )


def test_rebuild_repairs_order_lines_without_sorting(small, writes):
    small.gold.append(SALES_TABLE, small.read_sales())
    assert "gold_lines" in small.quick_checks().first().failed
    small.rebuild(AS_OF)
    assert writes == ["direct", "direct"]
    assert small.read_sales().count() == small.read_star().fact_orders.count()


def test_merge_writes_order_lines_without_sorting(
    spark, warehouse, data_dir, raw, writes
):
    deltas = [
        read_table(spark, data_dir, name)
        for name in ("crm_cust_delta", "crm_sales_delta")
    ]
    warehouse.run(raw, AS_OF)
    writes.clear()
    merge_deltas(warehouse, *deltas, AS_OF)
    assert writes == ["direct"] * 3


def test_restart_writes_order_lines_without_sorting(warehouse, raw, writes):
    def fail_before_silver_load(step):
        if (step.layer, step.status) == ("silver", "running"):
            raise RuntimeError

    with pytest.raises(StepFailedError):
        warehouse.run(raw, AS_OF, on_step=fail_before_silver_load)
    assert warehouse.run(raw, AS_OF).mode == "setup"
    assert writes == ["direct", "direct"]
