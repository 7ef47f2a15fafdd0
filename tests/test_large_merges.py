"""Tests that merges skip needless work on a large customer dimension. Customers are synthetic."""

import pytest

from tests.building import write_data_dir, sources, table
from tests.comparing import collect_sorted, get_shuffle_columns
from tests.shop import AS_OF, CLEAN_TABLES, make_customer, make_order_line
from tillhouse.incremental.dimensions import upsert_customers
from tillhouse.incremental.nightly import merge_deltas
from tillhouse.operators.sizing import BROADCAST_LIMIT_KEY, input_bytes
from tillhouse.plans.silver import CUSTOMERS, load_dimension
from tillhouse.sources.extracts import read_table
from tillhouse.sources.layers import Draft

RENAMED_CUSTOMER = make_customer("B", 2, "2024-09-01", "Birch")


@pytest.mark.parametrize("keys_fit", [True, False])
def test_existing_customers_are_shuffled_only_when_keys_exceed_broadcast_limit(
    spark, tmp_path, configure, monkeypatch, warehouse, keys_fit
):
    raw = sources(spark, **CLEAN_TABLES)
    shuffled_columns = set()
    original_replace = Draft.replace
    load_dimension(warehouse.silver, raw, CUSTOMERS)
    records = [
        RENAMED_CUSTOMER,
        RENAMED_CUSTOMER,
        make_customer("A", 1, None, "Stale"),
        make_customer("C", 3, None, "Cedar"),
    ]
    data_dir = write_data_dir(tmp_path / "data", {"crm_cust_delta": records})
    delta_df = read_table(spark, data_dir, "crm_cust_delta")

    def replace_spy(draft, name, df):
        shuffled_columns.update(*get_shuffle_columns(df))
        return original_replace(draft, name, df)

    monkeypatch.setattr(Draft, "replace", replace_spy)
    configure("spark.sql.autoBroadcastJoinThreshold", "0")
    configure(BROADCAST_LIMIT_KEY, str(input_bytes(delta_df) - 1 if keys_fit else 0))
    upsert_customers(warehouse.silver, delta_df, raw.erp_cust_info, raw.erp_locations)

    assert ("email" not in shuffled_columns) == keys_fit
    names_df = warehouse.silver.read("dim_customer").select("cust_key", "last_name")
    assert collect_sorted(names_df) == [("A", "Ash"), ("B", "Birch"), ("C", "Cedar")]


@pytest.mark.parametrize(
    ("days", "comparisons"), [(["2021-03-02", "2022-03-02"], 0), (["2021-03-02"], 1)]
)
def test_customers_are_compared_only_when_a_partition_rewrite_can_be_skipped(
    spark, monkeypatch, warehouse, days, comparisons
):
    warehouse.run(sources(spark, **CLEAN_TABLES), AS_OF)
    late_lines = [
        make_order_line(order_id, 1, day, exported_at="2024-09-02")
        for order_id, day in enumerate(days, 10)
    ]
    orders_df = table(spark, "crm_sales_delta", late_lines)
    subtract_calls = []
    original_subtract = type(orders_df).subtract

    def subtract_spy(new_df, old_df):
        subtract_calls.append(new_df)
        return original_subtract(new_df, old_df)

    monkeypatch.setattr(type(orders_df), "subtract", subtract_spy)
    merge_deltas(
        warehouse, table(spark, "crm_cust_delta", [RENAMED_CUSTOMER]), orders_df, AS_OF
    )

    assert len(subtract_calls) == comparisons
    name_counts_df = warehouse.read_sales().groupBy("customer_name").count()
    assert collect_sorted(name_counts_df) == [("Ash", 1 + len(days)), ("Birch", 1)]
