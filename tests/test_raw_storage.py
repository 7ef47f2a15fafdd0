"""Test the Parquet encoding of order lines in the bronze layer. All orders are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.building import write_data_dir
from tests.comparing import assert_same_rows
from tests.shop import CLEAN_TABLES, make_order_line
from tillhouse.plans.bronze import load_sources
from tillhouse.plans.run_log import RunLog
from tillhouse.sources.extracts import read_sources


def test_order_level_columns_are_not_dictionary_encoded(spark, tmp_path, warehouse):
    orders = [
        make_order_line(
            n, n, "2021-03-01", ord_number=f"N{n}", ship_date=f"2021-03-{n:02d}"
        )
        for n in range(1, 29)
    ]
    lines = [order | {"qty": qty} for order in orders for qty in (1, 2, 3)]
    raw = read_sources(
        spark,
        write_data_dir(tmp_path / "data", CLEAN_TABLES | {"crm_sales_details": lines}),
    )
    load_sources(warehouse.bronze, raw, RunLog(warehouse.ops))

    (folder,) = warehouse.bronze.current().paths("crm_sales_details")
    (file,) = Path(folder).glob("*.parquet")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    dictionary_cols = {
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    }
    assert dictionary_cols == {"prd_key", "qty", "unit_price"}
    assert_same_rows(warehouse.read_sources().crm_sales_details, raw.crm_sales_details)
