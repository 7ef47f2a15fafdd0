"""Tests for quarantining conflicts in ERP tables too large to broadcast. Addresses are synthetic."""

from pyspark.sql.functions import get_json_object

from tests.building import write_data_dir
from tests.comparing import collect_sorted, get_shuffle_columns
from tests.shop import CLEAN_TABLES
from tillhouse.operators.sizing import BROADCAST_LIMIT_KEY, input_bytes
from tillhouse.plans.quarantine import CUSTOMER_QUARANTINE
from tillhouse.plans.silver import CUSTOMERS, load_dimension
from tillhouse.sources.extracts import read_sources
from tillhouse.sources.layers import Draft


def test_quarantining_few_conflicts_does_not_shuffle_addresses(
    spark, tmp_path, configure, monkeypatch, warehouse
):
    extra_locations = [
        (" a", "WE"),
        (" a", "WE"),
        ("B", "so"),
        (None, "EA"),
        (None, "WE"),
    ]
    locations = CLEAN_TABLES["erp_locations"] + [
        {"cust_key": k, "province": p} for k, p in extra_locations
    ]
    raw = read_sources(
        spark,
        write_data_dir(tmp_path / "data", CLEAN_TABLES | {"erp_locations": locations}),
    )
    shuffled_columns = set()
    original_replace = Draft.replace

    def replace_spy(draft, name, df):
        if name == CUSTOMER_QUARANTINE:
            shuffled_columns.update(*get_shuffle_columns(df))
        return original_replace(draft, name, df)

    monkeypatch.setattr(Draft, "replace", replace_spy)
    configure("spark.sql.autoBroadcastJoinThreshold", "0")
    configure(BROADCAST_LIMIT_KEY, str(input_bytes(raw.erp_locations) - 1))
    load_dimension(warehouse.silver, raw, CUSTOMERS)

    assert "_key" in shuffled_columns and "street_address" not in shuffled_columns
    quarantined_df = warehouse.silver.read(CUSTOMER_QUARANTINE)
    provinces_df = quarantined_df.select(get_json_object("record", "$.province"))
    assert collect_sorted(provinces_df) == [("NO",), ("WE",), ("WE",)]
