"""Test that streaming output is independent of batch boundaries, arrival order and restarts."""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import generate_edge_case_tables
from tests.building import add_parquet_file, write_data_dir, make_df, sources
from tests.comparing import assert_matches_sql, connect_duckdb, collect_sorted
from tests.shop import CLEAN_TABLES
from tillhouse.catalogue import QUERIES
from tillhouse.plans.bronze import load_sources
from tillhouse.plans.run_log import RunLog
from tillhouse.sources.layers import Draft
from tillhouse.sql_definitions import get_sql
from tillhouse.streaming import sinks

STREAMED_TABLES = {
    "stream_export_ingest": "export_lines",
    "stream_sales_enrichment": "crm_sales_details",
    "stream_daily_channel_sales": "crm_sales_details",
    "stream_latest_customer": "crm_cust_info",
    "stream_order_totals": "crm_sales_delta",
}


@pytest.mark.parametrize(("name", "streamed"), STREAMED_TABLES.items())
def test_stream_writes_exactly_once_after_crash_between_publish_and_checkpoint(
    spark, tmp_path, monkeypatch, name, streamed
):
    tables = generate_edge_case_tables()
    rows = tables.pop(streamed)
    Random(1).shuffle(rows)
    folder = tmp_path / "data"
    data_dir = write_data_dir(folder, tables)
    original_publish = Draft.publish

    def publish_and_crash(draft):
        original_publish(draft)
        raise OSError("lost before the checkpoint was written")

    def ingest_batch(batch_index):
        add_parquet_file(folder, streamed, rows[batch_index::3])
        return QUERIES[name](spark, data_dir, str(tmp_path / "warehouse"))

    ingest_batch(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Draft, "publish", publish_and_crash)
        ingest_batch(1)
    assert_matches_sql(ingest_batch(2), connect_duckdb(data_dir), get_sql(name))


def test_stream_ingest_appends_to_full_load(spark, warehouse, tmp_path):
    load_sources(
        warehouse.bronze, sources(spark, **CLEAN_TABLES), RunLog(warehouse.ops)
    )
    line = {
        "source_table": "erp_cust_info",
        "file_name": "new.csv",
        "line_no": 2,
        "raw_line": "B,",
    }
    data_dir = write_data_dir(tmp_path / "data", {"export_lines": [line]})
    report = QUERIES["stream_export_ingest"](spark, data_dir, warehouse.path)
    assert collect_sorted(report) == [("erp_cust_info", "new.csv", 1, 0, 0, 0)]
    assert collect_sorted(
        warehouse.read_sources().erp_cust_info.select("cust_key")
    ) == [("A",), ("B",)]


def test_keyed_table_returns_latest_upsert_before_and_after_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_APPENDED_FOLDERS", 4)
    scores = sinks.KeyedTable("scores", ["player"])
    expected = {}
    for batch in ({1: 9, 2: 9}, {2: 8}, {2: None, 3: 7}, {1: 6}, {3: 5}):
        with warehouse.silver.draft() as draft:
            scores.upsert(draft, make_df(spark, "player int, score int", batch.items()))
            draft.publish()
        expected |= batch
        assert collect_sorted(scores.read(warehouse.silver.current())) == sorted(
            expected.items()
        )
    assert len(warehouse.silver.current().paths("scores")) == 2
