import json
from uuid import uuid4

import pytest
from pyspark import TaskContext

from tests.building import sales, sources
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    expected_inventory,
    collect_sorted,
)
from tests.shop import AS_OF, CLEAN_TABLES, DIRTY_TABLES
from tillhouse.plans.fact_changes import month_key
from tillhouse.plans.quarantine import CUSTOMER_QUARANTINE, PRODUCT_QUARANTINE
from tillhouse.plans.queries import warehouse_first_run
from tillhouse.plans.run_log import RUN_LOG_TABLE, RunLog, StepFailedError, read_run_log
from tillhouse.plans.silver import (
    PRODUCTS,
    KeyViolationError,
    load_dimension,
    load_star_schema,
)
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.run_history import summarise_runs
from tillhouse.sources.schemas import LOAD_TIMESTAMP_COLUMN, SILVER_SCHEMAS
from tillhouse.sql_definitions import get_sql

BRONZE_QUERIES = {
    "crm_cust_info": "bronze_crm_customers",
    "crm_prd_info": "bronze_crm_products",
    "crm_sales_details": "bronze_crm_sales",
    "erp_cust_info": "bronze_erp_birthdates",
    "erp_locations": "bronze_erp_locations",
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    warehouse.run(sources(spark, **DIRTY_TABLES), AS_OF)
    return warehouse


def test_run_from_csv_exports_matches_sql_totals(spark, small_dir):
    connection = connect_duckdb(small_dir)
    for table, query in BRONZE_QUERIES.items():
        connection.execute(f"CREATE OR REPLACE VIEW {table} AS {get_sql(query)}")
    expected = [row[:-1] for row in expected_inventory(connection)]
    assert_same_rows(warehouse_first_run(spark, small_dir), expected)


def test_shared_customer_id_fans_out_and_unmatched_lines_have_blank_attributes(loaded):
    columns = [
        "order_id",
        "cust_key",
        "customer_name",
        "province",
        "age_group",
        "price_tier",
    ]
    assert collect_sorted(loaded.read_gold().sales_analytics.select(columns)) == [
        (1, "A", "Ash", "NO", "Unknown", "Budget"),
        (2, "B", "Bay", "SO", "Unknown", "Budget"),
        (2, "C", "Shares an id", None, "Unknown", "Budget"),
        (3, None, "", None, None, None),
    ]


def test_missing_keys_and_conflicting_erp_rows_are_quarantined(loaded):
    rejected = collect_sorted(loaded.silver.read(CUSTOMER_QUARANTINE))
    assert [
        (table, reason, json.loads(row)["cust_key"]) for table, reason, row in rejected
    ] == [
        ("crm_cust_info", "missing_key", " "),
        ("erp_cust_info", "conflicting_values", "A"),
        ("erp_cust_info", "conflicting_values", "a"),
    ]
    assert loaded.silver.read(PRODUCT_QUARANTINE).count() == 1


def test_silver_tables_match_declared_schemas_and_share_load_timestamp(loaded):
    tables = loaded.read_star()._asdict()
    assert {name: df.schema for name, df in tables.items()} == SILVER_SCHEMAS
    timestamps = {
        ts
        for df in tables.values()
        for (ts,) in collect_sorted(df.select(LOAD_TIMESTAMP_COLUMN))
    }
    assert len(timestamps) == 1 and None not in timestamps


def test_run_log_records_row_count_for_every_table(loaded):
    log = loaded.ops.read(RUN_LOG_TABLE)
    assert log.filter("status <> 'succeeded' OR NOT ended_at >= started_at").isEmpty()
    logged_counts = log.dropna(subset="row_count").select(
        "layer", "procedure_name", "row_count"
    )
    table_counts = loaded.inventory().selectExpr(
        "layer", "'load_' || object_name", "row_count"
    )
    assert_same_rows(logged_counts, table_counts)


def test_interrupted_run_is_reported_as_unfinished(warehouse):
    interrupted = RunLog(warehouse.ops)
    interrupted.announce("bronze")
    interrupted.announce("silver")
    with RunLog(warehouse.ops) as completed:
        completed.announce("bronze")
        completed.run("bronze", {"load": lambda: 1})
    runs = summarise_runs(read_run_log(warehouse.ops)).select(
        "run_id", "outcome", "stopped_at_step"
    )
    expected = [
        (interrupted.run_id, "unfinished", "load_silver"),
        (completed.run_id, "succeeded", None),
    ]
    assert_same_rows(runs, expected)


def test_catalog_tables_reflect_latest_run_and_are_isolated_per_warehouse(
    spark, loaded, tmp_path
):
    def query_total_units(name):
        return spark.sql(f"SELECT sum(qty) FROM {name}_gold.sales_analytics").first()[0]

    name = f"shop_{uuid4().hex}"
    Warehouse(spark, tmp_path / "shop", name).run(sources(spark), AS_OF)
    assert (query_total_units(name), query_total_units(loaded.name)) == (None, 9)
    Warehouse(spark, tmp_path / "shop").run(sources(spark, **CLEAN_TABLES), AS_OF)
    assert (query_total_units(name), query_total_units(loaded.name)) == (5, 9)
    assert (
        spark.table(f"{name}_silver.fact_orders").schema
        == SILVER_SCHEMAS["fact_orders"]
    )
    assert (
        spark.table(f"{name}_ops.{RUN_LOG_TABLE}").select("run_id").distinct().count()
        == 2
    )
    with pytest.raises(ValueError, match="is not that of"):
        Warehouse(spark, tmp_path / "other", name).run(sources(spark), AS_OF)


def test_read_sales_for_one_year_prunes_unneeded_partitions(spark, warehouse):
    lines = sales(
        spark, [{}, *({"order_date": f"{year}-06-01"} for year in range(2015, 2025))]
    )
    with warehouse.gold.draft() as draft:
        draft.replace("sales_analytics", lines, month_key("order_date"))
        draft.publish()
    order_dates = collect_sorted(warehouse.read_sales(2021).select("order_date"))
    assert [day.year for (day,) in order_dates] == [2015, 2020, 2021, 2024]
    assert warehouse.read_sales().count() == 11


def test_failed_layer_is_not_published_and_next_run_recovers(spark, warehouse, loaded):
    def fail_on_fact_load(step):
        if (step.procedure_name, step.status) == ("load_fact_orders", "running"):
            raise OSError("disk full")

    with pytest.raises(StepFailedError, match="silver step load_fact_orders failed"):
        warehouse.run(sources(spark, **DIRTY_TABLES), AS_OF, on_step=fail_on_fact_load)
    assert all(table.isEmpty() for table in warehouse.read_star())
    assert warehouse.gold.current().tables == []

    report = warehouse.run(sources(spark, **DIRTY_TABLES), AS_OF)
    assert (report.mode, warehouse.run_mode()) == ("setup", "refresh")
    assert_same_rows(warehouse.inventory(), loaded.inventory())
    (failure,) = warehouse.ops.read(RUN_LOG_TABLE).filter("status = 'failed'").collect()
    assert (
        failure.error_message == "OSError: disk full"
        and failure.run_id != report.run_id
    )


def test_write_task_retries_do_not_duplicate_rows_or_inflate_counts(
    spark, warehouse, loaded
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    raw = sources(spark, **DIRTY_TABLES)
    lines = raw.crm_sales_details.mapInArrow(
        fail_on_first_attempt, raw.crm_sales_details.schema
    )
    report = warehouse.run(raw._replace(crm_sales_details=lines), AS_OF)
    logged_counts = {step.procedure_name: step.row_count for step in report.steps}
    assert logged_counts["load_crm_sales_details"] == len(
        DIRTY_TABLES["crm_sales_details"]
    )
    assert_same_rows(warehouse.inventory(), loaded.inventory())


def test_strict_load_accepts_valid_keys_and_preserves_tables_on_violation(
    spark, warehouse
):
    log = RunLog(warehouse.ops)
    load_star_schema(warehouse.silver, sources(spark, **CLEAN_TABLES), log, strict=True)
    with pytest.raises(StepFailedError) as exc_info:
        load_star_schema(
            warehouse.silver, sources(spark, **DIRTY_TABLES), log, strict=True
        )
    assert exc_info.value.__cause__.breaches == {"dim_customer": 3, "dim_product": 1}
    assert [table.count() for table in warehouse.read_star()] == [2, 1, 2]


def test_dimension_with_duplicate_key_is_not_published(spark, warehouse):
    duplicated = PRODUCTS._replace(
        rows=lambda raw: PRODUCTS.rows(raw).union(PRODUCTS.rows(raw))
    )
    with pytest.raises(KeyViolationError, match="1 in dim_product"):
        load_dimension(warehouse.silver, sources(spark, **CLEAN_TABLES), duplicated)
    assert warehouse.silver.current().tables == []
