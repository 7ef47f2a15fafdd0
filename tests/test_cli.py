"""End-to-end CLI tests, from CSV files to reports. All exports are synthetic."""

from pathlib import Path

import pytest

from tests.building import write_data_dir
from tests.comparing import collect_sorted
from tests.shop import CLEAN_TABLES, DIRTY_TABLES, make_order_line
from tillhouse.cli import main
from tillhouse.plans.run_log import RUN_LOG_TABLE
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.gate import CHECK_RESULTS_TABLE
from tillhouse.sources.schemas import SOURCE_SCHEMAS


@pytest.fixture(scope="module")
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture(scope="module")
def loaded(run, tmp_path_factory):
    exports = tmp_path_factory.mktemp("exports")
    target = tmp_path_factory.mktemp("warehouse")
    for table, rows in CLEAN_TABLES.items():
        columns = SOURCE_SCHEMAS[table].names
        lines = [
            columns,
            *([str(row.get(name, "")) for name in columns] for row in rows),
        ]
        (exports / f"{table}.csv").write_text("\n".join(map(",".join, lines)))
    assert (
        run("load", target, "--csv", exports, "--as-of", "2024-10-01", "--strict") == 0
    )
    return target


@pytest.fixture
def answer(spark, run, tmp_path):
    """Provide a function that runs a CLI command and returns its exit code and output DataFrame."""

    def run_and_read_output(*args):
        output = tmp_path / "answer"
        return run(*args, "--output", output), spark.read.parquet(str(output))

    return run_and_read_output


def test_report_applies_grouping_filters_and_having(answer, loaded):
    report_args = (
        "--by order_year province --measures total_sales --segments New Loyal".split()
    )
    _, groups = answer("report", loaded, *report_args, "--having", "total_sales > 20")
    assert collect_sorted(groups) == [(2022, "SO", 30)]


def test_page_reads_from_stored_gold_tables(answer, loaded):
    _, page = answer("page", loaded, "executive", "--year", 2022)
    assert collect_sorted(
        page.filter("measure = 'yoy_growth'").select("measure_value")
    ) == [(0.5,)]


def test_clean_load_passes_quality_gate_and_records_run_id(spark, run, loaded):
    assert run("check", loaded) == 0
    ops = Warehouse(spark, loaded).ops
    results = (
        ops.read(CHECK_RESULTS_TABLE)
        .filter("release_ok")
        .join(ops.read(RUN_LOG_TABLE), "run_id", "semi")
    )
    assert results.count() == 10


def test_metric_outside_thresholds_fails_quality_gate(answer, loaded, tmp_path):
    rule = {"rule_id": 1, "metric": "total_sales", "min_value": 50.01}
    thresholds_path = (
        write_data_dir(tmp_path, {"kpi_thresholds": [rule]}) + "/kpi_thresholds.parquet"
    )
    exit_code, checks = answer("check", loaded, "--thresholds", thresholds_path)
    assert exit_code == 1
    assert collect_sorted(checks.filter("status = 'fail'")) == [
        ("kpi_bands", 1, "fail", False)
    ]


def test_status_and_export_list_stored_tables(run, loaded, tmp_path, capsys):
    assert run("status", loaded) == 0
    assert "fact_orders" in capsys.readouterr().out
    assert run("export", loaded, tmp_path) == 0
    assert f"order_calendar {tmp_path}/order_calendar\n" in capsys.readouterr().out


def test_failed_load_reports_failing_step(run, tmp_path, capsys):
    extracts = write_data_dir(tmp_path / "extracts", DIRTY_TABLES)
    assert run("load", tmp_path / "warehouse", "--parquet", extracts, "--strict") == 1
    assert "silver step check_source_keys failed" in capsys.readouterr().err


def test_load_failing_quality_gate_leaves_gold_unchanged(spark, run, tmp_path, capsys):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    invalid_tables = CLEAN_TABLES | {
        "crm_sales_details": [make_order_line(1, 1, "2021-03-01", qty=0)]
    }
    good_dir = write_data_dir(tmp_path / "good", CLEAN_TABLES)
    bad_dir = write_data_dir(tmp_path / "bad", invalid_tables)
    assert run("load", warehouse.path, "--parquet", good_dir, "--gate") == 0
    assert run("load", warehouse.path, "--parquet", bad_dir, "--gate") == 1
    assert "must not be released: sales_values (1)" in capsys.readouterr().err
    assert collect_sorted(warehouse.read_sales().select("qty")) == [(2,), (3,)]
    assert (
        warehouse.ops.read(CHECK_RESULTS_TABLE)
        .select("run_id", "release_ok")
        .distinct()
        .count()
        == 2
    )


def test_reports_include_merged_deltas(run, answer, tmp_path):
    order = make_order_line(3, 1, "2024-09-01", exported_at="2024-09-02")
    extracts = write_data_dir(
        tmp_path, CLEAN_TABLES | {"crm_cust_delta": [], "crm_sales_delta": [order]}
    )
    target = tmp_path / "warehouse"
    assert (
        run("load", target, "--parquet", extracts)
        == run("merge", target, extracts)
        == 0
    )
    assert collect_sorted(
        answer("report", target, "--measures", "total_orders")[1]
    ) == [(3,)]


def test_audit_reports_modified_table_and_passes_after_rebuild(
    spark, run, tmp_path, capsys
):
    extracts = write_data_dir(tmp_path, CLEAN_TABLES)
    target = tmp_path / "warehouse"
    assert run("load", target, "--parquet", extracts) == run("audit", target) == 0
    silver = Warehouse(spark, target).silver
    silver.replace("dim_customer", silver.read("dim_customer").limit(1))
    assert run("audit", target) == 1
    assert "changed since the last run: silver_customers\n" in capsys.readouterr().err
    assert run("rebuild", target) == run("audit", target) == 0


def test_named_report_reads_from_stored_gold_tables(answer, loaded):
    _, provinces = answer("show", loaded, "sales_by_province")
    assert collect_sorted(provinces) == [(2021, "NO", 20, 1), (2022, "SO", 30, 1)]


def test_named_query_returns_expected_rows(answer, tmp_path):
    _, provinces = answer(
        "query", "sales_by_province", write_data_dir(tmp_path, CLEAN_TABLES)
    )
    assert collect_sorted(provinces) == [(2021, "NO", 20, 1), (2022, "SO", 30, 1)]


def test_named_query_accepts_only_supported_options(spark, run, tmp_path):
    extracts = write_data_dir(tmp_path, CLEAN_TABLES)
    target = tmp_path / "warehouse"
    options = "--target", target, "--as-of", "2030-01-01"
    assert run("query", "gold_dim_customer_info", extracts, *options) == 0
    stored = Warehouse(spark, target).gold.read("dim_customer_info")
    assert collect_sorted(stored.select("cust_key", "customer_age")) == [
        ("A", 40),
        ("B", None),
    ]
    with pytest.raises(SystemExit):
        run("query", "order_calendar", extracts, *options)


def test_named_query_docs_are_up_to_date(run, capsys):
    assert run("queries") == 0
    assert (
        capsys.readouterr().out
        == (Path(__file__).parents[1] / "docs/queries.md").read_text()
    )
