"""Tests for loading plain CSV files into bronze. All data, including malformed lines, is synthetic."""

import gzip
from datetime import date
from decimal import Decimal

import pytest

from tests.building import table
from tests.comparing import assert_same_rows, collect_sorted
from tillhouse.plans.bronze import QUARANTINE_TABLE, CsvExports, load_exports
from tillhouse.plans.run_log import RunLog, StepFailedError
from tillhouse.sources.csv_exports import restore_exports

HEADER = "cust_key,birthdate\n"


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    (export_dir / "erp").mkdir(parents=True)
    return export_dir


def load(warehouse, export_dir, source_table="erp_cust_info"):
    """Load the exports and return (data lines, bad lines, rows loaded, status) by file name."""
    with RunLog(warehouse.ops) as log:
        report = load_exports(
            warehouse.bronze, CsvExports(str(export_dir), [source_table]), log
        )
    return {name: tuple(stats) for _, name, *stats, _ in collect_sorted(report)}


def test_quotes_and_backslashes_are_preserved(warehouse, exports):
    lines = ["\ufeffheader", r'1,P1,55\" Screen,"Video, ,5,10.5,2021-06-29,', ""]
    (exports / "crm_prd_info.csv").write_bytes("\r\n".join(lines).encode())
    load(warehouse, exports, "crm_prd_info")
    string_fields = ("P1", r"55\" Screen", '"Video', " ")
    expected = (
        1,
        *string_fields,
        Decimal(5),
        Decimal("10.5"),
        date(2021, 6, 29),
        None,
        "crm_prd_info.csv",
    )
    assert collect_sorted(warehouse.bronze.read("crm_prd_info")) == [expected]


def test_bad_lines_are_quarantined_with_first_failure_reason(warehouse, exports):
    reasons = {
        "": "field_count",
        '"K,1",2000-01-01': "field_count",
        "cust_key,birthdate": "bad_value",
        "K1,2001-02-29": "bad_value",
        "K1, 2000-01-01": "bad_value",
        "K" * 36 + ",never": "bad_value",
        "K" * 36 + ",": "too_long",
    }
    (exports / "erp_cust_info.csv").write_text(HEADER + "\n".join([*reasons, ","]))
    assert load(warehouse, exports) == {"erp_cust_info.csv": (8, 7, 1, "loaded")}
    assert (
        dict(
            collect_sorted(
                warehouse.bronze.read(QUARANTINE_TABLE).select("line_text", "reason")
            )
        )
        == reasons
    )
    assert collect_sorted(warehouse.bronze.read("erp_cust_info")) == [
        (None, None, "erp_cust_info.csv")
    ]


def test_only_files_over_error_threshold_are_rejected(warehouse, exports):
    (exports / "erp_cust_info_a.csv").write_text(HEADER + "A,\n" + "bad\n" * 10)
    (exports / "erp" / "erp_cust_info_b.csv").write_text(HEADER + "B,\n" + "bad\n" * 11)
    (exports / "erp_cust_info_c.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}C,\nC,\n".encode())
    )
    (exports / "erp_cust_info_d.csv").write_text(HEADER)
    assert load(warehouse, exports) == {
        "erp_cust_info_a.csv": (11, 10, 1, "loaded"),
        "erp_cust_info_b.csv": (12, 11, 0, "refused"),
        "erp_cust_info_c.csv.gz": (2, 0, 2, "loaded"),
        "erp_cust_info_d.csv": (0, 0, 0, "loaded"),
    }
    assert [
        key for key, *_ in collect_sorted(warehouse.bronze.read("erp_cust_info"))
    ] == ["A", "C", "C"]


def test_file_split_across_partitions_skips_only_header_line(
    configure, warehouse, exports
):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    (exports / "erp_cust_info.csv").write_text("K1,2000-01-01\n" * 500)
    assert load(warehouse, exports) == {"erp_cust_info.csv": (499, 0, 499, "loaded")}
    assert warehouse.bronze.read("erp_cust_info").count() == 499


def test_reloading_one_table_preserves_quarantined_rows_of_other_tables(
    warehouse, exports
):
    (exports / "erp_cust_info.csv").write_text(HEADER + "bad birthdate\n")
    (exports / "erp_locations.csv").write_text("header\nbad address\n")
    load(warehouse, exports)
    load(warehouse, exports, "erp_locations")
    assert load(warehouse, exports) == {"erp_cust_info.csv": (1, 1, 0, "loaded")}
    quarantined = collect_sorted(
        warehouse.bronze.read(QUARANTINE_TABLE).select("line_text")
    )
    assert quarantined == [("bad address",), ("bad birthdate",)]


def test_missing_export_does_not_truncate_table(warehouse, exports):
    (exports / "erp_cust_info.csv").write_text(HEADER + "A,\n")
    load(warehouse, exports)
    with pytest.raises(StepFailedError, match="no export of erp_cust_info"):
        load(warehouse, exports / "erp")
    assert warehouse.bronze.read("erp_cust_info").count() == 1


def test_archived_export_restored_as_part_files_loads_as_one_file(
    spark, warehouse, tmp_path
):
    keys = [f"\ufeffK{i}" for i in range(100)]
    lines = ["title", *(f"{key}," for key in keys), "bad"]
    export = {"source_table": "erp_cust_info", "file_name": "long.csv"}
    rows = [
        {**export, "line_no": line_no, "raw_line": line}
        for line_no, line in enumerate(lines, 1)
    ]
    restored_dir = tmp_path / "restored"
    restore_exports(
        table(spark, "export_lines", reversed(rows)),
        str(restored_dir),
        lines_per_run=10,
    )
    assert len(list(restored_dir.rglob("*.txt"))) == 8
    assert load(warehouse, restored_dir) == {"long.csv": (101, 1, 100, "loaded")}
    expected = [(key, None, "long.csv") for key in keys]
    assert_same_rows(warehouse.bronze.read("erp_cust_info"), expected)


def test_empty_and_skipped_files_are_reported_and_do_not_truncate_table(
    warehouse, exports
):
    (exports / "erp/old").mkdir()
    (exports / "erp_cust_info_1.csv").touch()
    with pytest.raises(StepFailedError, match="holds no export"):
        load(warehouse, exports)
    for name in (
        "erp_cust_info_2.CSV",
        "erp_cust_info.txt",
        "erp/old/erp_cust_info.csv",
    ):
        (exports / name).write_text(f"{HEADER}K1,2000-01-01")
    assert load(warehouse, exports) == {
        "erp_cust_info_1.csv": (0, 0, 0, "empty"),
        "erp_cust_info_2.CSV": (1, 0, 1, "loaded"),
        "erp_cust_info.txt": (0, 0, 0, "skipped"),
        "erp/old/erp_cust_info.csv": (0, 0, 0, "skipped"),
    }
