"""Check queries against hand-calculated results for a synthetic three-customer dataset."""

from datetime import date, datetime

import pytest

from tests.building import write_data_dir
from tests.comparing import collect_sorted
from tests.shop import CLEAN_TABLES, make_customer, make_order_line
from tillhouse.catalogue import QUERIES


def march(day):
    return date(2024, 3, day)


def exported(day):
    return {"exported_at": f"2024-09-0{day}"}


def make_log_entry(day, row_count, status="succeeded"):
    step = {
        "layer": "bronze",
        "procedure_name": "load",
        "status": status,
        "row_count": row_count,
    }
    return {
        **step,
        "run_id": f"run {day}",
        "started_at": march(day),
        "created_at": march(day),
    }


SHOP = CLEAN_TABLES | {
    "etl_run_log": [
        make_log_entry(1, 200),
        make_log_entry(1, 200),
        make_log_entry(2, 5, "failed"),
        make_log_entry(3, 100),
    ],
    "crm_cust_info": [
        make_customer("A", 5, "2018-01-01"),
        make_customer("A", 1, "2024-01-01"),
        make_customer("B", 2, "2021-01-01"),
        make_customer("C", 2, "2021-01-01"),
        make_customer(None, 6, None),
    ],
    "crm_cust_delta": [make_customer("L", 7, None) | exported(1)],
    "crm_sales_details": [
        make_order_line(
            1, 1, march(1), price=100, ship_date=march(2), due_date=march(5)
        ),
        make_order_line(
            2,
            2,
            march(1),
            price=20,
            ship_date=march(4),
            due_date=march(3),
            status="Returned",
        ),
        make_order_line(3, 5, march(2), price=7, due_date=march(9)),
        *(
            make_order_line(4, cust_id, march(2), price=1, status=" cancelled")
            for cust_id in (6, 7, 8, 8)
        ),
    ],
    "crm_sales_delta": [
        make_order_line(1, 1, march(1), price=90) | exported(1),
        make_order_line(8, 1, "2024-08-31", price=5) | exported(1),
        *[make_order_line(8, 1, "2024-08-31", price=5) | exported(2)] * 2,
        make_order_line(9, 1, march(9), price=3) | exported(2),
    ],
}


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    data_dir = write_data_dir(tmp_path_factory.mktemp("shop"), SHOP)
    return lambda name, *columns: collect_sorted(
        QUERIES[name](spark, data_dir).select(*columns or "*")
    )


def test_net_sales_reconcile_to_reported_sales_including_shared_id_fan_out(answer):
    assert answer("post_run_quick_checks", "total_sales") == [(151,)]
    assert answer("net_sales_by_category") == [(2024, None, 151, 4, 40, 107, 44 / 151)]


def test_shipping_punctuality_distinguishes_on_time_late_and_overdue_lines(answer):
    assert answer("monthly_shipping_punctuality") == [
        (march(1), None, 3, 2, 1, 1, 0.5, 2.0)
    ]


def test_unshipped_line_remains_in_backlog(answer):
    backlog = answer("daily_open_backlog", "calendar_date", "open_lines", "open_sales")
    assert backlog == [(march(1), 2, 120), (march(2), 2, 27), (march(4), 1, 7)]


def test_new_crm_record_resets_current_segment_but_not_segment_at_order_time(answer):
    assert answer("segment_sales_when_ordered") == [
        (2024, "New", "Loyal", 1, 100),
        (2024, "Regular", "Regular", 2, 40),
    ]


def test_orphan_customer_ids_are_classified_by_cause(answer):
    assert answer("dq_orphan_causes") == [
        (5, "superseded_record", 1, 7),
        (6, "keyless_record", 1, 1),
        (7, "late_record", 1, 1),
        (8, "no_record", 2, 2),
    ]


def test_each_export_is_compared_with_previous_export(answer):
    assert answer("nightly_export_changes") == [
        (datetime(2024, 9, 1), 1, 0, 1, 1, -5),
        (datetime(2024, 9, 2), 0, 1, 1, 2, 8),
    ]


def test_grain_check_flags_only_order_with_multiple_customers_and_duplicate_line(
    answer,
):
    assert answer("dq_order_grain") == [(4, 4, 1, 3, 1, 0)]


def test_coverage_check_reports_customers_with_missing_erp_records(answer):
    assert answer("dq_crm_erp_coverage") == [
        ("B", True, "absent", "ok", 1, 20),
        ("C", True, "absent", "absent", 1, 20),
    ]


def test_slicers_list_values_from_sales_lines_with_nulls_first(answer):
    options = answer("slicer_values", "slicer", "list_position", "slicer_value")
    assert [value for slicer, _, value in options if slicer == "province"] == [
        None,
        "NO",
        "SO",
    ]
    assert [value for slicer, _, value in options if slicer == "year"] == ["2024"]


def test_order_and_birth_calendars_cover_full_years(answer):
    days = answer("padded_calendars", "calendar_name", "calendar_year")
    assert days == [("birth", 1990)] * 365 + [("order", 2024)] * 366


def test_product_aging_counts_idle_days_since_last_sale(answer):
    assert answer("product_aging") == [("P1", None, True, None, march(2), 213, 8)]


def test_margin_pressure_counts_lines_sold_below_cost(answer):
    assert answer("sku_margin_pressure") == [
        ("P1", 2024, 151, 103 / 151, 151 / 96, 4, None)
    ]


def test_segment_migration_reports_age_group_and_segment_changes_at_year_rollover(
    answer,
):
    assert answer("customer_segment_migration") == [
        ("New", "New", "25-34", "35-44", 1, 100),
        ("Regular", "Loyal", "Unknown", "Unknown", 2, 40),
    ]


def test_row_count_drift_is_relative_to_last_successful_load(answer):
    drift = answer(
        "run_log_row_drift", "run_id", "previous_row_count", "relative_change"
    )
    assert drift == [("run 1", None, None), ("run 3", 200, -0.5)]
