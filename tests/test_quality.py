from datetime import date, timedelta

from tests.building import make_df, table
from tests.comparing import collect_sorted
from tests.shop import make_order_line
from tillhouse.quality.plausibility import find_price_outliers, find_excess_returns
from tillhouse.quality.queries import dq_rerun_stability
from tillhouse.quality.reruns import compare_loads
from tillhouse.quality.volume import check_daily_volume


def test_volume_check_flags_missing_and_duplicated_days_but_not_low_volume_sundays(
    spark,
):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(36)]
    missing_day, duplicated_day = days[22], days[24]
    volume = {day: 10 if day.isoweekday() == 7 else 100 for day in days} | {
        missing_day: 0,
        duplicated_day: 200,
    }
    lines = [{"order_date": day} for day, count in volume.items() for _ in range(count)]
    undelivered_day = days[-1] + timedelta(1)
    result = check_daily_volume(
        table(spark, "crm_sales_details", lines), as_of=undelivered_day + timedelta(1)
    )
    assert collect_sorted(result.filter("status LIKE 'too%'")) == [
        (missing_day, 0, 100, "too_low"),
        (duplicated_day, 200, 100, "too_high"),
        (undelivered_day, 0, 100, "too_low"),
    ]
    skipped_days = {
        day for day, *_ in collect_sorted(result.filter("status = 'not_judged'"))
    }
    assert skipped_days == {*days[:7], *(day for day in days if day.isoweekday() == 7)}


def test_price_check_flags_decimal_shifts_even_for_rare_products_but_not_discounts(
    spark,
):
    prices = {"P1": [100, 100, 90, 50, 0, 10, 1000, 100], "P2": [100, 100, 1000]}
    lines = [
        make_order_line(1, 1, "2024-01-01", 2, price, key)
        for key in prices
        for price in prices[key]
    ]
    result = collect_sorted(
        find_price_outliers(table(spark, "crm_sales_details", lines))
    )
    assert result == [
        ("P1", 2024, 10, 100, 1, -180, 7),
        ("P1", 2024, 1000, 100, 1, 1800, 7),
        ("P2", 2024, 1000, 100, 1, 1800, 3),
    ]


def test_excess_return_is_reported_once_and_does_not_affect_later_returns(spark):
    transactions = [(1, 2), (2, -3), (3, 1), (4, -1), (5, 9), (5, -9), (6, -1)]
    lines = [make_order_line(1, 7, f"2024-01-0{day}", qty) for day, qty in transactions]
    result = collect_sorted(
        find_excess_returns(table(spark, "crm_sales_details", lines))
    )
    assert result == [
        (7, "P1", date(2024, 1, 2), 3, 1),
        (7, "P1", date(2024, 1, 6), 1, 1),
    ]


def test_rerun_is_idempotent_for_all_tables(spark, awkward_dir):
    tables = dq_rerun_stability(spark, awkward_dir).collect()
    assert len(tables) == 11
    assert all(
        row.unchanged and row.rows_before == row.rows_after > 0 for row in tables
    )


def test_compare_loads_ignores_row_order_but_detects_other_changes(spark):
    def make_snapshot(**tables):
        return {
            ("silver", name): make_df(spark, "a int, b int", tables[name])
            for name in tables
        }

    row1, row2 = (1, None), (2, 2)
    before = make_snapshot(
        reordered=[row1, row2], doubled=[row1], shifted=[row1], emptied=[row1], gone=[]
    )
    after = make_snapshot(
        reordered=[row2, row1], doubled=[row1, row1], shifted=[(None, 1)], emptied=[]
    )
    assert collect_sorted(compare_loads(before, after).drop("layer")) == [
        ("doubled", 1, 2, False),
        ("emptied", 1, 0, False),
        ("gone", 0, None, False),
        ("reordered", 2, 2, True),
        ("shifted", 1, 1, False),
    ]
