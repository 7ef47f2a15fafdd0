"""Test error-prone dashboard rules on datasets small enough to verify by hand."""

from datetime import date

import pytest

from tests.building import sales
from tests.comparing import assert_same_rows, connect_duckdb, collect_sorted, run_sql
from tillhouse.on_demand import OnDemandTables
from tillhouse.reports import pages, visuals
from tillhouse.reports.calendars import order_calendar
from tillhouse.reports.filters import Selection
from tillhouse.reports.measures import preaggregate_sales, summarise
from tillhouse.reports.model_export import export_model
from tillhouse.reports.prior_year import daily_year_over_year, year_over_year
from tillhouse.reports.queries import report_customer_page, report_product_page
from tillhouse.reports.stored import build_report_pack
from tillhouse.sources.scratch import materialize
from tillhouse.sql_definitions import get_sql


def make_daily_sales(spark, prices):
    return sales(
        spark,
        [{"order_date": day, "unit_price": price} for day, price in prices.items()],
    )


def test_dashboard_and_sql_measures_handle_nulls_differently(spark):
    complete_row = {"order_id": 1, "cust_key": "A", "unit_price": 10, "cost": 6}
    lines = sales(spark, [complete_row, {"unit_price": 10}, {"unit_price": 10}])
    measures = ["gross_profit", "total_orders", "unique_customers"]
    result = summarise(lines, [], [*measures, *(f"sql_{name}" for name in measures)])
    assert collect_sorted(result) == [(24, 2, 2, 4, 1, 1)]


def test_ratios_with_zero_denominator(spark):
    lines = sales(
        spark, [{"unit_price": 5, "cost": 1}, {"qty": -1, "unit_price": 5, "cost": 2}]
    )
    ratios = summarise(
        lines, [], ["profit_margin", "avg_selling_price", "sql_profit_margin"]
    )
    assert collect_sorted(ratios) == [(0, 0, None)]


def test_preaggregation_preserves_measures(spark):
    lines = sales(
        spark,
        [{"cust_key": key, "unit_price": "2.50"} for key in ("A", "A", "B", None)],
    )
    measures = ["total_sales", "line_count", "unique_customers"]
    assert collect_sorted(
        summarise(preaggregate_sales(lines, ["cust_key"]), [], measures)
    ) == [(10, 4, 3)]


def test_total_row_counts_distinct_orders_and_is_separate_from_null_group(spark):
    order = {"order_id": 1, "order_date": "2021-01-01", "unit_price": 5}
    lines = sales(spark, [{**order, "category": "Home", "product_name": "Lamp"}, order])
    assert collect_sorted(visuals.product_catalogue_totals(lines)) == [
        (2021, False, None, None, 5, 1, 1),
        (2021, False, "Home", "Lamp", 5, 1, 1),
        (2021, True, None, None, 10, 1, None),
    ]


def test_top_customers_are_ranked_by_profit_and_include_ties(spark):
    profits = [*range(20, 11, -1), 5, 5, 4]
    rows = [
        {"customer_name": f"N{n:02}", "unit_price": price}
        for n, price in enumerate(profits)
    ]
    rows.append({"customer_name": "Thin margin", "unit_price": 900, "cost": 899})
    top_customers = visuals.top_customers_by_profit(sales(spark, rows)).select(
        "customer_name"
    )
    assert collect_sorted(top_customers) == [(f"N{n:02}",) for n in range(11)]


@pytest.mark.parametrize(
    ("selection", "orders"),
    [
        (Selection(), [2, 3, 4]),
        (Selection(hidden_years=()), [1, 2, 3, 4]),
        (Selection(year=2020), []),
        (Selection(year=2021), [2]),
        (Selection(provinces=["NO", "NO"]), [2]),
        (Selection(provinces=["NO"], provinces_inverted=True), [3, 4]),
        (Selection(provinces_inverted=True), [2, 3, 4]),
        (Selection(segments=["New"], channel="PHONE"), [3]),
    ],
)
def test_filter_selection_returns_matching_orders(spark, selection, orders):
    new_segment = {"customer_segment": "New"}
    rows = [
        {"order_id": 1, "order_date": "2020-12-31", "province": "NO"},
        {"order_id": 2, "order_date": "2021-01-01", "province": "NO", **new_segment},
        {
            "order_id": 3,
            "order_date": "2022-01-01",
            "order_channel": "PHONE",
            **new_segment,
        },
        {"order_id": 4, "province": "SO"},
    ]
    selected = selection.apply(sales(spark, rows)).select("order_id")
    assert [order for (order,) in collect_sorted(selected)] == orders


def test_yoy_compares_partial_year_to_same_period_of_hidden_prior_year(spark):
    lines = make_daily_sales(
        spark, {"2020-03-10": 10, "2020-03-11": 500, "2021-03-10": 15}
    )
    annual_yoy = year_over_year(lines, order_calendar(lines), ["order_year"])
    assert collect_sorted(annual_yoy) == [(2021, 15, 10, 0.5)]


def test_leap_day_is_included_in_monthly_yoy_but_not_daily_yoy(spark):
    lines = make_daily_sales(spark, {"2020-02-28": 1, "2020-02-29": 2, "2021-02-28": 6})
    calendar = order_calendar(lines)
    monthly_yoy = year_over_year(lines, calendar, ["order_year", "month_number"])
    assert collect_sorted(monthly_yoy) == [(2021, 1, 0, 0, 0), (2021, 2, 6, 3, 1)]
    daily_yoy = daily_year_over_year(lines, calendar).filter("prior_year_sales > 0")
    assert collect_sorted(daily_yoy) == [
        (date(2021, 2, 28), date(2020, 2, 28), 6, 1, 5)
    ]


def test_page_filters_apply_to_all_visuals_and_prior_year(spark):
    transactions = [
        (2021, "NO", 10),
        (2021, "SO", 70),
        (2022, "NO", 30),
        (2022, "SO", 1),
    ]
    rows = [
        {"order_date": f"{year}-12-31", "province": province, "unit_price": price}
        for year, province, price in transactions
    ]
    page = pages.executive_page(
        sales(spark, rows), Selection(year=2022, provinces=["NO"])
    )
    result = page.filter("measure IN ('total_sales', 'yoy_growth')").drop("measure")
    assert collect_sorted(result) == [
        ("kpi_cards", None, 30),
        ("monthly_sales_margin", "Dec", 30),
        ("sales_by_province", "NO", 30),
        ("yoy_growth_card", None, 2),
    ]


@pytest.mark.parametrize(
    ("query", "page"),
    [
        (report_customer_page, pages.customer_page),
        (report_product_page, pages.product_page),
    ],
)
def test_page_from_extracts_matches_page_from_full_gold_sales(
    spark, small_dir, query, page
):
    selection = Selection(
        segments=["Loyal"], price_tiers=["Budget", "Luxury"], channel="ONLINE"
    )
    expected = collect_sorted(page(OnDemandTables(spark, small_dir).sales(), selection))
    assert expected
    assert_same_rows(query(spark, small_dir, selection), expected)


def test_export_overwrites_previous_extract_and_nulls_failed_casts(spark, tmp_path):
    lines = make_daily_sales(spark, {"2020-02-28": "19.99", "2020-03-01": "19.99"})
    folders = export_model(lines, str(tmp_path))
    invalid_lines = lines.withColumn("qty", lines.order_date.cast("string"))
    assert export_model(invalid_lines, str(tmp_path)) == folders
    extract, calendar = map(spark.read.parquet, folders.values())
    assert collect_sorted(extract.select("qty", "unit_price")) == [(None, 19.99)] * 2
    assert calendar.count() == 3


def test_export_refuses_to_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "sales_analytics").mkdir()
    with pytest.raises(FileExistsError, match="is not an extract"):
        export_model(sales(spark, []), str(tmp_path))


def test_report_pack_from_stored_gold_matches_sql_for_all_pages(
    spark, warehouse, awkward_dir
):
    warehouse.gold.replace(
        "sales_analytics", OnDemandTables(spark, awkward_dir).sales()
    )
    pack = materialize(build_report_pack(warehouse))
    for page in ("executive", "customer", "product"):
        expected = connect_duckdb(awkward_dir).sql(get_sql(f"report_{page}_page"))
        default_view = pack.filter(f"page = '{page}' AND order_year = 2021")
        assert_same_rows(default_view.select(*expected.columns), expected.fetchall())
    cards = pack.filter("visual = 'kpi_cards' AND measure = 'total_sales'")
    yearly_sales = run_sql(
        awkward_dir, "SELECT order_year, total_sales::DOUBLE FROM kpi_cards"
    )
    assert_same_rows(cards.select("order_year", "measure_value"), yearly_sales)
