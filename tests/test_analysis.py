from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations
from math import prod
from random import Random

import pytest

from tests.building import sales, table
from tests.comparing import assert_same_rows, collect_sorted, run_sql
from tillhouse.analysis import queries
from tillhouse.analysis.bundles import find_frequent_bundles
from tillhouse.analysis.estimates import PERCENTILES, order_value_percentiles
from tillhouse.analysis.growth import growth_bridge
from tillhouse.quality.queries import approx_source_profile
from tillhouse.reports.calendars import order_calendar
from tillhouse.sources.schemas import SOURCE_SCHEMAS


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def about(values):
    """Return the distinct non-null count as a pytest.approx that tolerates estimation error."""
    return pytest.approx(len(set(values) - {None}), rel=0.05, abs=2)


def test_bundles_match_brute_force_subset_counts(spark):
    rng = Random(11)
    baskets = [sorted(rng.sample("ABCDEFGH", rng.randint(1, 5))) for _ in range(80)]
    subsets = (
        s for basket in baskets for n in range(1, 6) for s in combinations(basket, n)
    )
    counts = Counter(subsets)
    expected = [
        (
            ",".join(keys),
            len(keys),
            n,
            n / 80,
            n / 80 / prod(counts[key,] / 80 for key in keys),
        )
        for keys, n in counts.items()
        if len(keys) > 1 and n >= 8
    ]
    lines = [
        {"ord_id": order_id, "prd_key": key}
        for order_id, keys in enumerate(baskets)
        for key in keys
    ]
    lines += [*lines[:20], {"prd_key": "A"}, {"ord_id": 999, "prd_key": " "}]
    bundles = find_frequent_bundles(
        table(spark, "crm_sales_details", lines), min_orders=2, one_in=11
    )
    assert {size for _, size, *_ in expected} >= {2, 3}
    assert_same_rows(bundles, expected)


def test_bundle_counts_include_order_containing_every_product(spark):
    lines = [{"ord_id": 0, "prd_key": f"P{i}"} for i in range(3000)]
    lines += [{"ord_id": 1 + i, "prd_key": f"P{i}"} for i in range(3000)]
    lines += [{"ord_id": 1, "prd_key": "P7"}]
    bundles = find_frequent_bundles(
        table(spark, "crm_sales_details", lines), min_orders=2
    )
    assert collect_sorted(bundles.select("bundle", "order_count")) == [("P0,P7", 2)]


def test_growth_decomposes_into_volume_mix_price_and_range_effects(spark):
    sales_by_date = {
        "2020-12-31": [("cheap", 10, 1), ("dear", 10, 9), ("old", 1, 7)],
        "2021-12-31": [
            ("cheap", 10, 2),
            ("dear", 30, 9),
            ("new", 1, 3),
            ("old", -1, 1),
        ],
    }
    rows = [
        {"order_date": day, "prd_key": key, "qty": qty, "unit_price": price}
        for day, products in sales_by_date.items()
        for key, qty, price in [*products, (None, None, None)]
    ]
    lines = sales(spark, rows)
    bridge = growth_bridge(lines, order_calendar(lines))
    assert collect_sorted(bridge) == [(2021, None, 107, 100, 80, 10, 3, -8, 292)]


def test_growth_bridge_reconciles_with_yoy_growth_card(spark, data_dir):
    bridge = collect_sorted(queries.sales_growth_bridge(spark, data_dir))
    current, prior = Counter(), Counter()
    for year, _, start, *effects, end in bridge:
        assert start + sum(effects) == end
        current[year] += end
        prior[year] += start
    card = run_sql(data_dir, "SELECT * EXCLUDE (yoy_growth) FROM yoy_growth_card")
    assert card == [(year, current[year], prior[year]) for year, *_ in card]


def test_sketch_rollup_estimates_distinct_counts_at_every_level(spark, data_dir):
    sql = "SELECT order_year, month_number, province, order_id, cust_key FROM valued_lines"
    groups = defaultdict(list)
    for year, month, province, *ids in run_sql(data_dir, f"{sql} WHERE order_year > 0"):
        groups["month", year, month, province].append(ids)
        groups["year", year, None, province].append(ids)
        groups["province", None, None, province].append(ids)
        groups["total", None, None, None].append(ids)
    estimates = collect_sorted(queries.approx_distinct_rollup(spark, data_dir))
    assert {row[:4]: row[4:] for row in estimates} == {
        group: (len(lines), *map(about, zip(*lines))) for group, lines in groups.items()
    }


def test_percentiles_are_order_values_within_rank_tolerance(spark, data_dir):
    statement = """SELECT order_year, order_channel, sum(sales) AS value FROM shown_lines
                   WHERE order_id IS NOT NULL GROUP BY 1, 2, order_id ORDER BY value"""
    groups = defaultdict(list)
    for year, channel, value in run_sql(data_dir, statement):
        groups[year, channel].append(value)
    actual = collect_sorted(queries.approx_order_value_percentiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        group: len(groups[group]) for group in groups
    }
    for year, channel, count, *estimates in actual:
        for quantile, estimate in zip(PERCENTILES.values(), estimates):
            ranks = [
                n
                for n, value in enumerate(groups[year, channel], 1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_profile_covers_every_source_column(spark, data_dir):
    expected = {
        (name, column): (len(values), values.count(None), about(values))
        for name, schema in SOURCE_SCHEMAS.items()
        for column, values in zip(
            schema.names, zip(*run_sql(data_dir, f"SELECT * FROM {name}"))
        )
    }
    assert {
        row[:2]: row[2:]
        for row in collect_sorted(approx_source_profile(spark, data_dir))
    } == expected


def test_percentiles_preserve_decimal_precision_for_large_order_value(spark):
    order = {"order_id": 1, "qty": 1_999_999_999, "unit_price": "99999999.99"}
    (actual,) = order_value_percentiles(sales(spark, [order])).collect()
    assert actual[-3:] == (order["qty"] * Decimal(order["unit_price"]),) * 3
