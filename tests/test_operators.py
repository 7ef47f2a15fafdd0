"""Test the generic operators against brute-force references on random data with nulls and skew."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, sort_array, spark_partition_id, struct

from tests.building import make_df
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted
from tillhouse.operators.aggregation import (
    DistinctCount,
    aggregate,
    aggregate_groupings,
)
from tillhouse.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.latest import get_top_record_per_key, unique_value_or_null
from tillhouse.operators.lookup import find_hot_keys, lookup_join, lookup_join_many
from tillhouse.operators.ordered import (
    as_of_join,
    magnitude_bucket,
    prior_period_value,
    with_running_totals,
)
from tillhouse.operators.ranking import top_n_with_ties
from tillhouse.operators.sizing import BROADCAST_LIMIT_KEY, worth_broadcasting


@pytest.fixture
def skewed(spark):
    """Return 12,000 rows: a third with key 7, a sixth with a null key, the rest spread evenly."""
    key = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(12_000).selectExpr(key, "id")


@pytest.fixture
def names(spark):
    """Return a lookup table with keys 0 to 899, a duplicate of key 7 and one null key."""
    rows = [
        *((key, f"name {key}") for key in range(900)),
        (7, "namesake"),
        (None, "keyless"),
    ]
    return make_df(spark, "key bigint, name string", rows)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, names, how):
    assert_same_rows(
        lookup_join(skewed, names, "key", ["id"], how), skewed.join(names, "key", how)
    )


@pytest.mark.usefixtures("no_broadcast")
def test_salted_lookup_balances_hot_and_null_keys_across_partitions(
    configure, skewed, names
):
    configure("spark.sql.adaptive.enabled", "false")
    joined = lookup_join(skewed, names.dropDuplicates(["key"]), "key", ["id"])
    partition_sizes = Counter(
        pid for pid, _ in collect_sorted(joined.select(spark_partition_id(), "name"))
    )
    assert max(partition_sizes.values()) < 1.5 * 12_000 / 8


@pytest.mark.usefixtures("no_broadcast")
def test_salted_lookup_balances_duplicate_rows_across_partitions(
    spark, configure, names
):
    configure("spark.sql.adaptive.enabled", "false")
    duplicates = spark.range(12_000, numPartitions=100).selectExpr(
        "id div 12000 AS key"
    )
    joined = lookup_join(duplicates, names, "key", ["key"])
    partition_sizes = Counter(
        pid for pid, _ in collect_sorted(joined.select(spark_partition_id(), "name"))
    )
    assert (
        partition_sizes.total() == 12_000
        and max(partition_sizes.values()) < 2 * 12_000 / 8
    )


@pytest.mark.usefixtures("no_broadcast")
def test_salted_lookup_supports_struct_join_key(skewed, names):
    key = struct("key", lit("shop").alias("kind"))
    df = skewed.withColumn("key", key)
    lookup_df = names.withColumn("key", key)
    joined = lookup_join(df, lookup_df, "key", ["id"], "inner")
    assert_same_rows(joined.drop("key"), df.join(lookup_df, "key").drop("key"))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("spread_by", [["id"], []])
def test_lookup_join_many_matches_plain_join_on_high_fanout_key(
    spark, skewed, spread_by
):
    keys = [7] * 9 + [8] * 3 + [9, 2000, None, *range(20, 30)]
    lookup_df = make_df(spark, "account int, key bigint", enumerate(keys))
    df = skewed.filter("id < 900")
    result = lookup_join_many(df, lookup_df, "key", "account", spread_by)
    expected = df.join(lookup_df, "key", "left")
    assert result.columns == expected.columns
    assert_same_rows(result, expected)


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_join_many_balances_high_fanout_key_across_partitions(
    spark, configure, skewed
):
    configure("spark.sql.adaptive.enabled", "false")
    joined = lookup_join_many(spark.range(1000).toDF("key"), skewed, "key", "id")
    partition_sizes = Counter(
        pid for pid, _ in collect_sorted(joined.select(spark_partition_id(), "id"))
    )
    assert max(partition_sizes.values()) < 1.5 * partition_sizes.total() / 8


def test_small_input_prefilters_large_lookup_with_broadcast_semi_join(spark, configure):
    configure(BROADCAST_LIMIT_KEY, str(10**5))
    lookup_df = spark.range(10**5).selectExpr("id AS key", "-id AS value")
    result = lookup_join(
        make_df(spark, "key bigint", [(5,), (5,), (-1,), (None,)]), lookup_df, "key", []
    )
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(result)
    assert collect_sorted(result) == [(None, None), (-1, None), (5, -5), (5, -5)]


def test_find_hot_keys_returns_keys_with_row_fraction(skewed):
    assert find_hot_keys(skewed, "key") == [(7, pytest.approx(0.4, abs=0.01))]
    assert find_hot_keys(skewed.filter("id < 0"), "key") == []


def test_broadcasts_only_tables_within_size_limit(spark, configure):
    lines = spark.range(10**9)
    lookup_df = spark.range(10**6).groupBy("id").count()
    assert worth_broadcasting(lookup_df, lines)
    assert not worth_broadcasting(lookup_df, spark.range(10))
    configure(BROADCAST_LIMIT_KEY, str(10**6))
    assert not worth_broadcasting(lookup_df, lines)


def test_grouping_sets_with_distinct_counts(spark):
    rng = Random(3)
    orders = [None, 0, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63), *range(100, 200)]
    regions = {"ann": "north", "bob": "north", "cy": None, None: None, "di": "south"}
    buyers = rng.choices(list(regions), weights=[6, 1, 1, 1, 1], k=500)
    rows = [
        (rng.choice([1, 2, None]), regions[buyer], buyer, rng.choice(orders), i)
        for i, buyer in enumerate(buyers)
    ]
    lines = make_df(
        spark, "year int, region string, buyer string, ord bigint, amount int", rows
    )
    counts = {
        "orders": DistinctCount("ord", count_null=True),
        "known_orders": DistinctCount("ord"),
        "buyers": DistinctCount("buyer", count_null=True, determines=["region"]),
    }
    grouping_sets = [("year", "region"), ("year",), ("region",), ()]

    groups = defaultdict(list)
    for i, group_cols in enumerate(grouping_sets):
        for year, region, *values in rows:
            keys = year if "year" in group_cols else None, (
                region if "region" in group_cols else None
            )
            groups[i, *keys].append(values)
    expected = []
    for group, members in groups.items():
        buyer_names, order_ids, amounts = zip(*members)
        metrics = (
            sum(amounts),
            len(set(order_ids)),
            len(set(order_ids) - {None}),
            len(set(buyer_names)),
        )
        expected.append((*group, *metrics))

    totals = aggregate_groupings(
        lines.repartition(4), dict.fromkeys(grouping_sets, counts), {"sum": "amount"}
    )
    assert_same_rows(totals, expected)


def test_grand_total_of_empty_input_has_zero_count(spark):
    totals = aggregate(
        spark.range(0), [], {"total": "id"}, {"ids": DistinctCount("id", True)}
    )
    assert collect_sorted(totals) == [(None, 0)]


def test_top_record_per_key_takes_all_columns_from_one_row(spark):
    rows = [
        ("a", 2, None, "z"),
        ("a", 2, 1, None),
        ("a", 1, 9, "y"),
        ("b", None, None, None),
    ]
    records = make_df(spark, "key string, day int, id int, name string", rows * 2)
    top_records = get_top_record_per_key(
        records, ["key"], [["day", "id"], ["name"]], seen=F.count("*")
    )
    assert collect_sorted(top_records) == [
        ("a", 2, 1, None, 6),
        ("b", None, None, None, 2),
    ]


def test_unique_value_or_null_ignores_nulls_and_duplicates(spark):
    rows = [
        ("one", 5),
        ("one", 5),
        ("one", None),
        ("two", 5),
        ("two", 6),
        ("none", None),
    ]
    values = (
        make_df(spark, "key string, value int", rows)
        .groupBy("key")
        .agg(unique_value_or_null("value"))
    )
    assert dict(collect_sorted(values)) == {"one": 5, "two": None, "none": None}


def test_bucketed_running_totals_match_plain_window(spark):
    amounts = Random(5).sample(range(-2000, 9000), 400)
    df = make_df(
        spark, "key string, amount int", [(k, a) for a in amounts for k in ("a", None)]
    )
    totals = {"total": col("amount")}
    result = with_running_totals(
        df, ["key"], "amount", magnitude_bucket("amount"), totals, "next"
    )
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("amount")
    expected = df.select(
        "*",
        F.sum("amount").over(ordered_window),
        F.sum("amount").over(key_window),
        lead("amount").over(ordered_window),
    )
    assert_same_rows(result, expected)


def test_as_of_join_uses_latest_change_on_or_before_day(spark):
    df = make_df(
        spark, "key string, day int", [("a", 1), ("a", 2), ("a", 4), ("a", 9), ("b", 9)]
    )
    changes = make_df(
        spark, "key string, day int, cost int", [("a", 2, 20), ("a", 5, 50)]
    )
    result = collect_sorted(as_of_join(df, changes, "key", "day", "cost"))
    assert result == [
        ("a", 1, None),
        ("a", 2, 20),
        ("a", 4, 20),
        ("a", 9, 50),
        ("b", 9, None),
    ]


def test_prior_period_value_is_null_after_gap(spark):
    df = make_df(
        spark, "key int, year int, value int", [(None, y, 10 * y) for y in (1, 2, 4)]
    )
    result = df.select("year", prior_period_value("value", ["key"], "year"))
    assert dict(collect_sorted(result)) == {1: None, 2: 10, 4: None}


def test_top_n_keeps_ties_and_applies_partial_limit_before_shuffle(spark):
    scores = spark.range(0, 100, numPartitions=4).selectExpr(
        "id % 2 AS key", "id div 6 AS score"
    )
    top_scores = top_n_with_ties(scores, 3, "score", ["key"], "place")
    assert (
        collect_sorted(top_scores.filter("key = 0"))
        == [(0, 15, 3)] * 3 + [(0, 16, 1)] * 2
    )
    assert "3, Partial" in get_physical_plan(top_scores)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(7)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((150, node) for node in range(100, 200) if node != 150),
    ]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(50)]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    result = connected_components(
        make_df(spark, "node int, root int", edges + edges[:5])
    )
    assert_same_rows(
        result, [(node, min(component)) for node, component in components.items()]
    )


def test_shared_value_links_each_node_to_minimum_id(spark):
    nodes = spark.range(1000).selectExpr(
        "id", "if(id < 990, 'common', string(id)) AS phone"
    )
    edges = build_edges_by_shared_value(nodes, "id", "phone")
    assert_same_rows(edges, [(node, 0) for node in range(1, 990)])


@pytest.mark.usefixtures("no_broadcast")
def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = Random(17)
    baskets = [
        sorted(set(rng.choices(range(12), range(12, 0, -1), k=5))) for _ in range(1500)
    ]
    counts = Counter(
        s for items in baskets for n in range(2, 6) for s in combinations(items, n)
    )
    expected = [
        (list(itemset), count) for itemset, count in counts.items() if count >= 80
    ]
    result = find_frequent_itemsets(
        make_df(spark, "basket int, items array<int>", enumerate(baskets)), 80
    )
    assert {len(itemset) for itemset, _ in expected} == {2, 3}
    assert_same_rows(result.select(sort_array("itemset"), "baskets"), expected)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
