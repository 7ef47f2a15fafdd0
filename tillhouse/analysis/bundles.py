"""Market basket analysis of products that are frequently ordered together."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    isnotnull,
    lit,
    product,
    row_number,
    size,
    sort_array,
)

from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans.star import order_lines
from tillhouse.reports.measures import summarise_levels
from tillhouse.sources.scratch import materialize


def find_frequent_bundles(
    crm_lines: DataFrame, min_orders: int = 8, one_in: int = 5000
) -> DataFrame:
    """Return frequent itemsets of two or more products, with their support and lift.

    An itemset must appear in at least `min_orders` orders and have support of at least 1/`one_in`.
    `lift` is the ratio of observed support to the support expected for independent products.

    A frequent itemset can only contain frequent products, so only those are indexed and added to
    baskets. Their count is at most `one_in` times the average basket size, which bounds every
    basket even under heavy skew, such as one order containing a third of all lines.
    """
    lines = order_lines(crm_lines).dropna(subset=["order_id", "prd_key"])
    order_counts = materialize(
        summarise_levels(lines, [("prd_key",), ()], ["total_orders"])
    )
    (num_orders,) = order_counts.agg(coalesce(F.max("total_orders"), lit(0))).first()
    min_count = max(min_orders, ceil(num_orders / one_in))

    frequent_items = order_counts.filter(
        isnotnull("prd_key") & (col("total_orders") >= min_count)
    )
    frequency_window = Window.orderBy(desc("total_orders"), "prd_key")
    indexed_items = frequent_items.withColumn(
        "item", row_number().over(frequency_window) - 1
    )
    baskets = (
        lookup_join(lines, indexed_items, "prd_key", ["order_id"], "inner")
        .groupBy(col("order_id").alias("basket"))
        .agg(collect_set("item").alias("items"))
    )

    support = col("order_count") / num_orders
    members = find_frequent_itemsets(baskets, min_count).withColumn(
        "item", explode("itemset")
    )
    return (
        lookup_join(members, indexed_items, "item", ["itemset"], "inner")
        .groupBy("itemset", col("baskets").alias("order_count"))
        .agg(
            array_join(sort_array(collect_list("prd_key")), ",").alias("bundle"),
            product(col("total_orders") / num_orders).alias("expected_support"),
        )
        .select(
            "bundle",
            size("itemset").alias("bundle_size"),
            "order_count",
            support.alias("support"),
            (support / col("expected_support")).alias("lift"),
        )
    )
