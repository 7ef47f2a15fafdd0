"""Level-wise frequent itemset mining using joins and aggregations.

Spark's FPGrowth keeps a tree of all baskets that share an item in one task's memory, and a single
basket with a few thousand items overflows its stack. Here each basket is exploded by item and
shuffled, so even one huge basket is distributed across tasks. Pairs are counted from the exploded
rows with partial aggregation. An itemset is then extended only with items that form a frequent pair
with each of its members, and infrequent itemsets are pruned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.stacking import union_by_name
from tillhouse.sources.scratch import materialize, create_scratch_folder


def find_frequent_itemsets(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Find every `itemset` of two or more items that is in at least `min_support_count` baskets.

    The input's `items` column holds each basket's distinct integer IDs, and the output's `baskets`
    column is the support count. Mining is cheapest when more frequent items have smaller IDs.
    """
    with create_scratch_folder(baskets.sparkSession, "itemsets") as scratch:
        singletons = materialize(_explode_baskets(baskets), scratch)
        frequent_pairs = materialize(
            _find_frequent_pairs(singletons, min_support_count), scratch
        )
        prefixes = lookup_join(
            singletons, frequent_pairs, "item", ["extensions"], "inner"
        ).select(
            array("item").alias("itemset"),
            array_intersect("partners", "extensions").alias("extensions"),
            "baskets",
        )
        level_results = []
        while True:
            candidates = materialize(
                _extend_itemsets(prefixes, frequent_pairs), scratch
            )
            frequent_df = _count_support(candidates, "itemset").filter(
                col("baskets") >= min_support_count
            )
            level_results.append(frequent_df)
            extensible_df = candidates.filter(size("extensions") > 0)
            if extensible_df.isEmpty():
                return materialize(union_by_name(level_results))
            prefixes = lookup_join(
                extensible_df, frequent_df, "itemset", ["extensions"], "left_semi"
            )


def _extend_itemsets(itemsets: DataFrame, frequent_pairs: DataFrame) -> DataFrame:
    """Extend each itemset with each of its `extensions` and compute the remaining extensions.

    Baskets with the same itemset and extensions are merged into one row.
    """
    exploded_df = itemsets.withColumn("item", explode("extensions"))
    candidates = lookup_join(
        exploded_df, frequent_pairs, "item", ["itemset", "extensions"]
    ).select(
        array_append("itemset", col("item")).alias("itemset"),
        array_intersect("partners", "extensions").alias("extensions"),
        "baskets",
    )
    return _count_support(candidates, "itemset", "extensions")


def _count_support(itemsets: DataFrame, *columns: str) -> DataFrame:
    return itemsets.groupBy(*columns).agg(F.sum("baskets").alias("baskets"))


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode baskets by `item`, with the basket's smaller items as its `extensions`."""
    sorted_baskets = baskets.select(sort_array("items").alias("items"))
    exploded_df = sorted_baskets.select(
        "items", posexplode("items").alias("smaller", "item")
    )
    extensions = F.slice("items", 1, col("smaller")).alias("extensions")
    grouped = exploded_df.filter("smaller > 0").groupBy("item", extensions)
    return grouped.agg(count("*").alias("baskets"))


def _find_frequent_pairs(singletons: DataFrame, min_support_count: int) -> DataFrame:
    """Return each `item` with the smaller items that form a frequent pair with it."""
    pairs = _count_support(
        singletons.withColumn("partner", explode("extensions")), "item", "partner"
    )
    frequent_pairs = pairs.filter(col("baskets") >= min_support_count)
    return frequent_pairs.groupBy("item").agg(
        sort_array(collect_list("partner")).alias("partners")
    )
