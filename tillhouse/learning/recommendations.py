"""Top-N product recommendations for each customer.

A product's score is the probability that it is the customer's next new purchase:

    P(product | customer) = P(category | customer) * P(product | category)

Category affinity is the customer's share of purchases in a category, shrunk towards the global
share. The more similar customers are to each other, the stronger the shrinkage. Within a category,
products are ranked by buyer count. A customer's best products are therefore among the top
unpurchased products of each category they bought from, or of the whole catalogue. Only those
candidates are scored, which gives exactly the same result as scoring every customer-product pair.
"""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    shiftleft,
    size,
    when,
)

from tillhouse.functions.money import or_zero, ratio_or_null
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.sizing import repartition_by_keys
from tillhouse.operators.stacking import combine_single_rows
from tillhouse.sources.scratch import materialize

# Bounds on the weight of the prior (the global category mix), as a pseudo-count of purchases.
PRIOR_WEIGHT_RANGE = (1.0, 200.0)

# Target rows per task when aggregating purchases or scoring candidates.
ROWS_PER_TASK = 1_000_000

# The `shelf` column identifies a ranking group: 0 is the whole catalogue, categories start at 1.
_WHOLE_CATALOGUE = 0


def recommend(
    sales: DataFrame, products: DataFrame, cut_off: date, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` active, unpurchased products per customer, using sales before `cut_off`."""
    training_sales = sales.filter(col("order_date") < lit(cut_off))
    purchases = materialize(
        training_sales.select("cust_key", "prd_key").dropna().distinct()
    )
    rankings = materialize(_rank_products_by_group(products, purchases))
    purchase_stats = materialize(_aggregate_purchases(purchases, rankings))
    prior_weight = _fit_prior_weight(purchase_stats, rankings)

    top_ranks = sequence(lit(1), size("owned") + top_n)
    unpurchased_ranks = F.slice(array_except(top_ranks, "owned"), 1, top_n)
    # There is one row per customer and group here, and all later steps can reuse this partitioning.
    candidate_ranks = _repartition_by_customer(purchase_stats, top_n).withColumn(
        "place", explode(unpurchased_ranks)
    )
    product_lookup = _with_slot(rankings).drop("shelf")
    candidates = lookup_join(
        _with_slot(candidate_ranks), product_lookup, "slot", ["cust_key"], "inner"
    )

    # A whole-catalogue candidate also appears in its category's group if the customer bought from it.
    category_count = when(col("shelf") != _WHOLE_CATALOGUE, col("bought")).otherwise(0)
    pseudo_count = prior_weight * col("category_share")
    affinity = (category_count + pseudo_count) / (col("bought_overall") + prior_weight)
    scored = candidates.groupBy("cust_key", "prd_key").agg(
        F.max(affinity * col("share_of_category")).alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("cust_key").orderBy(desc("score"), "prd_key")
    )
    ranked = scored.select(
        "cust_key", rank.alias("suggestion_rank"), "prd_key", "score"
    )
    return ranked.filter(col("suggestion_rank") <= top_n)


def _rank_products_by_group(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute popularity shares and rank products by buyer count, per category and overall.

    Inactive products have a null rank (`place`). The windows run over the catalogue, which does not
    grow with sales volume.
    """
    buyer_counts = purchases.groupBy("prd_key").count()
    weight = or_zero("count") + 1
    global_window = Window.partitionBy()
    category_weight = F.sum(weight).over(Window.partitionBy("category"))
    catalogue = products.join(buyer_counts, "prd_key", "left").select(
        "prd_key",
        "is_active",
        weight.alias("weight"),
        dense_rank().over(global_window.orderBy("category")).alias("category_no"),
        (category_weight / F.sum(weight).over(global_window)).alias("category_share"),
        (weight / category_weight).alias("share_of_category"),
    )
    group_ids = array(lit(_WHOLE_CATALOGUE), "category_no")
    exploded = catalogue.withColumn("shelf", explode(group_ids))
    rank_window = Window.partitionBy("shelf", "is_active").orderBy(
        desc("weight"), "prd_key"
    )
    rank = when(col("is_active"), row_number().over(rank_window)).alias("place")
    return exploded.select(
        "prd_key", "shelf", rank, "category_share", "share_of_category"
    )


def _aggregate_purchases(purchases: DataFrame, rankings: DataFrame) -> DataFrame:
    """Count purchased products per customer and group, and collect the ranks of the active ones.

    Purchases are distinct, so each collected list is bounded by the catalogue size.
    """
    ranks = rankings.select("prd_key", "shelf", "place")
    joined = lookup_join(
        _repartition_by_customer(purchases, copies=2), ranks, "prd_key", ["cust_key"]
    )
    group_id = coalesce("shelf", lit(_WHOLE_CATALOGUE)).alias("shelf")
    purchase_stats = joined.groupBy("cust_key", group_id).agg(
        count("shelf").alias("bought"), collect_list("place").alias("owned")
    )
    total_count = F.max("bought").over(Window.partitionBy("cust_key"))
    return purchase_stats.withColumn("bought_overall", total_count)


def _fit_prior_weight(purchase_stats: DataFrame, rankings: DataFrame) -> float:
    """Estimate the prior weight by the method of moments.

    Compares how often two of a customer's purchases share a category with the rate expected by
    chance.
    """
    group_count = col("bought")
    total_count = col("bought_overall")
    is_category = col("shelf") != _WHOLE_CATALOGUE
    pair_share = ratio_or_null(
        group_count * (group_count - 1), total_count * (total_count - 1)
    )
    repeat_buyers = count_if(~is_category & (total_count > 1))
    observed = ratio_or_null(F.sum(when(is_category, pair_share)), repeat_buyers)
    expected = F.sum(col("category_share") ** 2 * col("share_of_category"))
    observed_rate, expected_rate = combine_single_rows(
        purchase_stats.agg(observed.alias("observed")),
        rankings.filter(is_category).agg(expected.alias("by_chance")),
    ).first()
    min_weight, max_weight = PRIOR_WEIGHT_RANGE
    if observed_rate is None or observed_rate <= expected_rate:
        return max_weight
    return min(
        max((1 - observed_rate) / (observed_rate - expected_rate), min_weight),
        max_weight,
    )


def _repartition_by_customer(df: DataFrame, copies: int) -> DataFrame:
    """Repartition a materialized DataFrame by customer, allowing for a fan-out of `copies` per row.

    Rows take only a few bytes on disk or in a shuffle, so partitions are sized by row count.
    """
    num_partitions = ceil(df.count() * copies / ROWS_PER_TASK)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return repartition_by_keys(
        df, num_partitions if num_partitions > parallelism else None, "cust_key"
    )


def _with_slot(rows: DataFrame) -> DataFrame:
    join_key = shiftleft(col("shelf").cast("bigint"), 32) + col("place")
    return rows.withColumn("slot", join_key).drop("place")
