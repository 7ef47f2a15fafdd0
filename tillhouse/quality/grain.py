"""Grain check for order lines, which have no primary key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, xxhash64

from tillhouse.functions.dates import day_of
from tillhouse.functions.money import or_zero
from tillhouse.functions.text import clean_code
from tillhouse.operators.aggregation import DistinctCount, aggregate
from tillhouse.operators.latest import has_conflicting_values
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans.star import LINE_SALT_COLUMNS
from tillhouse.sources.scratch import materialize

_HEADER_COUNTS = {
    "customer_ids": DistinctCount("cust_id"),
    "order_days": DistinctCount("order_day"),
    "channels": DistinctCount("order_channel"),
}


def find_inconsistent_orders(crm_lines: DataFrame) -> DataFrame:
    """Return orders with duplicate lines or conflicting customer, order day or channel values.

    A row hash and a header hash identify candidate orders, and only their lines are compared in
    full. Lines are always pre-aggregated on more than the order ID to avoid skew from large orders.
    """
    header_exprs = {
        "order_day": day_of("order_date"),
        "order_channel": clean_code("channel"),
    }
    hashes = xxhash64(*crm_lines.columns), xxhash64(
        "cust_id", *header_exprs.values()
    ).alias("header")
    hash_counts = (
        crm_lines.filter(col("ord_id").isNotNull()).groupBy("ord_id", *hashes).count()
    )
    is_suspect = (F.max("count") > 1) | has_conflicting_values("header")
    order_flags = hash_counts.groupBy("ord_id").agg(is_suspect.alias("suspect"))
    suspect_orders = materialize(order_flags.filter("suspect"))

    lines = materialize(
        lookup_join(crm_lines, suspect_orders, "ord_id", LINE_SALT_COLUMNS, "left_semi")
    )
    lines_with_header = lines.withColumns(header_exprs)
    header_counts = aggregate(
        lines_with_header, ["ord_id"], {"line_count": "1"}, _HEADER_COUNTS
    )
    duplicates = lines.groupBy(*lines.columns).count().filter(col("count") > 1)
    duplicate_counts = duplicates.groupBy("ord_id").agg(
        F.sum(col("count") - 1).alias("repeats")
    )
    orders = header_counts.join(duplicate_counts, "ord_id", "left").select(
        "ord_id",
        "line_count",
        or_zero("repeats").alias("repeated_lines"),
        *_HEADER_COUNTS
    )
    return orders.filter((col("repeated_lines") > 0) | (greatest(*_HEADER_COUNTS) > 1))
