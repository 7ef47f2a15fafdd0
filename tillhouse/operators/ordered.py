"""Order-dependent calculations for groups too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lag,
    last,
    lead,
    lit,
    log2,
    signum,
    struct,
    when,
)

BUCKETS_PER_DOUBLING = 128


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    slice_by: Column,
    totals: Mapping[str, Column],
    successor: str | None = None,
) -> DataFrame:
    """Add running totals in ascending `order`, which must be unique within each group of `keys`.

    For each name in `totals`, the column `name` holds the running total and `name_overall` the
    group total. The column `successor`, if given, holds the next row's `order` value.

    `slice_by` splits a group into range buckets and must be non-decreasing in `order`. Each bucket
    is sorted independently, then offset by the preceding total from a table with one row per bucket.
    """
    amounts = {f"_amount_{name}": amount for name, amount in totals.items()}
    bucketed_df = df.withColumns(
        {"_slice": struct(*keys, slice_by.alias("_no")), **amounts}
    )
    bucket_totals = bucketed_df.groupBy("_slice").agg(
        F.min(order).alias("_start"),
        *(F.sum(amount).alias(amount) for amount in amounts),
    )

    group_window = Window.partitionBy(*(col("_slice")[key] for key in keys))
    cross_bucket_window = group_window.orderBy("_slice._no")
    bucket_window = Window.partitionBy("_slice").orderBy(order)
    preceding_window = cross_bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    offset_columns = {"_next_start": lead("_start").over(cross_bucket_window)}
    results = {}
    for name, amount in zip(totals, amounts):
        offset_columns[f"_before_{name}"] = coalesce(
            F.sum(amount).over(preceding_window), lit(0)
        )
        offset_columns[f"_overall_{name}"] = F.sum(amount).over(group_window)
        results[name] = col(f"_before_{name}") + F.sum(amount).over(running_window)
        results[f"{name}_overall"] = col(f"_overall_{name}")
    if successor:
        results[successor] = coalesce(lead(order).over(bucket_window), "_next_start")

    offsets_df = bucket_totals.withColumns(offset_columns).select(
        "_slice", *offset_columns
    )
    return (
        bucketed_df.join(offsets_df, "_slice")
        .withColumns(results)
        .select(*df.columns, *results)
    )


def magnitude_bucket(value_column: str) -> Column:
    """Return log-scale buckets about 0.5% wide, for use as `slice_by` with any distribution.

    A 38-digit decimal spans fewer than 33,000 buckets.
    """
    value = col(value_column).cast("double")
    return floor(signum(value) * log2(1 + F.abs(value)) * BUCKETS_PER_DOUBLING)


def weighted_median(
    df: DataFrame, keys: Sequence[str], value_column: str, weight_column: str
) -> DataFrame:
    """Return the exact weighted median and total weight of each group.

    The median is the smallest value whose cumulative weight reaches half the total. `df` must have
    one row per group and value, as in a frequency table.
    """
    weights = {"_weight": col(weight_column)}
    cumulative_df = with_running_totals(
        df, keys, value_column, magnitude_bucket(value_column), weights
    )
    upper_half = cumulative_df.filter(col("_weight") * 2 >= col("_weight_overall"))
    return upper_half.groupBy(*keys).agg(
        F.min(value_column).alias(value_column),
        F.max("_weight_overall").alias(weight_column),
    )


def as_of_join(
    df: DataFrame, changes: DataFrame, key: str, date_column: str, state_column: str
) -> DataFrame:
    """Add `state_column` from the key's latest change on or before each row's date, or null.

    Both inputs must have at most one row per key and day, so the date range bounds each sort.
    They are unioned and forward-filled in one pass, avoiding a range join.
    """
    timeline = df.withColumn("_is_row", lit(True)).unionByName(
        changes.select(key, date_column, state_column, lit(False).alias("_is_row")),
        allowMissingColumns=True,
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_column, "_is_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_df = timeline.withColumn(
        state_column, last(state_column, ignorenulls=True).over(running_window)
    )
    return filled_df.filter("_is_row").drop("_is_row")


def prior_period_value(
    value_column: str, keys: Sequence[str], period: str, step: int = 1
) -> Column:
    """Return the value from the group's previous row if exactly `step` periods earlier, else null.

    Intended for summaries with one row per group and period, where the date range bounds group size.
    """
    window = Window.partitionBy(*keys).orderBy(period)
    return when(
        lag(period).over(window) == col(period) - step, lag(value_column).over(window)
    )
