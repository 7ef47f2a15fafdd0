"""Deduplication to one record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

Ranking = Sequence[Sequence[str]]


def get_top_record_per_key(
    df: DataFrame, keys: Sequence[str], ranking: Ranking, **aggregates: Column
) -> DataFrame:
    """Return the highest-ranked record for each key, plus any additional aggregates.

    Records are compared column by column, with null ranking lowest. Using an aggregation instead of
    a window reduces hot keys before the shuffle, supports streaming, and lets the optimizer
    eliminate a left join to the result when none of its columns is used.

    `ranking` lists the columns in tiers. The top record's values in one tier do not depend on later
    tiers, so a query that uses only the first tier neither reads nor shuffles the others.
    """
    sort_columns: list[str] = []
    max_exprs, fields = [], []
    for index, tier in enumerate(ranking):
        sort_columns += tier
        max_exprs.append(
            expr(f"max(struct({', '.join(sort_columns)})) AS _tier{index}")
        )
        fields += [f"_tier{index}.{column}" for column in tier]
    extra_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(*max_exprs, *extra_exprs)
        .selectExpr(*keys, *fields, *aggregates)
    )


def flatten_ranking(ranking: Ranking) -> list[str]:
    """Return the ranking columns in comparison order."""
    return [column for tier in ranking for column in tier]


def unique_value_or_null(column: Column | str) -> Column:
    """Aggregate to the group's only distinct non-null value, or null if it has none or several."""
    return when(F.min(column) == F.max(column), F.min(column))


def has_conflicting_values(column: Column | str) -> Column:
    """Aggregate to true if the group has multiple distinct non-null values."""
    return ~F.min(column).eqNullSafe(F.max(column))
