"""Ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, rank


def rank_by(measure: Column | str, within: Sequence[str]) -> Column:
    """Rank rows within each group by descending `measure`; ties share a rank and leave gaps.

    Each group is sorted in one task, so use this for summaries, such as provinces within a year.
    """
    return rank().over(Window.partitionBy(*within).orderBy(desc(measure)))


def top_n_with_ties(
    df: DataFrame,
    n: int,
    measure: Column | str,
    within: Sequence[str],
    rank_column: str,
) -> DataFrame:
    """Return the top `n` rows of each group, including ties, with their rank in `rank_column`.

    Groups may be of any size: Spark applies the rank filter within each task first, so only each
    task's top rows are shuffled.
    """
    return df.withColumn(rank_column, rank_by(measure, within)).filter(
        col(rank_column) <= n
    )
