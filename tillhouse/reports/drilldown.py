"""Measures at every level of a date hierarchy: year, quarter, month and day."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, when

from tillhouse.functions.money import or_zero
from tillhouse.operators.aggregation import GROUPING_NO
from tillhouse.operators.stacking import union_by_name
from tillhouse.reports.measures import summarise_levels
from tillhouse.sources.extracts import create_local_dataframe
from tillhouse.sources.schemas import TEXT, build_schema

# Each hierarchy maps its levels, from coarsest to finest, to their period start date columns.
ORDER_DATE_HIERARCHY = {
    "year": "year_start",
    "quarter": "quarter_start",
    "month": "month_start",
    "day": "order_date",
}
BIRTHDATE_HIERARCHY = {
    "year": "birth_year_start",
    "quarter": "birth_quarter_start",
    "month": "birth_month_start",
    "day": "birthdate",
}


def build_drilldown(
    sales: DataFrame,
    hierarchy: Mapping[str, str],
    measures: Sequence[str],
    null_date_label: str,
    total_label: str | None = None,
) -> DataFrame:
    """Aggregate sales to one row per `drill_level` and `period_start` present in the data.

    Rows with a null date are grouped into one row labelled `null_date_label`. A grand total row is
    added if `total_label` is given.
    """
    period_columns = tuple(hierarchy.values())
    levels = {name: period_columns[: depth + 1] for depth, name in enumerate(hierarchy)}
    if total_label:
        levels[total_label] = ()

    level = get(lit(list(levels)), col(GROUPING_NO))
    period_start = coalesce(*reversed(period_columns))
    # Null dates produce a duplicate null period at every level; keep only the top-level one.
    is_null_date = period_start.isNull() & level.isin(*hierarchy)
    aggregated = summarise_levels(sales, list(levels.values()), measures)
    labelled = aggregated.filter(~is_null_date | (col(GROUPING_NO) == 0)).select(
        when(is_null_date, null_date_label).otherwise(level).alias("drill_level"),
        period_start.alias("period_start"),
        *measures,
    )
    return (
        _ensure_total_row(labelled, total_label, measures) if total_label else labelled
    )


def _ensure_total_row(df: DataFrame, label: str, measures: Sequence[str]) -> DataFrame:
    """Add a zero-filled grand total row if empty input produced none."""
    placeholder = create_local_dataframe(
        df.sparkSession, [{"drill_level": label}], build_schema(drill_level=TEXT)
    )
    agg_exprs = [or_zero(F.max(name)).alias(name) for name in measures]
    return (
        union_by_name([df, placeholder])
        .groupBy("drill_level", "period_start")
        .agg(*agg_exprs)
    )
