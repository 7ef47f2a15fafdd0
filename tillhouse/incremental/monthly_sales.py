"""Sales aggregates by month and channel, refreshed incrementally from the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.dates import month_of
from tillhouse.functions.money import AMOUNT, SALES, or_zero, total
from tillhouse.operators.stacking import union_by_name
from tillhouse.plans.fact_changes import month_key, get_changed_months
from tillhouse.sources.layers import Layer

MONTHLY_SALES = "monthly_channel_sales"

_GROUP_KEYS = ("month_start", "order_channel")


def refresh_monthly_sales(gold: Layer, silver: Layer) -> list[int] | None:
    """Recompute the summary for months whose facts have changed since the last refresh.

    Returns the refreshed months, or None if the summary was fully rebuilt, which happens on the
    first run and after a full load.
    """
    silver_release = silver.current()
    with gold.draft() as draft:
        changed_months = get_changed_months(
            silver_release, since_release=draft.notes.get(MONTHLY_SALES, 0)
        )
        if changed_months is None:
            summary = _summarise(silver_release.read("fact_orders"))
        else:
            recomputed = _summarise(silver_release.read("fact_orders", changed_months))
            unchanged = draft.read(MONTHLY_SALES).filter(
                ~month_key("month_start").isin(changed_months)
            )
            summary = recomputed.unionByName(unchanged)
        draft.replace(MONTHLY_SALES, summary)
        draft.notes[MONTHLY_SALES] = silver_release.number
        draft.publish()
    return changed_months


def compare_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two summary snapshots; `restated` flags changes to previously published figures."""

    def suffix_metrics(summary: DataFrame, suffix: str) -> DataFrame:
        column_mapping = {
            "line_count": f"lines_{suffix}",
            "total_sales": f"sales_{suffix}",
        }
        return summary.withColumnsRenamed(column_mapping)

    def has_changed(metric: str) -> Column:
        return col(f"{metric}_before") != col(f"{metric}_after")

    comparison = (
        union_by_name(
            [suffix_metrics(before, "before"), suffix_metrics(after, "after")]
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            *(
                or_zero(F.sum(name)).alias(name)
                for name in ("lines_before", "lines_after")
            ),
            *(total(name).alias(name) for name in ("sales_before", "sales_after")),
        )
    )
    return comparison.withColumns(
        {
            "sales_change": (col("sales_after") - col("sales_before")).cast(AMOUNT),
            "restated": (col("lines_before") > 0)
            & (has_changed("lines") | has_changed("sales")),
        }
    )


def _summarise(facts: DataFrame) -> DataFrame:
    return facts.groupBy(
        month_of("order_date").alias("month_start"), "order_channel"
    ).agg(count("*").alias("line_count"), SALES.total().alias("total_sales"))
