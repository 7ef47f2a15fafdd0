"""Weekly sales trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.money import or_zero
from tillhouse.operators.ordered import prior_period_value
from tillhouse.reports.measures import summarise


def weekly_trend(
    sales: DataFrame,
    group_cols: Sequence[str] = ("province", "price_tier", "customer_segment"),
) -> DataFrame:
    """Return weekly sales, units and previous-week sales per group. Weeks start on Monday."""
    dated_sales = sales.filter(col("order_date").isNotNull())
    weekly_sales = summarise(
        dated_sales, ["week_start", *group_cols], ["total_sales", "units"]
    )
    previous_week_sales = prior_period_value(
        "total_sales", group_cols, "week_start", step=7
    )
    return weekly_sales.withColumn("previous_week_sales", or_zero(previous_week_sales))
