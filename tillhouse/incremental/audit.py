"""Change summaries for reviewing nightly order exports before they are merged."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, count_if, datediff, lag

from tillhouse.functions.dates import day_of
from tillhouse.functions.money import SALES, or_zero, total
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.stacking import union_by_name
from tillhouse.plans.star import LINE_SALT_COLUMNS

# An order is late-arriving if it is first exported more than this many days after it was placed.
LATE_ARRIVAL_DAYS = 7


def export_changes(crm_lines: DataFrame, delta: DataFrame) -> DataFrame:
    """Return new, late and restated order counts and net line and sales changes for each export.

    Each order version is compared with its previous export, or with the full extract. Lines are
    aggregated first, so the window sees one row per order and export regardless of order size.
    """
    delta_lines = delta.filter(col("ord_id").isNotNull())
    order_ids = delta_lines.select("ord_id").distinct()
    baseline_lines = lookup_join(
        crm_lines, order_ids, "ord_id", LINE_SALT_COLUMNS, "left_semi"
    )
    versions = (
        union_by_name([delta_lines, baseline_lines])
        .groupBy("ord_id", "exported_at")
        .agg(
            count("*").alias("lines"),
            SALES.total().alias("sales"),
            F.min(day_of("order_date")).alias("placed"),
        )
    )
    version_window = Window.partitionBy("ord_id").orderBy(
        asc_nulls_first("exported_at")
    )
    lag_columns = {
        f"earlier_{metric}": lag(metric).over(version_window)
        for metric in ("lines", "sales")
    }

    def net_change(metric: str) -> Column:
        return col(metric) - or_zero(f"earlier_{metric}")

    is_first = col("earlier_lines").isNull()
    is_late = (
        datediff(day_of("exported_at"), "placed") > LATE_ARRIVAL_DAYS
    ).eqNullSafe(True)
    return (
        versions.withColumns(lag_columns)
        .filter(col("exported_at").isNotNull())
        .groupBy("exported_at")
        .agg(
            count_if(is_first & ~is_late).alias("new_orders"),
            count_if(is_first & is_late).alias("late_orders"),
            count_if(~is_first).alias("restated_orders"),
            F.sum(net_change("lines")).alias("lines_change"),
            total(net_change("sales")).alias("sales_change"),
        )
    )
