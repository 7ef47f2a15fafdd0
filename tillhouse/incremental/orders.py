"""Merge new, late-arriving and corrected orders into the fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillhouse.incremental.facts import (
    FACTS,
    MergeResult,
    filter_lines_by_keys,
    replace_lines,
)
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans.fact_changes import month_key
from tillhouse.plans.quarantine import (
    ORDER_QUARANTINE,
    add_to_quarantine,
    to_quarantine_rows,
)
from tillhouse.plans.star import LINE_SALT_COLUMNS, fact_orders, order_lines
from tillhouse.sources.layers import Layer
from tillhouse.sources.scratch import materialize, create_scratch_folder


def merge_orders(
    silver: Layer, delta: DataFrame, customers: DataFrame, products: DataFrame
) -> MergeResult:
    """Upsert each order in the delta, replacing all of its lines with its latest export.

    An order is only replaced by a newer export, so the merge is idempotent and exports can be
    applied out of order. Existing lines are located with a column-pruned scan. Only the affected
    month partitions are rewritten, and they are published atomically.
    """
    has_id = col("ord_id").isNotNull()
    rejected = to_quarantine_rows(
        delta.filter(~has_id), "crm_sales_delta", "missing_order_id"
    )
    with create_scratch_folder(
        silver.spark, "merge"
    ) as scratch, silver.draft() as draft:
        incoming = order_lines(delta.filter(has_id), "exported_at")
        replacements, _ = run_concurrently(
            silver.spark,
            lambda: materialize(
                _plan_replacements(draft.read(FACTS), incoming), scratch
            ),
            lambda: add_to_quarantine(draft, ORDER_QUARANTINE, rejected),
        )
        months = sorted(
            month for (month,) in replacements.select("month").distinct().collect()
        )
        latest_exports = replacements.select("order_id", "latest").distinct()
        facts = fact_orders(
            _select_latest_lines(delta, latest_exports),
            customers,
            products,
            "exported_at",
        )
        result = replace_lines(
            draft, latest_exports.select("order_id"), lambda _: facts, months
        )
        draft.publish()
    return result


def _plan_replacements(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the `latest` export time and the old and new months of each order to upsert."""

    def select_order_months(lines: DataFrame, is_incoming: bool) -> DataFrame:
        month = month_key("order_date").alias("month")
        source_flag = lit(is_incoming).alias("offered")
        return lines.select("order_id", "exported_at", month, source_flag)

    matched = filter_lines_by_keys(existing, incoming.select("order_id").distinct())
    order_months = (
        select_order_months(matched, False)
        .unionByName(select_order_months(incoming, True))
        .distinct()
    )

    order_window = Window.partitionBy("order_id")
    is_incoming = col("offered")
    exported_at = col("exported_at")
    latest_incoming = col("latest")
    latest_existing = col("held")
    compared = order_months.withColumns(
        {
            "latest": F.max(when(is_incoming, exported_at)).over(order_window),
            "held": F.max(when(~is_incoming, exported_at)).over(order_window),
        }
    )
    is_newer = latest_existing.isNull() | (latest_incoming > latest_existing)
    is_superseded = is_incoming & (exported_at < latest_incoming)
    return compared.filter(is_newer & ~is_superseded).select(
        "order_id", "latest", "month"
    )


def _select_latest_lines(delta: DataFrame, latest_exports: DataFrame) -> DataFrame:
    exports = latest_exports.withColumnRenamed("order_id", "ord_id")
    return lookup_join(delta, exports, "ord_id", LINE_SALT_COLUMNS, "inner").filter(
        "exported_at = latest"
    )
