"""Quarantine and repair orphaned order lines that arrive before their customer record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.money import SALES
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans.star import LINE_SALT_COLUMNS
from tillhouse.sources.layers import Layer
from tillhouse.sources.scratch import materialize

ORPHAN_LINES = "lines_awaiting_customer"
REPAIRED_LINES = "repaired_lines"


def quarantine_orphans(
    silver: Layer, crm_lines: DataFrame, customers: DataFrame
) -> None:
    """Quarantine the lines of a full export whose customer ID is missing from the dimension.

    Earlier repairs for those IDs are removed, so a line is never both quarantined and repaired.
    """
    lines_with_id = crm_lines.filter(col("cust_id").isNotNull())
    with silver.draft() as draft:
        draft.replace(
            ORPHAN_LINES, _exclude_customer_ids(lines_with_id, _keys_by_id(customers))
        )
        if REPAIRED_LINES in draft.tables:
            missing_ids = draft.read(ORPHAN_LINES).select("cust_id").distinct()
            draft.replace(
                REPAIRED_LINES,
                _exclude_customer_ids(draft.read(REPAIRED_LINES), missing_ids),
            )
        draft.publish()


def repair_orphans(silver: Layer, customers: DataFrame) -> DataFrame:
    """Move orphaned lines that now match a customer to the repaired table, and return them.

    Both tables are updated in a single release, so each line is repaired exactly once.
    """
    with silver.draft() as draft:
        orphans = draft.read(ORPHAN_LINES)
        missing_ids = orphans.select("cust_id").distinct()
        resolved_keys = materialize(
            lookup_join(
                _keys_by_id(customers),
                missing_ids,
                "cust_id",
                ["cust_key"],
                "left_semi",
            )
        )
        repaired = lookup_join(
            orphans, resolved_keys, "cust_id", LINE_SALT_COLUMNS, "inner"
        )
        run_concurrently(
            silver.spark,
            lambda: draft.append(REPAIRED_LINES, repaired),
            lambda: draft.replace(
                ORPHAN_LINES, _exclude_customer_ids(orphans, resolved_keys)
            ),
        )
        draft.publish()
    return repaired


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """Return the repaired line count, sales and first order date per late-arriving customer."""
    return repaired.groupBy("cust_id", "cust_key").agg(
        count("*").alias("repaired_lines"),
        SALES.total().alias("repaired_sales"),
        F.min("order_date").alias("first_order_date"),
    )


def _keys_by_id(customers: DataFrame) -> DataFrame:
    return customers.select(col("customer_id").alias("cust_id"), "cust_key")


def _exclude_customer_ids(lines: DataFrame, ids: DataFrame) -> DataFrame:
    return lookup_join(
        lines, ids.select("cust_id"), "cust_id", LINE_SALT_COLUMNS, "left_anti"
    )
