"""Incremental order line updates that rewrite only the affected month partitions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, nvl2, struct

from tillhouse.functions.dates import timestamp_literal, utc_now
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.stacking import union_by_name
from tillhouse.plans.fact_changes import month_key, record_merge, record_net_rows_added
from tillhouse.plans.silver import with_load_timestamp
from tillhouse.plans.star import LINE_SALT_COLUMNS
from tillhouse.sources.buckets import keeping_buckets
from tillhouse.sources.layers import Draft
from tillhouse.sources.schemas import LOAD_TIMESTAMP_COLUMN
from tillhouse.sources.scratch import materialize, create_scratch_folder

FACTS = "fact_orders"


class MergeResult(NamedTuple):
    """The month partitions rewritten by a merge and the number of new lines in them."""

    months: list[int]
    lines: int


def filter_lines_by_keys(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `lines` to the single-column DataFrame `keys`.

    The key range is pushed down to the scan, so new order IDs skip all old row groups and nothing
    is read if `keys` is empty.
    """
    (key,) = keys.columns
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    return lookup_join(
        lines.filter(col(key).between(min_key, max_key)),
        keys,
        key,
        LINE_SALT_COLUMNS,
        "left_semi",
    )


def collect_months(lines: DataFrame) -> list[int]:
    """Return the sorted, distinct month keys of the order lines."""
    months = lines.select(month_key("order_date")).distinct()
    return sorted(month for (month,) in months.collect())


def replace_lines(
    draft: Draft,
    keys: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    months: list[int] | None = None,
) -> MergeResult:
    """Replace the stored lines matching `keys` with the result of applying `transform` to them.

    Only the partitions in `months` are rewritten, by default those containing matching lines.
    """
    with create_scratch_folder(draft.spark, "lines") as scratch:
        # Materialize the keys so the broadcast decision uses their size, not the whole delta's.
        keys = materialize(keys, scratch)
        if months is None:
            months = collect_months(filter_lines_by_keys(draft.read(FACTS), keys))
        if not months:
            return MergeResult([], 0)
        existing, (key,) = draft.read(FACTS, months), keys.columns
        old_lines = materialize(
            lookup_join(existing, keys, key, LINE_SALT_COLUMNS, "left_semi"), scratch
        )
        new_lines = materialize(
            with_load_timestamp(transform(old_lines), FACTS, utc_now()), scratch
        )
        unchanged = lookup_join(
            draft.read_in_buckets(FACTS, months),
            keys,
            key,
            LINE_SALT_COLUMNS,
            "left_anti",
        )
        merged = union_by_name([new_lines, unchanged])
        with keeping_buckets(draft.spark):
            removed_count, added_count, _ = run_concurrently(
                draft.spark,
                old_lines.count,
                new_lines.count,
                lambda: draft.replace_parts(
                    FACTS, merged, month_key("order_date"), months
                ),
            )
    record_merge(draft, months)
    record_net_rows_added(draft, FACTS, added_count - removed_count)
    return MergeResult(months, added_count)


def update_lines(draft: Draft, updates: DataFrame, key: str) -> None:
    """Update matching lines with the non-key columns of `updates`, which has one row per key.

    Unlike `replace_lines`, this does not stage lines or move them between buckets, so it costs one
    rewrite of the affected month partitions regardless of how many lines change.
    """
    months = collect_months(
        filter_lines_by_keys(draft.read(FACTS), updates.select(key))
    )
    if not months:
        return
    existing = draft.read_in_buckets(FACTS, months)
    timestamped = updates.withColumn(
        LOAD_TIMESTAMP_COLUMN, timestamp_literal(utc_now())
    )
    update_columns = timestamped.drop(key).columns
    new_values = col("_new")
    joined = lookup_join(
        existing,
        timestamped.select(key, struct(*update_columns).alias("_new")),
        key,
        LINE_SALT_COLUMNS,
    )
    update_exprs = {
        name: nvl2(new_values, new_values[name], col(name)) for name in update_columns
    }
    updated_lines = joined.withColumns(update_exprs).select(*existing.columns)
    with keeping_buckets(draft.spark):
        draft.replace_parts(FACTS, updated_lines, month_key("order_date"), months)
    record_merge(draft, months)
