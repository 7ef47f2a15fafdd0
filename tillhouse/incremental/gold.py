"""Incremental refresh of the gold layer after merges, rewriting only changed month partitions."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.incremental.facts import FACTS, filter_lines_by_keys, collect_months
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans import gold
from tillhouse.plans.fact_changes import month_key, get_changed_months
from tillhouse.plans.gold import SALES_TABLE
from tillhouse.plans.run_log import RunLog, build_load_actions
from tillhouse.plans.star import LINE_SALT_COLUMNS, StarSchema
from tillhouse.sources.buckets import keeping_buckets
from tillhouse.sources.layers import UNPARTITIONED, Draft, Layer, Release
from tillhouse.sources.scratch import materialize, create_scratch_folder

# Maps each silver dimension to its gold table, its key and the columns denormalised onto the sales
# lines. Customer age is excluded because it is computed at read time.
_DENORMALISED_COLUMNS = {
    "dim_customer": (
        "dim_customer_info",
        "cust_key",
        [
            "customer_name",
            *(name for name in gold.CUSTOMER_ATTRIBUTES if name != "customer_age"),
        ],
    ),
    "dim_product": ("dim_product_info", "prd_key", gold.PRODUCT_ATTRIBUTES),
}


def refresh_gold(
    gold_layer: Layer, silver_layer: Layer, as_of: date, log: RunLog
) -> None:
    """Refresh gold to match the output of `publish_gold`, preserving streamed lines.

    Stale partitions are derived from the two layers' published releases, so this catches up after
    any number of merges or a crash. A streamed line is dropped once its order has been merged.
    """
    silver = silver_layer.current()
    previous_gold = gold_layer.current()
    previous_silver = Release(
        silver_layer, previous_gold.notes.get(gold.SILVER_RELEASE_KEY, 0)
    )
    star = StarSchema(*map(silver.read, StarSchema._fields))
    changed_months = get_changed_months(silver, previous_silver.number)
    if changed_months is None:
        gold.publish_gold(gold_layer, star, as_of, log, silver_release=silver.number)
        return

    # Age groups and segments only roll over when the as-of year changes.
    year_changed = previous_gold.notes[gold.AS_OF_YEAR_KEY] != as_of.year
    changed_dimensions = [
        name
        for name in _DENORMALISED_COLUMNS
        if year_changed or silver.paths(name) != previous_silver.paths(name)
    ]
    with gold_layer.draft() as draft:

        def load_sales() -> int:
            stale_months = set(changed_months)
            for table, key, columns in map(
                _DENORMALISED_COLUMNS.get, changed_dimensions
            ):
                remaining_paths = silver.paths(
                    FACTS, {*silver.parts(FACTS), UNPARTITIONED} - stale_months
                )
                # The diff shuffles both dimension versions, so skip it if all months are stale.
                if not remaining_paths:
                    break
                new_dim, old_dim = (
                    version.read(table).select(key, *columns)
                    for version in (draft, previous_gold)
                )
                changed_keys = new_dim.subtract(old_dim).select(key)
                stale_months.update(
                    _find_affected_months(
                        silver.read_paths(FACTS, remaining_paths), changed_keys
                    )
                )
            if not stale_months:
                return 0
            _drop_merged_orders(draft, silver.read(FACTS, changed_months))
            dimensions = map(draft.read, gold.GoldTables._fields[:2])
            sales = gold.sales_analytics(
                silver.read_in_buckets(FACTS, stale_months), *dimensions
            )
            with keeping_buckets(gold_layer.spark):
                return draft.replace_parts(
                    SALES_TABLE, sales, month_key("order_date"), stale_months
                )

        log.run(
            gold.LAYER, build_load_actions(draft, gold.build_dimensions(star, as_of))
        )
        log.run(gold.LAYER, {"merge_sales_analytics": load_sales})
        gold.record_build_metadata(draft, as_of, silver.number)
        log.run(gold.LAYER, {"publish_gold": draft.publish})


def _find_affected_months(facts: DataFrame, keys: DataFrame) -> list[int]:
    with create_scratch_folder(facts.sparkSession, "keys") as scratch:
        return collect_months(filter_lines_by_keys(facts, materialize(keys, scratch)))


def _drop_merged_orders(draft: Draft, facts: DataFrame) -> None:
    if draft.paths(SALES_TABLE, [UNPARTITIONED]):
        merged_order_ids = (
            facts.filter("exported_at IS NOT NULL").select("order_id").distinct()
        )
        unmerged_lines = lookup_join(
            draft.read(SALES_TABLE, [UNPARTITIONED]),
            merged_order_ids,
            "order_id",
            LINE_SALT_COLUMNS,
            "left_anti",
        )
        draft.replace_parts(SALES_TABLE, unmerged_lines, None, [UNPARTITIONED])
