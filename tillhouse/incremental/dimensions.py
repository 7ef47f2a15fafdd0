"""Incremental dimension upserts, with changes propagated to the stored order lines.

A record replaces the existing one only if it would rank higher in a full load, so stale, replayed
and out-of-order deltas all produce the same tables. Unchanged rows keep their load timestamp.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, nvl2, struct

from tillhouse.functions.dates import utc_now
from tillhouse.incremental.facts import FACTS, replace_lines, update_lines
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.latest import Ranking, flatten_ranking
from tillhouse.operators.lookup import lookup_join, lookup_join_many
from tillhouse.operators.sizing import worth_broadcasting
from tillhouse.plans import star
from tillhouse.plans.fact_changes import record_net_rows_added
from tillhouse.plans.quarantine import add_to_quarantine, find_missing_key_records
from tillhouse.plans.silver import CUSTOMERS, PRODUCTS, Dimension, with_load_timestamp
from tillhouse.plans.star import LINE_SALT_COLUMNS
from tillhouse.sources.files import TemporaryFolder
from tillhouse.sources.layers import Draft, Layer
from tillhouse.sources.scratch import materialize, create_scratch_folder


def upsert_customers(
    silver: Layer, delta: DataFrame, birthdates: DataFrame, locations: DataFrame
) -> DataFrame:
    """Upsert CRM customer records and return the changed rows with their `change_type`.

    Order lines of any customer ID that gains or loses a key are rekeyed in the same release.
    """
    with create_scratch_folder(
        silver.spark, "keys"
    ) as scratch, silver.draft() as draft:
        incoming = star.get_latest_customer_records(delta)
        upserts = _select_newer_records(
            draft, CUSTOMERS, incoming, star.CUSTOMER_RANKING, scratch
        )
        rejected = find_missing_key_records(delta, "crm_cust_delta", "cust_key")
        enriched = star.with_erp_details(upserts, birthdates, locations)
        changes = _upsert(draft, CUSTOMERS, enriched, rejected, scratch)
        id_changes = changes.filter("NOT (customer_id <=> held.customer_id)")
        affected_ids = id_changes.selectExpr(
            "explode(array(customer_id, held.customer_id)) AS customer_id"
        )
        if FACTS in draft.tables:
            customers = draft.read(CUSTOMERS.table)
            replace_lines(
                draft,
                affected_ids.dropna().distinct(),
                lambda lines: _rekey_lines(lines, customers),
            )
        draft.publish()
    return changes


def upsert_products(silver: Layer, delta: DataFrame) -> DataFrame:
    """Upsert product records and return the changed rows with their `change_type`.

    Cost changes are applied to all of the product's stored order lines in the same release.
    """
    with create_scratch_folder(
        silver.spark, "keys"
    ) as scratch, silver.draft() as draft:
        incoming = star.dim_product(delta)
        upserts = _select_newer_records(
            draft, PRODUCTS, incoming, star.PRODUCT_RANKING, scratch
        )
        rejected = find_missing_key_records(delta, "crm_prd_info", "prd_key")
        changes = _upsert(draft, PRODUCTS, upserts, rejected, scratch)
        cost_changes = changes.filter("NOT (cost <=> held.cost)").select(
            "prd_key", "cost"
        )
        if FACTS in draft.tables:
            update_lines(draft, cost_changes, "prd_key")
        draft.publish()
    return changes


def _select_newer_records(
    draft: Draft,
    dimension: Dimension,
    incoming: DataFrame,
    ranking: Ranking,
    scratch: TemporaryFolder,
) -> DataFrame:
    """Return records that are new or outrank the existing row, with its ranking values in `held`."""
    key = dimension.key
    rank = struct(*flatten_ranking(ranking))
    existing_rank = col("held")
    existing = draft.read(dimension.table)
    # Filter the dimension to the incoming keys first to avoid shuffling it for a small delta.
    matched = existing.join(
        _prepare_join_keys(existing, incoming.select(key), scratch), key, "left_semi"
    )
    return (
        incoming.join(matched.select(key, rank.alias("held")), key, "left")
        .filter(existing_rank.isNull() | (rank > existing_rank))
        .withColumn("change_type", nvl2(existing_rank, lit("updated"), lit("inserted")))
    )


def _upsert(
    draft: Draft,
    dimension: Dimension,
    upserts: DataFrame,
    rejected: DataFrame,
    scratch: TemporaryFolder,
) -> DataFrame:
    table = dimension.table
    changes_table = f"{dimension.table}_changes"
    change_count, _ = run_concurrently(
        draft.spark,
        lambda: draft.replace(changes_table, upserts),
        lambda: add_to_quarantine(draft, dimension.quarantine_table, rejected),
    )
    changes = draft.read(changes_table)
    if change_count:
        existing, key = draft.read(table), dimension.key
        unchanged = existing.join(
            _prepare_join_keys(existing, changes.select(key), scratch), key, "left_anti"
        )
        draft.replace(
            table, unchanged.unionByName(with_load_timestamp(changes, table, utc_now()))
        )
        record_net_rows_added(draft, table, changes.filter("held IS NULL").count())
    return changes


def _prepare_join_keys(
    dimension_df: DataFrame, keys: DataFrame, scratch: TemporaryFolder
) -> DataFrame:
    """Broadcast the join keys if small enough, based on their size rather than the full records'."""
    if not worth_broadcasting(keys, dimension_df):
        keys = materialize(keys, scratch)
    return broadcast(keys) if worth_broadcasting(keys, dimension_df) else keys


def _rekey_lines(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Deduplicate lines (stored once per customer key) by keeping the minimum key, then rekey."""
    lines = lines.withColumn("purchase", struct("customer_id", "order_id"))
    min_keys = lines.groupBy("purchase").agg(F.min("cust_key").alias("least_key"))
    deduplicated = lookup_join(lines, min_keys, "purchase", LINE_SALT_COLUMNS).filter(
        "cust_key <=> least_key"
    )
    keys = customers.select("customer_id", "cust_key")
    return lookup_join_many(
        deduplicated.drop("cust_key"),
        keys,
        "customer_id",
        "cust_key",
        LINE_SALT_COLUMNS,
    )
