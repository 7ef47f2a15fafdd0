"""Quarantine rows rejected by silver, with their source table, rejection reason and full record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, to_json

from tillhouse.functions.text import clean_code
from tillhouse.operators.latest import has_conflicting_values
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.sizing import worth_broadcasting
from tillhouse.operators.stacking import union_by_name
from tillhouse.sources.extracts import Sources
from tillhouse.sources.layers import Draft
from tillhouse.sources.scratch import Materializer, materialize

CUSTOMER_QUARANTINE = "rejected_customer_records"
PRODUCT_QUARANTINE = "rejected_product_records"
ORDER_QUARANTINE = "rejected_order_lines"


def rejected_customer_records(
    sources: Sources, store: Materializer = materialize
) -> DataFrame:
    """Return CRM records with a missing key and all ERP rows for keys with conflicting values."""
    has_birthdate_conflict = has_conflicting_values("birthdate")
    has_location_conflict = has_conflicting_values(
        clean_code("province")
    ) | has_conflicting_values("country")
    return union_by_name(
        [
            find_missing_key_records(
                sources.crm_cust_info, "crm_cust_info", "cust_key"
            ),
            _find_conflicting_rows(
                sources.erp_cust_info, "erp_cust_info", has_birthdate_conflict, store
            ),
            _find_conflicting_rows(
                sources.erp_locations, "erp_locations", has_location_conflict, store
            ),
        ]
    )


def find_rejected_product_records(sources: Sources) -> DataFrame:
    """Return quarantine rows for product records with a missing key."""
    return find_missing_key_records(sources.crm_prd_info, "crm_prd_info", "prd_key")


def find_missing_key_records(
    df: DataFrame, source_table: str, key_column: str
) -> DataFrame:
    """Return quarantine rows for records whose key is null or blank."""
    return to_quarantine_rows(
        df.filter(clean_code(key_column).isNull()), source_table, "missing_key"
    )


def to_quarantine_rows(df: DataFrame, source_table: str, reason: str) -> DataFrame:
    """Convert rows to the shared silver quarantine schema, serializing each record as JSON."""
    return df.select(
        lit(source_table).alias("source_table"),
        lit(reason).alias("reason"),
        to_json(struct("*")).alias("record"),
    )


def add_to_quarantine(draft: Draft, table: str, rejected: DataFrame) -> None:
    """Append rows that are not already quarantined, so replaying a delta is idempotent."""
    if table in draft.tables:
        existing = draft.read(table).select("record").distinct()
        rejected = lookup_join(rejected, existing, "record", [], "left_anti").select(
            *rejected.columns
        )
    draft.append(table, rejected)


def _find_conflicting_rows(
    erp_rows: DataFrame, source_table: str, has_conflict: Column, store: Materializer
) -> DataFrame:
    keyed = erp_rows.withColumn("_key", clean_code("cust_key"))
    conflicts = (
        keyed.groupBy("_key").agg(has_conflict.alias("_disputed")).filter("_disputed")
    )
    conflicting_keys = conflicts.select("_key")
    if not worth_broadcasting(conflicting_keys, keyed):
        # Materialize the keys so the broadcast decision uses their size, not the full ERP table's.
        conflicting_keys = store(conflicting_keys)
    conflicting_rows = lookup_join(
        keyed, conflicting_keys, "_key", erp_rows.columns, "left_semi"
    )
    return to_quarantine_rows(
        conflicting_rows.drop("_key"), source_table, "conflicting_values"
    )
