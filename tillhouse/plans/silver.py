"""Silver layer: write the star schema, validate its keys and publish it atomically."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from tillhouse.functions.dates import timestamp_literal, utc_now
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.sizing import estimate_task_count
from tillhouse.plans import fact_changes, quarantine, star
from tillhouse.plans.run_log import RunLog
from tillhouse.quality.keys import find_key_violations
from tillhouse.sources.extracts import Sources
from tillhouse.sources.layers import Draft, Layer
from tillhouse.sources.schemas import (
    LOAD_TIMESTAMP_COLUMN,
    SILVER_SCHEMAS,
    TIMESTAMP,
    conform_to_schema,
)
from tillhouse.sources.scratch import Materializer, materialize, create_scratch_folder

LAYER = "silver"


class KeyViolationError(Exception):
    """Raised for null or duplicate dimension keys. `breaches` holds the count per dimension."""

    def __init__(self, violation_counts: Mapping[str, int]) -> None:
        summary = ", ".join(
            f"{count} in {table}" for table, count in sorted(violation_counts.items())
        )
        super().__init__(f"null or repeated keys: {summary}")
        self.breaches = dict(violation_counts)


class Dimension(NamedTuple):
    """Definition of a dimension table, its key and the quarantine for its rejected source rows."""

    table: str
    key: str
    rows: Callable[[Sources], DataFrame]
    quarantine_table: str
    rejected: Callable[[Sources, Materializer], DataFrame]


CUSTOMERS = Dimension(
    table="dim_customer",
    key="cust_key",
    rows=lambda sources: star.dim_customer(
        sources.crm_cust_info,
        sources.erp_cust_info,
        sources.erp_locations,
        read_in_full=True,
    ),
    quarantine_table=quarantine.CUSTOMER_QUARANTINE,
    rejected=quarantine.rejected_customer_records,
)
PRODUCTS = Dimension(
    table="dim_product",
    key="prd_key",
    rows=lambda sources: star.dim_product(sources.crm_prd_info),
    quarantine_table=quarantine.PRODUCT_QUARANTINE,
    rejected=lambda sources, _store: quarantine.find_rejected_product_records(sources),
)


def load_star_schema(
    silver: Layer, sources: Sources, log: RunLog, strict: bool = False
) -> None:
    """Atomically replace the three silver tables. On failure, readers still see the previous ones.

    CRM records with missing keys and conflicting ERP rows are quarantined. In `strict` mode, these
    records or any duplicate ERP rows fail the load before anything is written.
    """
    if strict:
        log.run(LAYER, {"check_source_keys": partial(_validate_keys, sources)})
    with silver.draft() as draft:
        loader = _SilverLoader(draft, sources, utc_now())
        dimensions = (CUSTOMERS, PRODUCTS)
        log.run(
            LAYER,
            {f"load_{d.table}": partial(loader.write_dimension, d) for d in dimensions},
        )
        dimension_dfs = [draft.read(dimension.table) for dimension in dimensions]
        log.run(
            LAYER,
            {
                "load_fact_orders": partial(loader.write_facts, *dimension_dfs),
                **{
                    f"check_{d.table}": partial(loader.check_key, d) for d in dimensions
                },
                **{
                    f"quarantine_{d.table}": partial(loader.write_rejected, d)
                    for d in dimensions
                },
            },
        )
        log.run(LAYER, {"publish_silver": draft.publish})


def load_dimension(silver: Layer, sources: Sources, dimension: Dimension) -> None:
    """Replace one dimension and its quarantine table, leaving the other tables unchanged."""
    with silver.draft() as draft:
        loader = _SilverLoader(draft, sources, utc_now())
        run_concurrently(
            silver.spark,
            partial(loader.write_dimension, dimension),
            partial(loader.write_rejected, dimension),
        )
        loader.check_key(dimension)
        draft.publish()


def load_facts(silver: Layer, sources: Sources) -> None:
    """Replace only the fact table, deriving customer keys and product costs from `sources`."""
    with silver.draft() as draft:
        loader = _SilverLoader(draft, sources, utc_now())
        loader.write_facts(CUSTOMERS.rows(sources), PRODUCTS.rows(sources))
        draft.publish()


def with_load_timestamp(df: DataFrame, table: str, loaded_at: datetime) -> DataFrame:
    """Add the load timestamp and conform the result to the silver table's declared schema."""
    return conform_to_schema(
        df.withColumn(LOAD_TIMESTAMP_COLUMN, timestamp_literal(loaded_at)),
        SILVER_SCHEMAS[table],
    )


class _SilverLoader(NamedTuple):
    draft: Draft
    sources: Sources
    loaded_at: datetime

    def write_dimension(self, dimension: Dimension) -> int:
        df = with_load_timestamp(
            dimension.rows(self.sources), dimension.table, self.loaded_at
        )
        return self.draft.replace(dimension.table, df)

    def write_rejected(self, dimension: Dimension) -> None:
        with create_scratch_folder(self.draft.spark, "keys") as scratch:
            rejected = dimension.rejected(
                self.sources, partial(materialize, within=scratch)
            )
            self.draft.replace(dimension.quarantine_table, rejected)

    def check_key(self, dimension: Dimension) -> None:
        df = self.draft.read(dimension.table)
        (violation_count,) = df.agg(
            F.count("*") - count_distinct(dimension.key)
        ).first()
        if violation_count:
            raise KeyViolationError({dimension.table: violation_count})

    def write_facts(self, customers: DataFrame, products: DataFrame) -> int:
        lines = self.sources.crm_sales_details
        facts = star.fact_orders(lines, customers, products)
        with_exported_at = facts.withColumn("exported_at", lit(None).cast(TIMESTAMP))
        df = with_load_timestamp(with_exported_at, "fact_orders", self.loaded_at)
        fact_changes.record_full_load(self.draft)
        month = fact_changes.month_key("order_date")
        return self.draft.replace(
            "fact_orders", df, month, buckets=estimate_task_count(lines, customers)
        )


def _validate_keys(sources: Sources) -> None:
    is_product = col("source_table") == "crm_prd_info"
    dimension = when(is_product, PRODUCTS.table).otherwise(CUSTOMERS.table)
    violation_counts = dict(
        find_key_violations(sources).groupBy(dimension).count().collect()
    )
    if violation_counts:
        raise KeyViolationError(violation_counts)
