"""Key uniqueness and referential integrity checks for the star schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    isnull,
    lit,
    nvl2,
    when,
)

from tillhouse.functions.money import AMOUNT, SALES, or_zero
from tillhouse.functions.text import clean_code
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.stacking import union_by_name
from tillhouse.plans.star import LINE_SALT_COLUMNS
from tillhouse.sources.extracts import Sources

_CRM_KEYS = {"crm_cust_info": "cust_key", "crm_prd_info": "prd_key"}
_ERP_KEYS = {"erp_cust_info": "cust_key", "erp_locations": "cust_key"}


def find_key_violations(sources: Sources) -> DataFrame:
    """Return the key violations that abort a strict silver load.

    A CRM record without a key would produce a null dimension key, and a customer with multiple
    rows in an ERP table would be duplicated in the dimension. A single aggregation over all four
    tables detects both.
    """
    key, origin = col("key_value"), col("origin")
    key_columns = {**_CRM_KEYS, **_ERP_KEYS}
    source_keys = union_by_name(
        getattr(sources, table).select(
            clean_code(column).alias("key_value"), lit(table).alias("origin")
        )
        for table, column in key_columns.items()
    )
    rows_per_table = source_keys.groupBy(key).agg(
        *(count_if(origin == t).alias(t) for t in key_columns)
    )
    key_counts = rows_per_table.withColumn(
        "is_customer", col("crm_cust_info") > 0
    ).unpivot(
        ["key_value", "is_customer"], list(key_columns), "source_table", "source_rows"
    )
    is_crm_table = col("source_table").isin(*_CRM_KEYS)
    row_count = col("source_rows")
    violation_type = when(
        is_crm_table & key.isNull() & (row_count > 0), "null_key"
    ).when(
        ~is_crm_table & key.isNotNull() & col("is_customer") & (row_count > 1),
        "repeated_key",
    )
    classified_keys = key_counts.select(
        "source_table", key, violation_type.alias("breach"), row_count
    )
    return classified_keys.filter(col("breach").isNotNull())


def find_suspect_customer_ids(crm_customers: DataFrame) -> DataFrame:
    """Return null and duplicate customer IDs with their record and distinct key counts."""
    id_counts = crm_customers.groupBy("cust_id").agg(
        count("*").alias("records"),
        count_distinct(clean_code("cust_key")).alias("distinct_keys"),
    )
    return id_counts.filter(col("cust_id").isNull() | (col("records") > 1))


def summarise_customer_id_issues(
    crm_customers: DataFrame, dim_customer: DataFrame, crm_lines: DataFrame
) -> DataFrame:
    """Return the IDs from `find_suspect_customer_ids` with their double-counted lines and sales.

    Multiple versions of one customer are harmless. An ID that maps to multiple dimension keys
    causes join fan-out, duplicating each of its order lines in the fact table.
    """
    cust_id = col("cust_id")
    suspect_ids = find_suspect_customer_ids(crm_customers)
    key_counts = dim_customer.groupBy("customer_id").agg(
        count("*").alias("current_keys")
    )
    extra_copies = greatest(or_zero("current_keys") - 1, lit(0))
    return (
        suspect_ids.join(_aggregate_sales_per_id(crm_lines), "cust_id", "left")
        .join(key_counts, cust_id.eqNullSafe(col("customer_id")), "left")
        .select(
            *suspect_ids.columns,
            or_zero("current_keys").alias("current_keys"),
            or_zero("order_lines").alias("order_lines"),
            (or_zero("order_lines") * extra_copies).alias("extra_lines"),
            (or_zero("total_sales") * extra_copies).cast(AMOUNT).alias("extra_sales"),
        )
    )


def with_dimension_matches(
    crm_lines: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Add the customer and product match status to each raw line without duplicating rows.

    Also adds the normalised `product` key and the `customer_keys` count for the line's customer ID.
    """
    joined = lookup_join(
        crm_lines, _count_keys_per_id(dim_customer), "cust_id", LINE_SALT_COLUMNS
    )
    match_exprs = {
        "customer_link": _match_status("cust_id", "customer_keys"),
        "product_link": _match_status("product", "product_keys"),
        "is_orphan": isnull("customer_keys") | isnull("product_keys"),
    }
    return _with_product(joined, dim_product).withColumns(match_exprs)


def compute_line_totals(
    crm_lines: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    violation_exprs: Mapping[str, Column],
) -> DataFrame:
    """Return one row with raw, fan-out and orphan line counts and the sums of `violation_exprs`.

    Lines are pre-aggregated by customer ID before the customer join, so only counts are shuffled.
    """
    count_exprs = {"bronze_rows": lit(1), **violation_exprs}
    grouped = _with_product(crm_lines.withColumns(count_exprs), dim_product).groupBy(
        "cust_id"
    )
    counts_per_id = grouped.agg(
        count_if(isnull("product_keys")).alias("without_product"),
        *(F.sum(name).alias(name) for name in count_exprs),
    )
    line_count = col("bronze_rows")
    key_count = col("customer_keys")
    orphan_count = nvl2(key_count, col("without_product"), line_count)
    return counts_per_id.join(_count_keys_per_id(dim_customer), "cust_id", "left").agg(
        F.sum(line_count * (key_count - 1)).alias("added_rows"),
        *(or_zero(F.sum(name)).alias(name) for name in count_exprs),
        or_zero(F.sum(orphan_count)).alias("missing_dimension_keys"),
    )


def find_orphan_lines(
    crm_lines: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Return order lines whose customer ID or product key is null or has no dimension match."""
    orphans = with_dimension_matches(crm_lines, dim_customer, dim_product).filter(
        "is_orphan"
    )
    output_columns = [
        "ord_id",
        "cust_id",
        "product AS prd_key",
        "qty",
        "unit_price",
        "order_date",
    ]
    return orphans.selectExpr(*output_columns, "customer_link", "product_link")


def classify_orphan_causes(
    crm_lines: DataFrame,
    dim_customer: DataFrame,
    crm_customers: DataFrame,
    customer_delta: DataFrame,
) -> DataFrame:
    """Return customer IDs that appear on order lines but not in the dimension, with a `cause`.

    Causes in priority order: late_record (the ID is in the customer delta), superseded_record
    (only on an outdated record), keyless_record (only on a record without a key), and no_record.
    """
    has_key = clean_code("cust_key").isNotNull()
    records_by_cause = {
        "dimension": dim_customer.select(col("customer_id").alias("cust_id")),
        "late_record": customer_delta.filter(has_key),
        "superseded_record": crm_customers.filter(has_key),
        "keyless_record": union_by_name([crm_customers, customer_delta]).filter(
            ~has_key
        ),
    }
    candidate_causes = union_by_name(
        df.select("cust_id", lit(priority).alias("place"))
        for priority, df in enumerate(records_by_cause.values())
    )
    primary_cause = get(lit(list(records_by_cause)), F.min("place")).alias("cause")
    return (
        _aggregate_sales_per_id(crm_lines)
        .join(candidate_causes.groupBy("cust_id").agg(primary_cause), "cust_id", "left")
        .fillna({"cause": "no_record"})
        .filter(col("cause") != "dimension")
        .select("cust_id", "cause", "order_lines", "total_sales")
    )


def _aggregate_sales_per_id(crm_lines: DataFrame) -> DataFrame:
    grouped = crm_lines.filter(col("cust_id").isNotNull()).groupBy("cust_id")
    return grouped.agg(
        count("*").alias("order_lines"), SALES.total().alias("total_sales")
    )


def _count_keys_per_id(dim_customer: DataFrame) -> DataFrame:
    grouped = dim_customer.groupBy(col("customer_id").alias("cust_id"))
    return grouped.agg(count("*").alias("customer_keys"))


def _with_product(crm_lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    product_keys = dim_product.select(
        col("prd_key").alias("product"), lit(1).alias("product_keys")
    )
    normalised_lines = crm_lines.withColumn("product", clean_code("prd_key"))
    return lookup_join(normalised_lines, product_keys, "product", LINE_SALT_COLUMNS)


def _match_status(key: str, count_column: str) -> Column:
    return (
        when(col(key).isNull(), "missing")
        .when(col(count_column) > 0, "ok")
        .otherwise("unknown")
    )
