"""Transform the raw tables into a star schema with two dimensions and an order line fact table."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.functions.text import clean_code, standard_gender
from tillhouse.operators.latest import (
    get_top_record_per_key,
    flatten_ranking,
    unique_value_or_null,
)
from tillhouse.operators.lookup import lookup_join, lookup_join_many

# Keep the latest record per key. All other columns break ties, so deduplication is deterministic.
CUSTOMER_RANKING = (
    ("created_date", "customer_id"),
    ("first_name", "last_name"),
    ("email", "phone", "gender"),
)
PRODUCT_RANKING = (
    ("launch_date", "product_id", "product_name", "category", "cost", "list_price"),
    ("discontinued_date",),
)

CUSTOMER_DETAILS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "gender",
)

# Columns used to salt joins on skewed customer or product keys. Nearly every job reads both anyway.
LINE_SALT_COLUMNS = ("order_date", "unit_price")


class StarSchema(NamedTuple):
    """The three silver tables."""

    dim_customer: DataFrame
    dim_product: DataFrame
    fact_orders: DataFrame


def standardize_customer_records(crm_records: DataFrame) -> DataFrame:
    """Standardize CRM customer column names and values, dropping records with a missing key."""
    normalized_codes = {
        "cust_key": clean_code("cust_key"),
        "gender": standard_gender("cust_gender"),
    }
    valid_records = crm_records.filter("trim(cust_key) <> ''").withColumns(
        normalized_codes
    )
    return valid_records.selectExpr(
        "cust_key",
        "cust_id AS customer_id",
        "trim(cust_firstname) AS first_name",
        "trim(cust_lastname) AS last_name",
        "cust_email AS email",
        "cust_phone AS phone",
        "gender",
        "cust_create_date AS created_date",
    )


def get_latest_customer_records(
    crm_records: DataFrame, read_in_full: bool = False
) -> DataFrame:
    """Return the latest record for each customer key.

    Set `read_in_full` if the whole result will be read. Records are then ranked in a single tier,
    which shuffles each column once.
    """
    ranking = [flatten_ranking(CUSTOMER_RANKING)] if read_in_full else CUSTOMER_RANKING
    return get_top_record_per_key(
        standardize_customer_records(crm_records), ["cust_key"], ranking
    )


def dim_customer(
    crm_records: DataFrame,
    birthdates: DataFrame,
    locations: DataFrame,
    read_in_full: bool = False,
) -> DataFrame:
    """Return the latest CRM record per customer key, with birthdate and location from the ERP."""
    latest = get_latest_customer_records(crm_records, read_in_full)
    return with_erp_details(latest, birthdates, locations).select(
        "cust_key",
        *CUSTOMER_DETAILS,
        "birthdate",
        "province",
        "country",
        "created_date",
    )


def with_erp_details(
    customers: DataFrame, birthdates: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add each customer's ERP birthdate and location, using null where ERP rows conflict.

    Both ERP tables are aggregated to one row per key first, so the joins cannot fan out and all
    three inputs share the same partitioning.
    """
    join_key = clean_code("cust_key").alias("cust_key")
    birthdate_lookup = birthdates.groupBy(join_key).agg(
        unique_value_or_null("birthdate").alias("birthdate")
    )
    location_lookup = locations.groupBy(join_key).agg(
        unique_value_or_null(clean_code("province")).alias("province"),
        unique_value_or_null("country").alias("country"),
    )
    return customers.join(birthdate_lookup, "cust_key", "left").join(
        location_lookup, "cust_key", "left"
    )


def standardize_product_records(crm_records: DataFrame) -> DataFrame:
    """Standardize CRM product column names and keys, dropping records with a missing key."""
    valid_records = crm_records.filter("trim(prd_key) <> ''").withColumn(
        "prd_key", clean_code("prd_key")
    )
    return valid_records.selectExpr(
        "prd_key",
        "prd_id AS product_id",
        "prd_name AS product_name",
        "prd_category AS category",
        "prd_cost AS cost",
        "prd_list_price AS list_price",
        "prd_launch_date AS launch_date",
        "prd_discontinued_date AS discontinued_date",
    )


def dim_product(crm_records: DataFrame) -> DataFrame:
    """Return the latest version per product key, marked active if it has no discontinued date."""
    records = standardize_product_records(crm_records)
    latest = get_top_record_per_key(records, ["prd_key"], PRODUCT_RANKING)
    return latest.selectExpr(*records.columns, "discontinued_date IS NULL AS is_active")


def order_lines(crm_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return all raw order lines with warehouse column names and normalized codes."""
    normalized_codes = {
        "prd_key": clean_code("prd_key"),
        "order_channel": clean_code("channel"),
    }
    return crm_lines.withColumns(normalized_codes).selectExpr(
        "ord_id AS order_id",
        "ord_number AS order_number",
        "cust_id AS customer_id",
        "prd_key",
        "qty",
        "unit_price",
        "order_date",
        "order_channel",
        *extra_columns,
    )


def fact_orders(
    crm_lines: DataFrame, customers: DataFrame, products: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each order line with its customer key and current product cost.

    Unmatched lines are kept. A line whose customer ID maps to two keys appears once per key. The
    ID is retained so that the line can be matched to a late-arriving customer.
    """
    lines = order_lines(crm_lines, *extra_columns)
    customer_keys = customers.select("customer_id", "cust_key")
    with_customer_key = lookup_join_many(
        lines, customer_keys, "customer_id", "cust_key", LINE_SALT_COLUMNS
    )
    with_cost = lookup_join(
        with_customer_key,
        products.select("prd_key", "cost"),
        "prd_key",
        LINE_SALT_COLUMNS,
    )
    return with_cost.select(
        "order_id",
        "order_number",
        "customer_id",
        "cust_key",
        "prd_key",
        "qty",
        "unit_price",
        "cost",
        "order_date",
        "order_channel",
        *extra_columns,
    )
