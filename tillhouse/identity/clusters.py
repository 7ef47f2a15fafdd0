"""Clustering of customer accounts by shared contact details."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit

from tillhouse.functions.text import usable_email, usable_phone
from tillhouse.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans.star import standardize_customer_records


def cluster_by_contact(crm_records: DataFrame) -> DataFrame:
    """Return each customer key with its cluster's minimum key and size.

    Two keys are linked if any of their current or historical records share an email or phone
    number. Clusters are the connected components of the resulting graph.
    """
    records = standardize_customer_records(crm_records)
    # Emails contain "@" and phone numbers only digits, so they can share a column without colliding.
    contact = explode(array(usable_email("email"), usable_phone("phone"))).alias(
        "contact"
    )
    contacts = records.select("cust_key", contact).dropna()
    components = connected_components(
        build_edges_by_shared_value(contacts, "cust_key", "contact")
    )
    components_with_size = lookup_join(
        components, components.groupBy("root").count(), "root", ["node"]
    )
    keys = records.select("cust_key").distinct()
    return keys.join(
        components_with_size, col("cust_key") == col("node"), "left"
    ).select(
        "cust_key",
        coalesce("root", "cust_key").alias("cluster_key"),
        coalesce("count", lit(1)).alias("cluster_size"),
    )
