"""Named queries for customer identity resolution over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.identity.clusters import cluster_by_contact
from tillhouse.identity.matching import match_accounts
from tillhouse.sources.extracts import read_table


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer keys that share an email or phone, directly or transitively.

    This broad search for duplicate accounts also matches households, so the clusters need review.
    """
    return cluster_by_contact(read_table(spark, data_dir, "crm_cust_info"))


def customer_fuzzy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account with its proposed golden record.

    Duplicates split a person's history and inflate the customer count. A match requires a nearly
    identical name and one other shared attribute.
    """
    tables = ("crm_cust_info", "erp_cust_info", "erp_locations")
    return match_accounts(*(read_table(spark, data_dir, table) for table in tables))
