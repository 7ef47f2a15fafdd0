"""Streaming deduplication of CRM customer records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.latest import get_top_record_per_key
from tillhouse.plans.star import CUSTOMER_RANKING, standardize_customer_records
from tillhouse.sources.layers import Layer
from tillhouse.streaming.sinks import KeyedTable, start_stream

LATEST_CUSTOMERS = KeyedTable("latest_customers", ["cust_key"])


def track_latest_customers(
    crm_records: DataFrame, silver: Layer, every: str | None = None
) -> StreamingQuery:
    """Maintain each customer's top-ranked record and record count, regardless of arrival order.

    Runs the customer dimension's aggregation as a stream, with one state row per customer.
    """
    records = standardize_customer_records(crm_records)
    latest_df = get_top_record_per_key(
        records, ["cust_key"], CUSTOMER_RANKING, records_seen=count("*")
    )
    output_df = latest_df.select(*records.columns, "records_seen")
    return start_stream(
        output_df,
        silver,
        LATEST_CUSTOMERS.name,
        LATEST_CUSTOMERS.upsert,
        "update",
        every,
    )
