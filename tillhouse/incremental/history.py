"""Customer history as a Type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, substring, xxhash64

from tillhouse.operators.latest import get_top_record_per_key
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ordered import with_running_totals
from tillhouse.plans.star import CUSTOMER_DETAILS, standardize_customer_records
from tillhouse.sources.layers import Layer
from tillhouse.sources.scratch import materialize, create_scratch_folder

CUSTOMER_HISTORY = "customer_history"


def record_versions(silver: Layer, crm_records: DataFrame, buckets: int = 16) -> None:
    """Merge CRM records into the history table, creating it with `buckets` hash buckets if needed.

    Only buckets containing an incoming customer key are rewritten, and only those customers are
    resequenced. This closes their open validity periods and inserts late-arriving versions in order.
    """
    records = standardize_customer_records(crm_records).withColumnRenamed(
        "created_date", "valid_from"
    )
    with silver.draft() as draft:
        buckets = draft.notes.setdefault(f"{CUSTOMER_HISTORY}_buckets", buckets)
        bucket = pmod(xxhash64("cust_key"), buckets)
        if CUSTOMER_HISTORY in draft.tables:
            affected_buckets = [
                bucket_id
                for (bucket_id,) in records.select(bucket).distinct().collect()
            ]
            existing = draft.read(CUSTOMER_HISTORY, affected_buckets)
            keys = records.select("cust_key").distinct()
            matched = lookup_join(
                existing, keys, "cust_key", ["valid_from"], "left_semi"
            )
            unchanged = lookup_join(
                existing, keys, "cust_key", ["valid_from"], "left_anti"
            )
            with create_scratch_folder(silver.spark, "versions") as scratch:
                combined = materialize(
                    records.unionByName(matched.select(*records.columns)), scratch
                )
                history = build_scd2_versions(combined).unionByName(unchanged)
                draft.replace_parts(CUSTOMER_HISTORY, history, bucket, affected_buckets)
        else:
            draft.replace(CUSTOMER_HISTORY, build_scd2_versions(records), bucket)
        draft.publish()


def build_scd2_versions(records: DataFrame) -> DataFrame:
    """Build one numbered version per key and `valid_from`, valid until the next version starts.

    Records with a null `valid_from` form the first version. Each key is sorted in one-minute slices,
    so a skewed key (e.g. millions of versions from a faulty feed) is still spread across tasks.
    """
    versions = get_top_record_per_key(
        records, ["cust_key", "valid_from"], [CUSTOMER_DETAILS]
    )
    sequenced = with_running_totals(
        versions,
        keys=["cust_key"],
        order="valid_from",
        slice_by=substring(
            col("valid_from").cast("string"), 1, len("yyyy-mm-dd hh:mm")
        ),
        totals={"version_no": lit(1)},
        successor="valid_to",
    )
    return sequenced.select(
        "cust_key",
        col("version_no").cast("int"),
        *CUSTOMER_DETAILS,
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
