"""Dashboard extract: the gold sales table cast to the BI model's schema, plus its calendar."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.reports.calendars import order_calendar
from tillhouse.sources.files import Folder, TemporaryFolder
from tillhouse.sources.layers import PARQUET_WRITE_OPTIONS

SALES_TABLE = "sales_analytics"
CALENDAR_TABLE = "order_calendar"

# Archive folder for old extracts awaiting cleanup, and the marker file that identifies an extract.
SUPERSEDED = "_superseded"
_EXTRACT_MARKER = "_EXTRACT"

# Column data types in the dashboard model.
MODEL_TYPES = {
    "order_id": "bigint",
    "cust_key": "string",
    "prd_key": "string",
    "customer_name": "string",
    "gender": "string",
    "birthdate": "date",
    "customer_age": "bigint",
    "age_group": "string",
    "province": "string",
    "customer_segment": "string",
    "product_name": "string",
    "category": "string",
    "price_tier": "string",
    "qty": "bigint",
    "unit_price": "double",
    "cost": "double",
    "order_date": "date",
    "order_channel": "string",
}


def export_model(sales: DataFrame, path: str) -> dict[str, str]:
    """Overwrite the sales and calendar extracts under `path` and return their stable folder paths.

    Values that fail to cast become null. Both tables are fully staged before either is moved into
    place, so no stale files remain. The previous extract is archived under SUPERSEDED. If a table
    folder exists without the extract marker, it is left untouched and FileExistsError is raised.
    """
    spark = sales.sparkSession
    export_folder = Folder(sales.sparkSession, path)
    tables = (SALES_TABLE, CALENDAR_TABLE)
    for table in tables:
        if export_folder.exists(table) and not export_folder.exists(
            f"{table}/{_EXTRACT_MARKER}"
        ):
            raise FileExistsError(f"{export_folder.path}/{table} is not an extract")
    typed_sales = sales.select(
        *(col(name).try_cast(data_type) for name, data_type in MODEL_TYPES.items())
    )
    with TemporaryFolder(spark, export_folder.path, "_next") as staging_folder:
        typed_sales.write.options(**PARQUET_WRITE_OPTIONS).parquet(
            f"{staging_folder.path}/{SALES_TABLE}"
        )
        staged_sales = spark.read.schema(typed_sales.schema).parquet(
            f"{staging_folder.path}/{SALES_TABLE}"
        )
        order_calendar(staged_sales).write.parquet(
            f"{staging_folder.path}/{CALENDAR_TABLE}"
        )
        for table in tables:
            staging_folder.write_new(f"{table}/{_EXTRACT_MARKER}", "")
            if export_folder.exists(table):
                export_folder.move(
                    table,
                    f"{SUPERSEDED}/{staging_folder.name.removeprefix('_next-')}/{table}",
                )
            export_folder.move(f"{staging_folder.name}/{table}", table)
    return {table: f"{export_folder.path}/{table}" for table in tables}
