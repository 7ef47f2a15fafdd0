"""Explicit schemas for all warehouse inputs and the silver star schema. None are inferred."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
MONEY = DecimalType(10, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `base_fields` followed by nullable `columns`, in the order given."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


# The five CRM and ERP extracts. Column order matches the CSV exports.
SOURCE_SCHEMAS = {
    "crm_cust_info": build_schema(
        cust_id=BIGINT,
        cust_key=TEXT,
        cust_firstname=TEXT,
        cust_lastname=TEXT,
        cust_email=TEXT,
        cust_phone=TEXT,
        cust_gender=TEXT,
        cust_create_date=TIMESTAMP,
    ),
    "crm_prd_info": build_schema(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_name=TEXT,
        prd_category=TEXT,
        prd_subcategory=TEXT,
        prd_cost=MONEY,
        prd_list_price=MONEY,
        prd_launch_date=DATE,
        prd_discontinued_date=DATE,
    ),
    "crm_sales_details": build_schema(
        ord_id=BIGINT,
        ord_number=TEXT,
        cust_id=BIGINT,
        prd_key=TEXT,
        qty=INT,
        unit_price=MONEY,
        order_date=TIMESTAMP,
        ship_date=TIMESTAMP,
        due_date=TIMESTAMP,
        channel=TEXT,
        status=TEXT,
    ),
    "erp_cust_info": build_schema(cust_key=TEXT, birthdate=DATE),
    "erp_locations": build_schema(
        cust_key=TEXT,
        street_address=TEXT,
        city=TEXT,
        province=TEXT,
        postal_code=TEXT,
        country=TEXT,
    ),
}

# Maximum length, in code points, of each text column in the five extracts.
TEXT_WIDTHS = {
    "cust_key": 35,
    "cust_firstname": 100,
    "cust_lastname": 100,
    "cust_email": 120,
    "cust_phone": 20,
    "cust_gender": 10,
    "prd_key": 35,
    "prd_name": 150,
    "prd_category": 50,
    "prd_subcategory": 50,
    "ord_number": 35,
    "channel": 20,
    "status": 20,
    "street_address": 150,
    "city": 50,
    "province": 10,
    "postal_code": 10,
    "country": 50,
}

# All tables that a data folder may contain.
INPUT_SCHEMAS = {
    **SOURCE_SCHEMAS,
    "crm_cust_delta": build_schema(
        *SOURCE_SCHEMAS["crm_cust_info"], exported_at=TIMESTAMP
    ),
    "crm_sales_delta": build_schema(
        *SOURCE_SCHEMAS["crm_sales_details"], exported_at=TIMESTAMP
    ),
    "export_lines": build_schema(
        source_table=TEXT, file_name=TEXT, line_no=BIGINT, raw_line=TEXT
    ),
    "etl_run_log": build_schema(
        run_id=TEXT,
        layer=TEXT,
        procedure_name=TEXT,
        status=TEXT,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        row_count=BIGINT,
        error_message=TEXT,
        created_at=TIMESTAMP,
    ),
    "kpi_thresholds": build_schema(
        rule_id=BIGINT,
        metric=TEXT,
        order_year=INT,
        category=TEXT,
        min_value=DoubleType(),
        max_value=DoubleType(),
    ),
    "report_selections": build_schema(
        selection_id=BIGINT,
        order_year=INT,
        provinces=ArrayType(TEXT),
        provinces_inverted=BOOLEAN,
        segments=ArrayType(TEXT),
        price_tiers=ArrayType(TEXT),
        clicked_channel=TEXT,
        clicked_category=TEXT,
        min_sales=MONEY,
    ),
}

# The raw tables. Rows ingested from CSV include their source file name.
BRONZE_SCHEMAS = {
    name: build_schema(*raw, file_name=TEXT) for name, raw in SOURCE_SCHEMAS.items()
}

# Every row in the star schema records the timestamp of the load that wrote it.
LOAD_TIMESTAMP_COLUMN = "dwh_loaded_date"

# These values repeat mostly in adjacent rows, so dictionary encoding would increase file size.
HIGH_CARDINALITY_COLUMNS = (
    "ord_id",
    "ord_number",
    "cust_id",
    "ship_date",
    "order_id",
    "order_number",
    "order_date",
    "customer_id",
    "cust_key",
    "customer_name",
    "birthdate",
)
SILVER_SCHEMAS = {
    "dim_customer": build_schema(
        cust_key=TEXT,
        customer_id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        phone=TEXT,
        gender=TEXT,
        birthdate=DATE,
        province=TEXT,
        country=TEXT,
        created_date=TIMESTAMP,
        dwh_loaded_date=TIMESTAMP,
    ),
    "dim_product": build_schema(
        prd_key=TEXT,
        product_id=BIGINT,
        product_name=TEXT,
        category=TEXT,
        cost=MONEY,
        list_price=MONEY,
        launch_date=DATE,
        discontinued_date=DATE,
        is_active=BOOLEAN,
        dwh_loaded_date=TIMESTAMP,
    ),
    "fact_orders": build_schema(
        order_id=BIGINT,
        order_number=TEXT,
        customer_id=BIGINT,
        cust_key=TEXT,
        prd_key=TEXT,
        qty=INT,
        unit_price=MONEY,
        cost=MONEY,
        order_date=TIMESTAMP,
        order_channel=TEXT,
        exported_at=TIMESTAMP,
        dwh_loaded_date=TIMESTAMP,
    ),
}


def get_text_columns(table: str) -> list[str]:
    """Return the names of an extract's text columns, each of which has a maximum length."""
    return [field.name for field in SOURCE_SCHEMAS[table] if field.dataType == TEXT]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match `schema`. A missing column raises an error."""
    return df.select(*schema.names).to(schema)
