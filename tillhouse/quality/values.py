"""Row-level validation of raw source values."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, datediff, inline, lit, struct

from tillhouse.functions.money import AMOUNT, or_zero
from tillhouse.functions.text import clean_code
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.stacking import union_by_name
from tillhouse.sources.extracts import Sources
from tillhouse.sources.layers import Layer
from tillhouse.sources.schemas import TEXT_WIDTHS, get_text_columns

# Maximum value that fits in a money column.
MAX_AMOUNT = Decimal("99999999.99")

VALUE_FLAGS = ("bad_qty", "bad_price", "amount_overflow")
INVALID_LINES_TABLE = "invalid_order_lines"
VALID_LINES_TABLE = "valid_order_lines"


def find_invalid_lines(crm_lines: DataFrame) -> DataFrame:
    """Return order lines with an invalid quantity, price or amount, adding the violation flags."""
    diagnostic_exprs = {"line_amount": _line_amount().cast(AMOUNT), **_value_flags()}
    return crm_lines.filter(_violates_value_rule()).withColumns(diagnostic_exprs)


def split_by_value_rules(crm_lines: DataFrame, target: Layer) -> None:
    """Publish valid and invalid order lines as separate tables."""
    with target.draft() as draft:
        run_concurrently(
            target.spark,
            lambda: draft.replace(INVALID_LINES_TABLE, find_invalid_lines(crm_lines)),
            lambda: draft.replace(
                VALID_LINES_TABLE, crm_lines.filter(~_violates_value_rule())
            ),
        )
        draft.publish()


def find_line_date_violations(crm_lines: DataFrame) -> DataFrame:
    """Return order lines whose ship date or due date precedes the order date."""
    shipped_before_order, due_before_order = _date_flags()
    return crm_lines.filter(shipped_before_order | due_before_order).select(
        "ord_id",
        "prd_key",
        "status",
        "order_date",
        "ship_date",
        "due_date",
        _is_true(shipped_before_order).alias("shipped_before_order"),
        _is_true(due_before_order).alias("due_before_order"),
    )


def find_product_date_violations(
    crm_products: DataFrame, crm_lines: DataFrame
) -> DataFrame:
    """Return product records discontinued before launch, with each product's order line count."""
    key = clean_code("prd_key").alias("prd_key")
    launch_date = col("prd_launch_date")
    discontinued_date = col("prd_discontinued_date")
    invalid_products = crm_products.filter(discontinued_date < launch_date).select(
        "prd_id",
        key,
        launch_date,
        discontinued_date,
        datediff(launch_date, discontinued_date).alias("days_early"),
    )
    line_counts = crm_lines.groupBy(key).count()
    joined = invalid_products.join(line_counts, "prd_key", "left")
    return joined.select(
        *invalid_products.columns, or_zero("count").alias("order_lines")
    )


def check_column_widths(sources: Sources) -> DataFrame:
    """Return each text column's declared width, maximum length and count of over-length values."""

    def compute_width_stats(column: str) -> Column:
        length = F.length(column)
        width = TEXT_WIDTHS[column]
        return struct(
            lit(column).alias("column_name"),
            lit(width).alias("declared_width"),
            F.max(length).alias("max_length"),
            count_if(length > width).alias("rows_over"),
        )

    table_stats = union_by_name(
        df.agg(
            lit(table).alias("source_table"),
            array(*map(compute_width_stats, get_text_columns(table))).alias("columns"),
        )
        for table, df in sources._asdict().items()
    )
    return table_stats.select("source_table", inline("columns"))


def line_violation_exprs() -> dict[str, Column]:
    """Return expressions that count the violations on a raw order line, keyed by check name."""
    shipped_before_order, due_before_order = _date_flags()
    width_flags = (
        F.length(name) > TEXT_WIDTHS[name]
        for name in get_text_columns("crm_sales_details")
    )
    return {
        "order_date_sequence": _is_true(shipped_before_order | due_before_order).cast(
            "int"
        ),
        "sales_values": _violates_value_rule().cast("int"),
        "text_widths": sum(_is_true(flag).cast("int") for flag in width_flags),
    }


def _date_flags() -> tuple[Column, Column]:
    return col("ship_date") < col("order_date"), col("due_date") < col("order_date")


def _line_amount() -> Column:
    return col("qty") * col("unit_price")


def _value_flags() -> dict[str, Column]:
    rules = (
        ~_is_true(col("qty") > 0),
        ~_is_true(col("unit_price") >= 0),
        _is_true(F.abs(_line_amount()) > MAX_AMOUNT),
    )
    return dict(zip(VALUE_FLAGS, rules))


def _violates_value_rule() -> Column:
    bad_qty, bad_price, amount_overflow = _value_flags().values()
    return bad_qty | bad_price | amount_overflow


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)
