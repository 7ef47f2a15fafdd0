"""Order fulfilment metrics. These read raw lines because gold has no status or shipping dates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    datediff,
    explode,
    isnotnull,
    lit,
    when,
    year,
)

from tillhouse.functions.dates import day_of, month_of
from tillhouse.functions.money import SALES, or_zero, ratio_or_null, total
from tillhouse.functions.text import clean_code

CANCELLED, RETURNED = "CANCELLED", "RETURNED"


def shipping_punctuality(crm_lines: DataFrame, as_of: date) -> DataFrame:
    """Compute average days to ship and late and overdue line counts per month and channel.

    A line is late if it shipped after its due date, and overdue if it is unshipped and was due
    before `as_of`. Cancelled lines are excluded because they are not expected to ship. Lines
    shipped before their order date are excluded from the average; the quality checks report them.
    """
    order_date, ship_date, due_date = map(
        day_of, ["order_date", "ship_date", "due_date"]
    )
    late_lines = count_if(ship_date > due_date)
    days_to_ship = when(ship_date >= order_date, datediff(ship_date, order_date))
    shippable_lines = _filter_shippable_lines(crm_lines)
    month = month_of("order_date")
    channel = clean_code("channel")
    return shippable_lines.groupBy(
        month.alias("month_start"), channel.alias("order_channel")
    ).agg(
        count("*").alias("line_count"),
        count(ship_date).alias("shipped_lines"),
        late_lines.alias("late_lines"),
        count_if(ship_date.isNull() & (due_date < lit(as_of))).alias("overdue_lines"),
        ratio_or_null(late_lines, count(ship_date)).alias("late_share"),
        avg(days_to_ship).alias("avg_days_to_ship"),
    )


def open_backlog(crm_lines: DataFrame) -> DataFrame:
    """Compute end-of-day unshipped lines and sales per channel, for days with orders or shipments.

    Uses a running sum of signed deltas to avoid exploding each line into one row per open day. A
    line is added on its order date and subtracted on its ship date, which is clamped to be no
    earlier than the order date.
    """
    order_date = day_of("order_date")
    ship_date = day_of("ship_date")
    backlog_intervals = (
        _filter_shippable_lines(crm_lines)
        .groupBy(
            clean_code("channel").alias("order_channel"),
            order_date.alias("opened"),
            when(ship_date < order_date, order_date)
            .otherwise(ship_date)
            .alias("closed"),
        )
        .agg(count("*").alias("lines"), SALES.total().alias("sales"))
    )
    sign, line_count = col("sign"), col("lines")
    signed_endpoints = explode(create_map(lit(1), "opened", lit(-1), "closed"))
    daily_deltas = (
        backlog_intervals.select("*", signed_endpoints.alias("sign", "calendar_date"))
        .dropna(subset="calendar_date")
        .groupBy("order_channel", "calendar_date")
        .agg(
            or_zero(F.sum(when(sign > 0, line_count))).alias("ordered_lines"),
            or_zero(F.sum(when(sign < 0, line_count))).alias("shipped_lines"),
            F.sum(sign * line_count).alias("open_lines"),
            total(sign * col("sales")).alias("open_sales"),
        )
    )
    window = Window.partitionBy("order_channel").orderBy("calendar_date")
    return daily_deltas.withColumns(
        {c: F.sum(c).over(window) for c in ("open_lines", "open_sales")}
    )


def net_sales(crm_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute booked sales and sales net of cancellations and returns per year and category.

    The dashboard includes every line regardless of status; `lost_share` is the fraction of those
    sales that was cancelled or returned.
    """
    sales_by_status = crm_lines.groupBy(
        year("order_date").alias("order_year"),
        clean_code("prd_key").alias("prd_key"),
        clean_code("status").alias("status"),
    ).agg(SALES.total().alias("sales"))
    status, sales = col("status"), col("sales")
    lost_sales = total(when(status.isin(CANCELLED, RETURNED), sales))
    return (
        sales_by_status.join(products.select("prd_key", "category"), "prd_key", "left")
        .groupBy("order_year", "category")
        .agg(
            total(sales).alias("booked_sales"),
            total(when(status == CANCELLED, sales)).alias("cancelled_sales"),
            total(when(status == RETURNED, sales)).alias("returned_sales"),
            (total(sales) - lost_sales).alias("net_sales"),
            ratio_or_null(lost_sales, total(sales)).alias("lost_share"),
        )
    )


def _filter_shippable_lines(crm_lines: DataFrame) -> DataFrame:
    return crm_lines.filter(
        isnotnull("order_date") & ~clean_code("status").eqNullSafe(CANCELLED)
    )
