"""Streaming jobs over order lines. No watermark is set, so late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import day_of
from tillhouse.functions.money import total
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans.gold import sales_analytics
from tillhouse.plans.star import LINE_SALT_COLUMNS, order_lines
from tillhouse.reports.measures import summarise
from tillhouse.sources.layers import Draft, Layer
from tillhouse.streaming.sinks import start_stream

ENRICHED_SALES = "sales_analytics"
DAILY_SALES = "daily_channel_sales"


def enrich_sales(
    crm_lines: DataFrame, gold: Layer, every: str | None = None
) -> StreamingQuery:
    """Join incoming lines to the published dimensions and append them to the gold sales table.

    The rows remain until a merge replaces their order or a full load overwrites the table.
    """

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        dimensions = draft.read("dim_customer_info"), draft.read("dim_product_info")
        draft.append(ENRICHED_SALES, sales_analytics(batch_df, *dimensions))

    lines = order_lines(crm_lines).drop("order_number")
    return start_stream(lines, gold, ENRICHED_SALES, write_batch, every=every)


def track_daily_sales(
    crm_lines: DataFrame, products: DataFrame, gold: Layer, every: str | None = None
) -> StreamingQuery:
    """Maintain line count, sales and profit per day and channel.

    The stored summary is the only state: each micro-batch is aggregated and merged into it.
    """
    group_cols = ["order_day", "order_channel"]

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        with_cost_df = lookup_join(
            batch_df, products.select("prd_key", "cost"), "prd_key", LINE_SALT_COLUMNS
        )
        with_day_df = with_cost_df.withColumn("order_day", day_of("order_date"))
        daily_df = summarise(
            with_day_df, group_cols, ["line_count", "total_sales", "gross_profit"]
        )
        if DAILY_SALES in draft.tables:
            daily_df = (
                daily_df.unionByName(draft.read(DAILY_SALES))
                .groupBy(*group_cols)
                .agg(
                    F.sum("line_count").alias("line_count"),
                    total("total_sales").alias("total_sales"),
                    total("gross_profit").alias("gross_profit"),
                )
            )
        draft.replace(DAILY_SALES, daily_df)

    # The optimizer cannot prune columns through `write_batch`, so drop the unused ones here.
    lines = order_lines(crm_lines).drop("order_id", "order_number", "customer_id")
    return start_stream(lines, gold, DAILY_SALES, write_batch, every=every)
