"""Row count reconciliation and top-line metric checks across layers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from tillhouse.functions.money import or_zero
from tillhouse.functions.text import clean_code
from tillhouse.operators.aggregation import DistinctCount
from tillhouse.operators.stacking import combine_single_rows, union_by_name
from tillhouse.plans.gold import GoldTables
from tillhouse.plans.star import StarSchema
from tillhouse.reports.measures import (
    MEASURES,
    is_rolled_up,
    summarise,
    summarise_levels,
)
from tillhouse.sources.extracts import Sources

# Maps each metric supported in threshold rules to its underlying measure.
THRESHOLD_METRICS = {
    "total_sales": "sql_total_sales",
    "total_gross_profit": "sql_gross_profit",
    "profit_margin": "sql_profit_margin",
    "total_orders": "sql_total_orders",
    "unique_customers": "sql_unique_customers",
}

# Maps each silver table to its source table and the columns that are non-null in a complete row.
_LOAD_SUMMARY_SPECS = {
    "dim_customer": ("crm_cust_info", "birthdate", "province"),
    "dim_product": ("crm_prd_info", "cost", "list_price"),
    "fact_orders": ("crm_sales_details", "cust_key", "cost"),
}

_SCOPE_COLUMNS = ("order_year", "category")

_RECONCILIATION_COLUMNS = (
    "bronze_rows",
    "keyless_rows",
    "superseded_rows",
    "added_rows",
    "silver_rows",
    "gold_rows",
)


def quick_checks(
    crm_customers: DataFrame, dim_customer: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return a one-row post-load summary with a row count per layer, total sales and gross profit."""
    totals = summarise(sales, [], ["line_count", "sql_total_sales", "sql_gross_profit"])
    return combine_single_rows(
        _count_rows(crm_customers, "bronze_customers"),
        _count_rows(dim_customer, "silver_customers"),
        totals.toDF("gold_lines", "total_sales", "total_gross_profit"),
    )


def summarise_load(sources: Sources, star: StarSchema) -> DataFrame:
    """Count the rows read, loaded and missing a lookup value for each silver table."""

    def summarise_table(
        table: str, source: str, first_column: str, second_column: str
    ) -> DataFrame:
        is_incomplete = col(first_column).isNull() | col(second_column).isNull()
        loaded_counts = getattr(star, table).agg(
            count("*").alias("rows_loaded"),
            count_if(is_incomplete).alias("rows_incomplete"),
        )
        source_count = _count_rows(getattr(sources, source), "rows_read")
        return combine_single_rows(source_count, loaded_counts).select(
            lit(table).alias("table_name"), "*"
        )

    return union_by_name(
        summarise_table(table, *spec) for table, spec in _LOAD_SUMMARY_SPECS.items()
    )


def reconcile_layers(
    sources: Sources,
    star: StarSchema,
    gold: GoldTables,
    net_merged_rows: Mapping[str, int] | None = None,
    line_counts: DataFrame | None = None,
) -> DataFrame:
    """Return each entity's row count per layer, with the differences broken down by cause.

    Causes are counted from the raw rows rather than by subtraction, so the check is independent:
    bronze_rows - keyless_rows - superseded_rows + added_rows must equal silver_rows, minus the rows
    added by subsequent merges (`net_merged_rows`). Pass `line_counts` to reuse precomputed
    bronze_rows, added_rows and gold_rows for the order lines.
    """
    gold_customers, gold_products, gold_sales = (
        _count_rows(df, "gold_rows") for df in gold
    )
    if line_counts is None:
        line_counts = union_by_name(
            [
                _count_join_fanout(sources.crm_sales_details, star.dim_customer),
                gold_sales,
            ]
        )
    counts_by_entity = {
        "customers": union_by_name(
            [_count_dropped_records(sources.crm_cust_info, "cust_key"), gold_customers]
        ),
        "products": union_by_name(
            [_count_dropped_records(sources.crm_prd_info, "prd_key"), gold_products]
        ),
        "order_lines": line_counts,
    }
    all_counts = union_by_name(
        df.withColumns(
            {
                "entity": lit(entity),
                "gained": lit((net_merged_rows or {}).get(table, 0)),
            }
        )
        for (entity, counts), (table, silver_df) in zip(
            counts_by_entity.items(), star._asdict().items()
        )
        for df in (counts, _count_rows(silver_df, "silver_rows"))
    )
    entity_counts = all_counts.groupBy("entity", "gained")
    entity_counts = entity_counts.agg(
        *(or_zero(F.max(name)).alias(name) for name in _RECONCILIATION_COLUMNS)
    )
    bronze_rows, keyless_rows, superseded_rows, added_rows, silver_rows, gold_rows = (
        map(col, _RECONCILIATION_COLUMNS)
    )
    expected_rows = bronze_rows - superseded_rows + col("gained")
    is_reconciled = (
        (keyless_rows == 0)
        & (added_rows == 0)
        & (silver_rows == expected_rows)
        & (gold_rows == silver_rows)
    )
    return entity_counts.withColumn(
        "status", when(is_reconciled, "pass").otherwise("fail")
    ).drop("gained")


def compute_scope_totals(sales: DataFrame) -> DataFrame:
    """Compute line counts and metrics for each rule scope (year and category; null means all)."""
    grouping_sets = [_SCOPE_COLUMNS, _SCOPE_COLUMNS[:1], _SCOPE_COLUMNS[1:], ()]
    cube = summarise_levels(
        sales, grouping_sets, ["line_count", *THRESHOLD_METRICS.values()]
    )
    # Null means "all" in a rule, so drop the groups whose year or category is null in the data.
    for key in _SCOPE_COLUMNS:
        cube = cube.filter(col(key).isNotNull() | is_rolled_up(key, grouping_sets))
    return cube


def evaluate_thresholds(scope_totals: DataFrame, rules: DataFrame) -> DataFrame:
    """Check each rule's metric from `compute_scope_totals` against its min and max thresholds."""
    joined = rules.join(
        scope_totals,
        [rules[key].eqNullSafe(scope_totals[key]) for key in _SCOPE_COLUMNS],
        "left",
    )

    metric = col("metric")
    actual = col("actual_value")
    metric_exprs = [
        when(
            metric == name,
            (
                or_zero(measure)
                if isinstance(MEASURES[measure], DistinctCount)
                else col(measure)
            ),
        ).cast("double")
        for name, measure in THRESHOLD_METRICS.items()
    ]
    status = (
        when(~metric.isin(*THRESHOLD_METRICS), "unknown_metric")
        .when(actual.isNull(), "no_data")
        .when(actual < col("min_value"), "too_low")
        .when(actual > col("max_value"), "too_high")
        .otherwise("pass")
    )
    rules_with_actuals = joined.withColumn("actual_value", coalesce(*metric_exprs))
    return rules_with_actuals.select("rule_id", metric, actual, status.alias("status"))


def _count_rows(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(count("*").alias(alias))


def _count_dropped_records(df: DataFrame, key: str) -> DataFrame:
    return df.select(clean_code(key).alias(key)).agg(
        count("*").alias("bronze_rows"),
        count_if(col(key).isNull()).alias("keyless_rows"),
        (count(key) - count_distinct(key)).alias("superseded_rows"),
    )


def _count_join_fanout(crm_lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    line_counts = crm_lines.groupBy("cust_id").agg(count("*").alias("lines"))
    key_counts = dim_customer.groupBy("customer_id").agg(count("*").alias("keys"))
    return line_counts.join(
        key_counts, col("cust_id") == col("customer_id"), "left"
    ).agg(
        F.sum("lines").alias("bronze_rows"),
        F.sum(col("lines") * (col("keys") - 1)).alias("added_rows"),
    )
