"""Customer coverage check between the CRM and ERP sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit, when

from tillhouse.functions.money import or_zero
from tillhouse.functions.text import clean_code
from tillhouse.operators.latest import has_conflicting_values
from tillhouse.operators.stacking import union_by_name
from tillhouse.reports.measures import summarise
from tillhouse.sources.extracts import Sources


def find_erp_coverage_gaps(sources: Sources, sales: DataFrame) -> DataFrame:
    """Return customer keys missing from the CRM or with absent, empty or conflicting ERP attributes.

    The attributes checked are birthdate and province. Each key includes its line count and total
    sales. All keys are classified in a single aggregation over the three source tables.
    """
    key = clean_code("cust_key").alias("cust_key")
    is_present = lit(True)
    province = clean_code("province").alias("province")
    records = union_by_name(
        [
            sources.crm_cust_info.select(key, is_present.alias("crm_row")),
            sources.erp_cust_info.select(
                key, is_present.alias("birthdate_row"), "birthdate"
            ),
            sources.erp_locations.select(
                key, is_present.alias("province_row"), province
            ),
        ]
    )
    agg_exprs = (
        (count("crm_row") > 0).alias("in_crm"),
        _coverage_status("birthdate"),
        _coverage_status("province"),
    )
    coverage = records.dropna(subset="cust_key").groupBy("cust_key").agg(*agg_exprs)
    gaps = coverage.filter(
        "NOT in_crm OR birthdate_link <> 'ok' OR province_link <> 'ok'"
    )
    measures = ["line_count", "total_sales"]
    gaps_with_sales = gaps.join(
        summarise(sales, ["cust_key"], measures), "cust_key", "left"
    )
    return gaps_with_sales.withColumns({name: or_zero(name) for name in measures})


def _coverage_status(column: str) -> Column:
    return (
        when(count(f"{column}_row") == 0, "absent")
        .when(count(column) == 0, "empty")
        .when(has_conflicting_values(column), "conflict")
        .otherwise("ok")
        .alias(f"{column}_link")
    )
