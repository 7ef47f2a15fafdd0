"""Business measures, defined once and evaluated for any grouping of the gold sales table.

Dashboard measures treat null numbers as 0, count a null key as a distinct value, and return 0 when
a ratio's divisor is null or zero. Measures named `sql_...` follow SQL null semantics instead.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse.functions import money
from tillhouse.operators.aggregation import (
    GROUPING_NO,
    DistinctCount,
    Keys,
    aggregate,
    aggregate_groupings,
    ordered_union,
)
from tillhouse.plans.gold import CUSTOMER_ATTRIBUTES


class MoneySum(NamedTuple):
    """Sum of a line amount. With no non-null inputs it is 0, or null if `nullable`."""

    amount: money.LineAmount
    nullable: bool = False


class IntegerSum(NamedTuple):
    """Sum of an integer SQL expression over sales lines. With no non-null inputs it is 0."""

    per_line: str


class Ratio(NamedTuple):
    """Ratio of two measures. With a null or zero divisor it is 0, or null if `nullable`."""

    numerator: str
    divisor: str
    nullable: bool = False


# Derived columns available as grouping keys. They match the calendar attributes, but computing
# them from the date avoids a join in every report.
ORDER_DATE_PARTS = {
    "order_year": "year(order_date)",
    "quarter_number": "quarter(order_date)",
    "month_number": "month(order_date)",
    "year_start": "trunc(order_date, 'year')",
    "quarter_start": "trunc(order_date, 'quarter')",
    "month_start": "trunc(order_date, 'month')",
    "week_start": "trunc(order_date, 'week')",
}
BIRTHDATE_PARTS = {
    "birth_year_start": "trunc(birthdate, 'year')",
    "birth_quarter_start": "trunc(birthdate, 'quarter')",
    "birth_month_start": "trunc(birthdate, 'month')",
}
DATE_PARTS = ORDER_DATE_PARTS | BIRTHDATE_PARTS

_CUSTOMER_DEPENDENT_COLUMNS = (*CUSTOMER_ATTRIBUTES, *BIRTHDATE_PARTS)

MEASURES: dict[str, MoneySum | IntegerSum | DistinctCount | Ratio] = {
    "total_sales": MoneySum(money.SALES),
    "gross_profit": MoneySum(money.PROFIT),
    "units": IntegerSum("qty"),
    "line_count": IntegerSum("1"),
    "categorised_lines": IntegerSum("if(category IS NULL, 0, 1)"),
    "total_orders": DistinctCount("order_id", count_null=True),
    "unique_customers": DistinctCount(
        "cust_key", count_null=True, determines=_CUSTOMER_DEPENDENT_COLUMNS
    ),
    "profit_margin": Ratio("gross_profit", "total_sales"),
    "sales_per_customer": Ratio("total_sales", "unique_customers"),
    "profit_per_customer": Ratio("gross_profit", "unique_customers"),
    "avg_selling_price": Ratio("total_sales", "units"),
    "avg_order_value": Ratio("total_sales", "total_orders"),
    "sql_total_sales": MoneySum(money.SALES, nullable=True),
    "sql_gross_profit": MoneySum(money.SQL_PROFIT, nullable=True),
    "sql_total_orders": DistinctCount("order_id"),
    "sql_unique_customers": DistinctCount(
        "cust_key", determines=_CUSTOMER_DEPENDENT_COLUMNS
    ),
    "sql_profit_margin": Ratio("sql_gross_profit", "sql_total_sales", nullable=True),
}


def summarise(
    sales: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Aggregate sales to one row per group, returning the `by` columns followed by the measures."""
    totals = aggregate(
        with_date_parts(sales, by),
        by,
        _get_sum_exprs(sales, measures),
        _get_distinct_counts(measures),
    )
    return _evaluate_measures(totals, by, measures)


def summarise_groupings(
    sales: DataFrame, measures_by_grouping: Mapping[Keys, Sequence[str]]
) -> DataFrame:
    """Aggregate sales over several grouping sets in one scan, each with its own measures.

    GROUPING_NO holds the index of a row's grouping set; only that set's measures are valid.
    """
    keys = ordered_union(measures_by_grouping)
    measures = ordered_union(measures_by_grouping.values())
    groupings = {
        by: _get_distinct_counts(names) for by, names in measures_by_grouping.items()
    }
    totals = aggregate_groupings(
        with_date_parts(sales, keys), groupings, _get_sum_exprs(sales, measures)
    )
    return _evaluate_measures(totals, [GROUPING_NO, *keys], measures)


def summarise_levels(
    sales: DataFrame, levels: Sequence[Keys], measures: Sequence[str]
) -> DataFrame:
    """Compute the same measures at each level of a hierarchy or cube, indexed by GROUPING_NO.

    An order or customer counts once in a subtotal, even if it appears in several child groups.
    """
    return summarise_groupings(sales, dict.fromkeys(levels, measures))


def preaggregate_sales(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pre-aggregate sales to partial sums per `by`, usable as input to the `summarise*` functions.

    Downstream grouping and distinct counts are limited to the `by` columns and any joined later.
    Sums that no measure references are pruned from the plan.
    """
    return aggregate(
        with_date_parts(sales, by), by, _get_sum_exprs(sales, MEASURES), counts={}
    )


def is_rolled_up(key: str, levels: Sequence[Keys]) -> Column:
    """Flag rows whose level is not grouped by `key`, to distinguish subtotals from null groups."""
    return col(GROUPING_NO).isin(
        [index for index, level in enumerate(levels) if key not in level]
    )


def with_date_parts(sales: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Add any DATE_PARTS columns named in `keys` that are missing from `sales`."""
    missing = [key for key in keys if key in DATE_PARTS and key not in sales.columns]
    return sales.selectExpr("*", *(f"{DATE_PARTS[key]} AS {key}" for key in missing))


def _resolve_base_measures(
    measures: Iterable[str],
) -> dict[str, MoneySum | IntegerSum | DistinctCount]:
    base_measures = {}
    for name in measures:
        measure = MEASURES[name]
        if isinstance(measure, Ratio):
            base_measures |= _resolve_base_measures(
                [measure.numerator, measure.divisor]
            )
        else:
            base_measures[name] = measure
    return base_measures


def _get_sum_exprs(sales: DataFrame, measures: Iterable[str]) -> dict[str, str]:
    """Return the SQL expressions to sum, reusing columns from `preaggregate_sales` if present."""
    sum_exprs = {}
    for name, measure in _resolve_base_measures(measures).items():
        if isinstance(measure, MoneySum):
            sum_exprs[f"_{name}_low"], sum_exprs[f"_{name}_high"] = (
                measure.amount.parts()
            )
        elif isinstance(measure, IntegerSum):
            sum_exprs[f"_{name}"] = measure.per_line
    return {
        name: name if name in sales.columns else expr
        for name, expr in sum_exprs.items()
    }


def _get_distinct_counts(measures: Iterable[str]) -> dict[str, DistinctCount]:
    base_measures = _resolve_base_measures(measures).items()
    return {
        f"_{name}": measure
        for name, measure in base_measures
        if isinstance(measure, DistinctCount)
    }


def _evaluate_measures(
    totals: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return totals.selectExpr(
        *keys, *(f"{_measure_sql(name)} AS {name}" for name in measures)
    )


def _measure_sql(name: str) -> str:
    """Build the SQL expression that derives a measure from its group's sums and counts."""
    match MEASURES[name]:
        case MoneySum(_, nullable):
            expr = money.amount_from_parts(f"_{name}_low", f"_{name}_high")
        case Ratio(numerator, divisor, nullable):
            expr = f"try_divide(double({_measure_sql(numerator)}), double({_measure_sql(divisor)}))"
        case _:
            expr, nullable = f"_{name}", False
    return expr if nullable else f"coalesce({expr}, 0)"
