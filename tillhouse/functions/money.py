"""Exact monetary arithmetic and ratio helpers."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, expr, try_divide

AMOUNT = "decimal(38,2)"

_LOW_BITS = 20
_LOW_MASK = (1 << _LOW_BITS) - 1


@dataclass(frozen=True)
class LineAmount:
    """An order line amount: `qty` times the SQL expression `unit_cents`, or null if either is null.

    Spark sums decimals of this precision as Java objects, about half as fast as integers, but a
    single line can overflow 64 bits. Cents are therefore summed as two integers: the low 20 bits
    and the remaining high bits. This is exact for trillions of lines, up to a total of 10^22.
    """

    unit_cents: str

    def parts(self) -> tuple[str, str]:
        """Return SQL for the low and high parts, whose sums `amount_from_parts` recombines."""
        low = f"(qty * (({self.unit_cents}) & {_LOW_MASK}))"
        high = f"qty * (({self.unit_cents}) >> {_LOW_BITS})"
        return f"{low} & {_LOW_MASK}", f"({low} >> {_LOW_BITS}) + {high}"

    def total(self) -> Column:
        """Sum the line amounts, returning 0 if there are no non-null values."""
        low, high = (f"sum({part})" for part in self.parts())
        return expr(f"coalesce({amount_from_parts(low, high)}, 0)")


def _cents_sql(column: str) -> str:
    # A double has more than enough precision for a ten-digit price, so the rounding is exact.
    return f"CAST(rint(CAST({column} AS DOUBLE) * 100) AS BIGINT)"


SALES = LineAmount(_cents_sql("unit_price"))

# The dashboard treats a null price or cost as 0, so a line with no cost counts entirely as profit.
PROFIT = LineAmount(
    f"coalesce({_cents_sql('unit_price')}, 0) - coalesce({_cents_sql('cost')}, 0)"
)

# With SQL null semantics, lines with a null price or cost are excluded from the sum instead.
SQL_PROFIT = LineAmount(f"{_cents_sql('unit_price')} - {_cents_sql('cost')}")


def amount_from_parts(low: str, high: str) -> str:
    """Return SQL that combines the two summed `LineAmount.parts` into a decimal amount."""
    cents = f"CAST({high} AS DECIMAL(20)) * {1 << _LOW_BITS} + {low}"
    return f"CAST(({cents}) * 0.01 AS {AMOUNT})"


def total(amount: Column | str) -> Column:
    """Sum a decimal amount, returning 0 if there are no non-null values."""
    return or_zero(F.sum(amount)).cast(AMOUNT)


def or_zero(column: Column | str) -> Column:
    """Replace null with 0 without widening the column's type."""
    return coalesce(column, expr("0Y"))


def ratio_or_null(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or null if the denominator is 0 or null."""
    return try_divide(_as_double(numerator), _as_double(denominator))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or 0 if the denominator is 0 or null."""
    return or_zero(ratio_or_null(numerator, denominator))


def _as_double(column: Column | str) -> Column:
    return call_function("double", column)
