"""Date and time helpers that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, make_date, month, monthname, trunc


def day_of(column: str) -> Column:
    """Cast a date or `timestamp_ntz` column to a date."""
    return expr(f"CAST({column} AS DATE)")


def month_of(column: str) -> Column:
    """Truncate a date or `timestamp_ntz` column to the first day of the month."""
    return trunc(day_of(column), "month")


def month_name(month_number: str) -> Column:
    """Convert a month number (1-12) to its abbreviated name (Jan-Dec)."""
    return monthname(make_date(lit(2000), month_number, lit(1)))


def month_index(column: Column | str) -> Column:
    """Return the number of months since year 0, for computing month differences."""
    return F.year(column) * 12 + month(column) - 1


def in_year(column: str, year: int) -> Column:
    """Test whether a date or timestamp is in `year`, as a range so Parquet can skip row groups."""
    return expr(f"{column} >= '{year:04d}-01-01' AND {column} < '{year + 1:04d}-01-01'")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the warehouse's timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal; `lit` alone would apply the local time zone offset."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
