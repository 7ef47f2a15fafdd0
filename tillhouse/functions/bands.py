"""Business rules for classifying customers and products into bands."""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Exclusive upper age bound for each age group.
AGE_GROUPS = {"Under 25": 25, "25-34": 35, "35-44": 45, "45-54": 55}
OLDEST_AGE_GROUP = "55+"

# Inclusive upper bound on calendar years since sign-up for each customer segment.
SEGMENTS = {"New": 1, "Regular": 3}
LONGEST_SEGMENT = "Loyal"

# Exclusive lower bound on list price for each price tier.
PRICE_TIERS = {"Luxury": 2000, "Premium": 1500, "Mid-Range": 1000}
LOWEST_PRICE_TIER = "Budget"

DAYS_PER_YEAR = Decimal("365.25")


def age(birthdate: str, as_of: date) -> Column:
    """Return age in completed years; 29 February birthdays fall on the 28th in non-leap years."""
    return expr(age_sql(birthdate, as_of))


def age_sql(birthdate: str, as_of: date) -> str:
    """Return the SQL expression for `age`."""
    years = _calendar_years_sql(birthdate, as_of)
    return f"{years} - if(add_months({birthdate}, {years} * 12) > DATE '{as_of}', 1, 0)"


def age_group(birthdate: str, as_of: date) -> Column:
    """Return the group for the age reached in the as-of year, so it only changes on 1 January."""
    years = _calendar_years_sql(birthdate, as_of)
    bands = {label: f"{years} < {limit}" for label, limit in AGE_GROUPS.items()}
    return _case_when({"Unknown": f"{birthdate} IS NULL", **bands}, OLDEST_AGE_GROUP)


def tenure_days(created: str, as_of: date) -> Column:
    """Return the days since sign-up, negative for future-dated records."""
    return expr(_days_since_sql(created, as_of))


def tenure_years(created: str, as_of: date) -> Column:
    """Return the years since sign-up, rounded to two decimal places."""
    return expr(
        f"CAST({_days_since_sql(created, as_of)} / {DAYS_PER_YEAR} AS DECIMAL(10, 2))"
    )


def customer_segment(created: str, as_of: date) -> Column:
    """Return the segment by calendar years since sign-up; null dates count as longest tenure."""
    return segment_for_tenure(_calendar_years_sql(created, as_of))


def segment_for_tenure(years_sql: str) -> Column:
    """Return the customer segment for a tenure in calendar years, given as a SQL expression."""
    bands = {label: f"{years_sql} <= {limit}" for label, limit in SEGMENTS.items()}
    return _case_when(bands, LONGEST_SEGMENT)


def price_tier(list_price: str) -> Column:
    """Return the tier for a list price; null prices fall into the lowest tier."""
    bands = {label: f"{list_price} > {limit}" for label, limit in PRICE_TIERS.items()}
    return _case_when(bands, LOWEST_PRICE_TIER)


def _calendar_years_sql(start_column: str, as_of: date) -> str:
    return f"({as_of.year} - year({start_column}))"


def _days_since_sql(start_column: str, as_of: date) -> str:
    return f"datediff(DATE '{as_of}', CAST({start_column} AS DATE))"


def _case_when(conditions: Mapping[str, str], otherwise: str) -> Column:
    cases = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    return expr(f"CASE {cases} ELSE '{otherwise}' END")
