"""Dashboard selections expressed as filter predicates on the gold sales table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import in_year

# The first year of data is loaded only as a year-over-year baseline and is hidden on every page.
HIDDEN_YEARS = (2020,)


@dataclass(frozen=True)
class Selection:
    """Slicer and chart cross-filter values. None or () means no filter on that field."""

    year: int | None = None
    provinces: Sequence[str] = ()
    provinces_inverted: bool = False
    segments: Sequence[str] = ()
    price_tiers: Sequence[str] = ()
    channel: str | None = None
    category: str | None = None
    hidden_years: Sequence[int] = HIDDEN_YEARS

    def apply(self, sales: DataFrame) -> DataFrame:
        """Filter sales to the rows matching this selection."""
        return sales.filter(self.date_filter("order_date") & self.attribute_filter())

    def date_filter(self, column: str) -> Column:
        """Build the date predicate. Null dates pass the hidden-year filter but fail a year filter."""
        predicate = lit(True) if self.year is None else in_year(column, self.year)
        for year in self.hidden_years:
            predicate &= col(column).isNull() | ~in_year(column, year)
        return predicate

    def compared_dates(self, column: str) -> Column:
        """Build the date predicate for a year-over-year comparison, including hidden years."""
        if self.year is None:
            return lit(True)
        return in_year(column, self.year - 1) | in_year(column, self.year)

    def attribute_filter(self) -> Column:
        """Build the non-date predicate, which also applies to the prior year in a comparison."""
        predicate = lit(True)
        for column, values in self.chosen_values().items():
            in_values = col(column).isin(*values)
            is_inverted = column == "province" and self.provinces_inverted
            predicate &= col(column).isNull() | ~in_values if is_inverted else in_values
        return predicate

    def chosen_values(self) -> dict[str, Sequence[str]]:
        """Return the values of each active attribute filter, keyed by column name."""
        values_by_column = {
            "province": self.provinces,
            "customer_segment": self.segments,
            "price_tier": self.price_tiers,
            "order_channel": () if self.channel is None else [self.channel],
            "category": () if self.category is None else [self.category],
        }
        return {column: values for column, values in values_by_column.items() if values}


NO_FILTERS = Selection()
DEFAULT_SELECTION = Selection(year=2021)
