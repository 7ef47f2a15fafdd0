"""Silver and gold tables computed on demand from a data directory, without being persisted."""

from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.functions.dates import day_of
from tillhouse.operators.lookup import lookup_join, lookup_join_many
from tillhouse.plans import gold, star
from tillhouse.plans.star import LINE_SALT_COLUMNS
from tillhouse.reports.filters import NO_FILTERS, Selection
from tillhouse.reports.measures import preaggregate_sales
from tillhouse.sources.extracts import Sources, read_table
from tillhouse.sources.scratch import materialize


class OnDemandTables:
    """Dimensions and gold sales for a data directory; `dates` is a filter on `order_date`.

    The customer join is the only step that shuffles all order lines, so sales are exposed in
    several variants and a query should use the cheapest one with the columns it needs. The
    optimizer eliminates unused lookup joins, such as those to the ERP tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: date = gold.REPORTING_DATE,
        dates: Column | None = None,
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._as_of = as_of
        self._dates = dates
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def shown(
        cls, spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
    ) -> Self:
        """Create an instance with order lines limited to the dashboard's dates for `selection`."""
        return cls(spark, data_dir, dates=selection.date_filter("order_date"))

    @cached_property
    def dim_customer(self) -> DataFrame:
        """The silver customer dimension."""
        erp_tables = self.table("erp_cust_info"), self.table("erp_locations")
        return star.dim_customer(self.table("crm_cust_info"), *erp_tables)

    @cached_property
    def dim_product(self) -> DataFrame:
        """The silver product dimension."""
        return star.dim_product(self.table("crm_prd_info"))

    @cached_property
    def dim_customer_info(self) -> DataFrame:
        """The gold customer dimension."""
        return gold.dim_customer_info(self.dim_customer, self._as_of)

    @cached_property
    def dim_product_info(self) -> DataFrame:
        """The gold product dimension."""
        return gold.dim_product_info(self.dim_product)

    @cached_property
    def order_lines(self) -> DataFrame:
        """The raw order lines for the selected dates, with warehouse column names."""
        lines = star.order_lines(self.table("crm_sales_details"))
        return lines if self._dates is None else lines.filter(self._dates)

    def table(self, name: str) -> DataFrame:
        """Return a source table, reusing the file listing from its first access."""
        if name not in self._tables:
            self._tables[name] = read_table(self._spark, self._data_dir, name)
        return self._tables[name]

    def with_stored_dimensions(self) -> Self:
        """Materialize both dimensions for a job that reads them repeatedly."""
        self.dim_customer = materialize(self.dim_customer)
        self.dim_product = materialize(self.dim_product)
        return self

    def sales(self) -> DataFrame:
        """Return the gold sales lines with all columns."""
        return gold.sales_analytics(
            self.order_lines, self.dim_customer_info, self.dim_product_info
        )

    def layers(self) -> tuple[Sources, star.StarSchema, gold.GoldTables]:
        """Return the bronze, silver and gold tables."""
        bronze = Sources(*map(self.table, Sources._fields))
        facts = star.fact_orders(
            bronze.crm_sales_details, self.dim_customer, self.dim_product
        )
        silver = star.StarSchema(self.dim_customer, self.dim_product, facts)
        return (
            bronze,
            silver,
            gold.GoldTables(
                self.dim_customer_info, self.dim_product_info, self.sales()
            ),
        )

    def product_lines(self) -> DataFrame:
        """Return each raw order line exactly once, with its product columns and `customer_id`."""
        lines = self.order_lines.withColumn("order_date", day_of("order_date"))
        return lookup_join(lines, self.dim_product_info, "prd_key", LINE_SALT_COLUMNS)

    def sales_without_customers(self) -> DataFrame:
        """Return the gold sales lines without the customer columns."""
        return self.repeated(self.product_lines(), "customer_id").drop("customer_id")

    def repeated(self, lines: DataFrame, id_column: str) -> DataFrame:
        """Reproduce gold's join fan-out: repeat each line per customer key sharing its customer ID.

        Duplicate IDs are usually rare, so only those are joined to the lines.
        """
        customers = star.get_latest_customer_records(self.table("crm_cust_info"))
        keys_per_id = customers.groupBy("customer_id").count()
        duplicate_ids = keys_per_id.filter("customer_id IS NOT NULL AND count > 1")
        exploded_ids = duplicate_ids.selectExpr(
            f"customer_id AS {id_column}", "explode(sequence(1, count)) AS _repeat"
        )
        joined_df = lookup_join_many(
            lines, exploded_ids, id_column, "_repeat", LINE_SALT_COLUMNS
        )
        return joined_df.select(*lines.columns)

    def sales_per_customer(self, *group_columns: str) -> DataFrame:
        """Apply `preaggregate_sales` by customer and `group_columns`, then add customer columns.

        Aggregating first reduces even the high-volume walk-in account to a few rows in the join.
        """
        preaggregated_df = preaggregate_sales(
            self.product_lines(), ["customer_id", *group_columns]
        )
        enriched_df = lookup_join_many(
            preaggregated_df, self.dim_customer_info, "customer_id", "cust_key"
        )
        return enriched_df.fillna({"customer_name": ""})
