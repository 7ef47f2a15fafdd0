"""Warehouse storage layout and orchestration of full builds and refreshes."""

import logging
import re
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, count, count_if, lit, when

from tillhouse.functions.money import AMOUNT, SALES
from tillhouse.operators.stacking import union_by_name
from tillhouse.plans.bronze import CsvExports, load_exports, load_sources
from tillhouse.plans.gold import Audit, GoldTables, publish_gold
from tillhouse.plans.run_log import RUN_LOG_TABLE, RunLog, Step, StepListener
from tillhouse.plans.silver import load_star_schema
from tillhouse.plans.star import StarSchema
from tillhouse.quality.totals import quick_checks
from tillhouse.sources.extracts import Sources, create_local_dataframe
from tillhouse.sources.files import Folder
from tillhouse.sources.layers import UNPARTITIONED, Layer
from tillhouse.sources.schemas import (
    BIGINT,
    BRONZE_SCHEMAS,
    INPUT_SCHEMAS,
    SILVER_SCHEMAS,
    TEXT,
    build_schema,
)
from tillhouse.sources.scratch import create_scratch_folder

logger = logging.getLogger(__name__)

# The eleven tables of a complete warehouse.
TABLES_BY_LAYER = {
    "bronze": Sources._fields,
    "silver": StarSchema._fields,
    "gold": GoldTables._fields,
}

# Tables created empty before the first load. Gold tables are only created when they are loaded.
SCHEMAS_BY_LAYER = {
    "bronze": BRONZE_SCHEMAS,
    "silver": SILVER_SCHEMAS,
    "gold": {},
    "ops": {RUN_LOG_TABLE: INPUT_SCHEMAS[RUN_LOG_TABLE]},
}

# Ops table that stores the `quick_checks` control totals from the last successful run.
CONTROL_FIGURES = "control_figures"

_NAME_FILE = "_name"
_CLEANUP_SCHEMA = build_schema(
    layer=TEXT, object_name=TEXT, leftover_files=BIGINT, bytes_freed=BIGINT
)


@dataclass(frozen=True)
class RunReport:
    """Summary of a successful run."""

    run_id: str
    mode: str
    steps: list[Step]
    refused_files: int
    elapsed_seconds: float

    def __str__(self) -> str:
        summary = f"{self.mode} run {self.run_id} took {self.elapsed_seconds:.1f}s"
        return (
            f"{summary} and refused {self.refused_files} files"
            if self.refused_files
            else summary
        )


class Warehouse:
    """The bronze, silver, gold and ops layers under one root directory.

    After the first run, the current tables can be queried in SQL under names such as
    `shop_gold.sales_analytics`. `name` is the database prefix and is persisted in the directory.
    An empty name gives plain `gold`. The default is the directory name plus a hash of its path, to
    avoid collisions.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None) -> None:
        self.spark = spark
        self.path = str(path)
        self._folder = Folder(spark, self.path)
        self.name = self._settled_name(name)
        prefix = f"{self.name}_" if self.name else ""
        self.layers = {
            layer: Layer(spark, f"{path}/{layer}", prefix + layer)
            for layer in SCHEMAS_BY_LAYER
        }
        self.bronze, self.silver, self.gold, self.ops = self.layers.values()

    @classmethod
    def at(cls, spark: SparkSession, target: str | None) -> "Warehouse":
        """Open the warehouse at `target`, or if unset, an empty one scoped to the application."""
        return cls(spark, target or create_scratch_folder(spark, "warehouse").path)

    def run(
        self,
        source: CsvExports | Sources,
        as_of: date,
        strict: bool = False,
        audit: Audit | None = None,
        on_step: StepListener | None = None,
    ) -> RunReport:
        """Load a full export through bronze, silver and gold, replacing each layer atomically.

        The first error aborts the run with a StepFailedError. The failing layer and all downstream
        layers are left unchanged, so recovery from any failure is a rerun. The optional `audit`
        validates the new gold tables before they are published and can fail the run.
        """
        start_time = time.monotonic()
        mode = self.run_mode()
        refused_files = 0
        with self.logged_run(on_step) as log:
            if mode == "setup":
                with log.step("ops", "create_tables"):
                    self._create_tables()
            log.announce("bronze")
            if isinstance(source, CsvExports):
                file_statuses = load_exports(self.bronze, source, log)
                refused_files = file_statuses.filter(col("status") == "refused").count()
            else:
                load_sources(self.bronze, source, log)
            self._build_from_bronze(as_of, log, strict, audit)
        report = RunReport(
            log.run_id, mode, log.steps, refused_files, time.monotonic() - start_time
        )
        logger.log(logging.WARNING if refused_files else logging.INFO, "%s", report)
        return report

    def rebuild(self, as_of: date) -> str:
        """Rebuild silver and gold from stored bronze, e.g. after corruption, and return the run ID.

        Bronze holds the last full export, so any later deltas must be merged again.
        """
        with self.logged_run() as log:
            self._build_from_bronze(as_of, log)
        return log.run_id

    @contextmanager
    def logged_run(self, on_step: StepListener | None = None) -> Iterator[RunLog]:
        """Create the layer databases, yield a run log and record the control totals on success."""
        for layer in self.layers.values():
            layer.create_database()
        if not self._folder.exists(_NAME_FILE):
            self._folder.write_new(_NAME_FILE, self.name)
        with RunLog(self.ops, on_step) as log:
            yield log
            with log.step("ops", "record_control_figures"):
                self.ops.replace(CONTROL_FIGURES, self._control_figures())

    def quick_checks(self) -> DataFrame:
        """Return the current control totals, listing those changed since the last run in `failed`.

        Any change made outside a run is flagged, including order lines added by a stream.
        """
        actual = self._control_figures()
        expected = self.ops.read(CONTROL_FIGURES).first()
        mismatches = [when(~col(c).eqNullSafe(expected[c]), c) for c in actual.columns]
        return actual.withColumn("failed", array_compact(array(*mismatches)))

    def free_superseded(self) -> DataFrame:
        """Delete data written by this instance that no current table references.

        Returns one row per bronze, silver and gold table with `bytes_freed` and `leftover_files`,
        the number of unreferenced files retained because another process wrote them.
        """
        rows = []
        for name in TABLES_BY_LAYER:
            layer = self.layers[name]
            bytes_freed, leftover_paths = (
                layer.free_superseded(),
                layer.superseded_paths(keep_releases=1),
            )
            for table in layer.current().tables:
                table_paths = (
                    path
                    for path in leftover_paths
                    if path.startswith(f"{layer.folder.path}/{table}/")
                )
                file_count = sum(
                    len(Folder(self.spark, path).names("*.parquet"))
                    for path in table_paths
                )
                rows.append(
                    dict(
                        zip(
                            _CLEANUP_SCHEMA.names,
                            (name, table, file_count, bytes_freed[table]),
                        )
                    )
                )
        return create_local_dataframe(self.spark, rows, _CLEANUP_SCHEMA)

    def run_mode(self) -> str:
        """Return the next run's mode: `refresh` if all eleven tables exist, otherwise `setup`."""
        published = {
            name: set(self.layers[name].current().tables) for name in TABLES_BY_LAYER
        }
        is_complete = all(
            published[name].issuperset(tables)
            for name, tables in TABLES_BY_LAYER.items()
        )
        return "refresh" if is_complete else "setup"

    def read_sources(self) -> Sources:
        """Read the bronze tables from a single release, keeping only their source columns."""
        release = self.bronze.current()
        return Sources(
            *(release.read(table).drop("file_name") for table in Sources._fields)
        )

    def read_star(self) -> StarSchema:
        """Read the silver tables from a single release."""
        return StarSchema(*map(self.silver.current().read, StarSchema._fields))

    def read_gold(self) -> GoldTables:
        """Read the gold tables from a single release."""
        return GoldTables(*map(self.gold.current().read, GoldTables._fields))

    def read_sales(self, year: int | None = None) -> DataFrame:
        """Read the gold sales, optionally pruned to the partitions needed to report on `year`.

        Reports need that year, the previous year, and the first and last months, which define the
        calendar range. Files in pruned partitions are not listed.
        """
        release = self.gold.current()
        if year is None:
            return release.read("sales_analytics")
        months = [month for month in release.parts("sales_analytics") if month]
        report_months = [month for month in months if month // 100 in (year, year - 1)]
        return release.read(
            "sales_analytics",
            {*report_months, *months[:1], *months[-1:], UNPARTITIONED},
        )

    def read_all(self) -> dict[tuple[str, str], DataFrame]:
        """Read each published table in `TABLES_BY_LAYER`, keyed by layer and table name."""
        releases = {name: self.layers[name].current() for name in TABLES_BY_LAYER}
        return {
            (layer, table): release.read(table)
            for layer, release in releases.items()
            for table in TABLES_BY_LAYER[layer]
            if table in release.tables
        }

    def inventory(self) -> DataFrame:
        """Return control totals for the published tables.

        Order line tables also report total sales and, in silver and gold, the number of lines with
        no matching customer.
        """
        return union_by_name(
            compute_control_totals(*name, df) for name, df in self.read_all().items()
        )

    def _settled_name(self, requested_name: str | None) -> str:
        if self._folder.exists(_NAME_FILE):
            name = self._folder.read_text(_NAME_FILE)
            if requested_name not in (None, name):
                raise ValueError(f"the warehouse at {self.path} is named {name!r}")
            return name
        if requested_name is None:
            uri = self._folder.uri
            stem = re.sub("[^a-z0-9]+", "_", uri.rpartition("/")[2].lower())
            return f"{stem}_{crc32(uri.encode()):08x}"
        if not re.fullmatch("[a-z0-9_]*", requested_name):
            raise ValueError(
                "a warehouse's name is made of a-z, digits and underscores"
            )
        return requested_name

    def _build_from_bronze(
        self, as_of: date, log: RunLog, strict: bool = False, audit: Audit | None = None
    ) -> None:
        log.announce("silver")
        load_star_schema(self.silver, self.read_sources(), log, strict)
        log.announce("gold")
        silver = self.silver.current()
        star = StarSchema(*map(silver.read_in_buckets, StarSchema._fields))
        publish_gold(self.gold, star, as_of, log, audit, silver.number)

    def _control_figures(self) -> DataFrame:
        customer_dfs = self.bronze.read("crm_cust_info"), self.silver.read(
            "dim_customer"
        )
        return quick_checks(*customer_dfs, self.read_sales())

    def _create_tables(self) -> None:
        for name, layer in self.layers.items():
            with layer.draft() as draft:
                for table, schema in SCHEMAS_BY_LAYER[name].items():
                    draft.create(table, schema)
                draft.publish()


def compute_control_totals(layer: str, table: str, df: DataFrame) -> DataFrame:
    """Compute one table's control totals as a single row for `Warehouse.inventory`."""
    has_order_lines = "qty" in df.columns
    has_customer_key = has_order_lines and "cust_key" in df.columns
    total_sales = SALES.total() if has_order_lines else lit(None)
    unmatched_count = (
        count_if(col("cust_key").isNull()) if has_customer_key else lit(None)
    )
    return df.agg(
        lit(layer).alias("layer"),
        lit(table).alias("object_name"),
        count("*").alias("row_count"),
        total_sales.cast(AMOUNT).alias("total_sales"),
        unmatched_count.cast("bigint").alias("unmatched_lines"),
    )
