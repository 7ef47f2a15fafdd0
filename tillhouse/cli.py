"""Load, check and query a retail sales warehouse."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalogue import QUERIES, describe_queries
from tillhouse.incremental.nightly import merge_deltas, merge_products
from tillhouse.plans.bronze import CsvExports
from tillhouse.plans.run_log import StepFailedError, read_run_log
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.gate import (
    ChecksFailedError,
    check_warehouse,
    make_quality_gate_audit,
)
from tillhouse.quality.run_history import summarise_runs
from tillhouse.reports import pages
from tillhouse.reports.filters import HIDDEN_YEARS, Selection
from tillhouse.reports.measures import MEASURES, summarise
from tillhouse.reports.model_export import export_model
from tillhouse.reports.stored import REPORTS, build_report_pack, build_stored_report
from tillhouse.session import build_session
from tillhouse.sources.extracts import create_local_dataframe, read_sources, read_table
from tillhouse.sources.schemas import INPUT_SCHEMAS

PAGES = {
    "executive": pages.executive_page,
    "customer": pages.customer_page,
    "product": pages.product_page,
}

# The parameters of named queries that the command line offers, each with its parser and meaning.
QUERY_OPTIONS = {
    "target": (str, "the warehouse to store tables in; by default a scratch one"),
    "as_of": (date.fromisoformat, "the day on which the result is stated"),
    "cut_off": (date.fromisoformat, "the first day that the model does not learn from"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command; the exit code is 1 if a step of a load or a quality check failed."""
    args = _build_parser().parse_args(argv)
    if args.command is queries:
        queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        args.command(spark or build_session(), args)
    except (StepFailedError, ChecksFailedError) as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0


def load(spark: SparkSession, args: Namespace) -> None:
    """Build or refresh the warehouse from a full export."""
    if args.csv:
        source = CsvExports(args.csv, error_budget=args.error_budget)
    else:
        source = read_sources(spark, args.parquet)
    warehouse = Warehouse(spark, args.warehouse, args.name)
    gate = (
        make_quality_gate_audit(warehouse, _load_thresholds(spark, args))
        if args.gate
        else None
    )
    warehouse.run(source, args.as_of, args.strict, gate)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the nightly customer and order deltas."""
    deltas = [
        read_table(spark, args.data_dir, t)
        for t in ("crm_cust_delta", "crm_sales_delta")
    ]
    merge_deltas(Warehouse(spark, args.warehouse), *deltas, args.as_of)


def restate(spark: SparkSession, args: Namespace) -> None:
    """Merge new product records, and show whose profit they move."""
    records = read_table(spark, args.data_dir, "crm_prd_info")
    _write_or_show(
        merge_products(Warehouse(spark, args.warehouse), records, args.as_of), args
    )


def audit(spark: SparkSession, args: Namespace) -> None:
    """Compare the stored rows with the control figures that the last run recorded."""
    figures = Warehouse(spark, args.warehouse).quick_checks().first().asDict()
    failed = figures.pop("failed")
    for name, value in figures.items():
        print(name, value)
    if failed:
        raise ChecksFailedError(f"changed since the last run: {', '.join(failed)}")


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Make silver and gold anew from stored bronze."""
    Warehouse(spark, args.warehouse).rebuild(args.as_of)


def check(spark: SparkSession, args: Namespace) -> None:
    """Run the quality checks on what is published."""
    verdict = check_warehouse(
        Warehouse(spark, args.warehouse), _load_thresholds(spark, args)
    )
    _write_or_show(verdict.checks, args)
    verdict.enforce()


def status(spark: SparkSession, args: Namespace) -> None:
    """Show the published tables, the latest runs, and the folders that are no longer needed."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.inventory().show(truncate=False)
    runs = summarise_runs(read_run_log(warehouse.ops))
    runs.orderBy("started_at", ascending=False).show(truncate=False)
    for layer in warehouse.layers.values():
        for path in layer.superseded_paths():
            print(f"superseded: {path}")


def page(spark: SparkSession, args: Namespace) -> None:
    """Answer every visual of a dashboard page."""
    sales = Warehouse(spark, args.warehouse).read_sales(args.year)
    _write_or_show(PAGES[args.page](sales, _build_selection(args)), args)


def show(spark: SparkSession, args: Namespace) -> None:
    """Answer one of the dashboard's named reports from stored gold."""
    _write_or_show(
        build_stored_report(Warehouse(spark, args.warehouse), args.report), args
    )


def pack(spark: SparkSession, args: Namespace) -> None:
    """Answer the dashboard's reports for every year, as one table."""
    _write_or_show(
        build_report_pack(Warehouse(spark, args.warehouse), args.reports), args
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Evaluate any measures under any grouping and filters."""
    sales = Warehouse(spark, args.warehouse).read_sales(args.year)
    groups = summarise(
        _build_selection(args).apply(sales), args.by, args.measures
    ).filter(args.having)
    _write_or_show(groups.orderBy(*args.by, *args.measures), args)


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the sales and their calendar for a dashboard tool to import."""
    folders = export_model(Warehouse(spark, args.warehouse).read_sales(), args.folder)
    for table, folder in folders.items():
        print(table, folder)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of Parquet extracts."""
    options = {
        name: value for name, value in vars(args).items() if name in QUERY_OPTIONS
    }
    _write_or_show(args.query(spark, args.data_dir, **options), args)


def queries() -> None:
    """Say what each named query does and why."""
    print(describe_queries())


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, *options: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        summary = command.__doc__
        own = commands.add_parser(command.__name__, help=summary, description=summary)
        own.set_defaults(command=command)
        for add_options in options:
            add_options(own)
        return own

    loading = add(load, _warehouse_option, _as_of_option, _thresholds_option)
    source = loading.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--csv", metavar="FOLDER", help="the CSV exports of the five tables"
    )
    source.add_argument(
        "--parquet", metavar="FOLDER", help="the same as <table>.parquet"
    )
    loading.add_argument(
        "--error-budget",
        type=int,
        default=CsvExports.error_budget,
        help="bad lines per file",
    )
    loading.add_argument(
        "--name", help="what its SQL databases start with, as shop in shop_gold"
    )
    loading.add_argument("--strict", action="store_true", help="stop at any broken key")
    loading.add_argument(
        "--gate", action="store_true", help="publish gold only if all checks pass"
    )

    merging = add(merge, _warehouse_option, _as_of_option)
    merging.add_argument(
        "data_dir", help="holds crm_cust_delta and crm_sales_delta as Parquet"
    )

    restating = add(restate, _warehouse_option, _as_of_option, _output_options)
    restating.add_argument(
        "data_dir", help="holds the new records as crm_prd_info.parquet"
    )

    add(audit, _warehouse_option)
    add(rebuild, _warehouse_option, _as_of_option)
    add(check, _warehouse_option, _thresholds_option, _output_options)
    add(status, _warehouse_option)
    showing = add(page, _warehouse_option, _filter_options, _output_options)
    showing.add_argument("page", choices=PAGES)
    add(show, _warehouse_option, _output_options).add_argument(
        "report", choices=REPORTS
    )
    packing = add(pack, _warehouse_option, _output_options)
    packing.add_argument(
        "--reports", nargs="+", choices=REPORTS, default=REPORTS, metavar="NAME"
    )

    reporting = add(report, _warehouse_option, _filter_options, _output_options)
    reporting.add_argument(
        "--measures", nargs="+", required=True, choices=MEASURES, metavar="NAME"
    )
    reporting.add_argument("--by", nargs="+", default=[], metavar="COLUMN")
    reporting.add_argument(
        "--having", default="TRUE", metavar="SQL", help="as 'total_sales > 0'"
    )

    add(export, _warehouse_option).add_argument("folder")

    add(query, _query_commands)
    add(queries)
    return parser


def _query_commands(parser: ArgumentParser) -> None:
    names = parser.add_subparsers(required=True, metavar="name")
    for name, named_query in QUERIES.items():
        about = inspect.getdoc(named_query)
        own = names.add_parser(name, help=about.splitlines()[0], description=about)
        own.set_defaults(query=named_query)
        own.add_argument("data_dir", help="holds the input tables as <table>.parquet")
        for option, parameter in inspect.signature(named_query).parameters.items():
            if option in QUERY_OPTIONS:
                parse, meaning = QUERY_OPTIONS[option]
                flag = "--" + option.replace("_", "-")
                own.add_argument(
                    flag, type=parse, default=parameter.default, help=meaning
                )
        _output_options(own)


def _warehouse_option(parser: ArgumentParser) -> None:
    parser.add_argument("warehouse", help="the warehouse's folder")


def _as_of_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="day of ages and tenures",
    )


def _thresholds_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--thresholds", metavar="PARQUET", help="metric bands for the checks"
    )


def _filter_options(parser: ArgumentParser) -> None:
    filters = parser.add_argument_group("filters")
    filters.add_argument("--year", type=int)
    filters.add_argument("--hidden-years", type=int, nargs="*", default=HIDDEN_YEARS)
    filters.add_argument("--provinces", nargs="+", default=())
    filters.add_argument(
        "--provinces-inverted", action="store_true", help="all but those"
    )
    filters.add_argument("--segments", nargs="+", default=())
    filters.add_argument("--price-tiers", nargs="+", default=())
    filters.add_argument("--channel")
    filters.add_argument("--category")


def _output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="FOLDER", help="write all rows to a new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="otherwise, how many to print"
    )


def _load_thresholds(spark: SparkSession, args: Namespace) -> DataFrame:
    schema = INPUT_SCHEMAS["kpi_thresholds"]
    if args.thresholds:
        return spark.read.schema(schema).parquet(args.thresholds)
    return create_local_dataframe(spark, [], schema)


def _build_selection(args: Namespace) -> Selection:
    return Selection(
        **{field.name: getattr(args, field.name) for field in fields(Selection)}
    )


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=False)
