"""Release gate that combines the data quality checks into one pass/fail result per load."""

from collections import Counter
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from tillhouse.functions.dates import timestamp_literal, utc_now
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.stacking import union_by_name
from tillhouse.plans.fact_changes import get_net_rows_added
from tillhouse.plans.gold import SALES_TABLE, Audit, GoldTables
from tillhouse.plans.run_log import read_run_log
from tillhouse.plans.star import StarSchema
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality import keys, totals, values
from tillhouse.sources.extracts import Sources, create_local_dataframe
from tillhouse.sources.layers import Layer
from tillhouse.sources.schemas import BIGINT, BOOLEAN, TEXT, TIMESTAMP, build_schema
from tillhouse.sources.scratch import materialize, create_scratch_folder

CHECK_RESULTS_TABLE = "check_results"
_RESULT_SCHEMA = build_schema(
    run_id=TEXT,
    checked_at=TIMESTAMP,
    check_name=TEXT,
    violations=BIGINT,
    status=TEXT,
    release_ok=BOOLEAN,
)


class ChecksFailedError(Exception):
    """Raised when a load fails the release gate."""


class Verdict(NamedTuple):
    """Whether a load may be released, and the result of each check."""

    release_ok: bool
    checks: DataFrame

    def enforce(self) -> None:
        """Raise a ChecksFailedError listing the failed checks, if any."""
        if not self.release_ok:
            failed_checks = self.checks.filter(col("status") == "fail").collect()
            summary = ", ".join(
                f"{check.check_name} ({check.violations})" for check in failed_checks
            )
            raise ChecksFailedError(f"the load must not be released: {summary}")


def check_warehouse(warehouse: Warehouse, thresholds: DataFrame) -> Verdict:
    """Run all checks on the published tables and store the results under the latest run ID.

    Lines appended to gold by a stream are excluded because they are not yet part of a load.
    """
    (run_id,) = read_run_log(warehouse.ops).agg(max_by("run_id", "started_at")).first()
    release = warehouse.gold.current()
    gold = GoldTables(
        *map(release.read, GoldTables._fields[:2]),
        release.read(SALES_TABLE, release.parts(SALES_TABLE)),
    )
    return _run_checks(warehouse, gold, thresholds, run_id)


def make_quality_gate_audit(warehouse: Warehouse, thresholds: DataFrame) -> Audit:
    """Return an audit for `Warehouse.run` that keeps the previous gold release if any check fails."""
    return lambda gold, run_id: _run_checks(
        warehouse, gold, thresholds, run_id
    ).enforce()


def count_violations(
    sources: Sources,
    star: StarSchema,
    gold: GoldTables,
    thresholds: DataFrame,
    net_merged_rows: Mapping[str, int],
) -> dict[str, int]:
    """Return the violation count for each check.

    `net_merged_rows` maps each silver table to the net number of rows added by merges.
    Each layer's order lines are scanned once, and the checks run concurrently.
    """
    crm_customers = sources.crm_cust_info
    crm_lines = sources.crm_sales_details
    spark = crm_lines.sparkSession
    violation_exprs = values.line_violation_exprs()
    line_check_names = [*violation_exprs, "missing_dimension_keys"]
    line_totals = keys.compute_line_totals(
        crm_lines, star.dim_customer, star.dim_product, violation_exprs
    )
    with create_scratch_folder(spark, "gate") as scratch:
        line_totals, scope_totals = run_concurrently(
            spark,
            partial(materialize, line_totals, scratch),
            partial(
                materialize, totals.compute_scope_totals(gold.sales_analytics), scratch
            ),
        )
        line_counts = union_by_name(
            [line_totals, scope_totals.agg(F.max("line_count").alias("gold_rows"))]
        )
        reconciliation = totals.reconcile_layers(
            sources, star, gold, net_merged_rows, line_counts
        )
        sources_without_lines = sources._replace(crm_sales_details=crm_lines.limit(0))
        violation_dfs = {
            "kpi_bands": totals.evaluate_thresholds(scope_totals, thresholds).filter(
                "status <> 'pass'"
            ),
            "layer_counts": reconciliation.filter("status <> 'pass'"),
            "null_customer_ids": crm_customers.filter("cust_id IS NULL"),
            "duplicate_customer_ids": keys.find_suspect_customer_ids(
                crm_customers
            ).dropna(subset="cust_id"),
            "product_date_ranges": values.find_product_date_violations(
                sources_without_lines.crm_prd_info, crm_lines.limit(0)
            ),
            "key_breaches": keys.find_key_violations(sources),
        }
        count_dfs = {name: df.agg(F.count("*")) for name, df in violation_dfs.items()}
        count_dfs["text_widths"] = values.check_column_widths(
            sources_without_lines
        ).agg(F.sum("rows_over"))
        violations = Counter(line_totals.select(*line_check_names).first().asDict())
        for name, (count,) in zip(
            count_dfs, run_concurrently(spark, *(df.first for df in count_dfs.values()))
        ):
            violations[name] += count
    return dict(violations)


def evaluate_release_gate(
    violations: Mapping[str, int], ops: Layer, run_id: str
) -> Verdict:
    """Evaluate the output of `count_violations` and store the check results under `run_id`."""
    release_ok = not any(violations.values())
    now = utc_now()
    run_fields = {"run_id": run_id, "checked_at": now, "release_ok": release_ok}
    rows = [
        {
            **run_fields,
            "check_name": name,
            "violations": count,
            "status": "fail" if count else "pass",
        }
        for name, count in violations.items()
    ]
    ops.append(
        CHECK_RESULTS_TABLE,
        create_local_dataframe(ops.spark, rows, _RESULT_SCHEMA).coalesce(1),
    )
    results = ops.read(CHECK_RESULTS_TABLE).filter(
        col("checked_at") == timestamp_literal(now)
    )
    return Verdict(release_ok, results.drop("run_id", "checked_at"))


def _run_checks(
    warehouse: Warehouse, gold: GoldTables, thresholds: DataFrame, run_id: str
) -> Verdict:
    layers = warehouse.read_sources(), warehouse.read_star(), gold
    violations = count_violations(
        *layers, thresholds, get_net_rows_added(warehouse.silver.current())
    )
    return evaluate_release_gate(violations, warehouse.ops, run_id)
