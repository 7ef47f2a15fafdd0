"""Tests for the query plans reports use on large inputs, forced on small datasets."""

import re

import pytest

from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted,
    get_shuffle_columns,
)
from tillhouse.catalogue import QUERIES
from tillhouse.learning import recommendations
from tillhouse.on_demand import OnDemandTables
from tillhouse.operators.aggregation import DistinctCount, aggregate_groupings
from tillhouse.operators.sizing import TASK_INPUT_BYTES_KEY, input_bytes
from tillhouse.quality import gate
from tillhouse.quality.totals import compute_scope_totals
from tillhouse.sources.extracts import read_table


def shuffle_partition_counts(df, column):
    """Return the partition counts of the shuffles whose last partitioning key is `column`."""
    return set(map(int, re.findall(rf"\b{column}#\w+, (\d+)\)", get_physical_plan(df))))


def shuffles_subtotals(df):
    return any("_coarse" in columns for columns in get_shuffle_columns(df))


def test_subtotals_are_rolled_up_without_being_shuffled(spark):
    lines_df = spark.range(600).selectExpr(
        "id % 2 AS a", "id % 3 AS b", "id % 5 AS c", "id % 50 AS v"
    )
    distinct_counts = {"values": DistinctCount("v")}
    grouping_sets = {
        ("a", "b"): distinct_counts,
        ("a",): distinct_counts,
        (): distinct_counts,
        ("a", "c"): {},
        ("c",): {},
    }
    totals_df = aggregate_groupings(lines_df, grouping_sets, {"lines": "1"})
    assert not shuffles_subtotals(totals_df)
    expected = [
        *((0, a, b, None, 100, 25) for a in range(2) for b in range(3)),
        *((1, a, None, None, 300, 25) for a in range(2)),
        (2, None, None, None, 600, 50),
        *((3, a, None, c, 60, 0) for a in range(2) for c in range(5)),
        *((4, None, None, c, 120, 0) for c in range(5)),
    ]
    assert_same_rows(totals_df, expected)


@pytest.fixture
def large(spark, configure, awkward_dir):
    """Return a function that plans a query for a 12-task input and checks its rows are unchanged."""

    def plan_query(name):
        expected = collect_sorted(QUERIES[name](spark, awkward_dir))
        lines_df = read_table(spark, awkward_dir, "crm_sales_details")
        configure(TASK_INPUT_BYTES_KEY, str(input_bytes(lines_df) // 12))
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        result_df = QUERIES[name](spark, awkward_dir)
        assert_same_rows(result_df.select("*"), expected)
        return result_df

    return plan_query


def test_shuffle_partitions_scale_with_selection_count(spark, awkward_dir, large):
    assert read_table(spark, awkward_dir, "report_selections").count() > 8
    assert (
        min(shuffle_partition_counts(large("selection_product_filter"), "_salt")) >= 24
    )


def test_shuffle_partitions_scale_with_purchase_count(spark, awkward_dir, monkeypatch):
    recommend = QUERIES["product_recommendations"]
    expected = collect_sorted(recommend(spark, awkward_dir))
    num_partitions = spark.sparkContext.defaultParallelism + 9
    monkeypatch.setattr(
        recommendations, "ROWS_PER_TASK", len(expected) / num_partitions
    )
    result_df = recommend(spark, awkward_dir)
    assert min(shuffle_partition_counts(result_df, "cust_key")) >= num_partitions
    assert_same_rows(result_df, expected)


def test_shuffle_partitions_scale_with_input_size(large):
    assert min(shuffle_partition_counts(large("kpi_sql_definitions"), "_salt")) >= 12


def test_quality_gate_scope_totals_do_not_shuffle_subtotals(spark, awkward_dir):
    assert not shuffles_subtotals(
        compute_scope_totals(OnDemandTables(spark, awkward_dir).sales())
    )


def test_quality_gate_checks_values_before_any_shuffle(large, monkeypatch):
    shuffled_columns = set()
    original_materialize = gate.materialize

    def materialize_spy(df, folder):
        shuffled_columns.update(*get_shuffle_columns(df))
        return original_materialize(df, folder)

    monkeypatch.setattr(gate, "materialize", materialize_spy)
    large("dq_release_gate")
    assert "cust_id" in shuffled_columns
    assert shuffled_columns.isdisjoint(
        {"ord_number", "ship_date", "due_date", "channel", "status"}
    )


@pytest.mark.parametrize(
    "name",
    [
        "sales_date_drilldown",
        "sales_birthdate_drilldown",
        "kpi_slicer_cube",
        "dq_kpi_thresholds",
    ],
)
def test_cube_shuffle_partitions_scale_with_grouping_sets(large, name):
    result_df = large(name)
    assert min(shuffle_partition_counts(result_df, "_salt")) >= 12
    assert min(shuffle_partition_counts(result_df, "_lot")) >= 4 * 12
