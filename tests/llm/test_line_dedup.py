import re
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.building import make_df
from tests.comparing import assert_matches_sql, get_physical_plan, collect_sorted
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    PYTHON_NODES,
    connect_corpus_duckdb,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tillhouse.llm.line_dedup import dedup_lines, drop_duplicate_lines, within_one_edit
from tillhouse.llm.queries import deduplicated_lines
from tillhouse.sql_definitions import get_sql


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_token in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_token != right_token),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize(
    ("unit", "alphabet"), [("word", ["a ", "b ", "é\t"]), ("character", "a𝄞 ")]
)
def test_join_based_dedup_matches_brute_force(spark, unit, alphabet):
    rng, min_length = Random(5), 6
    lines = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(300)]
    line_tokens = [
        line.split() if unit == "word" else " ".join(line.split()) for line in lines
    ]

    def is_duplicate(i):
        return line_tokens[i] and any(
            edit_distance(line_tokens[i], previous)
            <= (min(len(line_tokens[i]), len(previous)) >= min_length)
            for previous in line_tokens[:i]
        )

    starts = range(0, len(lines), 10)
    docs = make_documents(
        spark, [(start, "\n".join(lines[start : start + 10])) for start in starts]
    )
    expected_lines = {
        s: [lines[i] for i in range(s, s + 10) if not is_duplicate(i)] for s in starts
    }
    deduped_df = dedup_lines(docs, unit, min_length)
    assert collect_sorted(deduped_df) == [
        (s, "\n".join(expected_lines[s]), 10, 10 - len(expected_lines[s]))
        for s in starts
    ]
    assert not re.search(PYTHON_NODES, get_physical_plan(deduped_df))


def test_within_one_edit_matches_reference_edit_distance(spark):
    rng = Random(6)
    pairs = [
        [rng.choices("ab", k=rng.randrange(5)) for _ in range(2)] for _ in range(400)
    ]
    pairs_df = make_df(spark, "one array<string>, other array<string>", pairs)
    results = pairs_df.select("*", within_one_edit(col("one"), col("other"))).collect()
    assert all(
        is_match == (edit_distance(left, right) <= 1)
        for left, right, is_match in results
    )


def test_handles_edge_case_rows_long_lines_and_many_near_duplicates(spark):
    long_line_words = prose(Random(7), 100_000)
    near_duplicates = [
        (100 + n, f"this page was seen {n} times since last night") for n in range(3000)
    ]
    rows = [
        *[(1, "first\n\n \nfirst")] * 2,
        (2, None),
        (3, ""),
        (4, " ".join(long_line_words)),
        (5, "own\n" + " ".join(long_line_words[:500] + long_line_words[501:])),
        (6, "  first\r\n"),
        (None, "first\nlast"),
        *near_duplicates,
    ]
    deduped_df = drop_duplicate_lines(
        with_conflicting_columns(make_documents(spark, rows))
    )
    expected = [
        (None, "last"),
        *[(1, "first\n\n ")] * 2,
        *rows[2:5],
        (5, "own"),
        near_duplicates[0],
    ]
    assert collect_sorted(deduped_df) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]


def test_long_document_is_split_only_once_when_filtered(spark):
    lines = [f"line {i}" for i in range(50_000)]
    deduped_df = drop_duplicate_lines(
        make_documents(spark, [(1, "\n".join([*lines, lines[0]]))])
    )
    assert (
        deduped_df._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    )
    assert collect_sorted(deduped_df) == [(1, "\n".join(lines))]


def test_deduplicated_lines_query_matches_sql(spark, small_dir):
    actual = deduplicated_lines(spark, small_dir)
    assert_matches_sql(
        actual, connect_corpus_duckdb(small_dir), get_sql("deduplicated_lines")
    )
