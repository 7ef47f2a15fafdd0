import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, lit, named_struct, spark_partition_id, xxhash64

from tests.building import make_df
from tests.comparing import get_physical_plan, collect_sorted
from tests.llm.corpus import CONFLICTING_COLUMNS, PYTHON_NODES, with_conflicting_columns
from tillhouse.llm import mixing
from tillhouse.llm.mixing import cyclic_weights, mix_sources, pivotal_rounding, plan_mix
from tillhouse.llm.queries import read_corpus_table, source_mix
from tillhouse.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(plan, rows):
    expected_docs = Counter(
        (doc_id, source, len((text or "").split())) for doc_id, source, text in rows
    )
    assert Counter((doc.doc_id, doc.source, doc.size) for doc in plan) == expected_docs
    by_source = defaultdict(list)
    for doc in plan:
        by_source[doc.source].append(doc)
    sizes = {
        source: sum(doc.size for doc in docs) for source, docs in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        docs = by_source[source]
        assert (
            abs(sum(doc.taken for doc in docs) - target)
            <= max(d.size for d in docs) / 2 + 1e-6
        )
        for doc in docs:
            assert (doc.source_size, doc.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert doc.taken == doc.copies * doc.size <= 3 * doc.size
            assert not doc.size or abs(doc.copies - target / sizes[source]) < 1


def test_edge_case_sources_meet_targets_regardless_of_partitioning(spark):
    rng = Random(11)
    source_names = ["hot"] * 200 + [
        "Z",
        "a",
        "é",
        "𝄞",
        "\N{FULLWIDTH TILDE}",
        "",
        None,
        *"mno" * 20,
    ]
    rows = [
        (n, rng.choice(source_names), "w " * rng.randrange(1, 60)) for n in range(6000)
    ]
    rows += [(-1, "wordless", None), (-2, "hot", ""), (None, "m", "w " * 50_000)]
    rows += [(7, "n", "the same row")] * 701
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    weights = cyclic_weights(docs, [5, 2, 1])
    plan = plan_mix(docs, weights)
    assert_meets_targets(plan.collect(), rows)
    assert collect_sorted(plan_mix(docs.repartition(5), weights)) == collect_sorted(
        plan
    )
    assert not re.search(PYTHON_NODES, get_physical_plan(plan))


def test_pivotal_rounding_preserves_inclusion_probabilities(spark):
    size = 1 + col("id") % 2 * 9
    probability = (1 + col("id") % 3 * 3) / 10
    item = named_struct(
        *(lit("size"), size, lit("lot"), xxhash64("id"), lit("order"), col("id")),
        *(lit("row_hash"), col("id"), lit("mass"), size * probability),
    )
    tree_columns = lit("one").alias("source_id"), lit(15).alias("tree_bits")
    selected_df = pivotal_rounding(
        spark.range(30_000).select(*tree_columns, item.alias("item")), materialize
    )
    for group, num_selected in collect_sorted(
        selected_df.groupBy(col("order") % 6).count()
    ):
        assert num_selected / 5000 == pytest.approx((1 + group % 3 * 3) / 10, abs=0.025)


def test_mix_upsamples_whole_rows_and_drops_unweighted_sources(spark):
    rows = [
        (1, "rare", "a b"),
        *((n, "common", "a b") for n in range(10, 18)),
        (2, "other", "a b"),
    ]
    weights = make_df(
        spark, "source string, weight int", [("rare", 9), ("common", 1), ("gone", 4)]
    )
    mixed_rows = collect_sorted(
        mix_sources(
            with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)), weights
        )
    )
    assert Counter(source for _, source, *_ in mixed_rows) == {"rare": 3, "common": 7}
    assert (
        set(mixed_rows) <= {(*row, *CONFLICTING_COLUMNS) for row in rows}
        and len(set(mixed_rows)) == 8
    )


def test_heavily_duplicated_row_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(mixing, "COPIES_AT_ONCE", 10)
    rows = [(None, "a", "x y")] * 995 + [(1, "a", "x")] * 10 + [(2, "a", "y")] * 11
    weights = make_df(spark, "source string, weight int", [("a", 1)])
    mixed_df = mix_sources(make_df(spark, DOCUMENTS_SCHEMA, rows), weights)
    output_rows = mixed_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:3] for row in output_rows) == Counter(rows)
    assert max(Counter(row.task for row in output_rows).values()) < len(rows) / 3


def test_source_mix_query_meets_targets(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents").select(
        "doc_id", "source", "text"
    )
    assert_meets_targets(source_mix(spark, medium_dir).collect(), docs.collect())
