from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.building import make_df
from tests.comparing import assert_matches_sql, collect_sorted
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    connect_corpus_duckdb,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tillhouse.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillhouse.llm.queries import near_duplicates
from tillhouse.llm.superminhash import hash_shingles, compute_signature
from tillhouse.llm.union_find import EDGE_SCHEMA, union_find
from tillhouse.sources.scratch import materialize
from tillhouse.sql_definitions import get_sql


def test_shingles_normalize_only_ascii_case_and_whitespace():
    def shingles(text):
        return hash_shingles(text.encode(), 5).tolist()

    assert (
        shingles("A b\tc\n d e F")
        == shingles(" a B c d e f ")
        != shingles("b a c d e f")
    )
    assert shingles("É") != shingles("é") and shingles(
        "a\N{NO-BREAK SPACE}b"
    ) != shingles("a b")
    assert [len(shingles(text)) for text in ("", " \n", "a b", "a " * 9)] == [
        0,
        0,
        1,
        1,
    ]


def test_early_termination_does_not_change_signature():
    elements = np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64)
    element_signatures = np.array(
        [compute_signature(elements[i : i + 1], 8) for i in range(len(elements))]
    )
    assert (np.sort(element_signatures >> 32) == np.arange(8)).all()
    for count in (2, 10, 5000):
        assert (
            compute_signature(elements[:count], 8)
            == element_signatures[:count].min(axis=0)
        ).all()


def test_signatures_estimate_jaccard_with_less_variance_than_independent_hashes():
    rng = np.random.default_rng(2)
    size = 128
    jaccard = 0.5
    unions = rng.integers(0, 2**64, (400, 80), np.uint64)
    estimates = [
        (compute_signature(u[:60], size) == compute_signature(u[20:], size)).mean()
        for u in unions
    ]
    assert np.mean(estimates) == pytest.approx(jaccard, abs=0.01)
    assert np.var(estimates) < 0.7 * jaccard * (1 - jaccard) / size


def test_union_find_connects_shuffled_chain_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = Random(3).sample(range(-5, 35), 40)
    edges = make_df(
        spark, EDGE_SCHEMA, [*zip(chain, chain[1:]), (70, 71), (71, 70), (80, 80)]
    )
    assert collect_sorted(union_find(edges, materialize)) == [
        *((n, -5) for n in range(-4, 35)),
        (71, 70),
    ]


def test_groups_match_brute_force_pairwise_comparison(spark):
    rng = Random(4)

    def replace_random_words(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            prose(rng, 1)[0] if i in positions else word for i, word in enumerate(words)
        ]

    original, shared_prefix, sliding_text, borderline = (
        prose(rng, length) for length in (90, 60, 400, 104)
    )
    texts = [
        *(replace_random_words(original, rng.randrange(5)) for _ in range(120)),
        *(shared_prefix + prose(rng, rng.randrange(6, 40)) for _ in range(120)),
        *(sliding_text[start : start + 80] for start in range(0, 320, 8)),
        *(borderline, borderline[:79], borderline[30:]),
        *(["short"], ["SHORT"], [], []),
    ]
    rng.shuffle(texts)
    shingles = [
        {
            " ".join(text[i : i + 5]).lower()
            for i in range(max(len(text) - 4, bool(text)))
        }
        for text in texts
    ]
    group_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if shingles[left] and 4 * len(shingles[left] & shingles[right]) >= 3 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((group_ids[left], group_ids[right]))
            group_ids = [low if label == high else label for label in group_ids]

    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    actual = find_near_duplicate_groups(docs, SimilarityConfig(block_shingles=1500))
    assert collect_sorted(actual) == [
        (n, len(shingles[n]), root, n == root) for n, root in enumerate(group_ids)
    ]


def test_deduplication_keeps_one_row_per_group_for_edge_cases(spark):
    long_doc_words = prose(Random(5), 200_000)
    unique_rows = [
        (None, "alone"),
        (1, "twice"),
        (2, None),
        (3, ""),
        (4, "x"),
        (4, "y"),
    ]
    unique_rows.append((5, " ".join(long_doc_words)))
    duplicates = [(None, "Twice"), (1, "twice"), (6, " ".join(long_doc_words[9:]))]
    skewed_rows = [(100 + n, "x") for n in range(2000)]
    docs = with_conflicting_columns(
        make_documents(spark, duplicates + unique_rows + skewed_rows)
    )
    assert collect_sorted(drop_near_duplicates(docs)) == [
        (*row, *CONFLICTING_COLUMNS) for row in unique_rows
    ]


def test_query_matches_sql(spark, medium_dir):
    actual = near_duplicates(spark, medium_dir)
    assert_matches_sql(
        actual, connect_corpus_duckdb(medium_dir), get_sql("near_duplicates")
    )
