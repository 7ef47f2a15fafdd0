import numpy as np
import pytest

from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted
from tests.llm.corpus import with_conflicting_columns
from tillhouse.llm import neighbours
from tillhouse.llm.neighbours import build_index, estimate_probes_for_recall, search
from tillhouse.llm.projection_forest import Forest
from tillhouse.llm.queries import nearest_embeddings, read_corpus_table

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(rows, query_ids, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1)
        nearest = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(nearest, 1)
        )


def recall(actual, ground_truth):
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in ground_truth}
    hits = [
        (score, scores[q, vec_id])
        for q, _, vec_id, score in actual
        if (q, vec_id) in scores
    ]
    assert len(actual) == len(scores) and all(
        a == pytest.approx(b, abs=1e-14) for a, b in hits
    )
    return len(hits) / len(scores)


def test_probe_order_starts_with_query_leaves_and_visits_each_leaf_once():
    vectors = np.random.default_rng(12).standard_normal((512, 8))
    forest = Forest.grow(vectors, trees=3, depth=4, seed=0)
    leaf_ids = forest.leaves_of(vectors)
    probe_order = list(forest.leaves_by_promise(vectors[0]))
    assert probe_order[:3] == leaf_ids[0].tolist() and sorted(probe_order) == list(
        range(48)
    )
    assert set(np.bincount(leaf_ids.ravel())) == {32}


def test_clustered_vectors_need_few_probes_for_held_out_queries(spark):
    rng = np.random.default_rng(13)
    points = np.repeat(rng.standard_normal((100, 16)), 40, axis=0)
    rows = list(enumerate((points + 0.3 * rng.standard_normal(points.shape)).tolist()))
    vectors = make_df(spark, VECTORS_SCHEMA, rows)
    index = build_index(vectors, max_sample_bytes=100_000)
    probes = estimate_probes_for_recall(index, vectors.filter("vec_id % 20 = 1"), 5)
    actual = collect_sorted(search(index, vectors.filter("vec_id % 20 = 0"), 5, probes))
    assert index.rows.count() == len(rows) and probes < index.forest.offsets.size / 20
    assert recall(actual, brute_force_knn(rows, range(0, len(rows), 20), 5)) >= 0.9


def test_probing_all_leaves_in_small_blocks_is_exact_with_ties_and_invalid_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 7)
    monkeypatch.setattr(neighbours, "_COMPONENTS_AT_ONCE", 30)
    valid_rows = list(
        enumerate(np.random.default_rng(14).standard_normal((60, 3)).tolist())
    )
    valid_rows += [(100 + n, [1.0, 2.0, 3.0]) for n in range(40)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [1.0, np.nan, 1.0],
        [np.inf] * 3,
        [1.0] * 4,
    ]
    rows = [
        *valid_rows,
        *valid_rows[:9],
        *enumerate(invalid_vectors, 200),
        (None, [1.0] * 3),
    ]
    vectors = with_conflicting_columns(make_df(spark, VECTORS_SCHEMA, rows))
    index = build_index(vectors, trees=2)
    actual = search(index, vectors, 5, index.forest.offsets.size)
    assert_same_rows(
        actual, brute_force_knn(valid_rows, [vec_id for vec_id, _ in valid_rows], 5)
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_returns_all_candidates_when_fewer_than_k(spark, count):
    vectors = make_df(
        spark, VECTORS_SCHEMA, [(n, [1.0, float(n)]) for n in range(count)]
    )
    index = build_index(vectors)
    actual = search(index, vectors, 5, estimate_probes_for_recall(index, vectors, 5))
    assert actual.count() == count * (count - 1)


def test_query_recall_is_at_least_90_percent(spark, medium_dir):
    vectors = read_corpus_table(spark, medium_dir, "embeddings")
    rows = vectors.select("vec_id", "embedding").collect()
    ground_truth = brute_force_knn(
        rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0], 5
    )
    assert (
        recall(collect_sorted(nearest_embeddings(spark, medium_dir)), ground_truth)
        >= 0.9
    )
