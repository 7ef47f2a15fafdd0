"""Approximate nearest neighbour search by cosine similarity, using a random-projection forest.

The trees are built on a bounded sample, and every row is assigned to one leaf per tree. Each query
probes leaves from a priority queue shared across the forest. Rows and queries are then cogrouped by
leaf, in blocks of bounded size, and the candidates are ranked exactly. The number of probes needed
depends on the data, so it is calibrated against a brute-force search.
"""

from collections.abc import Callable, Iterator
from itertools import islice
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillhouse.llm.projection_forest import Forest
from tillhouse.sources.scratch import materialize

# Target number of a leaf's rows, or queries, that one task compares at a time.
BLOCK_ROWS = 2048

# Upper bound on the floating-point difference between matrix-product and pairwise cosine scores.
_ROUNDING_TOLERANCE = 1e-9
_MATCH_SCHEMA = "query_id long, vec_id long, score double"

# Number of vector components that a task multiplies per batch when scoring pairs.
_COMPONENTS_AT_ONCE = 1 << 20


class VectorIndex(NamedTuple):
    """A random-projection forest and all valid (vec_id, embedding) rows with their `leaves`."""

    forest: Forest
    rows: DataFrame

    @property
    def dimension(self) -> int:
        """The dimension of the indexed vectors."""
        return self.forest.normals.shape[2]


def build_index(
    vectors: DataFrame, trees: int = 12, max_sample_bytes: int = 32 << 20, seed: int = 0
) -> VectorIndex:
    """Index every valid (vec_id, embedding) row, using trees of about sqrt(n) leaves.

    A row is skipped if its id is null, or if its vector is null, is zero, has a null or non-finite
    component, or does not have the most common dimension. The hyperplanes come from a sample of at
    most `max_sample_bytes`, and take less memory than the sample for up to 16 trees.
    """
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(size("embedding").alias("dimension"))
        .count()
    )
    dimension, row_count = dimension_counts.orderBy(
        desc("count"), "dimension"
    ).head() or (1, 0)
    rows = _filter_valid_vectors(vectors).filter(size("embedding") == dimension)
    sample = _sample_by_hash(
        rows, row_count, max(1, max_sample_bytes // (8 * dimension))
    )
    depth = int(log2(max(1, min((2 * row_count) ** 0.5, len(sample) / 8))))
    forest = Forest.grow(
        _l2_normalize(_to_matrix(sample, dimension)), trees, depth, seed
    )
    return VectorIndex(
        forest, materialize(_with_leaves(rows, forest, Forest.leaves_of))
    )


def estimate_probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    trials: int = 200,
) -> int:
    """Estimate the minimum number of leaves to probe per query to reach the target `recall` at `k`.

    Ground truth comes from a brute-force search over all rows for up to `trials` sampled queries.
    """
    valid_queries = _filter_valid_vectors(queries).filter(
        size("embedding") == index.dimension
    )
    sample = _sample_by_hash(valid_queries, valid_queries.count(), trials)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches, row_idx = _find_k_nearest(sample, pa.table(batch), k)
            yield from matches.append_column(
                "leaves", batch["leaves"].take(row_idx)
            ).to_batches()

    matches = index.rows.mapInArrow(
        brute_force_search, f"{_MATCH_SCHEMA}, leaves array<int>"
    )
    ground_truth = (
        _select_top_k_matches(matches, k)
        .groupBy("query_id")
        .agg(collect_list("leaves"))
    )
    neighbour_leaves = dict(ground_truth.collect())

    probe_counts = []
    for query_id, query in zip(
        sample["vec_id"].to_pylist(), _l2_normalize(_to_matrix(sample, index.dimension))
    ):
        remaining, probe_order, probes = (
            neighbour_leaves.get(query_id, []),
            index.forest.leaves_by_promise(query),
            0,
        )
        while remaining:
            leaf, probes = next(probe_order), probes + 1
            probe_counts += [probes for leaves in remaining if leaf in leaves]
            remaining = [leaves for leaves in remaining if leaf not in leaves]
    required_probes = (
        sorted(probe_counts)[ceil(recall * len(probe_counts)) - 1]
        if probe_counts
        else 0
    )
    return max(required_probes, len(index.forest.offsets))


def search(index: VectorIndex, queries: DataFrame, k: int, probes: int) -> DataFrame:
    """Find each query's `k` nearest rows in its top `probes` leaves.

    Returns (query_id, rank, vec_id, score). The score is the cosine similarity of the original
    vectors in double precision, with ties broken by the smaller vec_id. Queries are validated like
    indexed rows and never match their own id. Duplicate ids count once, with their best score. The
    result is empty if there are no rows or no queries.
    """

    def select_probe_leaves(forest: Forest, vectors: np.ndarray) -> list[list[int]]:
        return [
            list(islice(forest.leaves_by_promise(vector), probes)) for vector in vectors
        ]

    def rank_block(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return _find_k_nearest(query_block, row_block, k)[0]

    valid_queries = _filter_valid_vectors(queries).filter(
        size("embedding") == index.dimension
    )
    routed_queries = materialize(
        _with_leaves(valid_queries.distinct(), index.forest, select_probe_leaves)
    )
    # Ties go to the smaller id, so identical vectors need only k ids, plus one for the self-match.
    duplicate_rank = dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    eligible_rows = index.rows.withColumn("nth", duplicate_rank).filter(
        col("nth") <= k + 1
    )
    candidates = materialize(eligible_rows.drop("nth").distinct())

    # Safe to broadcast: one row per leaf, so it is bounded by the size of the forest.
    block_counts = broadcast(
        _count_blocks_per_leaf(routed_queries, "across").join(
            _count_blocks_per_leaf(candidates, "down"), "leaf"
        )
    )
    group_keys = ["leaf", "across", "down"]
    query_blocks = _replicate_to_block_pairs(
        routed_queries, block_counts, "across", "down"
    ).groupBy(*group_keys)
    row_blocks = _replicate_to_block_pairs(
        candidates, block_counts, "down", "across"
    ).groupBy(*group_keys)
    matches = query_blocks.cogroup(row_blocks).applyInArrow(rank_block, _MATCH_SCHEMA)
    best_scores = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return _select_top_k_matches(best_scores, k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        col("embedding").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    has_valid_norm = (squared_norm > 0) & (squared_norm < float("inf"))
    return vectors.filter(isnotnull("vec_id") & has_valid_norm).select(
        col("vec_id").cast("long"), "embedding"
    )


def _sample_by_hash(rows: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Sample at most `sample_size` of the `row_count` rows, deterministically by hash."""
    uniform_hash = xxhash64("vec_id", "embedding") / 2.0**64 + 0.5
    return (
        rows.filter(uniform_hash * row_count <= 2 * sample_size)
        .orderBy(uniform_hash)
        .limit(sample_size)
        .toArrow()
    )


def _to_matrix(rows: pa.Table, dimension: int) -> np.ndarray:
    values = rows["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(rows), dimension)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _with_leaves(rows: DataFrame, forest: Forest, route: Callable) -> DataFrame:
    broadcast_forest = rows.sparkSession.sparkContext.broadcast(tuple(forest))
    dimension = forest.normals.shape[2]

    @arrow_udf("array<int>")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        vectors = _l2_normalize(
            _to_matrix(pa.table({"embedding": embeddings}), dimension)
        )
        return pa.array(
            list(route(Forest(*broadcast_forest.value), vectors)), pa.list_(pa.int32())
        )

    return rows.withColumn("leaves", assign_leaves("embedding"))


def _count_blocks_per_leaf(rows: DataFrame, axis: str) -> DataFrame:
    """Return the number of blocks that each leaf's rows are split into."""
    by_leaf = rows.select(explode("leaves").alias("leaf")).groupBy("leaf")
    return by_leaf.agg(F.ceil(count("*") / BLOCK_ROWS).alias(f"blocks_{axis}"))


def _replicate_to_block_pairs(
    rows: DataFrame, block_counts: DataFrame, own_axis: str, other_axis: str
) -> DataFrame:
    """Per leaf, hash each row to one `own_axis` block and replicate it to every `other_axis` block."""
    block_id = pmod(xxhash64("vec_id", "embedding"), f"blocks_{own_axis}")
    paired_blocks = explode(sequence(lit(0), col(f"blocks_{other_axis}") - 1))
    leaf_rows = rows.select(
        "vec_id", "embedding", explode("leaves").alias("leaf")
    ).join(block_counts, "leaf")
    return leaf_rows.select(
        "leaf",
        block_id.alias(own_axis),
        paired_blocks.alias(other_axis),
        "vec_id",
        "embedding",
    )


def _find_k_nearest(
    queries: pa.Table, rows: pa.Table, k: int
) -> tuple[pa.Table, np.ndarray]:
    """Return each query's `k` nearest ids in `rows`, and the indices of the matching rows.

    Candidates are selected with a matrix product and then rescored pairwise, so a pair gets a
    bit-identical score in every block that contains it.
    """
    query_ids = queries["vec_id"].to_numpy()
    ids = rows["vec_id"].to_numpy()
    results = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    if len(queries) and len(rows):
        query_matrix = _to_matrix(queries, -1)
        row_matrix = _to_matrix(rows, -1)
        query_norms, row_norms = (
            np.sqrt((matrix * matrix).sum(axis=1))
            for matrix in (query_matrix, row_matrix)
        )
        approx_scores = (query_matrix / query_norms[:, None]) @ (
            row_matrix / row_norms[:, None]
        ).T
        approx_scores[query_ids[:, None] == ids] = -np.inf
        n_candidates = min(len(ids), k + len(ids) - len(np.unique(ids)))
        thresholds = (
            np.maximum(
                np.partition(approx_scores, -n_candidates, axis=1)[:, -n_candidates], -2
            )
            - _ROUNDING_TOLERANCE
        )
        for query_idx, row_idx in _batch_candidate_pairs(
            approx_scores >= thresholds[:, None],
            _COMPONENTS_AT_ONCE // row_matrix.shape[1],
        ):
            scores = (row_matrix[row_idx] * query_matrix[query_idx]).sum(axis=1) / (
                row_norms[row_idx] * query_norms[query_idx]
            )
            top_k = _top_k_indices_per_query(query_idx, ids[row_idx], scores, k)
            results.append((query_idx[top_k], row_idx[top_k], scores[top_k]))
    query_idx, row_idx, scores = map(np.concatenate, zip(*results))
    return (
        pa.table(
            {"query_id": query_ids[query_idx], "vec_id": ids[row_idx], "score": scores}
        ),
        row_idx,
    )


def _batch_candidate_pairs(
    candidate_mask: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the mask's (query index, row index) pairs in batches, without splitting a query.

    Batching is needed because ties can produce a large number of candidates.
    """
    batch_ids = np.cumsum(candidate_mask.sum(axis=1)) // max(batch_size, 1)
    for batch_queries in np.split(
        np.arange(len(batch_ids)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        query_idx, row_idx = np.nonzero(candidate_mask[batch_queries])
        yield batch_queries[query_idx], row_idx


def _top_k_indices_per_query(
    query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's `k` highest-scoring pairs, deduplicated by id."""
    order = np.lexsort((ids, -scores, query))
    pair_keys = query * len(ids) + np.unique(ids, return_inverse=True)[1]
    order = order[np.sort(np.unique(pair_keys[order], return_index=True)[1])]
    rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    return order[rank < k]


def _select_top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's distinct matches of `rank` 1 to k. Tasks prune before the shuffle."""
    query_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.withColumn("rank", dense_rank().over(query_window))
    return ranked.filter(col("rank") <= k).distinct()
