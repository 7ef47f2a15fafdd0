"""Cluster near-duplicate documents using SuperMinHash, LSH banding, verification and union-find.

1. Documents with the same shingle set collapse to one node, so exact duplicates add no more work.
2. Nodes whose signatures match in a band share a bucket. Its most central node is its leader.
3. Each node is verified against its most central leader, and the resulting edges are merged into
   connected components. This resolves nearly every bucket with one comparison per node.
4. Buckets that still span several components are searched exhaustively, in blocks of bounded size,
   after pruning nodes that share too few shingles with other components to meet the threshold.

The result is the same as verifying every pair in every bucket, without enumerating those pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.batches import map_partition_rows
from tillhouse.llm.bloom import build_bloom_filter, bloom_prefilter
from tillhouse.llm.documents import DOC_KEY, pack_with_doc_key
from tillhouse.llm.superminhash import hash_bands, hash_shingles, compute_signature
from tillhouse.llm.union_find import EDGE_SCHEMA, DisjointSets, union_find
from tillhouse.operators.latest import has_conflicting_values
from tillhouse.operators.lookup import salted_join
from tillhouse.sources.scratch import Materializer, materialize, workspace

_LONG, _HASHES = pa.int64(), pa.list_(pa.int64())
_SHINGLE_SET_SCHEMA = pa.schema({"node": _LONG, "shingles": _HASHES})
_SKETCH_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*DOC_KEY, "doc_id", "size"], _LONG),
        "digest": pa.binary(),
        "bands": _HASHES,
    }
)


class SimilarityConfig(NamedTuple):
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of
    at least `percent`. With the default bands, the LSH false negative rate at exactly 75 percent is
    5 in a million. A block of the exhaustive search holds up to about `block_shingles` shingles in
    `block_nodes` sets; these two limits do not affect the result.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    block_shingles: int = 100_000
    block_nodes: int = 128

    def links(self, intersection_size, left_size, right_size):
        """Check whether two sets meet the Jaccard threshold. Accepts NumPy arrays or Columns."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each (doc_id, text) row.

    `component_id` is the smallest doc_id in the document's connected component, and the document
    with that id is marked `kept`. Texts that are null or have no words never match.
    Null ids sort last, so component_id is null only if every id in the component is null.
    Ties on id are broken by a hash of the text, and rows equal in both get the same result.
    """
    return _cluster_documents(docs.select("doc_id", "text"), similarity).drop(*DOC_KEY)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the kept row of each group (see `find_near_duplicate_groups`), unchanged and only once.

    Only possible duplicates are shuffled. All other rows are re-read and stay in their partitions.
    """
    status_counts = (
        _cluster_documents(docs, similarity).groupBy(*DOC_KEY, "kept").count()
    )
    duplicate_keys = materialize(status_counts.filter("count > 1 OR NOT kept"))
    probed = build_bloom_filter(duplicate_keys, "row_hash").probe(
        pack_with_doc_key(docs), "row_hash"
    )
    candidates = probed.filter("possible").dropDuplicates(DOC_KEY)
    deduped = candidates.join(duplicate_keys.filter("NOT kept"), DOC_KEY, "left_anti")
    return probed.filter("NOT possible").unionByName(deduped).select("row.*")


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = pack_with_doc_key(docs).select(
        *DOC_KEY,
        col("row.doc_id").cast("long").alias("doc_id"),
        col("row.text").cast("binary").alias("text"),
    )
    with workspace(docs.sparkSession, "near") as store:
        sketches = store(
            map_partition_rows(
                texts, partial(_compute_sketches, similarity), _SKETCH_SCHEMA
            )
        )
        nodes = store(_deduplicate_shingle_sets(sketches))
        members = store(
            _with_bucket_leaders(store(_find_candidate_buckets(nodes, store)))
        )
        candidates = store(
            nodes.select(*DOC_KEY, "node").join(members, "node", "left_semi")
        )
        shingle_sets = store(_compute_shingle_sets(texts, candidates, similarity))

        roots = union_find(_find_leader_edges(members, shingle_sets, similarity), store)
        cross_edges = _find_cross_component_edges(
            members, shingle_sets, roots, similarity, store
        )
        roots = union_find(roots.unionByName(cross_edges), store)
        return materialize(
            _assign_component_ids(
                sketches, store(_with_root(nodes.drop("bands"), roots))
            )
        )


def _compute_sketches(
    similarity: SimilarityConfig, texts: Iterable[tuple]
) -> Iterator[tuple]:
    for *id_fields, text in texts:
        shingles = hash_shingles(text, similarity.shingle_words)
        digest = xxhash.xxh3_128_digest(shingles) if len(shingles) else None
        signature = compute_signature(shingles, similarity.bands * similarity.band_rows)
        yield *id_fields, len(shingles), digest, hash_bands(
            signature, similarity.bands
        ).view(np.int64)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty shingle set, with its first document.

    Node ids are stable only once the result is materialized.
    """
    first_doc = F.min(struct(*DOC_KEY, "doc_id", "bands")).alias("first")
    unique_sets = sketches.filter("size > 0").groupBy("digest").agg(first_doc)
    return unique_sets.select(
        monotonically_increasing_id().alias("node"), "digest", "first.*"
    )


def _find_candidate_buckets(nodes: DataFrame, store: Materializer) -> DataFrame:
    """Return (bucket, node) for buckets with several nodes; `others` counts the other members.

    Most buckets are singletons, so they are prefiltered before the join.
    """
    members = nodes.select("node", explode("bands").alias("bucket"))
    bucket_counts = members.groupBy("bucket").agg((count("*") - 1).alias("others"))
    shared_buckets = store(bucket_counts.filter("others > 0"))
    prefiltered = bloom_prefilter(members, shared_buckets, "bucket")
    return salted_join(prefiltered, shared_buckets, "bucket", ["node"], "inner")


def _with_bucket_leaders(members: DataFrame) -> DataFrame:
    """Add each bucket's `leader`: the member with the most collisions across all of its buckets.

    Among edited copies this is the one closest to the original, so it matches the most members.
    """
    node_stats = members.groupBy("node").agg(
        F.sum("others").alias("centrality"), collect_list("bucket").alias("buckets")
    )
    candidates = node_stats.select(
        col("node").alias("leader"), "centrality", explode("buckets")
    )
    most_central = F.max(struct("centrality", "leader")).alias("best")
    leaders = (
        candidates.groupBy(col("col").alias("bucket"))
        .agg(most_central)
        .select("bucket", "best.*")
    )
    return salted_join(members.drop("others"), leaders, "bucket", ["node"], "inner")


def _compute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute `shingles` for the given nodes only, as shingle sets are larger than the texts."""

    def shingle_rows(rows: Iterable[tuple]) -> Iterator[tuple]:
        for node, text in rows:
            yield node, hash_shingles(text, similarity.shingle_words).view(np.int64)

    node_texts = bloom_prefilter(texts, nodes, "row_hash").join(nodes, DOC_KEY)
    return map_partition_rows(
        node_texts.select("node", "text").distinct(),
        shingle_rows,
        _SHINGLE_SET_SCHEMA,
        bulky="shingles",
    )


def _find_leader_edges(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    best_leader = F.max(struct("centrality", "leader"))["leader"].alias("root")
    pairs = members.filter("node <> leader").groupBy("node").agg(best_leader)
    leader_sets = shingle_sets.select(
        col("node").alias("root"), col("shingles").alias("other")
    )
    set_pairs = salted_join(pairs, leader_sets, "root", ["node"], "inner").join(
        shingle_sets, "node"
    )
    set_columns = (array_intersect("shingles", "other"), "shingles", "other")
    is_similar = similarity.links(
        *(size(shingles).cast("long") for shingles in set_columns)
    )
    return set_pairs.filter(is_similar).select("node", "root")


def _find_cross_component_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    roots: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Find edges between the current components in every bucket that spans more than one."""
    members = store(_filter_cross_component_keys(_with_root(members, roots), "bucket"))
    candidates = store(
        _prune_candidate_nodes(
            shingle_sets, members.select("node", "root").distinct(), similarity, store
        )
    )
    members = _filter_cross_component_keys(members.join(candidates, "node"), "bucket")
    # Buckets with the same leader overlap heavily, so search them together.
    leader_groups = store(members.select("leader", "node", "root", "size").distinct())
    tiles = _assign_tiles(leader_groups, similarity).join(shingle_sets, "node")
    find_edges = partial(_find_edges_in_tile, similarity)
    return tiles.groupBy("leader", "low", "high").applyInArrow(
        lambda tile: find_edges(tile), EDGE_SCHEMA
    )


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose `key` occurs in more than one component."""
    shared_keys = (
        df.groupBy(key)
        .agg(has_conflicting_values("root").alias("spans"))
        .filter("spans")
    )
    return salted_join(df, shared_keys.select(key), key, ["node"], "left_semi")


def _prune_candidate_nodes(
    shingle_sets: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Return (node, size) for nodes sharing enough shingles with other components to allow a match.

    This prunes buckets of otherwise different documents that contain a widely quoted passage.
    """
    node_sets = store(
        shingle_sets.join(nodes, "node").withColumn(
            "size", size("shingles").cast("long")
        )
    )
    shingles = node_sets.select("node", "root", explode("shingles").alias("shingle"))
    shared_counts = (
        _filter_cross_component_keys(shingles, "shingle").groupBy("node").count()
    )
    node_stats = shared_counts.join(node_sets.select("node", "size"), "node")
    return node_stats.filter(
        100 * col("count") >= similarity.percent * col("size")
    ).drop("count")


def _assign_tiles(leader_groups: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Hash each leader's nodes into blocks and replicate them to tiles, or (low, high) block pairs.

    The leader's largest component occupies the last blocks, which need not be compared with each
    other. The work for a huge component plus a few other nodes is therefore linear in its size.
    """
    block_shingles = similarity.block_shingles
    # A tile's cost is its set count times its shingle count, so tiny sets get a minimum weight.
    weight = greatest("size", lit(block_shingles // similarity.block_nodes))
    component_weights = leader_groups.groupBy("leader", "root").agg(
        F.sum(weight).alias("weight")
    )
    leader_weights = component_weights.groupBy("leader").agg(
        F.max(struct("weight", "root")).alias("main"), F.sum("weight").alias("weight")
    )
    block_counts = leader_weights.select(
        "leader",
        col("main.root").alias("main_root"),
        ceil(col("main.weight") / block_shingles).alias("inner"),
        ceil((col("weight") - col("main.weight")) / block_shingles).alias("outer"),
    )
    n_main = col("inner")
    n_other = col("outer")
    block = col("block")
    in_main = col("root") == col("main_root")
    node_hash = xxhash64("node")
    block_id = when(in_main, n_other + pmod(node_hash, n_main)).otherwise(
        pmod(node_hash, n_other)
    )
    paired_blocks = sequence(
        lit(0), when(in_main, n_other).otherwise(n_other + n_main) - 1
    )
    replicated = salted_join(
        leader_groups, block_counts, "leader", ["node"], "inner"
    ).select(
        "leader",
        "node",
        "root",
        block_id.alias("block"),
        explode(paired_blocks).alias("met"),
    )
    return replicated.withColumns(
        {"low": least(block, "met"), "high": greatest(block, "met")}
    )


def _find_edges_in_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Compare all pairs of sets across the low and high blocks, and return a spanning forest."""
    roots = tile["root"].to_numpy()
    blocks = tile["block"].to_numpy()
    low_idx, high_idx = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    components = DisjointSets()
    if len(low_idx) and len(high_idx):
        shingles = tile["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        vocabulary, codes = np.unique(
            shingles.flatten().to_numpy(), return_inverse=True
        )
        encoded_sets = np.split(codes, np.cumsum(sizes)[:-1])
        high_codes = np.concatenate([encoded_sets[i] for i in high_idx])
        high_offsets = np.cumsum(sizes[high_idx]) - sizes[high_idx]
        mask = np.zeros(len(vocabulary), np.int64)
        for i in low_idx:
            mask[encoded_sets[i]] = 1
            intersection_sizes = np.add.reduceat(mask[high_codes], high_offsets)
            mask[encoded_sets[i]] = 0
            match_idx = high_idx[
                similarity.links(intersection_sizes, sizes[i], sizes[high_idx])
            ]
            for root in np.unique(roots[match_idx]).tolist():
                components.union(int(roots[i]), root)
    return components.links()


def _assign_component_ids(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label each document with the id of the first document in its component."""
    document = struct(*DOC_KEY, "doc_id")
    first_by_root = nodes.groupBy("root").agg(F.min(document).alias("first"))
    first_by_digest = salted_join(
        nodes, first_by_root, "root", ["node"], "inner"
    ).select("digest", "first")
    canonical_doc = coalesce("first", document)
    return salted_join(
        sketches.drop("bands"), first_by_digest, "digest", DOC_KEY
    ).select(
        *DOC_KEY,
        "doc_id",
        col("size").alias("n_shingles"),
        canonical_doc["doc_id"].alias("component_id"),
        canonical_doc.eqNullSafe(document).alias("kept"),
    )
