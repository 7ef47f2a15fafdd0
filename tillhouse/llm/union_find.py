"""Find connected components using union-find within partitions and path compression across them."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from tillhouse.operators.lookup import salted_join
from tillhouse.sources.scratch import Materializer

EDGE_SCHEMA = "node long, root long"


class DisjointSets:
    """A union-find forest in which each set is rooted at its smallest member."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        """Return the root of the set containing `node`."""
        while (parent := self._parents.get(node, node)) != node:
            grandparent = self._parents.get(parent, parent)
            self._parents[node] = grandparent
            node = grandparent
        return node

    def union(self, node_a: int, node_b: int) -> None:
        """Merge the sets containing the two nodes."""
        min_root, max_root = sorted((self.find(node_a), self.find(node_b)))
        if min_root != max_root:
            self._parents[max_root] = min_root

    def links(self) -> pa.Table:
        """Return a (node, root) edge for every non-root node."""
        nodes = list(self._parents)
        roots = [self.find(node) for node in nodes]
        return pa.table(
            {"node": pa.array(nodes, pa.int64()), "root": pa.array(roots, pa.int64())}
        )


def union_find(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Reduce (node, root) edges to one per node, pointing to the smallest node in its component.

    The smallest node has no row of its own. Each iteration halves path lengths without adding
    edges, and the nodes of a large component stay distributed across all partitions.
    """
    while True:
        edges = materializer(
            edges.repartition("node").mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if _is_flat(edges):
            return edges
        parents_df = edges.groupBy("node").agg(F.min("root").alias("above"))
        grandparents_df = salted_join(
            edges, parents_df.withColumnRenamed("node", "root"), "root", ["node"]
        )
        edges = grandparents_df.select("node", coalesce("above", "root").alias("root"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    disjoint_sets = DisjointSets()
    for batch in batches:
        for node, root in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            disjoint_sets.union(node, root)
    yield from disjoint_sets.links().to_batches()


def _is_flat(edges: DataFrame) -> bool:
    """Return True if no `node` has multiple roots or also appears as a `root`."""
    endpoints_df = edges.select(posexplode(array("node", "root")).alias("end", "node"))
    degrees_df = endpoints_df.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("n")
    )
    return degrees_df.filter("end = 0 AND n > 1").count() == 0
