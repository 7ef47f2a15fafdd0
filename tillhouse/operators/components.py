"""Connected components using the alternating algorithm of Kiveris et al. (SoCC 2014).

Each iteration redirects edges to smaller nodes without adding edges and halves long paths, so the
iteration count is logarithmic in the longest path. Adjacency lists are never collected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillhouse.operators.latest import has_conflicting_values
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.scratch import materialize, create_scratch_folder


def build_edges_by_shared_value(
    df: DataFrame,
    node_column: str,
    value_column: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build edges (node, root) from each node to the smallest node with the same value.

    This gives the same connectivity as linking all pairs, with only one edge per node and value.
    """
    nodes = df.withColumnRenamed(node_column, "node")
    value_roots = nodes.groupBy(value_column).agg(
        F.min("node").alias("root"), has_conflicting_values("node").alias("shared")
    )
    edges = lookup_join(
        nodes, value_roots.filter("shared"), value_column, ["node"], "inner"
    )
    return edges.filter("node <> root").select("node", "root", *extra_columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edges (node, root) with its component's smallest node as `root`."""
    spark = edges.sparkSession
    endpoints = col("node"), col("root")
    oriented_edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    scratch = create_scratch_folder(spark, "edges")
    edges = materialize(
        oriented_edges.filter(endpoints[0] != endpoints[1]).distinct(), scratch
    )
    while not _is_star_forest(edges):
        with scratch:
            large_star_edges = materialize(_large_star(edges), scratch)
            scratch = create_scratch_folder(spark, "edges")
            edges = materialize(_small_star(large_star_edges), scratch)
    return edges.unionByName(edges.select(col("root").alias("node"), "root").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min(edges["root"]).alias("least")
    )
    joined_df = lookup_join(edges, min_neighbours, "root", ["node"])
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = lookup_join(edges, min_neighbours, "node", ["root"])
    return joined_df.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("degree")
    )
    return degrees.filter((col("end") == 0) & (col("degree") > 1)).isEmpty()
