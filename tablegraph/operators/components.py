"""Connected components by alternating large-star and small-star contraction.

Edges are kept as pairs (u, v) with u < v.  Large-star links every vertex's larger
neighbours to the smallest vertex of its closed neighbourhood; small-star links a
vertex and its smaller neighbours to the smallest of them.  Both keep every
component connected, and together they reach a forest of stars in a number of
rounds that grows with the logarithm of the component size, not its diameter
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014).
The loop stops when every edge joins a root to a leaf and every leaf has one root;
then each root is the smallest id of its component.

Every step is a join of the edge list with one row per vertex.  That one-row side is
stored first: adaptive execution then splits the join key of a vertex of huge degree,
which it does not do next to an aggregate.  Each round is checkpointed to the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.operators.graph import Graph
from tablegraph.session import cut_lineage


def undirected_pairs(edge_df: DataFrame) -> DataFrame:
    """Distinct (u, v), u < v, of the edges; self-loops dropped."""
    return (
        edge_df.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
        .distinct()
    )


def _smaller_min(e: DataFrame, key: str) -> DataFrame:
    """Per vertex with a smaller neighbour: the smallest of them."""
    return e.groupBy("v").agg(F.min("u").alias("m")).withColumnRenamed("v", key)


def large_star(e: DataFrame) -> DataFrame:
    mins = cut_lineage(_smaller_min(e, "u"), "smallest_neighbours")
    return (
        e.join(mins, "u", "left")
        .select(F.coalesce("m", "u").alias("u"), "v")
        .distinct()
    )


def small_star(e: DataFrame) -> DataFrame:
    mins = cut_lineage(_smaller_min(e, "v"), "smallest_neighbours")
    moved = e.join(mins, "v").where(F.col("u") != F.col("m")).select(F.col("m").alias("u"), F.col("u").alias("v"))
    return moved.unionByName(mins.select(F.col("m").alias("u"), "v")).distinct()


def is_star_forest(e: DataFrame) -> bool:
    """True when no edge's smaller end is a leaf and no leaf has two roots."""
    leaves = cut_lineage(e.groupBy("v").agg(F.count(F.lit(1)).alias("roots")), "leaves")
    two_roots = leaves.where(F.col("roots") > 1).select("v")
    deep = e.join(leaves.select(F.col("v").alias("u")), "u", "left_semi").select("v")
    return two_roots.unionByName(deep).isEmpty()


def star_labels(edge_df: DataFrame) -> DataFrame:
    """(id, cluster_id) for every vertex that has an edge to another vertex."""
    e = cut_lineage(undirected_pairs(edge_df))
    while not e.isEmpty() and not is_star_forest(e):
        e = cut_lineage(small_star(cut_lineage(large_star(e))))
    roots = e.select(F.col("u").alias("id"), F.col("u").alias("cluster_id")).distinct()
    return e.select(F.col("v").alias("id"), F.col("u").alias("cluster_id")).unionByName(roots)


def connected_components(g: Graph) -> DataFrame:
    """Every vertex with cluster_id, the smallest vertex id of its component."""
    labels = star_labels(g.edges)
    return g.vertices.select("id").join(labels, "id", "left").select(
        "id", F.coalesce("cluster_id", "id").alias("cluster_id"))


def component_sizes(labels: DataFrame) -> DataFrame:
    """cluster_id, cluster_size."""
    return labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
