"""A table as a bipartite property graph.

Each row gives a left vertex when its left id parses, a right vertex when its right
id parses, and a pair of directed edges when both do.  Both sides share one id
space, so equal numbers are one vertex.  Properties travel as a value array until
one candidate per id has been chosen; the map is built only at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.functions import parse_id


@dataclass(frozen=True)
class GraphSpec:
    """Which columns hold the two id sides and which become vertex and edge properties."""

    left_id: str
    left_properties: tuple[str, ...]
    right_id: str
    right_properties: tuple[str, ...]
    edge_properties: tuple[str, ...] = ()

    @property
    def left_keys(self) -> tuple[str, ...]:
        return (*self.left_properties, self.left_id)

    @property
    def right_keys(self) -> tuple[str, ...]:
        return (*self.right_properties, self.right_id)

    def columns(self) -> tuple[str, ...]:
        seen: dict[str, None] = {}
        for c in (*self.left_keys, *self.right_keys, *self.edge_properties):
            seen[c] = None
        return tuple(seen)

    def check(self, df: DataFrame) -> None:
        """Fail at once on a column the table lacks, naming it."""
        missing = [c for c in self.columns() if c not in df.columns]
        if missing:
            raise ValueError(f"graph columns not in the table: {missing}")


@dataclass(frozen=True)
class Graph:
    """vertices: id, label, properties; edges: src, dst, edge properties, edge_count."""

    vertices: DataFrame
    edges: DataFrame


def _c(name: str):
    return F.col(f"`{name}`")


def vertex_candidates(df: DataFrame, spec: GraphSpec) -> DataFrame:
    """One candidate per row and side whose id parses: id, side (0 left, 1 right), vals.

    ``vals`` holds the side's property texts in spec order, then the id text.
    """
    spec.check(df)
    left = F.struct(
        parse_id(_c(spec.left_id)).alias("id"),
        F.lit(0).alias("side"),
        F.array(*[_c(p) for p in spec.left_keys]).alias("vals"),
    )
    right = F.struct(
        parse_id(_c(spec.right_id)).alias("id"),
        F.lit(1).alias("side"),
        F.array(*[_c(p) for p in spec.right_keys]).alias("vals"),
    )
    return df.select(F.inline(F.array(left, right))).where(F.col("id").isNotNull())


def _label(spec: GraphSpec, side):
    return F.when(side == 0, F.lit(spec.left_id)).otherwise(F.lit(spec.right_id))


def candidate_map(spec: GraphSpec, side, vals):
    """The property map of a candidate: its properties, its id text and 'label'."""
    keys = F.when(side == 0, F.array(*[F.lit(k) for k in (*spec.left_keys, "label")])).otherwise(
        F.array(*[F.lit(k) for k in (*spec.right_keys, "label")])
    )
    return F.map_from_arrays(keys, F.concat(vals, F.array(_label(spec, side))))


def vertices(df: DataFrame, spec: GraphSpec) -> DataFrame:
    """One row per vertex id: id, label, properties.

    When rows disagree, the vertex keeps one whole candidate: the left side first,
    then the smallest property texts in spec order.  ``min`` combines map-side, so a
    hot id costs one partial row per task.
    """
    chosen = vertex_candidates(df, spec).groupBy("id").agg(F.min(F.struct("side", "vals")).alias("c"))
    side, vals = F.col("c.side"), F.col("c.vals")
    return chosen.select("id", _label(spec, side).alias("label"), candidate_map(spec, side, vals).alias("properties"))


def edges(df: DataFrame, spec: GraphSpec) -> DataFrame:
    """Directed edges, both ways per row with two ids, as multiplicities.

    One row per (src, dst, edge properties) with edge_count; a row whose two ids are
    equal gives a self-loop of count 2.
    """
    spec.check(df)
    props = [_c(p) for p in spec.edge_properties]
    pairs = df.select(
        parse_id(_c(spec.left_id)).alias("a"), parse_id(_c(spec.right_id)).alias("b"), *props
    ).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    directed = pairs.select(
        F.inline(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                         F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))),
        *props,
    )
    return directed.groupBy("src", "dst", *spec.edge_properties).agg(F.count(F.lit(1)).alias("edge_count"))


def bipartite_graph(df: DataFrame, spec: GraphSpec) -> Graph:
    """The property graph of a table under a spec."""
    return Graph(vertices(df, spec), edges(df, spec))


def edge_weights(edge_df: DataFrame) -> DataFrame:
    """(src, dst, m): the number of parallel directed edges from src to dst."""
    return edge_df.groupBy("src", "dst").agg(F.sum("edge_count").cast("bigint").alias("m"))


def pair_graph(df: DataFrame, left: str, right: str, left_id=None, right_id=None) -> Graph:
    """A graph from two already numeric id expressions, with empty property maps.

    Rows with one id give a vertex; rows with both give an edge pair.
    """
    lid = F.col(left) if left_id is None else left_id
    rid = F.col(right) if right_id is None else right_id
    ids = df.select(lid.cast("bigint").alias("a"), rid.cast("bigint").alias("b"))
    verts = (
        ids.select(F.explode(F.array("a", "b")).alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
        .select("id", F.lit(None).cast("string").alias("label"), F.create_map().cast("map<string,string>").alias("properties"))
    )
    pairs = ids.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    directed = pairs.select(
        F.inline(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                         F.struct(F.col("b").alias("src"), F.col("a").alias("dst"))))
    )
    return Graph(verts, directed.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("edge_count")))


def vertex_property_conflicts(df: DataFrame, spec: GraphSpec) -> DataFrame:
    """Ids whose candidate maps differ: id, sides (1 or 2), map_count."""
    cand = vertex_candidates(df, spec).select("id", "side", "vals").distinct()
    return (
        cand.groupBy("id")
        .agg(F.countDistinct("side").cast("int").alias("sides"), F.count(F.lit(1)).alias("map_count"))
        .where(F.col("map_count") > 1)
    )


def id_collisions(df: DataFrame, spec: GraphSpec) -> DataFrame:
    """Numbers that are a left id in some row and a right id in another: row counts."""
    left = df.select(parse_id(_c(spec.left_id)).alias("id")).where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("left_rows"))
    right = df.select(parse_id(_c(spec.right_id)).alias("id")).where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("right_rows"))
    return left.join(right, "id")


def degrees(g: Graph) -> DataFrame:
    """Per vertex: edges leaving it (parallel counted) and distinct other endpoints."""
    out = edge_weights(g.edges).groupBy("src").agg(
        F.sum("m").cast("bigint").alias("edges"), F.count(F.lit(1)).alias("neighbours"))
    return g.vertices.select("id").join(out.withColumnRenamed("src", "id"), "id", "left").select(
        "id", F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges"),
        F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"))


