"""Report steps: top-k vertices and components, their members and property profiles.

Global top-k is an ordered limit (Spark keeps k rows per task, never a full sort).
The chosen ids are at most k rows, so joining them back is a broadcast of a
bounded side; member profiles are one grouped profile, not a loop of jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.functions import map_put, parse_number
from tablegraph.operators.components import component_sizes
from tablegraph.operators.profile import profile_cells
from tablegraph.session import cut_lineage


def _positions(top: DataFrame, order) -> DataFrame:
    # ``top`` holds at most k rows, so one window over it is a bounded, single-task step.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_ranked(ranks: DataFrame, k: int = 5) -> DataFrame:
    """position, id, page_rank of the k best ranks; equal to 9 places ties by smaller id."""
    order = [F.round("page_rank", 9).desc(), F.col("id").asc()]
    top = ranks.orderBy(*order).limit(k)
    return _positions(top, order).select("position", "id", "page_rank")


def page_rank_report(ranks: DataFrame, vertices: DataFrame, k: int = 5) -> DataFrame:
    """One row per (chosen vertex, property): position, id, page_rank, property, value, mean."""
    top = top_ranked(ranks, k)
    chosen = vertices.join(F.broadcast(top), "id")
    cells = chosen.select("position", "id", "page_rank", F.explode("properties").alias("property", "value"))
    return cells.select(
        "position", "id", "page_rank", "property", "value",
        F.coalesce(parse_number("value"), F.lit(0.0)).alias("mean"),
    )


def top_components(labels: DataFrame, k: int = 5) -> DataFrame:
    """position, cluster_id, cluster_size of the k largest components, ties by smaller id."""
    order = [F.col("cluster_size").desc(), F.col("cluster_id").asc()]
    top = component_sizes(labels).orderBy(*order).limit(k)
    return _positions(top, order).select("position", "cluster_id", "cluster_size")


def top_component_members(labels: DataFrame, k: int = 5) -> DataFrame:
    """position, cluster_id, id of every member of the k largest components."""
    top = top_components(labels, k)
    return labels.join(F.broadcast(top.select("position", "cluster_id")), "cluster_id").select(
        "position", "cluster_id", "id")


def member_cells(members: DataFrame, vertices: DataFrame, keys: list[str]) -> DataFrame:
    """Cells of member property maps plus vertex_id, the member id as text."""
    with_props = members.join(vertices.select("id", "properties"), "id")
    entries = map_put(F.col("properties"), "vertex_id", F.col("id").cast("string"))
    return with_props.select(*keys, F.explode(entries).alias("column_name", "value"))


def component_report(labels: DataFrame, vertices: DataFrame, n: int = 5, k: int = 10) -> DataFrame:
    """Profile of member properties of the n largest components.

    One row per (component, property): position, cluster_id, cluster_size, property,
    top_values, top_counts, distinct_count, mean.  Counts are of vertices.
    """
    top = top_components(labels, n)
    members = labels.join(F.broadcast(top), "cluster_id")
    keys = ["position", "cluster_id", "cluster_size"]
    prof = profile_cells(member_cells(members, vertices, keys), k, by=keys)
    return prof.select(*keys, F.col("column_name").alias("property"), "top_values", "top_counts", "distinct_count", "mean")


def all_component_profiles(labels: DataFrame, vertices: DataFrame, k: int = 10) -> DataFrame:
    """The component profile of every component, with its size."""
    # Stored first, so that adaptive execution can split the members of a giant component.
    sizes = cut_lineage(component_sizes(labels), "component_sizes")
    members = labels.join(sizes, "cluster_id")
    keys = ["cluster_id", "cluster_size"]
    prof = profile_cells(member_cells(members, vertices, keys), k, by=keys)
    return prof.select(*keys, F.col("column_name").alias("property"), "top_values", "top_counts", "distinct_count", "mean")


def size_histogram(labels: DataFrame) -> DataFrame:
    """cluster_size, components, vertices."""
    return component_sizes(labels).groupBy("cluster_size").agg(
        F.count(F.lit(1)).alias("components"),
        (F.col("cluster_size") * F.count(F.lit(1))).alias("vertices"),
    )
