"""The profiler and the graph algorithms run on tables of other shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.operators import graph, pagerank, profile
from tablegraph.operators.components import connected_components
from tablegraph.plans.providers import RESET, TOLERANCE, TOP_VALUES, rounded_ranks
from tablegraph.session import read_table


def orders_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of ``orders``, each cell read as text."""
    return profile.profile(read_table(spark, data_dir, "orders"), TOP_VALUES)


def supply_graph(lineitem: DataFrame) -> graph.Graph:
    """Parts (2 * l_partkey) linked to suppliers (2 * l_suppkey + 1), one edge pair per line.

    The even/odd encoding keeps part and supplier keys apart in one id space.
    """
    return graph.pair_graph(
        lineitem, "l_partkey", "l_suppkey",
        left_id=F.col("l_partkey") * 2, right_id=F.col("l_suppkey") * 2 + 1,
    )


def lineitem_supply_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta-propagation PageRank of the part-supplier graph of all order lines."""
    g = supply_graph(read_table(spark, data_dir, "lineitem").select("l_partkey", "l_suppkey"))
    return rounded_ranks(pagerank.page_rank(g, tol=TOLERANCE, reset=RESET))


def lineitem_supply_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the part-supplier graph of returned lines of quantity 50."""
    li = read_table(spark, data_dir, "lineitem").where(
        (F.col("l_quantity") == 50) & (F.col("l_returnflag") == "R")).select("l_partkey", "l_suppkey")
    return connected_components(supply_graph(li))
