"""Bounded-memory overviews of wide tables: approximate distinct counts and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.operators.profile import to_cells


def approx_distinct(df: DataFrame, columns: Sequence[str], log2_size: int = 14) -> DataFrame:
    """column_name, approx_distinct: one theta sketch a column, merged map-side, in one pass.

    A sketch keeps up to ``2 ** log2_size`` hashes: fewer distinct values are counted exactly,
    more are estimated within about one percent.
    """
    # Sketches pass over empty text, so every value gets a sign in front.
    sketch = F.theta_sketch_agg(F.concat(F.lit("="), "value"), log2_size)
    return to_cells(df, columns).groupBy("column_name").agg(F.theta_sketch_estimate(sketch).alias("approx_distinct"))


def heavy_hitters(df: DataFrame, columns: Sequence[str], support: float = 0.0075, tracked: int = 8192) -> DataFrame:
    """column_name, value, approx_count of values that hold about ``support`` of the rows or more.

    One frequent-items sketch a column, merged map-side, in one pass.  A sketch follows up to
    ``tracked`` values, which bounds the error of a count to about 3.5 / ``tracked`` of the rows.
    """
    most = int(1 / support) + 1
    found = to_cells(df, columns).groupBy("column_name").agg(
        F.expr(f"approx_top_k(value, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return found.select("column_name", "n", F.inline("top").alias("value", "approx_count")).where(
        F.col("approx_count") >= F.lit(support) * F.col("n")).drop("n")
