"""Column profiles: value counts, exact distinct counts, numeric means, top-k values.

A table becomes a cell table (optional group keys, column_name, value), which is
aggregated once on (keys, column_name, value).  Everything else is computed from
that aggregate, so the map side combines hot values before any shuffle, per-group
top-k runs as a window group limit (partial before the shuffle, final after), and
no group is ever collected whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.functions import parse_number, text_cell

KEYS = ("column_name",)


def to_cells(df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """One row per cell: group keys, column_name and the cell as text ('' for NULL)."""
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in by]
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    as_text = df.select(*[F.col(f"`{b}`") for b in by], *[text_cell(F.col(f"`{c}`"), types[c]).alias(c) for c in cols])
    if not cols:
        raise ValueError("no columns to profile")
    # Unlike the output of unpivot, Spark knows these cells again when a plan uses them twice.
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in cols])
    return as_text.select(*[F.col(f"`{b}`") for b in by], F.inline(cells))


def value_counts(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Frequency of each (keys, column_name, value)."""
    return cells.groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("value_count"))


def column_stats(counts: DataFrame, by: Sequence[str] = (), more: Sequence[Column] = ()) -> DataFrame:
    """Per (keys, column_name): distinct_count, numeric_cells and mean (0.0 if none), and the aggregates in ``more``."""
    num = parse_number("value")
    agg = counts.groupBy(*by, "column_name").agg(
        F.count(F.lit(1)).alias("distinct_count"),
        F.sum(F.when(num.isNotNull(), F.col("value_count")).otherwise(F.lit(0))).cast("bigint").alias("numeric_cells"),
        F.sum(num * F.col("value_count")).alias("_total"),
        *more,
    )
    mean = F.when(F.col("numeric_cells") > 0, F.col("_total") / F.col("numeric_cells")).otherwise(F.lit(0.0))
    return agg.withColumn("mean", mean).drop("_total")


def top_values(counts: DataFrame, k: int | None = 10, by: Sequence[str] = (), position: str = "position") -> DataFrame:
    """The k most frequent values per (keys, column_name), numbered 1..k in ``position``; all values if k is None.

    Ties go to the smaller value in code-point order (Spark compares strings by
    their UTF-8 bytes, which orders code points the same way).
    """
    w = Window.partitionBy(*by, "column_name").orderBy(F.desc("value_count"), F.asc("value"))
    ranked = counts.withColumn(position, F.row_number().over(w))
    return (ranked if k is None else ranked.where(F.col(position) <= k)).select(
        *by, "column_name", F.col(position).cast("int"), "value", "value_count")


def profile_counts(counts: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Profile rows from value counts: top_values, top_counts, distinct_count, mean."""
    top = (
        top_values(counts, k, by, position="_position")
        .groupBy(*by, "column_name")
        .agg(F.sort_array(F.collect_list(F.struct("_position", "value", "value_count"))).alias("_top"))
        .select(
            *by,
            "column_name",
            F.transform("_top", lambda x: x["value"]).alias("top_values"),
            F.transform("_top", lambda x: x["value_count"]).alias("top_counts"),
        )
    )
    stats = column_stats(counts, by)
    return top.join(stats, [*by, "column_name"]).select(
        *by, "column_name", "top_values", "top_counts", "distinct_count", "mean"
    )


def _group_partitions(df: DataFrame) -> int:
    """Twice the usual number: a task compares, counts and ranks the values of its rows in one go."""
    return 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def groups_together(df: DataFrame, by: str) -> DataFrame:
    """The same rows, shuffled so that those of a group lie in one partition."""
    return df.repartition(_group_partitions(df), by)


def groups_in_order(df: DataFrame, by: str, then: Sequence[str]) -> DataFrame:
    """The same rows, shuffled into ranges of ``by`` and then of ``then``, which tells rows of a group apart.

    A group lies in as few partitions as its size needs, so that tasks can add up most of its values before
    these are shuffled.  Equal rows lie in one partition.
    """
    return df.repartitionByRange(_group_partitions(df), by, *then)


def profile_whole_groups(df: DataFrame, k: int, columns: Sequence[str], by: str) -> DataFrame:
    """The same as ``profile``, for a table with its ``groups_together``: nothing is shuffled again.

    A task ranks all values of its groups, so ``large_groups`` should be profiled apart.
    """
    ranked = top_values(value_counts(to_cells(df, columns, [by]), [by]), None, [by], position="_position")
    # Taken one by one, the values come from the ranked rows as they are; a list would gather and sort these again.
    places = [F.max(F.when(F.col("_position") == n, F.struct("value", "value_count"))) for n in range(1, k + 1)]
    return column_stats(ranked, [by], [F.array_compact(F.array(*places)).alias("_top")]).select(
        by, "column_name", F.col("_top.value").alias("top_values"), F.col("_top.value_count").alias("top_counts"),
        "distinct_count", "mean")


def large_groups(df: DataFrame, by: str) -> list[str]:
    """The groups that would fill more than half of a partition of ``groups_together``; NULL is none.

    There are at most two for each partition, whatever the size of the table.
    """
    sizes = df.groupBy(F.col(by).alias("group")).agg(F.count(F.lit(1)).alias("rows"))
    share = 0.5 / _group_partitions(df)
    total = sizes.agg(F.sum("rows").alias("total"))
    return [r["group"] for r in sizes.join(F.broadcast(total), F.col("rows") > F.col("total") * share).where("group IS NOT NULL").collect()]


def profile_cells(cells: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Profile of a cell table."""
    return profile_counts(value_counts(cells, by), k, by)


def profile(df: DataFrame, k: int = 10, columns: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Profile of every column (or ``columns``) of a table, per group of ``by``."""
    return profile_cells(to_cells(df, columns, by), k, by)
