"""Connected components kept current while a graph grows.

The stored table is a log, partitioned by the step that wrote it: one row for every vertex
that was new in a step or came to another component.  A component is named by its smallest
vertex, so a vertex's name only falls as components merge, and its smallest logged name is
the current one.

A step looks at the new edges only.  Their ends are replaced by the components that hold
them, and the small graph that remains shows which components merge.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.operators.components import star_labels
from tablegraph.session import cut_lineage, working_files
from tablegraph.sources import files

LOG = "step string, id bigint, cluster_id bigint, previous_cluster_id bigint"


@dataclass(frozen=True)
class ComponentLog:
    """The log at ``path``.  Steps are named in rising order, by letters, digits, dots and hyphens."""

    path: str

    def steps(self, spark: SparkSession) -> list[str]:
        """The steps taken in so far, in order."""
        return [f.removeprefix("taken=") for f in files.list_folders(spark, self.path) if f.startswith("taken=")]

    def read(self, spark: SparkSession, before: str | None = None) -> DataFrame:
        """The logged rows, those of steps before ``before`` if it is given."""
        steps = [s for s in self.steps(spark) if before is None or s < before]
        if not steps:
            return spark.createDataFrame([], LOG)
        return spark.read.schema(LOG).parquet(*[f"{self.path}/taken={s}" for s in steps])

    def labels(self, spark: SparkSession, before: str | None = None) -> DataFrame:
        """The component of every vertex: id, cluster_id."""
        return self.read(spark, before).groupBy("id").agg(F.min("cluster_id").alias("cluster_id"))

    def add(self, links: DataFrame, step: str) -> None:
        """Take in the links (a, b) of one step; a null end leaves the other as a vertex alone.

        The last step may be taken in again: it starts from the steps before it and replaces
        its own rows, so the same links change nothing.  An earlier step is left as it is if
        it was taken in, and refused if not.
        """
        spark = links.sparkSession
        if not re.fullmatch(r"[A-Za-z0-9.-]+", step):
            raise ValueError(f"not a name for a step: {step!r}")
        taken = self.steps(spark)
        if taken and step < taken[-1]:
            if step in taken:
                return
            raise ValueError(f"step {step!r} is older than the last one taken in, {taken[-1]!r}")
        with working_files(spark, "component_updates"):
            links = cut_lineage(links.select("a", "b").distinct(), "links")
            labels = cut_lineage(self.labels(spark, before=step), "labels")
            seen = links.select(F.explode(F.array("a", "b")).alias("id")).where("id is not null").distinct()
            held = cut_lineage(seen.join(labels, "id", "left"), "vertices")  # new vertices have no cluster_id
            ends = held.select("id", F.coalesce("cluster_id", "id").alias("end"))
            merged = (
                links.where("a is not null and b is not null")
                .join(ends.select(F.col("id").alias("a"), F.col("end").alias("src")), "a")
                .join(ends.select(F.col("id").alias("b"), F.col("end").alias("dst")), "b")
            )
            moved = cut_lineage(star_labels(merged.select("src", "dst")).where("id != cluster_id").select(
                F.col("id").alias("was"), F.col("cluster_id").alias("now")), "moved")
            old = labels.join(moved, labels["cluster_id"] == moved["was"]).select("id", "now", F.col("cluster_id").alias("before"))
            fresh = held.where("cluster_id is null").join(moved, F.col("id") == F.col("was"), "left").select(
                "id", F.coalesce("now", "id").alias("now"), F.lit(None).cast("bigint").alias("before"))
            old.unionByName(fresh).select(
                F.lit(step).alias("step"), "id", F.col("now").alias("cluster_id"), F.col("before").alias("previous_cluster_id"),
            ).write.mode("overwrite").parquet(f"{self.path}/taken={step}")
