"""Row histories over releases: from which release to which each row was listed.

A run is a row and an unbroken series of neighbouring releases that list it.  A stored
history is a Parquet table partitioned by the release in which runs end.  Only the runs
that reach the last release can change, so taking in the next one reads and writes two
partitions, however long the history is.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.session import cut_lineage, working_files
from tablegraph.sources import files


def runs(rows: DataFrame, columns: Sequence[str], releases: Sequence[str], release_column: str = "release_month") -> DataFrame:
    """Every run of the rows: ``columns``, first_release, last_release, is_current.

    ``releases`` are all releases in order, those without rows too.  Repeated rows of a
    release count once.  One aggregate removes them and gathers a row's releases, so a row
    that very many releases or copies hold costs one small array.
    """
    names = F.array(*[F.lit(r) for r in releases])
    listed = rows.groupBy(*columns).agg(F.sort_array(F.collect_set(F.array_position(names, F.col(release_column)))).alias("at"))
    at = F.col("at")
    starts = F.filter(at, lambda p, i: F.coalesce(F.get(at, i - 1) != p - 1, F.lit(True)))
    ends = F.filter(at, lambda p, i: F.coalesce(F.get(at, i + 1) != p + 1, F.lit(True)))
    found = listed.select(*columns, F.inline(F.arrays_zip(starts.alias("start"), ends.alias("end"))))
    return found.select(
        *columns,
        F.element_at(names, F.col("start").cast("int")).alias("first_release"),
        F.element_at(names, F.col("end").cast("int")).alias("last_release"),
        (F.col("end") == len(releases)).alias("is_current"),
    )


def _folder(release: str) -> str:
    """The value of the partition column for a release: letters, digits, dots and hyphens stay."""
    return "r" + re.sub(r"[^A-Za-z0-9.-]", lambda c: f"_{ord(c[0]):x}_", release)


def _release(folder: str) -> str:
    return re.sub(r"_([0-9a-f]+)_", lambda c: chr(int(c[1], 16)), folder[1:])


@dataclass(frozen=True)
class History:
    """A stored history of rows of the text columns ``columns`` at ``path``."""

    path: str
    columns: tuple[str, ...]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{c}` string" for c in (*self.columns, "first_release", "last_release")) + ", is_current boolean"

    def releases(self, spark: SparkSession) -> list[str]:
        """The releases taken in so far, in order."""
        return sorted(_release(f.removeprefix("until=")) for f in files.list_folders(spark, self.path) if f.startswith("until="))

    def _ending(self, spark: SparkSession, releases: Sequence[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*[f"{self.path}/until={_folder(r)}" for r in releases])

    def read(self, spark: SparkSession) -> DataFrame:
        """All runs."""
        taken = self.releases(spark)
        return self._ending(spark, taken) if taken else spark.createDataFrame([], self.schema)

    def store(self, rows: DataFrame, releases: Sequence[str], release_column: str = "release_month") -> None:
        """Write the history of many releases at once; ``path`` must not exist yet."""
        spark = rows.sparkSession
        if files.path_exists(spark, self.path):
            raise FileExistsError(self.path)
        folders = F.create_map(*[F.lit(x) for r in releases for x in (r, _folder(r))]) if releases else F.lit(None)
        found = runs(rows, self.columns, releases, release_column)
        found.withColumn("until", folders[F.col("last_release")] if releases else folders).write.partitionBy("until").parquet(self.path)
        empty = spark.createDataFrame([], self.schema)
        for release in set(releases) - set(self.releases(spark)):  # no run ends there
            empty.write.parquet(f"{self.path}/until={_folder(release)}")

    def add(self, rows: DataFrame, release: str) -> None:
        """Take in the rows of the next release.

        The last release may be taken in again: the same rows change nothing, and others
        replace it.  That also mends a call that was stopped, because the new partition is
        written before the old one loses the runs that went on.  An earlier release that was
        taken in is left as it is; one that was not is refused.
        """
        spark = rows.sparkSession
        taken = self.releases(spark)
        if taken and release < taken[-1]:
            if release in taken:
                return
            raise ValueError(f"release {release!r} is older than the last one taken in, {taken[-1]!r}")
        before = max((r for r in taken if r < release), default=None)
        with working_files(spark, "history"):
            merged = rows.select(*self.columns, F.lit(None).cast("string").alias("first_release"), F.lit(True).alias("listed"))
            if before is not None:
                reached = self._ending(spark, [r for r in taken if r >= before]).where(F.col("first_release") < release)
                merged = merged.unionByName(reached.select(*self.columns, "first_release", F.lit(False).alias("listed")))
            merged = cut_lineage(merged.groupBy(*self.columns).agg(F.min("first_release").alias("first_release"), F.bool_or("listed").alias("listed")), "runs")
            for last, here in ((release, F.col("listed")), (before, ~F.col("listed"))):
                if last is not None:
                    merged.where(here).select(
                        *self.columns, F.coalesce("first_release", F.lit(release)).alias("first_release"),
                        F.lit(last).alias("last_release"), F.col("listed").alias("is_current"),
                    ).write.mode("overwrite").parquet(f"{self.path}/until={_folder(last)}")
