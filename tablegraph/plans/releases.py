"""Jobs over the monthly releases of the directory (``provider_releases``).

Releases follow one another in the order of their texts; a month that was never published
leaves no gap between its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.functions import parse_id
from tablegraph.operators import cleaning, pagerank, profile
from tablegraph.operators.component_updates import ComponentLog
from tablegraph.operators.graph import Graph
from tablegraph.operators.history import History
from tablegraph.plans.provider_schema import ALL_COLUMNS, KEPT_COLUMNS
from tablegraph.plans.providers import RESET, TOLERANCE, physician_rule
from tablegraph.session import cut_lineage, read_table, scratch_path


def released(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed rows of all releases with NULL read as ''; rows of no release are left out."""
    rows = read_table(spark, data_dir, "provider_releases").where("release_month is not null")
    return cleaning.blank_nulls(rows, ALL_COLUMNS)


def release_names(rows: DataFrame) -> list[str]:
    """The releases in order: a handful of texts."""
    return sorted(r[0] for r in rows.select("release_month").distinct().collect())


def physician_rows(rows: DataFrame) -> DataFrame:
    """Physician rows with their release and the 24 kept columns, repeats included."""
    return rows.where(physician_rule()).select("release_month", *KEPT_COLUMNS)


def provider_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """From which release to which each cleaned physician row was listed without a break.

    The history is stored at ``path``, a new folder; ``History.add`` takes in later releases.
    """
    history = History(path or scratch_path(spark, "provider_history"), KEPT_COLUMNS)
    rows = released(spark, data_dir)
    history.store(physician_rows(rows), release_names(rows))
    return history.read(spark)


def practice_links(rows: DataFrame) -> DataFrame:
    """Per release and cleaned row, the provider id a and the group practice id b; either may be NULL."""
    return physician_rows(rows).distinct().select("release_month", parse_id("npi").alias("a"), parse_id("group_pac_id").alias("b"))


def group_practice_page_rank_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The PageRank of every group practice in every release, beside its rank in the release before.

    The graphs of all releases are ranked together: a vertex is a release and an id, so no
    edge leads from one release to another and each keeps the ranks it would have alone.
    """
    rows = released(spark, data_dir)
    links = cut_lineage(practice_links(rows).where("a is not null or b is not null"), "practice_links")
    a, b = (F.when(F.col(c).isNotNull(), F.struct("release_month", F.col(c).alias("id"))) for c in ("a", "b"))
    both_ways = F.array(F.struct(a.alias("src"), b.alias("dst")), F.struct(b.alias("src"), a.alias("dst")))
    edges = links.where("a is not null and b is not null").select(F.inline(both_ways)).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("edge_count"))
    vertices = links.select(F.explode(F.array(a, b)).alias("id")).where("id is not null").distinct()
    ranks = pagerank.page_rank(Graph(vertices, edges), tol=TOLERANCE, reset=RESET)

    groups = links.where("b is not null").select(b.alias("id")).distinct()
    ranked = groups.join(ranks, "id").select("id.release_month", F.col("id.id").alias("group_id"), F.round("page_rank", 9).alias("page_rank"))
    names = release_names(rows)
    following = F.create_map(*[F.lit(x) for pair in zip(names, names[1:]) for x in pair]) if len(names) > 1 else F.create_map().cast("map<string,string>")
    # Each rank counts for its own release and as the past of the next one.
    sides = F.array(
        F.struct("release_month", F.col("page_rank").alias("now"), F.lit(None).cast("double").alias("before")),
        F.struct(following[F.col("release_month")].alias("release_month"), F.lit(None).cast("double").alias("now"), F.col("page_rank").alias("before")),
    )
    both = ranked.select("group_id", F.inline(sides)).groupBy("release_month", "group_id").agg(
        F.max("now").alias("page_rank"), F.max("before").alias("previous_page_rank"))
    return both.where("page_rank is not null").withColumn("ratio", F.col("page_rank") / F.col("previous_page_rank"))


def group_practice_component_updates(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Per release, the vertices that are new or came to another component of the growing graph.

    The log is stored at ``path``; ``ComponentLog`` gives the current components and takes in
    later releases.
    """
    log = ComponentLog(path or scratch_path(spark, "component_log"))
    rows = released(spark, data_dir)
    links = cut_lineage(practice_links(rows).where("a is not null or b is not null").distinct(), "practice_links")
    for release in release_names(rows):  # each builds on the one before
        log.add(links.where(F.col("release_month") == release), release)
    return log.read(spark).withColumnRenamed("step", "release_month")


def column_drift(rows: DataFrame, releases: dict[str, int]) -> DataFrame:
    """Per release but the first, and column, how far the shares of its texts are from those of the release before.

    ``releases`` holds the number of rows of each release.  Every count of a text is used twice, for its own release and as the
    past of the next one.  Shares are compared as products of whole numbers, so the order of the
    rows has no effect on the sums.
    """
    names, whole = sorted(releases), "decimal(18,0)"
    pairs = list(zip(names, names[1:]))
    if not pairs:
        return rows.sparkSession.createDataFrame([], "release_month string, column_name string, distance double, new_share double, "
                                                     "gone_share double, empty_share double, previous_empty_share double")
    following = F.create_map(*[F.lit(x) for pair in pairs for x in pair])
    size, past_size = (F.create_map(*[F.lit(x) for pair in pairs for x in (pair[1], releases[pair[k]])])[F.col("release_month")] for k in (1, 0))
    counts = profile.value_counts(profile.to_cells(rows, ALL_COLUMNS, ("release_month",)), ("release_month",))
    sides = F.array(
        F.struct("release_month", F.col("value_count").alias("now"), F.lit(0).cast("long").alias("before")),
        F.struct(following[F.col("release_month")].alias("release_month"), F.lit(0).cast("long").alias("now"), F.col("value_count").alias("before")),
    )
    texts = counts.select("column_name", "value", F.inline(sides)).where(F.col("release_month").isNotNull() & (F.col("release_month") != names[0])).groupBy(
        "release_month", "column_name", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    apart = F.abs(F.col("now").cast(whole) * past_size.cast(whole) - F.col("before").cast(whole) * size.cast(whole))
    sums = texts.groupBy("release_month", "column_name").agg(
        F.sum(apart).cast("double").alias("apart"),
        *[F.sum(F.when(condition, F.col(count)).otherwise(0)).alias(name) for name, count, condition in (
            ("new", "now", F.col("before") == 0), ("gone", "before", F.col("now") == 0),
            ("empty", "now", F.col("value") == ""), ("past_empty", "before", F.col("value") == ""))])
    return sums.select(
        "release_month", "column_name", (F.col("apart") / (2 * size.cast("double") * past_size)).alias("distance"),
        (F.col("new") / size).alias("new_share"), (F.col("gone") / past_size).alias("gone_share"),
        (F.col("empty") / size).alias("empty_share"), (F.col("past_empty") / past_size).alias("previous_empty_share"))


def release_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the values of every column shifted from one release to the next."""
    rows = released(spark, data_dir)
    sizes = {r["release_month"]: r["count"] for r in rows.groupBy("release_month").count().collect()}
    return column_drift(rows, sizes)
