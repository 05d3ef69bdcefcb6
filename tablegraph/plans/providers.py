"""Jobs over the provider directory: cleaning, profiles and the two provider graphs.

Each job takes a SparkSession and the folder holding the directory tables
(``provider_records.parquet``, ``provider_lines.parquet``, ``provider_releases.parquet``, ``hospital_registry.parquet``)
and returns a DataFrame.  Jobs that store a table write it below the shared
checkpoint folder and return the stored copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegraph.functions import parse_id, parse_number
from tablegraph.operators import cleaning, graph, pagerank, profile, reports
from tablegraph.operators import components as comps
from tablegraph.operators.sketches import approx_distinct, heavy_hitters
from tablegraph.plans.provider_schema import (
    ALL_COLUMNS,
    MODES,
    GROUP_PRACTICE,
    HOSPITAL,
    KEPT_COLUMNS,
    NON_PHYSICIAN_SPECIALTY_WORDS,
    PHYSICIAN_CREDENTIALS,
)
from tablegraph.session import cut_lineage, read_table, scratch_path, store_table
from tablegraph.sources import files

TOLERANCE = 0.001
RESET = 0.15
TOP_VERTICES = 5
TOP_COMPONENTS = 5
TOP_VALUES = 10


# ---------------------------------------------------------------- building blocks


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed directory table with NULL read as ''."""
    return cleaning.blank_nulls(read_table(spark, data_dir, "provider_records"))


def physician_rule(credential: str = "credential", specialty: str = "primary_specialty"):
    """Credential '' / MD / DO exactly, and a specialty free of the non-physician words."""
    return cleaning.allow_values(credential, PHYSICIAN_CREDENTIALS) & cleaning.deny_substrings(
        specialty, NON_PHYSICIAN_SPECIALTY_WORDS)


def clean_rows(rows: DataFrame, shuffle: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Physician rows, the 24 kept columns, each distinct row once."""
    return cleaning.clean(rows, physician_rule(), KEPT_COLUMNS, shuffle)


def cleaned(spark: SparkSession, data_dir: str, shuffle: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The cleaned provider rows (not stored)."""
    return clean_rows(records(spark, data_dir), shuffle)


def graph_of(spark: SparkSession, data_dir: str, spec) -> graph.Graph:
    """The graph of the cleaned rows, which are stored once and read by both sides."""
    return graph.bipartite_graph(cut_lineage(cleaned(spark, data_dir), "cleaned_rows"), spec)


def rounded_ranks(ranks: DataFrame) -> DataFrame:
    # Rank sums depend on the order of additions in the last bits; nine places keep
    # results identical across partitionings.
    return ranks.select("id", F.round("page_rank", 9).alias("page_rank"))


# ---------------------------------------------------------------- cleaning


def physician_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows of physicians, all 31 columns as stored, repeats kept."""
    raw = read_table(spark, data_dir, "provider_records")
    blank = {c: F.coalesce(F.col(c), F.lit("")) for c in ("credential", "primary_specialty")}
    return raw.where(physician_rule(blank["credential"], blank["primary_specialty"]))


def physician_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (credential, primary_specialty) with the outcome of each test."""
    counts = records(spark, data_dir).groupBy("credential", "primary_specialty").agg(
        F.count(F.lit(1)).alias("row_count"))
    cred_ok = cleaning.allow_values("credential", PHYSICIAN_CREDENTIALS)
    spec_ok = cleaning.deny_substrings("primary_specialty", NON_PHYSICIAN_SPECIALTY_WORDS)
    return counts.select(
        "credential", "primary_specialty",
        cred_ok.alias("credential_ok"), spec_ok.alias("specialty_ok"), (cred_ok & spec_ok).alias("kept"),
        "row_count",
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct landed row once, NULL written as ''."""
    return cleaning.equal_rows_together(records(spark, data_dir)).distinct()


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows occurring more than once: npi, group_pac_id, line1_street, occurrences."""
    rows = cleaning.equal_rows_together(records(spark, data_dir).select(*ALL_COLUMNS))
    counts = rows.groupBy(*ALL_COLUMNS).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") > 1).select("npi", "group_pac_id", "line1_street", "occurrences")


def provider_clean(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Clean the landed table and store it at ``path``, a new folder; returns the stored table."""
    return store_table(cleaned(spark, data_dir), path or scratch_path(spark, "provider_clean"))


# ---------------------------------------------------------------- parsing


def parse_id_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct npi text with its strict id (or NULL) and row count."""
    counts = read_table(spark, data_dir, "provider_records").groupBy(F.col("npi").alias("value")).agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.select("value", parse_id("value").alias("id"), "rows")


NUMERIC_LOOKING = ("graduation_year", "group_member_count", "zip_code", "ccn_1")


def parse_numeric_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct text of the numeric-looking columns with its number (or NULL)."""
    cells = profile.to_cells(records(spark, data_dir), NUMERIC_LOOKING)
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("column_name", "value", parse_number("value").alias("number"), "rows")


# ---------------------------------------------------------------- profiles


def _kept_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(profile.to_cells(cleaned(spark, data_dir), KEPT_COLUMNS))


def column_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(column_name, value, value_count) over the cleaned rows."""
    return _kept_counts(spark, data_dir)


def column_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct texts per kept column."""
    return profile.column_stats(_kept_counts(spark, data_dir)).select("column_name", "distinct_count")


def column_numeric_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric cells and their mean per kept column."""
    return profile.column_stats(_kept_counts(spark, data_dir)).select("column_name", "numeric_cells", "mean")


def column_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent values of each kept column, ranked."""
    return profile.top_values(_kept_counts(spark, data_dir), TOP_VALUES).select(
        "column_name", "position", "value", "value_count")


def provider_column_profile(spark: SparkSession, data_dir: str, json_path: str | None = None) -> DataFrame:
    """Profile of the 24 kept columns of the cleaned rows, also written as one JSON object.

    Returns the stored profile table; the JSON file (keyed by column name) goes to
    ``json_path`` or a fresh path below the checkpoint folder.
    """
    base = scratch_path(spark, "provider_column_profile")
    prof = store_table(profile.profile_counts(_kept_counts(spark, data_dir), TOP_VALUES), f"{base}/table")
    files.write_single_text(files.profile_json(prof), json_path or f"{base}/column_stats.json")
    return prof


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of all 31 landed columns before cleaning."""
    return profile.profile(records(spark, data_dir), TOP_VALUES, ALL_COLUMNS)


def _profile_by(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    rows = cleaned(spark, data_dir, lambda rows: profile.groups_in_order(rows, key, ["npi", "line1_street"]))
    cols = [c for c in KEPT_COLUMNS if c != key]
    return profile.profile(rows, TOP_VALUES, cols, by=[key])


def profile_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the cleaned rows of each state, 23 columns per state."""
    return _profile_by(spark, data_dir, "state")


def profile_by_group_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the cleaned rows of each group practice text, 23 columns per group.

    Most practices are small: their rows are shuffled once, to lie together.  Only the values of the few
    large ones are spread over all tasks.
    """
    key = "group_pac_id"
    cols = [c for c in KEPT_COLUMNS if c != key]
    large = F.col(key).isin(profile.large_groups(records(spark, data_dir), key))
    small = cleaned(spark, data_dir, lambda rows: profile.groups_together(rows, key)).where(~large)
    return profile.profile_whole_groups(small, TOP_VALUES, cols, key).unionByName(
        profile.profile(cleaned(spark, data_dir).where(large), TOP_VALUES, cols, [key]))


# ---------------------------------------------------------------- graphs


def group_practice_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.vertices(cleaned(spark, data_dir), GROUP_PRACTICE)


def group_practice_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edges(cleaned(spark, data_dir), GROUP_PRACTICE)


def hospital_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.vertices(cleaned(spark, data_dir), HOSPITAL)


def hospital_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edges(cleaned(spark, data_dir), HOSPITAL)


def vertex_property_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.vertex_property_conflicts(cleaned(spark, data_dir), GROUP_PRACTICE)


def vertex_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.id_collisions(cleaned(spark, data_dir), GROUP_PRACTICE)


def group_practice_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex of the group-practice graph: edges leaving it and distinct neighbours."""
    return graph.degrees(graph_of(spark, data_dir, GROUP_PRACTICE))


def hospital_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex of the hospital graph: edges leaving it and distinct neighbours."""
    return graph.degrees(graph_of(spark, data_dir, HOSPITAL))


def hospital_vertex_property_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital-graph vertex ids whose rows disagree on their property map."""
    return graph.vertex_property_conflicts(cleaned(spark, data_dir), HOSPITAL)


def group_member_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group id: distinct reported member counts, their numeric maximum, linked providers."""
    rows = cleaned(spark, data_dir).select(
        parse_id("group_pac_id").alias("group_id"), "group_member_count", parse_id("npi").alias("npi_id"))
    return rows.where(F.col("group_id").isNotNull()).groupBy("group_id").agg(
        F.countDistinct("group_member_count").alias("reported_values"),
        F.max(parse_number("group_member_count")).alias("reported_max"),
        F.countDistinct("npi_id").alias("linked_providers"),
    )


def group_practice_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release and group id: its physicians, and how many joined and departed since the release before.

    Each membership counts for its own release and as the past of the next one, so a group that
    lost everyone still has a row.  The first release has none.
    """
    releases = read_table(spark, data_dir, "provider_releases")
    # One row per release; a window over this handful of rows finds its neighbours.
    order = Window.orderBy("month")
    months = releases.select(F.col("release_month").alias("month")).where("month is not null").distinct().select(
        "month", F.lag("month").over(order).alias("past"), F.lead("month").over(order).alias("next"))
    members = cleaning.blank_nulls(releases, ["credential", "primary_specialty"]).where(physician_rule()).select(
        F.col("release_month").alias("month"), parse_id("group_pac_id").alias("group_id"), parse_id("npi").alias("npi_id")
    ).where("group_id is not null and npi_id is not null")
    sides = F.array(
        F.struct(F.when(F.col("past").isNotNull(), F.col("month")).alias("release_month"), F.lit(True).alias("now")),
        F.struct(F.col("next").alias("release_month"), F.lit(False).alias("now")),
    )
    compared = (
        members.distinct().join(F.broadcast(months), "month").select("group_id", "npi_id", F.inline(sides)).where("release_month is not null")
        .groupBy("release_month", "group_id", "npi_id").agg(F.bool_or("now").alias("now"), F.bool_or(~F.col("now")).alias("before"))
    )
    return compared.groupBy("release_month", "group_id").agg(
        F.count_if("now").alias("members"),
        F.count_if(F.col("now") & ~F.col("before")).alias("joined"),
        F.count_if(F.col("before") & ~F.col("now")).alias("departed"),
    )


# ---------------------------------------------------------------- graph algorithms


def _ranks(spark, data_dir, spec) -> tuple[graph.Graph, DataFrame]:
    g = graph_of(spark, data_dir, spec)
    return g, pagerank.page_rank(g, tol=TOLERANCE, reset=RESET)


def group_practice_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded_ranks(_ranks(spark, data_dir, GROUP_PRACTICE)[1])


def hospital_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded_ranks(_ranks(spark, data_dir, HOSPITAL)[1])


def page_rank_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded_ranks(pagerank.rescale(_ranks(spark, data_dir, GROUP_PRACTICE)[1]))


def group_practice_page_rank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary ranks: the linear system solved until no rank changes by more than 1e-9."""
    return rounded_ranks(pagerank.stationary_page_rank(graph_of(spark, data_dir, GROUP_PRACTICE), tol=1e-9, reset=RESET))


def hospital_page_rank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary ranks of the provider-hospital graph, found in the same way."""
    return rounded_ranks(pagerank.stationary_page_rank(graph_of(spark, data_dir, HOSPITAL), tol=1e-9, reset=RESET))


def top_ranked_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_ranked(group_practice_page_rank(spark, data_dir), TOP_VERTICES)


def page_rank_report_for_mode(spark: SparkSession, data_dir: str, mode: str, json_path: str | None = None) -> DataFrame:
    """PageRank report of the graph of a mode ('PAC_ID' or 'CCN_1'), also written as JSON.

    The mode is checked before any work.  The JSON object is keyed by vertex id in
    rank order ({} for an empty graph); the stored report rows are returned.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {sorted(MODES)}, not {mode!r}")
    g, ranks = _ranks(spark, data_dir, MODES[mode])
    base = scratch_path(spark, "page_rank_report")
    rows = store_table(reports.page_rank_report(rounded_ranks(ranks), g.vertices, TOP_VERTICES), f"{base}/table")
    files.write_single_text(files.page_rank_json(rows), json_path or f"{base}/page_rank.json")
    return rows


def group_practice_page_rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_rank_report_for_mode(spark, data_dir, "PAC_ID")


def hospital_page_rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_rank_report_for_mode(spark, data_dir, "CCN_1")


def _components(spark, data_dir, spec) -> tuple[graph.Graph, DataFrame]:
    g = graph_of(spark, data_dir, spec)
    return g, comps.connected_components(g)


def group_practice_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return _components(spark, data_dir, GROUP_PRACTICE)[1]


def hospital_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return _components(spark, data_dir, HOSPITAL)[1]


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return comps.component_sizes(group_practice_components(spark, data_dir))


def top_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_components(group_practice_components(spark, data_dir), TOP_COMPONENTS)


def top_component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_component_members(group_practice_components(spark, data_dir), TOP_COMPONENTS)


def component_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.size_histogram(group_practice_components(spark, data_dir))


def component_profiles_all(spark: SparkSession, data_dir: str) -> DataFrame:
    g, labels = _components(spark, data_dir, GROUP_PRACTICE)
    return reports.all_component_profiles(labels, g.vertices, TOP_VALUES)


def component_report_for_mode(spark: SparkSession, data_dir: str, mode: str, json_path: str | None = None) -> DataFrame:
    """Component report of the graph of a mode, also written as a JSON array.

    The array holds one object per component, then a clusters_by_size object.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {sorted(MODES)}, not {mode!r}")
    g, labels = _components(spark, data_dir, MODES[mode])
    labels = cut_lineage(labels, "component_labels")
    base = scratch_path(spark, "component_report")
    rows = store_table(reports.component_report(labels, g.vertices, TOP_COMPONENTS, TOP_VALUES), f"{base}/table")
    top = reports.top_components(labels, TOP_COMPONENTS)
    files.write_single_text(files.components_json(rows, top), json_path or f"{base}/connected_components.json")
    return rows


def group_practice_component_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return component_report_for_mode(spark, data_dir, "PAC_ID")


def hospital_component_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return component_report_for_mode(spark, data_dir, "CCN_1")


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One size line per provider graph.

    Each figure is a single aggregate, so the figures are fetched as scalars and
    assembled into a two-row table.
    """
    rows = cut_lineage(cleaned(spark, data_dir), "cleaned_rows")
    lines = []
    for name, spec in (("group_practice", GROUP_PRACTICE), ("hospital", HOSPITAL)):
        g = graph.bipartite_graph(rows, spec)
        labels = comps.connected_components(g)
        sizes = comps.component_sizes(labels).agg(
            F.count(F.lit(1)).alias("components"),
            F.coalesce(F.max("cluster_size"), F.lit(0)).cast("bigint").alias("largest_component")).first()
        edge_totals = g.edges.agg(
            F.coalesce(F.sum("edge_count"), F.lit(0)).cast("bigint").alias("directed_edges"),
            F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("edge_count"))), F.lit(0)).cast("bigint").alias("self_loops"),
        ).first()
        linked = g.edges.select(F.col("src").alias("id")).distinct().withColumn("_linked", F.lit(True))
        verts = g.vertices.join(linked, "id", "left").agg(
            F.count(F.lit(1)).alias("vertices"),
            F.count(F.when(F.col("label") == spec.left_id, 1)).alias("left_vertices"),
            F.count(F.when(F.col("label") == spec.right_id, 1)).alias("right_vertices"),
            F.count(F.when(F.col("_linked").isNull(), 1)).alias("isolated")).first()
        lines.append((name, verts["vertices"], verts["left_vertices"], verts["right_vertices"],
                      edge_totals["directed_edges"], edge_totals["self_loops"], verts["isolated"],
                      sizes["components"], sizes["largest_component"]))
    return spark.createDataFrame(lines, GRAPH_SUMMARY_SCHEMA)


GRAPH_SUMMARY_SCHEMA = (
    "graph string, vertices bigint, left_vertices bigint, right_vertices bigint, directed_edges bigint, "
    "self_loops bigint, isolated bigint, components bigint, largest_component bigint"
)


# ---------------------------------------------------------------- overviews at scale


def column_distinct_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct texts of all 31 landed columns (one sketch a column, 1% error)."""
    return approx_distinct(records(spark, data_dir), ALL_COLUMNS)


def column_top_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values holding about 0.75% of the landed rows or more, per column, with their approximate counts."""
    return heavy_hitters(records(spark, data_dir), ALL_COLUMNS)


# ---------------------------------------------------------------- export


def clean_csv_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Cleaned rows written as one comma-joined text file with a header line, at ``path`` if given.

    Returns the written lines read back: is_header, line.
    """
    path = path or scratch_path(spark, "clean_csv_export") + "/providers.csv"
    files.export_csv(cleaned(spark, data_dir), path, KEPT_COLUMNS)
    return files.read_lines_with_header_flag(spark, path)
