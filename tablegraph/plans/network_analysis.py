"""The whole run: raw directory lines to cleaned rows, profile and two graph reports.

All files of a run lie in a fresh folder below the shared checkpoint folder.  At the end
the outputs move from there to the output folder in one rename, and the rest is removed, also
when the run stops part-way.  A rerun into the same output folder leaves exactly the outputs
of one complete run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.operators import graph, pagerank, profile, reports
from tablegraph.operators.components import connected_components
from tablegraph.plans.directory_lines import lines, loaded
from tablegraph.plans.provider_schema import KEPT_COLUMNS, MODES
from tablegraph.plans.providers import (
    RESET,
    TOLERANCE,
    TOP_COMPONENTS,
    TOP_VALUES,
    TOP_VERTICES,
    clean_rows,
    rounded_ranks,
)
from tablegraph.session import scratch_path, working_files
from tablegraph.sources import files

CLEANED = "cleaned_rows"
COLUMN_STATS = "column_stats.json"
PAGE_RANK = "page_rank.json"
COMPONENTS = "connected_components.json"


def analyze(
    raw_lines: DataFrame,
    mode: str,
    output_dir: str,
    on_stage: Callable[[str], None] | None = None,
) -> dict[str, str]:
    """Run the whole analysis in mode 'PAC_ID' or 'CCN_1' and publish it to ``output_dir``.

    ``on_stage`` is called with the name of each output once it is staged, for
    progress reporting.  Returns the published path of each output.  The output
    folder must not exist yet and must be on the same file system as the
    checkpoint folder, where the run is staged and then moved in one rename.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {sorted(MODES)}, not {mode!r}")
    spark = raw_lines.sparkSession
    if files.path_exists(spark, output_dir):
        raise FileExistsError(f"output folder already holds a complete run: {output_dir}")
    with working_files(spark, "network_analysis") as folder:
        if not files.same_file_system(spark, folder, output_dir):
            raise ValueError(f"the output folder must be on the file system of the checkpoint folder: {output_dir}")
        stage = f"{folder}/outputs"
        _stage_outputs(raw_lines, MODES[mode], stage, on_stage or (lambda _: None))
        files.rename(spark, stage, output_dir)
    return {name: f"{output_dir}/{name}" for name in (CLEANED, COLUMN_STATS, PAGE_RANK, COMPONENTS)}


def _stage_outputs(raw_lines: DataFrame, spec: graph.GraphSpec, stage: str, notify: Callable[[str], None]) -> None:
    """Write all outputs of a run below ``stage``."""
    spark = raw_lines.sparkSession
    rows = clean_rows(loaded(raw_lines, keep=()))
    rows.write.parquet(f"{stage}/{CLEANED}")
    rows = spark.read.parquet(f"{stage}/{CLEANED}")
    notify(CLEANED)

    prof = profile.profile(rows, TOP_VALUES, KEPT_COLUMNS)
    files.write_single_text(files.profile_json(prof), f"{stage}/{COLUMN_STATS}")
    notify(COLUMN_STATS)

    g = graph.bipartite_graph(rows, spec)
    ranks = rounded_ranks(pagerank.page_rank(g, tol=TOLERANCE, reset=RESET))
    report = reports.page_rank_report(ranks, g.vertices, TOP_VERTICES)
    files.write_single_text(files.page_rank_json(report), f"{stage}/{PAGE_RANK}")
    notify(PAGE_RANK)

    labels = connected_components(g)
    comp = reports.component_report(labels, g.vertices, TOP_COMPONENTS, TOP_VALUES)
    top = reports.top_components(labels, TOP_COMPONENTS)
    files.write_single_text(files.components_json(comp, top), f"{stage}/{COMPONENTS}")
    notify(COMPONENTS)


def published(spark: SparkSession, output_dir: str) -> DataFrame:
    """What a run published: output name and its entries (rows, columns, vertices or array items)."""
    cleaned = spark.read.parquet(f"{output_dir}/{CLEANED}").count()
    stats = spark.read.text(f"{output_dir}/{COLUMN_STATS}").select(
        F.size(F.json_object_keys("value")).alias("n")).first()["n"]
    ranks = spark.read.text(f"{output_dir}/{PAGE_RANK}").select(
        F.size(F.json_object_keys("value")).alias("n")).first()["n"]
    comps = spark.read.text(f"{output_dir}/{COMPONENTS}").select(
        F.json_array_length("value").alias("n")).first()["n"]
    rows = [(CLEANED, cleaned), (COLUMN_STATS, stats), (PAGE_RANK, ranks), (COMPONENTS, comps)]
    return spark.createDataFrame(rows, "output string, entries bigint")


def network_analysis_group_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole run in group-practice mode; returns what it published."""
    out = scratch_path(spark, "network_analysis_output")
    analyze(lines(spark, data_dir), "PAC_ID", out)
    return published(spark, out)


def network_analysis_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole run in hospital mode; returns what it published."""
    out = scratch_path(spark, "network_analysis_output")
    analyze(lines(spark, data_dir), "CCN_1", out)
    return published(spark, out)


class _Stopped(Exception):
    pass


def network_analysis_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run stopped after its profile, then rerun into the same folder.

    Returns what the output folder holds, which is exactly one complete run: the
    stopped run published nothing.
    """
    out = scratch_path(spark, "network_analysis_output")
    raw = lines(spark, data_dir)

    def stop_after_profile(name: str) -> None:
        if name == COLUMN_STATS:
            raise _Stopped(name)

    try:
        analyze(raw, "PAC_ID", out, on_stage=stop_after_profile)
    except _Stopped:
        pass
    if files.path_exists(spark, out):
        raise AssertionError("a stopped run must not publish outputs")
    analyze(raw, "PAC_ID", out)
    return published(spark, out)
