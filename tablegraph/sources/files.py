"""Single-file sinks: a text file with a header line, and JSON report files.

Rows are prepared in parallel and stored once; only the final copy into one file
runs as one task, because a single file has a single writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.functions import join_fields
from tablegraph.session import cut_lineage, scratch_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def any_path(spark: SparkSession, pattern: str) -> bool:
    """Whether a file or folder matches a path pattern."""
    p, fs = _fs(spark, pattern)
    return bool(fs.globStatus(p))


def same_file_system(spark: SparkSession, a: str, b: str) -> bool:
    """Whether a file can move from one path to the other without being copied."""
    return _fs(spark, a)[1].getUri().equals(_fs(spark, b)[1].getUri())


def delete_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling job made itself in this run."""
    p, fs = _fs(spark, folder)
    fs.delete(p, True)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder within one file system; fails if ``dst`` exists."""
    s, fs = _fs(spark, src)
    d, _ = _fs(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """(path relative to ``folder``, size) of every file below it."""
    root, fs = _fs(spark, folder)
    it = fs.listFiles(root, True)
    base = fs.makeQualified(root).toString().rstrip("/") + "/"
    out = []
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString().replace(base, "", 1), int(st.getLen())))
    return sorted(out)


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly below ``folder``, which need not exist."""
    root, fs = _fs(spark, folder)
    return sorted(st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()) if fs.exists(root) else []


def in_one_task(body: DataFrame) -> DataFrame:
    """The lines of ``body`` in one partition, in the order of ``place``, however they were read."""
    return body.repartition(1).sortWithinPartitions("place").select("value")


def write_single_text(lines: DataFrame, path: str, header: str | None = None) -> None:
    """Write a one-column DataFrame of lines as one text file at ``path``.

    The lines are first stored in parallel; then one task copies the header and
    the stored lines, sorted by their place, into a single part file, which is moved
    to ``path``.  Only the folder this call created around the part is removed.
    """
    spark = lines.sparkSession
    stored = cut_lineage(lines.select(F.col(lines.columns[0]).alias("value")), "text_lines")
    body = stored.withColumn("place", F.monotonically_increasing_id())
    if header is not None:
        body = spark.createDataFrame([(header, -1)], "value string, place long").unionByName(body)
    work = scratch_path(spark, "single_file")
    in_one_task(body).write.text(work)
    parts = [p for p, _ in list_files(spark, work) if p.rsplit("/", 1)[-1].startswith("part-")]
    if len(parts) != 1:
        raise OSError(f"expected one part file in {work}, found {len(parts)}")
    rename(spark, f"{work}/{parts[0]}", path)
    w, fs = _fs(spark, work)
    fs.delete(w, True)


def read_lines_with_header_flag(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a single text file with is_header true for its first line only.

    The first line is the first row of the split that starts at byte 0; the low
    33 bits of ``monotonically_increasing_id`` number rows within a split.
    """
    df = spark.read.text(path)
    first_in_split = (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))) == 0
    return df.select((first_in_split & (F.input_file_block_start() == 0)).alias("is_header"), F.col("value").alias("line"))


def export_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Header and rows joined by commas, with no quoting, as one text file."""
    cols = list(columns or df.columns)
    write_single_text(df.select(join_fields(*[F.col(f"`{c}`") for c in cols]).alias("value")), path, ",".join(cols))


def _by_position(arr):
    """Sort an array of structs by their ``position`` field (structs holding maps are not orderable)."""
    return F.array_sort(
        arr, lambda a, b: F.when(a["position"] < b["position"], -1).when(a["position"] > b["position"], 1).otherwise(0))


def _profile_struct(prefix: str = ""):
    return F.struct(
        F.col(f"{prefix}column_name").alias("column"),
        F.col(f"{prefix}top_values").alias("top_values"),
        F.col(f"{prefix}top_counts").alias("top_counts"),
        F.col(f"{prefix}distinct_count").alias("distinct_count"),
        F.col(f"{prefix}mean").alias("mean"),
    )


def profile_json(profile_rows: DataFrame) -> DataFrame:
    """One row, one column: the profile as a JSON object keyed by column name."""
    entries = F.array_sort(F.collect_list(F.struct(F.col("column_name").alias("key"), _profile_struct().alias("value"))))
    return profile_rows.agg(F.to_json(F.map_from_entries(entries)).alias("value"))


def page_rank_json(report_rows: DataFrame) -> DataFrame:
    """One row: {id: {vertex_id, page_rank, properties: profile}} in rank order; {} if empty.

    The input has one row per (vertex, property) of the report, at most k vertices.
    """
    per_property = report_rows.select(
        "position", "id", "page_rank",
        F.struct(
            F.col("property").alias("key"),
            F.struct(
                F.col("property").alias("column"),
                F.array("value").alias("top_values"),
                F.array(F.lit(1).cast("bigint")).alias("top_counts"),
                F.lit(1).cast("bigint").alias("distinct_count"),
                F.col("mean").alias("mean"),
            ).alias("value"),
        ).alias("entry"),
    )
    per_vertex = per_property.groupBy("position", "id", "page_rank").agg(
        F.map_from_entries(F.array_sort(F.collect_list("entry"))).alias("properties"))
    vertex = F.struct(
        F.col("position"),
        F.col("id").cast("string").alias("key"),
        F.struct(F.col("id").cast("string").alias("vertex_id"), "page_rank", "properties").alias("value"),
    )
    ordered = per_vertex.agg(_by_position(F.collect_list(vertex)).alias("v"))
    return ordered.select(
        F.coalesce(
            F.to_json(F.map_from_entries(F.transform("v", lambda x: F.struct(x["key"].alias("key"), x["value"].alias("value"))))),
            F.lit("{}"),
        ).alias("value")
    )


def components_json(report_rows: DataFrame, top: DataFrame) -> DataFrame:
    """One row: [{cluster_id, cluster_size, column_stats}, ..., {clusters_by_size: {id: size}}].

    Unused fields of each array element are NULL, which JSON output omits.
    """
    stats_type = "map<string,struct<column:string,top_values:array<string>,top_counts:array<bigint>,distinct_count:bigint,mean:double>>"
    per_cluster = report_rows.groupBy("position", "cluster_id", "cluster_size").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(
            F.col("property").alias("key"),
            F.struct(F.col("property").alias("column"), "top_values", "top_counts", "distinct_count", "mean").alias("value"),
        )))).alias("column_stats"))
    elements = per_cluster.select(
        F.col("position").cast("bigint").alias("position"),
        F.struct(
            F.col("cluster_id"), F.col("cluster_size"), F.col("column_stats").cast(stats_type).alias("column_stats"),
            F.lit(None).cast("map<string,bigint>").alias("clusters_by_size"),
        ).alias("doc"),
    )
    sizes = top.agg(F.array_sort(F.collect_list(F.struct("position", F.col("cluster_id").cast("string").alias("key"),
                                                          F.col("cluster_size").alias("value")))).alias("s"))
    last = sizes.select(
        F.lit(1 << 40).cast("bigint").alias("position"),
        F.struct(
            F.lit(None).cast("bigint").alias("cluster_id"), F.lit(None).cast("bigint").alias("cluster_size"),
            F.lit(None).cast(stats_type).alias("column_stats"),
            F.coalesce(F.map_from_entries(F.transform("s", lambda x: F.struct(x["key"].alias("key"), x["value"].alias("value")))),
                       F.create_map().cast("map<string,bigint>")).alias("clusters_by_size"),
        ).alias("doc"),
    )
    docs = elements.unionByName(last).agg(_by_position(F.collect_list(F.struct("position", "doc"))).alias("d"))
    return docs.select(F.to_json(F.transform("d", lambda x: x["doc"])).alias("value"))
