"""Structured Streaming jobs over directory lines landing as Parquet files.

The source is a landing folder that receives Parquet files of lines (line_id,
file_name, line_no, landed_at, line), or folders of such files.  Every job validates the header from the
lines already landed before its first batch, keeps its progress in a checkpoint
folder, and so resumes after a stop without losing or repeating input.

Set semantics come from Spark's own state store, which keeps its state on disk:
``dropDuplicates`` keeps each distinct row once however often and however late it
arrives, and streaming aggregations in update mode hand each batch the new totals of
the keys that changed.  These replace the old ones in a table of buckets, of which a
batch rewrites only those it touches.  A batch that runs again after a failure puts
the same totals in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablegraph.functions import csv_fields, parse_id
from tablegraph.operators import profile
from tablegraph.plans.provider_schema import ALL_COLUMNS, KEPT_COLUMNS, SOURCE_NAMES
from tablegraph.plans.providers import TOP_VALUES, physician_rule
from tablegraph.session import cut_lineage
from tablegraph.sources import csv_lines, files

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, landed_at timestamp, line string"
LINE_FILES = "provider_lines*.parquet"


def _landed_paths(landing_dir: str, pattern: str) -> str:
    # The pattern names what lies directly in the landing folder; a folder that it names is read whole.
    return f"{landing_dir.rstrip('/')}/{pattern}"


def landed_lines(spark: SparkSession, landing_dir: str, pattern: str = LINE_FILES) -> DataFrame:
    """The lines landed so far, as a batch table."""
    landed = _landed_paths(landing_dir, pattern)
    if not files.any_path(spark, landed):
        return spark.createDataFrame([], LINE_SCHEMA)
    return spark.read.schema(LINE_SCHEMA).parquet(landed)


def line_stream(spark: SparkSession, landing_dir: str, pattern: str = LINE_FILES, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of lines."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_landed_paths(landing_dir, pattern))


def header_of(spark: SparkSession, landing_dir: str, pattern: str = LINE_FILES) -> csv_lines.Header:
    """Validate the directory header from the lines already landed."""
    return csv_lines.read_header(landed_lines(spark, landing_dir, pattern), SOURCE_NAMES)


def cleaned_rows(lines: DataFrame, header: csv_lines.Header) -> DataFrame:
    """Each distinct cleaned physician row once, as lines arrive (state: seen rows)."""
    rows = csv_lines.load(lines, header, ALL_COLUMNS, keep=())
    return rows.where(physician_rule()).select(*KEPT_COLUMNS).dropDuplicates(list(KEPT_COLUMNS))


#: Keeps state on the executors' disks, so that it may outgrow their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Every partition of every stateful step is a store with open files and threads on an executor, for as
#: long as the stream runs, so their number follows the cores and not the partitions of a batch shuffle.
STATE_PARTITIONS_PER_CORE = 2


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, output_mode: str = "append", sink=None, path=None) -> StreamingQuery:
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    w = w.trigger(**(trigger or {"availableNow": True}))
    w = w.foreachBatch(sink) if sink is not None else w.format("parquet").option("path", path)
    conf, most = df.sparkSession.conf, STATE_PARTITIONS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    partitions = "spark.sql.shuffle.partitions"
    settings = {"spark.sql.streaming.stateStore.providerClass": STATE_STORE, partitions: str(min(int(conf.get(partitions)), most))}
    before = {key: conf.get(key) for key in settings}
    try:
        for key, value in settings.items():  # a query takes the settings that hold when it starts
            conf.set(key, value)
        return w.start()
    finally:
        for key, value in before.items():
            conf.set(key, value)


class KeyedTable:
    """A Parquet table with one row for each key, in buckets by the first of its ``keys``.

    ``upsert`` replaces the rows of the keys in an update and keeps the rest.  The new content
    of the touched buckets is stored beside the table before it replaces them.  If the job
    stops in between, the same batch finds it there and finishes the replacement.
    """

    def __init__(self, path: str, keys: list[str], buckets: int = 64):
        self.path, self.keys, self.buckets = path.rstrip("/"), keys, buckets

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        staged = f"{self.path}_merged/batch={batch_id:012d}"
        finish = files.path_exists(spark, f"{staged}/_SUCCESS")
        if not finish:
            fresh = cut_lineage(updates.withColumn("bucket", F.pmod(F.xxhash64(self.keys[0]), F.lit(self.buckets)).cast("int")), "stream_updates")
            touched = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]  # at most all buckets
            if touched and files.path_exists(spark, self.path):
                old = spark.read.schema(fresh.schema).parquet(self.path).where(F.col("bucket").isin(touched))
                fresh = old.join(fresh.select(*self.keys), self.keys, "left_anti").select(*fresh.columns).unionByName(fresh)
            fresh.write.mode("overwrite").parquet(staged)
        spark.read.parquet(staged).hint("rebalance", "bucket").write.partitionBy("bucket").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(self.path)
        if not finish:  # what an earlier run stored isn't ours to remove
            files.delete_own(spark, staged)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """The current rows."""
        if not files.path_exists(spark, self.path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(f"{schema}, bucket int").parquet(self.path).drop("bucket")


# ---------------------------------------------------------------- jobs


def stream_clean(spark, landing_dir, out_dir, checkpoint, trigger=None, pattern=LINE_FILES, files_per_batch=None):
    """Keep a cleaned physician table current: each distinct cleaned row stored once.

    The Parquet sink commits each batch's files in its own log, so readers of
    ``out_dir`` see every row exactly once, including after a restart.
    """
    header = header_of(spark, landing_dir, pattern)
    rows = cleaned_rows(line_stream(spark, landing_dir, pattern, files_per_batch), header)
    return _start(rows, checkpoint, trigger, path=out_dir)


COUNT_SCHEMA = "column_name string, value string, value_count bigint"


class _ProfileSink:
    def __init__(self, out_dir: str, k: int):
        self.counts = KeyedTable(f"{out_dir}/value_counts", ["value", "column_name"])
        self.out_dir = out_dir
        self.k = k

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        self.counts.upsert(updates, batch_id)
        prof = profile.profile_counts(self.counts.read(spark, COUNT_SCHEMA), self.k)
        prof.write.mode("overwrite").parquet(f"{self.out_dir}/profile")
        files.profile_json(spark.read.parquet(f"{self.out_dir}/profile")).coalesce(1).write.mode("overwrite").text(f"{self.out_dir}/column_stats_json")


def stream_profile(spark, landing_dir, out_dir, checkpoint, trigger=None, pattern=LINE_FILES, files_per_batch=None, k=TOP_VALUES):
    """Keep the column profile of the distinct cleaned rows current.

    Each batch brings the new counts of the values that occur in rows never seen
    before; then the profile table and JSON file are rewritten.
    """
    header = header_of(spark, landing_dir, pattern)
    rows = cleaned_rows(line_stream(spark, landing_dir, pattern, files_per_batch), header)
    counts = profile.value_counts(profile.to_cells(rows, KEPT_COLUMNS))
    return _start(counts, checkpoint, trigger, "update", sink=_ProfileSink(out_dir, k))


AUDIT_SCHEMA = (
    "file_name string, lines bigint, header_lines bigint, ragged_lines bigint, data_lines bigint, "
    "resent_lines bigint, first_landed timestamp, last_landed timestamp"
)


def stream_file_audit(spark, landing_dir, out_dir, checkpoint, trigger=None, pattern=LINE_FILES, files_per_batch=None):
    """Keep per-file line counts by kind current; copies are counted by a dedup branch."""
    header = header_of(spark, landing_dir, pattern)
    lines = line_stream(spark, landing_dir, pattern, files_per_batch)
    kind = (
        F.when(F.col("line") == F.lit(header.text), F.lit("header"))
        .when(F.size(csv_fields("line")) != header.width, F.lit("ragged"))
        .otherwise(F.lit("data"))
    )
    every = lines.select("file_name", kind.alias("kind"), "landed_at", F.lit(1).alias("line_count"), F.lit(0).alias("first_copy"))
    firsts = lines.dropDuplicates(["file_name", "line_no", "line"]).select(
        "file_name", F.lit(None).cast("string").alias("kind"), F.lit(None).cast("timestamp").alias("landed_at"),
        F.lit(0).alias("line_count"), F.lit(1).alias("first_copy"))

    def of_kind(k):
        return F.sum(F.when(F.col("kind") == k, F.col("line_count")).otherwise(0)).cast("bigint")

    totals = every.unionByName(firsts).groupBy("file_name").agg(
        F.sum("line_count").cast("bigint").alias("lines"),
        of_kind("header").alias("header_lines"),
        of_kind("ragged").alias("ragged_lines"),
        of_kind("data").alias("data_lines"),
        (F.sum("line_count") - F.sum("first_copy")).cast("bigint").alias("resent_lines"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return _start(totals, checkpoint, trigger, "update", sink=KeyedTable(out_dir, ["file_name"]).upsert)


DEDUP_SCHEMA = "line_id bigint, file_name string, line_no int, landed_at timestamp, line string"


def stream_dedup(spark, landing_dir, out_dir, checkpoint, trigger=None, pattern=LINE_FILES, files_per_batch=None):
    """Keep the first-landed copy of each (file_name, line_no, line), whatever the arrival order.

    "First" is the smallest landed_at, NULL last, ties by smaller line_id; a copy
    that arrives later but landed earlier replaces the kept one.
    """
    lines = line_stream(spark, landing_dir, pattern, files_per_batch)
    first = lines.groupBy("file_name", "line_no", "line").agg(
        F.min(F.struct(F.col("landed_at").isNull().alias("no_time"), "landed_at", "line_id")).alias("f"))
    kept = first.select(F.col("f.line_id").alias("line_id"), "file_name", "line_no",
                        F.col("f.landed_at").alias("landed_at"), "line")
    return _start(kept, checkpoint, trigger, "update", sink=KeyedTable(out_dir, ["file_name", "line_no", "line"]).upsert)


GROUP_SCHEMA = "group_id bigint, providers bigint, rows bigint"


def stream_group_members(spark, landing_dir, out_dir, checkpoint, trigger=None, pattern=LINE_FILES, files_per_batch=None):
    """Keep, per group id, the distinct provider ids and distinct cleaned rows linked to it."""
    header = header_of(spark, landing_dir, pattern)
    rows = cleaned_rows(line_stream(spark, landing_dir, pattern, files_per_batch), header)
    linked = rows.select(parse_id("group_pac_id").alias("group_id"), parse_id("npi").alias("npi_id")).where(
        F.col("group_id").isNotNull() & F.col("npi_id").isNotNull())
    per_row = linked.select("group_id", F.lit(0).alias("p"), F.lit(1).alias("r"))
    per_provider = linked.dropDuplicates(["group_id", "npi_id"]).select("group_id", F.lit(1).alias("p"), F.lit(0).alias("r"))
    totals = per_row.unionByName(per_provider).groupBy("group_id").agg(
        F.sum("p").cast("bigint").alias("providers"), F.sum("r").cast("bigint").alias("rows"))
    return _start(totals, checkpoint, trigger, "update", sink=KeyedTable(out_dir, ["group_id"]).upsert)


def read_keyed(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The current rows of a table kept by a job that replaces totals."""
    return KeyedTable(out_dir, []).read(spark, schema)
