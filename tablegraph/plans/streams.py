"""Streaming jobs run to the end of what has landed in a data folder.

Each job treats the folder's ``provider_lines`` Parquet files as its landing
folder, processes everything available, stops, and returns the table it keeps.
A deployment runs the same jobs from ``tablegraph.streaming.lines_stream`` with a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegraph.session import scratch_path
from tablegraph.streaming import lines_stream as ls


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def provider_lines_stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream_clean")
    ls.stream_clean(spark, data_dir, out, ckpt).awaitTermination()
    return spark.read.parquet(out)


def provider_lines_stream_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream_profile")
    ls.stream_profile(spark, data_dir, out, ckpt).awaitTermination()
    return spark.read.parquet(f"{out}/profile")


def provider_lines_stream_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream_file_audit")
    ls.stream_file_audit(spark, data_dir, out, ckpt).awaitTermination()
    return ls.read_keyed(spark, out, ls.AUDIT_SCHEMA)


def provider_lines_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream_dedup")
    ls.stream_dedup(spark, data_dir, out, ckpt).awaitTermination()
    return ls.read_keyed(spark, out, ls.DEDUP_SCHEMA)


def provider_lines_stream_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream_group_members")
    ls.stream_group_members(spark, data_dir, out, ckpt).awaitTermination()
    return ls.read_keyed(spark, out, ls.GROUP_SCHEMA)
