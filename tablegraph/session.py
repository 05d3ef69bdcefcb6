"""Where jobs keep intermediate and stored tables.

Everything a job writes for itself goes below the shared folder the cluster names in
``spark.checkpoint.dir``.  The setting is read from the session; only a local session
without it (a test or a laptop) gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: The folder of the job that is running, if its working files go when it ends.
_JOB_FOLDER: ContextVar[str | None] = ContextVar("job_folder", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the Spark context as well."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="tablegraph-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path below the checkpoint folder for one job's own files."""
    return "/".join([_JOB_FOLDER.get() or f"{checkpoint_root(spark)}/tablegraph", *parts, uuid.uuid4().hex])


@contextmanager
def working_files(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder for everything a job keeps while it runs; it is removed when the job ends.

    Inside, every ``scratch_path`` and ``cut_lineage`` lies in this folder, so what the job
    returns must have been stored elsewhere.
    """
    folder = scratch_path(spark, name)
    token = _JOB_FOLDER.set(folder)
    try:
        yield folder
    finally:
        _JOB_FOLDER.reset(token)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    Like a reliable checkpoint it survives the loss of an executor and ends the
    lineage, but it costs one job instead of two and the copy is columnar.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def store_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a DataFrame as Parquet and return the stored table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` files."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
