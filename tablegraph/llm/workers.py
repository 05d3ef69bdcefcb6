"""Let the Python workers of a session import this package."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablegraph.session import read_table


def share_code(spark: SparkSession) -> None:
    """Add the folder that holds this package to the path of the Python workers.

    A cluster whose machines lack that folder gets the package by --py-files instead.
    """
    folder, paths = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment
    if folder not in paths.get("PYTHONPATH", "").split(":"):
        paths["PYTHONPATH"] = ":".join(filter(None, [folder, paths.get("PYTHONPATH")]))


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder, for operators that run Python on the workers."""
    share_code(spark)
    return read_table(spark, data_dir, name)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
