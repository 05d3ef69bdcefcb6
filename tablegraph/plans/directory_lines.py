"""Jobs over raw directory lines (``provider_lines``): split, audit, load and clean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegraph.functions import release_month
from tablegraph.operators import profile
from tablegraph.plans.provider_schema import ALL_COLUMNS, KEPT_COLUMNS, SOURCE_NAMES
from tablegraph.plans.providers import TOP_VALUES, clean_rows, physician_rule
from tablegraph.sources import csv_lines
from tablegraph.session import cut_lineage, read_table, scratch_path, store_table


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "provider_lines")


def directory_header(raw: DataFrame) -> csv_lines.Header:
    """The header of the directory files, checked against the 31 source names."""
    return csv_lines.read_header(raw, SOURCE_NAMES)


def loaded(raw: DataFrame, keep=("line_id",)) -> DataFrame:
    """Data lines parsed into the 31 named columns; header and ragged lines dropped."""
    return csv_lines.load(raw, directory_header(raw), ALL_COLUMNS, keep)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split into its fields: line_id, field_count, fields."""
    return csv_lines.scan(lines(spark, data_dir))


def csv_drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not the header: line_id, file_name, line_no."""
    raw = lines(spark, data_dir)
    return csv_lines.drop_header_rows(raw, csv_lines.read_header(raw)).select("line_id", "file_name", "line_no")


def csv_ragged_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-header lines without the header's field count, with their text."""
    raw = lines(spark, data_dir)
    return csv_lines.ragged_lines(raw, csv_lines.read_header(raw))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines by kind, re-sent copies and landing times."""
    raw = lines(spark, data_dir)
    return csv_lines.file_audit(raw, csv_lines.read_header(raw))


def provider_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id and the 31 string fields of every data line, re-sent copies included."""
    return loaded(lines(spark, data_dir))


def provider_lines_clean(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Cleaned physician rows from raw lines, stored at ``path``, a new folder; returns the stored table."""
    rows = clean_rows(loaded(lines(spark, data_dir), keep=()))
    return store_table(rows, path or scratch_path(spark, "provider_lines_clean"))


def profile_by_release_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each monthly release's cleaned rows; rows are distinct within a month."""
    raw = lines(spark, data_dir)
    rows = loaded(raw, keep=("file_name",)).withColumn("release_month", release_month("file_name"))
    monthly = rows.where(F.col("release_month").isNotNull() & physician_rule()).select(
        "release_month", *KEPT_COLUMNS).distinct()
    return profile.profile(monthly, TOP_VALUES, KEPT_COLUMNS, by=["release_month"])


CHANGE_ATTRIBUTES = (("group_pac_id", "groups"), ("line1_street", "addresses"), ("ccn_1", "hospitals"))


def provider_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physicians whose group practices, street addresses or first hospitals changed between releases.

    Releases are the months of the directory file names.  Each cleaned physician
    present in a release and in the release before it gets one row per such pair
    of releases in which anything changed: how many of each attribute's values
    were added and removed.

    The distinct values are stored once.  Each counts for its own release and as the
    past of the next one, and an aggregate per value tells which of the two it is in.
    """
    values = cut_lineage(
        loaded(lines(spark, data_dir), keep=("file_name",))
        .withColumn("release_month", release_month("file_name"))
        .where(F.col("release_month").isNotNull() & physician_rule())
        .select("release_month", "npi", *[F.col(a).alias(label) for a, label in CHANGE_ATTRIBUTES])
        .unpivot(["release_month", "npi"], [label for _, label in CHANGE_ATTRIBUTES], "attribute", "value")
        .distinct(),
        "release_values",
    )
    # One row per release; a window over this handful of rows finds its neighbours.
    order = Window.orderBy("release_month")
    months = values.select("release_month").distinct().select(
        F.col("release_month").alias("month"), F.lag("release_month").over(order).alias("past"), F.lead("release_month").over(order).alias("next"))
    pair = ["release_month", "previous_month", "npi"]
    sides = F.array(
        F.struct(F.col("month").alias("release_month"), F.col("past").alias("previous_month"), F.lit(True).alias("now")),
        F.struct(F.col("next").alias("release_month"), F.col("month").alias("previous_month"), F.lit(False).alias("now")),
    )
    compared = (
        values.withColumnRenamed("release_month", "month").join(months, "month")
        .select("npi", "attribute", "value", F.inline(sides))
        .where("release_month is not null and previous_month is not null")
        .groupBy(*pair, "attribute", "value")
        .agg(F.bool_or("now").alias("now"), F.bool_or(~F.col("now")).alias("before"))
    )
    counts = {
        f"{label}_{kind}": F.count_if((F.col("attribute") == label) & (F.col("now") != F.col("before")) & F.col(side))
        for _, label in CHANGE_ATTRIBUTES for kind, side in (("added", "now"), ("removed", "before"))
    }
    changes = compared.groupBy(*pair).agg(
        F.bool_or("now").alias("in_now"), F.bool_or("before").alias("in_before"), *[c.alias(name) for name, c in counts.items()])
    return changes.where(F.col("in_now") & F.col("in_before") & (F.greatest(*counts) > 0)).drop("in_now", "in_before")
