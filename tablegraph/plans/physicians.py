"""One record for each physician, merged from many directory lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.functions import parse_id
from tablegraph.plans.provider_schema import CCN_SLOTS
from tablegraph.plans.providers import physician_rule, records
from tablegraph.session import scratch_path, store_table

#: Fields for which a record keeps one value.
SINGLE_FIELDS = ("last_name", "first_name", "gender", "medical_school", "graduation_year", "primary_specialty")
ADDRESS = ("line1_street", "city", "state", "zip_code")


def merge_lines(rows: DataFrame) -> DataFrame:
    """One record per npi id of distinct directory rows.

    Each single field takes its most frequent filled text, the first in order of those that are
    equally frequent, or '' if none is filled.  Lists rise and hold no repeats.  All aggregates
    combine within tasks first, so a physician with very many rows costs their distinct values.
    """
    most = [F.coalesce(F.mode(F.nullif(F.col(c), F.lit("")), deterministic=True), F.lit("")).alias(c) for c in SINGLE_FIELDS]
    slots = F.array_sort(F.array_distinct(F.array(*[f"ccn_{n}" for n in CCN_SLOTS])))
    merged = rows.withColumn("id", parse_id("npi")).where("id is not null").groupBy(F.col("id").alias("npi")).agg(
        F.count(F.lit(1)).alias("rows"),
        *most,
        F.sort_array(F.collect_set(parse_id("group_pac_id"))).alias("group_ids"),
        F.collect_set(slots).alias("hospitals"),
        F.sort_array(F.collect_set(F.when(F.concat(*ADDRESS) != "", F.struct(*ADDRESS)))).alias("addresses"),
    )
    return merged.withColumn("hospitals", F.array_sort(F.array_distinct(F.array_remove(F.flatten("hospitals"), ""))))


def physician_directory(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The records of all physicians, stored at ``path`` (a new folder) and read back."""
    rows = records(spark, data_dir).where(physician_rule()).distinct()
    return store_table(merge_lines(rows), path or scratch_path(spark, "physician_directory"))
