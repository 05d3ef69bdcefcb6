"""Which directory rows belong to the same provider, by any identifier they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.operators.components import star_labels
from tablegraph.plans.providers import records
from tablegraph.session import cut_lineage, scratch_path, store_table

#: The identifying columns in order of preference, with the text before their digits and the number of digits.
IDENTIFIERS = (("npi", "", 10), ("pac_id", "", 10), ("enrollment_id", "I", 13))

#: Identifiers become numbers that keep this order: the column's place times this, plus the digits.
COLUMN_RANGE = 10**13


def identifier_number(place: int) -> F.Column:
    """The cell's identifier as a number of its column's range, or NULL if the text identifies nothing."""
    column, start, digits = IDENTIFIERS[place]
    text = F.trim(F.col(column))
    return F.when(text.rlike(rf"\A{start}[0-9]{{{digits}}}\z"), F.right(text, F.lit(digits)).cast("long") + place * COLUMN_RANGE)


def identifier_text(number: F.Column, place: int) -> F.Column:
    _, start, digits = IDENTIFIERS[place]
    return F.concat(F.lit(start), F.lpad((number - place * COLUMN_RANGE).cast("string"), digits, "0"))


def link_rows(rows: DataFrame) -> DataFrame:
    """Every distinct (npi, pac_id, enrollment_id) of ``rows`` with its provider_id and its number of rows.

    Texts are as landed, and those without any identifier are left out.  Rows that share an
    identifier of the same column, directly or through other rows, have the same provider_id:
    the column and text of the smallest identifier in order of preference.
    """
    columns = [c for c, _, _ in IDENTIFIERS]
    numbers = [f"_number{k}" for k in range(len(IDENTIFIERS))]
    texts = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    numbered = texts.select("*", *[identifier_number(k).alias(n) for k, n in enumerate(numbers)])
    found = cut_lineage(numbered.withColumn("_first", F.coalesce(*numbers)).where("_first is not null"), "identifiers")
    links = found.select(F.col("_first").alias("src"), F.explode(F.array(*numbers[1:])).alias("dst")).where("dst is not null")
    labels = cut_lineage(star_labels(links), "identifier_labels")
    smallest = F.coalesce("cluster_id", "_first")
    name = F.coalesce(*[
        F.when(smallest < (k + 1) * COLUMN_RANGE, F.concat(F.lit(f"{c}:"), identifier_text(smallest, k))) for k, c in enumerate(columns)])
    return found.join(labels, found["_first"] == labels["id"], "left").select(*columns, name.alias("provider_id"), "rows")


def provider_identity_resolution(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One row per provider with all its identifiers and how many of its rows lack an NPI.

    The table that leads from the texts of a row to its provider is stored at ``path``, a new folder.
    """
    lookup = store_table(link_rows(records(spark, data_dir)), path or scratch_path(spark, "provider_identities"))
    lists = [F.sort_array(F.collect_set(identifier_text(identifier_number(k), k))).alias(f"{c}s") for k, (c, _, _) in enumerate(IDENTIFIERS)]
    without = F.when(identifier_number(0).isNull(), F.col("rows")).otherwise(0)
    return lookup.groupBy("provider_id").agg(*lists, F.sum("rows").alias("rows"), F.sum(without).alias("rows_without_npi"))
