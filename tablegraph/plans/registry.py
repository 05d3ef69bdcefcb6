"""Checks of the directory's hospital affiliations against the hospital registry.

The provider side is aggregated to distinct (slot, text) first, so the join with
the registry sees one row per distinct affiliation, not one per provider row.
The planner picks the join strategy from measured sizes; the registry is small
and fixed, so it is normally broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.functions import parse_id
from tablegraph.operators import profile
from tablegraph.plans.provider_schema import CCN_SLOTS
from tablegraph.plans.providers import TOP_VALUES, cleaned, records
from tablegraph.session import cut_lineage, read_table


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hospital_registry")


def affiliations(rows: DataFrame) -> DataFrame:
    """(slot, ccn, lbn) of every filled affiliation slot of every row."""
    slots = F.array(*[
        F.struct(F.lit(n).alias("slot"), F.col(f"ccn_{n}").alias("ccn"), F.col(f"lbn_{n}").alias("lbn")) for n in CCN_SLOTS
    ])
    return rows.select(F.inline(slots)).where(F.col("ccn") != "")


def hospital_affiliation_unknown_ccn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Affiliation ids, per slot, that are not a registry ccn: slot, ccn, rows."""
    counts = affiliations(records(spark, data_dir)).groupBy("slot", "ccn").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(registry(spark, data_dir).select("ccn"), "ccn", "left_anti").select("slot", "ccn", "rows")


def _name_key(c):
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def hospital_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ccn, lbn) pairs whose name differs from the registry beyond case and outer spaces."""
    pairs = affiliations(records(spark, data_dir)).groupBy("ccn", "lbn").agg(F.count(F.lit(1)).alias("rows"))
    reg = registry(spark, data_dir).select("ccn", "hospital_name")
    return pairs.join(reg, "ccn").where(_name_key(F.col("lbn")) != _name_key(F.col("hospital_name"))).select(
        "ccn", "hospital_name", "lbn", "rows")


def hospital_registry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the seven registry columns, typed cells read as text."""
    return profile.profile(registry(spark, data_dir), TOP_VALUES)


def match_affiliations(pairs: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Link (ccn, lbn, pairs) to hospitals (ccn, hospital_name): adds method and registry_ccn.

    A known ccn links by 'id'.  Other pairs link by 'name', regardless of case and outer
    spaces, to the hospital of that name whose ccn is the fewest edits away; with several
    at the same distance the pair is 'ambiguous', and without any the method is 'none'.
    """

    def name(c: str):
        return F.nullif(F.upper(F.trim(F.col(c))), F.lit(""))

    known = hospitals.select(F.col("ccn").alias("known")).distinct()
    named = hospitals.select(F.col("ccn").alias("candidate"), name("hospital_name").alias("name")).distinct()
    marked = pairs.join(known, pairs["ccn"] == known["known"], "left").withColumn("name", F.when(F.col("known").isNull(), name("lbn")))
    key = ["ccn", "lbn", "pairs", "known"]
    # First the candidates at each distance, then the nearest of them.
    near = marked.join(named, "name", "left").groupBy(*key, F.levenshtein("ccn", "candidate").alias("edits")).agg(
        F.count("candidate").alias("hospitals"), F.min("candidate").alias("candidate"))
    best = near.groupBy(*key).agg(F.min(F.struct("edits", "hospitals", "candidate")).alias("best"))
    method = (
        F.when(F.col("known").isNotNull(), "id").when(F.col("best.hospitals") == 0, "none")
        .when(F.col("best.hospitals") == 1, "name").otherwise("ambiguous")
    )
    linked = F.when(method == "id", F.col("known")).when(method == "name", F.col("best.candidate"))
    return best.select("ccn", "lbn", "pairs", method.alias("method"), linked.alias("registry_ccn"))


def hospital_affiliation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct affiliation (ccn, lbn) with its number of uses and the registry hospital it means."""
    slots = F.array(*[F.struct(F.col(f"ccn_{n}").alias("ccn"), F.col(f"lbn_{n}").alias("lbn")) for n in CCN_SLOTS])
    pairs = records(spark, data_dir).select(F.inline(slots)).where("ccn != '' or lbn != ''").groupBy("ccn", "lbn").agg(
        F.count(F.lit(1)).alias("pairs"))
    return match_affiliations(pairs, registry(spark, data_dir))


def shared_members(memberships: DataFrame) -> DataFrame:
    """The pairs of groups with common members, from (member, group_key) rows: a, b, shared, overlap.

    Members of the same set of groups are counted together, and only the distinct sets are
    turned into pairs.  A set becomes pairs row by row, never as one value.
    """
    sets = memberships.groupBy("member").agg(F.sort_array(F.collect_set("group_key")).alias("held")).groupBy("held").agg(
        F.count(F.lit(1)).alias("members"))
    sets = cut_lineage(sets, "group_sets")
    sizes = cut_lineage(sets.select(F.explode("held").alias("group_key"), "members").groupBy("group_key").agg(F.sum("members").alias("size")), "group_sizes")
    first = sets.where(F.size("held") > 1).select("members", "held", F.posexplode("held").alias("place", "a"))
    pairs = first.select("members", "a", F.explode(F.slice("held", F.col("place") + 2, F.size("held"))).alias("b"))
    shared = pairs.groupBy("a", "b").agg(F.sum("members").alias("shared"))
    sized = shared.join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b")
    return sized.select("a", "b", "shared", (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias("overlap"))


def hospital_shared_physicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which registry hospitals share physicians, how many, and their share of the physicians of both."""
    slots = F.array(*[f"ccn_{n}" for n in CCN_SLOTS])
    used = cleaned(spark, data_dir).select(parse_id("npi").alias("member"), F.explode(slots).alias("ccn")).where("member is not null")
    members = used.join(registry(spark, data_dir).select("ccn").distinct(), "ccn").select("member", F.col("ccn").alias("group_key"))
    return shared_members(members).withColumnsRenamed({"a": "ccn_a", "b": "ccn_b"})
