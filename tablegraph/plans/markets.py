"""How the physicians of a state or specialty are spread over group practices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.functions import parse_id
from tablegraph.plans.providers import cleaned
from tablegraph.session import cut_lineage


def concentration(members: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Per market, physicians, practices, largest_share and hhi, from (*by, practice, member) rows.

    Markets are all combinations of the ``by`` columns and their totals, where NULL means all;
    these columns must hold no NULL themselves.  A practice's share is its members divided by the sum of members over
    the market's practices, and hhi is 10,000 times the sum of squared shares.  Repeated rows
    count once.
    """
    markets = [[]]
    for column in by:
        markets = [[*m, c] for m in markets for c in (F.col(column), F.lit(None).cast("string"))]
    each = F.array(*[F.struct(*[c.alias(name) for name, c in zip(by, m)]) for m in markets])
    listed = cut_lineage(members.distinct().select(F.explode(each).alias("market"), "practice", "member").distinct(), "market_members")
    sizes = listed.groupBy("market", "practice").agg(F.count(F.lit(1)).alias("size"))
    exact = F.col("size").cast("decimal(18,0)")
    shares = sizes.groupBy("market").agg(
        F.count(F.lit(1)).alias("practices"), F.max("size").alias("largest"), F.sum("size").alias("total"), F.sum(exact * exact).alias("squares"))
    physicians = listed.select("market", "member").distinct().groupBy("market").agg(F.count(F.lit(1)).alias("physicians"))
    total = F.col("total").cast("double")
    return shares.join(physicians, "market").select(
        "market.*", "physicians", "practices", (F.col("largest") / total).alias("largest_share"),
        (10_000 * F.col("squares").cast("double") / (total * total)).alias("hhi"))


def practice_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concentration of physicians in group practices by state and specialty, with totals.

    A physician without a group practice is a practice of one.
    """
    group, member = parse_id("group_pac_id"), parse_id("npi")
    practice = F.struct(group.isNotNull().alias("is_group"), F.coalesce(group, member).alias("id"))
    members = cleaned(spark, data_dir).where(member.isNotNull()).select("state", "primary_specialty", practice.alias("practice"), member.alias("member"))
    return concentration(members, ("state", "primary_specialty"))
