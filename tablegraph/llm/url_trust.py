"""Allow or block web pages by rules and by trust that spreads over links between hosts.

Trust starts at hosts whose pages the rules allow and follows links; distrust starts at
hosts whose pages the rules block and follows links backwards, to the hosts that point
there.  Both are personalised PageRanks.  A host whose distrust outweighs its trust is
blocked.  A host also stands in a link, both ways, with the domain above it, so that
subdomains inherit what is known of their siblings.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.session import cut_lineage


class Rule(NamedTuple):
    """``allow`` or ``block`` a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Links between hosts that one task follows in a round.
EDGES_PER_TASK = 500_000

LINK = r"""(?i)href\s*=\s*["']?[a-z]+://([^/"'?#\s>]+)"""


def ascii_lower(c: Column) -> Column:
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """The text between the first :// and the next /, ? or #, lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, URL, 1)), F.lit(""))


def url_path(url: Column | str) -> Column:
    """What follows the host up to ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def matching_rule(rules: Sequence[Rule], host: Column, path: Column, result: str) -> Column:
    """The longest rule that fits: its text, or its verdict; null if none fits.

    The rules are a short hand-written list; they become one expression.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(rule.verdict if result == "verdict" else rule.host + rule.path)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """source, target, links: how often pages of one host link to another host."""
    out = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"))
    return out.select("host", ascii_lower(F.col("target")).alias("target")).where("host != target and host != ''").groupBy(
        F.col("host").alias("source"), "target").agg(F.count(F.lit(1)).cast("double").alias("links"))


def domain_links(hosts: DataFrame) -> DataFrame:
    """Both directions between every host and the domain above it, up to two labels."""
    labels = F.split("host", r"\.")
    chain = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    up = hosts.where(F.size(labels) > 2).select(F.explode(F.arrays_zip(
        F.slice(chain, 1, F.size(chain) - 1).alias("a"), F.slice(chain, 2, F.size(chain)).alias("b"))).alias("x")).select("x.a", "x.b").distinct()
    return up.select(F.col("a").alias("source"), F.col("b").alias("target"), F.lit(1.0).alias("links")).unionByName(
        up.select(F.col("b").alias("source"), F.col("a").alias("target"), F.lit(1.0).alias("links")))


def spread(seeds: DataFrame, edges: DataFrame, follow: float = 0.85, tolerance: float = 1e-3, rounds_per_job: int = 8) -> DataFrame:
    """Personalised PageRank of each kind: kind, host, score.

    ``seeds`` (kind, host, start) sum to 1 for each kind; ``edges`` are (kind, source, target, share).
    Each round passes on what the round before received, so what still moves shrinks by
    ``follow`` a round, and the loop ends when less than ``tolerance`` moves.

    A host's row holds its score and what still moves.  Each host also has an edge to itself
    that carries only the score, so a round is one join and one aggregate.
    """
    state = cut_lineage(seeds.select("kind", "host", (F.col("start") * (1 - follow)).alias("part")).withColumn("score", F.col("part")), "trust")
    hosts = edges.select("kind", F.col("target").alias("host")).unionByName(state.select("kind", "host")).distinct()
    edges = cut_lineage(edges.withColumn("kept", F.lit(0.0)).unionByName(
        hosts.select("kind", F.col("host").alias("source"), F.col("host").alias("target"), F.lit(0.0).alias("share"), F.lit(1.0).alias("kept"))), "trust_edges")
    # Few edges need few tasks; without this each round would write as many files as the session has shuffle partitions.
    tasks = -(-edges.count() // EDGES_PER_TASK)
    few = tasks < int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = 1.0
    while left >= tolerance:
        for _ in range(rounds_per_job):
            received = F.sum(F.col("part") * F.col("share")) * follow
            state = state.withColumnRenamed("host", "source").join(edges, ["kind", "source"]).groupBy("kind", F.col("target").alias("host")).agg(
                received.alias("part"), (F.sum(F.col("score") * F.col("kept")) + received).alias("score"))
            state = state.coalesce(max(1, tasks)) if few else state
            left *= follow
        state = cut_lineage(state, "trust")
    return state.select("kind", "host", "score")


def judge(pages: DataFrame, rules: Sequence[Rule], id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Every page's id, host, path, rule, verdict and the trust and distrust of its host.

    A page that a rule fits has the rule's verdict; any other is blocked if its host's
    distrust is greater than its trust.  A null or malformed url has an empty host and path,
    which no link reaches, and is allowed.  A null page text has no links.
    Rows that repeat are judged one by one, and each counts for its host.
    """
    host, path = url_host(F.col(url_column)), url_path(F.col(url_column))
    page = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"), F.col(html_column).alias("html"))
    page = page.withColumn("rule", matching_rule(rules, F.col("host"), F.col("path"), "text"))
    page = page.withColumn("verdict", matching_rule(rules, F.col("host"), F.col("path"), "verdict"))
    hosts = cut_lineage(page.where("host != ''").groupBy("host").agg(
        F.sum((F.col("verdict") == "allow").cast("double")).alias("trust"), F.sum((F.col("verdict") == "block").cast("double")).alias("distrust")), "hosts")
    seeds = hosts.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "n")).where("n > 0")
    total = seeds.groupBy("kind").agg(F.sum("n").alias("total"))
    seeds = seeds.join(F.broadcast(total), "kind").select("kind", "host", (F.col("n") / F.col("total")).alias("start"))
    links = host_links(page).unionByName(domain_links(hosts))
    links = cut_lineage(links.select(F.lit("trust").alias("kind"), "source", "target", "links").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "links")), "host_links")
    out = links.groupBy("kind", "source").agg(F.sum("links").alias("out"))
    edges = cut_lineage(links.join(out, ["kind", "source"]).groupBy("kind", "source", "target").agg(
        F.sum(F.col("links") / F.col("out")).alias("share")), "host_edges")
    scores = spread(seeds, edges).groupBy("host").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "trust", F.col("score"))), F.lit(0.0)).alias("trust"),
        F.coalesce(F.sum(F.when(F.col("kind") == "distrust", F.col("score"))), F.lit(0.0)).alias("distrust"))
    scores = cut_lineage(scores, "host_scores")
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    return page.drop("html").join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.when(distrust > trust, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"))
