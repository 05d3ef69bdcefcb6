"""Nearest vectors by inner product, through an index of permutations.

A bounded sample of vectors serves as pivots.  Every vector is represented by its nearest
pivots in order, and posted in the inverted file of each of them with its place in that
order.  Two vectors that see the pivots in a similar order are near each other: the
footrule distance sums, over the pivots, how far their places differ.  Reading the files of
a query's pivots gives that distance to every vector posted there; the closest share of
them is ranked anew by the exact inner product.

Equal vectors are indexed once.  The index is split into shards of bounded size and the
queries into blocks; each task searches one shard for one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.session import cut_lineage

#: Pivots, and how many of the nearest represent a vector.
PIVOTS, PREFIX = 128, 32

#: Share of a shard's vectors that are ranked by the exact product, and how many are at least.
RERANKED, LEAST_RERANKED = 0.3, 500

#: Distinct vectors in a shard, and queries in a block.
SHARD_ROWS, BLOCK_ROWS = 8_192, 4_096


class InvertedFiles:
    """The permutation index of one shard."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray):
        self.vectors, self.pivots = vectors, pivots
        self.prefix = min(PREFIX, len(pivots))
        order = self.nearest_pivots(vectors)
        by_pivot = np.argsort(order.ravel(), kind="stable")
        rows, places = np.divmod(by_pivot, self.prefix)
        bounds = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))
        self.files = [(rows[a:b], places[a:b].astype(np.int32)) for a, b in zip(bounds, bounds[1:])]

    def nearest_pivots(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, : self.prefix]

    def search(self, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, rows and inner products of the best ``k`` found and of all that tie with the last."""
        ranked = min(len(self.vectors), max(k, LEAST_RERANKED, int(np.ceil(RERANKED * len(self.vectors)))))
        for query, pivots in zip(queries, self.nearest_pivots(queries)):
            # A pivot that one side lacks counts as standing at the end; only shared ones bring the distance down.
            closeness = np.zeros(len(self.vectors), np.int32)
            for place, pivot in enumerate(pivots.tolist()):
                rows, places = self.files[pivot]
                closeness[rows] += self.prefix - np.maximum(places, place)
            near = np.argpartition(-closeness, ranked - 1)[:ranked]
            scores = self.vectors[near] @ query
            if k < len(scores):
                best = scores >= np.partition(scores, -k)[-k]
                near, scores = near[best], scores[best]
            yield near, scores


def usable(vector: str) -> F.Column:
    """True for a vector that is not null, empty or zero and has only finite components."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return v.isNotNull() & finite & F.exists(v, lambda x: x != 0)


def nearest(rows: DataFrame, is_query: F.Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest found rows of each query row: query_id, rank from 1, vec_id and score.

    All rows but the query's own are candidates, ties go to the smaller id.  Rows without an
    id or a usable vector take no part; of rows that repeat an id and a vector one counts.
    Vectors of another length than most take no part either; of equally frequent lengths the
    larger one counts.  The result is approximate where fewer than all candidates are ranked
    exactly.
    """
    named = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"), is_query.alias("is_query"))
    named = named.where(F.col("id").isNotNull() & usable("v"))
    usual = named.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if not usual:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    named = named.where(F.size("v") == usual["length"])
    # A result can hold no more than k + 1 rows of one vector, the smallest ids; one may be the query itself.
    copies = Window.partitionBy("v").orderBy("id")
    few = named.select("id", "v").distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    vectors = cut_lineage(few.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    found = vectors.count()
    schema = "query_id long, vec_id long, score double"
    pivots = np.array([r.v for r in vectors.select("v").orderBy(F.xxhash64("v")).limit(PIVOTS).collect()])
    shards = -(-found // SHARD_ROWS)
    queries = cut_lineage(named.where("is_query").select("id", "v").distinct(), "queries")
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    cells = vectors.select(
        F.pmod(F.xxhash64("v"), F.lit(shards)).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "v", "ids")
    asked = queries.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "v", "id")

    def search(index: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(index) and len(block):
            files = InvertedFiles(np.stack(index["v"].to_numpy()), pivots)
            ids = index["ids"].to_numpy()
            for query, (near, scores) in zip(block["id"].tolist(), files.search(np.stack(block["v"].to_numpy()), k + 1)):
                order = np.lexsort(([ids[i][0] for i in near], -scores))[: k + 1]
                found = [(x, s) for i, s in zip(near[order], scores[order].tolist()) for x in ids[i].tolist() if x != query]
                found = sorted(found, key=lambda f: (-f[1], f[0]))[:k]
                parts.append(pd.DataFrame({"query_id": query, "vec_id": [f[0] for f in found], "score": [f[1] for f in found]}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    each = cells.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
