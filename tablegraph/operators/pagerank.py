"""PageRank by delta propagation, as a loop of DataFrame joins and aggregates.

Every vertex starts with delta 0.15.  In each round the vertices whose delta
exceeds the tolerance send ``(1 - reset) * delta * m(u, v) / deg(u)`` along their
edges; what a vertex receives is its next delta.  A vertex's rank is the sum of
all its deltas, and the loop ends when no delta exceeds the tolerance.  This is
the run-until-convergence variant of Pregel-style PageRank; it is not rescaled
unless asked.

Scale: the weighted edge table is built once, hash-partitioned on (src, salt) and
checkpointed, so each round shuffles only the small sending side.  A vertex whose
out-edges exceed ``edges_per_task`` has them spread over several salt buckets and
sends one copy of its delta to each, so a hub's edges never sit in one task.
Each round is written once to the shared checkpoint folder.

``stationary_page_rank`` finds the fixed point instead, over the same edge table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.operators.graph import Graph, edge_weights
from tablegraph.session import cut_lineage, scratch_path


def salted_edges(
    g: Graph,
    edges_per_task: int = 1_000_000,
    partitions: int | None = None,
    edges_per_bucket: int = 1_000_000,
    table: str | None = None,
):
    """(edges, vertex salts): weighted edges bucketed on (src, salt) and salts per vertex.

    The bucket count follows the number of distinct edges (about ``edges_per_bucket``
    per bucket), so small graphs run in few
    tasks and large ones spread over the cluster.  The edges are stored as the catalog
    table ``table``, which the caller drops after use.
    """
    w = cut_lineage(edge_weights(g.edges), "page_rank_weights")
    out = cut_lineage(w.groupBy("src").agg(F.sum("m").alias("deg"), F.count(F.lit(1)).alias("fanout")), "page_rank_degrees")
    if partitions is None:
        total = out.agg(F.sum("fanout")).first()[0] or 0
        partitions = max(1, -(-total // edges_per_bucket))
    n = partitions
    out = out.withColumn(
        "salts",
        F.greatest(F.lit(1), F.ceil(F.col("fanout") / F.lit(edges_per_task))).cast("int"),
    )
    salts = g.vertices.select("id").join(out.select(F.col("src").alias("id"), "salts"), "id", "left").select(
        "id", F.coalesce("salts", F.lit(1)).alias("salts"))
    salts = cut_lineage(salts)
    dst_salts = salts.select(F.col("id").alias("dst"), F.col("salts").alias("dst_salts"))
    e = w.join(out, "src").join(dst_salts, "dst").select(
        "src",
        F.pmod(F.xxhash64("dst"), F.col("salts")).cast("int").alias("salt"),
        "dst",
        "dst_salts",
        (F.col("m") / F.col("deg")).alias("w"),
    )
    return bucketed(e, n, ["src", "salt"], table or edge_table_name()), salts


def edge_table_name() -> str:
    return f"page_rank_edges_{uuid.uuid4().hex}"


def bucketed(df: DataFrame, buckets: int, keys: list[str], table: str) -> DataFrame:
    """Store ``df`` as the catalog table ``table``, bucketed on ``keys``, and read it back.

    A bucketed table reports its hash partitioning to the planner, so a join on
    ``keys`` shuffles only the other side, round after round.
    """
    spark = df.sparkSession
    df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).option("path", scratch_path(spark, "page_rank_edges")).saveAsTable(table)
    return spark.table(table)


def _received(current: DataFrame, edges: DataFrame, value: str) -> DataFrame:
    """What the ``value`` of every vertex of ``current`` brings to its neighbours: id, salts, received."""
    # The senders are the small side; hashing them spares sorting all edges in every round.
    sender = current.select(
        F.col("id").alias("src"),
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
        F.col(value).alias("sent"),
    ).hint("shuffle_hash")
    return sender.join(edges, ["src", "salt"]).select(
        F.col("dst").alias("id"), F.col("dst_salts").alias("salts"), (F.col("sent") * F.col("w")).alias("received"))


def _step(current: DataFrame, edges: DataFrame, tol: float, reset: float) -> DataFrame:
    """Deltas received from the vertices of ``current`` whose delta exceeds ``tol``."""
    received = _received(current.where(F.col("delta") > tol), edges, "delta")
    return received.groupBy("id", "salts").agg((F.lit(1.0 - reset) * F.sum("received")).alias("delta"))


def _path_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


#: Up to this many vertices, starting a job costs more than computing a round again.
SMALL_GRAPH = 100_000


def propagate(first: DataFrame, edges: DataFrame, tol: float, reset: float) -> DataFrame:
    """Run the delta recurrence from ``first`` (id, salts, delta); return id, page_rank.

    Deltas are written to the shared checkpoint folder, partitioned by round and
    by whether they still exceed the tolerance, and each job starts from the active
    part of the last written round.  A job computes one round, so that none is computed
    twice; only on a small graph does it compute four.  The loop ends when the last round
    has no active part; the ranks are the sums over all rounds.
    """
    spark = first.sparkSession
    base = scratch_path(spark, "page_rank")
    flag = (F.col("delta") > tol).alias("active")
    rounds_per_job = 4 if first.count() <= SMALL_GRAPH else 1

    def write(frames: list[tuple[int, DataFrame]]) -> None:
        parts = [f.select("id", "salts", "delta", F.lit(r).alias("round"), flag) for r, f in frames]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        union.write.mode("append").partitionBy("round", "active").parquet(base)

    write([(0, first)])
    last = 0
    while _path_exists(spark, f"{base}/round={last}/active=true"):
        current = spark.read.schema(first.schema).parquet(f"{base}/round={last}/active=true")
        frames = []
        for j in range(1, rounds_per_job + 1):
            current = _step(current, edges, tol, reset)
            frames.append((last + j, current))
        write(frames)
        last += rounds_per_job
    deltas = spark.read.parquet(base)
    return deltas.groupBy("id").agg(F.sum("delta").alias("page_rank"))


def solve(first: DataFrame, edges: DataFrame, tol: float, reset: float) -> DataFrame:
    """The fixed point of the ranks, from a first guess ``first`` (id, salts, rank); return id, page_rank.

    Edges lead both ways, so the eigenvalues of the propagation are real and at most
    ``1 - reset`` in size, and Chebyshev's iteration applies: it steps beyond the plain
    update by a factor ``w``, which needs about a quarter of the plain update's rounds.
    The loop ends when no rank changes by more than ``tol``, or by that share of a rank above 1,
    since the sums of a large rank are no more exact than that.
    """
    spark = first.sparkSession
    base = scratch_path(spark, "stationary_page_rank")
    current, last, w = first.withColumn("past", F.lit(0.0)), 0, 1.0
    while True:
        own = current.select("id", "salts", (w * reset + (1.0 - w) * F.col("past")).alias("rank"), F.col("rank").alias("past"))
        received = _received(current, edges, "rank").select("id", "salts", (w * (1.0 - reset) * F.col("received")).alias("rank"), F.lit(0.0).alias("past"))
        path = f"{base}/round={last}"
        own.unionByName(received).groupBy("id", "salts").agg(F.sum("rank").alias("rank"), F.sum("past").alias("past")).write.parquet(path)
        current = spark.read.parquet(path)
        if current.where(F.abs(F.col("rank") - F.col("past")) > tol * F.greatest(F.lit(1.0), "rank")).isEmpty():
            return current.select("id", F.col("rank").alias("page_rank"))
        w = 1.0 / (1.0 - (1.0 - reset) ** 2 * w / (4.0 if last else 2.0))
        last += 1


def page_rank(
    g: Graph,
    tol: float = 0.001,
    reset: float = 0.15,
    normalize: bool = False,
    edges_per_task: int = 1_000_000,
) -> DataFrame:
    """Ranks of every vertex: id, page_rank.

    ``normalize=True`` rescales the ranks to sum to the vertex count.
    """
    table = edge_table_name()
    try:
        edges, salts = salted_edges(g, edges_per_task, table=table)
        first = salts.select("id", "salts", F.lit(reset).alias("delta"))
        if first.isEmpty():
            return first.select("id", F.col("delta").alias("page_rank"))
        ranks = propagate(first, edges, tol, reset)
    finally:
        g.edges.sparkSession.sql(f"DROP TABLE IF EXISTS {table}")
    if normalize:
        ranks = rescale(ranks)
    return ranks


def stationary_page_rank(g: Graph, tol: float = 1e-9, reset: float = 0.15, edges_per_task: int = 1_000_000) -> DataFrame:
    """Stationary ranks of every vertex of a graph whose edges lead both ways: id, page_rank."""
    table = edge_table_name()
    try:
        edges, salts = salted_edges(g, edges_per_task, table=table)
        first = salts.select("id", "salts", F.lit(reset).alias("rank"))
        if first.isEmpty():
            return first.select("id", F.col("rank").alias("page_rank"))
        return solve(first, edges, tol, reset)
    finally:
        g.edges.sparkSession.sql(f"DROP TABLE IF EXISTS {table}")


def rescale(ranks: DataFrame) -> DataFrame:
    """Ranks times N / S, so that they sum to the vertex count N."""
    row = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum("page_rank").alias("s")).first()
    if not row["n"]:
        return ranks
    return ranks.select("id", (F.col("page_rank") * F.lit(float(row["n"]) / float(row["s"]))).alias("page_rank"))
