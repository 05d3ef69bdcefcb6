"""Graph algorithms on small invented graphs and against brute force on the test tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from tablegraph.operators import graph, pagerank
from tablegraph.operators.components import connected_components
from tablegraph.plans import providers
from tablegraph.plans.provider_schema import GROUP_PRACTICE


def pairs_graph(spark, rows):
    df = spark.createDataFrame(rows, "l bigint, r bigint")
    return graph.pair_graph(df, "l", "r")


CASES = [
    ("pair", [(1, 10)], {1: 0.994487, 10: 0.994487}),
    ("star", [(1, 10), (2, 10), (3, 10)], {10: 1.903418, 1: 0.689302, 2: 0.689302, 3: 0.689302}),
    ("parallel", [(1, 10), (1, 10), (2, 10)], {10: 1.447305, 1: 0.970139, 2: 0.560070}),
    ("both sides", [(1, 2), (2, 3)], {2: 1.448684, 1: 0.765691, 3: 0.765691}),
    ("self loop", [(7, 7)], {7: 0.994487}),
]


@pytest.mark.parametrize("name, rows, ranks", CASES)
def test_small_page_rank(spark, name, rows, ranks):
    got = {r.id: r.page_rank for r in pagerank.page_rank(pairs_graph(spark, rows)).collect()}
    assert set(got) == set(ranks)
    for k, v in ranks.items():
        assert got[k] == pytest.approx(v, abs=1e-6), name


def test_empty_graph(spark):
    g = pairs_graph(spark, [])
    assert pagerank.page_rank(g).count() == 0
    assert connected_components(g).count() == 0


def test_salted_hub_gives_same_ranks(spark):
    rows = [(i, 1000) for i in range(1, 60)] + [(i, 2000) for i in range(30, 50)]
    g = pairs_graph(spark, rows)
    plain = {r.id: r.page_rank for r in pagerank.page_rank(g).collect()}
    salted = {r.id: r.page_rank for r in pagerank.page_rank(g, edges_per_task=4).collect()}
    assert plain.keys() == salted.keys()
    for k in plain:
        assert salted[k] == pytest.approx(plain[k], abs=1e-12)


def test_long_chain_gets_one_label(spark):
    n = 1200
    order = np.random.default_rng(7).permutation(n) + 5
    rows = [(int(order[i]), int(order[i + 1])) for i in range(n - 1)]
    labels = connected_components(pairs_graph(spark, rows))
    assert labels.select("cluster_id").distinct().collect()[0][0] == 5
    assert labels.count() == n


def _numpy_delta_rank(ids, edges, tol=0.001, reset=0.15):
    index = {v: i for i, v in enumerate(ids)}
    src = np.array([index[s] for s, _, _ in edges], dtype=np.int64)
    dst = np.array([index[d] for _, d, _ in edges], dtype=np.int64)
    m = np.array([c for _, _, c in edges], dtype=float)
    deg = np.zeros(len(ids))
    np.add.at(deg, src, m)
    delta = np.full(len(ids), reset)
    rank = delta.copy()
    while True:
        send = np.where(delta > tol, delta, 0.0)
        if not send.any():
            break
        nxt = np.zeros(len(ids))
        np.add.at(nxt, dst, (1 - reset) * send[src] * m / deg[src])
        delta = nxt
        rank += delta
    return dict(zip(ids, rank))


def _union_find(ids, edges):
    parent = {v: v for v in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d, _ in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in ids}


@pytest.fixture(scope="module")
def group_graph(spark):
    g = providers.graph_of(spark, data_dir("sf0.01"), GROUP_PRACTICE)
    ids = [r.id for r in g.vertices.collect()]
    edges = [(r.src, r.dst, r.m) for r in graph.edge_weights(g.edges).collect()]
    return g, ids, edges


def test_page_rank_matches_brute_force(group_graph):
    g, ids, edges = group_graph
    expected = _numpy_delta_rank(ids, edges)
    got = {r.id: r.page_rank for r in pagerank.page_rank(g).collect()}
    assert got.keys() == expected.keys()
    worst = max(abs(got[k] - expected[k]) for k in got)
    assert worst < 1e-9
    assert min(got.values()) >= 0.15 - 1e-12
    assert sum(got.values()) <= len(got)


def test_converged_page_rank_solves_the_system(spark, group_graph):
    g, ids, edges = group_graph
    got = {r.id: r.page_rank for r in providers.group_practice_page_rank_converged(spark, data_dir("sf0.01")).collect()}
    index = {v: i for i, v in enumerate(ids)}
    r = np.array([got[v] for v in ids])
    deg = np.zeros(len(ids))
    for s, _, m in edges:
        deg[index[s]] += m
    flow = np.zeros(len(ids))
    for s, d, m in edges:
        flow[index[d]] += r[index[s]] * m / deg[index[s]]
    residual = np.abs(r - (0.15 + 0.85 * flow)) / r
    assert residual.max() < 1e-4
    isolated = int((deg == 0).sum())
    assert r.sum() == pytest.approx(len(ids) - 0.85 * isolated, rel=1e-5)


def test_rounds_of_a_large_graph_are_computed_once(spark, monkeypatch):
    g = pairs_graph(spark, [(1, 10), (2, 10), (3, 10), (3, 11)])
    expected = {r.id: r.page_rank for r in pagerank.page_rank(g, tol=0.05).collect()}
    starts = []
    step = pagerank._step
    monkeypatch.setattr(pagerank, "SMALL_GRAPH", 1)
    monkeypatch.setattr(pagerank, "_step", lambda current, *a: starts.append(current._jdf.queryExecution().optimizedPlan().toString()) or step(current, *a))
    got = {r.id: r.page_rank for r in pagerank.page_rank(g, tol=0.05).collect()}
    assert got == pytest.approx(expected, abs=1e-12)
    assert len(starts) > 3
    assert not any("Join" in plan for plan in starts)  # each starts from the stored round before


def test_stationary_ranks_take_few_rounds_and_solve_the_system(spark, monkeypatch):
    rounds = []
    received = pagerank._received
    monkeypatch.setattr(pagerank, "_received", lambda *a: rounds.append(1) or received(*a))
    rows = [(i, 1000 + i % 7) for i in range(60)] + [(i, 1003) for i in range(0, 60, 5)] + [(7, 7), (2000, None)]
    got = {r.id: r.page_rank for r in pagerank.stationary_page_rank(pairs_graph(spark, rows)).collect()}
    ids = sorted({v for row in rows for v in row if v is not None})
    index = {v: i for i, v in enumerate(ids)}
    links = np.zeros((len(ids), len(ids)))
    for a, b in rows:
        if b is not None:
            links[index[b], index[a]] += 1
            links[index[a], index[b]] += 1
    expected = np.linalg.solve(np.eye(len(ids)) - 0.85 * links / np.maximum(links.sum(0), 1), np.full(len(ids), 0.15))
    assert [got[v] for v in ids] == pytest.approx(list(expected), abs=1e-8)
    assert len(rounds) < 50  # the plain update takes more than 100


def test_components_match_union_find(group_graph):
    g, ids, edges = group_graph
    expected = _union_find(ids, edges)
    got = {r.id: r.cluster_id for r in connected_components(g).collect()}
    assert got == expected


def test_normalized_ranks_sum_to_vertex_count(spark):
    ranks = providers.page_rank_normalized(spark, data_dir("sf0.001"))
    n, total = ranks.agg(F.count("*"), F.sum("page_rank")).first()
    assert total == pytest.approx(n, rel=1e-6)
