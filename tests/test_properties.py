"""Property tests on small invented tables and graphs, against pure-Python brute force."""

from collections import Counter

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablegraph.operators import graph, pagerank, profile
from tablegraph.operators.components import connected_components

# Made-up cell texts: empty, spaced, numeric-looking, non-ASCII and quoted values.
CELLS = st.sampled_from(["", " ", "1", "01", "1.0", " 1", "1e3", "45001F", "NaN", "md", "MD", "é", "١", '"x"', "a,b", "zz"])
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(CELLS, CELLS), min_size=1, max_size=40), st.integers(1, 5))
def test_profile_is_exact_and_independent_of_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "a string, b string").repartition(parts)
    got = {r.column_name: r for r in profile.profile(df, 3).collect()}
    for i, name in enumerate(("a", "b")):
        counts = Counter(r[i] for r in rows)
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:3]
        assert got[name].top_values == [v for v, _ in ranked]
        assert got[name].top_counts == [c for _, c in ranked]
        assert got[name].distinct_count == len(counts)
        counts_sorted = got[name].top_counts
        assert counts_sorted == sorted(counts_sorted, reverse=True)


EDGES = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=0, max_size=25)


def _uf(ids, pairs):
    parent = {v: v for v in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in ids}


@SETTINGS
@given(EDGES, st.lists(st.integers(0, 12), max_size=4))
def test_components_equal_union_find(spark, pairs, lonely):
    rows = [(a, b) for a, b in pairs] + [(v, None) for v in lonely]
    g = graph.pair_graph(spark.createDataFrame(rows, "l bigint, r bigint"), "l", "r")
    ids = {a for a, _ in rows} | {b for _, b in rows if b is not None}
    got = {r.id: r.cluster_id for r in connected_components(g).collect()}
    assert got == _uf(ids, pairs)
    assert all(c <= v for v, c in got.items())


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=1, max_size=20))
def test_page_rank_equals_recurrence(spark, pairs):
    g = graph.pair_graph(spark.createDataFrame(pairs, "l bigint, r bigint"), "l", "r")
    ids = sorted({x for p in pairs for x in p})
    index = {v: i for i, v in enumerate(ids)}
    m = np.zeros((len(ids), len(ids)))
    for a, b in pairs:
        m[index[a], index[b]] += 1
        m[index[b], index[a]] += 1
    deg = m.sum(axis=1)
    delta = np.full(len(ids), 0.15)
    rank = delta.copy()
    while (delta > 0.001).any():
        send = np.where(delta > 0.001, delta, 0.0)
        delta = 0.85 * ((send / np.where(deg > 0, deg, 1))[:, None] * m).sum(axis=0)
        rank += delta
    got = {r.id: r.page_rank for r in pagerank.page_rank(g).collect()}
    for v in ids:
        assert abs(got[v] - rank[index[v]]) < 1e-9
        assert got[v] >= 0.15 - 1e-12
