"""Queries derived from the provider graphs, checked against brute force on collected data."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from tablegraph.functions import parse_number
from tablegraph.plans import providers
from tablegraph.plans.provider_schema import GROUP_PRACTICE, HOSPITAL


def _union_find(ids, pairs):
    parent = {v: v for v in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in pairs:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in ids}


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def brute(spark, folder):
    out = {}
    for name, spec in (("group_practice", GROUP_PRACTICE), ("hospital", HOSPITAL)):
        g = providers.graph_of(spark, folder, spec)
        verts = {r.id: (r.label, r.properties) for r in g.vertices.collect()}
        edges = [(r.src, r.dst, r.edge_count) for r in g.edges.collect()]
        labels = _union_find(verts, [(s, d) for s, d, _ in edges])
        out[name] = (verts, edges, labels, spec)
    return out


def test_hospital_components_match_union_find(spark, folder, brute):
    _, _, labels, _ = brute["hospital"]
    got = {r.id: r.cluster_id for r in providers.hospital_components(spark, folder).collect()}
    assert got == labels


def test_graph_summary(spark, folder, brute):
    rows = {r.graph: r for r in providers.graph_summary(spark, folder).collect()}
    for name, (verts, edges, labels, spec) in brute.items():
        r = rows[name]
        linked = {s for s, _, _ in edges}
        sizes = Counter(labels.values())
        assert r.vertices == len(verts)
        assert r.left_vertices == sum(1 for lab, _ in verts.values() if lab == spec.left_id)
        assert r.right_vertices == sum(1 for lab, _ in verts.values() if lab == spec.right_id)
        assert r.directed_edges == sum(c for _, _, c in edges)
        assert r.self_loops == sum(c for s, d, c in edges if s == d)
        assert r.isolated == len(set(verts) - linked)
        assert r.components == len(sizes)
        assert r.largest_component == max(sizes.values())


def test_component_size_queries(spark, folder, brute):
    _, _, labels, _ = brute["group_practice"]
    sizes = Counter(labels.values())
    got = {r.cluster_id: r.cluster_size for r in providers.component_sizes(spark, folder).collect()}
    assert got == dict(sizes)
    ranked = sorted(sizes.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    top = [(r.position, r.cluster_id, r.cluster_size) for r in providers.top_components(spark, folder).collect()]
    assert sorted(top) == [(i + 1, c, n) for i, (c, n) in enumerate(ranked)]
    members = providers.top_component_members(spark, folder).collect()
    assert len(members) == sum(n for _, n in ranked)
    assert all(labels[m.id] == m.cluster_id for m in members)
    hist = {r.cluster_size: (r.components, r.vertices) for r in providers.component_size_histogram(spark, folder).collect()}
    assert hist == {s: (c, s * c) for s, c in Counter(sizes.values()).items()}


def _profile(values, k=10):
    counts = Counter(values)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [v for v, _ in ranked], [c for _, c in ranked], len(counts)


def test_component_profiles_all(spark, folder, brute):
    verts, _, labels, _ = brute["group_practice"]
    cells = defaultdict(list)
    for vid, (_, props) in verts.items():
        entries = dict(props)
        entries["vertex_id"] = str(vid)
        for key, value in entries.items():
            cells[(labels[vid], key)].append(value)
    sizes = Counter(labels.values())
    got = providers.component_profiles_all(spark, folder).collect()
    assert len(got) == len(cells)
    numbers = {}
    for r in got:
        top_values, top_counts, distinct = _profile(cells[(r.cluster_id, r.property)])
        assert r.cluster_size == sizes[r.cluster_id]
        assert (r.top_values, r.top_counts, r.distinct_count) == (top_values, top_counts, distinct)
        numbers[(r.cluster_id, r.property)] = r.mean
    # Means agree with Spark's own number rule applied to each cell.
    key = next(k for k in numbers if k[1] == "vertex_id")
    ids = [float(v) for v in cells[key]]
    assert numbers[key] == pytest.approx(sum(ids) / len(ids))


def test_degrees_sum_to_edges(spark, folder, brute):
    _, edges, _, _ = brute["group_practice"]
    deg = providers.group_practice_degrees(spark, folder)
    total, most = deg.agg(F.sum("edges"), F.max(F.col("neighbours") - F.col("edges"))).first()
    assert total == sum(c for _, _, c in edges)
    assert most <= 0


def test_page_rank_report_rows(spark, folder, brute):
    verts, _, _, _ = brute["group_practice"]
    rows = providers.group_practice_page_rank_report(spark, folder).collect()
    top = providers.top_ranked_vertices(spark, folder).collect()
    assert sorted({(r.position, r.id) for r in rows}) == sorted((t.position, t.id) for t in top)
    for r in rows:
        assert verts[r.id][1][r.property] == r.value
    means = spark.createDataFrame([(r.value,) for r in rows], "v string").select(
        F.coalesce(parse_number("v"), F.lit(0.0))).collect()
    assert [m[0] for m in means] == [r.mean for r in rows]


def test_group_practice_churn_between_releases(spark, scratch):
    """Made-up releases, one month apart or more: a group that loses everyone, a move, a repeated row and an id without its zero."""
    rows = [("2025-08", "1", "042", "MD"), ("2025-08", "2", "042", "MD"), ("2025-08", "3", "7", None), ("2025-08", "4", "7", "NP"),
            ("2025-11", "1", "42", "MD"), ("2025-11", "1", "42", "MD"), ("2025-11", "3", "42", ""), ("2025-12", "2", "7", "DO")]
    named = spark.createDataFrame(rows, "release_month string, npi string, group_pac_id string, credential string")
    named.selectExpr("*", "'' AS primary_specialty").write.parquet(f"{scratch}/provider_releases.parquet")
    got = providers.group_practice_churn(spark, scratch).collect()
    assert sorted(map(tuple, got)) == [("2025-11", 7, 0, 0, 1), ("2025-11", 42, 2, 1, 1), ("2025-12", 7, 1, 1, 0), ("2025-12", 42, 0, 0, 2)]
