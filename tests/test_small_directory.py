"""The small invented directory file, end to end, with values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from fixtures import HEADER, small_line_table
from tablegraph.operators import graph, pagerank, profile, reports
from tablegraph.operators.components import connected_components
from tablegraph.plans.provider_schema import ALL_COLUMNS, GROUP_PRACTICE, HOSPITAL, KEPT_COLUMNS, SOURCE_NAMES
from tablegraph.plans.providers import clean_rows, physician_rule
from tablegraph.sources import csv_lines


@pytest.fixture(scope="module")
def lines(spark):
    return small_line_table(spark)


@pytest.fixture(scope="module")
def cleaned(lines):
    header = csv_lines.read_header(lines, SOURCE_NAMES)
    return clean_rows(csv_lines.load(lines, header, ALL_COLUMNS, keep=())).cache()


def test_scan_and_rule_counts(lines, cleaned):
    header = csv_lines.read_header(lines, SOURCE_NAMES)
    loaded = csv_lines.load(lines, header, ALL_COLUMNS, keep=())
    assert loaded.count() == 13
    assert loaded.where(physician_rule()).count() == 10
    assert cleaned.count() == 8
    kept = {r.npi for r in cleaned.collect()}
    assert kept == {"1001", "1002", "1003", "1004", "1007", "X"}


def test_header_validation(spark, lines):
    bad = spark.createDataFrame([(1, "f.csv", 1, None, HEADER.replace("City", "NPI"))], lines.schema)
    with pytest.raises(ValueError, match="repeats"):
        csv_lines.read_header(bad, SOURCE_NAMES)
    empty = spark.createDataFrame([(1, "f.csv", 1, None, HEADER + ",")], lines.schema)
    with pytest.raises(ValueError, match="empty"):
        csv_lines.read_header(empty, SOURCE_NAMES)


def test_ragged_lines(lines):
    header = csv_lines.read_header(lines)
    ragged = csv_lines.ragged_lines(lines, header).collect()
    assert sorted(r.field_count for r in ragged) == [3, 32]


def test_profile_k3(cleaned):
    rows = {r.column_name: r for r in profile.profile(cleaned, 3, KEPT_COLUMNS).collect()}
    assert len(rows) == 24
    npi = rows["npi"]
    assert npi.top_values == ["1001", "1002", "1003"] and npi.top_counts == [2, 2, 1]
    assert npi.distinct_count == 6 and npi.mean == pytest.approx(1002.857143)
    spec = rows["primary_specialty"]
    assert spec.top_values == ["CARDIOLOGY", "NEUROLOGY", ""] and spec.top_counts == [4, 2, 1]
    grp = rows["group_pac_id"]
    assert grp.top_values == ["9001", "0042", ""] and grp.top_counts == [3, 2, 1]
    assert grp.distinct_count == 5 and grp.mean == pytest.approx(6441.714286)
    org = rows["organization_legal_name"]
    assert org.top_values == ['"ALPHA, INC"', "GAMMA", ""]
    city = rows["city"]
    assert city.top_values == ["AUSTIN", "BOSTON", "DALLAS"] and city.top_counts == [4, 3, 1]
    year = rows["graduation_year"]
    assert year.top_values == ["1990", "2000", ""] and year.distinct_count == 6
    assert year.mean == pytest.approx(1991.428571)
    ccn = rows["ccn_1"]
    assert ccn.top_values == ["450002", "", "450001"] and ccn.top_counts == [3, 2, 2]
    assert ccn.mean == pytest.approx(382501.5)
    assert rows["lbn_5"].top_values == [""] and rows["lbn_5"].top_counts == [8]


def test_group_graph_shape_and_maps(cleaned):
    g = graph.bipartite_graph(cleaned, GROUP_PRACTICE)
    assert g.vertices.count() == 9
    assert g.edges.agg(F.sum("edge_count")).first()[0] == 12
    maps = {r.id: r.properties for r in g.vertices.collect()}
    assert maps[42]["group_pac_id"] == "0042" and maps[42]["label"] == "group_pac_id"
    assert maps[9001]["ccn_1"] == "450001" and maps[9001]["city"] == "AUSTIN"
    assert maps[1001]["label"] == "npi" and maps[1001]["npi"] == "1001"
    h = graph.bipartite_graph(cleaned, HOSPITAL)
    assert h.vertices.count() == 7
    assert h.edges.agg(F.sum("edge_count")).first()[0] == 10


GROUP_RANKS = {42: 1.448684, 9001: 1.390233, 1002: 1.047592, 1001: 0.937798, 1003: 0.765691,
               1007: 0.765691, 9002: 0.594304, 1004: 0.15, 9003: 0.15}
HOSPITAL_RANKS = {450002: 1.447305, 1001: 0.994487, 450001: 0.994487, 1002: 0.970139,
                  1003: 0.560070, 1004: 0.15, 1007: 0.15}


@pytest.mark.parametrize("spec, expected", [(GROUP_PRACTICE, GROUP_RANKS), (HOSPITAL, HOSPITAL_RANKS)])
def test_page_rank_values(cleaned, spec, expected):
    g = graph.bipartite_graph(cleaned, spec)
    got = {r.id: r.page_rank for r in pagerank.page_rank(g).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_top_ranked_tie_break(cleaned):
    g = graph.bipartite_graph(cleaned, GROUP_PRACTICE)
    top = reports.top_ranked(pagerank.page_rank(g), 5).collect()
    assert [r.id for r in top] == [42, 9001, 1002, 1001, 1003]
    assert [r.position for r in top] == [1, 2, 3, 4, 5]


def test_components(cleaned):
    g = graph.bipartite_graph(cleaned, GROUP_PRACTICE)
    labels = {r.id: r.cluster_id for r in connected_components(g).collect()}
    assert labels == {42: 42, 1003: 42, 1007: 42, 1001: 1001, 1002: 1001, 9001: 1001, 9002: 1001,
                      1004: 1004, 9003: 9003}
    h = graph.bipartite_graph(cleaned, HOSPITAL)
    hl = {r.id: r.cluster_id for r in connected_components(h).collect()}
    assert hl[450002] == 1002 and hl[450001] == 1001 and hl[1007] == 1007


def test_component_report_counts_vertices(cleaned):
    g = graph.bipartite_graph(cleaned, GROUP_PRACTICE)
    rep = reports.component_report(connected_components(g), g.vertices, 5, 10).collect()
    first = {r.property: r for r in rep if r.position == 1}
    assert first["vertex_id"].distinct_count == 4 and first["vertex_id"].cluster_size == 4
    # Properties are counted only on the side that has them.
    assert first["city"].top_counts == [2]
    assert sum(first["label"].top_counts) == 4


def test_misspelt_graph_column_fails_at_once(cleaned):
    from dataclasses import replace

    bad = replace(GROUP_PRACTICE, right_properties=("organisation_legal_name",))
    with pytest.raises(ValueError, match="organisation_legal_name"):
        graph.bipartite_graph(cleaned, bad)


def test_empty_graph_reports(spark, cleaned):
    from tablegraph.sources import files

    empty = cleaned.limit(0)
    g = graph.bipartite_graph(empty, GROUP_PRACTICE)
    report = reports.page_rank_report(pagerank.page_rank(g), g.vertices, 5)
    assert report.count() == 0
    assert files.page_rank_json(report).first()["value"] == "{}"
    labels = connected_components(g)
    doc = files.components_json(reports.component_report(labels, g.vertices), reports.top_components(labels))
    assert doc.first()["value"] == '[{"clusters_by_size":{}}]'


def test_unquoted_load(lines):
    header = csv_lines.read_header(lines, SOURCE_NAMES)
    rows = csv_lines.load(lines, header, ALL_COLUMNS, keep=(), unquote_fields=True)
    names = {r.organization_legal_name for r in rows.collect()}
    assert "ALPHA, INC" in names and '"ALPHA, INC"' not in names
