"""The whole run: report shapes, mode check, and a stopped run followed by a rerun."""

import json

import pytest

from compare import data_dir
from tablegraph.plans import network_analysis as na
from tablegraph.plans.directory_lines import lines
from tablegraph.session import checkpoint_root
from tablegraph.sources import files


def test_bad_mode_fails_before_any_work(spark, scratch):
    with pytest.raises(ValueError, match="mode"):
        na.analyze(lines(spark, data_dir("sf0.001")), "NPI", f"{scratch}/out")
    assert not files.path_exists(spark, f"{scratch}/out")


@pytest.fixture(scope="module")
def run(spark):
    import tempfile

    out = f"{tempfile.mkdtemp(prefix='tablegraph-run-')}/out"
    na.analyze(lines(spark, data_dir("sf0.001")), "PAC_ID", out)
    return out


def _json(spark, path):
    text = "\n".join(r.value for r in spark.read.text(path).collect())
    return json.loads(text)


def test_report_shapes(spark, run):
    stats = _json(spark, f"{run}/{na.COLUMN_STATS}")
    assert len(stats) == 24
    assert set(stats["npi"]) == {"column", "top_values", "top_counts", "distinct_count", "mean"}
    ranks = _json(spark, f"{run}/{na.PAGE_RANK}")
    assert len(ranks) == 5
    ordered = [v["page_rank"] for v in ranks.values()]
    assert ordered == sorted(ordered, reverse=True)
    first_id, first = next(iter(ranks.items()))
    assert first["vertex_id"] == first_id
    assert all(p["top_counts"] == [1] for p in first["properties"].values())
    comps = _json(spark, f"{run}/{na.COMPONENTS}")
    assert list(comps[-1]) == ["clusters_by_size"]
    assert [c["cluster_id"] for c in comps[:-1]] == [int(k) for k in comps[-1]["clusters_by_size"]]
    assert all("vertex_id" in c["column_stats"] for c in comps[:-1])


def test_hospital_mode(spark):
    got = {r.output: r.entries for r in na.network_analysis_hospital(spark, data_dir("sf0.001")).collect()}
    assert got[na.COLUMN_STATS] == 24 and got[na.PAGE_RANK] == 5 and got[na.COMPONENTS] == 6


def test_stopped_run_removes_what_it_staged(spark, scratch):
    def staged():
        folder = checkpoint_root(spark) + "/tablegraph/network_analysis"
        return {path for path, _ in files.list_files(spark, folder)} if files.path_exists(spark, folder) else set()

    def stop(name):
        assert staged() - before
        raise KeyboardInterrupt

    before = staged()
    with pytest.raises(KeyboardInterrupt):
        na.analyze(lines(spark, data_dir("sf0.001")), "PAC_ID", f"{scratch}/out", on_stage=stop)
    assert staged() == before and not files.path_exists(spark, f"{scratch}/out")


def test_no_table_stays_in_the_catalog(spark, run):
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("page_rank_edges")]


def test_rerun_into_a_published_folder_is_refused(spark, run):
    with pytest.raises(FileExistsError):
        na.analyze(lines(spark, data_dir("sf0.001")), "PAC_ID", run)


def test_stopped_run_publishes_nothing_and_rerun_publishes_one(spark):
    got = {r.output: r.entries for r in na.network_analysis_restart(spark, data_dir("sf0.001")).collect()}
    assert got[na.COLUMN_STATS] == 24 and got[na.PAGE_RANK] == 5
    assert set(got) == {na.CLEANED, na.COLUMN_STATS, na.PAGE_RANK, na.COMPONENTS}


def test_clean_csv_export_round_trip(spark):
    from tablegraph.plans import providers

    folder = data_dir("sf0.001")
    lines_out = providers.clean_csv_export(spark, folder).collect()
    assert sum(r.is_header for r in lines_out) == 1
    header = next(r.line for r in lines_out if r.is_header)
    assert header.split(",")[0] == "npi" and len(header.split(",")) == 24
    body = sorted(r.line for r in lines_out if not r.is_header)
    cleaned = providers.cleaned(spark, folder).collect()
    assert body == sorted(",".join(r) for r in cleaned)
