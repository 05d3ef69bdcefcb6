"""Approximate overviews hold their error bounds against exact counts."""

import pyarrow.parquet as pq
import pytest

from compare import data_dir
from tablegraph.plans import providers
from tablegraph.plans.provider_schema import ALL_COLUMNS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table(request, data_root):
    folder = data_dir(request.param) if request.param != "odd" else f"{data_root}/odd"
    rows = pq.read_table(f"{folder}/provider_records.parquet").to_pylist()
    return folder, rows


def test_approx_distinct_bounds(spark, table):
    folder, rows = table
    got = {r.column_name: r.approx_distinct for r in providers.column_distinct_count_approx(spark, folder).collect()}
    assert set(got) == set(ALL_COLUMNS)
    for c in ALL_COLUMNS:
        exact = len({(r[c] if r[c] is not None else "") for r in rows})
        if exact <= 1000:
            assert got[c] == exact, c
        else:
            assert abs(got[c] - exact) <= 0.05 * exact, c


def test_heavy_hitter_bounds(spark, table):
    folder, rows = table
    n = len(rows)
    got = {(r.column_name, r.value): r.approx_count for r in providers.column_top_values_approx(spark, folder).collect()}
    for c in ALL_COLUMNS:
        counts = {}
        for r in rows:
            v = r[c] if r[c] is not None else ""
            counts[v] = counts.get(v, 0) + 1
        for v, k in counts.items():
            if k > 0.01 * n:
                assert (c, v) in got, (c, v)
            if k < 0.005 * n:
                assert (c, v) not in got, (c, v)
            if (c, v) in got:
                assert abs(got[(c, v)] - k) <= 0.001 * n
