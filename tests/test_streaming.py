"""Streaming jobs: split landing, stop and resume, late copies; results equal the batch jobs."""

import os

import pyarrow.parquet as pq
import pytest

from compare import data_dir, diff
from tablegraph.plans import directory_lines
from tablegraph.streaming import lines_stream as ls


def land_in_parts(src: str, folder: str, parts: int, order_by: str = "line_id") -> list[str]:
    """Split the line table into arrival-ordered files; returns their names in order."""
    table = pq.read_table(src).sort_by(order_by)
    n = table.num_rows
    names = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        name = f"provider_lines_part{i:02d}.parquet"
        pq.write_table(chunk, f"{folder}/{name}")
        names.append(name)
    return names


@pytest.fixture()
def landing(scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    return folder


def test_clean_stream_resumes_without_loss_or_repeat(spark, landing, scratch):
    src = f"{data_dir('sf0.001')}/provider_lines.parquet"
    table = pq.read_table(src).sort_by("line_id")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{landing}/provider_lines_a.parquet")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    ls.stream_clean(spark, landing, out, ckpt, files_per_batch=1).awaitTermination()
    first = spark.read.parquet(out).count()
    pq.write_table(table.slice(half), f"{landing}/provider_lines_b.parquet")
    # The same lines land again later, as re-sent copies.
    pq.write_table(table.slice(0, half), f"{landing}/provider_lines_c.parquet")
    ls.stream_clean(spark, landing, out, ckpt, files_per_batch=1).awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    expected = [tuple(r) for r in directory_lines.provider_lines_clean(spark, data_dir("sf0.001")).collect()]
    assert first > 0
    assert len(got) == len(set(got))
    assert not diff(got, expected)


def test_dedup_keeps_first_landed_copy_even_if_it_arrives_last(spark, landing, scratch):
    src = f"{data_dir('sf0.001')}/provider_lines.parquet"
    # Land the latest-landed lines first, so earlier copies arrive after later ones.
    table = pq.read_table(src).sort_by([("landed_at", "descending")])
    n = table.num_rows
    for i in range(3):
        pq.write_table(table.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3), f"{landing}/provider_lines_{i}.parquet")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    ls.stream_dedup(spark, landing, out, ckpt, files_per_batch=1).awaitTermination()
    got = {(r.file_name, r.line_no, r.line): (r.line_id, r.landed_at) for r in
           ls.read_keyed(spark, out, ls.DEDUP_SCHEMA).collect()}
    rows = pq.read_table(src).to_pylist()
    best = {}
    for r in rows:
        key = (r["file_name"], r["line_no"], r["line"])
        rank = (r["landed_at"] is None, r["landed_at"] or 0, r["line_id"])
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r["line_id"])
    assert {k: v[0] for k, v in got.items()} == {k: v[1] for k, v in best.items()}


def test_file_audit_stream_equals_batch(spark, landing, scratch):
    land_in_parts(f"{data_dir('sf0.001')}/provider_lines.parquet", landing, 4)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    ls.stream_file_audit(spark, landing, out, ckpt, files_per_batch=1).awaitTermination()
    got = [tuple(r) for r in ls.read_keyed(spark, out, ls.AUDIT_SCHEMA).collect()]
    expected = [tuple(r) for r in directory_lines.csv_file_audit(spark, data_dir("sf0.001")).collect()]
    assert not diff(got, expected)


def test_profile_and_group_stream_equal_batch(spark, landing, scratch):
    from tablegraph.plans import providers
    from tablegraph.operators import profile
    from tablegraph.plans.provider_schema import KEPT_COLUMNS

    land_in_parts(f"{data_dir('sf0.001')}/provider_lines.parquet", landing, 3)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    ls.stream_profile(spark, landing, out, ckpt, files_per_batch=1).awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(f"{out}/profile").collect()]
    rows = directory_lines.provider_lines_clean(spark, data_dir("sf0.001"))
    expected = [tuple(r) for r in profile.profile(rows, providers.TOP_VALUES, KEPT_COLUMNS).collect()]
    assert not diff(got, expected)
    assert spark.read.text(f"{out}/column_stats_json").count() == 1



JOBS = {
    "clean": (ls.stream_clean, lambda spark, out: spark.read.parquet(out)),
    "profile": (ls.stream_profile, lambda spark, out: spark.read.parquet(f"{out}/profile")),
    "file_audit": (ls.stream_file_audit, lambda spark, out: ls.read_keyed(spark, out, ls.AUDIT_SCHEMA)),
    "dedup": (ls.stream_dedup, lambda spark, out: ls.read_keyed(spark, out, ls.DEDUP_SCHEMA)),
    "group_members": (ls.stream_group_members, lambda spark, out: ls.read_keyed(spark, out, ls.GROUP_SCHEMA)),
}


@pytest.mark.parametrize("name", ["file_audit", "group_members", "profile"])
def test_state_stores_of_a_stream_follow_the_cores(spark, landing, scratch, name):
    land_in_parts(f"{data_dir('sf0.001')}/provider_lines.parquet", landing, 1)
    key, most = "spark.sql.shuffle.partitions", ls.STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    before = spark.conf.get(key)
    spark.conf.set(key, most + 5)
    try:
        JOBS[name][0](spark, landing, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
        assert spark.conf.get(key) == str(most + 5)
    finally:
        spark.conf.set(key, before)
    for step in os.listdir(f"{scratch}/ckpt/state"):
        assert len([p for p in os.listdir(f"{scratch}/ckpt/state/{step}") if p.isdigit()]) == most


def test_upsert_touches_only_the_buckets_of_its_keys(spark, scratch):
    table = ls.KeyedTable(f"{scratch}/table", ["k"], buckets=8)

    def files_of():
        return {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(table.path) for f in fs if f.startswith("part-")}

    table.upsert(spark.createDataFrame([(k, 0) for k in range(50)], "k long, v long"), 0)
    before = files_of()
    for _ in range(2):  # a batch that runs again changes nothing
        table.upsert(spark.createDataFrame([(7, 1), (99, 1)], "k long, v long"), 1)
        assert {r["k"]: r["v"] for r in table.read(spark, "k long, v long").collect()} == {k: int(k in (7, 99)) for k in [*range(50), 99]}
    assert len(before.keys() & files_of().keys()) >= len(before) - 2
    assert table.read(spark, "k long, v long").count() == 51


def test_upsert_stopped_while_it_replaces_buckets_is_finished(spark, scratch):
    table = ls.KeyedTable(f"{scratch}/table", ["k"], buckets=1)
    spark.createDataFrame([(1, 0, 0), (2, 5, 0)], "k long, v long, bucket int").write.parquet(f"{table.path}_merged/batch={3:012d}")  # as left behind
    table.upsert(spark.createDataFrame([(2, 5)], "k long, v long"), 3)
    assert sorted(map(tuple, table.read(spark, "k long, v long").collect())) == [(1, 0), (2, 5)]
