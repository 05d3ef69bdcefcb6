"""Tables that take in one release after another: the same result as all at once, however often a release comes."""

import os
import random
from collections import defaultdict

import pytest

from tablegraph.operators.component_updates import ComponentLog
from tablegraph.operators.history import History
from tablegraph.plans import physicians, releases
from tablegraph.plans.registry import match_affiliations, shared_members
from tablegraph.session import checkpoint_root

MONTHS = ["2025-08", "2025-09", "2025-11", "2026 Jan/ü", "2026-02"]


def listed_rows(seed: int):
    """Made-up rows, each listed in random releases; none in the third, and one row in every other."""
    draw = random.Random(seed)
    rows = [("always", "x", m) for m in MONTHS if m != MONTHS[2]]
    for k in range(30):
        rows += [(f"row{k}", draw.choice("xy"), m) for m in MONTHS if m != MONTHS[2] and draw.random() < 0.5]
    return rows + rows[:9]


def expected_runs(rows, months):
    held = defaultdict(set)
    for a, b, m in rows:
        held[a, b].add(months.index(m))
    out = set()
    for row, at in held.items():
        for p in at:
            if p - 1 not in at:
                end = p
                while end + 1 in at:
                    end += 1
                out.add((*row, months[p], months[end], end == len(months) - 1))
    return out


def contents(frame):
    rows = [tuple(r) for r in frame.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def working_folders(spark):
    root = os.path.join(checkpoint_root(spark), "tablegraph")
    return {os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs} if os.path.isdir(root) else set()


def test_history_taken_in_one_by_one_equals_all_at_once(spark, scratch):
    rows = listed_rows(1)
    table = spark.createDataFrame(rows, "a string, b string, release_month string")
    whole, grown = (History(f"{scratch}/{name}", ("a", "b")) for name in ("whole", "grown"))
    whole.store(table, MONTHS)
    assert contents(whole.read(spark)) == expected_runs(rows, MONTHS)
    before = working_folders(spark)
    for k, month in enumerate(MONTHS):
        part = table.where(table["release_month"] == month)
        for _ in range(2):  # the second time changes nothing
            grown.add(part, month)
            assert contents(grown.read(spark)) == expected_runs([r for r in rows if r[2] <= month], MONTHS[: k + 1])
    assert grown.releases(spark) == whole.releases(spark) == MONTHS
    grown.add(table.limit(0), MONTHS[1])  # taken in long ago
    assert contents(grown.read(spark)) == expected_runs(rows, MONTHS)
    with pytest.raises(ValueError):
        grown.add(table, "2025-10")
    with pytest.raises(FileExistsError):
        whole.store(table, MONTHS)
    assert working_folders(spark) == before


def test_history_stopped_between_its_two_writes_is_mended(spark, scratch):
    table = spark.createDataFrame([("stays", "1"), ("stays", "2"), ("goes", "1"), ("comes", "2")], "a string, release_month string")
    history = History(f"{scratch}/history", ("a",))
    history.add(table.where("release_month = '1'"), "1")
    old = history._ending(spark, ["1"]).toPandas()
    history.add(table.where("release_month = '2'"), "2")
    done = contents(history.read(spark))
    spark.createDataFrame(old, history.schema).write.mode("overwrite").parquet(f"{history.path}/until=r1")  # as if the second write was lost
    history.add(table.where("release_month = '2'"), "2")
    assert contents(history.read(spark)) == done == {("stays", "1", "2", True), ("goes", "1", "1", False), ("comes", "2", "2", True)}


def smallest_reachable(links):
    label = {x: x for link in links for x in link if x is not None}
    while True:
        moved = False
        for a, b in links:
            if a is not None and b is not None and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                moved = True
        if not moved:
            return label


def test_components_stay_current_as_links_arrive(spark, scratch):
    draw = random.Random(7)
    log, links = ComponentLog(f"{scratch}/log"), []
    for step in ("1", "2", "3", "4"):
        new = [(draw.randrange(60), draw.randrange(60)) for _ in range(12)] + [(draw.randrange(90), None), (None, draw.randrange(90))]
        links += new
        frame = spark.createDataFrame(new + new[:3], "a bigint, b bigint")
        log.add(frame, step)
        once = contents(log.read(spark))
        log.add(frame, step)
        assert contents(log.read(spark)) == once
        assert {r["id"]: r["cluster_id"] for r in log.labels(spark).collect()} == smallest_reachable(links)
    changes = sorted(log.read(spark).collect(), key=lambda r: (r["id"], r["step"]))
    for earlier, later in zip(changes, changes[1:]):
        if earlier["id"] == later["id"]:
            assert later["previous_cluster_id"] == earlier["cluster_id"] > later["cluster_id"]
        else:
            assert later["previous_cluster_id"] is None


def test_jobs_store_their_tables_where_the_caller_says(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    for job in (releases.provider_history, releases.group_practice_component_updates, physicians.physician_directory):
        rows = job(spark, folder, f"{scratch}/{job.__name__}").count()
        assert spark.read.parquet(f"{scratch}/{job.__name__}").count() == rows > 0


def test_affiliations_link_to_the_nearest_hospital_of_their_name(spark):
    hospitals = spark.createDataFrame([("0001", "North "), ("0002", "NORTH"), ("0100", "north"), ("0300", "  "), ("0400", "East"), ("0400", "East")],
                                      "ccn string, hospital_name string")
    pairs = spark.createDataFrame([
        ("0001", "anything", 5), ("001", " north", 1), ("0x02", "North", 2), ("9", "north", 3), ("", "   ", 4), ("04", "east", 6), ("", "West", 7)],
        "ccn string, lbn string, pairs bigint")
    got = {(r["ccn"], r["lbn"]): (r["pairs"], r["method"], r["registry_ccn"]) for r in match_affiliations(pairs, hospitals).collect()}
    assert got == {
        ("0001", "anything"): (5, "id", "0001"), ("001", " north"): (1, "name", "0001"),
        ("0x02", "North"): (2, "name", "0002"), ("9", "north"): (3, "ambiguous", None), ("", "   "): (4, "none", None),
        ("04", "east"): (6, "name", "0400"), ("", "West"): (7, "none", None),
    }


def test_shared_members_equal_a_count_over_all_pairs(spark):
    draw = random.Random(3)
    rows = [(m, f"g{draw.randrange(12)}") for m in range(60) for _ in range(draw.randrange(1, 6))]
    got = {(r["a"], r["b"]): (r["shared"], r["overlap"]) for r in shared_members(spark.createDataFrame(rows + rows[:20], "member int, group_key string")).collect()}
    members = defaultdict(set)
    for m, g in rows:
        members[g].add(m)
    pairs = {(a, b): members[a] & members[b] for a in members for b in members if a < b}
    assert got == {k: (len(v), len(v) / len(members[k[0]] | members[k[1]])) for k, v in pairs.items() if v}
