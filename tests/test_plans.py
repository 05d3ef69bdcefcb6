"""Physical plans: no Python evaluation, pruned scans, bounded top-k, bucketed edges."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from tablegraph.operators import pagerank, profile
from tablegraph.plans import providers
from tablegraph.plans.provider_schema import ALL_COLUMNS, GROUP_PRACTICE, KEPT_COLUMNS


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_plan_is_jvm_only_with_partial_top_k(spark):
    df = providers.raw_column_profile(spark, data_dir("sf0.001"))
    text = plan_text(df)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text
    assert "WindowGroupLimit" in text or "RankLimit" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scan_reads_only_needed_columns(spark):
    df = providers.parse_id_column(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<npi:string>" in text


@pytest.mark.parametrize("job", [providers.distinct_rows, providers.duplicate_row_report])
def test_whole_rows_are_shuffled_before_they_are_compared(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert text.count("Exchange") == 1
    above, below = text.split("Exchange")
    assert "HashAggregate" in above and "Aggregate" not in below


def test_grouped_profile_shuffles_value_counts_once(spark):
    df = providers.profile_by_group_practice(spark, data_dir("sf0.001"))
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    assert sum("Exchange hashpartitioning(group_pac_id" in line and "value#" in line and "Reused" not in line for line in final.splitlines()) == 1


def test_profile_of_whole_groups_shuffles_nothing(spark):
    rows = spark.createDataFrame([("a", "1", "x"), ("a", "2", None), ("b", "1", "x")], "g string, v string, w string")
    text = plan_text(profile.profile_whole_groups(profile.groups_together(rows, "g").distinct(), 10, ["v", "w"], "g"))
    assert text.count("Exchange") == 1


def test_groups_in_order_lie_in_few_partitions(spark):
    rows = [("large", str(n)) for n in range(4000)] + [(g, str(n % 40)) for g in (None, "", "a", "z") for n in range(100)]
    df = profile.groups_in_order(spark.createDataFrame(rows, "g string, v string").repartition(5), "g", ["v"])
    placed = [(r.g, r.v, r.part) for r in df.withColumn("part", F.spark_partition_id()).collect()]
    assert sorted((g or "-", v) for g, v, _ in placed) == sorted((g or "-", v) for g, v in rows)
    assert len({(g, v) for g, v, _ in placed}) == len(set(placed))  # equal rows lie together
    parts = {g: len({p for h, _, p in placed if h == g}) for g, _ in rows}
    assert parts.pop("large") > 8 and max(parts.values()) <= 2


def test_state_profile_compares_rows_by_state(spark):
    text = plan_text(providers.profile_by_state(spark, data_dir("sf0.001")))
    assert "Exchange rangepartitioning(state" in text and "Exchange hashpartitioning(npi" not in text


def test_profile_of_small_and_large_practices(spark, scratch):
    """Practices profiled apart, in one shuffle or spread out, give what one profile of all rows gives."""
    practices = [None, "", "0042", "42", *["large"] * 40, *map(str, range(60))]
    rows = [
        {"npi": str(n % 30), "group_pac_id": g, "city": f"c{n % 13}", "state": None if n % 3 else "NY", "graduation_year": "1e3" if n % 2 else "x"}
        for n, g in enumerate(practices * 2)]
    rows += rows[:70]  # repeated rows count once
    columns = [F.col(c) if c in rows[0] else F.lit(None).cast("string").alias(c) for c in ALL_COLUMNS]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in rows[0])).select(*columns).write.parquet(f"{scratch}/provider_records.parquet")
    large = profile.large_groups(providers.records(spark, scratch), "group_pac_id")
    assert "large" in large and "42" not in large
    expected = profile.profile(providers.cleaned(spark, scratch), 10, [c for c in KEPT_COLUMNS if c != "group_pac_id"], ["group_pac_id"])
    got = providers.profile_by_group_practice(spark, scratch)
    assert got.columns == expected.columns
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_page_rank_round_shuffles_only_the_sender(spark):
    g = providers.graph_of(spark, data_dir("sf0.001"), GROUP_PRACTICE)
    edges, salts = pagerank.salted_edges(g, table="edges_of_plan_test")
    first = salts.select("id", "salts", F.lit(0.15).alias("delta"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(pagerank._step(first, edges, 0.001, 0.15))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Bucketed: true" in text
    # One exchange for the sender side and one for the received sums.
    assert text.count("Exchange hashpartitioning") == 2
