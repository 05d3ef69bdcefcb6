"""Markets, drift and identities on small rows, where the results can be worked out by hand."""

import random

import pytest

from tablegraph.plans.identities import link_rows
from tablegraph.plans.markets import concentration
from tablegraph.plans.provider_schema import ALL_COLUMNS
from tablegraph.plans.releases import column_drift


def test_concentration_of_a_small_market(spark):
    rows = [("OH", "", "a", 1), ("OH", "", "a", 1), ("OH", "", "a", 2), ("OH", "X", "b", 2), ("TX", "X", "c", 3)]
    members = spark.createDataFrame(rows, "state string, field string, practice string, member long")
    got = {(r["state"], r["field"]): tuple(r)[2:] for r in concentration(members, ("state", "field")).collect()}
    assert got == {
        ("OH", ""): (2, 1, 1.0, 10_000), ("OH", "X"): (1, 1, 1.0, 10_000), ("TX", "X"): (1, 1, 1.0, 10_000),
        ("OH", None): (2, 2, pytest.approx(2 / 3), pytest.approx(10_000 * 5 / 9)), ("TX", None): (1, 1, 1.0, 10_000),
        (None, ""): (2, 1, 1.0, 10_000), (None, "X"): (2, 2, 0.5, 5_000), (None, None): (3, 3, 0.5, pytest.approx(3_750)),
    }
    assert concentration(members.limit(0), ("state", "field")).count() == 0


def test_drift_of_a_changed_and_an_unchanged_column(spark):
    def row(month, zip_code):
        return [month, *("0123" if c == "city" else zip_code if c == "zip_code" else "" for c in ALL_COLUMNS)]

    rows = [row("1", z) for z in ("01", "01", "02", "")] + [row("2", z) for z in ("1", "02")]
    table = spark.createDataFrame(rows, ["release_month", *ALL_COLUMNS])
    got = {r["column_name"]: tuple(r)[2:] for r in column_drift(table, {"1": 4, "2": 2}).collect()}
    assert len(got) == len(ALL_COLUMNS)
    assert got["zip_code"] == (0.75, 0.5, 0.75, 0.0, 0.25)
    assert got["city"] == (0.0, 0.0, 0.0, 0.0, 0.0)
    assert got["state"] == (0.0, 0.0, 0.0, 1.0, 1.0)
    assert column_drift(table, {"1": 4}).count() == 0


def test_rows_meet_through_any_identifier_of_the_same_column(spark):
    """Made-up identifiers."""
    one, two, three = "0000000001", "0000000002", "0000000003"
    rows = [
        (two, one, ""), (f" {one} ", one, "I0000000000009"), ("12", "", "I0000000000009"),  # one provider
        (three, "", ""), ("", three, ""), ("", "", "I0000000000003"), ("", "", "0000000000003"), (None, None, None), (three, "", ""),
    ]
    got = {tuple(r)[:3]: (r["provider_id"], r["rows"]) for r in link_rows(spark.createDataFrame(rows, "npi string, pac_id string, enrollment_id string")).collect()}
    assert got == {
        **{r: (f"npi:{one}", 1) for r in rows[:3]}, rows[3]: (f"npi:{three}", 2),
        rows[4]: (f"pac_id:{three}", 1), rows[5]: ("enrollment_id:I0000000000003", 1),
    }


def test_a_long_chain_of_shared_identifiers_is_one_provider(spark):
    chain = [(f"{k:010}", f"{k + d:010}", "") for k in range(100, 200) for d in (0, 1)]
    random.Random(2).shuffle(chain)
    linked = link_rows(spark.createDataFrame(chain, "npi string, pac_id string, enrollment_id string"))
    assert {r["provider_id"] for r in linked.collect()} == {"npi:0000000100"}
