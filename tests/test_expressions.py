import math

import pytest
from pyspark.sql import functions as F

from tablegraph.functions import csv_fields, join_fields, map_put, parse_id, parse_number, text_cell, unquote


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


@pytest.mark.parametrize(
    "line, fields",
    [
        ("a,,", ["a", "", ""]),
        ('a,"b, c",d', ["a", '"b, c"', "d"]),
        ('a,"",d', ["a", '""', "d"]),
        ('a,"p ""q"" r",d', ["a", '"p ""q"" r"', "d"]),
        ('a,b"c,d', ['a,b"c', "d"]),
        ("", [""]),
        ('"', ['"']),
        (' x , y ', [" x ", " y "]),
    ],
)
def test_csv_fields(spark, line, fields):
    assert _one(spark, csv_fields("v"), [line]) == [fields]


def _rule_split(line: str) -> list[str]:
    """Brute force: a comma separates when an even number of quotes lies to its right."""
    out, cur = [], ""
    for i, ch in enumerate(line):
        if ch == "," and line[i + 1:].count('"') % 2 == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    return out


def test_csv_fields_matches_rule_exhaustively(spark):
    import itertools

    lines = ["".join(p) for n in range(0, 7) for p in itertools.product('a,"', repeat=n)]
    got = _one(spark, csv_fields("v"), lines)
    for line, fields in zip(lines, got):
        assert fields == _rule_split(line), line
        assert ",".join(fields) == line


def test_parse_id(spark):
    values = ["12", "+12", "012", "0042", " 12", "12 ", "12.0", "1e3", "-7", "9223372036854775807",
              "9223372036854775808", "", "X", "N/A", "١٢", None]
    expected = [12, 12, 12, 42, None, None, None, None, -7, 9223372036854775807, None, None, None, None, None, None]
    assert _one(spark, parse_id("v"), values) == expected


def test_parse_number(spark):
    values = ["12", "+12", " 12 ", "12.0", "1e3", "05E123", "45001F", "0x1p3", "NaN", "nan", "Infinity",
              "inf", "1e999", "9223372036854775808", "", '"12"', "19 88", "1988.0", "12d", ".5"]
    expected = [12.0, 12.0, 12.0, 12.0, 1000.0, 5e123, 45001.0, 8.0, None, None, None,
                None, None, 2.0 ** 63, None, None, None, 1988.0, 12.0, 0.5]
    got = _one(spark, parse_number("v"), values)
    for g, e in zip(got, expected):
        assert (g is None and e is None) or math.isclose(g, e)


def test_join_fields(spark):
    df = spark.createDataFrame([("a", "b, c", "")], "x string, y string, z string")
    assert df.select(join_fields("x", "y", "z")).first()[0] == "a,b, c,"


def test_text_cell_timestamps_and_numbers(spark):
    import datetime

    df = spark.createDataFrame(
        [(datetime.datetime(2025, 1, 2, 3, 4, 5), 7, 1.5), (datetime.datetime(2025, 1, 2, 3, 4, 5, 20000), None, None)],
        "t timestamp, i int, d double",
    )
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = df.select(*[text_cell(c, types[c]).alias(c) for c in df.columns]).collect()
    assert rows[0] == ("2025-01-02 03:04:05", "7", "1.5")
    assert rows[1] == ("2025-01-02 03:04:05.020000", "", "")


def test_unquote(spark):
    values = ['"a, b"', '"p ""q"" r"', '""', "plain", '"', 'x"y"']
    assert _one(spark, unquote("v"), values) == ["a, b", 'p "q" r', "", "plain", '"', 'x"y"']


def test_map_put(spark):
    df = spark.createDataFrame([({"a": "1", "b": "2"},)], "m map<string,string>")
    got = df.select(map_put(F.col("m"), "b", F.lit("9")).alias("m")).first()["m"]
    assert got == {"a": "1", "b": "9"}


def test_text_cell_renders_utc_whatever_the_session_zone(spark):
    import datetime

    from pyspark.sql import types as T

    df = spark.createDataFrame([(datetime.datetime(2025, 6, 1, 12, 0, 0, tzinfo=datetime.timezone.utc),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(text_cell("t", T.TimestampType())).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == "2025-06-01 12:00:00"


def test_timestamp_text_in_an_hour_that_a_clock_change_skips(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT timestamp_seconds(1741487400) AS t")
        assert df.select(text_cell("t", df.schema["t"].dataType)).first()[0] == "2025-03-09 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
