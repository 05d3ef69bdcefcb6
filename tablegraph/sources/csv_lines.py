"""Raw comma-separated lines as landed in a table: split, validate, load, audit.

A line table has at least ``line_id``, ``file_name``, ``line_no`` and ``line``.  The
splitting rule is that of ``csv_fields``: quotes are honoured but kept, and one line
is one record.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.functions import csv_fields, unquote


@dataclass(frozen=True)
class Header:
    """The validated header line: its exact text and its column names in order."""

    text: str
    names: tuple[str, ...]

    @property
    def width(self) -> int:
        return len(self.names)


def scan(lines: DataFrame) -> DataFrame:
    """One row per line: line_id, field_count and the fields in order."""
    fields = csv_fields("line")
    return lines.select("line_id", F.size(fields).cast("int").alias("field_count"), fields.alias("fields"))


def read_header(lines: DataFrame, expected: Sequence[str] | None = None) -> Header:
    """Read and check the header, the text of line 1 of the files.

    All files must share it.  Split like a row, its names must be non-empty and
    unique and, when ``expected`` is given, equal to it in order.
    """
    rows = (
        lines.where(F.col("line_no") == 1)
        .select("line", csv_fields("line").alias("fields"))
        .distinct()
        .limit(2)
        .collect()
    )
    if not rows:
        raise ValueError("no header line: no line has line_no 1")
    if len(rows) > 1:
        raise ValueError("the files do not share one header line")
    text, names = rows[0]["line"], tuple(rows[0]["fields"])
    empty = [i + 1 for i, n in enumerate(names) if n == ""]
    if empty:
        raise ValueError(f"header has empty names at positions {empty}")
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"header repeats names {repeated}")
    if expected is not None and names != tuple(expected):
        missing = [n for n in expected if n not in names]
        extra = [n for n in names if n not in expected]
        raise ValueError(f"header does not match: missing {missing}, unexpected {extra}")
    return Header(text, names)


def drop_header_rows(lines: DataFrame, header: Header) -> DataFrame:
    """Lines whose text is not exactly the header, wherever the header appears."""
    return lines.where(F.col("line") != F.lit(header.text))


def ragged_lines(lines: DataFrame, header: Header) -> DataFrame:
    """Non-header lines that do not split into the header's number of fields."""
    return (
        drop_header_rows(lines, header)
        .select("line_id", "file_name", "line_no", F.size(csv_fields("line")).cast("int").alias("field_count"), "line")
        .where(F.col("field_count") != header.width)
    )


def load(
    lines: DataFrame, header: Header, columns: Sequence[str], keep: Sequence[str] = ("line_id",), unquote_fields: bool = False
) -> DataFrame:
    """Parse lines into named string columns, dropping header and ragged lines.

    ``columns`` names the fields in header order.  Columns of ``keep`` from the line
    table come first.  No output cell is NULL.  Fields keep their quotes unless
    ``unquote_fields`` is set.
    """
    if len(columns) != header.width:
        raise ValueError("need one column name per header field")
    parsed = drop_header_rows(lines, header).select(*keep, csv_fields("line").alias("_fields"))
    parsed = parsed.where(F.size("_fields") == header.width)
    cell = (lambda i: unquote(F.get("_fields", i))) if unquote_fields else (lambda i: F.get("_fields", i))
    return parsed.select(*keep, *[cell(i).alias(name) for i, name in enumerate(columns)])


def file_audit(lines: DataFrame, header: Header) -> DataFrame:
    """Per file: lines by kind (header, ragged, data), re-sent copies, landing times.

    Copies share (line_no, line); the split runs once per distinct line, after a
    first aggregation that the map side already combines.
    """
    per_line = lines.groupBy("file_name", "line_no", "line").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    kind = (
        F.when(F.col("line") == F.lit(header.text), F.lit("header"))
        .when(F.size(csv_fields("line")) != header.width, F.lit("ragged"))
        .otherwise(F.lit("data"))
    )
    per_line = per_line.withColumn("kind", kind)

    def lines_of(k: str):
        return F.sum(F.when(F.col("kind") == k, F.col("copies")).otherwise(F.lit(0))).cast("bigint")

    return per_line.groupBy("file_name").agg(
        F.sum("copies").cast("bigint").alias("lines"),
        lines_of("header").alias("header_lines"),
        lines_of("ragged").alias("ragged_lines"),
        lines_of("data").alias("data_lines"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("resent_lines"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
    )
