"""Scalar column expressions.

All of them are built from Spark's own functions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A strict integer id: optional sign, ASCII digits, nothing else.  \A and \z anchor
# the whole text (a plain $ would also accept a trailing line break).
ID_PATTERN = r"\A[+-]?[0-9]+\z"

# One comma-terminated field of a line: runs of characters that are neither comma
# nor quote, or whole quoted sections.  Possessive quantifiers keep the match linear.
CSV_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'

# Release month inside directory file names such as ndf_2026_03_p00_01.csv.
RELEASE_MONTH_PATTERN = r"^ndf_([0-9]{4})_([0-9]{2})_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_id(c: Column | str) -> Column:
    """Strict text to 64-bit id: sign and ASCII digits only; anything else is NULL.

    '0042' gives 42; ' 12', '12.0', '1e3', non-ASCII digits and overflow give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(ID_PATTERN), c.try_cast("bigint"))


def parse_number(c: Column | str) -> Column:
    """Lenient text to double by the Java floating-literal grammar, finite values only.

    Surrounding white space, exponents, hexadecimal literals and one trailing d/D/f/F
    are accepted ('45001F' is 45001.0); NaN, infinities and overflow become NULL.
    """
    d = _col(c).try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def quote_count(line: Column | str) -> Column:
    """Number of double-quote characters in a line."""
    line = _col(line)
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def csv_fields(line: Column | str) -> Column:
    """Split a line at every comma that has an even number of quotes to its right.

    Fields keep their quotes and spaces.  With an even number of quotes in the line
    this is the usual left-to-right quote state; with an odd number, one quote is
    put in front so that the same scan applies, and is removed from field one again.
    An empty line gives one empty field.
    """
    line = _col(line)
    odd = (quote_count(line) % 2) == 1
    padded = F.concat(F.when(odd, F.lit('"')).otherwise(F.lit("")), line, F.lit(","))
    fields = F.regexp_extract_all(padded, F.lit(CSV_FIELD_PATTERN), F.lit(1))
    return F.when(
        odd, F.transform(fields, lambda x, i: F.when(i == 0, F.substr(x, F.lit(2))).otherwise(x))
    ).otherwise(fields)


def unquote(c: Column | str) -> Column:
    """A field without its outer quotes, each doubled inner quote folded to one.

    Fields not wrapped in quotes are returned unchanged.
    """
    c = _col(c)
    wrapped = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    inner = F.substring(c, 2, F.greatest(F.length(c) - 2, F.lit(0)))
    return F.when(wrapped, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)


def join_fields(*cols: Column | str) -> Column:
    """Cells joined by commas, with no quoting or escaping."""
    return F.concat_ws(",", *[_col(c) for c in cols])


def map_put(m: Column, key: str, value: Column) -> Column:
    """Add or overwrite one entry of a string map."""
    return F.map_concat(F.map_filter(m, lambda k, _: k != F.lit(key)), F.create_map(F.lit(key), value))


def text_cell(c: Column | str, data_type: T.DataType) -> Column:
    """Render a cell of any type as the text a directory file would hold; NULL is ''.

    Integers print in plain decimal, doubles in Spark's shortest round-trip form and
    timestamps as 'YYYY-MM-DD HH:MM:SS' in UTC, with '.ffffff' only when the
    microseconds are not zero.
    """
    c = _col(c)
    if isinstance(data_type, T.StringType):
        text = c
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(data_type, T.TimestampType):  # without the session zone, whose clock changes would shift some hours
            c = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_micros(c).cast("decimal(18,0)") / 1_000_000)
        text = c.cast("string")
        text = F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)
    elif isinstance(data_type, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def release_month(file_name: Column | str) -> Column:
    """'YYYY-MM' from a directory file name of the form ndf_YYYY_MM_..., else NULL."""
    f = _col(file_name)
    y = F.regexp_extract(f, RELEASE_MONTH_PATTERN, 1)
    m = F.regexp_extract(f, RELEASE_MONTH_PATTERN, 2)
    return F.when(y != "", F.concat(y, F.lit("-"), m))
