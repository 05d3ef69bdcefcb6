"""Row rules, projection and whole-row deduplication."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Read NULL string cells as ''."""
    cols = set(columns or df.columns)
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) if c in cols else F.col(f"`{c}`") for c in df.columns])


def allow_values(c: Column | str, allowed: Iterable[str]) -> Column:
    """True when the cell is empty or equals one of the allowed texts exactly."""
    c = _col(c)
    return (c == F.lit("")) | c.isin(list(allowed))


def deny_substrings(c: Column | str, words: Iterable[str]) -> Column:
    """True when the cell is empty or contains none of the words (case-sensitive)."""
    c = _col(c)
    hit = F.lit(False)
    for w in words:
        hit = hit | c.contains(w)
    return (c == F.lit("")) | ~hit


def equal_rows_together(df: DataFrame) -> DataFrame:
    """The same rows, shuffled so that equal ones lie in one partition.

    A grouping by all columns then needs no further shuffle.  Without this step each task first
    gathers the distinct rows of everything it reads, which grows with the files; here
    a task holds the rows of one partition.
    """
    return df.repartition(*[F.col(f"`{c}`") for c in df.columns])


def clean(df: DataFrame, predicate: Column, columns: Sequence[str], shuffle: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Keep rows passing the predicate, project to ``columns``, drop repeated rows.

    Filtering before the projection lets the rule read columns that are not kept;
    one distinct after the projection gives the same rows as deduplicating before
    and after, with a single shuffle.  A step that needs the rows in other partitions gives
    its own ``shuffle``, by some or all of ``columns``, which then is the only one.
    """
    kept = df.where(predicate).select(*[F.col(f"`{c}`") for c in columns])
    return (shuffle(kept) if shuffle else kept).distinct()
