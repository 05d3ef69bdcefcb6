"""Sample documents so that their tokens follow target shares of sources, languages and topics.

Token counts are summed over cells, one for each combination of source, language and topic.
Iterative proportional fitting (raking) scales the cells until every marginal has its target
share.  A document is then drawn with the probability of its cell, and as many are drawn as
the targets allow: a corpus that meets them is kept whole.

Only categories that the targets name have cells of their own; all others of a dimension are
pooled and take the share that is left.  The number of cells is thus set by the targets and
not by the data.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.llm.text_hashes import word_hashes
from tablegraph.llm.workers import unused_name

Targets = Mapping[str, Mapping[str, float]]

OTHER = "(other)"

#: Parts of the vocabulary that stand for topics.
TOPICS = 8


def text_profile(texts: pd.Series) -> pd.DataFrame:
    """How many words a text has, and its topic: the part of the vocabulary most of its different words are from.

    A null or empty text has no words and the pooled topic.
    """
    tokens, topics = [], []
    for words in word_hashes(pa.array(texts, pa.string(), from_pandas=True)):
        tokens.append(len(words))
        parts = np.bincount((np.unique(words) >> np.uint64(61)).astype(np.int64), minlength=TOPICS)
        topics.append(f"topic{parts.argmax()}" if len(words) else OTHER)
    return pd.DataFrame({"tokens": tokens, "topic": topics})


def rake(counts: np.ndarray, shares: list[np.ndarray], tolerance: float = 1e-9) -> np.ndarray:
    """Scale a table of counts until each axis sums to its shares; the total becomes 1.

    A category without counts can't be reached, and the others of its axis take its share.
    The scaling ends when a round changes no marginal by more than ``tolerance``, or when
    empty cells keep the marginals from agreeing and it makes no more progress.
    """
    table, before = counts / counts.sum(), np.inf
    while True:
        change = 0.0
        for axis, share in enumerate(shares):
            now = table.sum(axis=tuple(k for k in range(table.ndim) if k != axis))
            goal = np.where(now > 0, share, 0.0)
            goal = goal / goal.sum() if goal.sum() else now
            change = max(change, float(np.abs(now - goal).max()))
            factor = np.divide(goal, now, out=np.zeros_like(now), where=now > 0)
            table = table * factor.reshape([-1 if k == axis else 1 for k in range(table.ndim)])
        if change < tolerance or change > before * (1 - 1e-6):
            return table
        before = change


def scale_whole(chance: np.ndarray, counts: np.ndarray, goals: np.ndarray) -> np.ndarray:
    """For each row, the factor on ``chance`` with which the row keeps its goal of ``counts``, no cell more than once."""
    order = np.argsort(-chance, axis=1)
    u, c = (np.take_along_axis(x, order, axis=1) for x in (chance, counts))
    whole, part = np.cumsum(c, axis=1) - c, np.cumsum((c * u)[:, ::-1], axis=1)[:, ::-1]
    factor = np.divide(goals[:, None] - whole, part, out=np.zeros_like(u), where=part > 0)
    fits = (part > 0) & (u * factor <= 1)
    least = np.where(c * u > 0, u, np.inf).min(axis=1)
    return np.where(fits.any(axis=1), factor[np.arange(len(u)), fits.argmax(axis=1)], 1 / least)


def keep_probabilities(counts: np.ndarray, raked: np.ndarray, share: float = 1.0) -> np.ndarray:
    """For each cell, the probability that gives the largest sample with the marginals of ``raked``, up to ``share`` of all tokens.

    No document is drawn twice.  Where a cell would need more than it has, it is kept whole and
    other cells of its categories make up for it.
    """
    counts = counts / counts.sum()
    start = np.divide(raked, counts, out=np.zeros_like(raked), where=counts > 0)
    rows = [lambda x, k=k: np.moveaxis(x, k, 0).reshape(x.shape[k], -1) for k in range(counts.ndim)]
    goals = [row(raked).sum(axis=1) for row in rows]

    def sample(size: float) -> np.ndarray | None:
        chance, before = size * start, np.inf
        while True:
            kept = counts * np.minimum(1, chance)
            change = max(float(np.abs(row(kept).sum(axis=1) - size * goal).max()) for row, goal in zip(rows, goals))
            if change < 1e-5 * size:
                return np.minimum(1, chance)
            if change > before * (1 - 1e-3):
                return None
            before = change
            for k, (row, goal) in enumerate(zip(rows, goals)):
                chance = chance * scale_whole(row(chance), row(counts), size * goal).reshape([-1 if j == k else 1 for j in range(counts.ndim)])

    low = min(share, 1 / start.max())
    high = min([share, *(float((row(counts).sum(axis=1)[goal > 0] / goal[goal > 0]).min()) for row, goal in zip(rows, goals))])
    best, size = low * start, high
    while high - low > 1e-4 * high:
        found = sample(size)
        low, high, best = (low, size, best) if found is None else (size, high, found)
        size = (low + high) / 2
    return best


def pooled(column: Column, named: Mapping[str, float]) -> Column:
    return F.when(column.isin(*named), column).otherwise(F.lit(OTHER))


def sampling_probability(docs: DataFrame, targets: Targets, tokens: str, share: float = 1.0) -> Column:
    """The probability with which each row of ``docs`` is drawn.

    ``targets`` maps columns of ``docs`` to shares of tokens by category; null counts as an
    unnamed category.  Rows of cells without tokens are never drawn.
    """
    names = [[*named, OTHER] for named in targets.values()]
    cells = docs.groupBy(*[pooled(F.col(c), named).alias(f"d{k}") for k, (c, named) in enumerate(targets.items())]).agg(F.sum(tokens).alias("tokens"))
    counts = np.zeros([len(x) for x in names])
    for *cell, n in cells.collect():
        counts[tuple(x.index(c) for x, c in zip(names, cell))] = n or 0
    if not counts.sum():
        return F.lit(0.0)
    shares = [np.array([*named.values(), max(0.0, 1 - sum(named.values()))]) for named in targets.values()]
    chance = keep_probabilities(counts, rake(counts, shares), share)
    by_cell = F.create_map(*[F.lit(x) for k in np.ndindex(*counts.shape) for x in ("|".join(n[i] for n, i in zip(names, k)), float(chance[k]))])
    return by_cell[F.concat_ws("|", *[pooled(F.col(c), named) for c, named in targets.items()])]


def drawn(probability: Column, *identity: Column | str, seed: int = 0) -> Column:
    """True with the given probability, always alike for a row with the same identity."""
    return F.pmod(F.xxhash64(*identity, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40) < probability


def mix(docs: DataFrame, targets: Targets, share: float = 1.0, text_column: str = "text") -> DataFrame:
    """``docs`` with the columns mix_tokens, mix_topic, mix_probability and mix_drawn.

    ``targets`` names columns of ``docs`` or ``mix_topic``.  The sample is as large as the targets
    allow, up to ``share`` of all tokens.  Rows that repeat all their values
    are drawn or left together.  Columns of ``docs`` that have these four names already are replaced.
    """
    docs = docs.drop("mix_tokens", "mix_topic", "mix_probability", "mix_drawn")
    profile = F.pandas_udf(text_profile, "tokens long, topic string")
    found = unused_name(docs, "profile")
    known = docs.withColumn(found, profile(text_column)).select(
        *[docs[c] for c in docs.columns], F.col(f"{found}.tokens").alias("mix_tokens"), F.col(f"{found}.topic").alias("mix_topic"))
    known = known.withColumn("mix_probability", sampling_probability(known, targets, "mix_tokens", share))
    return known.withColumn("mix_drawn", drawn(F.col("mix_probability"), *docs.columns))
