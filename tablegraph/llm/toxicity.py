"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Nobody confirms that a text is harmless, so the classifier never sees a negative example.
The share of toxic text in the corpus (the prior) tells how much of the unlabelled text is
positive; subtracting that part leaves the risk on negatives, which must not fall below
zero (non-negative positive-unlabelled learning, Kiryo et al., 2017).

A text is the set of its words and their beginnings, hashed into bins; in scripts without
spaces, short runs of characters take the place of words.  Counts over the whole corpus
choose the bins that toxic examples use far more often than other text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.llm.text_hashes import mix
from tablegraph.session import cut_lineage

BINS_LOG2 = 20

#: Bins that the classifier weighs.
FEATURES = 4096

#: How far the likelihood of a bin's count must exceed that of chance, as a logarithm: of 2^20 bins, a few pass by luck.
CHANCE = 12

#: The least share of toxic texts among those that have a chosen bin.
PURITY = 0.7

#: At most about so many toxic examples are learned from, and so many unlabelled texts train the weights.
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 20_000, 60_000

LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += np.uint64(32)

#: Kinds of characters: between words, in words, and in runs that no space divides into words.
BETWEEN, IN_WORD, IN_RUN = range(3)

#: Scripts written without spaces: Thai to Myanmar, Khmer, Tai, kana, Bopomofo, Han.
UNSPACED = [(0xE00, 0x10A0), (0x1780, 0x1800), (0x1950, 0x19E0), (0x1A20, 0x1AB0), (0x3005, 0x3008), (0x3040, 0x3130), (0x31A0, 0x31C0), (0x31F0, 0x3200),
            (0x3400, 0x4DC0), (0x4E00, 0xA000), (0xA9E0, 0xAA00), (0xAA60, 0xAAE0), (0xF900, 0xFB00), (0xFF66, 0xFFA0), (0x1AFF0, 0x1B170), (0x20000, 0x40000)]

Model = tuple[np.ndarray, np.ndarray, float]


@cache
def character_kinds() -> np.ndarray:
    """The kind of each code point.  Symbols beyond ASCII, such as emoji, need no space around them either."""
    categories = np.array([category(chr(i)) for i in range(0x110000)])
    kinds = np.full(len(categories), IN_WORD, np.uint8)
    for low, high in UNSPACED:
        kinds[low:high] = IN_RUN
    kinds[categories == "So"] = IN_RUN
    kinds[np.isin(categories.astype("U1"), ["P", "Z"]) | (categories == "Cc")] = BETWEEN
    kinds[:128] = [IN_WORD if chr(i).isalnum() else BETWEEN for i in range(128)]
    return kinds


def text_bins(text: str | None) -> np.ndarray:
    """The distinct bins of a text, A-Z lower-cased.

    They stand for its words' first 4, 6 and 8 bytes, for each longer word as a whole and, where
    no spaces divide words, for every run of one to three characters.
    """
    text = text or ""
    data = LOWER[np.frombuffer(text.encode(), np.uint8)]
    parts = []
    if text.isascii():
        kinds = character_kinds()[data]
    else:
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        kinds = character_kinds()[points]
        run, inside = points, kinds == IN_RUN
        if inside.any():
            for n in range(1, 4):
                parts.append(mix(run[inside]))
                run, inside = run[:-1] << np.uint64(21) | points[n:], inside[:-1] & (kinds[n:] == IN_RUN)
        kinds = np.repeat(kinds, 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))
    edges = np.flatnonzero(np.diff(kinds == IN_WORD, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    word = np.zeros(len(starts), np.uint64)
    for i in range(8):
        inside = starts + i < ends
        word <<= np.uint64(8)
        word[inside] |= data[starts[inside] + i]
    parts += [word >> np.uint64(32), word >> np.uint64(16) << np.uint64(1), word]
    sizes = ends - starts
    if (long := sizes > 8).any():
        sizes = sizes[long]
        first = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(first, sizes)
        letters = data[np.repeat(starts[long], sizes) + place]
        parts.append(np.add.reduceat(mix(place.astype(np.uint64) << np.uint64(8) | letters), first))
    return np.unique((np.concatenate(parts) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BINS_LOG2)).astype(np.int64))


def bin_counts(texts: DataFrame, name: str) -> DataFrame:
    """bin and, under ``name``, how many texts have it; the bin -1 counts all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(1 << BINS_LOG2, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                counts[text_bins(text.as_py())] += 1
            total += batch.num_rows
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1).astype(np.int32)), pa.array(np.append(counts[used], total))], ["bin", "n"])

    return texts.mapInArrow(run, "bin int, n long").groupBy("bin").agg(F.sum("n").alias(name))


def chosen_bins(toxic: DataFrame, corpus: DataFrame, prior: float) -> np.ndarray:
    """The bins most typical of toxic texts, by counts over all of both; at most FEATURES.

    A bin counts as typical if, by the prior, at least PURITY of the texts that have it are toxic.
    """
    counts = cut_lineage(bin_counts(corpus, "n").join(bin_counts(toxic, "hits"), "bin"), "bin_counts")
    total = counts.where("bin = -1").first()
    if not total or not total.hits:
        return np.zeros(0, np.int64)
    expected = F.col("n") * (total.hits / total.n)
    gain = F.col("hits") * F.log(F.col("hits") / expected) - (F.col("hits") - expected)
    best = counts.where((F.col("bin") >= 0) & (F.col("hits") > 2 * expected) & (expected * PURITY <= F.col("hits") * prior)).select("bin", gain.alias("gain")).where(
        F.col("gain") > CHANCE).orderBy(F.desc("gain"), "bin").limit(FEATURES)
    return np.array(sorted(r.bin for r in best.collect()), np.int64)


def used_features(texts: DataFrame, bins: np.ndarray) -> list[np.ndarray]:
    """For each text of a bounded sample, which of the chosen bins it has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.flatnonzero(np.isin(bins, text_bins(t.as_py()), assume_unique=True)).astype("<i2").tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["used"])

    return [np.frombuffer(r.used, "<i2") for r in texts.mapInArrow(run, "used binary").collect()]


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], features: int, prior: float, steps: int = 1000, rate: float = 0.1, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk of a logistic model, by Adam."""

    def flat(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate([*texts, np.zeros(0, np.int16)]).astype(np.int64)

    sides = [(len(t), *flat(t)) for t in (toxic, unlabelled)]
    w = np.zeros(features + 1)
    w[-1] = np.log(prior / (1 - prior))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        (p, u) = [1 / (1 + np.exp(-np.clip(np.bincount(doc, w[bins], n) + w[-1], -30, 30))) for n, doc, bins in sides]
        loss_as_negative = [np.mean(-np.log1p(-np.minimum(x, 1 - 1e-12))) for x in (p, u)]
        # Derivatives by each text's logit: log loss as positive is p - 1, as negative p.
        if loss_as_negative[1] - prior * loss_as_negative[0] >= 0:
            parts = prior * (p - 1) - prior * p, u
        else:  # the estimate has fallen below zero, which only overfitting does: go back up
            parts = prior * p, -u
        gradient = decay * w
        gradient[-1] = 0
        for (n, doc, bins), part in zip(sides, parts):
            gradient += np.append(np.bincount(bins, part[doc], features), part.sum()) / n
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def sample(rows: DataFrame, most: int) -> DataFrame:
    """All rows, or about ``most`` of them, always the same, chosen by a hash of ``id``."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < round(share * 1_000_000))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> Model:
    """Learn from documents whose label is 1 and from all documents as unlabelled text.

    Labels of 0 serve only to estimate the prior.  Without any toxic example every text scores 0.
    """
    counts = labels.agg(F.count(label_column).alias("n"), F.coalesce(F.sum((F.col(label_column) == 1).cast("long")), F.lit(0)).alias("toxic")).first()
    # The ids of the examples are few by this bound, so they go to the documents and no text is shuffled.
    known = sample(labels.where(F.col(label_column) == 1).select(F.col(id_column).alias("id")).distinct(), TOXIC_SAMPLE)
    confirmed = F.broadcast(known.withColumnRenamed("id", "_id"))
    toxic = cut_lineage(docs.join(confirmed, docs[id_column] == confirmed["_id"]).select(docs[text_column].alias("text")), "toxic_texts")
    corpus = docs.select(docs[text_column].alias("text"), docs[id_column].alias("id"))
    prior = min(max(counts.toxic / max(1, counts.n), 1e-4), 0.9)
    bins = chosen_bins(toxic, corpus.select("text"), prior)
    if not len(bins):
        return bins, np.zeros(0), -30.0

    weights, bias = fit(used_features(toxic, bins), used_features(sample(corpus, UNLABELLED_SAMPLE).select("text"), bins), len(bins), prior)
    return bins, weights, bias


def score(text: Column, model: Model) -> Column:
    """The probability that a text is toxic; null and empty texts have one too."""
    bins, weights, bias = model
    table = np.zeros(1 << BINS_LOG2)
    table[bins] = weights

    @F.pandas_udf("double")
    def scores(texts):
        return texts.map(lambda t: float(1 / (1 + np.exp(-np.clip(table[text_bins(t)].sum() + bias, -30, 30)))))

    return scores(F.coalesce(text, F.lit("")))
