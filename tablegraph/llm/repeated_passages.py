"""Find passages of many words that stand in more than one place of the corpus.

A sparse suffix array holds only the suffixes that start at minimisers: of every WINDOW
runs of GRAM words, the one with the smallest hash.  The choice depends on the words alone,
so copies of a passage keep the same suffixes.  Suffixes are sorted by their words and each is
compared with its neighbour, which tells how far it matches others to the right; the words
before the suffixes are sorted and compared alike, which extends the matches to the left.  The
sorted order is cut by length, so a passage that very many documents share is split as well;
what the parts have in common is then found by hashes of all runs of MINIMUM words in them.

A passage of MINIMUM words or more has a minimiser within its first WINDOW places, from
where HEAD words still match; suffixes whose first HEAD words occur once are left out before
any text moves.  The words around a suffix reach far enough to meet the match of the next
one, so overlapping matches join into the whole passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.llm.text_hashes import mix, shingles, word_hashes
from tablegraph.session import cut_lineage

MINIMUM, WINDOW, GRAM = 50, 20, 10
HEAD = MINIMUM - WINDOW

#: Suffixes of one head that a task compares in memory; larger heads are compared in parts that meet by keys.
HELD = 100_000

SUFFIX = "id long, at int, head long, right binary, left binary"


def suffix_starts(words: np.ndarray) -> np.ndarray:
    """Where the kept suffixes of a text begin; each has at least HEAD words."""
    if len(words) < MINIMUM:
        return np.zeros(0, np.int64)
    grams = shingles(words, GRAM)
    windows = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)
    starts = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return starts[starts <= len(words) - HEAD]


def heads(docs: DataFrame) -> DataFrame:
    """id and heads: a hash of the first HEAD words of each kept suffix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(w, HEAD)[suffix_starts(w)].view(np.int64) for w in word_hashes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "heads"])

    return docs.mapInArrow(run, "id long, heads array<long>")


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of a table of 32-bit words."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (4 * rows.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows, np.uint32))])


def suffixes(docs: DataFrame) -> DataFrame:
    """id, at, head, right (the words that follow the head, up to MINIMUM) and left (the WINDOW words before it, last first).

    ``docs`` has the heads that are wanted of each text.  Beyond the ends of a text stand values
    that no other row has, so no match runs over an end.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, at, head, right, left = [], [], [], [], []
            for doc_id, words, wanted in zip(batch.column(0).to_pylist(), word_hashes(batch.column(1)), batch.column(2)):
                row += 1
                starts = suffix_starts(words)
                if len(starts):
                    found = shingles(words, HEAD)[starts].view(np.int64)
                    chosen = np.isin(found, wanted.values.to_numpy())
                    starts, found = starts[chosen], found[chosen]
                    before, after = (mix(np.full(WINDOW, 2 * row + k, np.uint64)) for k in (0, 1))
                    around = np.lib.stride_tricks.sliding_window_view((np.concatenate([before, words, after]) >> np.uint64(32)).astype(np.uint32), WINDOW)
                    ids.append(np.full(len(starts), doc_id, np.int64))
                    at.append(starts.astype(np.int32))
                    head.append(found)
                    right.append(around[starts + WINDOW + HEAD])
                    left.append(around[starts][:, ::-1])
            if ids:
                columns = [*(pa.array(np.concatenate(c)) for c in (ids, at, head)), *(_binary(np.concatenate(c)) for c in (right, left))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "at", "head", "right", "left"])

    return docs.mapInArrow(run, SUFFIX)


def run_keys(head: np.ndarray, right: np.ndarray, left: np.ndarray) -> Iterator[np.ndarray]:
    """For each k up to WINDOW, a hash of the MINIMUM words that begin k words before each suffix."""

    def prefixes(words: np.ndarray) -> list[np.ndarray]:
        out = [np.zeros(len(words), np.uint64)]
        for k in range(WINDOW):
            out.append(mix(out[-1] + words[:, k] + np.uint64(1)))
        return out

    after, before = prefixes(right), prefixes(left)
    for k in range(WINDOW + 1):
        yield mix(mix(head.view(np.uint64) + after[WINDOW - k]) + before[k])


def common_words(ordered: np.ndarray) -> np.ndarray:
    """How many words each row of a sorted table has in common with the row before it, from the first on."""
    differ = np.ones((len(ordered), ordered.shape[1] + 1), bool)
    differ[1:, :-1] = ordered[1:] != ordered[:-1]
    return differ.argmax(axis=1)


def compare(rows: pa.RecordBatch, unfinished: np.ndarray) -> pa.RecordBatch:
    """id, first and end of the words around each suffix that others in ``rows`` share, if MINIMUM or more.

    ``rows`` are in suffix order, so those that share some words to the right follow each other,
    and a neighbour with fewer in common ends them.  The same holds for the words to the left
    in their own order.  Suffixes that stand together in both orders share a whole run.
    A run holds the whole head, so the runs of one suffix overlap and make one passage.  Where
    ``unfinished`` says that a head has suffixes elsewhere, each different run follows with its key.
    """
    ids, at, head = (rows.column(c).to_numpy() for c in ("id", "at", "head"))
    right, left = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint32).reshape(-1, WINDOW) for c in ("right", "left"))
    to_right = np.where(np.diff(head, prepend=head[:1]) == 0, common_words(right), -1)
    by_left = left.view(f"S{4 * WINDOW}").ravel().argsort()
    to_left = common_words(left[by_left])
    reach_left, reach_right = np.zeros(len(head), np.int32), np.zeros(len(head), np.int32)
    open_rows = np.flatnonzero(unfinished)
    open_keys = run_keys(head[open_rows], right[open_rows], left[open_rows])
    runs, keys, firsts = [], [], []
    for k, open_key in enumerate(open_keys):
        alike = np.cumsum(to_right < WINDOW - k) * (len(head) + 1)
        alike[by_left] += np.cumsum(to_left < k)
        order = alike.argsort()
        same = np.flatnonzero(np.diff(alike[order]) == 0)
        shared = order[np.union1d(same, same + 1)]
        reach_left[shared] = k
        reach_right[shared] = np.maximum(reach_right[shared], MINIMUM - k)
        key, one = np.unique(open_key, return_index=True)
        runs.append(ids[open_rows[one]])
        keys.append(key.view(np.int64))
        firsts.append(at[open_rows[one]] - np.int32(k))
    found, first = np.flatnonzero(reach_right), np.concatenate(firsts)
    columns = [[ids[found], *runs], [(at - reach_left)[found], first], [(at + reach_right)[found], first + np.int32(MINIMUM)]]
    key = pa.concat_arrays([pa.nulls(len(found), pa.int64()), pa.array(np.concatenate(keys))])
    return pa.RecordBatch.from_arrays([*(pa.array(np.concatenate(c)) for c in columns), key], ["id", "first", "end", "key"])


def compare_heads(ordered: DataFrame) -> DataFrame:
    """What ``compare`` finds among the suffixes of each head, which follow each other in every partition.

    The first and the last head of a partition may have suffixes in others, and a head of more
    than HELD suffixes is compared in parts: these are the unfinished ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, continued = None, True
        for batch in filter(len, batches):
            rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks().to_batches()[0]
            head = rows.column("head").to_numpy()
            last = int((head == head[-1]).argmax())
            if last:
                yield compare(rows.slice(0, last), (head[:last] == head[0]) & continued)
                rows, continued = rows.slice(last), False
            held = rows
            if len(held) > HELD:
                yield compare(held, np.ones(len(held), bool))
                held, continued = None, True
        if held:
            yield compare(held, np.ones(len(held), bool))

    return ordered.mapInArrow(run, "id long, first int, end int, key long")


def shared_runs(found: DataFrame) -> DataFrame:
    """id, first and end of words that suffixes of the same head share.

    The sorted order is cut into ranges of about equal length, also within a passage that very
    many documents share.  The runs of heads that are not compared as a whole meet by their keys.
    """
    order = ["head", "right", "left", "id", "at"]
    compared = cut_lineage(compare_heads(found.repartitionByRange(*order).sortWithinPartitions(*order)), "suffix_matches")
    runs = compared.where("key is not null")
    shared = cut_lineage(runs.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "shared_runs")
    return compared.where("key is null").unionByName(runs.join(shared, "key", "left_semi")).select("id", "first", "end")


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, first_word and n_words of every passage of MINIMUM words or more that occurs elsewhere too.

    Words stand between ASCII white space and compare with A-Z lower-cased.  Passages that
    overlap or touch are joined.  The other place may be in the same document.  Null and short
    texts, and rows without an id, have no passages.
    """
    texts = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text")).where("id is not null")
    kept = cut_lineage(heads(texts), "suffix_heads").select("id", F.explode("heads").alias("head"))
    repeated = cut_lineage(kept.groupBy("head").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("head"), "repeated_heads")
    wanted = cut_lineage(kept.join(repeated, "head", "left_semi").groupBy("id").agg(F.collect_set("head").alias("heads")), "wanted_suffixes")
    found = shared_runs(cut_lineage(suffixes(texts.join(wanted, "id").select("id", "text", "heads")), "suffixes")).distinct()
    in_order = Window.partitionBy("id").orderBy("first", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(reached >= F.col("first"), 0).otherwise(1)
    parts = found.withColumn("new", new).withColumn("part", F.sum("new").over(in_order))
    return parts.groupBy("id", "part").agg(F.min("first").alias("first_word"), F.max("end").alias("end")).select(
        F.col("id").alias("doc_id"), "first_word", (F.col("end") - F.col("first_word")).alias("n_words"))
