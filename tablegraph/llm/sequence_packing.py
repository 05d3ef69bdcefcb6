"""Pack tokenised documents, in their order, into training sequences of bounded length.

The ids of all documents of a partition form one stream.  Cuts may fall after any of
these places, at a price in tokens: the end of a document (free), the end of a sentence,
or, every few tokens, anywhere else.  Dynamic programming finds the cuts for which
padding and prices sum to the least: the best way to end at a place extends the cheapest
earlier place within one sequence length, and a queue that keeps its values in rising
order hands over that place without a search.

Nothing is shuffled.  Each task packs the documents it reads, in the order in which it
reads them, and holds one block of tokens at a time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tablegraph.llm.tokenization import encoder

SCHEMA = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"

#: Price of a cut, in padding tokens, at the end of a sentence and inside one.
SENTENCE_CUT, INNER_CUT = 4, 48

#: Tokens between the places inside a sentence where a cut is allowed.
INNER_STEP = 64

#: Tokens that are planned together.
BLOCK = 1 << 20


def best_cuts(places: np.ndarray, prices: np.ndarray, size: int) -> list[int]:
    """The cuts, from 0 to the last place, of the cheapest plan.

    ``places`` rise from 0 in steps of at most ``size``; ``prices`` belong to them.  A
    sequence costs its padding up to ``size`` and the price of the cut at its end.
    """
    at, price = places.tolist(), prices.tolist()
    # Padding of a sequence is size - (end - start), so comparing starts needs cost + start only.
    value, back = [0] * len(at), [0] * len(at)
    queue: deque[int] = deque([0])
    for j in range(1, len(at)):
        end = at[j]
        while at[queue[0]] < end - size:
            queue.popleft()
        i = back[j] = queue[0]
        value[j] = now = value[i] + size + price[j]
        while queue and value[queue[-1]] >= now:
            queue.pop()
        queue.append(j)
    cuts, j = [at[-1]], len(at) - 1
    while j:
        j = back[j]
        cuts.append(at[j])
    return cuts[::-1]


def tail_cuts(start: int, end: int) -> list[int]:
    """Cut what is left at the end of a partition into powers of two, which need no padding."""
    cuts = []
    while start < end:
        start += 1 << ((end - start).bit_length() - 1)
        cuts.append(start)
    return cuts


class Packer:
    """The stream of one task."""

    def __init__(self, size: int, sentence_ends: np.ndarray, first_sequence: int):
        self.size, self.sentence_ends, self.sequence = size, sentence_ends, first_sequence
        self.docs: list[tuple] = []  # id, ids of the document before these, all its ids, ids still here
        self.waiting = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, 0, len(ids), ids))
        self.waiting += len(ids)

    def pack(self, last: bool) -> pa.RecordBatch:
        """Place what waits; unless it is the last block, the end of it waits on."""
        stream = np.concatenate([d[3] for d in self.docs])
        ends = np.cumsum([len(d[3]) for d in self.docs])
        price = np.full(len(stream) + 1, -1, np.int64)
        price[INNER_STEP::INNER_STEP] = INNER_CUT
        price[1:][self.sentence_ends[stream]] = SENTENCE_CUT
        price[ends] = 0
        price[0] = 0
        places = np.flatnonzero(price >= 0)
        cuts = best_cuts(places, price[places], self.size)
        if last:
            cuts = [*cuts[:-1], *tail_cuts(cuts[-2], cuts[-1])]
        else:
            cuts = cuts[: max(2, len(cuts) - 4)]
        out = self._pieces(stream, ends, np.array(cuts))
        self._keep(cuts[-1], ends)
        self.sequence += len(cuts) - 1
        return out

    def _pieces(self, stream: np.ndarray, ends: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
        edges = np.union1d(cuts, np.concatenate([[0], ends[ends <= cuts[-1]]]))
        starts, lengths = edges[:-1], np.diff(edges)
        doc = np.searchsorted(ends, starts, "right")
        sequence = np.searchsorted(cuts, starts, "right") - 1
        begins = np.concatenate([[0], ends[:-1]])
        before = np.array([d[1] for d in self.docs])
        ids = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(stream.astype("<u4"))])
        return pa.RecordBatch.from_arrays([
            pa.array([self.docs[k][0] for k in doc.tolist()], pa.int64()),
            pa.array(before[doc] + starts - begins[doc]), pa.array(lengths), ids,
            pa.array(np.array([d[2] for d in self.docs])[doc]),
            pa.array(self.sequence + sequence), pa.array(starts - cuts[sequence]),
        ], [c.split()[0] for c in SCHEMA.split(", ")])

    def _keep(self, cut: int, ends: np.ndarray) -> None:
        k = int(np.searchsorted(ends, cut, "right"))
        self.docs = self.docs[k:]
        if self.docs:
            doc_id, before, total, ids = self.docs[0]
            placed = len(ids) - (int(ends[k]) - cut)
            self.docs[0] = (doc_id, before + placed, total, ids[placed:])
        self.waiting = sum(len(d[3]) for d in self.docs)


def sentence_end_ids(vocabulary: dict[str, int]) -> np.ndarray:
    """True for the ids of tokens that end a sentence."""
    table = np.zeros(max(vocabulary.values()) + 1, bool)
    table[[i for token, i in vocabulary.items() if token.removesuffix("</w>")[-1:] in tuple(".!?…。！？")]] = True
    return table


def pack(docs: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces of all documents and where they lie in the sequences.

    A document is its ids followed by ``end_id``; a null or empty text is ``end_id`` alone.
    One row a piece: doc_id, start (ids of the document before the piece), length,
    token_ids (unsigned 32-bit, little-endian), doc_tokens, sequence_id and offset in the
    sequence.  Sequences are filled from offset 0 without gaps and padded to ``size``; the
    few at the end of a partition have powers of two as lengths.  Repeated ids and rows are
    packed like any others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(vocabulary)
        packer = Packer(size, sentence_end_ids(enc.vocabulary()), TaskContext.get().partitionId() << 32)
        end = np.array([end_id], "<u4")
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for k in range(0, len(ids), 200):
                for doc_id, found in zip(ids[k : k + 200], enc.encode(batch.column(1).slice(k, 200).to_pylist())):
                    packer.add(doc_id, np.concatenate([np.frombuffer(found, "<u4"), end]))
                    if packer.waiting >= BLOCK:
                        yield packer.pack(last=False)
        if packer.docs:
            yield packer.pack(last=True)

    return docs.select(docs[id_column].cast("long"), docs[text_column]).mapInArrow(run, SCHEMA)
