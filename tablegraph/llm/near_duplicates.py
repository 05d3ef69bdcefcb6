"""Near duplicates: documents whose sets of word shingles overlap, joined by signature trees.

Two documents are linked when the Jaccard similarity of their shingle sets reaches the
threshold; a component is what links connect.  Documents with the same set form one class,
which is compared once.

*Which documents meet.*  Each class has BANDS keys, each made of the smallest values of two
random orders of its shingles.  Classes that share a key meet in a tree.  Two sets of
similarity s miss each other with probability (1 - s^2)^BANDS: 3e-12 at 0.75.

*How they are compared.*  A leaf of a tree is a document with a bitmap of its shingles; a
node holds its children's bitmaps combined by OR and the range of their set sizes.  A pair
of nodes is split into pairs of children unless the bits they share, or their sizes, rule
out a link below, or one component already holds both.  Only bitmaps are sent to every key;
exact sets follow for the leaves that may have a link there, and decide.

The first keys connect most copies; for the others, only keys that still join different
components are looked at.  A key with many classes is split into blocks, and each task
compares two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.llm.text_hashes import mix, shingles, word_hashes
from tablegraph.operators.components import star_labels
from tablegraph.session import cut_lineage

BANDS, FIRST_BANDS = 32, 3

#: 64-bit words of a leaf's bitmap, and children of a node.
BITMAP_WORDS, FANOUT = 64, 8

#: Classes, and shingles, in one block of a key.
BLOCK_CLASSES, BLOCK_SHINGLES = 2_000, 4_000_000

#: Bits that say which documents are compared: 16 MB, whatever the number of documents.
ID_BITS = 2**27

SEEDS = mix(np.arange(1, 2 * BANDS + 1, dtype=np.uint64))


def band_keys(found: np.ndarray) -> np.ndarray:
    """The keys of a set of shingles."""
    least = np.full(len(SEEDS), np.uint64(2**64 - 1))
    for k in range(0, len(found), 4096):
        least = np.minimum(least, ((found[k : k + 4096, None] ^ SEEDS) * np.uint64(0xBF58476D1CE4E5B9)).min(axis=0))
    pairs = least.reshape(BANDS, 2)
    return mix(pairs[:, 0] * np.uint64(3) + mix(pairs[:, 1]) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def digest(found: np.ndarray) -> tuple[int, int, int]:
    """The size of a set of shingles and 128 bits that tell it from others."""
    return len(found), int(found.sum(dtype=np.uint64).view(np.int64)), int(mix(found ^ np.uint64(BANDS)).sum(dtype=np.uint64).view(np.int64))


def fingerprints(docs: DataFrame, id_column: str, text_column: str, size: int) -> DataFrame:
    """id, n (distinct shingles), a and b (a 128-bit digest of the set) and keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, a, b, keys = [], [], [], []
            for words in word_hashes(batch.column(1)):
                found = np.unique(shingles(words, size))
                for column, value in zip((n, a, b), digest(found)):
                    column.append(value)
                keys.append(band_keys(found) if len(found) else found.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                                              pa.array(keys, pa.list_(pa.int64()))], ["id", "n", "a", "b", "keys"])

    return docs.select(docs[id_column].cast("long"), docs[text_column]).mapInArrow(run, "id long, n long, a long, b long, keys array<long>")


def bitmap(found: np.ndarray) -> np.ndarray:
    """A bit for each value of the first 12 bits of a shingle."""
    flags = np.zeros(BITMAP_WORDS * 64, np.uint8)
    flags[(found >> np.uint64(64 - 12)).astype(np.int64)] = 1
    return np.packbits(flags).view(np.uint64)


def id_bits(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit set for each id; ids may share a bit."""
    place = F.pmod(F.xxhash64("doc"), F.lit(ID_BITS))
    rows = ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    bits = np.zeros((ID_BITS // 32768 + 1, 4096), np.uint8)
    for row in rows:
        bits[row.bucket] = np.frombuffer(row.bits, np.uint8)
    return bits


def shingle_sets(docs: DataFrame, id_column: str, text_column: str, size: int, wanted: np.ndarray) -> DataFrame:
    """doc, the digest n, a and b as in fingerprints, a bitmap, and shingles, the sorted set as 64-bit values.

    Rows whose id has no bit in ``wanted`` are left out, so that no text is shuffled.
    """
    bits = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket, position = (batch.column(k).to_numpy(zero_copy_only=False) for k in (2, 3))
            batch = batch.filter(pa.array(bits.value[bucket, position >> 3] >> (position & 7) & 1 == 1))
            sets = [np.unique(shingles(w, size)) for w in word_hashes(batch.column(1))]
            digests = np.array([digest(found) for found in sets], np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, digests.T.copy()), pa.array([bitmap(found).tobytes() for found in sets], pa.binary()),
                                              pa.array([found.tobytes() for found in sets], pa.binary())], ["doc", "n", "a", "b", "bitmap", "shingles"])

    place = F.pmod(F.xxhash64("doc"), F.lit(ID_BITS))
    named = docs.select(docs[id_column].cast("long").alias("doc"), docs[text_column].alias("text")).where("doc is not null")
    return named.select("doc", "text", F.bitmap_bucket_number(place), F.bitmap_bit_position(place)).mapInArrow(
        run, "doc long, n long, a long, b long, bitmap binary, shingles binary")


class Forest:
    """Which rows are known to be connected."""

    def __init__(self, labels: np.ndarray):
        first: dict[int, int] = {}
        self.parent = [first.setdefault(x, i) for i, x in enumerate(labels.tolist())]

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        self.parent[self.root(i)] = self.root(j)


class SignatureTree:
    """Levels of nodes over some sets, from the leaves up."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, rows: np.ndarray):
        """``rows`` of a table of bitmaps and set sizes become the leaves."""
        self.rows, bits, sizes = rows, bits[rows], sizes[rows]
        # Shingles that fell on a bit already set: a bound for shared shingles that shared bits don't show.
        hidden = sizes - np.bitwise_count(bits).sum(axis=1)
        self.levels = [(bits, sizes, sizes, hidden)]
        while len(self.levels[-1][1]) > 1:
            bits, low, high, hidden = self.levels[-1]
            starts = np.arange(0, len(low), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, starts), np.minimum.reduceat(low, starts),
                                np.maximum.reduceat(high, starts), np.maximum.reduceat(hidden, starts)))

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """A row for each node: its children one level below, filled up with -1."""
        found = nodes[:, None] * FANOUT + np.arange(FANOUT)
        return np.where(found < len(self.levels[level - 1][1]), found, -1)

    def components(self, forest: Forest) -> list[np.ndarray]:
        """For each level, the component that holds all of a node's rows, or -1."""
        found = [np.array([forest.root(i) for i in self.rows.tolist()])]
        for _ in self.levels[1:]:
            starts = np.arange(0, len(found[-1]), FANOUT)
            low, high = np.minimum.reduceat(found[-1], starts), np.maximum.reduceat(found[-1], starts)
            found.append(np.where(low == high, low, -1))
        return found


def candidate_pairs(x: SignatureTree, y: SignatureTree, forest: Forest, percent: int) -> Iterator[np.ndarray]:
    """Pairs of leaves that may be linked and aren't known to be connected, by dual traversal."""
    in_x, in_y = x.components(forest), y.components(forest)
    todo = [(len(x.levels) - 1, len(y.levels) - 1, np.zeros((1, 2), np.int64))]
    while todo:
        p, q, pairs = todo.pop()
        if len(pairs) > 8192:
            todo += [(p, q, pairs[:8192]), (p, q, pairs[8192:])][::-1]
            continue
        i, j = pairs.T
        (bx, lx, hx, ex), (by, ly, hy, ey) = (t.levels[k] for t, k in ((x, p), (y, q)))
        keep = ((in_x[p][i] < 0) | (in_x[p][i] != in_y[q][j])) & (100 * hx[i] >= percent * ly[j]) & (100 * hy[j] >= percent * lx[i])
        i, j = i[keep], j[keep]
        most = np.minimum(np.bitwise_count(bx[i] & by[j]).sum(axis=1) + np.minimum(ex[i], ey[j]), np.minimum(hx[i], hy[j]))
        keep = (100 + percent) * most >= percent * (lx[i] + ly[j])
        i, j = i[keep], j[keep]
        if not p and not q:
            yield np.column_stack([i, j])
        elif len(i):
            # Split the higher side, or both where they are level.
            a, b = x.children(p, i) if p >= q else i[:, None], y.children(q, j) if q >= p else j[:, None]
            both = np.stack([np.repeat(a, b.shape[1], axis=1).ravel(), np.tile(b, (1, a.shape[1])).ravel()], axis=1)
            todo.append((p - (p >= q), q - (q >= p), both[(both >= 0).all(axis=1)]))


def linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the threshold."""
    if len(x) > len(y):
        x, y = y, x
    at = np.searchsorted(y, x)
    shared = int((y[np.minimum(at, len(y) - 1)] == x).sum())
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def connect(ids: np.ndarray, labels: np.ndarray, second: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all linked rows of two blocks; ``second`` marks the rows of the second block."""
    order = np.lexsort(([len(s) for s in sets], labels))
    forest, links = Forest(labels), []

    def compare(i: int, j: int) -> None:
        if forest.root(i) != forest.root(j) and linked(sets[i], sets[j], percent):
            forest.join(i, j)
            links.append((int(ids[i]), int(ids[j])))

    for i, j in zip(order.tolist(), order[1:].tolist()):  # near copies of one text are mostly linked to their neighbour
        compare(i, j)
    sides = [order[~second[order]], order[second[order]]] if second.any() and not second.all() else [order, order]
    bits, sizes = np.stack([bitmap(s) for s in sets]), np.array([len(s) for s in sets])
    trees = [SignatureTree(bits, sizes, side) for side in (sides if sides[0] is not sides[1] else sides[:1])]
    for pairs in candidate_pairs(trees[0], trees[-1], forest, percent):
        for i, j in zip(trees[0].rows[pairs[:, 0]].tolist(), trees[-1].rows[pairs[:, 1]].tolist()):
            compare(i, j)
    return links


def with_partner(labels: np.ndarray, second: np.ndarray, sizes: np.ndarray, bits: np.ndarray, percent: int) -> np.ndarray:
    """Marks the rows of two blocks whose bitmap allows a link to a row of another component."""
    order = np.lexsort((sizes, labels))
    i, j = order[:-1], order[1:]
    hidden = sizes - np.bitwise_count(bits).sum(axis=1)
    most = np.minimum(np.bitwise_count(bits[i] & bits[j]).sum(axis=1) + np.minimum(hidden[i], hidden[j]), np.minimum(sizes[i], sizes[j]))
    near = (labels[i] != labels[j]) & ((100 + percent) * most >= percent * (sizes[i] + sizes[j]))
    found = np.zeros(len(order), bool)
    found[i[near]] = found[j[near]] = True
    forest = Forest(labels)
    two = second.any() and not second.all()
    for side, other in ((~second, second), (second, ~second)) if two else ((second == second, second == second),):
        rest = order[side[order] & ~found[order]]
        if len(rest):
            x, y = SignatureTree(bits, sizes, rest), SignatureTree(bits, sizes, order[other[order]])
            for pairs in candidate_pairs(x, y, forest, percent):
                found[x.rows[pairs[:, 0]]] = found[y.rows[pairs[:, 1]]] = True
    return found


CELL = ["key", "i", "j"]


def each_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[tuple]]]:
    """Each cell with its rows, where a cell's rows follow each other; cells of one row are left out."""
    held, cell = [], None
    for batch in batches:
        for key, i, j, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if [key, i, j] != cell:
                if len(held) > 1:
                    yield cell, held
                held, cell = [], [key, i, j]
            held.append(row)
    if len(held) > 1:
        yield cell, held


def possible_links(cells: DataFrame, percent: int) -> DataFrame:
    """The rows of each cell that may have a link there, by their bitmaps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, rows in each_cell(batches):
            ids, labels, second, sizes, bits = (np.array(x) for x in zip(*((*r[:4], np.frombuffer(r[4], np.uint64)) for r in rows)))
            kept = with_partner(labels, second, sizes, bits, percent)
            if kept.any():
                same = [pa.array([x] * int(kept.sum()), t) for x, t in zip(cell, (pa.int64(), pa.int32(), pa.int32()))]
                yield pa.RecordBatch.from_arrays([*same, *(pa.array(x[kept]) for x in (ids, labels, second))], [*CELL, "id", "label", "second"])

    placed = cells.select(*CELL, "id", "label", "second", "n", "bitmap").repartition(*CELL).sortWithinPartitions(*CELL)
    return placed.mapInArrow(run, "key long, i int, j int, id long, label long, second boolean")


def links_in_cells(cells: DataFrame, percent: int) -> DataFrame:
    """src, dst: verified links that connect what is linked in each cell (key, i, j)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in each_cell(batches):
            ids, labels, second, sets = zip(*rows)
            links = connect(np.array(ids), np.array(labels), np.array(second), [np.frombuffer(s, np.uint64) for s in sets], percent)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["src", "dst"])

    return cells.select(*CELL, "id", "label", "second", "shingles").repartition(*CELL).sortWithinPartitions(*CELL).mapInArrow(run, "src long, dst long")


def mixed_keys(keys: DataFrame) -> DataFrame:
    """Keys that join classes of different labels, with their band and the number of blocks they need.

    Of keys that hold the same classes, one is enough.
    """
    found = keys.groupBy("key").agg(
        F.min("band").alias("band"), F.min("label").alias("low"), F.max("label").alias("high"), F.bit_xor(F.xxhash64("id")).alias("members"),
        F.count(F.lit(1)).alias("classes"), F.sum("n").alias("total"))
    once = found.where("low < high").groupBy("members", "classes", "total", "low", "high").agg(F.min(F.struct("band", "key")).alias("first"))
    blocks = F.greatest(F.ceil(F.col("classes") / BLOCK_CLASSES), F.ceil(F.col("total") / BLOCK_SHINGLES)).cast("int")
    return once.select("first.key", "first.band", blocks.alias("blocks"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """Every document's id, n_shingles and component_id, the smallest id that links reach from it.

    Words stand between ASCII white space, A-Z are lower-cased, and a text with fewer than
    ``size`` words is one shingle.  A text without words, or a null one, has no shingles and no
    links.  Rows without an id are returned with a null component and link nothing; rows that
    repeat an id are compared as separate texts.
    """
    prints = cut_lineage(fingerprints(docs, id_column, text_column, size), "fingerprints")
    full = prints.where("n > 0 and id is not null")
    # Classes have numbers of their own as ids, since one document id may stand in several; doc is the smallest in each.
    classes = cut_lineage(full.groupBy("a", "b", "n").agg(F.min("id").alias("doc"), F.any_value("keys").alias("keys")).withColumn(
        "id", F.monotonically_increasing_id()), "text_classes")
    keys = classes.select("id", "n", F.col("id").alias("label"), F.posexplode("keys").alias("band", "key"))
    shared = cut_lineage(mixed_keys(keys), "shared_keys")
    meeting = cut_lineage(keys.join(shared.select("key"), "key", "left_semi").select("id", "n", "band", "key"), "meeting_classes")
    wanted = cut_lineage(classes.select("doc", "n", "a", "b", "id").join(meeting.select("id").distinct(), "id", "left_semi"), "wanted_classes")
    one = ["doc", "n", "a", "b"]
    found = shingle_sets(docs, id_column, text_column, size, id_bits(wanted.select("doc"))).dropDuplicates(one)
    sets = cut_lineage(found.join(wanted, one).select("id", "n", "bitmap", "shingles"), "shingle_sets")
    links, labels = None, None
    for step in (meeting.where(F.col("band") < FIRST_BANDS), meeting):
        known = step.withColumn("label", F.col("id")) if labels is None else step.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
        known = cut_lineage(known, "labelled_classes")
        blocks = cut_lineage(mixed_keys(known), "mixed_keys")
        placed = known.join(blocks, "key").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        cells = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
            "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "label", (F.col("own") > F.col("other")).alias("second"))
        possible = cut_lineage(possible_links(cells.join(sets.drop("shingles"), "id"), percent), "possible_links")
        found = cut_lineage(links_in_cells(possible.join(sets.select("id", "shingles"), "id"), percent), "links")
        links = found if links is None else links.unionByName(found)
        labels = cut_lineage(star_labels(links).select("id", F.col("cluster_id").alias("label")), "components")
    members = cut_lineage(classes.select("a", "b", "n", "doc", "id").join(labels, "id", "left").select(
        "a", "b", "n", "doc", F.coalesce("label", "id").alias("component")), "class_components")
    # Stored first, so that adaptive execution can split a component of very many classes.
    least = cut_lineage(members.groupBy("component").agg(F.min("doc").alias("label")), "smallest_ids")
    named = cut_lineage(members.join(least, "component").select("a", "b", "n", "label"), "class_labels")
    return prints.drop("keys").join(named, ["a", "b", "n"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("label", "id")).alias("component_id"))
