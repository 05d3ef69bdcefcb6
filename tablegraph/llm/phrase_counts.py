"""Phrases whose words stand together more often than apart, mined with weighted automata.

A phrase is a path through an acyclic automaton whose moves are words; the state it ends in
weighs as much as the phrase occurs.

1. *Which words and pairs can be frequent.*  Hashes of all words and pairs are counted.  The
   frequent ones become a bitmap of fixed size, which every task gets.  A collision may let
   through more, never less.
2. *Counts of each shard.*  A task counts, block by block, the phrases whose pairs all pass,
   and stores them sorted by their prefixes.
3. *Union.*  The sorted phrases are cut at prefixes that give ranges of equal size, also inside
   the phrases that begin with a very common word.  The union of a range's automata adds up the
   weights; what is frequent stays.
4. *Parts.*  A phrase is judged by the counts of the parts into which it can be cut.  They are
   spelled through the automaton of the range they belong to.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.session import cut_lineage

#: Words in the longest phrase.
LONGEST = 4


@dataclass(frozen=True)
class Limits:
    """What bounds the memory of a task and of the driver; results don't depend on it."""

    block_bytes: int = 4_000_000  #: text counted together
    filter_bits: int = 1 << 27  #: size of the map of frequent words and pairs, a power of two
    range_phrases: int = 500_000  #: phrases in one range, before the counts of the shards are added up
    sample_step: int = 500  #: of so many sorted phrases, one is a sample for the cuts between ranges
    task_lookups: int = 200_000  #: parts that one task looks up


#: Signs that end a piece become full stops; letters are lower-cased beforehand.
MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"." * 10)


class Words:
    """The words of some texts in order, as numbers, with the piece that each stands in."""

    def __init__(self, texts: list[bytes]):
        signs = np.frombuffer(b".".join(texts).lower().translate(MARKS), np.uint8)
        mark = signs == ord(".")
        inside = ~(mark | (signs == ord(" ")) | (signs == ord("\t")))
        edges = np.diff(inside.view(np.int8), prepend=0, append=0)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(signs[inside])])
        found = words.dictionary_encode()
        self.words: list[bytes] = found.dictionary.to_pylist()
        self.ids = found.indices.to_numpy().astype(np.int64)
        self.pieces = np.cumsum(mark)[starts] if len(starts) else np.zeros(0, np.int64)
        self.hashes = word_hashes(self.words)

    def together(self, size: int) -> np.ndarray:
        """For each word but the last ones, whether ``size`` words from there are in one piece."""
        return self.pieces[: max(0, len(self.ids) - size + 1)] == self.pieces[size - 1 :]


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def filter_hashes(words: Words, lang: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and of every pair of neighbours."""
    one = words.hashes[words.ids] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(xxhash.xxh3_64_intdigest(lang))
    two = (one[:-1] ^ (one[:-1] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + one[1:]
    return tuple((h ^ (h >> np.uint64(32))) * np.uint64(0x94D049BB133111EB) for h in (one, two))


def blocks(batches: Iterator[pa.RecordBatch], size_limit: int) -> Iterator[tuple[str, Words]]:
    """The texts of a task by language, a block at a time."""
    held: dict[str, list[bytes]] = defaultdict(list)
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            held[lang].append((text.as_py() or "").encode())
            size += len(held[lang][-1])
            if size >= size_limit:
                yield from ((lang, Words(texts)) for lang, texts in held.items())
                held.clear()
                size = 0
    yield from ((lang, Words(texts)) for lang, texts in held.items())


# ---------------------------------------------------------------- 1. frequent words and pairs


def count_hashes(batches: Iterator[pa.RecordBatch], least: int, parts: int, limits: Limits) -> Iterator[pa.RecordBatch]:
    """Per part of the hash space: the next 32 bits of its hashes and their counts, up to ``least``."""
    shift = np.uint64(32 - (parts.bit_length() - 1))
    for lang, words in blocks(batches, limits.block_bytes):
        one, two = filter_hashes(words, lang)
        found, counts = np.unique(np.concatenate([one, two[words.together(2)]]) >> shift, return_counts=True)
        cuts = np.searchsorted(found, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
        short, counts = found.astype(np.uint32), np.minimum(counts, least).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([
            pa.array(range(parts), pa.int32()), pa.array([short[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]),
            pa.array([counts[a:b].tobytes() for a, b in zip(cuts, cuts[1:])])], ["part", "hashes", "counts"])


def frequent_bits(batches: Iterator[pa.RecordBatch], least: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Per part, its stretch of the bitmap; the rows come sorted by part."""

    def stretch(part: int, held: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        hashes = np.frombuffer(b"".join(h for h, _ in held), np.uint32)
        counts = np.frombuffer(b"".join(c for _, c in held), np.uint8)
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = np.flatnonzero(np.diff(hashes.astype(np.int64), prepend=-1))
        total = np.add.reduceat(counts[order].astype(np.int64), starts) if len(starts) else starts
        found = np.zeros(bits, bool)
        found[hashes[starts[total >= least]] >> np.uint32(32 - (bits.bit_length() - 1))] = True
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(found).tobytes()])], ["part", "bits"])

    now, held = None, []
    for batch in batches:
        for part, hashes, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if part != now and held:
                yield stretch(now, held)
                held = []
            now = part
            held.append((hashes, counts))
    if held:
        yield stretch(now, held)


def frequent_map(texts: DataFrame, least: int, limits: Limits) -> np.ndarray:
    """The bitmap, packed: a bit is set if a word or pair with such a hash occurs ``least`` times."""
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = min(1 << (tasks - 1).bit_length(), limits.filter_bits // 8)
    bits = limits.filter_bits // parts
    counted = texts.mapInArrow(partial(count_hashes, least=least, parts=parts, limits=limits), "part int, hashes binary, counts binary")
    rows = counted.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(partial(frequent_bits, least=least, bits=bits), "part int, bits binary")
    found = np.zeros((parts, bits // 8), np.uint8)
    for part, stretch in cut_lineage(rows, "frequent_pairs").collect():  # filter_bits in all
        found[part] = np.frombuffer(stretch, np.uint8)
    return found.ravel()


# ---------------------------------------------------------------- 2. counts of each shard


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes >> np.uint64(64 - (8 * len(bitmap)).bit_length() + 1)).astype(np.int64)
    return (bitmap[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1


def prefix_codes(paths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A number for each path that sorts paths by their prefixes: 16 bits of each word's hash."""
    codes = np.zeros(len(paths), np.uint64)
    short = np.append(hashes >> np.uint64(48), np.uint64(0))  # the last one is for no word
    for k in range(LONGEST):
        codes = codes << np.uint64(16) | short[paths[:, k]]
    return codes ^ np.uint64(1 << 63)  # read as signed, they keep their order


class PhraseAutomaton:
    """Counts of phrases: per number of words, states (the state before and a word) with weights."""

    def __init__(self, words: list[bytes], paths: np.ndarray, weights: np.ndarray):
        """``paths`` hold one phrase a row, as places in ``words``, then -1; equal ones are added up."""
        self.words = words
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        state, length = np.zeros(len(paths), np.int64), (paths >= 0).sum(axis=1)
        for k in range(LONGEST):
            here = length > k
            keys, found = np.unique(state[here] << 32 | paths[here, k], return_inverse=True)
            state[here] = found
            total = np.zeros(len(keys), np.int64)
            ends = length == k + 1
            np.add.at(total, state[ends], weights[ends])
            self.levels.append((keys, total))

    @classmethod
    def union(cls, tables: list[bytes]) -> PhraseAutomaton:
        """The automaton of several stored tables of phrases; weights of equal phrases add up."""
        ids: dict[bytes, int] = {}
        paths, weights = [np.zeros((0, LONGEST), np.int64)], [np.zeros(0, np.int64)]
        for words, places, counts in map(read_table, tables):
            known = np.array([*(ids.setdefault(w, len(ids)) for w in words), -1])
            paths.append(known[places])
            weights.append(counts)
        return cls(list(ids), np.concatenate(paths), np.concatenate(weights))

    def phrases(self, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Paths and weights of the phrases with at least this weight."""
        paths, found, counts = np.full((1, LONGEST), -1), [], []
        for k, (keys, weights) in enumerate(self.levels):
            paths = paths[keys >> 32]
            paths[:, k] = keys & 0xFFFFFFFF
            found.append(paths[weights >= least])
            counts.append(weights[weights >= least])
        return np.concatenate(found), np.concatenate(counts)

    def compose(self, phrases: list[bytes]) -> np.ndarray:
        """The weight of each space-separated phrase, 0 for those it doesn't hold."""
        ids = {w: k for k, w in enumerate(self.words)}
        paths = np.full((len(phrases), LONGEST), -2)
        for k, phrase in enumerate(phrases):
            words = phrase.split(b" ")
            paths[k, : len(words)] = [ids.get(w, -1) for w in words]
        state, out, length = np.zeros(len(paths), np.int64), np.zeros(len(paths), np.int64), (paths > -2).sum(axis=1)
        for k, (keys, weights) in enumerate(self.levels):
            here = np.flatnonzero((length > k) & (state >= 0))
            wanted = state[here] << 32 | paths[here, k]
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            state[here] = np.where((paths[here, k] >= 0) & (keys[at] == wanted), at, -1) if len(keys) else -1
            ends = here[(length[here] == k + 1) & (state[here] >= 0)]
            out[ends] = weights[state[ends]]
        return out


def table(words: list[bytes], paths: np.ndarray, weights: np.ndarray) -> bytes:
    """Phrases and weights with the words that they use, compressed."""
    used, places = np.unique(paths[paths >= 0], return_inverse=True)
    own = np.full(paths.shape, -1, np.int32)
    own[paths >= 0] = places
    data = pickle.dumps(([words[k] for k in used], own.T.copy(), weights), 5)
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def read_table(stored: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    words, paths, weights = pickle.loads(pa.decompress(stored[8:], int.from_bytes(stored[:8], "little"), codec="zstd"))
    return words, paths.T, weights


def shard_counts(batches: Iterator[pa.RecordBatch], bitmap: Broadcast, limits: Limits) -> Iterator[pa.RecordBatch]:
    """Per block and language: its number of words, and its phrases sorted by their prefixes."""
    bits = bitmap.value
    for lang, words in blocks(batches, limits.block_bytes):
        one, two = filter_hashes(words, lang)
        keep = [passes(bits, one)]
        for size in range(2, LONGEST + 1):  # all shorter phrases inside pass, and so must pairs themselves
            keep.append(words.together(size) & keep[-1][:-1] & keep[-1][1:])
            if size == 2:
                keep[1] &= passes(bits, two)
        n = len(words.ids)
        state, paths, weights = words.ids, [], []
        for k, kept in enumerate(keep):
            at = np.flatnonzero(kept)
            keys, first, found, counts = np.unique(
                (state[at] << 32 | words.ids[at + k]) if k else state[at], return_index=True, return_inverse=True, return_counts=True)
            state = np.zeros(n, np.int64)
            state[at] = found
            path = np.full((len(keys), LONGEST), -1)
            for j in range(k + 1):
                path[:, j] = words.ids[at[first] + j]
            paths.append(path)
            weights.append(counts)
        paths, weights = np.concatenate(paths), np.concatenate(weights)
        codes = prefix_codes(paths, words.hashes).view(np.int64)
        order = np.argsort(codes)
        codes = codes[order]
        yield pa.RecordBatch.from_arrays([
            pa.array([lang]), pa.array([n], pa.int64()), pa.array([len(codes)], pa.int64()), pa.array([codes[limits.sample_step // 2 :: limits.sample_step].tolist()], pa.list_(pa.int64())),
            pa.array([table(words.words, paths[order], weights[order])])], SHARD_NAMES)


SHARDS = "lang string, words long, phrases long, sample array<long>, counts binary"
SHARD_NAMES = [c.split()[0] for c in SHARDS.split(", ")]


# ---------------------------------------------------------------- 3. union by prefix range


def cut_shards(batches: Iterator[pa.RecordBatch], cuts: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """The phrases of a task's shards, added up by language and cut into the ranges.

    There are more ranges the more text there is.  Cut one by one, shards would end as ever smaller tables that
    repeat their words.  So ``most`` phrases are gathered first; stored tables of all languages hold 16 times as many.
    """

    def pieces(lang: str) -> pa.RecordBatch:
        whole = PhraseAutomaton.union(held.pop(lang))
        paths, weights = whole.phrases(1)
        codes = prefix_codes(paths, word_hashes(whole.words)).view(np.int64)
        order = np.argsort(codes)
        paths, weights = paths[order], weights[order]
        at = [0, *np.searchsorted(codes[order], cuts).tolist(), len(paths)]
        rows = [(k, table(whole.words, paths[a:b], weights[a:b])) for k, (a, b) in enumerate(zip(at, at[1:])) if a < b]
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(rows), pa.string()), pa.array([k for k, _ in rows], pa.int32()), pa.array([t for _, t in rows], pa.binary())], ["lang", "range", "counts"])

    held: dict[str, list[bytes]] = defaultdict(list)
    sizes: Counter[str] = Counter()
    for batch in batches:
        for lang, phrases, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            held[lang].append(counts.as_py())
            sizes[lang] += phrases
            if sizes[lang] >= most or sizes.total() >= 16 * most:
                yield pieces(lang)
                del sizes[lang]
    yield from map(pieces, list(held))


def unite(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Per language and range, the frequent phrases of all shards; the rows come sorted by both."""

    def row(key: tuple[str, int], tables: list[bytes]) -> pa.RecordBatch:
        whole = PhraseAutomaton.union(tables)
        return pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([key[1]], pa.int32()), pa.array([table(whole.words, *whole.phrases(least))])], ["lang", "range", "counts"])

    now, held = None, []
    for batch in batches:
        for lang, place, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if (lang, place) != now and held:
                yield row(now, held)
                held = []
            now = (lang, place)
            held.append(counts)
    if held:
        yield row(now, held)


# ---------------------------------------------------------------- 4. parts

PHRASES = "lang string, phrase string, count long, parts array<struct<cut:int,side:int,part:string,range:int>>"


def list_phrases(batches: Iterator[pa.RecordBatch], cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The phrases of two words or more, with the parts to look up and the ranges that hold them."""
    kind = pa.list_(pa.struct([("cut", pa.int32()), ("side", pa.int32()), ("part", pa.string()), ("range", pa.int32())]))
    for batch in batches:
        for lang, _, counts in zip(*(c.to_pylist() for c in batch.columns)):
            words, paths, weights = read_table(counts)
            hashes, texts = word_hashes(words), [w.decode() for w in words]
            length = (paths >= 0).sum(axis=1)
            for size in range(2, LONGEST + 1):
                here = length == size
                sides = []
                for cut in range(1, size):
                    for side, (a, b) in enumerate(((0, cut), (cut, size))):
                        part = np.full((here.sum(), LONGEST), -1)
                        part[:, : b - a] = paths[here, a:b]
                        sides.append((cut, side, a, b, np.searchsorted(cuts, prefix_codes(part, hashes).view(np.int64), "right").tolist()))
                spelled = [[texts[k] for k in p[:size]] for p in paths[here].tolist()]
                parts = [[{"cut": cut, "side": side, "part": " ".join(p[a:b]), "range": ranges[k]} for cut, side, a, b, ranges in sides] for k, p in enumerate(spelled)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(spelled), pa.string()), pa.array(map(" ".join, spelled), pa.string()), pa.array(weights[here]), pa.array(parts, kind)], ["lang", "phrase", "count", "parts"])


def look_up(asked: pa.Table, given: pa.Table) -> pa.Table:
    """Spell the parts of one range through its automaton."""
    whole = PhraseAutomaton.union(given.column("counts").to_pylist())
    found = whole.compose([p.encode() for p in asked.column("part").to_pylist()])
    return asked.select(["lang", "phrase", "count", "cut", "side"]).append_column("found", pa.array(found))


def part_counts(phrases: DataFrame, united: DataFrame, task_lookups: int) -> DataFrame:
    """One row for each part of each phrase: lang, phrase, count, cut, side, found.

    A range whose parts are asked for very often serves several tasks.
    """
    asked = phrases.select("lang", "phrase", "count", F.inline("parts"))
    loads = cut_lineage(asked.groupBy("lang", "range").agg(F.ceil(F.count(F.lit(1)) / task_lookups).cast("int").alias("tasks")), "lookups")
    asked = asked.join(loads, ["lang", "range"]).withColumn("task", F.pmod(F.xxhash64("phrase"), "tasks").cast("int")).drop("tasks")
    given = united.join(loads, ["lang", "range"]).withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))).drop("tasks")
    keys = ["lang", "range", "task"]
    return asked.groupBy(*keys).cogroup(given.groupBy(*keys)).applyInArrow(look_up, "lang string, phrase string, count long, cut int, side int, found long")


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, inside: int = 80, lang_column: str = "lang", text_column: str = "text", limits: Limits = Limits()) -> DataFrame:
    """The strongest phrases of 2 to 4 words of each language.

    Columns: lang, rank, phrase, a (occurrences), l and r (those of its parts), n (words of the
    language), score.  Words are what blanks and tabs separate, with A-Z lower-cased; a phrase
    doesn't go across a line or any of ``. , ; : ! ?``.  It must occur ``least`` times.  Its score is
    2,000,000 a / (l + r), rounded down, for the cut that gives the least, and the first of
    equal ones.  A phrase is left out if a longer one around it is ``inside`` percent as frequent.

    A null language is ``und``.  Null and empty texts have no words; repeated rows count again.
    Of equal scores, the more frequent phrase comes first, then the first in byte order.
    """
    texts = docs.select(F.coalesce(docs[lang_column].cast("string"), F.lit("und")).alias("lang"), docs[text_column].alias("text"))
    context = docs.sparkSession.sparkContext
    bitmap = context.broadcast(frequent_map(texts, least, limits))  # of one size, whatever the input
    shards = cut_lineage(texts.mapInArrow(partial(shard_counts, bitmap=bitmap, limits=limits), SHARDS), "shard_phrases")
    ranges = -(-(shards.agg(F.sum("phrases")).first()[0] or 0) // limits.range_phrases)
    shares = [k / ranges for k in range(1, ranges)]
    cuts = shards.select(F.explode("sample").alias("code")).agg(F.percentile_approx("code", shares, 100_000)).first()[0] if shares else []
    cuts = np.unique(np.array(cuts or [], np.int64))

    cut = shards.select("lang", "phrases", "counts").mapInArrow(partial(cut_shards, cuts=cuts, most=limits.range_phrases), "lang string, range int, counts binary")
    united = cut.repartition("lang", "range").sortWithinPartitions("lang", "range").mapInArrow(partial(unite, least=least), "lang string, range int, counts binary")
    united = cut_lineage(united, "frequent_phrases")
    phrases = cut_lineage(united.mapInArrow(partial(list_phrases, cuts=cuts), PHRASES), "phrases")

    def side(k: int) -> F.Column:
        return F.max(F.when(F.col("side") == k, F.col("found")))

    halves = part_counts(phrases, united, limits.task_lookups).groupBy("lang", "phrase", "count", "cut").agg(side(0).alias("l"), side(1).alias("r"))
    score = F.expr("cast(count as decimal(19,0)) * 2000000 div (cast(l as decimal(19,0)) + r)")
    scored = halves.groupBy("lang", "phrase", "count").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    words = F.split("phrase", " ")
    shorter = F.array_compact(F.array(*[
        F.when(F.size(words) >= start + size, F.when(F.size(words) > size, F.array_join(F.slice(words, start + 1, size), " ")))
        for size in range(2, LONGEST) for start in range(LONGEST - size + 1)]))
    around = phrases.select("lang", F.explode(shorter).alias("phrase"), F.col("count").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    part_of_longer = F.col("longer").cast("decimal(19,0)") * 100 >= F.col("count").cast("decimal(19,0)") * inside
    kept = scored.join(around, ["lang", "phrase"], "left").where(~F.coalesce(part_of_longer, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("count"), "phrase")
    top = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = shards.groupBy("lang").agg(F.sum("words").alias("n"))
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("count").alias("a"), "best.l", "best.r", "n", "best.score")
