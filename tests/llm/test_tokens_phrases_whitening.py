"""Byte-level tokens against the tokenizer library, phrases against a plain count, whitening against NumPy."""

import codecs
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tablegraph.llm import bpe_transducer, phrase_counts, whitening
from tablegraph.llm.recent_words import RecentWords
from tablegraph.llm.tokenization import vocabulary_file
from tablegraph.llm.workers import share_code

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Made-up pieces that texts for the tests are drawn from.
PARTS = ["a", "B", "th", "ing", " the", " of", " ", "  ", "\n", "\t", "é", "日本語", "🎉👍", "'s", "12", "٣", "　", "!", "...", "aaaa", "\U00018fcd", "\x00", "ü"]


def texts(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(PARTS) for _ in range(draw.randrange(60))) for _ in range(n)]


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_file("byte_bpe_multi_50k.tiktoken")


def test_transducer_equals_the_library(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe_transducer, "MOVES_KEPT", 500)  # forgets its states many times
    monkeypatch.setattr(bpe_transducer, "WORDS_KEPT", 40)
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=bpe_transducer.read_ranks(vocabulary), special_tokens={})
    enc = bpe_transducer.Encoder(vocabulary, bpe_transducer.piece_pattern())
    for text in [*texts(1, 3000), "x" * 30_000, " " * 3000, "ab " * 3000, ""]:
        assert np.frombuffer(enc.encode(text), "<u4").tolist() == library.encode_ordinary(text), repr(text)
    assert enc.encode(None) == b""


def test_decoder_gives_characters_as_soon_as_they_are_complete(vocabulary):
    tokens = bpe_transducer.token_bytes(vocabulary)
    single = {t: k for k, t in enumerate(tokens) if len(t) == 1}
    decoder, draw = bpe_transducer.Decoder(tokens), random.Random(2)
    for data in [*(t.encode() for t in texts(3, 300)), b"\xff\xe2\x82", b"\xf0\x9f\x8e", b"ok"]:
        out, fed = "", 0
        while fed < len(data):
            step = draw.randrange(1, 4)
            out += decoder.feed([single[data[k : k + 1]] for k in range(fed, min(len(data), fed + step))])
            fed = min(len(data), fed + step)
            assert out == codecs.getincrementaldecoder("utf-8")("replace").decode(data[:fed])
        assert out + decoder.feed([], last=True) == data.decode("utf-8", "replace")


def test_documents_survive_encoding_and_decoding(spark, vocabulary):
    share_code(spark)
    rows = [(k, t) for k, t in enumerate(texts(4, 50))] + [(7, "again"), (7, "again"), (None, "no id"), (60, None), (61, ""), (62, "word " * 40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("token_ids", F.lit(1)).withColumn("id", F.lit(2))
    for got in (bpe_transducer.decode(bpe_transducer.encode(docs, vocabulary), vocabulary), bpe_transducer.encode(docs, vocabulary, decoded=True)):
        assert Counter((r["id"], r["text"]) for r in got.collect()) == Counter((k, t or "") for k, t in rows)
    assert bpe_transducer.encode(docs.limit(0), vocabulary).count() == 0


def test_recent_words_keep_what_is_met_again():
    known = RecentWords(4)
    known.learn({"often": b"1", "once": b"2"})
    for k in range(5):
        known.make_room()
        assert known.unknown(["often"]) == [] and known.find(["often"]) == [b"1"]
        known.learn({f"new{k}": b"3"})
    assert known.unknown(["once"]) == ["once"] and len(known.newer) + len(known.older) <= 6


def counted_phrases(rows, least, most, inside):
    """The same report by counting every phrase in one dictionary."""
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                f[lang].update(" ".join(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, c in f.items():
        phrases = {p: a for p, a in c.items() if " " in p and a >= least}
        longer = Counter()
        for p, a in phrases.items():
            w = p.split(" ")
            for part in {" ".join(w[i : i + k]) for k in range(2, len(w)) for i in range(len(w) - k + 1)}:
                longer[part] = max(longer[part], a)
        scored = []
        for p, a in phrases.items():
            w = p.split(" ")
            halves = [(c[" ".join(w[:k])], c[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(halves))
            if p not in longer or 100 * longer[p] < inside * a:
                scored.append((-score, -a, p.encode(), l, r))
        out += [(lang, k + 1, p.decode(), -a, l, r, n[lang], -score) for k, (score, a, p, l, r) in enumerate(sorted(scored)[:most])]
    return sorted(out)


def test_shards_are_added_up_before_they_are_cut():
    every = [b"a", b"b", b"c", b"d"]
    paths = np.array([[0, -1, -1, -1], [1, -1, -1, -1], [2, 3, -1, -1], [3, 2, 1, 0]])
    shards = pa.record_batch({
        "lang": ["en", "de", "en"] * 20, "phrases": [4] * 60, "counts": [phrase_counts.table(every, paths, np.array([1, 2, 3, k])) for k in range(1, 61)]})
    codes = np.sort(phrase_counts.prefix_codes(paths, phrase_counts.word_hashes(every)).view(np.int64))
    for most, tables in ((1000, 2), (80, 3), (4, 60)):  # so many tables are cut, each into two ranges
        cut = pa.Table.from_batches(phrase_counts.cut_shards(iter([shards]), codes[2:3], most)).to_pylist()
        assert len(cut) == 2 * tables
        total = Counter()
        for row in cut:
            words, found, weights = phrase_counts.read_table(row["counts"])
            total.update({(row["lang"], row["range"], b" ".join(words[k] for k in p if k >= 0)): int(w) for p, w in zip(found, weights)})
        assert {k[::2]: n for k, n in total.items()} == {
            ("en", b"a"): 40, ("en", b"b"): 80, ("en", b"c d"): 120, ("en", b"d c b a"): 1220, ("de", b"a"): 20, ("de", b"b"): 40, ("de", b"c d"): 60, ("de", b"d c b a"): 610}


@pytest.mark.parametrize("limits", [phrase_counts.Limits(), phrase_counts.Limits(3000, 1 << 10, 400, 3, 20)])
def test_phrases_equal_a_plain_count(spark, limits):
    """With tiny limits there are many blocks and ranges, and the map of frequent pairs lets most through."""
    share_code(spark)
    draw = random.Random(5)
    vocabulary = [f"w{k}" for k in range(25)] + ["Der", "Ä", "new york city", "new\tyork", "x.", "y,", "a\nb", " "]
    rows = [(draw.choice(["en", "de", None]), " ".join(draw.choices(vocabulary, range(len(vocabulary), 0, -1), k=draw.randrange(80)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), (None, None), ("fr", " . "), *rows[:20]]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit("x")).withColumn("n", F.lit(1)).repartition(5)
    got = phrase_counts.collocations(docs, least=5, most=60, limits=limits)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == counted_phrases(rows, 5, 60, 80)
    assert phrase_counts.collocations(docs.limit(0)).count() == 0


def test_whitening_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    monkeypatch.setattr(whitening, "TASK_BLOCKS", 2)
    draw = np.random.default_rng(0)
    made = draw.normal(size=(150, 5)) @ draw.normal(size=(5, 20))
    rows = [(k, v.tolist()) for k, v in enumerate(made)]
    odd = [(1, made[3].tolist()), (1, made[3].tolist()), (None, made[4].tolist()), (900, None), (901, [None] * 20), (902, [float("nan")] * 20), (903, [1.0]), (904, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("x", F.lit(1)).withColumn("row", F.lit(1))
    got = whitening.whiten(vectors, components=7)
    x = np.floor(made * 256).astype(int)
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    best = np.argsort(-values)[:7]
    assert got.n == n and got.identity_error < 1e-6
    assert np.allclose(got.explained, values[best] / values.sum())
    expected = {k: (int(((n * v - total) ** 2).sum()), np.abs(c @ directions[:, best] / np.sqrt(values[best]))) for k, (v, c) in enumerate(zip(x, centred))}
    found = got.rows.collect()
    assert Counter(r["vec_id"] for r in found) == Counter([*range(150), 1, 1, None])
    for r in found:
        options = [expected[3], expected[1]] if r["vec_id"] == 1 else [expected[4 if r["vec_id"] is None else r["vec_id"]]]
        assert any(r["deviation"] == d and np.allclose(np.abs(r["whitened"]), w, atol=1e-6) for d, w in options)


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<float>")
    for vectors in (same, same.limit(0)):
        got = whitening.whiten(vectors)
        assert got.explained == [] and [r["whitened"] for r in got.rows.collect()] == [[]] * vectors.count()
