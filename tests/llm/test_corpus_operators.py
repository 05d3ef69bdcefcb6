"""Corpus operators against plain versions of what they compute, on small made-up rows."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablegraph.llm import (
    exact_duplicates, near_duplicates, nearest_vectors, repeated_passages, secret_scan, sequence_packing, source_mixing, token_files, toxicity, url_trust)
from tablegraph.llm.tokenization import Encoder, encoder, vocabulary_file
from tablegraph.llm.workers import share_code

WORDS = [f"w{i}" for i in range(3000)]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null and blank texts, a null id, copies, a repeated row, near copies, one long text, a clashing column."""
    share_code(spark)
    rng = random.Random(5)
    base = [prose(rng, rng.randint(1, 150)) for _ in range(30)]
    near = []
    for k in range(12):
        words = base[0].split() + WORDS[:100]
        words[rng.randrange(len(words))] = f"x{k}"
        near.append(" ".join(words))
    texts = [*base, None, "", "  \n", base[3].upper(), base[3], *near, prose(rng, 30_000), "Ünï  çode\n \n tab\t. end"]
    rows = [(i, t, "en", i) for i, t in enumerate(texts)] + [(None, base[5], None, 1), (3, base[3], "en", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id long").repartition(3).cache()


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    sets, part = {r.doc_id: shingle_set(r.text) for r in rows}, {r.doc_id: r.doc_id for r in rows}
    for _ in range(len(part)):
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    part[a] = part[b] = min(part[a], part[b])
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {r.id: (r.n_shingles, r.component_id) for r in got if r.id is not None} == {i: (len(sets[i]), part[i]) for i in part}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_rows_with_a_link_pass_the_bitmaps():
    rng = np.random.default_rng(4)
    base = [rng.integers(0, 2**64, rng.integers(1, 400), np.uint64) for _ in range(40)]
    sets = [np.unique(rng.choice(base[k % 40], max(1, int(len(base[k % 40]) * rng.uniform(0.6, 1))), replace=False)) for k in range(160)]
    bits, sizes, labels = np.stack([near_duplicates.bitmap(s) for s in sets]), np.array([len(s) for s in sets]), rng.integers(0, 100, 160)
    for second in (np.zeros(160, bool), rng.random(160) < 0.4):
        found = near_duplicates.with_partner(labels, second, sizes, bits, 75)
        across = [(i, j) for i in range(160) for j in range(i) if labels[i] != labels[j] and (second[i] != second[j] or not second.any())]
        linked = {x for i, j in across if near_duplicates.linked(sets[i], sets[j], 75) for x in (i, j)}
        assert linked and found[list(linked)].all() and not found.all()


def test_near_duplicates_in_several_blocks(docs, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 3)
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()} == whole


def test_near_duplicates_compare_every_text_of_an_id(spark):
    """The id 9 stands with three texts; two of them have a near copy each."""
    share_code(spark)
    rng = random.Random(11)
    x, y = prose(rng, 80), prose(rng, 90)
    rows = [(9, x), (9, y), (9, prose(rng, 70)), (5, f"{x} end"), (4, f"{y} end"), (12, f"{y} stop")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id, r.n_shingles, r.component_id) for r in got) == [(4, 87, 4), (5, 77, 5), (9, 66, 9), (9, 76, 5), (9, 86, 4), (12, 87, 4)]


def test_exact_duplicates_and_a_second_batch(spark, docs):
    index = exact_duplicates.new_index(spark)
    got = index.add(docs).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = [(r.doc_id, hashlib.sha256((r.text or "").translate(lower).encode()).digest()) for r in docs.collect()]
    size = Counter(d for _, d in rows)
    keep = {d: max((i for i, x in rows if x == d and i is not None), default=None) for d in size}
    assert sorted((r.id or -1, bytes(r.digest), r.keep_id, r.group_size) for r in got) == sorted((i or -1, d, keep[d], size[d]) for i, d in rows)
    assert exact_duplicates.keep_unique(docs, exact_duplicates.new_index(spark)).count() == len(size)
    again = exact_duplicates.keep_unique(docs.unionByName(spark.createDataFrame([(999, "new text", "en", 0)], docs.schema)), index)
    assert again.where("doc_id = 999").count() == 1
    index.close()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_library(docs, name):
    texts = [r.text or "" for r in docs.collect()] + ["a   b", " a \n b", "don't. IT'S", "İstanbul ΣΑΣ.", "a\x1cb", "\n\n a  b", "12a ½²,"]
    enc = encoder(vocabulary_file(name))
    want = [e.ids for e in enc.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in enc.encode(texts)] == want


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_signs_and_line_breaks_leave_a_word_known(name, monkeypatch):
    enc = Encoder(vocabulary_file(name))
    asked, plain = [], enc._plain
    monkeypatch.setattr(enc, "_plain", lambda texts: asked.extend(texts) or plain(texts))
    texts = ["stone stone*** stone&&& stone### stone\nstone, stone", "stone\n\n, H\u0331 T\u0308a \u00c9COLE E\u0301cole"]
    want = [e.ids for e in enc.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in enc.encode(texts[:1])] == want[:1]
    assert "".join(asked).count("stone") <= 2  # with a space before it and without
    assert [np.frombuffer(x, "<u4").tolist() for x in enc.encode(texts)] == want


def test_packing_places_every_token_once(docs):
    vocabulary = vocabulary_file("word_bpe_49k.json")
    got = sequence_packing.pack(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), vocabulary, size=256).collect()
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    for doc_id, text in texts.items():
        pieces = sorted((r for r in got if r.doc_id == doc_id), key=lambda r: r.start)
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
        assert b"".join(r.token_ids for r in pieces) == encoder(vocabulary).encode([text])[0] + b"\x01\0\0\0"
    ends = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256
    assert sum(256 - n for n in ends.values() if n & (n - 1)) < 0.05 * sum(ends.values())


def test_best_cuts_are_the_cheapest():
    rng = np.random.default_rng(1)
    for _ in range(50):
        places = np.concatenate([[0], np.cumsum(rng.integers(1, 6, 9))])
        prices = rng.integers(0, 8, 10)

        def cost(cuts):
            at = [places[k] for k in cuts]
            return sum(10 - (b - a) for a, b in zip(at, at[1:])) + sum(prices[k] for k in cuts[1:]) if max(np.diff(at)) <= 10 else 1e9

        plans = [[0, *[k for k in range(1, 9) if bits >> (k - 1) & 1], 9] for bits in range(256)]
        found = [places.tolist().index(x) for x in sequence_packing.best_cuts(places, prices, 10)]
        assert cost(found) == min(map(cost, plans))


def test_token_files_round_trip(spark, docs, scratch):
    vocabulary = vocabulary_file("byte_bpe_50k.json")
    shards = token_files.write(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), scratch, vocabulary, length=64)
    got = token_files.read_documents(shards).orderBy("doc_id").collect()
    texts, start = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}, 0
    assert [r.doc_id for r in got] == sorted(texts)
    for r in got:
        ids = encoder(vocabulary).encode([texts[r.doc_id]])[0] + b"\0\0\0\0"
        assert (r.start, r.n_tokens, zlib.crc32(r.token_ids)) == (start, len(ids) // 4, zlib.crc32(ids))
        start += r.n_tokens
    first = shards.orderBy("shard").first().file
    ids, mask = token_files.read_sequence(token_files.open_sequences(first), 0)
    assert len(ids) == len(mask) == 64


def test_secrets_equal_regular_expressions(spark):
    """The credentials are made up for the test."""
    rng = random.Random(2)
    bits = ["token", "secret", "pass", "word", "api_key", "=", ":", " ", '"', "==", "AKIA", "ABCDEFGHIJKL", "0123456789abcdef" * 2, "é", "x.y", "12345678", "PASSWORD", "\n"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 14))) for _ in range(3000)] + [None]
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    scanner = secret_scan.Scanner(secret_scan.RULES[:3])
    for t in texts:
        want = [(m.start(), 0, m.end()) for m in assign.finditer(t or "") if len(m[1]) >= 8]
        want += [(m.start(), k, m.end()) for k, p, n in ((1, "AKIA[A-Z0-9]+", 16), (2, "[0-9a-f]+", 32)) for m in re.finditer(p, t or "") if len(m[0]) >= n]
        assert scanner.spans(t) == sorted(want)


def test_secrets_of_a_very_long_text():
    """Also with characters of several bytes; the tokens are made up for the test."""
    text = "token=abcdefgh é " * 60_000
    got = secret_scan.Scanner(secret_scan.RULES).spans(text)
    assert got == [(at, 0, at + 14) for at in range(0, len(text), 17)]


def test_private_keys_are_found_whole():
    """The keys are made up for the test."""
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    key = f"{begin}\nDEK-Info: DES-EDE3-CBC,00\n\nQUJD/+x\nREVG==\n{end}"
    scanner = secret_scan.Scanner([r for r in secret_scan.RULES if r.kind == "private_key"])
    text = f"é {key} and {begin} cut off, {key}\n{begin}\nQUJD"
    assert [text[a:b] for a, _, b in scanner.spans(text)] == [key, begin, key, begin]


def test_nearest_of_few_vectors_are_exact(spark):
    share_code(spark)
    vectors = np.random.default_rng(12).normal(size=(60, 16))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank): r.vec_id for r in nearest_vectors.nearest(rows, F.lit(True)).collect()}
    want = {q: [i for i in np.argsort(-(vectors @ vectors[q])).tolist() if i != q][:20] for q in range(60)}
    assert got == {(q, k): i for q, found in want.items() for k, i in enumerate(found, 1)}


def test_nearest_vectors_find_most_and_rank_exactly(spark):
    share_code(spark)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1200, 16)).round(3)
    vectors[5:300:9] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16)]
    got = nearest_vectors.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for q in range(0, 1200, 20):
        scores = vectors @ vectors[q]
        want = [i for i in np.lexsort((np.arange(1200), -scores.round(9))) if i != q][:20]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 21))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine)
        hits += len({r.vec_id for r in mine} & set(want))
    assert len(got) == 1200 and hits >= 0.9 * 1200


def test_repeated_passages_cover_planted_ones(spark):
    share_code(spark)
    rng = random.Random(4)
    passage = prose(rng, 55)
    texts = [f"{prose(rng, 40 + 7 * k)} {passage} {prose(rng, 60)}" for k in range(5)] + [prose(rng, 200), None, "short"]
    got = repeated_passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.first_word, r.n_words) for r in got) == [(k, 40 + 7 * k, 55) for k in range(5)]


def test_repeated_passages_equal_all_runs_of_fifty_words(spark):
    """Copies with edits at many places, one passage in very many texts, an id that stands twice, and texts that end in a match."""
    share_code(spark)
    rng = random.Random(8)
    base, common = prose(rng, 300).split(), prose(rng, 60)
    texts = [" ".join(rng.choice(WORDS) if rng.random() < 0.02 else w for w in base) for _ in range(25)]
    texts += [f"{prose(rng, rng.randint(0, 30))} {common} {prose(rng, rng.randint(0, 30))}" for _ in range(300)]
    rows = [*enumerate(texts), (7000, prose(rng, 80)), (None, common)]
    rows.append(rows[-2])
    runs = Counter(run for i, t in rows if i is not None for w in [t.split()] for run in {tuple(w[k : k + 50]) for k in range(len(w) - 49)})
    want = set()
    for i, t in rows:
        w = t.split()
        want |= {(i, k + j) for k in range(len(w) - 49) if i is not None and runs[tuple(w[k : k + 50])] > 1 for j in range(50)}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeated_passages.repeated_passages(docs.repartition(5)).collect()
    assert {(r.doc_id, r.first_word + j) for r in got for j in range(r.n_words)} == want
    assert repeated_passages.repeated_passages(docs.limit(0)).count() == 0


def test_suffixes_share_what_any_other_shares():
    rng, width = np.random.default_rng(1), repeated_passages.WINDOW
    for n in (1, 2, 60, 150):
        right, left = (np.where(rng.random((n, width)) < 0.05, rng.integers(0, 3, (n, width)), common).astype(np.uint32) for common in (7, 0))
        rows = sorted(zip(rng.integers(0, 3, n).tolist(), [w.tobytes() for w in right], [w.tobytes() for w in left], range(n)))
        batch = pa.RecordBatch.from_pylist(
            [{"id": i, "at": 100, "head": h, "right": r, "left": b} for h, r, b, i in rows],
            pa.schema([("id", pa.int64()), ("at", pa.int32()), ("head", pa.int64()), ("right", pa.binary()), ("left", pa.binary())]))
        want = []
        for h, r, b, i in rows:
            before = [k for k in range(width + 1) if any(
                (h, r[: 4 * (width - k)], b[: 4 * k]) == (h2, r2[: 4 * (width - k)], b2[: 4 * k]) for h2, r2, b2, j in rows if j != i)]
            want += [(i, 100 - max(before), 100 + repeated_passages.MINIMUM - min(before))] if before else []
        found = repeated_passages.compare(batch, np.zeros(n, bool)).to_pylist()
        assert [(f["id"], f["first"], f["end"]) for f in found] == want


@pytest.mark.parametrize("held", [repeated_passages.HELD, 40])
def test_repeated_passages_meet_across_parts_of_a_frequent_one(spark, monkeypatch, held):
    """Pairs of texts share eight words before 45 words that all texts hold; different words follow."""
    share_code(spark)
    monkeypatch.setattr(repeated_passages, "HELD", held)
    rng = random.Random(9)
    common, before = prose(rng, 45), [prose(rng, 8) for _ in range(300)]
    texts = [f"{prose(rng, 29)} start{k} {before[k % 300]} {common} end{k} {prose(rng, 30)}" for k in range(600)]
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "30", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    usual = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = repeated_passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    finally:
        for k, v in usual.items():
            spark.conf.set(k, v)
    assert sorted((r.doc_id, r.first_word, r.n_words) for r in got) == [(k, 30, 53) for k in range(600)]


def test_mixing_meets_its_targets(spark):
    share_code(spark)
    rng = random.Random(6)
    rows = [(i, prose(rng, 40), rng.choice(["a", "a", "b", None]), rng.choice(["en", "en", "de"])) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    targets = {"source": {"a": 0.4, "b": 0.3}, "lang": {"en": 0.5, "de": 0.5}}
    drawn = source_mixing.mix(docs, targets, 0.4).where("mix_drawn").toPandas()
    assert abs(drawn.mix_tokens.sum() / 160_000 - 0.4) < 0.03
    assert abs((drawn.source == "a").mean() - 0.4) < 0.04 and abs((drawn.lang == "de").mean() - 0.5) < 0.04
    assert source_mixing.mix(docs.limit(0), targets, 0.4).count() == 0


def test_mixing_drops_only_what_the_targets_require():
    shares = [np.array([0.2, 0.8]), np.array([0.5, 0.3, 0.2])]
    even = 1000 * np.outer(*shares)
    assert np.allclose(source_mixing.keep_probabilities(even, source_mixing.rake(even, shares)), 1)
    rare = np.array([[30.0, 5, 15], [400, 350, 200]])
    kept = rare * source_mixing.keep_probabilities(rare, source_mixing.rake(rare, shares))
    assert (kept <= rare).all() and abs(kept.sum() - 250) < 0.1
    assert all(np.allclose(kept.sum(axis=1 - k) / kept.sum(), share, atol=1e-4) for k, share in enumerate(shares))


def test_toxicity_is_learned_from_examples_and_unlabelled_text(spark):
    """The insult words are made up for the test."""
    share_code(spark)
    rng = random.Random(7)
    toxic = [i % 8 == 0 for i in range(1600)]
    rows = [(i, prose(rng, 60) + (" " + " ".join(rng.choices(["zorgfool", "blugface", "drekhead"], k=4)) if t else "")) for i, t in enumerate(toxic)]
    docs = spark.createDataFrame([*rows, (9999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i % 5 < 2], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.score(F.col("text"), model).alias("s")).collect()}
    unseen = [i for i in range(1600) if i % 5 >= 2]
    assert sum((got[i] >= 0.5) == toxic[i] for i in unseen) >= 0.97 * len(unseen)
    assert 0 <= got[9999] < 0.5


@pytest.mark.parametrize("insults, letters, gap", [
    (["甲乙丙丁", "戊己庚辛"], [chr(0x5000 + i) for i in range(400)], ""),
    (["understandzorg", "understandblug"], [f"understand{w} " for w in WORDS[:400]], " "),
])
def test_toxicity_reads_whole_words_and_unspaced_text(spark, insults, letters, gap):
    """The insults are made up for the test: characters inside unspaced text, and words that differ from others only at their end."""
    share_code(spark)
    rng = random.Random(10)
    toxic = [i % 8 == 0 for i in range(1600)]
    texts = ["".join(rng.choices(letters, k=30)) + gap + (rng.choice(insults) + gap if t else "") + "".join(rng.choices(letters, k=30)) for t in toxic]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i % 5 < 2], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.score(F.col("text"), model).alias("s")).collect()}
    unseen = [i for i in range(1600) if i % 5 >= 2]
    assert sum((got[i] >= 0.5) == toxic[i] for i in unseen) >= 0.97 * len(unseen)


def test_url_verdicts(spark):
    rules = [url_trust.Rule("allow", "org", "/"), url_trust.Rule("block", "bad.org", "/x")]
    link = '<a href="http://{}/">'
    rows = [(1, "http://A.bad.ORG/x?q", ""), (2, "http://good.org/a#b", link.format("friend.net")), (3, "http://friend.net", None),
            (4, "http://spam.net/y", link.format("bad.org")), (5, None, None), (6, "no url", ""), (7, "http://bad.org/xx", "")]
    got = {r.page_id: r for r in url_trust.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("a.bad.org", "/x", "bad.org/x", "block")
    assert {i: got[i].verdict for i in range(2, 8)} == {2: "allow", 3: "allow", 4: "block", 5: "allow", 6: "allow", 7: "block"}
    assert (got[5].host, got[6].path, got[3].path) == ("", "", "")


def test_trust_equals_a_matrix_power_iteration(spark):
    rng = np.random.default_rng(11)
    n = 12
    links = (rng.random((n, n)) < 0.25) * rng.random((n, n))
    links[:, 0] = rng.random(n)  # one host that all others link to
    links[3] = 0  # and one that links to none
    np.fill_diagonal(links, 0)
    share = links / np.maximum(links.sum(axis=1, keepdims=True), 1e-300)
    start = {"trust": np.eye(n)[1], "distrust": np.eye(n)[[3, 5]].mean(axis=0)}
    seeds = [(kind, f"h{i}", float(x)) for kind, v in start.items() for i, x in enumerate(v) if x]
    edges = [(kind, f"h{i}", f"h{j}", float(m[i, j])) for kind, m in (("trust", share), ("distrust", share[::-1])) for i in range(n) for j in range(n) if m[i, j]]
    got = url_trust.spread(spark.createDataFrame(seeds, "kind string, host string, start double"),
                           spark.createDataFrame(edges, "kind string, source string, target string, share double"), tolerance=1e-6).collect()
    for kind, m in (("trust", share), ("distrust", share[::-1])):
        want = 0.15 * np.linalg.solve(np.eye(n) - 0.85 * m.T, start[kind])
        scores = {r.host: r.score for r in got if r.kind == kind}
        assert np.allclose([scores.get(f"h{i}", 0.0) for i in range(n)], want, atol=1e-6)
