"""Every corpus operator on empty tables, on rows of nulls, and on tables whose own columns are called like working columns."""

import pytest
from pyspark.sql import functions as F

from tablegraph.llm import (
    bpe_transducer, exact_duplicates, near_duplicates, nearest_vectors, phrase_counts, repeated_passages, secret_scan,
    sequence_packing, source_mixing, token_files, toxicity, url_trust)
from tablegraph.llm.tokenization import vocabulary_file
from tablegraph.llm.workers import share_code

CLASHING = "id long, _id long, digest string, _digest string, profile string, _profile string, mix_tokens string, tokens long, label int, score string"
TARGETS = {"source": {"a": 0.5}, "mix_topic": {"topic0": 0.125}}


@pytest.fixture(scope="module")
def odd(spark):
    """A text that stands twice in one row and once in another, an empty and a null text, and a row of nulls only."""
    share_code(spark)
    texts = [(1, "One text, twice."), (1, "One text, twice."), (2, "one TEXT, twice."), (3, ""), (4, None), (None, None)]
    rows = [(i, t, "en" if i else None, "a" if i else None, *(["x" if kind == "string" else 7 for kind in CLASHING.replace(",", "").split()[1::2]] if i else [None] * 10))
            for i, t in texts]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {CLASHING}")


def results(docs, scratch):
    """How many rows each operator on documents returns."""
    words, merges = vocabulary_file("word_bpe_49k.json"), vocabulary_file("byte_bpe_multi_50k.tiktoken")
    shards = token_files.write(docs, f"{scratch}/tokens", vocabulary_file("byte_bpe_50k.json"))
    model = toxicity.train(docs, docs.select("doc_id", F.lit(1).alias("toxic")))
    return {
        "near": near_duplicates.near_duplicates(docs).count(), "passages": repeated_passages.repeated_passages(docs).count(),
        "packed": sequence_packing.pack(docs, words).where("start = 0").count(), "files": token_files.read_documents(shards).count(),
        "secrets": secret_scan.find_secrets(docs).count(), "toxicity": docs.select(toxicity.score(docs["text"], model)).dropna().count(),
        "tokens": bpe_transducer.encode(docs, merges, decoded=True).count(), "phrases": phrase_counts.collocations(docs).count(),
    }


def test_operators_on_odd_rows(odd, scratch):
    got = results(odd, scratch)
    assert {k: got[k] for k in ("packed", "secrets", "toxicity", "tokens", "passages", "phrases")} == {
        "packed": 6, "secrets": 6, "toxicity": 6, "tokens": 6, "passages": 0, "phrases": 0}


def test_operators_on_an_empty_table(odd, scratch):
    assert set(results(odd.limit(0), scratch).values()) == {0}


def test_kept_rows_have_all_their_columns(spark, odd):
    index = exact_duplicates.new_index(spark)
    kept = exact_duplicates.keep_unique(odd, index)
    assert kept.columns == odd.columns
    assert sorted((r["doc_id"], r["_digest"], r["digest"]) for r in kept.collect()) == [(2, "x", "x"), (4, "x", "x")]
    assert exact_duplicates.keep_unique(odd, index).count() == 2  # the same documents again
    assert exact_duplicates.keep_unique(odd.withColumn("doc_id", F.col("doc_id") + 10), index).count() == 0
    index.close()


def test_mixing_replaces_only_its_own_columns(odd):
    mixed = source_mixing.mix(odd, TARGETS)
    assert sorted(mixed.columns) == sorted({*odd.columns, "mix_topic", "mix_probability", "mix_drawn"})
    assert sorted(r["mix_tokens"] for r in mixed.where("_profile = 'x'").collect()) == [0, 0, 3, 3, 3]
    assert source_mixing.mix(odd.limit(0), TARGETS).count() == 0


def test_vectors_of_another_length_take_no_part(spark):
    share_code(spark)
    rows = [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [1.0]), (4, []), (None, [1.0, 2.0]), (5, [2.0, 0.0]), (5, [2.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest(vectors, F.col("vec_id") == 1)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(1, 1, 5, 2.0), (1, 2, 2, 1.0)]
    assert nearest_vectors.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_pages_without_url_or_text(spark):
    share_code(spark)
    pages = spark.createDataFrame([(1, None, None), (1, None, None), (None, "no address", ""), (2, "http://A.org", None)], "page_id long, url string, html string")
    rules = [url_trust.Rule("allow", "org", "/")]
    got = url_trust.judge(pages, rules)
    assert got.count() == 4 and got.where("verdict is null").count() == 0
    assert url_trust.judge(pages.limit(0), rules).count() == 0
