"""The corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.llm import bpe_transducer, exact_duplicates, near_duplicates, phrase_counts, repeated_passages, secret_scan, sequence_packing, source_mixing, token_files, toxicity, url_trust, whitening
from tablegraph.llm import nearest_vectors as vector_search
from tablegraph.llm.tokenization import vocabulary_file
from tablegraph.llm.url_trust import Rule
from tablegraph.llm.workers import corpus_table
from tablegraph.session import scratch_path

#: Hosts and paths decided by hand, before any trust is computed.
URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]

#: Shares of the corpus's tokens; what a dimension doesn't name shares the rest.
MIXING_TARGETS = {
    "source": {"src0": 0.2},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.14},
    "mix_topic": {f"topic{k}": 1 / source_mixing.TOPICS for k in range(source_mixing.TOPICS)},
}


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = sequence_packing.pack(corpus_table(spark, data_dir, "documents"), vocabulary_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page."""
    return url_trust.judge(corpus_table(spark, data_dir, "pages"), URL_RULES)


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and list what the files hold."""
    docs = corpus_table(spark, data_dir, "documents")
    shards = token_files.write(docs, scratch_path(spark, "token_files"), vocabulary_file("byte_bpe_50k.json"))
    return token_files.read_documents(shards).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all documents of equal text."""
    index = exact_duplicates.new_index(spark)
    rows = index.add(corpus_table(spark, data_dir, "documents"))
    index.close()
    return rows.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return vector_search.nearest(corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the documents hold credentials, with counts by kind and a digest of the main kinds."""

    def joined(spans: F.Column) -> F.Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    found = secret_scan.find_secrets(corpus_table(spark, data_dir, "documents"))
    main = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(joined(main), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def held_out(doc_id: F.Column) -> F.Column:
    """True for the fifth of the documents whose labels no model sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic."""
    docs, labels = (corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    seen = ~held_out(F.col("doc_id"))
    model = toxicity.train(docs.where(seen), labels.where(seen))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates.near_duplicates(corpus_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def passages_seen_elsewhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in more than one place."""
    return repeated_passages.repeated_passages(corpus_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance to be drawn for the target mix, and whether it is."""
    mixed = source_mixing.mix(corpus_table(spark, data_dir, "documents"), MIXING_TARGETS)
    return mixed.select("doc_id", "source", "lang", F.col("mix_topic").alias("topic"), F.col("mix_tokens").alias("tokens"),
                        F.col("mix_probability").alias("probability"), F.col("mix_drawn").alias("drawn"))


def byte_level_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text decoded from them."""
    tokens = bpe_transducer.encode(corpus_table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_multi_50k.tiktoken"), decoded=True)
    return tokens.select(F.col("id").alias("doc_id"), (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the four strongest components of all, one row a component."""
    white = whitening.whiten(corpus_table(spark, data_dir, "embeddings"), components=4)
    shares = F.array(*[F.lit(s) for s in white.explained]).cast("array<double>")
    rows = white.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(white.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(shares, "place").alias("explained"), F.lit(white.identity_error).alias("identity_error"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return phrase_counts.collocations(corpus_table(spark, data_dir, "documents"))
