"""Turn the documents table into packed training sequences.

Each stage works on all documents that the one before kept.  Its result is written as
Parquet in the shared folder and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.llm import exact_duplicates, near_duplicates, sequence_packing, source_mixing, toxicity
from tablegraph.llm.jobs import MIXING_TARGETS
from tablegraph.llm.tokenization import vocabulary_file
from tablegraph.llm.workers import corpus_table, share_code
from tablegraph.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not; the labels of the data folder train the scores."""
    model = toxicity.train(docs, corpus_table(spark, data_dir, "labels"))
    return docs.where(toxicity.score(docs["text"], model) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    index = exact_duplicates.new_index(spark)
    kept = exact_duplicates.keep_unique(docs, index)
    index.close()
    return kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near duplicates, and all rows without an id."""
    share_code(spark)
    groups = near_duplicates.near_duplicates(docs)
    dropped = cut_lineage(groups.where("id != component_id").select(F.col("id").alias("_id")).distinct(), "near_copies")
    return docs.join(dropped, docs["doc_id"] == dropped["_id"], "left_anti")


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics have their target shares of tokens."""
    share_code(spark)
    return source_mixing.mix(docs, MIXING_TARGETS).where("mix_drawn").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of all documents, placed in training sequences."""
    share_code(spark)
    return sequence_packing.pack(docs, vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the documents table."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
