"""Exact duplicates against a persistent index of text digests.

The index is a table bucketed and sorted by digest, one row for each distinct text ever
kept.  New documents are reduced to one row a digest, an anti-join that merges the sorted
buckets finds the digests the index lacks, and those are appended.  A text is compared
whole, with only A-Z lower-cased; a null text counts as empty.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.llm.workers import unused_name
from tablegraph.session import cut_lineage, scratch_path


def text_digest(text: Column | str) -> Column:
    """SHA-256 of a text with A-Z lower-cased, as 32 bytes."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.unhex(F.sha2(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), 256))


class DigestIndex:
    """The index table ``name``, stored at ``path``; both are kept between sessions.

    Columns: digest, keep_id (the document that stays for this text) and copies (how many
    rows of the batch that brought the text held it).
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = 64):
        self.spark, self.name, self.path, self.buckets = spark, name, path, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, copies BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def add(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Append the new texts of ``docs`` and say of every document which one stays.

        Returns id, digest, keep_id, group_size and kept, one row for each row of ``docs``.
        Among equal new texts the largest id stays (null only if all ids are null); a text
        the index knew before keeps its earlier document.  Rows that repeat both the id and
        the text are all marked as kept; ``keep_unique`` returns one of them.
        """
        rows = cut_lineage(docs.select(F.col(id_column).alias("id"), text_digest(docs[text_column]).alias("digest")), "digests")
        texts = rows.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
        new = texts.hint("merge").join(self.spark.table(self.name), "digest", "left_anti")
        new = cut_lineage(new, "new_digests")
        new.repartition(self.buckets, "digest").write.mode("append").format("parquet").option("path", self.path).bucketBy(
            self.buckets, "digest").sortBy("digest").saveAsTable(self.name)
        # Read as plain files, the index is shuffled like the rows, and a text with very many copies can be split.
        known = self.spark.read.schema("digest binary, keep_id long, copies long").parquet(self.path)
        return rows.join(known, "digest").select(
            "id", "digest", "keep_id", F.col("copies").alias("group_size"), F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))

    def close(self) -> None:
        """Forget the table's name; its files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the shared folder."""
    path = scratch_path(spark, "digest_index")
    return DigestIndex(spark, "digest_index_" + path.rsplit("/", 1)[-1], path, int(spark.conf.get("spark.sql.shuffle.partitions")))


def keep_unique(docs: DataFrame, index: DigestIndex, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one row for each text the index did not know.

    A document that the index keeps for its text stays when it comes again, so a batch may be repeated.
    """
    kept = index.add(docs, id_column, text_column).where("kept").select(F.col("digest").alias("kept_digest"), F.col("id").alias("kept_id"))
    kept = cut_lineage(kept.distinct(), "kept_digests")
    digest = unused_name(docs, "digest")
    marked = docs.withColumn(digest, text_digest(docs[text_column]))
    same = (marked[digest] == kept["kept_digest"]) & marked[id_column].eqNullSafe(kept["kept_id"])
    return marked.join(kept, same, "left_semi").dropDuplicates([digest]).drop(digest)
