"""Token ids as Arrow files of equal-length sequences that training can map into memory.

A data set is a folder of shards.  Each shard has two Arrow IPC files.  ``*.sequences.arrow``
holds fixed-size lists: ``ids`` and ``mask``, which is false for padding at the end of a
shard.  Every full batch has the same number of rows, so sequence k is found by division
and read as a view, without a copy.  ``*.documents.arrow`` lists the documents in order:
doc_id and n_tokens.  Documents follow one another without gaps, in ascending doc_id order
within and across shards.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.llm.tokenization import encoder
from tablegraph.session import cut_lineage

#: Sequences in a batch, which is what a reader holds at least.
BATCH_ROWS = 256

SHARDS = "shard int, file string, documents long, tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, token_ids binary"


class ShardWriter:
    """Writes the two files of a shard, a batch at a time."""

    def __init__(self, file: str, length: int, dtype: np.dtype):
        self.length, self.dtype = length, dtype
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])
        store, path = fs.FileSystem.from_uri(file)
        self.out = [store.open_output_stream(f"{path}.{kind}.arrow") for kind in ("sequences", "documents")]
        self.doc_schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
        self.sequences = pa.ipc.new_file(self.out[0], self.schema)
        self.documents = pa.ipc.new_file(self.out[1], self.doc_schema)
        self.rest = np.zeros(0, dtype)
        self.n_documents = self.n_tokens = 0

    def add(self, doc_ids: list[int | None], ids: list[np.ndarray]) -> None:
        sizes = [len(x) for x in ids]
        self.documents.write_batch(pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(sizes, pa.int64())], schema=self.doc_schema))
        self.n_documents += len(sizes)
        self.n_tokens += sum(sizes)
        stream = np.concatenate([self.rest, *ids]).astype(self.dtype, copy=False)
        step = BATCH_ROWS * self.length
        full = len(stream) // step * step
        for k in range(0, full, step):
            self._write(stream[k : k + step], step)
        self.rest = stream[full:]

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = pa.array(np.arange(len(ids)) < real)
        self.sequences.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length), pa.FixedSizeListArray.from_arrays(mask, self.length)], schema=self.schema))

    def close(self) -> None:
        if n := len(self.rest):
            self._write(np.pad(self.rest, (0, -n % self.length)), n)
        for x in (self.sequences, self.documents, *self.out):
            x.close()


def write(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0, length: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write every document's ids, each followed by ``end_id``, below ``folder``; return the list of shards.

    Null ids come first, and equal ids in any order; a null or empty text is ``end_id`` alone.
    A task that runs again writes files of a new name; only those in the returned list count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, writer, shard = encoder(vocabulary), None, TaskContext.get().partitionId()
        dtype = np.dtype("<u2") if max(enc.vocabulary().values()) < 1 << 16 else np.dtype("<u4")
        end, file = np.array([end_id], dtype), f"{folder}/{shard:06d}-{uuid.uuid4().hex}"
        for batch in batches:
            for k in range(0, batch.num_rows, 400):
                part = batch.slice(k, 400)
                writer = writer or ShardWriter(file, length, dtype)
                found = enc.encode(part.column(1).to_pylist())
                writer.add(part.column(0).to_pylist(), [np.concatenate([np.frombuffer(x, "<u4").astype(dtype), end]) for x in found])
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"shard": shard, "file": file, "documents": writer.n_documents, "tokens": writer.n_tokens}],
                                             pa.schema([("shard", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    return cut_lineage(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, SHARDS), "token_shards")


def open_sequences(file: str) -> pa.ipc.RecordBatchFileReader:
    """A shard's sequences; a local file is mapped into memory."""
    store, path = fs.FileSystem.from_uri(file)
    path += ".sequences.arrow"
    return pa.ipc.open_file(pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path))


def read_sequence(reader: pa.ipc.RecordBatchFileReader, k: int) -> tuple[np.ndarray, pa.Array]:
    """The ids of sequence k, a view on the file's bytes, and its mask."""
    batch = reader.get_batch(k // BATCH_ROWS)
    row = k % BATCH_ROWS
    return batch.column(0)[row].values.to_numpy(), batch.column(1)[row].values


def _documents(file: str, before: int) -> Iterator[pa.RecordBatch]:
    """A shard's documents with their ids, which may run on from batch to batch."""
    sequences = open_sequences(file)
    store, path = fs.FileSystem.from_uri(file)
    held, batch = np.zeros(0, "<u4"), 0
    with store.open_input_file(f"{path}.documents.arrow") as f:
        documents = pa.ipc.open_file(f)
        for k in range(documents.num_record_batches):
            part = documents.get_batch(k)
            ends = np.cumsum(part.column(1).to_numpy())
            found = [held]
            while sum(map(len, found)) < ends[-1]:
                ids = sequences.get_batch(batch).column(0)
                found.append(ids.values.to_numpy().astype("<u4"))
                batch += 1
            held = np.concatenate(found)
            starts = np.concatenate([[0], ends[:-1]])
            tokens = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer((np.concatenate([[0], ends]) * 4).astype(np.int32)), pa.py_buffer(held)])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(before + starts), part.column(1), tokens], ["doc_id", "start", "n_tokens", "token_ids"])
            before, held = before + int(ends[-1]), held[ends[-1] :]


def read_documents(shards: DataFrame) -> DataFrame:
    """Every document as the files hold it: doc_id, start (ids of all documents before it), n_tokens, token_ids.

    ``token_ids`` are unsigned 32-bit little-endian.  The list of shards has one row a file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _documents(row["file"], row["before"])

    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    listed = cut_lineage(shards.select("shard", "file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before")), "token_offsets")
    tasks = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return listed.repartition(tasks, "shard").select("file", "before").mapInArrow(run, DOCUMENTS)
