"""Token files for training: equal-length sequences in Arrow files that readers map into memory.

Documents are sorted by id and dealt to shards. A shard is two Arrow IPC files: `.sequences` holds
the shard's ids one document after another, cut into fixed-size lists with a mask that is 0 on the
padding at its end; `.documents` says where each document begins and how many ids it has. All
record batches but the last hold the same number of sequences, so sequence i is found by division.
A manifest names the files that belong to the result, so a repeated task leaves nothing behind that
a reader could take for data.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlab.llm import tables
from feedlab.llm.bpe import text_encoder, word_tokenizer
from feedlab.llm.words import slices
from feedlab.session import job_dir

LENGTH = 1024
BATCH = 256
MANIFEST = "shard int, file string, n_documents long, n_ids long"
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_ids", pa.int64())])


def sequence_schema(length: int, largest_id: int) -> pa.Schema:
    """Ids take two bytes where all fit, else four; masks take a bit each."""
    kind = pa.uint16() if largest_id < 1 << 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path)


class ShardWriter:
    """Writes one shard; holds one record batch of ids at most."""

    def __init__(self, path: str, largest_id: int, length: int = LENGTH, batch: int = BATCH):
        store, name = _open(path)
        self.schema = sequence_schema(length, largest_id)
        self.length, self.size, self.left, self.n_ids = length, length * batch, b"", 0
        self.stack = contextlib.ExitStack()
        self.sequences, self.documents = (
            self.stack.enter_context(pa.ipc.new_file(self.stack.enter_context(store.open_output_stream(f"{name}.{kind}")), schema))
            for kind, schema in (("sequences", self.schema), ("documents", DOCUMENTS))
        )

    def _write(self, data: bytes) -> None:
        ids = np.frombuffer(data, "<u4")
        padded = np.zeros(-(-len(ids) // self.length) * self.length, self.schema.field("ids").type.value_type.to_pandas_dtype())
        padded[: len(ids)] = ids
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, np.arange(len(padded)) < len(ids))]
        self.sequences.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def add(self, doc_ids: pa.Array, ids: list[bytes]) -> None:
        counts = np.array([len(x) // 4 for x in ids], np.int64)
        starts = self.n_ids + np.cumsum(counts) - counts
        self.documents.write_batch(pa.RecordBatch.from_arrays([doc_ids, pa.array(starts), pa.array(counts)], schema=DOCUMENTS))
        self.n_ids += int(counts.sum())
        data = memoryview(b"".join([self.left, *ids]))
        step = 4 * self.size
        whole = len(data) // step * step
        for at in range(0, whole, step):
            self._write(data[at : at + step])
        self.left = bytes(data[whole:])

    def close(self) -> None:
        if self.left:
            self._write(self.left)
        self.stack.close()


def write_sequences(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                    text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Encode every text of `docs`, end it with `end_id` and write all ids in ascending order of
    the documents' ids below `path`, which all executors must reach. Returns the manifest, one row
    per shard, itself written to shared storage.

    A null or empty text is the end id alone. Null document ids come first; rows that share an id
    are ordered by a hash of their text. Other columns are ignored. Without rows there are no shards.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, n = None, 0
        for whole in batches:
            for batch in slices(whole, "text"):
                if writer is None:
                    file = f"{path}/{uuid.uuid4().hex}"
                    encoder = text_encoder(tokenizer_file)
                    writer = ShardWriter(file, max(end_id, encoder.tokenizer.get_vocab_size() - 1), length)
                writer.add(batch.column("doc_id"), [x + end for x in encoder.encode(batch.column("text"))])
                n += batch.num_rows
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"shard": pa.array([TaskContext.get().partitionId()], pa.int32()), "file": [file], "n_documents": [n], "n_ids": [writer.n_ids]})

    store, name = _open(path)
    store.create_dir(name, recursive=True)
    order = ["doc_id", F.xxhash64("text")]
    shards = source.repartitionByRange(*order).sortWithinPartitions(*order)
    return tables.stored(shards.mapInArrow(run, MANIFEST), "sequence-manifest")


def _documents_of(file: str) -> Iterator[pa.RecordBatch]:
    store, name = _open(file)
    with store.open_input_file(f"{name}.documents") as index, store.open_input_file(f"{name}.sequences") as data:
        documents, sequences = pa.ipc.open_file(index), pa.ipc.open_file(data)
        left, batch = b"", 0
        for i in range(documents.num_record_batches):
            found = documents.get_batch(i)
            counts = found.column("n_ids").to_numpy()
            parts, have = [left], len(left)
            while have < 4 * counts.sum():
                parts.append(sequences.get_batch(batch).column("ids").values.to_numpy().astype("<u4").tobytes())
                have, batch = have + len(parts[-1]), batch + 1
            stream = b"".join(parts)
            ends = 4 * np.cumsum(counts)
            ids = [stream[e - 4 * n : e] for e, n in zip(ends, counts, strict=True)]
            left = stream[ends[-1] if len(ends) else 0 :]
            yield pa.RecordBatch.from_arrays([found.column("doc_id"), found.column("start"), pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"])


def read_sequences(manifest: DataFrame) -> DataFrame:
    """The documents of written shards: doc_id, start (ids of all documents before it) and ids
    (little-endian unsigned 32-bit integers, the end id included)."""
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = manifest.select("file", F.coalesce(before, F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for found in _documents_of(row["file"]):
                    yield found.set_column(1, "start", pa.array(found.column("start").to_numpy() + row["before"]))

    shards = max(1, manifest.count())
    return placed.repartition(shards).mapInArrow(run, "doc_id long, start long, ids binary")


def map_sequences(file: str) -> pa.ipc.RecordBatchFileReader:
    """A local shard mapped into memory: its batches are views of the file, not copies."""
    return pa.ipc.open_file(pa.memory_map(f"{file}.sequences"))


def sequence(shard: pa.ipc.RecordBatchFileReader, i: int, batch: int = BATCH) -> tuple[np.ndarray, np.ndarray]:
    """The ids of sequence i of a mapped shard and its mask as packed bits, first bit lowest, both
    views of the file. Lengths are multiples of 8."""
    found = shard.get_batch(i // batch)
    ids, mask = found.column("ids"), found.column("mask")
    length, row = ids.type.list_size, i % batch
    bits = np.frombuffer(mask.values.buffers()[1], np.uint8)[row * length // 8 : (row + 1) * length // 8]
    return ids.values.to_numpy(zero_copy_only=True)[row * length : (row + 1) * length], bits


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every whole text of `documents` written as token sequences and read back."""
    docs = tables.read(spark, tables_dir, "documents", "doc_id", "text")
    manifest = write_sequences(docs, job_dir(spark, "token-sequences", fresh=True), word_tokenizer(), end_id=2)
    return read_sequences(manifest).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
