"""Token ids of a corpus as equal-length sequences in Arrow files.

The documents' ids, each document closed by an end id, form one stream in
ascending order of ``doc_id``. Every file holds a contiguous part of it, cut into
sequences of ``length`` ids: record batches of two fixed-size-list columns,
``ids`` (the smallest unsigned type that fits the vocabulary) and ``mask`` (true
for ids, false for the padding that fills a file's last sequence). Nothing is
compressed, so sequence n of a memory-mapped file is a slice of it, without a copy.

An index in Parquet says where each document lies. A lost task writes a new file
under a new name, and only files that the index names belong to the set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskcast.llm.batches import binary_runs, of_schema, slices
from riskcast.llm.tokens import encoder

SEQUENCES_PER_BATCH = 256
_INDEX = "doc_id long, file string, file_start long, n_tokens long"


def file_system(uri: str):
    """(Arrow file system, path) of a folder or file that all executors reach."""
    import pyarrow.fs as pafs

    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class SequenceWriter:
    """Writes one file; ids of any number go in, full batches go out."""

    def __init__(self, sink, length: int, id_type: pa.DataType):
        self.length, self.id_type = length, id_type
        self.schema = pa.schema([("ids", pa.list_(id_type, length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def append(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.id_type.to_pandas_dtype()))
        self.n_waiting += len(ids)
        full = self.length * SEQUENCES_PER_BATCH
        if self.n_waiting >= full:
            ids = np.concatenate(self.waiting)
            n = len(ids) // full * full
            for start in range(0, n, full):
                self._write(ids[start:start + full], full)
            self.waiting, self.n_waiting = [ids[n:].copy()], len(ids) - n

    def _write(self, ids: np.ndarray, n_real: int) -> None:
        mask = pa.array(np.arange(len(ids)) < n_real)
        self.writer.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
             pa.FixedSizeListArray.from_arrays(mask, self.length)], schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            ids = np.concatenate(self.waiting)
            padding = np.zeros(-len(ids) % self.length, dtype=ids.dtype)
            self._write(np.concatenate([ids, padding]), len(ids))
        self.writer.close()


def _write_files(root: str, vocabulary: str, end_id: int, length: int):
    def write(batches):
        import uuid

        encode = encoder(vocabulary)
        id_type = pa.uint16() if max(encode.size, end_id + 1) <= 1 << 16 else pa.uint32()
        schema = pa.schema([("doc_id", pa.int64()), ("file", pa.string()),
                            ("file_start", pa.int64()), ("n_tokens", pa.int64())])
        writer, name, done = None, f"part-{uuid.uuid4().hex}.arrow", 0
        for batch in slices(batches, "text"):
            if writer is None:
                fs, folder = file_system(root)
                fs.create_dir(folder, recursive=True)
                sink = fs.open_output_stream(f"{folder}/{name}")
                writer = SequenceWriter(sink, length, id_type)
            ids, bounds = encode.encode(batch.column("text"))
            writer.append(np.insert(ids, bounds[1:], end_id))
            sizes = np.diff(bounds) + 1
            yield of_schema(schema, [batch.column("doc_id"), pa.array([name] * len(sizes)),
                                     done + np.cumsum(sizes) - sizes, sizes])
            done += int(sizes.sum())
        if writer is not None:
            writer.close()
            sink.close()

    return write


def write_sequences(docs: DataFrame, root: str, vocabulary: str, end_id: int = 0,
                    length: int = 2048) -> None:
    """Encode ``docs`` (doc_id, text) and write ``<root>/files`` and ``<root>/index``.

    A missing or empty text has its end id only. Repeated and missing ids are
    documents like any other (missing ones come first); other columns are left
    out. An empty table gives an empty index and no file.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(
        F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    placed = ordered.mapInArrow(_write_files(f"{root}/files", vocabulary, end_id, length), _INDEX)
    placed.write.parquet(f"{root}/index")


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies: doc_id, file, file_start, n_tokens, and ``start``, the
    number of ids of all documents before it."""
    index = spark.read.schema(_INDEX).parquet(f"{root}/index")
    # One row per file is left when files are put in order.
    files = index.groupBy("file").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                      F.sum("n_tokens").alias("n"))
    order = Window.orderBy(F.col("first").asc_nulls_first(), "last", "file")
    starts = files.select("file", (F.sum("n").over(order) - F.col("n")).alias("before"))
    return index.join(starts, "file").select(
        "doc_id", "file", "file_start", "n_tokens",
        (F.col("before") + F.col("file_start")).alias("start"))


def open_sequences(path: str) -> pa.ipc.RecordBatchFileReader:
    """A file's sequences for random access; a local file is mapped, not read."""
    fs, name = file_system(path)
    local = fs.type_name == "local"
    return pa.ipc.open_file(pa.memory_map(name) if local else fs.open_input_file(name))


def ids_between(file: pa.ipc.RecordBatchFileReader, start: int, stop: int) -> np.ndarray:
    """The ids from position ``start`` to ``stop`` of a file's part of the stream."""
    per_batch = file.schema.field("ids").type.list_size * SEQUENCES_PER_BATCH
    parts = [np.zeros(0, np.uint32)]
    while start < stop:
        k, at = divmod(start, per_batch)
        ids = file.get_batch(k).column("ids").flatten().to_numpy()
        parts.append(ids[at:at + stop - start])
        start += len(parts[-1])
    return np.concatenate(parts).astype("<u4")


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's ids, read back from the files: the index and ``ids``, binary,
    little-endian unsigned 32-bit integers."""
    index = read_index(spark, root)
    names = index.columns

    def read(batches):
        schema = pa.schema([("doc_id", pa.int64()), ("file", pa.string()), ("file_start", pa.int64()),
                            ("n_tokens", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
        name, file = None, None
        for whole in batches:
            for batch in (whole.slice(k, 512) for k in range(0, whole.num_rows, 512)):
                found = []
                for at, start, n in zip(batch.column("file").to_pylist(),
                                        batch.column("file_start").to_pylist(),
                                        batch.column("n_tokens").to_pylist()):
                    if at != name:
                        name, file = at, open_sequences(f"{root}/files/{at}")
                    found.append(ids_between(file, start, start + n))
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in found])])
                ids = binary_runs(np.concatenate([np.zeros(0, "<u4"), *found]), bounds)
                yield of_schema(schema, [batch.column(n) for n in names] + [ids])

    # Neighbours stay together: a task reads runs of a few files.
    return index.repartitionByRange("start").sortWithinPartitions("start").mapInArrow(
        read, _INDEX + ", start long, ids binary")
