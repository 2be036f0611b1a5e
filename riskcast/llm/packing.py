"""Packing documents into training windows with their lexical neighbours.

The corpus is encoded once and stored, and dealt into shards of bounded size by
likeness: each document has a short sketch of its rare terms, a sample's sketches are
split in two until each part fits a shard, and a document goes where the nearest part
goes. Each shard has a BM25 index, over token ids and with the document frequencies of
the whole corpus. A seed document opens a window, and the index returns its unused
neighbours, best first, which fill the window; the one that no longer fits is cut, and
its rest opens the next window. So every window is full, except that a shard's last ids
are cut into sequences whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcast.llm.batches import binary_runs, of_schema, return_freed_memory, slices
from riskcast.llm.tokens import encoder, ranges
from riskcast.session import new_work_dir

TEXT_BYTES = 2 << 20  # encoded at once
SHARD_TOKENS = 4_000_000
SHARD_DOCUMENTS = 8192
SKETCH = 128  # numbers that stand for a document's terms
# Documents whose sketches the driver sees: so many a shard, and at most so many (512 bytes each).
SAMPLE_PER_SHARD, SAMPLE_AT_MOST = 256, 200_000
COMPARED_AT_ONCE = 1024  # sketches
COMMON = 1 / 8  # of a shard's documents: terms in more of them have a row of weights for all
K1, B = 1.2, 0.75  # the usual BM25 constants

_PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
           "sequence_id long, offset long")


def _id_type(n_ids: int) -> str:
    """Little-endian integers that hold ids below ``n_ids``: stored and shuffled ids take half the room
    where two bytes are enough."""
    return "<u2" if n_ids <= 1 << 16 else "<u4"


def encode_documents(docs: DataFrame, vocabulary: str, end_id: int, n_ids: int) -> DataFrame:
    """(doc_id, ids): each text's ids and the end id, as integers of ``_id_type``."""
    def encode(batches):
        tokenizer = encoder(vocabulary)
        schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])
        for batch in slices(batches, "text", TEXT_BYTES):
            ids, bounds = tokenizer.encode(batch.column("text"))
            closed = np.insert(ids.astype(_id_type(n_ids)), bounds[1:], end_id)
            yield of_schema(schema, [batch.column("doc_id"),
                                     binary_runs(closed, bounds + np.arange(len(bounds)))])
        return_freed_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids binary")


def _as_arrays(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a binary column in one array, and where each row's start."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] // np.dtype(kind).itemsize
    return np.frombuffer(data, kind)[bounds[0]:bounds[-1]], bounds - bounds[0]


def document_frequencies(encoded: DataFrame, n_ids: int) -> tuple[np.ndarray, int]:
    """In how many documents each id occurs, and the number of documents."""
    def count(batches):
        totals, n = np.zeros(n_ids, np.int64), 0
        for batch in batches:
            ids, bounds = _as_arrays(batch.column("ids"), _id_type(n_ids))
            for start, stop in zip(bounds[:-1], bounds[1:]):
                totals[ids[start:stop]] += 1  # a repeated id counts once
            n += batch.num_rows
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)),
                                          pa.array(np.append(totals[seen], n))], names=["id", "n"])

    # At most one row per id of the vocabulary reaches the driver.
    rows = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(
        F.sum("n").alias("n")).toArrow()
    ids, n = rows.column("id").to_numpy(), rows.column("n").to_numpy()
    found = np.zeros(n_ids, np.int64)
    found[ids[ids >= 0]] = n[ids >= 0]
    return found, int(n[ids < 0].sum())


@lru_cache(maxsize=1)
def _signs(n_ids: int) -> np.ndarray:
    return np.random.default_rng(1).integers(0, 2, (n_ids, SKETCH), np.int8) * np.int8(2) - np.int8(1)


def sketches(ids: np.ndarray, bounds: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """A row of length 1 per document; documents that share rare terms have near rows."""
    signs, found = _signs(len(idf)), np.zeros((len(bounds) - 1, SKETCH), np.float32)
    weight = np.sqrt(idf).astype(np.float32)  # in a product of two rows a shared term counts by its idf
    last = np.zeros(len(idf), np.int64)
    for k, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:])):
        own, place = ids[start:stop], np.arange(stop - start)
        last[own] = place
        own = own[last[own] == place]  # each id once
        found[k] = weight[own] @ signs[own]
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def _centres(sample: np.ndarray, share: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """The means of parts of these ``rows`` of ``sample`` whose shares sum to 1 at most, like parts side by side."""
    points = sample[rows]
    if share[rows].sum() > 1 and len(points) > 1:
        a = points[(points @ points.mean(axis=0)).argmin()].copy()
        b = points[(points @ a).argmin()].copy()
        for _ in range(8):
            along = points @ (b - a)
            # No side gets less than a fifth, so that the number of steps stays small.
            right = along > np.clip((b @ b - a @ a) / 2, *np.quantile(along, [0.2, 0.8]))
            if not right.any() or right.all():
                break
            a, b = points[~right].mean(axis=0), points[right].mean(axis=0)
        else:
            del points  # else every step down would hold one more copy of the sample
            return _centres(sample, share, rows[~right]) + _centres(sample, share, rows[right])
    return [points.mean(axis=0)]


class Grouping:
    """Which shard a document belongs to, by its sketch."""

    def __init__(self, points: np.ndarray, share: np.ndarray):
        """``share``: the part of a shard that each sampled document stands for."""
        self.centres = np.stack(_centres(points, share, np.arange(len(points))))
        sizes = np.bincount(self.nearest(points), share, len(self.centres))
        self.first, self.n = np.zeros(len(sizes), np.int64), np.ceil(np.maximum(sizes, 1e-9)).astype(np.int64)
        shard, room = -1, 0.0
        for k, size in enumerate(sizes):
            if size > room:  # else it joins the part before it
                shard, room = shard + 1, self.n[k]
            self.first[k] = shard
            room = room - size if self.n[k] == 1 else 0.0
            shard += self.n[k] - 1

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """The part with the nearest centre. A large corpus has thousands, so few points at a time meet them."""
        half, found = (self.centres ** 2).sum(axis=1) / 2, np.zeros(len(points), np.int64)
        for k in range(0, len(points), COMPARED_AT_ONCE):
            found[k:k + COMPARED_AT_ONCE] = (points[k:k + COMPARED_AT_ONCE] @ self.centres.T - half).argmax(axis=1)
        return found

    def shards(self, points: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Parts that no split makes smaller, as those of copies, are dealt out by row number."""
        part = self.nearest(points)
        return self.first[part] + rows % self.n[part]


def _shares(sizes: np.ndarray) -> np.ndarray:
    """The part of a shard that documents of these sizes take; a quarter is left for errors of the sample."""
    return np.maximum(sizes / SHARD_TOKENS, 1 / SHARD_DOCUMENTS) / 0.75


def group_by_likeness(encoded: DataFrame, idf: np.ndarray, n_docs: int) -> DataFrame:
    """Add ``shard`` and ``row``, a number of its own for each row, to ``encoded`` (doc_id, ids)."""
    shared = encoded.sparkSession.sparkContext.broadcast(idf)  # one number per vocabulary id
    kind = _id_type(len(idf))
    tokens = (encoded.agg(F.sum(F.octet_length("ids"))).first()[0] or 0) / np.dtype(kind).itemsize
    n_shards = max(tokens / SHARD_TOKENS, n_docs / SHARD_DOCUMENTS)
    grouping = None
    if n_shards > 1:
        def sketch(batches):
            for batch in slices(batches, "ids"):
                ids, bounds = _as_arrays(batch.column("ids"), kind)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes() for x in sketches(ids, bounds, shared.value)], pa.binary()),
                     pa.array(np.diff(bounds))], names=["sketch", "size"])

        drawn = min(1.0, min(SAMPLE_PER_SHARD * (n_shards + 8), SAMPLE_AT_MOST) / n_docs)
        sample = encoded.select("ids").sample(drawn, 1).mapInArrow(sketch, "sketch binary, size long").toArrow()
        if sample.num_rows:
            points = _as_arrays(sample.column("sketch").combine_chunks(), "<f4")[0].reshape(-1, SKETCH)
            sizes = sample.column("size").to_numpy()
            del sample
            grouping = Grouping(points, _shares(sizes) * n_docs / len(points))
    groups = encoded.sparkSession.sparkContext.broadcast(grouping)

    def deal(batches):
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches, "ids"):
            rows = row + np.arange(batch.num_rows)
            row += batch.num_rows
            shard = np.zeros(batch.num_rows, np.int64)
            if groups.value:
                shard = groups.value.shards(sketches(*_as_arrays(batch.column("ids"), kind), shared.value), rows)
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(rows), batch.column("doc_id"),
                                              batch.column("ids")], names=["shard", "row", "doc_id", "ids"])

    return encoded.select("doc_id", "ids").mapInArrow(deal, "shard long, row long, doc_id long, ids binary")


class Bm25Index:
    """Which documents of a shard hold which ids, with each pair's BM25 weight."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, idf: np.ndarray):
        self.n = len(bounds) - 1
        sizes = np.diff(bounds)
        keys = ids.astype(np.int64) * self.n + np.repeat(np.arange(self.n), sizes)
        keys.sort()
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        often = np.diff(first, append=len(keys))
        keys = keys[first]
        term, self.doc = (x.astype(np.int32) for x in np.divmod(keys, max(self.n, 1)))
        spread = K1 * (1 - B + B * sizes / max(sizes.mean(), 1)) if self.n else sizes
        self.weight = idf[term] * often * (K1 + 1) / (often + spread[self.doc])
        self.list_at = np.flatnonzero(np.diff(term, prepend=-1))
        self.list_size = np.diff(self.list_at, append=len(term))
        self.list_of = np.repeat(np.arange(len(self.list_at), dtype=np.int32), self.list_size)
        common = np.flatnonzero(self.list_size > COMMON * self.n)
        self.row_of = np.full(len(self.list_at), -1)
        self.row_of[common] = np.arange(len(common))
        self.common = np.zeros((len(common), self.n), np.float32)
        hits = ranges(self.list_at[common], self.list_size[common])
        self.common[self.row_of[self.list_of[hits]], self.doc[hits]] = self.weight[hits]
        self.by_doc = np.argsort(self.doc, kind="stable").astype(np.int32)
        self.doc_at = np.searchsorted(self.doc[self.by_doc], np.arange(self.n + 1))

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every document for all terms of document ``seed``."""
        lists = self.list_of[self.by_doc[self.doc_at[seed]:self.doc_at[seed + 1]]]
        row = self.row_of[lists]
        held = np.zeros(len(self.common), np.float32)
        held[row[row >= 0]] = 1
        lists = lists[row < 0]
        hits = ranges(self.list_at[lists], self.list_size[lists])
        return np.bincount(self.doc[hits], self.weight[hits], minlength=self.n) + held @ self.common


def fill_windows(sizes: np.ndarray, neighbours, length: int) -> np.ndarray:
    """Rows (document, start, length, sequence, offset) that use every id of documents
    of these sizes once; ``neighbours(seed)`` scores all documents for a seed."""
    used = np.zeros(len(sizes), np.int64)
    open_ = sizes > 0
    pieces, sequence, seed = [], 0, 0

    def put(doc, n, offset):
        pieces.append((doc, used[doc], n, sequence, offset))
        used[doc] += n
        open_[doc] = used[doc] < sizes[doc]

    left, current = int(sizes.sum()), None
    while left >= length:
        if current is None or not open_[current]:
            while not open_[seed]:
                seed += 1
            current = seed
        n = int(min(length, sizes[current] - used[current]))
        put(current, n, 0)
        if n < length:
            score = np.where(open_, neighbours(current), -1.0)
            while n < length:
                current = int(score.argmax())
                more = int(min(length - n, sizes[current] - used[current]))
                put(current, more, n)
                score[current] = -1.0
                n += more
        sequence, left = sequence + 1, left - length
    rest = [current] if current is not None and open_[current] else []
    rest += [d for d in np.flatnonzero(open_) if d not in rest]
    room, offset = 0, 0
    for doc in rest:
        while open_[doc]:
            if not room:
                room, offset = 1 << (left.bit_length() - 1), 0
                left -= room
            n = int(min(room, sizes[doc] - used[doc]))
            put(doc, n, offset)
            room, offset = room - n, offset + n
            sequence += not room
    return np.array(pieces, dtype=np.int64).reshape(-1, 5)


def _bounded(sizes: np.ndarray):
    """Runs (first, past-last) of documents of these sizes that fit a shard each (or a single larger
    document): one run, unless the sample has misjudged a shard."""
    start, ends = 0, np.cumsum(sizes)
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + SHARD_TOKENS, "right")))
        stop = min(stop, start + SHARD_DOCUMENTS)
        yield start, stop
        start = stop


def pack_encoded(grouped: DataFrame, idf: np.ndarray, length: int = 2048) -> DataFrame:
    """Pieces of the documents of ``grouped`` (shard, row, doc_id, ids) in their windows."""
    shared = grouped.sparkSession.sparkContext.broadcast(idf)  # one number per vocabulary id

    def pack(shard: pa.Table) -> pa.Table:
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                            ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                            ("sequence_id", pa.int64()), ("offset", pa.int64())])
        sequence, found = shard.column("shard")[0].as_py() << 33, []
        shard = shard.select(["row", "doc_id", "ids"]).sort_by("row").combine_chunks()
        all_ids, all_bounds = _as_arrays(shard.column("ids").chunk(0), _id_type(len(idf)))
        for first, last in _bounded(np.diff(all_bounds)):
            bounds = all_bounds[first:last + 1] - all_bounds[first]
            ids, sizes = all_ids[all_bounds[first]:all_bounds[last]], np.diff(bounds)
            index = Bm25Index(ids, bounds, shared.value)
            doc, start, n, own, offset = fill_windows(sizes, index.scores, length).T
            for k in range(0, len(doc), 2048):
                part = slice(k, k + 2048)
                values, lengths = gather_pieces(ids, bounds[doc[part]] + start[part], n[part])
                found.append(of_schema(schema, [
                    shard.column("doc_id").chunk(0).take(pa.array(first + doc[part])), start[part], n[part],
                    binary_runs(values.astype("<u4"), lengths), sizes[doc[part]], sequence + own[part],
                    offset[part]]))
            sequence += int(own.max(initial=-1)) + 1
        return pa.Table.from_batches(found, schema)

    return grouped.groupBy("shard").applyInArrow(pack, _PIECES)


def gather_pieces(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
    return ids[ranges(starts, sizes)], np.concatenate([[0], np.cumsum(sizes)])


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 1,
                   length: int = 2048) -> DataFrame:
    """Pack all of ``docs`` (doc_id, text) into sequences of at most ``length`` ids.

    One row per piece: doc_id, start (ids of its document before it), length, ids
    (binary, little-endian unsigned 32-bit), doc_tokens (with the end id),
    sequence_id and offset (its place there). A missing or empty text consists of
    its end id. Repeated and missing ids are documents like any other; other
    columns are left out; an empty table gives no piece.
    """
    spark: SparkSession = docs.sparkSession
    stored = new_work_dir(spark, "encoded-documents")
    n_ids = max(encoder(vocabulary).size, end_id + 1)
    encode_documents(docs, vocabulary, end_id, n_ids).write.parquet(stored)
    encoded = spark.read.schema("doc_id long, ids binary").parquet(stored)
    found, n_docs = document_frequencies(encoded, n_ids)
    idf = np.log1p((n_docs - found + 0.5) / (found + 0.5)).astype(np.float64)
    return pack_encoded(group_by_likeness(encoded, idf, n_docs), idf, length)
