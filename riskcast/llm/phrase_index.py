"""Finding benchmark passages in a training corpus with a positional inverted index.

The corpus is indexed once, in shards of a few megabytes of text. A shard stores,
for each of its words, the sorted positions at which the word stands. A phrase is
found by intersecting position lists, each moved back by its word's place in the
phrase: the rarest word's list comes first, so most phrases end after one or two
short lists. A proximity match needs all words of a phrase within a span, in any
order.

Words are runs of ASCII letters and digits and of all non-ASCII characters, with
A-Z lower-cased; they are kept as 64-bit hashes. The phrases searched for are sent
to the shards in blocks of bounded size, however large their table is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcast.llm.batches import of_schema, slices
from riskcast.llm.words import ALPHANUMERIC, word_hashes
from riskcast.session import new_work_dir, passing_work_dir

WINDOW = 10
BLOCK_BYTES = 16 << 20

# One row per shard; binary columns are little-endian arrays.
_SHARD = ("shard long, doc_ids array<long>, first_word binary, terms binary, list_ends binary, "
          "positions binary")
_FOUND = "shard long, row int, doc_id long, n_words long, item_id string, spans array<struct<first:int,last:int>>"


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the index of ``docs`` (doc_id, text) to ``path`` and return it."""
    def index(batches):
        schema = pa.schema([("shard", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            ("first_word", pa.binary()), ("terms", pa.binary()),
                            ("list_ends", pa.binary()), ("positions", pa.binary())])
        shard = TaskContext.get().partitionId() << 33
        for batch in slices(batches, "text"):
            words, first_word = word_hashes(batch.column("text"), ALPHANUMERIC)
            order = np.argsort(words, kind="stable").astype(np.int32)
            ordered = words[order]
            last = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True)) if len(words) else order
            yield of_schema(schema, [
                [shard], pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                [first_word.astype(np.int32).tobytes()], [ordered[last].tobytes()],
                [(last + 1).astype(np.int32).tobytes()], [order.tobytes()]])
            shard += 1

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, _SHARD).write.parquet(path)
    return docs.sparkSession.read.schema(_SHARD).parquet(path)


class Shard:
    """One shard's position lists."""

    def __init__(self, first_word: bytes, terms: bytes, list_ends: bytes, positions: bytes):
        self.first_word = np.frombuffer(first_word, np.int32)
        self.terms = np.frombuffer(terms, np.uint64)
        self.list_ends = np.concatenate([[0], np.frombuffer(list_ends, np.int32)])
        self.positions = np.frombuffer(positions, np.int32)

    def lists(self, words: np.ndarray) -> np.ndarray:
        """The number of each word's list, or -1."""
        if not len(self.terms):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)

    def _positions(self, number: int) -> np.ndarray:
        return self.positions[self.list_ends[number]:self.list_ends[number + 1]]

    def _within_a_document(self, first: np.ndarray, last: np.ndarray):
        doc = np.searchsorted(self.first_word, first, "right") - 1
        return doc, last < self.first_word[np.minimum(doc + 1, len(self.first_word) - 1)]

    def phrase(self, lists: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Where the phrase of the words with these lists starts (all lists exist)."""
        order = np.argsort(sizes, kind="stable")
        starts = self._positions(lists[order[0]]) - order[0]
        for k in order[1:]:
            if not len(starts):
                return starts
            other = self._positions(lists[k])
            at = np.minimum(np.searchsorted(other, starts + k), len(other) - 1)
            starts = starts[other[at] == starts + k]
        return starts[self._within_a_document(starts, starts + len(lists) - 1)[1]]

    def windows(self, words: np.ndarray, window: int) -> np.ndarray:
        """(start, length) of every place where ``window`` consecutive words of ``words``
        stand (all of them, if they are fewer)."""
        length = min(window, len(words))
        if not length:
            return np.zeros((0, 2), np.int64)
        lists = self.lists(words)
        sizes = np.where(lists < 0, 0, self.list_ends[lists + 1] - self.list_ends[lists])
        there = np.convolve(lists >= 0, np.ones(length, int), "valid") == length
        found = [np.zeros(0, np.int64)]
        for k in np.flatnonzero(there):
            found.append(self.phrase(lists[k:k + length], sizes[k:k + length]))
        starts = np.unique(np.concatenate(found))
        return np.stack([starts, np.full(len(starts), length)], axis=1)

    def near(self, words: np.ndarray, within: int) -> np.ndarray:
        """(start, length) of the shortest span from each start that holds all of the
        words, in any order, if it has ``within`` words at most."""
        lists = np.unique(self.lists(words))
        if not len(words) or lists[0] < 0:
            return np.zeros((0, 2), np.int64)
        sizes = self.list_ends[lists + 1] - self.list_ends[lists]
        rarest = self._positions(lists[sizes.argmin()])
        starts = np.unique(np.concatenate([self._positions(k) for k in lists]))
        last = starts.copy()
        for positions in (rarest, *(self._positions(k) for k in lists)):
            at = np.searchsorted(positions, starts)
            starts, last, at = (x[at < len(positions)] for x in (starts, last, at))
            last = np.maximum(last, positions[at])
            close = last - starts < within
            starts, last = starts[close], last[close]
        same = self._within_a_document(starts, last)[1]
        return np.stack([starts[same], (last - starts)[same] + 1], axis=1)


def _merged(spans: np.ndarray) -> list[dict]:
    """Sorted (start, length) spans as first and last word, those that touch made one."""
    first, last = spans[:, 0], np.maximum.accumulate(spans[:, 0] + spans[:, 1] - 1)
    new = np.flatnonzero(np.append(True, first[1:] > last[:-1] + 1))
    return [{"first": int(a), "last": int(b)}
            for a, b in zip(first[new], last[np.append(new[1:], len(first)) - 1])]


def _search_block(index: DataFrame, items: pa.Table, window: int, within: int | None) -> DataFrame:
    words, first_word = word_hashes(items.column("text").combine_chunks(), ALPHANUMERIC)
    sought = index.sparkSession.sparkContext.broadcast(  # at most BLOCK_BYTES of text
        [(item, words[a:b]) for item, a, b in
         zip(items.column("item_id").to_pylist(), first_word[:-1], first_word[1:])])

    def search(batches):
        schema = pa.schema([
            ("shard", pa.int64()), ("row", pa.int32()), ("doc_id", pa.int64()),
            ("n_words", pa.int64()), ("item_id", pa.string()),
            ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))])
        for row in (x for batch in batches for k in range(batch.num_rows)
                    for x in batch.slice(k, 1).to_pylist()):
            shard = Shard(*(row[k] for k in ("first_word", "terms", "list_ends", "positions")))
            bounds, doc_ids = shard.first_word, row["doc_ids"]
            rows = [(k, None, None) for k in range(len(doc_ids))]
            for item, own in sought.value:
                spans = shard.near(own, within) if within else shard.windows(own, window)
                if not len(spans):
                    continue
                doc = np.searchsorted(bounds, spans[:, 0], "right") - 1
                spans[:, 0] -= bounds[doc]
                cut = np.flatnonzero(np.diff(doc)) + 1
                rows += [(int(doc[at]), item, _merged(part))
                         for at, part in zip([0, *cut], np.split(spans, cut))]
            numbers = [r[0] for r in rows]
            yield of_schema(schema, [
                np.full(len(rows), row["shard"]), pa.array(numbers, pa.int32()),
                pa.array([doc_ids[k] for k in numbers], pa.int64()),
                np.diff(bounds)[numbers] if numbers else pa.array([], pa.int64()),
                pa.array([r[1] for r in rows], pa.string()),
                pa.array([r[2] for r in rows], schema.field("spans").type)])

    return index.mapInArrow(search, _FOUND)


def search(index: DataFrame, items: DataFrame, window: int = WINDOW,
           within: int | None = None) -> DataFrame:
    """Where texts of ``items`` (item_id, text) occur in the indexed documents.

    Exact matches are runs of ``window`` consecutive words of an item (the whole
    item if it has fewer). With ``within``, a match is instead any span of that
    many words which holds all words of the item. One row per document and item
    found there, with the matched word spans, and one row with item_id null for
    each document, found or not.
    """
    spark: SparkSession = index.sparkSession
    items = items.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // BLOCK_BYTES) or 1
    out = None
    for k in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).toArrow()
        found = _search_block(index, block, window, within)
        out = found if out is None else out.unionByName(found)
    return out if out is not None else spark.createDataFrame([], _FOUND)


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document of ``docs`` is made of passages of ``items``.

    One row per document: doc_id, n_words, n_hit (words inside any passage found),
    items (sorted ids of the items found). Texts that are missing or without words
    have no hits; repeated documents and repeated items are each judged by
    themselves and named once; an item without id counts as a hit but is not
    named. Other columns are left out.
    """
    return _contamination(docs, items, window, new_work_dir(docs.sparkSession, "phrase-index"))


def _contamination(docs: DataFrame, items: DataFrame, window: int, path: str) -> DataFrame:
    """As ``contamination``, with the index in ``path``."""
    index = build_index(docs, path)
    span = F.struct(F.lit(-1).alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))), span,
        lambda done, x: F.struct(
            F.greatest(done["end"], x["last"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), x["last"] - F.greatest(done["end"], x["first"] - 1)))
            .alias("n")), lambda done: done["n"])
    return search(index, items, window).groupBy("shard", "row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        covered.alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items")
    ).drop("shard", "row")


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents in which a passage of ``items`` occurs. Each row is judged
    by its own text, also where ids are missing or repeated."""
    row = F.xxhash64("doc_id", "text")
    with passing_work_dir(docs.sparkSession, "phrase-index") as path:
        hit = _contamination(docs.select(row.alias("doc_id"), "text"), items, window, path).where("n_hit > 0").select(
            F.col("doc_id").alias("_hit")).distinct().checkpoint()
    return docs.join(hit, row == F.col("_hit"), "left_anti")
