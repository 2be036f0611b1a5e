"""Exact near-duplicate groups: a Jaccard join on word shingles with adaptive prefixes.

Two texts link when they share at least 75 % of their distinct five-word shingles. In
a common order of all shingles, linked texts then share one among the first quarter
of either; that prefix is all that is compared at first.

The order is by hash, and a passage that many texts share would make all of them
candidates of each other. So each text's prefix adapts to the estimated cost of its
candidates: for every costly (frequent) shingle in it, the prefix grows by one more
shingle, and one more shared shingle is required. As the costly ones alone can then
never suffice, only the others need to be looked up. A text that runs out of others,
as copies in a large group do, looks up costly ones too; two texts that meet there must
then share as many of them as their sizes demand.

Groups of texts that share a looked-up shingle are not expanded into pairs. Each text
is first compared with the group's smallest text; then only texts that this has not
connected are compared with the rest. In a large group, as near copies of one text make,
these are told apart by their differences from a central text: where one text is not
similar to it, another can only be similar to that one if both differ from the central
text in the same shingles, so texts meet by the shingles in which they differ. Sizes and a
bitmap of each set rule out most candidates by exact bounds, and what is left is verified
on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcast.llm.batches import binary_runs, list_runs, of_schema, slices
from riskcast.llm.tokens import ranges
from riskcast.llm.words import NOT_SPACE, mix, shingle_hashes, word_hashes
from riskcast.operators.components import connected_components, join_components
from riskcast.session import new_work_dir, passing_work_dir, release_finished

SHINGLE = 5
PERCENT = 75

# Shingles that so many texts hold count as costly, as estimated from those that recur
# within a task's input. The estimate sets only the order of comparison, never the
# result, and at most so many are sent to the tasks (8 bytes each).
COSTLY_FROM, COSTLY_AT_MOST = 16, 2_000_000
COUNTED_AT_ONCE = 5_000_000
LOOKUPS_PER_TASK = 500_000
STAR_ROUNDS = 1  # more comparisons with one text of each group, before any with all
SMALL_GROUP = 32  # texts of larger groups meet by their differences from a central one
NEAR = 25  # percent of shingles that a text and the central one share, for that
TEXT_BYTES = 2 << 20  # hashed at once
BROADCAST_ROWS = 1_000_000  # ids of 8 bytes

_SETS = "doc_id long, n int, key long, bits binary, prefix binary, costly array<long>, n_costly int"
# most: how many shingles a text can share with others of the group that it shares no other group with.
_MEMBERS = "group long, key long, n int, most int, hub long"


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words has one for its
    whole sequence, and one without words has none."""
    words, first = word_hashes(texts, NOT_SPACE)
    shingles = shingle_hashes(words, SHINGLE)
    return [np.unique(shingles[a:b - SHINGLE + 1]) if b - a >= SHINGLE
            else shingle_hashes(words[a:b], b - a) if b > a else shingles[:0]
            for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def _key(shingles: np.ndarray) -> int | None:
    """A number that stands for a set: equal sets have equal keys."""
    if not len(shingles):
        return None
    return int(mix(np.array([shingles.sum() + np.uint64(len(shingles))]))[0].astype(np.int64))


def _bitmap(shingles: np.ndarray) -> bytes:
    """Two to four bits per shingle, a power of two in all; shingles set bits by their hashes."""
    size = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    bits = np.zeros(size, np.uint8)
    bits[(shingles & np.uint64(size - 1)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


def _most_shared(bits_a: bytes, bits_b: bytes, n_a: int, n_b: int) -> int:
    """A bound on the shingles that two sets share: every bit that only one map has stands for at
    least one shingle that the other set lacks."""
    a, b = np.frombuffer(bits_a, np.uint8), np.frombuffer(bits_b, np.uint8)
    size = min(len(a), len(b))
    a, b = (np.bitwise_or.reduce(x.reshape(-1, size)) for x in (a, b))
    differ = a ^ b
    return min(n_a - int(np.bitwise_count(differ & a).sum()), n_b - int(np.bitwise_count(differ & b).sum()))


def costly_shingles(docs: DataFrame) -> np.ndarray:
    """The shingles that many texts share, by estimate, sorted."""
    def recurring(found: list[np.ndarray]) -> pa.RecordBatch:
        values = np.sort(np.concatenate([np.zeros(0, np.uint64), *found]))
        first = np.flatnonzero(np.append(values[:1] == values[:1], values[1:] != values[:-1]))
        n = np.diff(np.append(first, len(values)))
        return pa.RecordBatch.from_arrays(
            [pa.array(values[first[n > 1]].view(np.int64)), pa.array(n[n > 1])], names=["shingle", "n"])

    def count(batches):
        found, n = [], 0
        for batch in slices(batches, "text", TEXT_BYTES):
            own = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column("text"))])
            found.append(own)
            n += len(found[-1])
            if n > COUNTED_AT_ONCE:
                yield recurring(found)
                found, n = [], 0
        yield recurring(found)

    totals = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(
        F.sum("n").alias("n")).where(F.col("n") >= COSTLY_FROM)
    most = totals.orderBy(F.desc("n"), "shingle").limit(COSTLY_AT_MOST).select("shingle").toArrow()
    return np.sort(most.column("shingle").to_numpy().view(np.uint64))


def _write_sets(docs: DataFrame, frequent: np.ndarray, path: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def describe(batches):
        schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int32()), ("key", pa.int64()),
                            ("bits", pa.binary()), ("prefix", pa.binary()),
                            ("costly", pa.list_(pa.int64())), ("n_costly", pa.int32())])
        frequent = np.append(shared.value, np.uint64(2**64 - 1))
        for batch in slices(batches, "text", TEXT_BYTES):
            sets = shingle_sets(batch.column("text"))
            prefixes, costly, n_costly = [], [], []
            for own in sets:
                length = len(own) - (PERCENT * len(own) + 99) // 100 + 1 if len(own) else 0
                common = frequent[np.searchsorted(frequent[:-1], own)] == own
                others = own[~common][:length]
                prefixes.append(others)
                costly.append(own[common][:length - len(others)])
                n_costly.append(int(common.sum()))
            lists = [runs(np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64),
                          np.concatenate([[0], np.cumsum([len(y) for y in x])]))
                     for x, runs in ((prefixes, binary_runs), (costly, list_runs))]
            yield of_schema(schema, [
                batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int32()),
                pa.array([_key(x) for x in sets], pa.int64()),
                pa.array([_bitmap(x) for x in sets], pa.binary()), *lists, pa.array(n_costly, pa.int32())])

    docs.mapInArrow(describe, _SETS).write.parquet(path)
    return docs.sparkSession.read.schema(_SETS).parquet(path)


def _deal(n_tasks: int):
    """Packs the looked-up shingles of many texts into one row for each task that compares them."""
    def deal(batches):
        for batch in (x.slice(k, 1 << 16) for x in batches for k in range(0, x.num_rows, 1 << 16)):
            prefix = batch.column("prefix").cast(pa.large_binary())
            shingles = np.frombuffer(b"".join(prefix.to_pylist()), np.uint64)
            text = np.repeat(np.arange(batch.num_rows, dtype=np.uint16),
                             pc.binary_length(prefix).to_numpy() // 8)
            task = (shingles % np.uint64(n_tasks)).astype(np.int32)
            order = np.argsort(task, kind="stable")
            ends = np.searchsorted(task[order], np.arange(n_tasks + 1))
            keys, n = batch.column("key").to_numpy().tobytes(), batch.column("n").to_numpy().tobytes()
            parts = [order[a:b] for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(n_tasks, dtype=np.int32)), pa.array([shingles[x].tobytes() for x in parts]),
                 pa.array([text[x].tobytes() for x in parts]), pa.array([keys] * n_tasks),
                 pa.array([n] * n_tasks)], names=["task", "shingles", "text", "keys", "n"])

    return deal


def _shared(packed: pa.Table) -> pa.Table:
    """The groups of different texts that share a shingle; the same group is given once."""
    read = lambda name, kind: [np.frombuffer(x, kind) for x in packed.column(name).to_pylist()]
    shingles = np.concatenate([np.zeros(0, np.uint64), *read("shingles", np.uint64)])
    texts = read("text", np.uint16)
    keys, n = (np.concatenate([np.zeros(0, kind), *(x[t] for x, t in zip(read(name, kind), texts))])
               for name, kind in (("keys", np.int64), ("n", np.int32)))
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    alone = np.ones(len(order) + 1, dtype=bool)
    alone[1:-1] = shingles[1:] != shingles[:-1]
    kept = ~(alone[1:] & alone[:-1])  # most shingles stand in one text
    shingles, keys, n = shingles[kept], keys[order[kept]], n[order[kept]]
    order = np.lexsort((keys, shingles))
    shingles, keys, n = shingles[order], keys[order], n[order]
    new = np.ones(len(keys), dtype=bool)  # copies of a text count once
    new[1:] = (shingles[1:] != shingles[:-1]) | (keys[1:] != keys[:-1])
    shingles, keys, n = shingles[new], keys[new], n[new]
    first = np.flatnonzero(np.append(shingles[:1] == shingles[:1], shingles[1:] != shingles[:-1]))
    size = np.diff(np.append(first, len(keys)))
    name = np.add.reduceat(mix(keys.view(np.uint64)), first) if len(first) else keys.view(np.uint64)
    kept = np.unique(np.where(size > 1, name, np.uint64(0)), return_index=True)[1]
    kept = kept[size[kept] > 1]
    rows = ranges(first[kept], size[kept])
    return pa.table({"group": np.repeat(name[kept].view(np.int64), size[kept]), "key": keys[rows],
                     "n": n[rows], "most": n[rows], "hub": np.repeat(keys[first[kept]], size[kept])})


def _lookups(sets: DataFrame) -> DataFrame:
    """(group, key, n, hub): the groups of different texts that share a looked-up shingle; hub is
    the smallest of their keys."""
    n_tasks = (sets.agg(F.sum(F.octet_length("prefix"))).first()[0] or 0) // (8 * LOOKUPS_PER_TASK) + 1
    dealt = sets.where("key IS NOT NULL").select("key", "n", "prefix").mapInArrow(
        _deal(n_tasks), "task int, shingles binary, text binary, keys binary, n binary")
    rare = dealt.groupBy("task").applyInArrow(_shared, _MEMBERS)
    # A large part of all texts may share a costly shingle: such groups are reduced before
    # the shuffle, and joined in a way that adaptive execution can split.
    # A text looks up costly shingles only after all its others. So two texts that meet in such a group
    # either meet in another one too, or share costly shingles alone: as many as their sizes demand.
    costly = sets.select(F.explode("costly").alias("group"), "key", "n", F.col("n_costly").alias("most")).distinct()
    groups = costly.groupBy("group").agg(F.min("key").alias("hub"), F.max("key").alias("_last"), F.bit_xor(
        F.xxhash64("key")).alias("_name")).where("hub < _last")
    groups = groups.groupBy("hub", "_last", "_name").agg(F.min("group").alias("group"))
    return rare.unionByName(costly.join(groups.select("group", "hub"), "group")).distinct()


def _similar(overlap, n_a, n_b):
    return 100 * overlap >= PERCENT * (n_a + n_b - overlap)


def _possible(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b), of sizes that allow for it, that bitmaps do not rule out."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(
            F.col("key").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}")), side)

    def compare(batches):
        for batch in batches:
            n_a, n_b, bits_a, bits_b = (batch.column(x).to_pylist() for x in ("n_a", "n_b", "bits_a", "bits_b"))
            kept = [bool(_similar(_most_shared(x, y, n, m), n, m))
                    for x, y, n, m in zip(bits_a, bits_b, n_a, n_b)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return pairs.mapInArrow(compare, "a long, b long")


def _full_sets(pairs: DataFrame, texts: DataFrame, docs: DataFrame, path: str) -> DataFrame:
    """(key, shingles): the full sets of all texts in ``pairs`` (a, b), stored in ``path``. Rows of the
    same id may bring a text twice."""
    keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    wanted = texts.join(keys, "key").select(F.col("first_id").alias("_id")).distinct().checkpoint()
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    def read(batches):
        for batch in slices(batches, "text", TEXT_BYTES):
            sets = shingle_sets(batch.column("text"))
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
            values = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([_key(x) for x in sets], pa.int64()), list_runs(values, bounds)],
                names=["key", "shingles"])

    docs.join(wanted, docs["doc_id"].eqNullSafe(F.col("_id")), "left_semi").select("text").mapInArrow(
        read, "key long, shingles array<long>").write.parquet(path)
    return docs.sparkSession.read.schema("key long, shingles array<long>").parquet(path)


def _verified(pairs: DataFrame, texts: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar."""
    pairs = pairs.checkpoint()
    with passing_work_dir(docs.sparkSession, "shingle-sets") as path:
        full = _full_sets(pairs, texts, docs, path)
        both = pairs
        for side in ("a", "b"):
            both = both.join(full.select(F.col("key").alias(side), F.col("shingles").alias(f"in_{side}")), side)
        overlap = F.size(F.array_intersect("in_a", "in_b"))
        return both.where(_similar(overlap, F.size("in_a"), F.size("in_b"))).select("a", "b").checkpoint()


def _compared(families: DataFrame, texts: DataFrame, docs: DataFrame) -> DataFrame:
    """``families`` (a, b, label, most) with what text b shares with the central text a, what only b has and what
    only a has, each in the common order of shingles, and whether the two are similar."""
    with passing_work_dir(docs.sparkSession, "shingle-sets") as path:
        full = _full_sets(families, texts, docs, path).dropDuplicates(["key"])
        both = families
        for side in ("a", "b"):
            both = both.join(full.select(F.col("key").alias(side), F.col("shingles").alias(f"in_{side}")), side)
        return both.select(
            "a", "b", "label", "most", F.array_intersect("in_b", "in_a").alias("shared"),
            F.array_except("in_b", "in_a").alias("added"), F.array_except("in_a", "in_b").alias("lacking"),
            F.size("in_b").alias("n"), F.size("in_a").alias("n_a")).withColumn(
            "linked", _similar(F.size("shared"), F.col("n"), F.col("n_a"))).checkpoint()


def _by_differences(compared: DataFrame) -> DataFrame:
    """The pairs (a, b) of texts in different components that may be similar, among those ``compared``
    with the same central text.

    Sets x and y of n(x) and n(y) shingles are similar if |x ^ y| is at most a given part of n(x) + n(y).
    Let dx and dy be their differences from the central set; then |x ^ y| = |dx| + |dy| - 2 |dx & dy|. If x is
    not similar to the central set, dx is so large that dx and dy must share shingles, more than half of dy
    where y has as many others as it lacks. In an order of all shingles, ``left`` counts those of a difference
    from one on: it bounds what two differences share, if that one is the first they share.

    Texts that share little with the central one differ from it in all that it has. They are compared by
    their own shingles: as 1 - likeness is a distance, whatever is similar to them is not near it either.
    """
    more, less = 100 + PERCENT, 100 - PERCENT
    shared, union = F.size("shared"), F.size("shared") + F.size("added") + F.size("lacking")
    # What the central text lacks comes first: few other texts have it.
    near = F.when(100 * shared >= NEAR * union, F.concat("added", "lacking"))
    far = F.when(100 * shared < (NEAR + less) * union, F.concat("added", "shared"))
    views = F.array(*[F.struct(F.lit(k).alias("far"), x.alias("marks")) for k, x in ((False, near), (True, far))])
    marks = compared.select("a", "b", "label", "most", "linked", "n", "n_a", F.explode(views).alias("_view")).select(
        "*", "_view.far", F.size("_view.marks").alias("size"), F.posexplode("_view.marks").alias("_at", "mark"))
    left = F.col("size") - F.col("_at")
    marks = marks.select(
        F.xxhash64("a", "far", "mark").alias("mark"), F.col("b").alias("key"), "label", "most", "linked", "n", "size", left.alias("left"),
        # enough is left to be similar to any text that is not similar to the central one
        F.when(F.col("far"), 100 * left >= PERCENT * F.col("n")).otherwise(
            2 * more * left > more * F.col("size") + less * (F.col("n_a") - F.col("n"))).alias("first"),
        # enough is left to be similar to any that is
        (~F.col("far") & ~F.col("linked") & (
            2 * more * left >= more * F.col("size") - less * (F.col("n") + F.col("n_a")))).alias("second")).where("first OR second")
    # Many shingles are shared by the same texts, which need to meet only once.
    groups = marks.groupBy("mark").agg(
        F.min("key").alias("_least"), F.max("key").alias("_last"),
        F.bit_xor(F.xxhash64("key", "size", "first")).alias("_name")).where("_least < _last").select(
        "mark", F.xxhash64("_least", "_last", "_name").alias("group"))
    met = marks.join(groups, "mark").groupBy("group", "key", "label", "most", "linked", "n", "size").agg(
        F.max("left").alias("left"), F.max("first").alias("first")).checkpoint()
    x = met.where("NOT linked").select("group", *[F.col(c).alias(f"{c}_x") for c in met.columns if c != "group"])
    return x.join(met.where("first"), "group").where(
        (F.col("label_x") != F.col("label")) & (F.col("linked") | (F.col("first_x") & (F.col("key_x") < F.col("key"))))
        & _similar(F.least("most_x", "most"), F.col("n_x"), F.col("n"))
        & (more * (F.col("size_x") + F.col("size") - 2 * F.least("left_x", "left")) <= less * (F.col("n_x") + F.col("n")))
    ).select(F.least("key_x", "key").alias("a"), F.greatest("key_x", "key").alias("b"))


def _placed(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``members`` with the component that each text and its group's largest component have so far;
    groups that are connected as a whole are left out."""
    known = members.join(labels.withColumnRenamed("node", "key"), "key", "left").select(
        "group", "key", "n", "most", "hub", F.coalesce("label", "key").alias("label"))
    sizes = known.groupBy("group", "label").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("group").agg(F.max_by("label", F.struct("size", "label")).alias("hub_label"),
                                         F.count(F.lit(1)).alias("n_labels"))
    return known.join(largest.where("n_labels > 1").drop("n_labels"), "group").checkpoint()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group ``docs`` (doc_id, text) by likeness: doc_id, n_shingles and component_id, the smallest
    doc_id that links lead to, one's own included.

    Words are runs without ASCII white space, A-Z lower-cased. A text without words, or
    none, has no shingles and links with nothing. Repeated and missing ids are documents
    like any other; a group without any id has none. Other columns are left out.
    """
    return _near_duplicates(docs, new_work_dir(docs.sparkSession, "near-duplicates"))


def _near_duplicates(docs: DataFrame, root: str) -> DataFrame:
    """As ``near_duplicates``, with the sets and groups that the result is read from in ``root``."""
    spark: SparkSession = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = _write_sets(docs, costly_shingles(docs), f"{root}/prefixes")
    _lookups(sets).write.parquet(f"{root}/groups")
    members = spark.read.schema(_MEMBERS).parquet(f"{root}/groups")

    seen = members.select("key").distinct()
    texts = sets.join(seen, "key").groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.first("n").alias("n"), F.first("bits").alias("bits")).checkpoint()
    heads = members.where("key = hub").select("group", F.col("n").alias("n_hub"), F.col("most").alias("most_hub"))
    stars = members.where("key <> hub").join(heads, "group").where(_similar(
        F.least("most", "most_hub"), F.col("n"), F.col("n_hub"))).select(
        F.col("hub").alias("a"), F.col("key").alias("b")).distinct()
    labels = connected_components(_verified(_possible(stars, texts), texts, docs))
    release_finished(spark)

    central = members.groupBy("key").agg(F.count(F.lit(1)).alias("n_groups"))
    placed = _placed(members, labels)
    for _ in range(STAR_ROUNDS):
        # Copies may be alike only by way of their original. It is in more groups than any
        # of them, so it comes first where the smallest text has not connected a group.
        apart = placed.where("label <> hub_label").join(central, "key")
        heads = apart.groupBy("group").agg(F.max_by("key", F.struct("n_groups", "key")).alias("a"))
        stars = placed.join(heads, "group").join(
            placed.select("group", F.col("key").alias("a"), F.col("label").alias("label_a"), F.col("n").alias("n_a"),
                          F.col("most").alias("most_a")), ["group", "a"]).where((F.col("label") != F.col("label_a")) & _similar(
                              F.least("most", "most_a"), F.col("n"), F.col("n_a"))).select("a", F.col("key").alias("b")).distinct()
        labels = join_components(labels, _verified(_possible(stars, texts), texts, docs))
        placed = _placed(members, labels)
        release_finished(spark)
    sizes = placed.join(central, "key").groupBy("group").agg(
        F.count(F.lit(1)).alias("size"), F.max_by("key", F.struct("n_groups", "key")).alias("a"))
    placed = placed.join(sizes, "group").checkpoint()
    small = placed.where(F.col("size") <= SMALL_GROUP).where("key <> hub")  # the hub was compared with all
    apart = small.where("label <> hub_label").select(
        "group", F.col("key").alias("x"), F.col("n").alias("n_x"), F.col("most").alias("most_x"),
        F.col("label").alias("label_x"))
    left = apart.join(small, "group").where(
        (F.col("label_x") != F.col("label"))
        & _similar(F.least("most", "most_x"), F.col("n"), F.col("n_x"))
        & ((F.col("x") < F.col("key")) | (F.col("label") == F.col("hub_label"))))
    left = left.select(F.least("x", "key").alias("a"), F.greatest("x", "key").alias("b"))
    families = placed.where((F.col("size") > SMALL_GROUP) & (100 * F.col("most") >= PERCENT * F.col("n"))).select(
        "a", F.col("key").alias("b"), "label", "most").groupBy("a", "b", "label").agg(F.max("most").alias("most")).checkpoint()
    if not families.isEmpty():
        compared = _compared(families, texts, docs)
        labels = join_components(labels, compared.where("linked").select("a", "b"))
        left = left.union(_by_differences(compared))
    labels = join_components(labels, _verified(_possible(left.distinct(), texts), texts, docs))

    # Only linked texts have a label; the others are grouped with their copies alone.
    linked = labels.withColumnRenamed("node", "key").join(texts.select("key", "first_id"), "key")
    smallest = linked.groupBy("label").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(smallest, "label").select("key", "component_id").checkpoint()
    release_finished(spark)
    found = sets.groupBy("key").agg(F.min("doc_id").alias("first_id")).join(linked, "key", "left").select(
        "key", F.coalesce("component_id", "first_id").alias("component_id"))
    return sets.select("doc_id", "n", "key").join(found, "key", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id, or one
    without id where no other has any. Each row is judged by its own text, also where ids are missing or
    repeated, and a row that is stored several times stays once. Texts without words all stay."""
    row = F.xxhash64("doc_id", "text")
    with passing_work_dir(docs.sparkSession, "near-duplicates") as root:
        found = _near_duplicates(docs.select(row.alias("doc_id"), "text"), root).where("n_shingles > 0").groupBy(
            F.col("doc_id").alias("row"), "component_id").agg(F.count(F.lit(1)).alias("copies"))
        ids = docs.select(row.alias("row"), F.col("doc_id").alias("id")).distinct()
        # Stored, as it is read twice: the plan of both reads together would fill the driver's memory.
        found.join(ids, "row").write.parquet(f"{root}/members")
        release_finished(docs.sparkSession)
        members = docs.sparkSession.read.parquet(f"{root}/members").withColumn(
            "place", F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
        firsts = members.groupBy("component_id").agg(F.min("place").alias("first"))
        # Most documents are alone and stored once: only the others are looked up again.
        judged = members.join(firsts, "component_id").where("copies > 1 OR row <> first.row").select(
            F.col("row").alias("_row"), (F.col("row") == F.col("first.row")).alias("_stays")).checkpoint()
    single = docs.join(judged, row == judged["_row"], "left_anti")
    repeated = judged.where("_stays")
    if repeated.isEmpty():
        return single
    once = docs.join(repeated, row == repeated["_row"], "left_semi").groupBy(row.alias("_row")).agg(
        F.first(F.struct(*docs.columns)).alias("_doc")).select("_doc.*")
    return single.unionByName(once)
