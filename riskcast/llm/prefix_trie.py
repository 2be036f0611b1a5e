"""What conversations have in common: a trie of their shared beginnings.

A node stands for a sequence of turns with which at least one conversation starts. Turns are named
by digests of role and text, and conversations are laid out in blocks of a few turn columns. One
``ROLLUP`` over the columns then aggregates all beginnings of all lengths together; ``grouping_id``
tells how many turns a group has. Longer conversations continue in further blocks, keyed by the
node that the block before ended in. A node's name is a digest of its turns and their places, which
running totals give every block at once, however long a conversation is.

Totals over a node's subtree need no walk through the tree: every node is counted for its smallest
conversation, so a second ``ROLLUP`` sums what the conversations below a node own, and what its
smallest conversation owns above the node is taken off.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskcast.session import new_work_dir

BLOCK = 8  # turn columns
SPAN_BITS = 10  # turns or blocks that are numbered in one go: 1024
CHUNK_BITS = 12  # conversation ids that are joined in one go: 4096

_TURNS = [f"t{k}" for k in range(BLOCK)]
_NODE = ["depth", "x", "y"]


def _before(rows: DataFrame, within: str, span: Column, order: list[Column], totals: dict[str, Column],
            combine, plus) -> DataFrame:
    """``rows`` with the combined value of ``totals`` over the earlier rows of the same ``within``.

    Spans of rows are combined first, so that one very long conversation is spread over many groups.
    """
    rows = rows.withColumn("span", span)
    sums = rows.groupBy(within, "span").agg(*[combine(v).alias(k) for k, v in totals.items()])
    earlier = Window.partitionBy(within).orderBy(F.asc_nulls_first("span")).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col(within).alias("_key"), F.col("span").alias("_span"), *[
        F.coalesce(combine(F.col(k)).over(earlier), F.lit(0)).alias(f"_{k}") for k in totals])
    inside = Window.partitionBy(within, "span").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.join(sums, rows[within].eqNullSafe(F.col("_key")) & rows["span"].eqNullSafe(F.col("_span")))
    return joined.select(*rows.columns, *[
        plus(F.col(f"_{k}"), F.coalesce(combine(v).over(inside), F.lit(0))).alias(k)
        for k, v in totals.items()]).drop("span")


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, block, x, y, t0.., n_turns): the turns of a block, the digest (x, y) of all before it,
    and for the last block of a conversation its number of turns."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    named = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.struct(
            F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("id"),
            F.length(text).alias("n_chars")).alias("t"))
    placed = _before(named, "conv_id", F.shiftright(F.col("turn").cast("long"), SPAN_BITS),
                     [F.asc_nulls_first("turn"), F.col("t")], {"place": F.lit(1)}, F.sum, lambda a, b: a + b)
    at, slot = F.floor(F.col("place") / BLOCK).alias("block"), F.col("place") % BLOCK
    if conversations is not None:
        placed = placed.unionByName(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    hashed = [F.bit_xor(F.when(F.col("t").isNotNull(), F.xxhash64(F.lit(seed), "place", "t.id"))) for seed in (1, 2)]
    blocks = placed.withColumn("place", F.coalesce("place", F.lit(0))).groupBy("conv_id", at).agg(
        *[F.max(F.when(slot == k, F.col("t"))).alias(name) for k, name in enumerate(_TURNS)],
        F.count("t").alias("n_turns"), *[F.coalesce(h, F.lit(0)).alias(k) for h, k in zip(hashed, ("own_x", "own_y"))])
    return _before(blocks, "conv_id", F.shiftright("block", SPAN_BITS), [F.col("block")],
                   {"x": F.col("own_x"), "y": F.col("own_y")}, F.bit_xor, lambda a, b: a.bitwiseXOR(b))


def _beginnings(blocks: DataFrame, **totals: str) -> DataFrame:
    """``totals`` (SQL aggregates) of every node, with its depth and digest (x, y), the digest of its
    parent and the length of its last turn."""
    columns = ", ".join(_TURNS)
    grouped = blocks.sparkSession.sql(
        f"SELECT block, x, y, array({columns}) AS turns, {BLOCK} - bit_count(grouping_id()) AS level, "
        + ", ".join(f"{v} AS {k}" for k, v in totals.items())
        + f" FROM {{blocks}} GROUP BY block, x, y, ROLLUP({columns})", blocks=blocks)
    last = F.get("turns", F.col("level") - 1)
    # A block's empty beginning is the node in which the block before it ended; only the first one is new.
    kept = grouped.where(((F.col("level") == 0) & (F.col("block") == 0)) | last.isNotNull())

    def digest(seed: int, start: str, level: Column) -> Column:
        hashes = F.transform(F.slice("turns", F.lit(1), level), lambda t, k: F.xxhash64(
            F.lit(seed), (F.col("block") * BLOCK + k).cast("long"), t["id"]))
        return F.aggregate(hashes, F.col(start), lambda a, b: a.bitwiseXOR(b))

    level, above = F.col("level"), F.greatest(F.col("level") - 1, F.lit(0))
    return kept.select((F.col("block") * BLOCK + level).cast("long").alias("depth"),
                       digest(1, "x", level).alias("x"), digest(2, "y", level).alias("y"),
                       digest(1, "x", above).alias("above_x"), digest(2, "y", above).alias("above_y"),
                       F.coalesce(last["n_chars"], F.lit(0)).cast("long").alias("n_chars"), *totals)


def _end_digests(blocks: DataFrame) -> DataFrame:
    """SHA-256 of the ids of all conversations that end in a node, ascending and comma-joined.

    Ids are joined in chunks where they are; one task then only passes a node's chunks through the
    hash, in order, and holds one at a time.
    """
    last = blocks.groupBy("conv_id").agg(F.max_by(F.struct(
        (F.col("block") * BLOCK + F.col("n_turns")).cast("long").alias("depth"),
        F.col("x").bitwiseXOR(F.col("own_x")).alias("x"), F.col("y").bitwiseXOR(F.col("own_y")).alias("y")),
        "block").alias("end")).select("conv_id", "end.*")
    chunks = last.groupBy(*_NODE, F.shiftright("conv_id", CHUNK_BITS).alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches):
        node, state = None, None
        for batch in batches:
            found = []
            for *key, ids in zip(*(batch.column(k).to_pylist() for k in (*_NODE, "ids"))):
                if key != node:
                    if node:
                        found.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _rows(found)
        yield _rows([(*node, state.hexdigest())] if node else [])

    def _rows(found):
        return pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in found], pa.string() if k == 3 else pa.int64()) for k in range(4)],
            names=[*_NODE, "ends_sha256"])

    return chunks.repartition(*_NODE).sortWithinPartitions(*_NODE, "chunk").select(*_NODE, "ids").mapInArrow(
        digest, "depth long, x long, y long, ends_sha256 string")


def _stored(rows: DataFrame, root: str, name: str) -> DataFrame:
    rows.write.parquet(f"{root}/{name}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{root}/{name}")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    * conv_id and depth name the node: its smallest conversation and its number of turns; parent_conv_id
      is that of its parent, null for the root
    * n_convs: conversations that start with it; n_children: longer beginnings by one turn
    * n_leaves and saved_chars: childless nodes in its subtree, itself included, and the characters that
      its conversations need not repeat: per node (n_convs - 1) times the length of its last turn
    * ends_sha256: digest of the ids of the conversations that end in it, ascending and comma-joined

    Turns are ordered by their number, those without one first; turns of the same number come in an order
    that depends on their content alone, and repeated rows are turns of their own. A missing role or text
    is empty. Rows without conv_id are left out. ``conversations`` (conv_id) may name conversations
    without turns, which end in the root. A table without conversations gives no rows. Other columns are
    ignored.
    """
    root = new_work_dir(turns.sparkSession, "prefix-trie")
    blocks = _stored(_blocks(turns.select("conv_id", "turn", "role", "text"), conversations), root, "blocks")
    nodes = _stored(_beginnings(blocks, conv_id="min(conv_id)", n_convs="count(1)"), root, "nodes").where("n_convs > 0")
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("above_x").alias("x"), F.col("above_y").alias("y")).agg(
        F.count(F.lit(1)).alias("n_children"))
    counted = nodes.join(children, _NODE, "left").fillna(0, ["n_children"]).withColumn(
        "own_saved", (F.col("n_convs") - 1) * F.col("n_chars"))
    counted = _stored(_before(counted, "conv_id", F.shiftright("depth", SPAN_BITS), [F.col("depth")],
                              {"above_saved": F.col("own_saved")}, F.sum, lambda a, b: a + b), root, "counted")

    owned = counted.groupBy("conv_id").agg(
        F.sum("own_saved").alias("saved"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"))
    below = _beginnings(blocks.join(owned, "conv_id", "left"), below_saved="coalesce(sum(saved), 0)",
                        n_leaves="coalesce(sum(leaves), 0)").select(*_NODE, "below_saved", "n_leaves")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("above_x"),
                           F.col("y").alias("above_y"), F.col("conv_id").alias("parent_conv_id"))
    found = counted.join(below, _NODE).join(_end_digests(blocks), _NODE, "left").join(
        parents, ["depth", "above_x", "above_y"], "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("below_saved") - F.col("above_saved")).alias("saved_chars"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
