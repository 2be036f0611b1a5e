"""Splitting a corpus into shards of bounded size by extendible hashing.

A document belongs to the bucket that the first bits of its hash name. The
directory lists all prefixes of one length with their bytes; a bucket that exceeds
the limit is split on its next bit, and only such buckets are. Where some prefixes
are still too large at the directory's full length, a longer directory is made for
them alone. So a shard's name is a string of bits, and when documents are added,
only shards that overflow change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcast.session import ensure_checkpoint_dir, new_work_dir

SHARD_BYTES = 64 << 20
HASH_BITS = 60
STEP_BITS = 8


def _prefix(bits) -> F.Column:
    """The first ``bits`` bits of ``_hash`` as a number."""
    return F.call_function("shiftrightunsigned", F.col("_hash"), (F.lit(HASH_BITS) - bits).cast("int"))


def _directory(cells: DataFrame, known: int, depth: int, limit: int) -> DataFrame:
    """(cell, depth, shard_bytes) for prefixes of length ``depth``: the shortest prefix longer
    than ``known`` (0: or of no bit) whose documents fit the limit; ``depth`` is null
    where none does."""
    lengths = F.sequence(F.lit(known + 1 if known else 0), F.lit(depth))
    levels = cells.select("cell", "bytes", F.explode(lengths).alias("depth")).withColumn(
        "_start", F.call_function("shiftright", "cell", F.lit(depth) - F.col("depth")))
    sums = levels.groupBy("depth", "_start").agg(F.sum("bytes").alias("shard_bytes"))
    fits = levels.join(sums.where(F.col("shard_bytes") <= limit), ["depth", "_start"])
    found = fits.groupBy("cell").agg(F.min(F.struct("depth", "shard_bytes")).alias("_leaf"))
    return cells.join(found, "cell", "left").select(
        "cell", F.col("_leaf.depth").alias("depth"),
        F.coalesce("_leaf.shard_bytes", "bytes").alias("shard_bytes"))


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard`` (a string of bits) and ``shard_bytes`` (UTF-8 bytes of its texts) to
    ``docs`` (doc_id, text, ...), replacing columns of these names.

    No shard exceeds ``limit`` but for one that holds a single larger text, or only
    rows equal in id and text, which no hash can part. A missing text has no bytes.
    An empty table has no shard.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    root = new_work_dir(spark, "shard-directories")
    mask = (1 << HASH_BITS) - 1
    # In a struct, the table's columns may have any names.
    left = docs.drop("shard", "shard_bytes").select(
        F.struct("*").alias("row"), F.xxhash64("doc_id", "text").bitwiseAND(F.lit(mask)).alias("_hash"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("_bytes"))
    total = left.agg(F.sum("_bytes")).first()[0] or 0
    known, depth = 0, min(HASH_BITS, (total // limit).bit_length() + 3)
    out = None
    while True:
        cells = left.groupBy(_prefix(F.lit(depth)).alias("cell")).agg(F.sum("_bytes").alias("bytes"))
        # Read back, the directory's size is known, so Spark sends it to all tasks if it is small
        # and the texts need not be moved to meet it.
        _directory(cells.checkpoint(), known, depth, limit).write.parquet(f"{root}/{depth}")
        directory = spark.read.schema("cell long, depth int, shard_bytes long").parquet(f"{root}/{depth}")
        last = depth == HASH_BITS or directory.where("depth IS NULL").isEmpty()
        if last:
            directory = directory.fillna(depth, ["depth"])
        placed = left.withColumn("cell", _prefix(F.lit(depth))).join(directory, "cell").drop("cell")
        named = placed.where("depth IS NOT NULL").withColumn("shard", F.lpad(
            F.bin(_prefix(F.col("depth"))), F.col("depth"), F.lit("0")))
        named = named.select("row.*", "shard", "shard_bytes")
        out = named if out is None else out.unionByName(named)
        if last:
            return out
        left = placed.where("depth IS NULL").drop("depth", "shard_bytes")
        known, depth = depth, min(HASH_BITS, depth + STEP_BITS)


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Write ``docs`` as one folder ``shard=<bits>`` of Parquet files per shard, and return
    the table read back."""
    assigned = assign_shards(docs, limit)
    # The letter keeps a name of bits from being read back as a number. Rebalanced, tasks stay of one size
    # however many shards there are; a shard may then have more than one file.
    assigned.withColumn("shard", F.concat(F.lit("b"), "shard")).hint("rebalance", "shard").sortWithinPartitions(
        "shard").write.partitionBy("shard").parquet(path)
    back = docs.sparkSession.read.schema(assigned.schema).parquet(path)
    return back.withColumn("shard", F.expr("substring(shard, 2)")).select(*assigned.columns)
