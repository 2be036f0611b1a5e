"""Numbering rows in a total order without funnelling them through one task.

A window with no partition sends every row to a single task. Instead the rows
are range-partitioned by a distributed sort and stored once (a reliable
checkpoint, so both passes see the same partitions); the size of each sorted
partition is then counted - one small row per partition - and each row's
number is its partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcast.session import ensure_checkpoint_dir

_INDEX_BITS = 33  # monotonically_increasing_id: partition id << 33 | row index


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """``df`` with a 1-based row number ``name`` following ``order``; give a
    total order (unique keys) for reproducible numbers."""
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"))
    stored = sorted_df.checkpoint(eager=True)
    counts = dict(stored.groupBy("_part").count().collect())
    parts = sorted(counts)
    starts = [0] + list(accumulate(counts[p] for p in parts))[:-1]
    if not parts:
        return stored.drop("_part", "_mid").withColumn(name, F.lit(None).cast("bigint"))
    pairs = []
    for p, start in zip(parts, starts):
        pairs += [F.lit(p), F.lit(start)]
    offsets = F.create_map(*pairs)
    index = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    numbered = stored.withColumn(name, (offsets[F.col("_part")] + index + 1).cast("bigint"))
    return numbered.drop("_part", "_mid")
