"""Row and city counts of each layer of a daily run, in one small result.

Layers that share a lineage are counted together (archive files with their
damaged ones, silver with its orphans, gold with its loaded rows), so the
archive is read three times at most for seven figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAYERS = ("bronze", "quarantined", "silver", "orphan", "gold", "loaded", "selected")


def _pair(df: DataFrame, first: str, second: str, second_cond, id_col: str = "city_id"):
    counts = df.agg(
        F.count(F.lit(1)).alias("n1"), F.count_distinct(id_col).alias("c1"),
        F.count_if(second_cond).alias("n2"),
        F.count_distinct(F.when(second_cond, F.col(id_col))).alias("c2"))
    return counts.select(F.stack(F.lit(2), F.lit(first), "n1", "c1", F.lit(second), "n2", "c2")
                         .alias("layer", "n_rows", "n_cities"))


def layer_summary(classified: DataFrame, silver: DataFrame, checked_gold: DataFrame,
                  selected: DataFrame) -> DataFrame:
    """Seven rows: kept archive files, damaged ones, silver rows, orphan silver
    rows, gold rows, gold rows loaded into the store (no constraint broken),
    and selected cities. ``checked_gold`` carries a ``violation`` column."""
    parts = [
        _pair(classified, "bronze", "quarantined", F.col("reason").isNotNull()),
        _pair(silver, "silver", "orphan", F.col("city_ascii").isNull()),
        _pair(checked_gold, "gold", "loaded", F.col("violation").isNull()),
        selected.agg(F.lit("selected").alias("layer"), F.count(F.lit(1)).alias("n_rows"),
                     F.count_distinct("id").alias("n_cities")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
