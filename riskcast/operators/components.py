"""Connected components of a graph given as a table of links.

Every node takes the smallest label among its neighbours, then the label of the
node that its label names, until nothing changes. The second step doubles the
distance that a label travels, so the rounds grow with the logarithm of the widest
component. Lineage is cut by a reliable checkpoint each round. Tables are joined by merging,
since each broadcast of a round would take room on the driver, small as the table may be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcast.session import ensure_checkpoint_dir, release_finished


def connected_components(links: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """(*within, node, label): the smallest node that each node of ``links`` (*within, a, b) can
    reach. Links join nodes of the same values of the ``within`` columns only."""
    ensure_checkpoint_dir(links.sparkSession)
    keys = list(within)
    # Both directions of a link come from one row, so that links are worked out once.
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = links.select(*keys, F.explode(ways).alias("_way")).select(*keys, "_way.*").distinct().checkpoint()
    labels = both.groupBy(*keys, F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("label")).checkpoint()
    while True:
        offers = both.join(labels.withColumnRenamed("node", "b").hint("merge"), [*keys, "b"]).groupBy(
            *keys, F.col("a").alias("node")).agg(F.min("label").alias("offer"))
        nearer = labels.join(offers.hint("merge"), [*keys, "node"]).select(
            *keys, "node", "label", F.least("label", "offer").alias("near"))
        jump = nearer.select(*keys, F.col("node").alias("near"), F.col("near").alias("far"))
        moved = nearer.join(jump.hint("merge"), [*keys, "near"]).select(
            *keys, "node", F.least("near", "far").alias("label"),
            (F.least("near", "far") < F.col("label")).alias("_moved")).checkpoint()
        labels = moved.drop("_moved")
        release_finished(links.sparkSession)
        if moved.where("_moved").isEmpty():
            return labels


def join_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (node, label) after adding ``links`` (a, b). Only the components that the links join are
    gone through again; nodes without a label so far have their own."""
    known = labels.select("node", "label")
    ends = links.select("a", "b")
    for side in ("a", "b"):
        ends = ends.join(known.select(F.col("node").alias(side), F.col("label").alias(f"_{side}")), side, "left")
    ends = ends.select(*[F.coalesce(f"_{x}", x).alias(x) for x in ("a", "b")], *[
        F.col(x).alias(f"own_{x}") for x in ("a", "b")]).checkpoint()
    merged = connected_components(ends.where("a <> b").select("a", "b")).select(
        F.col("node").alias("label"), F.col("label").alias("_merged"))
    new = ends.select(F.col("own_a").alias("node"), F.col("a").alias("label")).union(
        ends.select("own_b", "b")).join(known.select("node"), "node", "left_anti").distinct()
    return known.unionByName(new).join(merged, "label", "left").select(
        "node", F.coalesce("_merged", "label").alias("label")).checkpoint()
