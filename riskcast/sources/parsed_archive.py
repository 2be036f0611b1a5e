"""The parsed forecast archive, kept between runs so that each file version is parsed once.

Every refresh parses the versions that arrived since the last one and adds them as a
generation of their own. The stored rows also tell which versions they cover, so nothing is
lost when a run stops half-way: what it had not added is still new to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcast.operators.snapshots import classified_versions
from riskcast.session import ensure_checkpoint_dir
from riskcast.sources.versioned import VersionedTable


BROADCAST_ROWS = 1_000_000  # file names and times


def _small(names: DataFrame) -> DataFrame:
    """``names``, sent to all tasks if they are few: then no file has to move to meet them."""
    ensure_checkpoint_dir(names.sparkSession)
    names = names.checkpoint()
    return F.broadcast(names) if names.count() <= BROADCAST_ROWS else names


class ParsedArchive:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def refresh(self, snapshots: DataFrame) -> DataFrame:
        """Parse what is new in ``snapshots`` (file_name, fetched_at, body) and return the latest version
        of every file seen so far, as ``classified_versions`` gives it, without bodies.

        A newer version replaces an earlier one of its file also when it is damaged. Bodies are read only
        of versions that are newer than the stored one of their file.
        """
        schema = classified_versions(snapshots).drop("body").schema
        table = VersionedTable(self.spark, self.root, schema)
        if table.version():  # else every version is new
            stored = table.read().groupBy("file_name").agg(F.max("fetched_at").alias("_stored"))
            arrived = snapshots.groupBy("file_name").agg(F.max("fetched_at").alias("fetched_at"))
            new = arrived.join(stored, "file_name", "left").where("_stored IS NULL OR fetched_at > _stored")
            snapshots = snapshots.join(_small(new.select("file_name", "fetched_at")), ["file_name", "fetched_at"],
                                       "left_semi")
        table.add(classified_versions(snapshots).drop("body"))
        # Few files have a newer version, so those are looked for, and the parsed rows stay where they are.
        rows = table.read()
        replaced = rows.groupBy("file_name").agg(F.max("fetched_at").alias("_newest"), F.count(F.lit(1)).alias("_n")).where(
            "_n > 1").select(F.col("file_name").alias("_name"), "_newest")
        return rows.join(_small(replaced), (F.col("file_name") == F.col("_name")) & (F.col("fetched_at") < F.col("_newest")),
                         "left_anti")
