"""Risk alerts: the first arriving forecast that puts a city-day at high or
critical risk, raised once.

Every usable version counts, even one later replaced. Per city-day the alert
is the at-risk row with the earliest arrival (ties: the newer snapshot day,
then the more severe level); micro-batches merge by that minimum into a
date-partitioned table, and the alerts a batch raises for the first time are
written to a log partition of that batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from riskcast.functions import at_risk
from riskcast.model import DEFAULT_MODEL
from riskcast.sources.store_files import read_partitioned, rewrite_partitions
from riskcast.streaming.versions import checked_versions, scored_rows

ALERT_COLUMNS = ("city_id", "date", "first_alert_at", "snapshot_date", "risk_level")
ALERT_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()), T.StructField("date", T.DateType()),
    T.StructField("first_alert_at", T.TimestampType()),
    T.StructField("snapshot_date", T.DateType()), T.StructField("risk_level", T.StringType()),
])


def _severity():
    levels = DEFAULT_MODEL.risk_levels
    return F.create_map(*[x for i, lv in enumerate(levels) for x in (F.lit(lv), F.lit(i))])


def first_alerts(rows: DataFrame) -> DataFrame:
    """Per city-day, the earliest at-risk row (ties: newer snapshot, more severe)."""
    order = F.struct(F.col("first_alert_at"), -F.unix_date("snapshot_date"),
                     -_severity()[F.col("risk_level")])
    best = rows.groupBy("city_id", "date").agg(
        F.min_by(F.struct("first_alert_at", "snapshot_date", "risk_level"), order).alias("a"))
    return best.select("city_id", "date", "a.first_alert_at", "a.snapshot_date", "a.risk_level")


class AlertTarget:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.table = f"{self.root}/alerts"
        self.log = f"{self.root}/raised"
        self.staging = f"{self.root}/_staging"


def merge_batch(batch: DataFrame, batch_id: int, target: AlertTarget) -> None:
    spark = batch.sparkSession
    rows = scored_rows(checked_versions(batch)).where(at_risk(F.col("risk_level")))
    cand = first_alerts(rows.select("city_id", "date", F.col("fetched_at").alias(
        "first_alert_at"), "snapshot_date", "risk_level")).persist()
    try:
        # As literals, the batch's few dates prune the target's partitions.
        touched = [r[0] for r in cand.select("date").distinct().collect()]
        existing = read_partitioned(spark, target.table, ALERT_SCHEMA, "date", target.staging).where(
            F.col("date").isin(touched)).select(*ALERT_COLUMNS)
        raised = cand.join(existing.select("city_id", "date"), ["city_id", "date"], "left_anti")
        (raised.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target.log))
        merged = first_alerts(existing.unionByName(cand))
        rewrite_partitions(spark, merged, target.table, "date", target.staging)
    finally:
        cand.unpersist()


def start_alerts(stream: DataFrame, target: AlertTarget, checkpoint: str) -> StreamingQuery:
    return (stream.writeStream
            .foreachBatch(lambda df, i: merge_batch(df, i, target))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_alerts(spark, target: AlertTarget) -> DataFrame:
    return read_partitioned(spark, target.table, ALERT_SCHEMA, "date", target.staging).select(*ALERT_COLUMNS)
