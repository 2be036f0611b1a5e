"""Incremental ingestion: an always-current scored row per city-day.

The target keeps, per (city_id, date), the row of the usable version with the
newest snapshot day and, within it, the latest arrival. Each micro-batch
reduces its own rows to that best row per key, then merges them with the
target's rows of the dates it touches by the same maximum and rewrites only
those date partitions. A version arriving after a newer snapshot of the
city-day therefore never replaces it, and re-applying a batch is a no-op.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from riskcast.schemas import MEASURES
from riskcast.sources.store_files import read_partitioned, rewrite_partitions
from riskcast.streaming.versions import checked_versions, scored_rows

TARGET_COLUMNS = ("city_id", "date", "snapshot_date", "fetched_at") + MEASURES + (
    "risk_score", "risk_level")
TARGET_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()), T.StructField("date", T.DateType()),
    T.StructField("snapshot_date", T.DateType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("temperature_2m_max", T.DoubleType()),
    T.StructField("temperature_2m_min", T.DoubleType()),
    T.StructField("precipitation_sum", T.DoubleType()),
    T.StructField("precipitation_probability_max", T.IntegerType()),
    T.StructField("wind_speed_10m_max", T.DoubleType()),
    T.StructField("wind_gusts_10m_max", T.DoubleType()),
    T.StructField("weather_code", T.IntegerType()),
    T.StructField("risk_score", T.DoubleType()), T.StructField("risk_level", T.StringType()),
])


def best_per_city_day(rows: DataFrame) -> DataFrame:
    """Per (city_id, date): the row with the newest snapshot day, then latest arrival."""
    payload = [c for c in TARGET_COLUMNS if c not in ("city_id", "date", "snapshot_date",
                                                      "fetched_at")]
    best = rows.groupBy("city_id", "date").agg(
        F.max(F.struct("snapshot_date", "fetched_at", *payload)).alias("b"))
    return best.select("city_id", "date", *[F.col(f"b.{c}").alias(c) for c in
                                            ("snapshot_date", "fetched_at", *payload)])


class IngestTarget:
    """Folders of the ingestion: the target table, its quarantine and staging."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.table = f"{self.root}/forecasts"
        self.quarantine = f"{self.root}/quarantine"
        self.staging = f"{self.root}/_staging"


def merge_batch(batch: DataFrame, batch_id: int, target: IngestTarget,
                on_stage: Callable[[int, str], None] | None = None) -> None:
    """Fold one micro-batch into the target (idempotent)."""
    spark = batch.sparkSession
    stage = on_stage or (lambda i, name: None)
    checked = checked_versions(batch).persist()
    try:
        bad = checked.where(F.col("reason").isNotNull()).select(
            "file_name", "city_id", "snapshot_date", "fetched_at", "reason",
            F.lit(batch_id).alias("batch_id"))
        (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(target.quarantine))
        rows = scored_rows(checked).select(*TARGET_COLUMNS)
        best = best_per_city_day(rows)
        # As literals, the batch's few dates prune the target's partitions.
        touched = [r[0] for r in rows.select("date").distinct().collect()]
        existing = read_partitioned(spark, target.table, TARGET_SCHEMA, "date", target.staging).where(
            F.col("date").isin(touched)).select(*TARGET_COLUMNS)
        merged = best_per_city_day(existing.unionByName(best))
        stage(batch_id, "merged")
        rewrite_partitions(spark, merged.select(*TARGET_COLUMNS), target.table, "date",
                           target.staging)
        stage(batch_id, "written")
    finally:
        checked.unpersist()


def start_ingest(stream: DataFrame, target: IngestTarget, checkpoint: str,
                 available_now: bool = True,
                 on_stage: Callable[[int, str], None] | None = None) -> StreamingQuery:
    """Start the ingestion; ``available_now`` processes what has landed and stops."""
    writer = (stream.writeStream
              .foreachBatch(lambda df, i: merge_batch(df, i, target, on_stage))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_target(spark, target: IngestTarget) -> DataFrame:
    return read_partitioned(spark, target.table, TARGET_SCHEMA, "date", target.staging).select(*TARGET_COLUMNS)
