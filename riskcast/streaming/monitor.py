"""Arrival monitor: archive arrivals per hour, to watch the fetch job's health.

Event time is ``fetched_at`` (UTC); windows are tumbling hours aligned to
whole hours. Each micro-batch pre-aggregates its rows per (hour, city) and
writes them as its own partition (replaced if the batch re-runs); the hourly
figures are sums over those partitions and an exact distinct count of cities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskcast.operators.snapshots import FILE_NAME_PATTERN, parse_bodies


def hourly_parts(batch: DataFrame) -> DataFrame:
    """(window_start, city_id) counts of one batch: rows, archive-named rows, usable rows."""
    name_ok = F.col("file_name").rlike(FILE_NAME_PATTERN)
    city = F.when(name_ok, F.regexp_extract("file_name", FILE_NAME_PATTERN, 1).try_cast(
        "bigint"))
    rows = batch.select(
        F.window("fetched_at", "1 hour").start.alias("window_start"),
        city.alias("city_id"), name_ok.alias("is_json"), "body",
        F.lit(None).cast("date").alias("snapshot_date"), "file_name", "fetched_at")
    checked = parse_bodies(rows.where(F.col("is_json")).select(
        "file_name", "city_id", "snapshot_date", "fetched_at", "body", "window_start"))
    named = checked.groupBy("window_start", "city_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.lit(1)).alias("n_json"),
        F.count_if(F.col("reason").isNull()).alias("n_usable"))
    other = rows.where(~F.col("is_json")).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_rows")).select(
        "window_start", F.lit(None).cast("bigint").alias("city_id"), "n_rows",
        F.lit(0).cast("bigint").alias("n_json"), F.lit(0).cast("bigint").alias("n_usable"))
    return named.unionByName(other)


def merge_batch(batch: DataFrame, batch_id: int, parts_dir: str) -> None:
    (hourly_parts(batch).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(parts_dir))


def start_monitor(stream: DataFrame, parts_dir: str, checkpoint: str) -> StreamingQuery:
    return (stream.writeStream
            .foreachBatch(lambda df, i: merge_batch(df, i, parts_dir))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def hourly_arrivals(parts: DataFrame) -> DataFrame:
    """Final hourly figures from the per-batch parts."""
    return parts.groupBy("window_start").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_json").cast("bigint").alias("n_json"),
        F.sum("n_usable").cast("bigint").alias("n_usable"),
        F.count_distinct("city_id").alias("n_cities"))
