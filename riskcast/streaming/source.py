"""Streaming sources: the archive as it lands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcast.schemas import FORECAST_SNAPSHOTS


def archive_table_stream(spark: SparkSession, landing_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive rows (file_name, fetched_at, body) from Parquet files landing in a folder."""
    reader = spark.readStream.schema(FORECAST_SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def archive_file_stream(spark: SparkSession, landing_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive rows from raw ``*.json`` response files landing in a folder; the
    arrival time is the file's modification time."""
    reader = spark.readStream.format("text").option("wholetext", True).option(
        "pathGlobFilter", "*.json")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(landing_dir)
    return files.select(F.col("_metadata.file_name").alias("file_name"),
                        F.col("_metadata.file_modification_time").alias("fetched_at"),
                        F.col("value").alias("body"))
