"""The stored tables, read from a folder of Parquet files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskcast.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; a missing file raises instead of yielding no rows."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def city_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "city_catalog")


def forecast_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forecast_snapshots")


def cities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cities")


def forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forecasts")


def forecast_loads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forecast_loads")


def weather_observations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_observations")
