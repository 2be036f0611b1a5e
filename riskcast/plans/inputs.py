"""The stages every job shares, from a folder holding the tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from riskcast.operators import cities as city_ops
from riskcast.operators import gold as gold_ops
from riskcast.operators import silver as silver_ops
from riskcast.operators import snapshots as snap_ops
from riskcast.plans import defaults
from riskcast.session import new_work_dir
from riskcast.sources import tables


def selected_cities(spark: SparkSession, folder: str, country: str = defaults.COUNTRY,
                    min_population: float = defaults.MIN_POPULATION) -> DataFrame:
    return city_ops.select_cities(tables.city_catalog(spark, folder), country, min_population)


def classified(spark: SparkSession, folder: str) -> DataFrame:
    return snap_ops.classified_versions(tables.forecast_snapshots(spark, folder))


def parsed_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The classified files without their bodies, stored for jobs that read them more than once."""
    files = classified(spark, folder).drop("body")
    path = new_work_dir(spark, "parsed-archive")
    files.write.parquet(path)
    return spark.read.schema(files.schema).parquet(path)


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    return snap_ops.flatten_daily(classified(spark, folder))


def silver(spark: SparkSession, folder: str, country: str = defaults.COUNTRY,
           min_population: float = defaults.MIN_POPULATION) -> DataFrame:
    return silver_ops.build_silver(bronze(spark, folder),
                                   selected_cities(spark, folder, country, min_population))


def gold(spark: SparkSession, folder: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    return gold_ops.build_gold(silver(spark, folder), as_of)
