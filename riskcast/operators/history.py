"""The load history of stored forecasts: which runs wrote a city-day, and what they changed.

All steps of a query are keyed by city and date, so the rows are dealt once and every
later grouping and window works on that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CITY_DAY = ("city_id", "date")
LOADED_VALUES = ("temperature_2m_max", "precipitation_sum", "wind_gusts_10m_max", "weather_code",
                 "risk_score", "risk_level")
MICROSECONDS_PER_HOUR = 3.6e9


def run_history(forecasts: DataFrame, loads: DataFrame) -> DataFrame:
    """One row per load of each city-day in ``forecasts``, numbered by time.

    A load counts once however often it is logged, and also when only the stored row
    carries it. Logged loads of city-days that are no longer stored are left out.
    """
    seen = forecasts.select(*CITY_DAY, "run_date", F.lit(True).alias("stored")).unionByName(
        loads.select(*CITY_DAY, "run_date", F.lit(False).alias("stored")))
    distinct = seen.repartition(*CITY_DAY).groupBy(*CITY_DAY, "run_date").agg(
        F.bool_or("stored").alias("stored"))
    by_time = Window.partitionBy(*CITY_DAY).orderBy("run_date")
    numbered = distinct.select(
        *CITY_DAY, "run_date",
        F.bool_or("stored").over(Window.partitionBy(*CITY_DAY)).alias("_kept"),
        F.row_number().over(by_time).alias("load_no"),
        F.date_diff("date", F.col("run_date").cast("date")).alias("lead_days"),
        F.lag("run_date").over(by_time).alias("_previous"),
        F.lead("run_date").over(by_time).isNull().alias("is_latest"))
    apart = F.timestamp_diff("MICROSECOND", F.col("_previous"), F.col("run_date"))
    return numbered.where("_kept").select(
        *CITY_DAY, "run_date", "load_no", "lead_days",
        (apart / F.lit(MICROSECONDS_PER_HOUR)).alias("hours_since_previous"), "is_latest")


def versions(loads: DataFrame) -> DataFrame:
    """One row per version of a city-day: successive loads with equal values.

    A version is valid from its first load to the first load of the next one; a value that
    comes back after another starts a new version. Missing values equal each other.
    """
    loads = loads.repartition(*CITY_DAY).dropDuplicates([*CITY_DAY, "run_date"])
    city_day = Window.partitionBy(*CITY_DAY)
    by_time = city_day.orderBy("run_date")
    values = F.struct(*LOADED_VALUES)
    numbered = loads.select(
        "*", F.row_number().over(by_time).alias("_no"), F.count(F.lit(1)).over(city_day).alias("_total"),
        values.eqNullSafe(F.lag(values).over(by_time)).alias("_same"))
    first = numbered.where("NOT _same")
    following = F.coalesce(F.lead("_no").over(by_time), F.col("_total") + 1)
    return first.select(
        *CITY_DAY, F.col("run_date").alias("valid_from"), F.lead("run_date").over(by_time).alias("valid_to"),
        (following - F.col("_no")).cast("long").alias("n_loads"), *LOADED_VALUES)
