"""Silver: one clean row per city and forecast day.

Among the overlapping snapshots that forecast a city-day, the newest fetch day
wins, whole (a NULL in the newer snapshot stays NULL). The newest row is picked
by an aggregation on the key with a struct ordered by ``snapshot_date`` first,
which combines map-side and never depends on file or arrival order. A city-day
is forecast by at most one file per fetch day, so its group is bounded by the
forecast horizon.

Rows are then left-joined to the selected cities; a city id that is not
selected (an orphan) keeps NULL city attributes and is reported, not removed.
Incoherent measures are counted and kept.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcast.operators.cities import first_line_per_id
from riskcast.schemas import MEASURES, SILVER_COLUMNS

log = logging.getLogger(__name__)

CITY_ATTRIBUTES = ("city_ascii", "lat", "lng", "country", "admin_name", "population")


def newest_per_city_day(bronze: DataFrame) -> DataFrame:
    """Keep the row of the newest ``snapshot_date`` per ``(city_id, date)``; of a date that its file
    lists more than once, the last entry."""
    newest = bronze.groupBy("city_id", "date").agg(
        F.max(F.struct("snapshot_date", "fetched_at", "day_index", *MEASURES)).alias("n"))
    return newest.select(
        "city_id", "date", *[F.col(f"n.{c}").alias(c) for c in MEASURES],
        F.col("n.snapshot_date").alias("snapshot_date"),
        F.col("n.fetched_at").alias("fetched_at"),
    )


def enrich_with_cities(rows: DataFrame, selected: DataFrame) -> DataFrame:
    """Left-join forecast rows to the selected cities on ``city_id = id``.

    The dimension is not hinted: adaptive execution broadcasts it when its
    measured size is under the threshold and otherwise shuffles both sides,
    splitting a hot city's partition.
    """
    dim = first_line_per_id(selected).select(F.col("id").alias("_city_key"), *CITY_ATTRIBUTES)
    joined = rows.join(dim, rows["city_id"] == dim["_city_key"], "left").drop("_city_key")
    return joined.select(*SILVER_COLUMNS)


def build_silver(bronze: DataFrame, selected: DataFrame) -> DataFrame:
    """Newest row per city-day, enriched with the selected city."""
    return enrich_with_cities(newest_per_city_day(bronze), selected)


def null_profile(deduplicated: DataFrame) -> DataFrame:
    """Missing values per column of the deduplicated rows, one row per column."""
    columns = ("date", "city_id") + MEASURES
    counts = deduplicated.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.stack(F.lit(len(columns)),
                      *[x for c in columns for x in (F.lit(c), F.col(c))])
    return counts.select(stacked.alias("column_name", "n_null"))


def quality_counts(silver: DataFrame) -> DataFrame:
    """Incoherent and orphan rows of silver, in one aggregation."""
    return silver.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("temperature_2m_min") > F.col("temperature_2m_max")).alias(
            "n_min_above_max"),
        F.count_if(F.col("precipitation_sum") < 0).alias("n_negative_rain"),
        F.count_if(F.col("wind_speed_10m_max") < 0).alias("n_negative_wind"),
        F.count_if(F.col("city_ascii").isNull()).alias("n_orphan"),
    )


def orphan_forecasts(silver: DataFrame, catalog: DataFrame, stored_cities: DataFrame) -> DataFrame:
    """Forecast cities that match no selected city: rows carried, date span, and
    whether the id is on any catalog line or in the stored cities table."""
    orphans = silver.where(F.col("city_ascii").isNull()).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    in_catalog = catalog.select(F.col("id").alias("_cat_id")).distinct()
    stored = stored_cities.select(F.col("id").alias("_stored_id")).distinct()
    out = (orphans
           .join(in_catalog, orphans["city_id"] == in_catalog["_cat_id"], "left")
           .join(stored, orphans["city_id"] == stored["_stored_id"], "left"))
    return out.select(
        "city_id", "n_rows", "first_date", "last_date",
        F.col("_cat_id").isNotNull().alias("in_catalog"),
        F.col("_stored_id").isNotNull().alias("stored"),
    )


def log_quality(counts_row) -> None:
    """Warn about incoherent and orphan rows (they stay in the data)."""
    if counts_row is None:
        return
    for field, text in (("n_min_above_max", "rows with minimum above maximum temperature"),
                        ("n_negative_rain", "rows with negative precipitation"),
                        ("n_negative_wind", "rows with negative wind speed"),
                        ("n_orphan", "rows without a selected city")):
        if counts_row[field]:
            log.warning("%d %s", counts_row[field], text)
