"""Datasets of the risk dashboard: a filtered selection of the serving view and
the figures, map, bars, scatter and heatmap derived from it.

A filter argument of ``None`` means no filter on that field and an empty list
matches nothing. Filters are plain predicates on the view, so Catalyst pushes
the date range and the level list to the forecasts scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcast.operators.ordering import global_row_number

from riskcast.functions import at_risk, format_one_decimal, mean_of_tenths, tenths


def filter_view(view: DataFrame, cities: Sequence[str] | None = None,
                date_from: dt.date | None = None, date_to: dt.date | None = None,
                levels: Sequence[str] | None = None) -> DataFrame:
    """Serving-view rows of the chosen names, inclusive date range and levels."""
    out = view
    if cities is not None:
        out = out.where(F.col("city_ascii").isin(list(cities)) if cities else F.lit(False))
    if date_from is not None:
        out = out.where(F.col("date") >= F.lit(date_from))
    if date_to is not None:
        out = out.where(F.col("date") <= F.lit(date_to))
    if levels is not None:
        out = out.where(F.col("risk_level").isin(list(levels)) if levels else F.lit(False))
    return out


def filter_domain(view: DataFrame) -> DataFrame:
    """Every distinct name of the view with the view's first and last date.

    The date span is one row, aggregated first and attached as literals.
    """
    span = view.agg(F.min("date"), F.max("date")).first()
    names = view.select("city_ascii").distinct()
    return names.select("city_ascii", F.lit(span[0]).cast("date").alias("min_date"),
                        F.lit(span[1]).cast("date").alias("max_date"))


def dashboard_kpis(selection: DataFrame) -> DataFrame:
    """Names, mean score, highest temperature and names with an at-risk day,
    with display texts; an empty selection gives no row."""
    s = tenths(F.col("risk_score"))
    agg = selection.agg(
        F.count_distinct("city_ascii").alias("n_cities"),
        F.sum(s).alias("_s"), F.count("risk_score").alias("_n"),
        F.max("temperature_2m_max").alias("max_temp"),
        F.count_distinct(F.when(at_risk(F.col("risk_level")), F.col("city_ascii"))).alias(
            "n_cities_at_risk"),
        F.count(F.lit(1)).alias("_rows"),
    ).where(F.col("_rows") > 0)
    mean = mean_of_tenths(F.col("_s"), F.col("_n"))
    return agg.select(
        "n_cities", mean.alias("mean_score"), "max_temp", "n_cities_at_risk",
        format_one_decimal(mean).alias("mean_text"),
        F.concat(format_one_decimal(F.col("max_temp")), F.lit(" °C")).alias("max_temp_text"),
    )


def city_risk_map(selection: DataFrame) -> DataFrame:
    """Unrounded mean score per name and position (namesakes apart)."""
    agg = selection.groupBy("city_ascii", "lat", "lng").agg(
        F.sum(tenths(F.col("risk_score"))).alias("_s"), F.count("risk_score").alias("_n"))
    return agg.select("city_ascii", "lat", "lng",
                      mean_of_tenths(F.col("_s"), F.col("_n")).alias("risk_score_moyen"))


def top_temperatures(selection: DataFrame, n: int = 10) -> DataFrame:
    """Top names by highest maximum temperature in the selection."""
    agg = selection.groupBy("city_ascii").agg(F.max("temperature_2m_max").alias(
        "temperature_2m_max"))
    return agg.orderBy(F.desc_nulls_last("temperature_2m_max"), "city_ascii").limit(n)


def rain_events(selection: DataFrame) -> DataFrame:
    """Every city-day of the selection with rain above zero."""
    return selection.where(F.col("precipitation_sum") > 0).select(
        "city_ascii", "date", "precipitation_sum")


def risk_heatmap(selection: DataFrame) -> DataFrame:
    """Long-form matrix: one row per (name, date) present, cell = unrounded mean score."""
    agg = selection.groupBy("city_ascii", "date").agg(
        F.sum(tenths(F.col("risk_score"))).alias("_s"), F.count("risk_score").alias("_n"))
    return agg.select("city_ascii", "date", mean_of_tenths(F.col("_s"), F.col("_n")).alias("cell"))


def risk_heatmap_wide(cells: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Wide form of the matrix, one column per date named by its ISO date.

    The date list is passed explicitly: inferring it costs a job and the width
    is the number of dates shown, not something that grows with the data.
    """
    iso = [d.isoformat() for d in dates]
    keyed = cells.withColumn("_day", F.date_format("date", "yyyy-MM-dd"))
    return keyed.groupBy("city_ascii").pivot("_day", iso).agg(F.first("cell"))


def heatmap_row_order(cells: DataFrame) -> DataFrame:
    """Rank of each heatmap row by the mean of its filled cells, highest first
    (ties by name), numbered by a distributed sort rather than one global window.

    Sums of doubles depend on the order of the rows in their last digits, so equal means are told by
    decimal sums, rounded to less than two different means can lie apart."""
    rows = cells.groupBy("city_ascii").agg(
        F.avg("cell").alias("row_mean"), F.sum(F.col("cell").cast("decimal(28,16)")).alias("_sum"),
        F.count("cell").alias("_n"))
    rows = rows.withColumn("_mean", F.when(F.col("_n") > 0, F.round(F.col("_sum") / F.col("_n"), 12)))
    ranked = global_row_number(rows, [F.desc_nulls_last("_mean"), F.asc("city_ascii")], "row_rank")
    return ranked.select("city_ascii", "row_mean", F.col("row_rank").cast("int").alias("row_rank"))
