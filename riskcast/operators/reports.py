"""Reports over the stored tables.

The six business reports read all stored history through the serving join
(forecasts to cities). City reports group by *name*, so two ids sharing a name
form one group. Ties are broken by fixed keys and missing values sort last, so
every report is deterministic.

Means of stored scores are computed from integer sums of tenths: the rounded
mean is exact and rounds half up, the unrounded mean is independent of the
order of summation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskcast.operators.cities import first_line_per_id
from riskcast.functions import at_risk, mean_of_tenths, rounded_mean_of_tenths, tenths
from riskcast.functions.scoring import sub_scores
from riskcast.schemas import SERVING_COLUMNS


def serving_view(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Forecasts inner-joined to their cities, in the 19 columns the reports and
    the dashboard read (a forecast without a stored city drops out)."""
    return _joined(forecasts, cities).select(*SERVING_COLUMNS)


def _joined(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    c = cities.select(F.col("id").alias("_cid"), "city_ascii", "lat", "lng", "population")
    return forecasts.join(c, forecasts["city_id"] == c["_cid"], "inner").drop("_cid")


def _score_sums(score_col: str = "risk_score"):
    s = F.col(score_col)
    return F.sum(tenths(s)).alias("_s"), F.count(s).alias("_n")


def hottest_cities(forecasts: DataFrame, cities: DataFrame, n: int = 10) -> DataFrame:
    """Top city names by highest forecast maximum temperature."""
    agg = _joined(forecasts, cities).groupBy("city_ascii").agg(
        F.max("temperature_2m_max").alias("temp_max_prevue"))
    return agg.orderBy(F.desc_nulls_last("temp_max_prevue"), "city_ascii").limit(n)


def wettest_days(forecasts: DataFrame, cities: DataFrame, n: int = 10) -> DataFrame:
    """Top city-days by rain, among those with rain above zero."""
    wet = _joined(forecasts, cities).where(F.col("precipitation_sum") > 0)
    return (wet.orderBy(F.desc("precipitation_sum"), "city_ascii", "date", "city_id")
            .limit(n).select("city_ascii", "date", "precipitation_sum"))


def riskiest_cities(forecasts: DataFrame, cities: DataFrame, n: int = 10) -> DataFrame:
    """Top city names by mean score, ranked after rounding to one decimal."""
    agg = _joined(forecasts, cities).groupBy("city_ascii").agg(*_score_sums())
    out = agg.select("city_ascii",
                     rounded_mean_of_tenths(F.col("_s"), F.col("_n")).alias("risk_score_moyen"))
    return out.orderBy(F.desc_nulls_last("risk_score_moyen"), "city_ascii").limit(n)


def riskiest_days(forecasts: DataFrame) -> DataFrame:
    """Rounded mean score and at-risk rows per (date, days_ahead), riskiest first."""
    agg = forecasts.groupBy("date", "days_ahead").agg(
        *_score_sums(), F.count_if(at_risk(F.col("risk_level"))).alias("nb_villes_a_risque"))
    out = agg.select(
        "date", "days_ahead",
        rounded_mean_of_tenths(F.col("_s"), F.col("_n")).alias("risk_score_moyen_du_jour"),
        "nb_villes_a_risque")
    return out.orderBy(F.desc_nulls_last("risk_score_moyen_du_jour"), "date", "days_ahead")


def worst_day_per_city(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city name, the day of its highest score (ties: earliest date, then smallest id).

    An aggregation picks the row (``min_by`` over an ordering struct), combined
    map-side, so a name with a very long history never lands whole in one task.
    """
    j = _joined(forecasts, cities)
    order = F.struct(
        F.col("risk_score").isNull(), -F.coalesce(F.col("risk_score"), F.lit(0)),
        F.col("date"), F.col("city_id"))
    agg = j.groupBy("city_ascii").agg(
        F.min_by(F.struct("date", "risk_score", "risk_level"), order).alias("w"))
    return agg.select("city_ascii", "w.date", "w.risk_score", "w.risk_level").orderBy(
        "city_ascii")


def global_summary(forecasts: DataFrame) -> DataFrame:
    """Distinct forecast cities and the highest temperature and rain (one row)."""
    return forecasts.agg(
        F.count_distinct("city_id").alias("nombre_villes"),
        F.max("temperature_2m_max").alias("temp_max_globale"),
        F.max("precipitation_sum").alias("precipitation_max_globale"),
    )


# ------------------------------------------------------------ analytics

def risk_streaks(forecasts: DataFrame) -> DataFrame:
    """Maximal runs of at-risk rows on consecutive dates, per city.

    Gaps and islands: among a city's at-risk rows in date order, ``date - rank``
    is constant along a run of consecutive days. The window is per city over
    the stored table, whose key ``(city_id, date)`` bounds a city's rows by the
    number of calendar days stored.
    """
    risky = forecasts.where(at_risk(F.col("risk_level"))).select("city_id", "date", "risk_score")
    w = Window.partitionBy("city_id").orderBy("date")
    islands = risky.withColumn("_island", F.date_sub(F.col("date"), F.row_number().over(w)))
    return islands.groupBy("city_id", "_island").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.max("risk_score").alias("max_score"),
    ).drop("_island")


def rolling_risk_7d(forecasts: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean score over the last ``days`` calendar days per city and date.

    A range window over the day number, per city; missing dates are simply
    absent from the frame.
    """
    day = F.unix_date("date")
    w = Window.partitionBy("city_id").orderBy(day).rangeBetween(-(days - 1), 0)
    s = tenths(F.col("risk_score"))
    return forecasts.select(
        "city_id", "date",
        mean_of_tenths(F.sum(s).over(w), F.count("risk_score").over(w)).alias("mean_7d"),
        F.count(F.lit(1)).over(w).alias("n_7d"),
    )


def region_daily_risk(forecasts: DataFrame, selected: DataFrame) -> DataFrame:
    """Rows, at-risk rows and mean score per (region, date), per region and in total.

    One ``rollup`` computes all three levels in a single aggregation; the
    grouping id tells a subtotal's NULL from a NULL region.
    """
    regions = first_line_per_id(selected).select(F.col("id").alias("_rid"), "admin_name")
    j = forecasts.join(regions, forecasts["city_id"] == regions["_rid"], "left")
    agg = j.rollup("admin_name", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(at_risk(F.col("risk_level"))).alias("n_at_risk"),
        *_score_sums(),
        F.grouping_id().alias("_gid"),
    )
    level = (F.when(F.col("_gid") == 0, "region_date").when(F.col("_gid") == 1, "region")
             .otherwise("total"))
    return agg.select(level.alias("group_level"), "admin_name", "date", "n_rows", "n_at_risk",
                      mean_of_tenths(F.col("_s"), F.col("_n")).alias("mean_score"))


def population_at_risk(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Per date: cities with a row, cities at risk, and the population living in them.

    Rows are first reduced to one per (date, city), so a city counts once per
    date whatever its number of rows.
    """
    j = _joined(forecasts, cities)
    per_city = j.groupBy("date", "city_id").agg(
        F.max(at_risk(F.col("risk_level")).cast("int")).alias("_risk"),
        F.first(F.coalesce(F.col("population").cast("bigint"), F.lit(0))).alias("_pop"),
    )
    agg = per_city.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_cities"),
        F.count_if(F.col("_risk") == 1).alias("n_at_risk"),
        F.sum(F.when(F.col("_risk") == 1, F.col("_pop")).otherwise(0)).alias("pop_at_risk"),
        F.sum("_pop").alias("_pop_all"),
    )
    return agg.select(
        "date", "n_cities", "n_at_risk", F.col("pop_at_risk").cast("bigint").alias("pop_at_risk"),
        F.when(F.col("_pop_all") != 0, F.col("pop_at_risk") / F.col("_pop_all")).alias("share"))


def weekend_risk_profile(forecasts: DataFrame) -> DataFrame:
    """Per city: rows and mean score on weekend days against weekdays."""
    wk, wd = F.col("is_weekend"), ~F.col("is_weekend")
    s = tenths(F.col("risk_score"))
    agg = forecasts.groupBy("city_id").agg(
        F.count_if(wk).alias("n_weekend"),
        F.count_if(wd).alias("n_weekday"),
        F.sum(F.when(wk, s)).alias("_s_we"), F.count(F.when(wk, s)).alias("_n_we"),
        F.sum(F.when(wd, s)).alias("_s_wd"), F.count(F.when(wd, s)).alias("_n_wd"),
    )
    return agg.select("city_id", "n_weekend", "n_weekday",
                      mean_of_tenths(F.col("_s_we"), F.col("_n_we")).alias("mean_weekend"),
                      mean_of_tenths(F.col("_s_wd"), F.col("_n_wd")).alias("mean_weekday"))


def category_crosstab(forecasts: DataFrame) -> DataFrame:
    """Rows per (weather family, risk level) pair that occurs."""
    return forecasts.groupBy("weather_category", "risk_level").agg(
        F.count(F.lit(1)).alias("n_rows"))


def top_risk_cities_per_date(forecasts: DataFrame, cities: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` riskiest cities of each date (ties: smallest city id).

    A rank filter on a per-date window, which Spark plans as a group limit that
    keeps only ``k`` rows per date and task before the shuffle.
    """
    j = _joined(forecasts, cities).where(F.col("risk_score").isNotNull())
    w = Window.partitionBy("date").orderBy(F.desc("risk_score"), "city_id")
    ranked = j.withColumn("rank_in_date", F.row_number().over(w)).where(
        F.col("rank_in_date") <= k)
    return ranked.select("date", F.col("rank_in_date").cast("int"), "city_id", "city_ascii",
                         "risk_score", "risk_level")


def risk_score_quantiles(forecasts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of score per date.

    ``percentile_approx`` merges bounded summaries map-side; with accuracy
    ``a`` a returned value's rank is within ``n / a`` of the exact one.
    """
    agg = forecasts.where(F.col("risk_score").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.percentile_approx("risk_score", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select("date", "n_scores", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_cities_at_risk(scored_bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cities forecast at risk per date by any snapshot,
    with the exact number of such rows (HyperLogLog++ sketches merge map-side)."""
    risky = scored_bronze.where(at_risk(F.col("risk_level")))
    return risky.groupBy("date").agg(
        F.approx_count_distinct("city_id", rsd).alias("approx_cities"),
        F.count(F.lit(1)).alias("n_rows"))


def risk_drivers(forecasts: DataFrame) -> DataFrame:
    """The danger behind each stored row at high or critical risk.

    The sub-scores follow the current rules, whatever model the row was loaded with.
    ``driver`` names the largest, the first in the order heat, rain, wind, code where
    several are; it is ``missing`` when one of the first three cannot be told.
    """
    scores = sub_scores(F.col("temperature_2m_max"), F.col("precipitation_sum"),
                        F.col("wind_gusts_10m_max"), F.col("weather_code"))
    rows = forecasts.where(at_risk(F.col("risk_level"))).select(
        "id", "city_id", "date", scores["T"].alias("heat"), scores["P"].alias("rain"),
        scores["W"].alias("wind"), scores["C"].alias("code"))
    largest = F.greatest("heat", "rain", "wind", "code")
    driver = F.when(F.col("heat").isNull() | F.col("rain").isNull() | F.col("wind").isNull(), "missing")
    for name in ("heat", "rain", "wind"):
        driver = driver.when(F.col(name) == largest, name)
    return rows.withColumn("driver", driver.otherwise("code"))
