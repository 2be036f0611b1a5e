"""Forecasts held against the weather then observed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcast.functions.scoring import at_risk
from riskcast.operators.gold import KEY_COLUMNS, with_risk

SCORED = ("temperature_2m_max", "precipitation_sum", "wind_gusts_10m_max", "weather_code")
SCORE_BAND = 5  # forecasts whose scores lie in one band of this width are taken together
PRIOR_ROWS = 20.0  # weight of the wider group's share in that of a smaller one


def observed_risk(observations: DataFrame) -> DataFrame:
    """Score and alert of each observed city-day, by its latest report; days whose score is
    missing are left out. Output: city_id, date, observed_score, observed."""
    latest = observations.groupBy("city_id", "date").agg(
        F.max_by(F.struct(*SCORED), "reported_at").alias("report"))
    scored = with_risk(latest.select("city_id", "date", "report.*"))
    return scored.where(F.col("risk_score").isNotNull()).select(
        "city_id", "date", F.col("risk_score").alias("observed_score"),
        at_risk(F.col("risk_level")).alias("observed"))


def _forecast_risk(bronze: DataFrame) -> DataFrame:
    """Forecasts of days not yet past when they were fetched, with their lead and alert."""
    return with_risk(bronze.where("date >= snapshot_date")).select(
        *KEY_COLUMNS, "date", F.date_diff("date", "snapshot_date").alias("lead_days"), "risk_score",
        at_risk(F.col("risk_level")).alias("alert"))


def alert_verification(bronze: DataFrame, observations: DataFrame) -> DataFrame:
    """Per lead time, how often an alert came true, was missing or was false, and the mean
    difference of the scores. Pairs in which either score is missing are left out."""
    pairs = _forecast_risk(bronze).where(F.col("risk_score").isNotNull()).join(
        observed_risk(observations), ["city_id", "date"])
    # Scores have one decimal: their differences add up exactly in tenths.
    tenths = F.round(F.abs(F.col("risk_score") - F.col("observed_score")) * 10).cast("long")
    counts = pairs.groupBy("lead_days").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("alert") & F.col("observed")).alias("hits"),
        F.count_if(~F.col("alert") & F.col("observed")).alias("misses"),
        F.count_if(F.col("alert") & ~F.col("observed")).alias("false_alarms"),
        F.sum(tenths).alias("_tenths"))
    return counts.select(
        "lead_days", "n_pairs", "hits", "misses", "false_alarms",
        F.try_divide("hits", F.col("hits") + F.col("misses")).alias("hit_rate"),
        F.try_divide("false_alarms", F.col("hits") + F.col("false_alarms")).alias("false_alarm_ratio"),
        (F.col("_tenths") / 10 / F.col("n_pairs")).alias("mean_abs_error"))


def disruption_probability(bronze: DataFrame, observations: DataFrame,
                           cutoff: dt.datetime) -> DataFrame:
    """Chance that a city-day forecast on or after ``cutoff`` is observed at risk.

    Earlier forecasts, paired with what had been observed by then, give the share of days at
    risk per band of forecast scores and per lead time within a band. A small group's share is
    drawn towards that of its band, and a band's towards that of all pairs, so scores and leads
    never seen before have a chance too. Missing scores are a band of their own. Without
    any earlier pair the chance is one half.
    """
    day = F.lit(cutoff.date())
    band = F.coalesce(F.floor(F.col("risk_score") / SCORE_BAND), F.lit(-1)).cast("int")
    forecasts = _forecast_risk(bronze).withColumn("band", band)
    known = observed_risk(observations.where(F.col("reported_at") < F.lit(cutoff)))
    pairs = forecasts.where(F.col("snapshot_date") < day).join(known, ["city_id", "date"])
    groups = pairs.groupBy("band", "lead_days").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("observed").alias("k"))
    bands = groups.groupBy("band").agg(F.sum("n").alias("n_band"), F.sum("k").alias("k_band"))
    overall = groups.agg(((F.coalesce(F.sum("k"), F.lit(0)) + 1)
                          / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("share"))

    def drawn(k: str, n: str, towards):
        k, n = (F.coalesce(F.col(c), F.lit(0)) for c in (k, n))
        return (k + PRIOR_ROWS * towards) / (n + PRIOR_ROWS)

    judged = forecasts.where(F.col("snapshot_date") >= day).join(bands, "band", "left").join(
        groups, ["band", "lead_days"], "left")
    return judged.select(*KEY_COLUMNS, "date", drawn("k", "n", drawn(
        "k_band", "n_band", overall.scalar())).alias("probability"))
