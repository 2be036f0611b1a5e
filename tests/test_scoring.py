"""Scores, levels and bands on hand-worked cases, and rounding against Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from riskcast.functions import (
    format_one_decimal,
    precipitation_category,
    round_half_even_binary,
    rounded_mean_of_tenths,
    temperature_category,
    weather_category,
    wind_category,
)
from riskcast.operators.gold import with_risk

# (case, max temperature, rain, gusts, weather code, score, level)
SCORE_CASES = [
    ("calm", 25.0, 0.0, 20.0, 0, 0.0, "Faible"),
    ("overcast", 25.0, 0.0, 20.0, 3, 9.9, "Faible"),
    ("unknown code", 25.0, 0.0, 20.0, 4, 6.6, "Faible"),
    ("missing code", 25.0, 0.0, 20.0, None, 6.6, "Faible"),
    ("negative rain, unlisted code", 19.9, -1.0, 20.0, 52, 6.6, "Faible"),
    ("rounding tie at 8.25", 34.5, 0.0, 20.0, 0, 8.2, "Faible"),
    ("quarter wind", 25.0, 0.0, 42.5, 0, 18.5, "Faible"),
    ("showers", 25.0, 0.0, 20.0, 80, 29.7, "Modere"),
    ("every sub-score 50", 39.0, 17.5, 55.0, 45, 50.0, "Modere"),
    ("thunderstorm", 25.0, 0.0, 20.0, 95, 56.1, "Eleve"),
    ("heat alone", 45.0, 0.0, 20.0, 0, 66.0, "Eleve"),
    ("wind alone", 25.0, 0.0, 85.0, 0, 74.0, "Eleve"),
    ("rain and wind", 25.0, 35.0, 90.0, 0, 88.0, "Critique"),
    ("everything", 45.0, 35.0, 80.0, 99, 100.0, "Critique"),
    ("missing temperature", None, 0.0, 20.0, 0, None, "Critique"),
]

SCHEMA = ("case string, temperature_2m_max double, precipitation_sum double, "
          "wind_gusts_10m_max double, weather_code int")


def test_hand_worked_scores(spark):
    df = spark.createDataFrame([c[:5] for c in SCORE_CASES], SCHEMA)
    got = {r["case"]: (r["risk_score"], r["risk_level"]) for r in with_risk(df).collect()}
    for case, *_, score, level in SCORE_CASES:
        assert got[case] == (score, level), case


def test_band_edges(spark):
    rows = [(v,) for v in (None, 19.9, 20.0, 32.9, 33.0, 44.9, 45.0)]
    temps = spark.createDataFrame(rows, "v double").select(
        temperature_category(F.col("v")).alias("c")).collect()
    assert [r.c for r in temps] == ["Fraiche", "Fraiche", "Moderee", "Moderee", "Chaude",
                                    "Chaude", "Extreme"]
    rows = [(v,) for v in (None, -1.0, 0.0, 0.1, 14.9, 15.0, 34.9, 35.0)]
    rain = spark.createDataFrame(rows, "v double").select(
        precipitation_category(F.col("v")).alias("c")).collect()
    assert [r.c for r in rain] == ["Aucune", "Aucune", "Aucune", "Faible", "Faible", "Moderee",
                                   "Moderee", "Forte"]
    rows = [(v,) for v in (None, 29.9, 30.0, 89.9, 90.0)]
    wind = spark.createDataFrame(rows, "v double").select(
        wind_category(F.col("v")).alias("c")).collect()
    assert [r.c for r in wind] == ["Normal", "Normal", "Fort", "Fort", "Danger"]
    codes = [0, 1, 3, 45, 48, 51, 52, 67, 71, 80, 86, 95, 96, 99, None, 4, 46, 68, 87, 97]
    expected = ["Ciel degage", "Nuageux", "Nuageux", "Brouillard", "Brouillard",
                "Pluie/Bruine", "Pluie/Bruine", "Pluie/Bruine", "Neige", "Neige", "Neige",
                "Orage", "Orage", "Orage", "Inconnu", "Inconnu", "Inconnu", "Inconnu",
                "Inconnu", "Inconnu"]
    got = spark.createDataFrame([(c,) for c in codes], "v int").select(
        weather_category(F.col("v")).alias("c")).collect()
    assert [r.c for r in got] == expected


def test_level_edges(spark):
    from riskcast.functions import risk_level

    rows = [(v,) for v in (0.0, 25.0, 25.1, 50.0, 50.1, 75.0, 75.1, None)]
    got = spark.createDataFrame(rows, "v double").select(
        risk_level(F.col("v")).alias("c")).collect()
    assert [r.c for r in got] == ["Faible", "Faible", "Modere", "Modere", "Eleve", "Eleve",
                                  "Critique", "Critique"]


def test_rounding_matches_python_round(spark):
    rng = random.Random(7)
    values = [i / 1000 for i in range(0, 100001, 7)]
    values += [rng.uniform(0, 100) for _ in range(20000)]
    values += [8.25, 0.35, 0.05, 2.675, 1.45, 99.95]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", round_half_even_binary(F.col("x")).alias("r"),
                    format_one_decimal(F.col("x")).alias("t")).collect()
    for row in got:
        assert row.r == round(row.x, 1), row.x
        assert row.t == f"{row.x:.1f}", row.x


def test_rounded_mean_half_up(spark):
    df = spark.createDataFrame([(1225, 100), (1224, 100), (-1225, 100), (0, 0), (5, 2)],
                               "s long, n long")
    got = [r.m for r in df.select(rounded_mean_of_tenths(F.col("s"), F.col("n")).alias(
        "m")).collect()]
    assert got == [1.2, 1.2, -1.2, None, 0.3]
    df = spark.createDataFrame([(12250, 100)], "s long, n long")
    assert df.select(rounded_mean_of_tenths(F.col("s"), F.col("n"))).first()[0] == 12.3


@pytest.mark.parametrize("measure", ["temperature_2m_max", "precipitation_sum",
                                     "wind_gusts_10m_max"])
def test_score_never_falls_as_a_measure_rises(spark, measure):
    rng = random.Random(3)
    base = [(rng.uniform(-5, 50), rng.uniform(-2, 60), rng.uniform(0, 120),
             rng.choice([0, 3, 45, 61, 95, 99, 4])) for _ in range(300)]
    rows = []
    for i, (t, p, w, c) in enumerate(base):
        for step in range(12):
            vals = {"temperature_2m_max": t, "precipitation_sum": p, "wind_gusts_10m_max": w}
            vals[measure] = vals[measure] + step * 4.0
            rows.append((str(i), step, vals["temperature_2m_max"], vals["precipitation_sum"],
                         vals["wind_gusts_10m_max"], c))
    df = spark.createDataFrame(rows, "case string, step int, temperature_2m_max double, "
                                     "precipitation_sum double, wind_gusts_10m_max double, "
                                     "weather_code int")
    scored = with_risk(df).select("case", "step", "risk_score").collect()
    by_case: dict = {}
    for r in scored:
        by_case.setdefault(r.case, []).append((r.step, r.risk_score))
    for seq in by_case.values():
        scores = [s for _, s in sorted(seq)]
        assert all(0.0 <= s <= 100.0 for s in scores)
        assert all(a <= b for a, b in zip(scores, scores[1:]))


def test_any_full_sub_score_gives_at_least_sixty(spark):
    rows = [(45.0, 0.0, 0.0, 0), (0.0, 35.0, 0.0, 0), (0.0, 0.0, 80.0, 0), (0.0, 0.0, 0.0, 99)]
    df = spark.createDataFrame(rows, "temperature_2m_max double, precipitation_sum double, "
                                     "wind_gusts_10m_max double, weather_code int")
    assert all(r.risk_score >= 60.0 for r in with_risk(df).collect())
