"""Risk score from 0 to 100 and its level, as native column expressions.

Sub-scores are linear ramps of heat, rain and gusts plus the severity of the
weather code. The score is the weighted mean of the four, pulled towards the
largest (``peak * 0.6 + mean * 0.4``), capped at 100 and rounded to one decimal
by its exact binary value. A missing heat, rain or gust value makes the score
missing, and a missing score takes the most severe level.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskcast.functions.rounding import round_half_even_binary
from riskcast.model import DEFAULT_MODEL, Ramp, RiskModel


def _as_double(c: Column) -> Column:
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


def linear_score(value: Column, ramp: Ramp) -> Column:
    """0 at or below ``low``, 100 at or above ``high``, linear in between; NULL stays NULL."""
    v = _as_double(value)
    return (
        F.when(v <= F.lit(ramp.low), F.lit(0.0))
        .when(v >= F.lit(ramp.high), F.lit(100.0))
        .otherwise((v - F.lit(ramp.low)) / F.lit(ramp.high - ramp.low) * F.lit(100.0))
    )


def code_severity(code: Column, model: RiskModel = DEFAULT_MODEL) -> Column:
    """Severity of a weather code from the model's literal map; others score the default."""
    pairs = []
    for k, v in model.code_severity.items():
        pairs += [F.lit(int(k)), F.lit(float(v))]
    severity_map = F.create_map(*pairs)
    return F.coalesce(
        F.try_element_at(severity_map, code.cast("int")), F.lit(float(model.unknown_code_severity))
    )


def sub_scores(temp_max: Column, rain: Column, gusts: Column, code: Column,
               model: RiskModel = DEFAULT_MODEL) -> dict[str, Column]:
    """The four sub-scores: heat T, rain P, wind W and code C."""
    return {
        "T": linear_score(temp_max, model.temperature_ramp),
        "P": linear_score(rain, model.precipitation_ramp),
        "W": linear_score(gusts, model.wind_ramp),
        "C": code_severity(code, model),
    }


def risk_score_raw(temp_max: Column, rain: Column, gusts: Column, code: Column,
                   model: RiskModel = DEFAULT_MODEL) -> Column:
    """Unrounded score in doubles, in the model's order of operations; NULL when
    heat, rain or gusts is missing."""
    s = sub_scores(temp_max, rain, gusts, code, model)
    t, p, w, c = s["T"], s["P"], s["W"], s["C"]
    mean = ((w * F.lit(model.wind_weight) + p * F.lit(model.precipitation_weight))
            + t * F.lit(model.temperature_weight)) + c * F.lit(model.code_weight)
    peak = F.greatest(t, p, w, c)
    blended = F.greatest(mean, F.lit(model.peak_weight) * peak + F.lit(model.mean_weight) * mean)
    raw = F.least(blended, F.lit(model.score_cap))
    return F.when(t.isNotNull() & p.isNotNull() & w.isNotNull(), raw)


def risk_score(temp_max: Column, rain: Column, gusts: Column, code: Column,
               model: RiskModel = DEFAULT_MODEL) -> Column:
    """Score rounded to one decimal by its exact binary value (8.25 gives 8.2)."""
    return round_half_even_binary(risk_score_raw(temp_max, rain, gusts, code, model))


def risk_level(score: Column, model: RiskModel = DEFAULT_MODEL) -> Column:
    """Band of the rounded score; a missing score is the most severe level."""
    levels, ceilings = model.risk_levels, model.risk_level_ceilings
    expr = F.when(score <= F.lit(ceilings[0]), levels[0])
    for ceiling, label in zip(ceilings[1:], levels[1:-1]):
        expr = expr.when(score <= F.lit(ceiling), label)
    return expr.otherwise(levels[-1])


def at_risk(level: Column, model: RiskModel = DEFAULT_MODEL) -> Column:
    """True for the high and critical levels."""
    return level.isin(*model.at_risk_levels)


def with_risk_columns(df, temp_max: str = "temperature_2m_max", rain: str = "precipitation_sum",
                      gusts: str = "wind_gusts_10m_max", code: str = "weather_code",
                      model: RiskModel = DEFAULT_MODEL, score_name: str = "risk_score",
                      level_name: str = "risk_level"):
    """Add the rounded score and its level to a DataFrame, in layers.

    Each layer (sub-scores, raw blend, rounding, level) is its own projection
    of column references. An intermediate that a later layer reads several
    times is therefore computed once: Catalyst does not inline a non-trivial
    expression into a projection that references it more than once, which
    keeps the generated code small and the score inside whole-stage codegen.
    """
    s = sub_scores(F.col(temp_max), F.col(rain), F.col(gusts), F.col(code), model)
    staged = df.withColumns({"_T": s["T"], "_P": s["P"], "_W": s["W"], "_C": s["C"]})
    t, p, w, c = F.col("_T"), F.col("_P"), F.col("_W"), F.col("_C")
    mean = ((w * F.lit(model.wind_weight) + p * F.lit(model.precipitation_weight))
            + t * F.lit(model.temperature_weight)) + c * F.lit(model.code_weight)
    staged = staged.withColumns({"_mean": mean, "_peak": F.greatest(t, p, w, c),
                                 "_complete": t.isNotNull() & p.isNotNull() & w.isNotNull()})
    m = F.col("_mean")
    raw = F.least(F.greatest(m, F.lit(model.peak_weight) * F.col("_peak")
                             + F.lit(model.mean_weight) * m), F.lit(model.score_cap))
    staged = staged.withColumn("_raw", F.when(F.col("_complete"), raw))
    # The rounded score leaves through a one-element generator: a filter on the
    # score or the level (at-risk rows, changed rows) stays above it instead of
    # being pushed down with the whole scoring expression substituted into it.
    staged = staged.drop("_T", "_P", "_W", "_C", "_mean", "_peak", "_complete").select(
        "*", F.explode(F.array(round_half_even_binary(F.col("_raw")))).alias(score_name))
    staged = staged.withColumn(level_name, risk_level(F.col(score_name), model))
    return staged.drop("_raw")
