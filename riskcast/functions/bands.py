"""Category bands of the four weather measures.

The first matching rule wins; a missing value fails every comparison and takes
the default label, exactly like the ``otherwise`` branch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskcast.model import DEFAULT_MODEL, RiskModel


def _at_least_bands(value: Column, bands, default: str) -> Column:
    expr = None
    for threshold, label in bands:
        cond = value >= F.lit(threshold)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def temperature_category(temp_max: Column, model: RiskModel = DEFAULT_MODEL) -> Column:
    return _at_least_bands(temp_max, model.temperature_bands, model.temperature_default)


def precipitation_category(rain: Column, model: RiskModel = DEFAULT_MODEL) -> Column:
    expr = None
    for threshold, label in model.precipitation_bands:
        cond = rain >= F.lit(threshold)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.when(rain > F.lit(0.0), model.precipitation_any_rain_label)
    return expr.otherwise(model.precipitation_default)


def wind_category(gusts: Column, model: RiskModel = DEFAULT_MODEL) -> Column:
    return _at_least_bands(gusts, model.wind_bands, model.wind_default)


def weather_category(code: Column, model: RiskModel = DEFAULT_MODEL) -> Column:
    expr = None
    for label, codes, ranges in model.weather_families:
        conds = []
        if codes:
            conds.append(code.isin(*codes))
        for low, high in ranges:
            conds.append(code.between(low, high))
        cond = conds[0]
        for extra in conds[1:]:
            cond = cond | extra
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(model.weather_default)
