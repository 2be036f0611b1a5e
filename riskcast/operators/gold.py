"""Gold: scored, labelled and calendar-tagged forecast rows from a run day onward.

Everything is one projection of native expressions over silver, so Catalyst
fuses it into the same code-generated stage as the filter on the run day (which
it pushes below the deduplication).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcast.functions import (
    day_of_week,
    days_ahead,
    is_weekend,
    precipitation_category,
    temperature_category,
    weather_category,
    wind_category,
)
from riskcast.functions.scoring import with_risk_columns
from riskcast.model import DEFAULT_MODEL, RiskModel
from riskcast.schemas import GOLD_COLUMNS

KEY_COLUMNS = ("city_id", "snapshot_date", "day_index")


def category_columns(model: RiskModel = DEFAULT_MODEL) -> dict:
    return {
        "temperature_category": temperature_category(F.col("temperature_2m_max"), model),
        "precipitation_category": precipitation_category(F.col("precipitation_sum"), model),
        "wind_category": wind_category(F.col("wind_gusts_10m_max"), model),
        "weather_category": weather_category(F.col("weather_code"), model),
    }


def with_categories(rows: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    return rows.withColumns(category_columns(model))


def with_risk(rows: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Add ``risk_score`` (double, one decimal) and ``risk_level``."""
    return with_risk_columns(rows, model=model)


def weather_categories(bronze: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """The four bands of every flattened forecast row, with its key."""
    return with_categories(bronze, model).select(
        *KEY_COLUMNS, "temperature_category", "precipitation_category", "wind_category",
        "weather_category")


def risk_scores(bronze: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Risk score and level of every flattened forecast row, with its key."""
    return with_risk(bronze, model).select(*KEY_COLUMNS, "risk_score", "risk_level")


def build_gold(silver: DataFrame, as_of: dt.date, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Silver rows dated ``as_of`` or later, scored and tagged (orphans stay)."""
    kept = silver.where(F.col("date") >= F.lit(as_of))
    tagged = kept.withColumns({
        **category_columns(model),
        "day_of_week": day_of_week(F.col("date")),
        "is_weekend": is_weekend(F.col("date")),
        "days_ahead": days_ahead(F.col("date"), as_of),
    })
    return with_risk(tagged, model).select(*GOLD_COLUMNS)


def past_days_count(silver: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows a run drops as past days and rows it keeps."""
    past = F.col("date") < F.lit(as_of)
    return silver.agg(F.count_if(past).alias("n_past"),
                      F.count_if(F.col("date") >= F.lit(as_of)).alias("n_kept"))


def risk_level_counts(gold: DataFrame) -> DataFrame:
    """Rows per risk level, most frequent first."""
    return gold.groupBy("risk_level").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.desc("n"), "risk_level")
