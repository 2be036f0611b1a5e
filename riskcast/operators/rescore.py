"""Applying the current scoring rules to stored rows: an audit and a backfill.

Stored measures are exact one-decimal values; they are scored in doubles like
fresh forecasts, and a stored score is compared with a new one at one decimal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcast.model import DEFAULT_MODEL, RiskModel
from riskcast.operators.gold import category_columns, with_risk
from riskcast.schemas import CATEGORY_COLUMNS, FORECAST_COLUMNS

RESCORED = CATEGORY_COLUMNS + ("risk_score", "risk_level")


def _recomputed(forecasts: DataFrame, model: RiskModel) -> DataFrame:
    cols = category_columns(model)
    fresh = forecasts.withColumns({f"new_{k}": v for k, v in cols.items()})
    scored = with_risk(fresh.withColumnsRenamed({"risk_score": "_old_score",
                                                  "risk_level": "_old_level"}), model)
    scored = scored.withColumnsRenamed({"risk_score": "new_risk_score",
                                        "risk_level": "new_risk_level"})
    scored = scored.withColumnsRenamed({"_old_score": "risk_score", "_old_level": "risk_level"})
    diffs = [~F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in CATEGORY_COLUMNS]
    diffs.append(~F.col("risk_score").eqNullSafe(F.col("new_risk_score").cast("decimal(4,1)")))
    diffs.append(~F.col("risk_level").eqNullSafe(F.col("new_risk_level")))
    n_diff = sum((d.cast("int") for d in diffs[1:]), diffs[0].cast("int"))
    return scored.withColumn("n_diff", n_diff.cast("int"))


def stored_score_audit(forecasts: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Stored rows whose bands, score or level disagree with the current rules."""
    r = _recomputed(forecasts, model)
    return r.where(F.col("n_diff") > 0).select(
        "id", "city_id", "date", F.col("risk_score").alias("stored_score"),
        F.col("new_risk_score").alias("new_score"), F.col("risk_level").alias("stored_level"),
        F.col("new_risk_level").alias("new_level"), "n_diff")


def rescore_store(forecasts: DataFrame, run_ts: dt.datetime,
                  model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """The forecasts table with changed rows rescored and stamped ``run_ts``;
    every other row and column stays as stored."""
    r = _recomputed(forecasts, model)
    changed = F.col("n_diff") > 0
    out = {c: F.when(changed, F.col(f"new_{c}")).otherwise(F.col(c)) for c in CATEGORY_COLUMNS}
    out["risk_score"] = F.when(changed, F.col("new_risk_score").cast("decimal(4,1)")).otherwise(
        F.col("risk_score"))
    out["risk_level"] = F.when(changed, F.col("new_risk_level")).otherwise(F.col("risk_level"))
    out["run_date"] = F.when(changed, F.lit(run_ts).cast("timestamp_ntz")).otherwise(
        F.col("run_date"))
    return r.withColumns(out).select(*FORECAST_COLUMNS)


def changed_dates(forecasts: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Dates holding at least one row the rules would change (the partitions a
    backfill rewrites)."""
    return _recomputed(forecasts, model).where(F.col("n_diff") > 0).select("date").distinct()
