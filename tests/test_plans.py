"""Physical plans: scoring stays in the JVM, filters reach the scans, no pair explosions."""

from __future__ import annotations

import pytest

from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

from riskcast.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["build_gold", "risk_scores", "upsert_forecasts",
                                  "rebuild_store_from_archive", "approx_cities_at_risk",
                                  "stored_score_audit"])
def test_scoring_runs_without_python(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_archive_is_parsed_once_per_job(spark, sf_small, monkeypatch):
    run = []  # what a job stores on its way is part of its work

    def recorded(kind, name):
        own = getattr(kind, name)

        def call(self, *args, **kwargs):
            run.append(getattr(self, "_df", self)._jdf.queryExecution().executedPlan().toString())
            return own(self, *args, **kwargs)

        monkeypatch.setattr(kind, name, call)

    recorded(DataFrameWriter, "parquet")
    recorded(DataFrame, "checkpoint")
    for name in ("build_gold", "upsert_forecasts", "check_constraints", "risk_level_changes"):
        run.clear()
        plan = _plan(getattr(jobs, name)(spark, sf_small))
        assert sum(x.count("from_json") for x in [*run, plan]) == 1, name


def test_dashboard_filters_reach_the_scan(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = jobs.filter_view(spark, sf_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(date," in text and "LessThanOrEqual(date," in text
    assert "In(risk_level," in text


def test_reports_read_only_needed_columns(spark, sf_small):
    text = jobs.hottest_cities(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<city_id:bigint,temperature_2m_max:decimal(4,1)>" in text


@pytest.mark.parametrize("name", ["select_cities", "read_bronze", "build_silver",
                                  "worst_day_per_city", "hidden_namesakes"])
def test_row_per_group_uses_partial_aggregation_not_windows(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert "Window" not in plan.replace("WindowGroupLimit", "")
    assert "partial_" in plan


def test_late_arrivals_windows_are_bucketed(spark, sf_small):
    plan = _plan(jobs.late_arrivals(spark, sf_small))
    assert "_bucket" in plan
