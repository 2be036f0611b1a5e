"""Tables that are read while they are written, the archive's parsed copy, and daily runs on both."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from riskcast.operators.snapshots import classified_versions
from riskcast.plans import jobs
from riskcast.sources.parsed_archive import ParsedArchive
from tests.builders import body, snapshots

SCHEMA = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("day", T.DateType())])


def _rows(spark, *rows):
    return spark.createDataFrame([(k, dt.date(2026, 3, d)) for k, d in rows], SCHEMA)


def _keys(df):
    return sorted((r.k, r.day.day) for r in df.collect())


def test_parsed_files_stay_where_they_are(spark, tmp_dir):
    files = [("weather_1_2026-03-01.json", f"2026-03-0{k}T06:00:00", body(k)) for k in (1, 2)]
    parsed = ParsedArchive(spark, f"{tmp_dir}/parsed")
    for k in (1, 2):
        latest = parsed.refresh(snapshots(spark, files[:k]))
    assert [r.n_days for r in latest.collect()] == [2]
    assert "hashpartitioning" not in latest._jdf.queryExecution().executedPlan().toString()


def test_reports_read_while_the_daily_job_writes(spark, sf_small):
    rows = {r.moment: tuple(r)[1:] for r in jobs.read_during_load(spark, sf_small).collect()}
    assert rows["before"] == rows["across"] and rows["before"][3] == 0 < rows["after"][3]
    assert rows["during"] == rows["after"][:2] + rows["before"][2:]
