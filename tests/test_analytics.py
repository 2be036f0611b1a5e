"""Archive analytics and store analytics checked against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskcast.operators import reports, revisions
from riskcast.operators.gold import with_risk
from riskcast.plans import inputs, jobs
from riskcast.sources import tables


def test_revisions_and_level_changes_against_python(spark, sf_small):
    scored = with_risk(inputs.bronze(spark, sf_small))
    rows = scored.select("city_id", "date", "snapshot_date", "temperature_2m_max",
                         "risk_score", "risk_level").collect()
    by_key = defaultdict(list)
    for r in rows:
        by_key[(r.city_id, r.date)].append(r)
    expected, changes = {}, set()
    for key, rs in by_key.items():
        rs.sort(key=lambda r: r.snapshot_date)
        for prev, cur in zip([None] + rs[:-1], rs):
            d = None
            if prev is not None and prev.temperature_2m_max is not None \
                    and cur.temperature_2m_max is not None:
                d = cur.temperature_2m_max - prev.temperature_2m_max
            expected[key + (cur.snapshot_date,)] = d
            if prev is not None and prev.risk_level != cur.risk_level:
                changes.add(key + (cur.snapshot_date,))
    got = {(r.city_id, r.date, r.snapshot_date): r.d_temperature_2m_max
           for r in revisions.forecast_revisions(scored).collect()}
    assert got == expected
    got_changes = {(r.city_id, r.date, r.snapshot_date)
                   for r in revisions.risk_level_changes(scored).collect()}
    assert got_changes == changes


def test_late_arrivals_against_python(spark, sf_mid):
    from riskcast.operators.snapshots import named_snapshots

    named = named_snapshots(tables.forecast_snapshots(spark, sf_mid))
    versions = {(r.file_name, r.fetched_at, r.city_id, r.snapshot_date) for r in
                named.select("file_name", "fetched_at", "city_id", "snapshot_date").collect()}
    per_city = defaultdict(list)
    for v in versions:
        per_city[v[2]].append(v)
    expected = set()
    for vs in per_city.values():
        vs.sort(key=lambda v: v[1])
        for v in vs:
            seen = [w[3] for w in vs if w[1] < v[1]]
            if seen and max(seen) > v[3]:
                expected.add((v[0], v[1], max(seen)))
    got = {(r.file_name, r.fetched_at, r.newest_seen)
           for r in revisions.late_arrivals(named, bucket_seconds=6 * 3600).collect()}
    assert got == expected and expected


def test_lead_bias_model_matches_numpy(spark, sf_small):
    bronze = inputs.bronze(spark, sf_small)
    pairs = revisions.same_day_pairs(bronze, ("temperature_2m_max",)).collect()
    fits = {r.lead_days: r for r in revisions.lead_bias_model(bronze).collect()}
    for k, fit in fits.items():
        xy = np.array([(p.temperature_2m_max, p.ref_temperature_2m_max) for p in pairs
                       if p.lead_days == k and p.temperature_2m_max is not None
                       and p.ref_temperature_2m_max is not None])
        b, a = np.polyfit(xy[:, 0], xy[:, 1], 1)
        rmse = np.sqrt(np.mean((xy[:, 1] - (a + b * xy[:, 0])) ** 2))
        assert fit.n_pairs == len(xy)
        assert fit.a == pytest.approx(a, rel=1e-6, abs=1e-9)
        assert fit.b == pytest.approx(b, rel=1e-6)
        assert fit.rmse == pytest.approx(rmse, rel=1e-6)


def test_quantiles_within_rank_tolerance(spark, sf_mid):
    fc = tables.forecasts(spark, sf_mid)
    scores = defaultdict(list)
    for r in fc.where(F.col("risk_score").isNotNull()).select("date", "risk_score").collect():
        scores[r.date].append(float(r.risk_score))
    for r in reports.risk_score_quantiles(fc).collect():
        vals = sorted(scores[r.date])
        n = len(vals)
        assert r.n_scores == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == float(got)]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_approx_cities_within_five_percent(spark, sf_mid):
    scored = with_risk(inputs.bronze(spark, sf_mid))
    exact = defaultdict(set)
    for r in scored.where(F.col("risk_level").isin("Eleve", "Critique")).select(
            "date", "city_id").collect():
        exact[r.date].add(r.city_id)
    got = reports.approx_cities_at_risk(scored).collect()
    assert {r.date for r in got} == set(exact)
    for r in got:
        assert abs(r.approx_cities - len(exact[r.date])) <= 0.05 * len(exact[r.date])


def test_missing_fetches_against_python(spark, sf_small):
    classified = inputs.classified(spark, sf_small)
    selected = inputs.selected_cities(spark, sf_small)
    usable = {(r.city_id, r.snapshot_date) for r in
              classified.where(F.col("reason").isNull()).collect()}
    days = [d for _, d in usable]
    first, last = min(days), max(days)
    span = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    expected = {(r.id, d) for r in selected.collect() for d in span if (r.id, d) not in usable}
    got = {(r.city_id, r.snapshot_date) for r in
           revisions.missing_fetches(classified, selected).collect()}
    assert got == expected


def test_clusters_cover_every_city_once(spark, sf_small):
    out = jobs.city_risk_clusters(spark, sf_small).collect()
    ids = [r.city_id for r in out]
    assert len(ids) == len(set(ids)) == tables.forecasts(spark, sf_small).select(
        "city_id").distinct().join(tables.cities(spark, sf_small).select(
            F.col("id").alias("city_id")), "city_id").count()
    assert all(0 <= r.cluster < 4 for r in out)


def test_skill_by_lead_against_pandas(spark, sf_small):
    import pandas as pd

    bronze = inputs.bronze(spark, sf_small)
    rows = pd.DataFrame([r.asDict() for r in bronze.select(
        "city_id", "date", "snapshot_date", "temperature_2m_max", "precipitation_sum",
        "wind_gusts_10m_max").collect()])
    ref = rows[rows.snapshot_date == rows.date]
    other = rows[rows.snapshot_date != rows.date]
    pairs = other.merge(ref, on=["city_id", "date"], suffixes=("", "_ref"))
    pairs["lead"] = [(d - s).days for d, s in zip(pairs.date, pairs.snapshot_date)]
    got = {(r.lead_days, r.variable): r for r in revisions.forecast_skill_by_lead(bronze).collect()}
    n_expected = 0
    for var in revisions.SKILL_VARIABLES:
        both = pairs.dropna(subset=[var, f"{var}_ref"])
        for lead, grp in both.groupby("lead"):
            diff = grp[var] - grp[f"{var}_ref"]
            r = got[(lead, var)]
            assert r.n_pairs == len(grp)
            assert r.mae == pytest.approx(diff.abs().mean(), rel=1e-9)
            assert r.bias == pytest.approx(diff.mean(), rel=1e-9, abs=1e-12)
            n_expected += 1
    assert len(got) == n_expected
