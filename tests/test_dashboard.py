"""Dashboard filters and figures on edge selections."""

from __future__ import annotations

import datetime as dt

from riskcast.operators import dashboard as ops
from riskcast.operators.ordering import global_row_number
from riskcast.plans import jobs


def test_empty_lists_match_nothing_and_none_matches_all(spark, sf_small):
    view = jobs.serving_view(spark, sf_small)
    n = view.count()
    assert ops.filter_view(view).count() == n
    assert ops.filter_view(view, cities=[]).count() == 0
    assert ops.filter_view(view, levels=[]).count() == 0
    assert ops.dashboard_kpis(ops.filter_view(view, cities=[])).count() == 0
    one_day = ops.filter_view(view, date_from=dt.date(2026, 2, 1), date_to=dt.date(2026, 2, 1))
    assert {r.date for r in one_day.collect()} <= {dt.date(2026, 2, 1)}


def test_wide_heatmap_has_one_column_per_date(spark, sf_small):
    cells = jobs.risk_heatmap(spark, sf_small)
    dates = sorted({r.date for r in cells.select("date").distinct().collect()})
    wide = ops.risk_heatmap_wide(cells, dates)
    assert wide.columns == ["city_ascii"] + [d.isoformat() for d in dates]
    assert wide.count() == cells.select("city_ascii").distinct().count()


def test_global_row_number_is_a_dense_total_order(spark):
    df = spark.range(0, 5000).selectExpr("id", "(id * 7919) % 5000 AS k").repartition(7)
    from pyspark.sql import functions as F

    out = global_row_number(df, [F.asc("k")], "n").collect()
    assert sorted(r.n for r in out) == list(range(1, 5001))
    assert all(r.n == r.k + 1 for r in out)


def test_cached_view_and_selections(spark, sf_small):
    from riskcast.plans.dashboard import DashboardData

    data = DashboardData.from_folder(spark, sf_small)
    try:
        assert data.select(cities=[]).is_empty()
        sel = data.select(levels=["Eleve", "Critique"])
        assert not sel.is_empty()
        kpi = sel.kpis().first()
        assert kpi.n_cities == kpi.n_cities_at_risk
        assert sel.heatmap_row_order().count() == sel.heatmap().select("city_ascii").distinct().count()
    finally:
        data.release()
