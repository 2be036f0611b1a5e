"""Streams over a landing folder: order, batching and restarts do not change the result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from riskcast.operators.gold import with_risk
from riskcast.streaming import alerts, ingest, monitor
from riskcast.streaming.source import archive_table_stream
from riskcast.streaming.versions import checked_versions
from tests.builders import body, snapshots


def _rows():
    rows = []
    for day in range(1, 5):
        for city in (1, 2):
            rows.append((f"weather_{city}_2026-03-0{day}.json", f"2026-03-0{day}T0{city}:00:00",
                         body(4, start=f"2026-03-0{day}", tmax=30.0 + day, gust=40.0 * day)))
    # a late old file: fetched after newer snapshots, must not win
    rows.append(("weather_1_2026-03-01.json", "2026-03-06T01:00:00",
                 body(4, start="2026-03-01", tmax=10.0, gust=95.0)))
    rows.append(("weather_2_2026-03-04.json", "2026-03-06T02:00:00", body(4)[:20]))
    rows.append(rows[0])
    return rows


def _land(spark, rows, folder, n_files):
    snapshots(spark, rows).repartitionByRange(n_files, "fetched_at").write.parquet(folder)


def _expected(spark, rows):
    checked = checked_versions(snapshots(spark, rows))
    from riskcast.operators.snapshots import flatten_daily

    return sorted(tuple(r) for r in ingest.best_per_city_day(
        with_risk(flatten_daily(checked)).select(*ingest.TARGET_COLUMNS)).collect())


def test_ingest_restarts_and_batches_agree(spark, tmp_dir):
    rows = _rows()
    _land(spark, rows, f"{tmp_dir}/landing", 5)
    expected = _expected(spark, rows)

    target = ingest.IngestTarget(f"{tmp_dir}/t1")
    ingest.start_ingest(archive_table_stream(spark, f"{tmp_dir}/landing"), target,
                        f"{tmp_dir}/c1").awaitTermination()
    assert sorted(tuple(r) for r in ingest.read_target(spark, target).collect()) == expected

    target2 = ingest.IngestTarget(f"{tmp_dir}/t2")

    def stop(batch_id, stage):
        if (batch_id, stage) == (1, "written"):
            raise RuntimeError("stop")
    try:
        ingest.start_ingest(archive_table_stream(spark, f"{tmp_dir}/landing", 1), target2,
                            f"{tmp_dir}/c2", on_stage=stop).awaitTermination()
    except StreamingQueryException:
        pass
    ingest.start_ingest(archive_table_stream(spark, f"{tmp_dir}/landing", 1), target2,
                        f"{tmp_dir}/c2").awaitTermination()
    got = sorted(tuple(r) for r in ingest.read_target(spark, target2).collect())
    assert got == expected
    late = [r for r in got if r[0] == 1 and r[1] == dt.date(2026, 3, 2)]
    assert late[0][2] == dt.date(2026, 3, 2)


def test_alerts_first_occurrence(spark, tmp_dir):
    rows = _rows()
    _land(spark, rows, f"{tmp_dir}/landing", 4)
    target = alerts.AlertTarget(f"{tmp_dir}/a")
    alerts.start_alerts(archive_table_stream(spark, f"{tmp_dir}/landing", 1), target,
                        f"{tmp_dir}/c").awaitTermination()
    got = {(r.city_id, r.date): r for r in alerts.read_alerts(spark, target).collect()}
    scored = with_risk(__import__("riskcast.operators.snapshots", fromlist=["x"]).flatten_daily(
        checked_versions(snapshots(spark, rows)))).where(F.col("risk_level").isin(
            "Eleve", "Critique")).collect()
    first = {}
    for r in scored:
        key = (r.city_id, r.date)
        if key not in first or r.fetched_at < first[key].fetched_at:
            first[key] = r
    assert set(got) == set(first)
    for key, r in first.items():
        assert got[key].first_alert_at == r.fetched_at
    raised = spark.read.parquet(target.log).count()
    assert raised == len(first)


def test_monitor_counts_per_hour(spark, tmp_dir):
    rows = _rows() + [("weather_3_2026-03-01.json.tmp", "2026-03-01T01:30:00", body(4))]
    _land(spark, rows, f"{tmp_dir}/landing", 3)
    monitor.start_monitor(archive_table_stream(spark, f"{tmp_dir}/landing", 1),
                          f"{tmp_dir}/parts", f"{tmp_dir}/c").awaitTermination()
    got = {r.window_start: r for r in monitor.hourly_arrivals(
        spark.read.parquet(f"{tmp_dir}/parts")).collect()}
    assert sum(r.n_rows for r in got.values()) == len(rows)
    one = got[dt.datetime(2026, 3, 1, 1, 0)]
    assert (one.n_rows, one.n_json, one.n_usable, one.n_cities) == (3, 2, 2, 1)
