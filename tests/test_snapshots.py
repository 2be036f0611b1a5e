"""Archive file names, versions, damage checks and flattening."""

from __future__ import annotations

import datetime as dt

from riskcast.operators import silver as silver_ops
from riskcast.operators import snapshots as ops
from tests.builders import body, snapshots


def test_names_versions_and_damage(spark):
    good = body(3)
    rows = [
        ("weather_1_2026-03-01.json", "2026-03-01T06:00:00", good),
        ("weather_1_2026-03-01.json", "2026-03-01T05:00:00", body(3, tmax=40.0)),
        ("weather_1_2026-03-01.json", "2026-03-01T06:00:00", good),          # exact copy
        ("weather_2_2026-03-01.json", "2026-03-01T06:00:00", good[:50]),     # cut off
        ("weather_3_2026-03-01.json", "2026-03-01T06:00:00", '{"latitude": 1}'),
        ("weather_4_2026-03-01.json", "2026-03-01T06:00:00",
         body(3, weather_code=[1, 2])),
        ("weather_5_2026-03-01.json.tmp", "2026-03-01T06:00:00", good),
        ("weather_6_2026-03-01.json.incomplete", "2026-03-01T06:00:00", good),
        ("weather_x_2026-03-01.json", "2026-03-01T06:00:00", good),
    ]
    snaps = snapshots(spark, rows)
    classified = ops.classified_versions(snaps)
    reasons = {r.file_name: r.reason for r in classified.collect()}
    assert reasons == {
        "weather_1_2026-03-01.json": None,
        "weather_2_2026-03-01.json": "invalid_json",
        "weather_3_2026-03-01.json": "no_daily",
        "weather_4_2026-03-01.json": "unequal_arrays",
    }
    bronze = ops.flatten_daily(classified).collect()
    assert len(bronze) == 3
    assert {r.temperature_2m_max for r in bronze} == {25.0}
    assert [r.day_index for r in sorted(bronze, key=lambda r: r.day_index)] == [0, 1, 2]
    manifest = {r.file_name: r for r in ops.snapshot_manifest(snaps).collect()}
    m = manifest["weather_1_2026-03-01.json"]
    assert (m.n_versions, m.n_copies, m.valid, m.n_days) == (2, 3, True, 3)
    assert manifest["weather_2_2026-03-01.json"].valid is False


def test_null_elements_stay_null(spark):
    rows = [("weather_1_2026-03-01.json", "2026-03-01T06:00:00",
             body(2, precipitation_sum=[None, 1.5], weather_code=[None, 3]))]
    out = sorted(ops.read_bronze(snapshots(spark, rows)).collect(), key=lambda r: r.day_index)
    assert out[0].precipitation_sum is None and out[0].weather_code is None
    assert out[1].precipitation_sum == 1.5 and out[1].weather_code == 3


def test_newest_snapshot_wins_whole(spark):
    rows = [("weather_1_2026-03-01.json", "2026-03-01T06:00:00", body(3, rain=5.0)),
            ("weather_1_2026-03-02.json", "2026-03-02T06:00:00",
             body(2, start="2026-03-02", precipitation_sum=[None, None]))]
    bronze = ops.read_bronze(snapshots(spark, rows))
    newest = {r.date: r for r in silver_ops.newest_per_city_day(bronze).collect()}
    assert newest[dt.date(2026, 3, 1)].precipitation_sum == 5.0
    assert newest[dt.date(2026, 3, 2)].precipitation_sum is None
    assert newest[dt.date(2026, 3, 2)].snapshot_date == dt.date(2026, 3, 2)


def test_result_ignores_arrival_order(spark):
    rows = [(f"weather_{c}_2026-03-0{d}.json", f"2026-03-0{d}T0{h}:00:00",
             body(4, start=f"2026-03-0{d}", tmax=20.0 + c + d + h))
            for c in (1, 2) for d in (1, 2, 3) for h in (1, 2)]
    a = ops.read_bronze(snapshots(spark, rows)).orderBy("city_id", "snapshot_date",
                                                        "day_index").collect()
    b = ops.read_bronze(snapshots(spark, list(reversed(rows))).repartition(5)).orderBy(
        "city_id", "snapshot_date", "day_index").collect()
    assert a == b


def test_a_date_listed_twice_keeps_its_last_entry(spark):
    from riskcast.operators.silver import newest_per_city_day

    times = ["2026-03-01", "2026-03-02", "2026-03-01"]
    twice = body(3, time=times, temperature_2m_max=[30.0, 25.0, 20.0])
    older = body(3, start="2026-02-28", tmax=40.0)
    rows = snapshots(spark, [("weather_1_2026-03-01.json", "2026-03-01T06:00:00", twice),
                             ("weather_1_2026-02-28.json", "2026-03-02T06:00:00", older)])
    found = newest_per_city_day(ops.read_bronze(rows)).where("date >= '2026-03-01'").collect()
    assert {r.date.day: r.temperature_2m_max for r in found} == {1: 20.0, 2: 25.0}
