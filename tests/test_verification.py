"""Forecasts against observations, load history, localities and response quality, on a few
made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

from riskcast.operators import history, quality, reports, verification
from riskcast.operators.snapshots import read_bronze
from riskcast.schemas import FORECAST_LOADS, FORECASTS, WEATHER_OBSERVATIONS
from tests.builders import body, snapshots

UTC = dt.timezone.utc
D1, D2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)


def _report(city, day, hour, rain):
    return (city, day, dt.datetime(2026, 3, 5, hour, tzinfo=UTC), 20.0, 10.0, rain, 5.0, 10.0, 0)


def test_alerts_are_held_against_the_latest_report(spark):
    archive = snapshots(spark, [("weather_1_2026-03-01.json", "2026-03-01T05:00", body(2, rain=40.0)),
                                ("weather_2_2026-03-01.json", "2026-03-01T05:00", body(2, rain=0.0)),
                                ("weather_3_2026-03-01.json", "2026-03-01T05:00", body(1, rain=None))])
    seen = spark.createDataFrame([
        _report(1, D1, 1, 0.0), _report(1, D1, 2, 40.0), _report(1, D1, 2, 40.0),  # corrected, sent twice
        _report(1, D2, 1, 0.0), _report(2, D1, 1, 40.0), _report(2, D2, 1, None),
        _report(3, D1, 1, 0.0)], WEATHER_OBSERVATIONS)
    rows = {r.lead_days: r for r in verification.alert_verification(read_bronze(archive), seen).collect()}
    assert set(rows) == {0, 1}
    today, tomorrow = rows[0], rows[1]
    assert (today.n_pairs, today.hits, today.misses, today.false_alarms) == (2, 1, 1, 0)
    assert (today.hit_rate, today.false_alarm_ratio) == (0.5, 0.0)
    assert (tomorrow.n_pairs, tomorrow.false_alarms, tomorrow.hit_rate) == (1, 1, None)
    # Rain of 40 mm alone: mean 35, peak 100, so 0.6 * 100 + 0.4 * 35 = 74 against 0.
    assert (today.mean_abs_error, tomorrow.mean_abs_error) == (37.0, 74.0)


def test_disruption_probability_learns_only_from_before_the_cutoff(spark):
    cutoff = dt.datetime(2026, 3, 6, tzinfo=UTC)
    archive = [(f"weather_{c}_2026-03-01.json", "2026-03-01T05:00", body(1, rain=40.0)) for c in range(50)]
    archive += [("weather_1_2026-03-06.json", "2026-03-06T05:00", body(1, "2026-03-06", rain=40.0)),
                ("weather_99_2026-03-06.json", "2026-03-06T05:00", body(1, "2026-03-06", rain=None))]
    bronze = read_bronze(snapshots(spark, archive))
    wet = spark.createDataFrame([_report(c, D1, 1, 40.0) for c in range(50)], WEATHER_OBSERVATIONS)
    found = {r.city_id: r.probability
             for r in verification.disruption_probability(bronze, wet, cutoff).collect()}
    assert set(found) == {1, 99} and found[1] > 0.9 and 0 < found[99] < 1
    unseen = verification.disruption_probability(bronze, wet.limit(0), cutoff).collect()
    assert [r.probability for r in unseen] == [0.5, 0.5]


def _load(day, hour, rain, city=1, date=D2):
    return (city, date, dt.datetime(2026, 3, day, hour), Decimal("20.0"), rain and Decimal(rain),
            Decimal("10.0"), 0, Decimal("5.0"), "Faible")


def test_versions_end_where_the_values_change(spark):
    logged = [_load(1, 6, "1.0"), _load(1, 7, "1.0"), _load(1, 7, "1.0"), _load(1, 8, None),
              _load(1, 9, None), _load(2, 6, "1.0")]
    random.Random(1).shuffle(logged)
    found = history.versions(spark.createDataFrame(logged, FORECAST_LOADS)).orderBy("valid_from").collect()
    at = lambda day, hour: dt.datetime(2026, 3, day, hour)
    assert [(r.valid_from, r.valid_to, r.n_loads) for r in found] == [
        (at(1, 6), at(1, 8), 2), (at(1, 8), at(2, 6), 2), (at(2, 6), None, 1)]


def test_run_history_joins_the_log_and_the_stored_row(spark):
    blank = dict.fromkeys(FORECASTS.names)
    stored = spark.createDataFrame(
        [tuple((blank | {"id": 1, "city_id": 1, "date": D2, "run_date": dt.datetime(2026, 3, 2, 6)}).values())],
        FORECASTS)
    logged = spark.createDataFrame([_load(1, 6, "1.0"), _load(1, 6, "1.0"), _load(1, 6, "1.0", city=2)],
                                   FORECAST_LOADS)
    found = history.run_history(stored, logged).orderBy("load_no").collect()
    assert [(r.city_id, r.load_no, r.lead_days, r.hours_since_previous, r.is_latest) for r in found] == [
        (1, 1, 1, None, False), (1, 2, 0, 24.0, True)]


def test_drivers_name_the_largest_danger(spark):
    blank = dict.fromkeys(FORECASTS.names)
    row = lambda i, heat, rain, wind, code, level="Eleve": tuple((blank | {
        "id": i, "risk_level": level, "temperature_2m_max": heat and Decimal(heat), "weather_code": code,
        "precipitation_sum": rain and Decimal(rain), "wind_gusts_10m_max": wind and Decimal(wind)}).values())
    found = reports.risk_drivers(spark.createDataFrame([
        row(1, "45.0", "35.0", "80.0", 99), row(2, "20.0", "0.0", "30.0", 1), row(3, None, "35.0", "30.0", 0),
        row(4, "39.0", "35.0", "80.0", 0), row(5, "45.0", "0.0", "0.0", 0, "Modere")], FORECASTS))
    assert {r.id: r.driver for r in found.collect()} == {1: "heat", 2: "code", 3: "missing", 4: "rain"}


def test_field_drift_and_quality_counts(spark):
    changed = json.loads(body(2, rain=-1.0, temperature_2m_max=[None, None]))
    del changed["daily"]["weather_code"]
    changed["daily"]["snowfall_sum"] = [0.0, 1.0]
    changed["daily_units"] = {"time": "iso8601", "precipitation_sum": "inch"}
    archive = snapshots(spark, [
        ("weather_1_2026-03-01.json", "2026-03-01T05:00", json.dumps(changed, indent=1)),
        ("weather_2_2026-03-01.json", "2026-03-01T05:00", "{"),
        ("weather_3_2026-03-02.json", "2026-03-02T05:00", body(1, "2026-03-02"))])
    drift = {(r.snapshot_date, r.field): (r.n_files, r.n_missing, r.n_empty, r.n_other_unit)
             for r in quality.response_field_drift(archive).collect()}
    assert len(drift) == 18
    assert drift[D1, "time"] == (1, 0, 0, 0)
    assert drift[D1, "temperature_2m_max"] == (1, 0, 1, 1)
    assert drift[D1, "weather_code"] == (1, 1, 0, 0)
    assert drift[D1, "precipitation_sum"] == (1, 0, 0, 1)
    assert drift[D1, "snowfall_sum"] == (1, 0, 0, 0) and drift[D2, "snowfall_sum"] == (1, 1, 0, 0)

    counts = {(r.snapshot_date, r.metric): r.n for r in quality.run_quality_log(read_bronze(archive)).collect()}
    assert len(counts) == 30
    assert counts[D1, "rows"] == counts[D1, "missing_weather_code"] == counts[D1, "negative_rain"] == 2
    assert counts[D1, "missing_temperature_2m_max"] == counts[D1, "level_Critique"] == 2
    assert counts[D2, "rows"] == counts[D2, "level_Faible"] == 1 and counts[D2, "negative_rain"] == 0
