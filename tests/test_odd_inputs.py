"""Hand-worked cases: odd responses, shared city ids, ids of any size, stopped writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskcast.operators import snapshots as snap_ops
from riskcast.operators.cities import first_line_per_id, select_cities
from riskcast.operators.components import connected_components
from riskcast.operators.silver import build_silver
from riskcast.schemas import FORECAST_COLUMNS, FORECASTS
from tests.builders import body, catalog, catalog_row, snapshots


def test_only_three_reasons_set_a_file_aside(spark):
    whole = body(2)
    bodies = {
        1: whole, 2: whole + " and more", 3: "", 4: whole.replace('"daily"', '"weekly"'),
        5: '{"daily": {"time": ["2026-03-01", "2026-03-02"], "weather_code": [3.0, "x"]}}',
        6: '{"daily": {"time": ["2026-03-01"], "weather_code": [3, 4]}}',
    }
    files = snapshots(spark, [(f"weather_{k}_2026-03-01.json", "2026-03-01T05:00:00", text)
                              for k, text in bodies.items()])
    classified = snap_ops.classified_versions(files)
    assert {r.city_id: r.reason for r in classified.collect()} == {
        1: None, 2: "invalid_json", 3: "invalid_json", 4: "no_daily", 5: None, 6: "unequal_arrays"}
    rows = snap_ops.flatten_daily(classified).where("city_id = 5").orderBy("day_index").collect()
    assert [(r.weather_code, r.temperature_2m_max) for r in rows] == [(3, None), (None, None)]


def test_two_names_with_one_id_give_one_silver_row_a_day(spark):
    cities = select_cities(catalog(spark, [catalog_row(2, "Late", 100000.0, 7),
                                           catalog_row(1, "Early", 100000.0, 7)]))
    assert cities.count() == 2 and first_line_per_id(cities).first().city_ascii == "Early"
    files = snapshots(spark, [("weather_7_2026-03-01.json", "2026-03-01T05:00:00", body(2))])
    rows = build_silver(snap_ops.read_bronze(files), cities).collect()
    assert [r.city_ascii for r in rows] == ["Early", "Early"]


def _forecasts(spark, keys):
    rows = [tuple({"id": i, "city_id": c, "date": d, "risk_level": "Faible",
                   "run_date": dt.datetime(2026, 3, 1)}.get(f.name) for f in FORECASTS.fields)
            for i, c, d in keys]
    return spark.createDataFrame(rows, FORECASTS).select(*FORECAST_COLUMNS)


def test_components_of_a_long_chain_and_of_separate_groups(spark):
    links = [("x", k, k + 1) for k in range(1, 40)] + [("y", 5, 9), ("y", 9, 7)]
    found = connected_components(spark.createDataFrame(links, "g string, a long, b long"), ("g",)).collect()
    assert {(r.g, r.node): r.label for r in found} == {
        **{("x", k): 1 for k in range(1, 41)}, ("y", 5): 5, ("y", 7): 5, ("y", 9): 5}


def test_links_are_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    links = spark.createDataFrame([(1, 2), (2, 3), (7, 5)], "a long, b long").mapInArrow(count, "a long, b long")
    found = {r.node: r.label for r in connected_components(links).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 5: 5, 7: 5}
    assert seen.value == 3
