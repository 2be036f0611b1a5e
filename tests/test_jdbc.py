"""The merge into a database, run as far as an embedded one understands it."""

from __future__ import annotations

import duckdb

from riskcast.sources.jdbc import CITY_COLUMNS, PUBLISHED_FORECAST_COLUMNS, merge_statement


def test_forecasts_keep_the_numbers_of_the_database():
    assert "id" not in PUBLISHED_FORECAST_COLUMNS and "id" in CITY_COLUMNS
    db = duckdb.connect()
    db.execute("CREATE SEQUENCE numbers START 7")
    others = ", ".join(f"{c} VARCHAR" for c in PUBLISHED_FORECAST_COLUMNS)
    db.execute(f"CREATE TABLE forecasts (id BIGINT DEFAULT nextval('numbers'), {others}, UNIQUE (city_id, date))")
    db.execute(f"CREATE TABLE staged ({others})")
    merge = merge_statement("forecasts", "staged", ("city_id", "date"), PUBLISHED_FORECAST_COLUMNS)
    for level, dates in (("Faible", ["2026-03-01"]), ("Eleve", ["2026-03-01", "2026-03-02"])):
        db.execute("DELETE FROM staged")
        for date in dates:
            db.execute("INSERT INTO staged (city_id, date, risk_level) VALUES ('1', ?, ?)", [date, level])
        db.execute(merge)
    found = db.execute("SELECT id, date, risk_level FROM forecasts ORDER BY date").fetchall()
    assert [row[1:] for row in found] == [("2026-03-01", "Eleve"), ("2026-03-02", "Eleve")]
    assert found[0][0] == 7 and found[1][0] > 7
