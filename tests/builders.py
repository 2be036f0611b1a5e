"""Small made-up inputs for the tests (invented cities and forecasts, not real data)."""

from __future__ import annotations

import datetime as dt
import json

from riskcast.schemas import CITY_CATALOG, FORECAST_SNAPSHOTS

CATALOG_COLUMNS = [f.name for f in CITY_CATALOG.fields]


def catalog_row(line_no, city_ascii, population, id_, country="Morocco", lat=33.0, lng=-7.0,
                admin="Region A"):
    return (line_no, city_ascii, city_ascii, lat, lng, country, "MA", "MAR", admin, None,
            population, id_)


def catalog(spark, rows):
    return spark.createDataFrame(rows, CITY_CATALOG)


def body(days, start="2026-03-01", tmax=25.0, rain=0.0, gust=20.0, code=0, **over):
    first = dt.date.fromisoformat(start)
    daily = {
        "time": [(first + dt.timedelta(days=i)).isoformat() for i in range(days)],
        "temperature_2m_max": [tmax] * days,
        "temperature_2m_min": [tmax - 10] * days,
        "precipitation_sum": [rain] * days,
        "precipitation_probability_max": [10] * days,
        "wind_speed_10m_max": [gust / 2] * days,
        "wind_gusts_10m_max": [gust] * days,
        "weather_code": [code] * days,
    }
    daily.update(over)
    return json.dumps({"latitude": 33.0, "longitude": -7.0, "daily": daily}, indent=2)


def snapshots(spark, rows):
    """rows: (file_name, fetched_at ISO text, body)."""
    return spark.createDataFrame(
        [(f, dt.datetime.fromisoformat(t), b) for f, t, b in rows], FORECAST_SNAPSHOTS)
