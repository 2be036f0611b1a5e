"""Declared schemas of every stored and exchanged table."""

from __future__ import annotations

from pyspark.sql import types as T

MEASURES = (
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "precipitation_probability_max",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
    "weather_code",
)
INTEGER_MEASURES = ("precipitation_probability_max", "weather_code")
CATEGORY_COLUMNS = ("temperature_category", "precipitation_category", "wind_category",
                    "weather_category")

CITY_CATALOG = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("city_ascii", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("iso2", T.StringType()),
    T.StructField("iso3", T.StringType()),
    T.StructField("admin_name", T.StringType()),
    T.StructField("capital", T.StringType()),
    T.StructField("population", T.DoubleType()),
    T.StructField("id", T.LongType()),
])

FORECAST_SNAPSHOTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CITIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city_ascii", T.StringType()),
    T.StructField("lat", T.DecimalType(9, 6)),
    T.StructField("lng", T.DecimalType(9, 6)),
    T.StructField("population", T.IntegerType()),
])

# Stored forecast columns and types, in table order.
FORECAST_TYPES = (
    ("id", "bigint"),
    ("city_id", "bigint"),
    ("date", "date"),
    ("temperature_2m_max", "decimal(4,1)"),
    ("temperature_2m_min", "decimal(4,1)"),
    ("precipitation_sum", "decimal(5,1)"),
    ("precipitation_probability_max", "smallint"),
    ("wind_speed_10m_max", "decimal(5,1)"),
    ("wind_gusts_10m_max", "decimal(5,1)"),
    ("weather_code", "smallint"),
    ("temperature_category", "string"),
    ("precipitation_category", "string"),
    ("wind_category", "string"),
    ("weather_category", "string"),
    ("risk_score", "decimal(4,1)"),
    ("risk_level", "string"),
    ("day_of_week", "string"),
    ("is_weekend", "boolean"),
    ("days_ahead", "smallint"),
    ("run_date", "timestamp_ntz"),
)
FORECAST_COLUMNS = tuple(name for name, _ in FORECAST_TYPES)
_SIMPLE_TYPES = {
    "bigint": T.LongType(), "date": T.DateType(), "decimal(4,1)": T.DecimalType(4, 1),
    "decimal(5,1)": T.DecimalType(5, 1), "smallint": T.ShortType(), "string": T.StringType(),
    "boolean": T.BooleanType(), "timestamp_ntz": T.TimestampNTZType(),
}
FORECASTS = T.StructType([T.StructField(n, _SIMPLE_TYPES[t]) for n, t in FORECAST_TYPES])

# One row per load that wrote a stored city-day, with the values it wrote.
FORECAST_LOADS = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("run_date", T.TimestampNTZType()),
    T.StructField("temperature_2m_max", T.DecimalType(4, 1)),
    T.StructField("precipitation_sum", T.DecimalType(5, 1)),
    T.StructField("wind_gusts_10m_max", T.DecimalType(5, 1)),
    T.StructField("weather_code", T.ShortType()),
    T.StructField("risk_score", T.DecimalType(4, 1)),
    T.StructField("risk_level", T.StringType()),
])

# One row per report of the weather observed in a city on a day.
WEATHER_OBSERVATIONS = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("temperature_2m_max", T.DoubleType()),
    T.StructField("temperature_2m_min", T.DoubleType()),
    T.StructField("precipitation_sum", T.DoubleType()),
    T.StructField("wind_speed_10m_max", T.DoubleType()),
    T.StructField("wind_gusts_10m_max", T.DoubleType()),
    T.StructField("weather_code", T.IntegerType()),
])

# Length limits of the stored label columns.
LABEL_LIMITS = (
    ("temperature_category", 30),
    ("precipitation_category", 30),
    ("wind_category", 30),
    ("weather_category", 30),
    ("risk_level", 20),
    ("day_of_week", 15),
)
CITY_NAME_LIMIT = 100

# The `daily` object of a forecast response: parallel arrays, one entry per day.
DAILY = T.StructType([
    T.StructField("time", T.ArrayType(T.StringType())),
    T.StructField("temperature_2m_max", T.ArrayType(T.StringType())),
    T.StructField("temperature_2m_min", T.ArrayType(T.StringType())),
    T.StructField("precipitation_sum", T.ArrayType(T.StringType())),
    T.StructField("precipitation_probability_max", T.ArrayType(T.StringType())),
    T.StructField("wind_speed_10m_max", T.ArrayType(T.StringType())),
    T.StructField("wind_gusts_10m_max", T.ArrayType(T.StringType())),
    T.StructField("weather_code", T.ArrayType(T.StringType())),
])
DAILY_ARRAYS = tuple(f.name for f in DAILY.fields)
RESPONSE = T.StructType([
    T.StructField("daily", DAILY),
])

# Silver and gold column orders.
SILVER_COLUMNS = ("date",) + MEASURES + (
    "city_id", "city_ascii", "lat", "lng", "country", "admin_name", "population", "snapshot_date")
GOLD_COLUMNS = ("city_id", "date") + MEASURES + CATEGORY_COLUMNS + (
    "risk_score", "risk_level", "day_of_week", "is_weekend", "days_ahead")
SERVING_COLUMNS = (
    "city_ascii", "lat", "lng", "population", "date", "temperature_2m_max",
    "temperature_2m_min", "precipitation_sum", "wind_gusts_10m_max", "weather_code",
) + CATEGORY_COLUMNS + ("risk_score", "risk_level", "day_of_week", "is_weekend", "days_ahead")

SCHEMAS = {
    "city_catalog": CITY_CATALOG,
    "forecast_snapshots": FORECAST_SNAPSHOTS,
    "cities": CITIES,
    "forecasts": FORECASTS,
    "forecast_loads": FORECAST_LOADS,
    "weather_observations": WEATHER_OBSERVATIONS,
}
