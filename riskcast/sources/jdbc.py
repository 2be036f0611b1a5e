"""Publishing the stored tables to a relational database, and reading them back.

Each table is written to a staging table with Spark's JDBC writer (parallel,
batched inserts), then merged into its target by one statement inside one
transaction on the database: cities first, then forecasts, so a forecast never
refers to a city the database lacks. The serving view is read back with a
query pushed to the database, split into ranges on the city id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskcast.schemas import FORECAST_COLUMNS

CITY_COLUMNS = ("id", "city_ascii", "lat", "lng", "population")
# The database numbers the forecasts itself, and keeps the number of a row that is updated.
PUBLISHED_FORECAST_COLUMNS = tuple(c for c in FORECAST_COLUMNS if c != "id")


def merge_statement(target: str, staging: str, key: tuple, columns: tuple) -> str:
    """An insert-or-update statement (PostgreSQL ``ON CONFLICT`` form)."""
    cols = ", ".join(columns)
    updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in columns if c not in key)
    return (f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
            f"ON CONFLICT ({', '.join(key)}) DO UPDATE SET {updates}")


def _execute_in_transaction(spark: SparkSession, url: str, props: dict, statements) -> None:
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def publish_tables(cities: DataFrame, forecasts: DataFrame, url: str, props: dict,
                   batch_size: int = 10000) -> None:
    """Publish both tables: staged copies, then one merge transaction per table."""
    spark = cities.sparkSession
    for df, target, key, columns in (
        (cities, "cities", ("id",), CITY_COLUMNS),
        (forecasts, "forecasts", ("city_id", "date"), PUBLISHED_FORECAST_COLUMNS),
    ):
        staging = f"{target}_staging"
        (df.select(*columns).write.mode("overwrite").option("batchsize", batch_size)
         .option("truncate", True).jdbc(url, staging, properties=props))
        _execute_in_transaction(spark, url, props, [merge_statement(target, staging, key,
                                                                     columns)])


SERVING_QUERY = (
    "SELECT c.city_ascii, c.lat, c.lng, c.population, f.date, f.temperature_2m_max, "
    "f.temperature_2m_min, f.precipitation_sum, f.wind_gusts_10m_max, f.weather_code, "
    "f.temperature_category, f.precipitation_category, f.wind_category, f.weather_category, "
    "f.risk_score, f.risk_level, f.day_of_week, f.is_weekend, f.days_ahead, f.city_id "
    "FROM forecasts f JOIN cities c ON c.id = f.city_id"
)


def read_serving_view(spark: SparkSession, url: str, props: dict, lower_id: int,
                      upper_id: int, partitions: int = 8) -> DataFrame:
    """The serving view from the database, read in ``partitions`` id ranges."""
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({SERVING_QUERY}) serving")
              .option("partitionColumn", "city_id").option("lowerBound", lower_id)
              .option("upperBound", upper_id).option("numPartitions", partitions))
    for k, v in props.items():
        reader = reader.option(k, v)
    return reader.load().drop("city_id")
