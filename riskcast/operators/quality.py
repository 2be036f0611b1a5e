"""What the weather service delivered per fetch day: counts of missing and incoherent
values, and changes in the fields of its responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcast.model import DEFAULT_MODEL
from riskcast.operators.gold import with_risk
from riskcast.operators.snapshots import latest_versions
from riskcast.schemas import MEASURES

# The unit that the service states for each field of a response.
EXPECTED_UNITS = {
    "time": "iso8601",
    "temperature_2m_max": "°C",
    "temperature_2m_min": "°C",
    "precipitation_sum": "mm",
    "precipitation_probability_max": "%",
    "wind_speed_10m_max": "km/h",
    "wind_gusts_10m_max": "km/h",
    "weather_code": "wmo code",
}
NO_ELEMENT = r"^\s*(null|\[\s*(null\s*(,\s*null\s*)*)?\])\s*$"


def run_quality_log(bronze: DataFrame) -> DataFrame:
    """One row per fetch day and metric: all rows, missing values per measure, incoherent
    rows, and rows per risk level. Metrics that nothing meets are 0."""
    metrics = {
        "rows": F.lit(True),
        **{f"missing_{m}": F.col(m).isNull() for m in MEASURES},
        "min_above_max": F.col("temperature_2m_min") > F.col("temperature_2m_max"),
        "negative_rain": F.col("precipitation_sum") < 0,
        "negative_wind": F.col("wind_speed_10m_max") < 0,
        **{f"level_{x}": F.col("risk_level") == x for x in DEFAULT_MODEL.risk_levels},
    }
    counts = with_risk(bronze).groupBy("snapshot_date").agg(
        *[F.count_if(met).alias(name) for name, met in metrics.items()])
    return counts.select("snapshot_date", F.stack(
        F.lit(len(metrics)), *[x for m in metrics for x in (F.lit(m), F.col(m))]).alias("metric", "n"))


def response_field_drift(snapshots: DataFrame) -> DataFrame:
    """Per fetch day and field: files, and those that lack the field, have it without any
    value, or state another unit than expected.

    Fields are the expected ones and every other name found in the ``daily`` object of
    any file. Files that are not valid JSON or have no such object do not count.
    """
    # Parsed inside a generator, so that no later step parses a body again.
    parsed = latest_versions(snapshots).select("snapshot_date", F.explode(F.array(F.struct(
        F.from_json("body", "daily map<string,string>, daily_units map<string,string>").alias("found"),
        F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))).alias("n_values")))).alias("file"))
    daily, units = F.col("file.found.daily"), F.col("file.found.daily_units")
    expected = F.create_map(*[F.lit(x) for pair in EXPECTED_UNITS.items() for x in pair])
    known = F.array(*[F.lit(x) for x in EXPECTED_UNITS])

    def describe(field):
        has = F.array_contains(F.map_keys(daily), field)
        value, unit = F.try_element_at(daily, field), F.try_element_at(units, field)
        as_expected = F.coalesce(unit == F.try_element_at(expected, field), F.lit(False))
        return F.struct(field.alias("field"), has.alias("has"),
                        (has & (value.isNull() | value.rlike(NO_ELEMENT))).alias("empty"),
                        (has & F.array_contains(known, field) & ~as_expected).alias("other_unit"))

    fields = F.transform(F.array_union(known, F.map_keys(daily)), describe)
    usable = (F.col("file.n_values") == 1) & daily.isNotNull()
    counts = parsed.select("snapshot_date", F.explode(F.when(usable, fields)).alias("f")).groupBy(
        "snapshot_date", F.col("f.field").alias("field")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("f.has").alias("n_has"),
        F.count_if("f.empty").alias("n_empty"), F.count_if("f.other_unit").alias("n_other_unit"))
    # Every file reports the expected fields, so any of them tells the number of files.
    days = counts.where(F.col("field") == "time").select("snapshot_date", F.col("n").alias("n_files"))
    names = counts.agg(F.collect_set("field")).scalar()
    grid = days.select("*", F.explode(names).alias("field"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return grid.join(counts, ["snapshot_date", "field"], "left").select(
        "snapshot_date", "field", "n_files",
        (F.col("n_files") - F.coalesce("n_has", F.lit(0))).alias("n_missing"), zero("n_empty"),
        zero("n_other_unit"))
