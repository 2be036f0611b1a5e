"""The forecast archive: file names, versions, damage checks and flattening.

An archived response is named ``weather_<city id>_<fetch day>.json``; the name
is the only place holding the city and the fetch day. A file may land in
several versions (the latest ``fetched_at`` wins) and exact copies of a version
count once. Each kept body is parsed once against a declared schema; damaged
bodies are set aside with a reason instead of failing the job, and valid ones
become one row per forecast day.

Version selection is an aggregation keyed by file name, combined map-side, so
a file re-fetched all day long (a hot key) costs one row per map task in the
shuffle. Parsing happens after that reduction, once per kept file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcast.schemas import DAILY_ARRAYS, MEASURES, RESPONSE

# Archive file names that count: weather_<digits>_<YYYY-MM-DD>.json, nothing after.
FILE_NAME_PATTERN = r"^weather_([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$"

REASON_INVALID_JSON = "invalid_json"
REASON_NO_DAILY = "no_daily"
REASON_UNEQUAL_ARRAYS = "unequal_arrays"

BRONZE_COLUMNS = ("city_id", "snapshot_date", "day_index", "date") + MEASURES + ("fetched_at",)


def named_snapshots(snapshots: DataFrame) -> DataFrame:
    """Rows whose file name has the archive form, with ``city_id`` and
    ``snapshot_date`` taken from the name (other names, such as unfinished
    ``.tmp`` downloads, are dropped)."""
    name = F.col("file_name")
    city = F.regexp_extract(name, FILE_NAME_PATTERN, 1).try_cast("bigint")
    day = F.regexp_extract(name, FILE_NAME_PATTERN, 2).try_cast("date")
    named = snapshots.where(name.rlike(FILE_NAME_PATTERN))
    named = named.select(
        "*", city.alias("city_id"), day.alias("snapshot_date"))
    return named.where(F.col("city_id").isNotNull() & F.col("snapshot_date").isNotNull())


def latest_versions(snapshots: DataFrame) -> DataFrame:
    """One row per archive file: the version with the latest ``fetched_at``.

    Output: file_name, city_id, snapshot_date, fetched_at, body.
    """
    named = named_snapshots(snapshots)
    kept = named.groupBy("file_name", "city_id", "snapshot_date").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max_by("body", "fetched_at").alias("body"),
    )
    return kept.select("file_name", "city_id", "snapshot_date", "fetched_at", "body")


def parse_bodies(versions: DataFrame) -> DataFrame:
    """Parse each kept body once and classify it.

    Adds ``daily`` (the parsed arrays, or NULL), ``n_days`` (their common
    length when valid) and ``reason`` (NULL when valid, else why the file is set
    aside: invalid_json, no_daily or unequal_arrays). Elements are read as text, so
    no single value can spoil a file; a variable that a response lacks is missing
    on every day.
    """
    # The parse sits inside a one-element generator: Catalyst cannot push a
    # filter on its result below a generator, whereas through a projection it
    # would substitute the parse into every predicate and re-run it.
    parsed = versions.select("*", F.explode(F.array(F.struct(
        F.from_json("body", RESPONSE)["daily"].alias("daily"),
        # In brackets, anything but one whole value is not a list of one.
        F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))).alias("n_values")))).alias("_parsed"))
    daily = F.col("_parsed.daily")
    equal = daily["time"].isNotNull()
    for a in DAILY_ARRAYS:
        equal = equal & (daily[a].isNull() | (F.size(daily[a]) == F.size(daily["time"])))
    reason = (
        F.when(F.coalesce(F.col("_parsed.n_values"), F.lit(0)) != 1, REASON_INVALID_JSON)
        .when(daily.isNull(), REASON_NO_DAILY)
        .when(~equal, REASON_UNEQUAL_ARRAYS)
    )
    return parsed.select(
        *versions.columns,
        F.when(reason.isNull(), daily).alias("daily"),
        F.when(reason.isNull(), F.size(daily["time"])).alias("n_days"),
        reason.alias("reason"),
    )


def classified_versions(snapshots: DataFrame) -> DataFrame:
    """Latest version of every archive file, parsed and classified."""
    return parse_bodies(latest_versions(snapshots))


def flatten_daily(classified: DataFrame) -> DataFrame:
    """One row per forecast day of every valid file (day_index is 0-based).

    ``daily`` is NULL for a damaged file, and exploding a NULL array yields no
    row; no filter is needed, which keeps Catalyst from pushing the validity
    test below the parse and parsing every body twice.
    """
    daily = F.col("daily")
    zipped = F.arrays_zip(*[
        F.coalesce(daily[a], F.transform(daily["time"], lambda _: F.lit(None).cast("string"))).alias(a)
        for a in DAILY_ARRAYS])
    rows = classified.select("city_id", "snapshot_date", "fetched_at",
                             F.posexplode(zipped).alias("day_index", "d"))
    measures = []
    for m in MEASURES:
        c = F.col("d")[m].try_cast("double")
        c = F.when(~F.isnan(c), c)  # NaN spelled in a body means missing
        if m in ("precipitation_probability_max", "weather_code"):
            c = c.try_cast("int")
        measures.append(c.alias(m))
    return rows.select(
        "city_id", "snapshot_date", F.col("day_index").cast("int").alias("day_index"),
        F.col("d.time").try_cast("date").alias("date"),
        *measures, "fetched_at",
    )


def read_bronze(snapshots: DataFrame) -> DataFrame:
    """Flattened archive: one row per city, fetch day and forecast day."""
    return flatten_daily(classified_versions(snapshots))


def malformed_snapshots(classified: DataFrame) -> DataFrame:
    """The quarantine: damaged kept versions with the reason each was set aside."""
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "city_id", "snapshot_date", "fetched_at", "reason")


def snapshot_manifest(snapshots: DataFrame) -> DataFrame:
    """One line per archive file: versions, copies, arrival span, usability and length."""
    named = named_snapshots(snapshots)
    # Copies of one version are reduced first, so counting versions needs no
    # distinct aggregate over the raw rows.
    per_version = named.groupBy("file_name", "city_id", "snapshot_date", "fetched_at").agg(
        F.count(F.lit(1)).alias("n_copies"), F.first("body").alias("body"))
    stats = per_version.groupBy("file_name", "city_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.sum("n_copies").alias("n_copies"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("body", "fetched_at").alias("body"),
    )
    checked = parse_bodies(stats.withColumnRenamed("last_fetched_at", "fetched_at"))
    return checked.select(
        "file_name", "city_id", "snapshot_date", "n_versions", "n_copies",
        "first_fetched_at", F.col("fetched_at").alias("last_fetched_at"),
        F.col("reason").isNull().alias("valid"), F.col("n_days").cast("int").alias("n_days"),
    )
