"""How forecasts of one city-day evolve across the daily snapshots that make them.

Every window here is partitioned by ``(city_id, date)``: a city-day is forecast
by at most one file per fetch day, so the group is bounded by the forecast
horizon whatever the size of the archive or of one city's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskcast.model import DEFAULT_MODEL, RiskModel

CITY_DAY = ("city_id", "date")
REVISED = ("temperature_2m_max", "precipitation_sum", "wind_gusts_10m_max", "risk_score")
SKILL_VARIABLES = ("temperature_2m_max", "precipitation_sum", "wind_gusts_10m_max")


def _by_snapshot() -> Window:
    return Window.partitionBy(*CITY_DAY).orderBy("snapshot_date")


def forecast_revisions(scored: DataFrame) -> DataFrame:
    """Change of each value from the previous snapshot of the same city-day
    (NULL for the first snapshot or when either side is missing)."""
    w = _by_snapshot()
    return scored.select(
        *CITY_DAY, "snapshot_date",
        F.datediff("date", "snapshot_date").alias("lead_days"),
        *[(F.col(c) - F.lag(c).over(w)).cast("double").alias(f"d_{c}") for c in REVISED],
    )


def risk_level_changes(scored: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Snapshots whose risk level differs from the previous snapshot of the
    city-day, flagging escalations in the order of the model's levels."""
    severity = F.create_map(*[x for i, lv in enumerate(model.risk_levels)
                              for x in (F.lit(lv), F.lit(i))])
    prev = scored.select(*CITY_DAY, "snapshot_date",
                         F.lag("risk_level").over(_by_snapshot()).alias("previous_level"),
                         F.col("risk_level").alias("new_level"))
    changed = prev.where(F.col("previous_level").isNotNull()
                         & (F.col("previous_level") != F.col("new_level")))
    return changed.withColumn(
        "escalated", severity[F.col("new_level")] > severity[F.col("previous_level")])


def forecast_spread(bronze: DataFrame) -> DataFrame:
    """Spread between the highest and lowest forecast of each city-day."""
    agg = bronze.groupBy(*CITY_DAY).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.min("temperature_2m_max").alias("tmax_min"),
        F.max("temperature_2m_max").alias("tmax_max"),
        F.min("precipitation_sum").alias("rain_min"),
        F.max("precipitation_sum").alias("rain_max"),
    )
    return agg.select(
        *CITY_DAY, "n_snapshots", "tmax_min", "tmax_max",
        (F.col("tmax_max") - F.col("tmax_min")).alias("tmax_spread"),
        "rain_min", "rain_max", (F.col("rain_max") - F.col("rain_min")).alias("rain_spread"))


def same_day_pairs(bronze: DataFrame, variables=SKILL_VARIABLES) -> DataFrame:
    """Each earlier forecast of a city-day paired with its same-day forecast.

    Output: city_id, date, lead_days, and ``<v>`` / ``ref_<v>`` per variable.
    The equi-join is on the city-day, so a hot city spreads over its dates.
    """
    ref = bronze.where(F.col("snapshot_date") == F.col("date")).select(
        *CITY_DAY, *[F.col(v).alias(f"ref_{v}") for v in variables])
    other = bronze.where(F.col("snapshot_date") != F.col("date")).select(
        *CITY_DAY, "snapshot_date", *variables)
    pairs = other.join(ref, list(CITY_DAY), "inner")
    return pairs.select(*CITY_DAY, F.datediff("date", "snapshot_date").alias("lead_days"),
                        *variables, *[f"ref_{v}" for v in variables])


def forecast_skill_by_lead(bronze: DataFrame, variables=SKILL_VARIABLES) -> DataFrame:
    """Mean absolute error and bias per lead time and variable, against the
    same-day forecast."""
    pairs = same_day_pairs(bronze, variables)
    stacked = pairs.select(
        "lead_days",
        F.stack(F.lit(len(variables)), *[x for v in variables
                                         for x in (F.lit(v), F.col(v), F.col(f"ref_{v}"))]
                ).alias("variable", "value", "ref"))
    both = stacked.where(F.col("value").isNotNull() & F.col("ref").isNotNull())
    diff = F.col("value") - F.col("ref")
    return both.groupBy("lead_days", "variable").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(diff)).alias("mae"),
        F.avg(diff).alias("bias"),
    )


def lead_bias_model(bronze: DataFrame, max_lead: int = 6,
                    variable: str = "temperature_2m_max") -> DataFrame:
    """Per lead k in 1..max_lead, the least-squares line y = a + b x mapping a
    k-days-ahead forecast x to the same-day forecast y, with its RMSE.

    All fits come from one aggregation of moments (population covariance and
    variances, merged map-side); the residual mean square is
    ``var(y) - cov(x, y)^2 / var(x)``.
    """
    pairs = same_day_pairs(bronze, (variable,)).where(
        F.col("lead_days").between(1, max_lead)
        & F.col(variable).isNotNull() & F.col(f"ref_{variable}").isNotNull())
    x, y = F.col(variable), F.col(f"ref_{variable}")
    m = pairs.groupBy("lead_days").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
        F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"), F.covar_pop(x, y).alias("_cxy"))
    fit = m.where((F.col("n_pairs") >= 2) & (F.col("_vx") > 0))
    b = F.col("_cxy") / F.col("_vx")
    return fit.select(
        F.col("lead_days").cast("int"),
        (F.col("_my") - b * F.col("_mx")).alias("a"),
        b.alias("b"),
        "n_pairs",
        F.sqrt(F.greatest(F.lit(0.0), F.col("_vy") - F.col("_cxy") * b)).alias("rmse"),
    )


def late_arrivals(named: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """File versions that arrived after a newer snapshot of the same city.

    ``newest_seen`` is the latest snapshot date of the city among versions
    fetched strictly earlier: a prefix maximum in arrival order. It is
    computed in two levels so that a city fetched all day long is not one
    task: arrivals are cut into time buckets, a window over each city's bucket
    maxima gives the maximum before each bucket, and a window inside each
    (city, bucket) gives the maximum earlier in the bucket.
    """
    versions = named.select("file_name", "fetched_at", "city_id", "snapshot_date").distinct()
    t = F.unix_micros("fetched_at")
    versions = versions.withColumns({
        "_t": t, "_bucket": F.floor(t / F.lit(bucket_seconds * 1_000_000)).cast("long")})
    buckets = versions.groupBy("city_id", "_bucket").agg(F.max("snapshot_date").alias("_bmax"))
    before = Window.partitionBy("city_id").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    buckets = buckets.select("city_id", "_bucket", F.max("_bmax").over(before).alias("_before"))
    within = Window.partitionBy("city_id", "_bucket").orderBy("_t").rangeBetween(
        Window.unboundedPreceding, -1)
    versions = versions.withColumn("_within", F.max("snapshot_date").over(within))
    seen = versions.join(buckets, ["city_id", "_bucket"], "left").withColumn(
        "newest_seen", F.greatest("_before", "_within"))
    return seen.where(F.col("newest_seen") > F.col("snapshot_date")).select(
        "file_name", "fetched_at", "city_id", "snapshot_date", "newest_seen")


def missing_fetches(classified: DataFrame, selected: DataFrame) -> DataFrame:
    """Selected cities without a usable file on a fetch day of the archive's span.

    The archive's span is one row, aggregated first; each city's days are
    generated with ``sequence`` and present files removed with an anti join
    on (city, day).
    """
    usable = classified.where(F.col("reason").isNull()).select("city_id", "snapshot_date")
    first, last = usable.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    if first is None:
        return selected.select(F.col("id").alias("city_id"), "city_ascii",
                               F.lit(None).cast("date").alias("snapshot_date")).where(F.lit(False))
    grid = selected.select(
        F.col("id").alias("city_id"), "city_ascii",
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("snapshot_date"))
    return grid.join(usable.distinct(), ["city_id", "snapshot_date"], "left_anti").select(
        "city_id", "city_ascii", "snapshot_date")


def fetch_coverage(classified: DataFrame, selected: DataFrame) -> DataFrame:
    """Per selected city: fetch days with a usable file, first and last such day,
    and the share of the archive's span covered (the span is one scalar,
    aggregated first)."""
    usable = classified.where(F.col("reason").isNull()).select(
        "city_id", "snapshot_date").distinct()
    first, last = usable.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    span_days = (last - first).days + 1 if first is not None else 0
    per_city = usable.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.min("snapshot_date").alias("first_day"),
        F.max("snapshot_date").alias("last_day"))
    out = selected.select(F.col("id").alias("city_id"), "city_ascii").join(
        per_city, "city_id", "left")
    n = F.coalesce(F.col("n_days"), F.lit(0)).cast("bigint")
    share = n.cast("double") / F.lit(float(span_days)) if span_days else F.lit(None).cast(
        "double")
    return out.select("city_id", "city_ascii", n.alias("n_days"), "first_day", "last_day",
                      share.alias("share"))


def level_transition_counts(changes: DataFrame) -> DataFrame:
    """How often each (previous, new) risk level pair occurs among snapshot-to-
    snapshot changes, with whether the pair is an escalation."""
    return changes.groupBy("previous_level", "new_level", "escalated").agg(
        F.count(F.lit(1)).alias("n_changes"))
