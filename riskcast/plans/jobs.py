"""One job per report or table, each a function of ``(spark, folder)``.

``folder`` holds the tables as Parquet files (``city_catalog``, ``forecast_snapshots``,
``cities``, ``forecasts``, ``forecast_loads``, ``weather_observations``). Jobs return lazy
DataFrames; run parameters default to those of ``riskcast.plans.defaults``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcast.operators import cities as city_ops
from riskcast.operators import clusters as cluster_ops
from riskcast.operators import dashboard as dash_ops
from riskcast.operators import gold as gold_ops
from riskcast.operators import history as history_ops
from riskcast.operators import layers as layer_ops
from riskcast.operators import localities as locality_ops
from riskcast.operators import quality as quality_ops
from riskcast.operators import reports as report_ops
from riskcast.operators import rescore as rescore_ops
from riskcast.operators import revisions as rev_ops
from riskcast.operators import silver as silver_ops
from riskcast.operators import snapshots as snap_ops
from riskcast.operators import store as store_ops
from riskcast.operators import verification as verify_ops
from riskcast.operators import zones as zone_ops
from riskcast.plans import defaults, inputs, pipeline
from riskcast.plans.pipeline import RunOutputs
from riskcast.session import new_work_dir
from riskcast.sources import archive, tables
from riskcast.sources.parsed_archive import ParsedArchive
from riskcast.sources.store_files import ForecastStore

# ----------------------------------------------------------------- cities


def select_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Target-country cities above the population threshold, first line per name."""
    return inputs.selected_cities(spark, folder)


def preview_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The first five selected cities in catalog order."""
    return city_ops.preview_cities(inputs.selected_cities(spark, folder))


def catalog_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Target-country catalog lines that fully repeat another line."""
    return city_ops.catalog_duplicate_rows(tables.city_catalog(spark, folder), defaults.COUNTRY)


def hidden_namesakes(spark: SparkSession, folder: str) -> DataFrame:
    """Names whose large city is hidden by a smaller or unknown first namesake."""
    return city_ops.hidden_namesakes(tables.city_catalog(spark, folder), defaults.COUNTRY,
                                     defaults.MIN_POPULATION)


# ---------------------------------------------------------------- archive


def read_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened archive rows, one per city, fetch day and forecast day."""
    return inputs.bronze(spark, folder)


def malformed_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Damaged archive files with the reason each was set aside."""
    return snap_ops.malformed_snapshots(inputs.classified(spark, folder))


def snapshot_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One line per archive file: versions, copies, arrivals and usability."""
    return snap_ops.snapshot_manifest(tables.forecast_snapshots(spark, folder))


def weather_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The four bands of every flattened archive row."""
    return gold_ops.weather_categories(inputs.bronze(spark, folder))


def risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Risk score and level of every flattened archive row."""
    return gold_ops.risk_scores(inputs.bronze(spark, folder))


# ---------------------------------------------------------- silver, gold


def build_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Newest forecast per city-day, enriched with the selected city."""
    return inputs.silver(spark, folder)


def snapshot_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the deduplicated archive rows."""
    return silver_ops.null_profile(silver_ops.newest_per_city_day(inputs.bronze(spark, folder)))


def silver_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incoherent and orphan rows of silver."""
    return silver_ops.quality_counts(inputs.silver(spark, folder))


def orphan_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast cities of silver that match no selected city."""
    return silver_ops.orphan_forecasts(inputs.silver(spark, folder),
                                       tables.city_catalog(spark, folder),
                                       tables.cities(spark, folder))


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Scored, labelled, calendar-tagged rows from the run day onward."""
    return inputs.gold(spark, folder, defaults.AS_OF)


def past_days_count(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows dropped as past days and rows kept."""
    return gold_ops.past_days_count(inputs.silver(spark, folder), defaults.AS_OF)


def risk_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows per risk level, most frequent first."""
    return gold_ops.risk_level_counts(inputs.gold(spark, folder, defaults.AS_OF))


# ------------------------------------------------------------------ store


def upsert_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the selected cities into a copy of the stored cities, setting aside rows that break a
    constraint; returns the table."""
    root = new_work_dir(spark, "upsert-cities")
    store = ForecastStore(spark, f"{root}/store")
    store.seed(cities=tables.cities(spark, folder))
    pipeline.load_cities(store, inputs.selected_cities(spark, folder), RunOutputs(f"{root}/run"))
    return store.cities()


def upsert_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the run's gold rows into a copy of the stored forecasts, writing only the dates they touch
    and setting orphans aside; returns the table."""
    store, outputs = _fresh_store(spark, folder, "upsert-forecasts")
    pipeline.load_cities(store, inputs.selected_cities(spark, folder), outputs)
    pipeline.load_forecasts(store, inputs.gold(spark, folder, defaults.AS_OF), outputs, defaults.RUN_TS)
    return store.forecasts()


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Constraint violations of the run's batches, counted before writing."""
    return store_ops.check_constraints(inputs.selected_cities(spark, folder),
                                       inputs.gold(spark, folder, defaults.AS_OF),
                                       tables.cities(spark, folder), defaults.RUN_TS)


def upsert_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a forecast upsert would insert, update, leave equal or set aside."""
    cities_after, _ = store_ops.upsert_cities(tables.cities(spark, folder), inputs.selected_cities(spark, folder))
    return store_ops.upsert_change_summary(
        tables.forecasts(spark, folder), inputs.gold(spark, folder, defaults.AS_OF), cities_after, defaults.RUN_TS)


def city_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How the selected cities differ from the stored ones."""
    return store_ops.city_change_summary(tables.cities(spark, folder),
                                         inputs.selected_cities(spark, folder))


def stale_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored future rows the run leaves unrefreshed."""
    return store_ops.stale_forecasts(tables.forecasts(spark, folder),
                                     inputs.gold(spark, folder, defaults.AS_OF), defaults.AS_OF)


# ---------------------------------------------------------------- reports


def serving_view(spark: SparkSession, folder: str) -> DataFrame:
    """Stored forecasts joined to stored cities, 19 columns."""
    return report_ops.serving_view(tables.forecasts(spark, folder), tables.cities(spark, folder))


def hottest_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Ten names with the highest forecast maximum temperature."""
    return report_ops.hottest_cities(tables.forecasts(spark, folder), tables.cities(spark, folder))


def wettest_days(spark: SparkSession, folder: str) -> DataFrame:
    """Ten wettest city-days with rain above zero."""
    return report_ops.wettest_days(tables.forecasts(spark, folder), tables.cities(spark, folder))


def riskiest_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Ten names with the highest rounded mean score."""
    return report_ops.riskiest_cities(tables.forecasts(spark, folder),
                                      tables.cities(spark, folder))


def riskiest_days(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score and at-risk rows per date and lead."""
    return report_ops.riskiest_days(tables.forecasts(spark, folder))


def worst_day_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Each name's day of highest score."""
    return report_ops.worst_day_per_city(tables.forecasts(spark, folder),
                                         tables.cities(spark, folder))


def global_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cities, highest temperature and highest rain of the store."""
    return report_ops.global_summary(tables.forecasts(spark, folder))


def risk_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive at-risk days per city."""
    return report_ops.risk_streaks(tables.forecasts(spark, folder))


def rolling_risk_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day mean score per city and date."""
    return report_ops.rolling_risk_7d(tables.forecasts(spark, folder))


def region_daily_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Risk per region and date with region and overall subtotals."""
    return report_ops.region_daily_risk(tables.forecasts(spark, folder),
                                        inputs.selected_cities(spark, folder))


def population_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Inhabitants of at-risk cities per date."""
    return report_ops.population_at_risk(tables.forecasts(spark, folder),
                                         tables.cities(spark, folder))


def weekend_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend against weekday mean score per city."""
    return report_ops.weekend_risk_profile(tables.forecasts(spark, folder))


def category_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (weather family, risk level)."""
    return report_ops.category_crosstab(tables.forecasts(spark, folder))


def top_risk_cities_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """Three riskiest cities of each date."""
    return report_ops.top_risk_cities_per_date(tables.forecasts(spark, folder),
                                               tables.cities(spark, folder))


def risk_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate score percentiles per date."""
    return report_ops.risk_score_quantiles(tables.forecasts(spark, folder))


def approx_cities_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct at-risk cities per date over all snapshots."""
    return report_ops.approx_cities_at_risk(gold_ops.with_risk(inputs.bronze(spark, folder)))


# -------------------------------------------------------------- dashboard


def _view(spark: SparkSession, folder: str) -> DataFrame:
    return serving_view(spark, folder)


def _selection(spark: SparkSession, folder: str) -> DataFrame:
    return dash_ops.filter_view(_view(spark, folder), defaults.VIEW_CITIES,
                                defaults.VIEW_DATE_FROM, defaults.VIEW_DATE_TO,
                                defaults.VIEW_LEVELS)


def filter_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Names and date span a dashboard user can filter on."""
    return dash_ops.filter_domain(_view(spark, folder))


def filter_view(spark: SparkSession, folder: str) -> DataFrame:
    """The default dashboard selection of the serving view."""
    return _selection(spark, folder)


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the default selection."""
    return dash_ops.dashboard_kpis(_selection(spark, folder))


def city_risk_map(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score per name and position of the default selection."""
    return dash_ops.city_risk_map(_selection(spark, folder))


def top_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Ten hottest names of the default selection."""
    return dash_ops.top_temperatures(_selection(spark, folder))


def rain_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rainy city-days of the default selection."""
    return dash_ops.rain_events(_selection(spark, folder))


def risk_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form name-by-date mean score matrix of the default selection."""
    return dash_ops.risk_heatmap(_selection(spark, folder))


def heatmap_row_order(spark: SparkSession, folder: str) -> DataFrame:
    """Order of the heatmap rows."""
    return dash_ops.heatmap_row_order(dash_ops.risk_heatmap(_selection(spark, folder)))


# ---------------------------------------------------------- revisions


def forecast_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each forecast value from one snapshot to the next."""
    return rev_ops.forecast_revisions(gold_ops.with_risk(inputs.bronze(spark, folder)))


def risk_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """City-days whose risk level changed between successive snapshots."""
    return rev_ops.risk_level_changes(gold_ops.with_risk(inputs.bronze(spark, folder)))


def forecast_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of the snapshots forecasting each city-day."""
    return rev_ops.forecast_spread(inputs.bronze(spark, folder))


def forecast_skill_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Error by lead time against the same-day forecast."""
    return rev_ops.forecast_skill_by_lead(inputs.bronze(spark, folder))


def lead_bias_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per-lead linear correction of the maximum temperature."""
    return rev_ops.lead_bias_model(inputs.bronze(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """File versions that arrived after a newer snapshot of their city."""
    return rev_ops.late_arrivals(snap_ops.named_snapshots(tables.forecast_snapshots(spark, folder)))


def missing_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Selected cities without a usable file on a fetch day."""
    return rev_ops.missing_fetches(inputs.parsed_archive(spark, folder),
                                   inputs.selected_cities(spark, folder))


# ------------------------------------------------------ zones, clusters


def risk_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of at-risk cities within 50 km, per date."""
    return zone_ops.risk_zones(tables.forecasts(spark, folder), tables.cities(spark, folder))


def city_risk_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of cities with similar seasonal risk profiles."""
    return cluster_ops.city_risk_clusters(tables.forecasts(spark, folder),
                                          tables.cities(spark, folder))


# ------------------------------------------------------------- rescoring


def stored_score_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows that disagree with the current scoring rules."""
    return rescore_ops.stored_score_audit(tables.forecasts(spark, folder))


def rescore_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore a copy of the stored forecasts with the current rules, rewriting only the dates that
    change; returns the table."""
    store = ForecastStore(spark, f"{new_work_dir(spark, 'rescore')}/store")
    store.seed(forecasts=tables.forecasts(spark, folder))
    pipeline.rescore_in_place(store, defaults.RUN_TS)
    return store.forecasts()


# ------------------------------------------------------- runs and archive


def layer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row and city counts of each layer of the default run, without writing."""
    classified = inputs.parsed_archive(spark, folder)
    selected = inputs.selected_cities(spark, folder)
    silver = silver_ops.build_silver(snap_ops.flatten_daily(classified), selected)
    gold = gold_ops.build_gold(silver, defaults.AS_OF)
    cities_after, _ = store_ops.upsert_cities(tables.cities(spark, folder), selected)
    checked = store_ops.check_forecast_batch(
        store_ops.conform_forecasts(gold, defaults.RUN_TS), cities_after)
    return layer_ops.layer_summary(classified, silver, checked, selected)


def _fresh_store(spark: SparkSession, folder: str, label: str):
    root = new_work_dir(spark, label)
    store = ForecastStore(spark, f"{root}/store")
    store.seed(tables.cities(spark, folder), tables.forecasts(spark, folder))
    return store, RunOutputs(f"{root}/run")


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job on a copy of the stored tables in a fresh work folder
    (below the session's checkpoint folder); returns the resulting forecasts."""
    store, outputs = _fresh_store(spark, folder, "daily-run")
    pipeline.run_daily(spark, tables.city_catalog(spark, folder),
                       tables.forecast_snapshots(spark, folder), store, outputs,
                       defaults.AS_OF, defaults.RUN_TS)
    return store.forecasts()


class _Stop(RuntimeError):
    pass


def replay_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the daily job after the cities and a first group of forecast dates
    are written, then run it again from the archive with a later load time;
    returns the final forecasts table."""
    store, outputs = _fresh_store(spark, folder, "replay-run")
    catalog = tables.city_catalog(spark, folder)
    snapshots = tables.forecast_snapshots(spark, folder)
    parsed = ParsedArchive(spark, f"{store.root}/parsed_archive")  # what the stopped run has parsed is kept

    def stop_after_first_group(name: str) -> None:
        if name == "forecasts:0":
            raise _Stop(name)

    try:
        pipeline.run_daily(spark, catalog, snapshots, store, outputs, defaults.AS_OF,
                           defaults.RUN_TS, dates_per_commit=7,
                           after_step=stop_after_first_group, parsed=parsed)
    except _Stop:
        pass
    pipeline.run_daily(spark, catalog, snapshots, store, outputs, defaults.AS_OF,
                       defaults.RUN_TS_REPLAY, parsed=parsed)
    return store.forecasts()


def rebuild_store_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The forecasts table as if the daily job had run on every fetch day."""
    return pipeline.rebuild_store(tables.forecast_snapshots(spark, folder),
                                  tables.city_catalog(spark, folder),
                                  tables.cities(spark, folder))


def archive_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest version of every archive file into a fresh archive
    folder (one file per city and fetch day); returns what was written."""
    root = new_work_dir(spark, "archive")
    return archive.write_archive(snap_ops.latest_versions(tables.forecast_snapshots(spark, folder)),
                                 f"{root}/archive")


def risk_heatmap_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The heatmap of the default selection in wide form: one row per name, one
    column per date of the selection (its dates are read first; their number
    is the width of the matrix shown, bounded by the selected date range)."""
    cells = dash_ops.risk_heatmap(_selection(spark, folder))
    dates = sorted(r[0] for r in cells.select("date").distinct().collect())
    return dash_ops.risk_heatmap_wide(cells, dates)


def fetch_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the archive's fetch days each selected city has a usable file for."""
    return rev_ops.fetch_coverage(inputs.parsed_archive(spark, folder),
                                  inputs.selected_cities(spark, folder))


def level_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of risk-level changes between successive snapshots, per level pair."""
    return rev_ops.level_transition_counts(risk_level_changes(spark, folder))


# ------------------------------------------------- verification and history


def alert_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Hits, misses and false alarms of forecast alerts per lead time."""
    return verify_ops.alert_verification(inputs.bronze(spark, folder),
                                         tables.weather_observations(spark, folder))


def disruption_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of each recent forecast day to turn out at risk, learned from earlier ones."""
    return verify_ops.disruption_probability(
        inputs.bronze(spark, folder), tables.weather_observations(spark, folder),
        defaults.LEARN_UNTIL)


def forecast_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every load that wrote each stored city-day."""
    return history_ops.run_history(tables.forecasts(spark, folder),
                                   tables.forecast_loads(spark, folder))


def forecast_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The forecasts of every city-day as versions with a validity period."""
    return history_ops.versions(tables.forecast_loads(spark, folder))


def locality_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Risk outlook of every locality of the country, from its nearest stored city."""
    return locality_ops.locality_risk(tables.city_catalog(spark, folder),
                                      tables.cities(spark, folder),
                                      tables.forecasts(spark, folder),
                                      defaults.COUNTRY, defaults.OUTLOOK_FROM)


def response_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Variables that go missing, arrive empty, are new or change unit, per fetch day."""
    return quality_ops.response_field_drift(tables.forecast_snapshots(spark, folder))


def risk_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The danger behind every stored city-day at risk."""
    return report_ops.risk_drivers(tables.forecasts(spark, folder))


def run_quality_log(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values, incoherent rows and risk levels per fetch day."""
    return quality_ops.run_quality_log(inputs.bronze(spark, folder))


def incremental_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job at noon of several days, each run parsing only the archive files that have arrived
    since the one before; returns the forecasts table after the last."""
    store, outputs = _fresh_store(spark, folder, "incremental-run")
    parsed = ParsedArchive(spark, f"{store.root}/parsed_archive")
    for day in defaults.INCREMENTAL_DAYS:
        noon = dt.datetime.combine(day, dt.time(12))
        arrived = tables.forecast_snapshots(spark, folder).where(
            F.col("fetched_at") < F.lit(noon.replace(tzinfo=dt.timezone.utc)))
        pipeline.run_daily(spark, tables.city_catalog(spark, folder), arrived, store,
                           RunOutputs(f"{outputs.root}/{day}"), day, noon, parsed=parsed)
    return store.forecasts()


def read_during_load(spark: SparkSession, folder: str) -> DataFrame:
    """What readers of the stored tables see before, during and after a daily run, and with tables that they
    had opened before it: one row of counts per moment."""
    store, outputs = _fresh_store(spark, folder, "read-during-load")
    run_ts = dt.datetime.combine(defaults.OUTLOOK_FROM, dt.time(12))

    def seen(cities: DataFrame, forecasts: DataFrame) -> tuple:
        totals = cities.agg(F.count(F.lit(1)), F.coalesce(F.sum("population"), F.lit(0))).first()
        loaded = F.count_if(F.col("run_date") == F.lit(run_ts).cast("timestamp_ntz"))
        return (*totals, *forecasts.agg(F.count(F.lit(1)), loaded).first())

    opened = store.cities(), store.forecasts()
    moments = {"before": seen(store.cities(), store.forecasts())}

    def read_once(step: str) -> None:
        if step == "forecasts:0":
            moments["during"] = seen(store.cities(), store.forecasts())

    pipeline.run_daily(spark, tables.city_catalog(spark, folder), tables.forecast_snapshots(spark, folder), store,
                       outputs, defaults.OUTLOOK_FROM, run_ts, dates_per_commit=7, after_step=read_once)
    moments |= {"across": seen(*opened), "after": seen(store.cities(), store.forecasts())}
    return spark.createDataFrame([(k, *v) for k, v in moments.items()], "moment string, n_cities long, "
                                 "population long, n_forecasts long, n_loaded long")
