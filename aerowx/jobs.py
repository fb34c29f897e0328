"""Runnable jobs: each takes a Spark session and the folder of landed tables
and returns the job's result as a DataFrame (nothing is collected).

The folder holds ``metar_reports``, ``taf_bulletins``, ``airport_directory``
and ``feed_responses`` as Parquet. Jobs that take parameters (an instant, a
station list, a date range) accept them as keyword arguments with the
documented defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.functions import parsing as P
from aerowx.plans import (
    analogs, briefings, bronze, calibration, climate, gold, hazards, ingestion, network, operations, outlook, quality, refresh, risk, summaries, verification,
)
from aerowx.session import configure, new_work_dir
from aerowx.plans.layers import WeatherLayers
from aerowx.sources import rawfiles, tables
from aerowx.sources.layerstore import DateTable, LayerStore


# Layered tables -------------------------------------------------------------
# Each writes its table to ``warehouse`` (default: a new folder below the
# checkpoint root), fully replacing the previous one, and returns it as stored.

def _store(spark: SparkSession, warehouse: str | None) -> LayerStore:
    return LayerStore(spark, new_work_dir(spark, "warehouse") if warehouse is None else warehouse)


def _written_by_date(spark: SparkSession, warehouse: str | None, name: str, table: DataFrame, time: str) -> DataFrame:
    dated = table.withColumn("event_date", F.to_date(F.col(time)))
    return _store(spark, warehouse).write(name, dated, ("event_date",)).select(*table.columns)


def bronze_observations(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Typed, validated, last-write-wins observations: one per station and report time."""
    table = WeatherLayers(spark, root).bronze_observations
    return _written_by_date(spark, warehouse, "bronze_observations", table, "obs_time")


def bronze_forecasts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Typed, validated, last-write-wins bulletins: one per station and issue time."""
    table = WeatherLayers(spark, root).bronze_forecasts
    return _written_by_date(spark, warehouse, "bronze_forecasts", table, "issue_time")


def enriched_observations(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Observations with airport attributes, derived measures and categories."""
    table = WeatherLayers(spark, root).enriched_observations
    return _written_by_date(spark, warehouse, "enriched_observations", table, "obs_time")


def forecast_periods(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Each bulletin's periods, typed and sequenced by start time."""
    table = WeatherLayers(spark, root).forecast_periods
    return _written_by_date(spark, warehouse, "forecast_periods", table, "issue_time")


def forecast_actuals(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Every (period, observation) pair of a station with the observation inside
    the period, with wind and visibility errors and the forecast lead."""
    table = WeatherLayers(spark, root).forecast_actuals
    return _written_by_date(spark, warehouse, "forecast_actuals", table, "taf_issue_time")


def airport_conditions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Newest observation per airport, worst flight category first."""
    table = WeatherLayers(spark, root).latest_conditions
    return gold.worst_first(_store(spark, warehouse).write("airport_conditions", table))


def forecast_accuracy(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Forecast accuracy per airport over all verification pairs."""
    table = WeatherLayers(spark, root).accuracy_by_station
    return gold.most_accurate_first(_store(spark, warehouse).write("forecast_accuracy", table))


def airport_risk(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Composite operational risk per observed airport, riskiest first."""
    layers = WeatherLayers(spark, root)
    table = gold.airport_risk(layers.latest_conditions, layers.accuracy_by_station)
    return gold.riskiest_first(_store(spark, warehouse).write("airport_risk", table))


# Hazards and episodes -------------------------------------------------------

def hazard_flags(spark: SparkSession, root: str) -> DataFrame:
    """Low-visibility and high-wind flags per observation."""
    return hazards.hazard_flags(WeatherLayers(spark, root).enriched_observations)


def lowest_ceiling(spark: SparkSession, root: str) -> DataFrame:
    """Lowest broken or overcast layer of every observation and forecast period."""
    layers = WeatherLayers(spark, root)
    return hazards.lowest_ceiling(layers.surviving_observations, layers.period_details)


def forecast_flight_category(spark: SparkSession, root: str) -> DataFrame:
    """Flight category of every forecast period from its ceiling and visibility."""
    return hazards.forecast_flight_category(WeatherLayers(spark, root).period_details)


def category_match(spark: SparkSession, root: str) -> DataFrame:
    """Whether each verification pair's forecast category equals the observed one."""
    return hazards.category_match(WeatherLayers(spark, root).categorized_pairs)


def category_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Confusion matrix of forecast against observed flight category per airport."""
    return hazards.category_confusion(WeatherLayers(spark, root).categorized_pairs)


def hourly_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Conditions per airport and clock hour."""
    return WeatherLayers(spark, root).hourly_conditions


def low_visibility_events(spark: SparkSession, root: str) -> DataFrame:
    """Episodes of IFR or LIFR conditions per airport."""
    return WeatherLayers(spark, root).low_visibility_events


def wind_disruption_windows(spark: SparkSession, root: str) -> DataFrame:
    """Episodes of high wind per airport."""
    return WeatherLayers(spark, root).wind_disruption_windows


def event_was_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Whether a forecast issued by each episode's start predicted it."""
    layers = WeatherLayers(spark, root)
    return hazards.event_was_forecast(layers.episodes, layers.period_details, layers.landed_report_times)


def monthly_episode_summary(spark: SparkSession, root: str) -> DataFrame:
    """Episode counts and hours per airport, kind and month."""
    return hazards.monthly_episode_summary(WeatherLayers(spark, root).episodes)


# Verification ---------------------------------------------------------------

def accuracy_by_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per airport, issue date and 6/12/18/24-hour horizon, with a score."""
    return verification.accuracy_by_horizon(WeatherLayers(spark, root).categorized_pairs)


def accuracy_by_change_type(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of base, FM, TEMPO, BECMG and PROB groups per airport."""
    return verification.accuracy_by_change_type(WeatherLayers(spark, root).forecast_actuals)


def monthly_accuracy_trend(spark: SparkSession, root: str) -> DataFrame:
    """Wind accuracy per airport and month, and its change from the month before."""
    return verification.monthly_accuracy_trend(WeatherLayers(spark, root).forecast_actuals)


def forecast_bias(spark: SparkSession, root: str) -> DataFrame:
    """Systematic over- or under-forecasting of wind and visibility per airport."""
    return verification.forecast_bias(WeatherLayers(spark, root).forecast_actuals)


def wind_error_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile wind error per airport."""
    return verification.wind_error_quantiles(WeatherLayers(spark, root).forecast_actuals)


def latest_bulletin_verification(spark: SparkSession, root: str) -> DataFrame:
    """Wind accuracy against only the newest covering bulletin issued before each observation."""
    return verification.latest_bulletin_verification(WeatherLayers(spark, root).forecast_actuals)


def unverified_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observations inside at least one forecast period, and those in none, per airport."""
    layers = WeatherLayers(spark, root)
    return verification.unverified_observations(layers.enriched_observations, layers.forecast_actuals)


def current_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every period of each airport's most recently issued bulletin."""
    layers = WeatherLayers(spark, root)
    return verification.current_forecast(layers.surviving_bulletins, layers.forecast_periods)


def newest_report_time(spark: SparkSession, root: str) -> dt.datetime | None:
    """Greatest parsed report time of the landed observations."""
    layers = WeatherLayers(spark, root)
    return layers.metar_reports.agg(F.max(P.instant("reportTime"))).first()[0]


def forecast_as_of(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Forecast periods in force at ``as_of`` (default: newest report time)."""
    layers = WeatherLayers(spark, root)
    as_of = newest_report_time(spark, root) if as_of is None else as_of
    return verification.forecast_as_of(layers.forecast_periods, as_of)


# Hourly risk ----------------------------------------------------------------

def hourly_risk(spark: SparkSession, root: str) -> DataFrame:
    """Operational risk per airport and hour, using only forecasts verified before the hour."""
    layers = WeatherLayers(spark, root)
    return risk.hourly_risk(layers.enriched_observations, layers.forecast_actuals)


def risk_level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Hours at which an airport's hourly risk level changed."""
    return risk.risk_level_changes(hourly_risk(spark, root))


# Summaries ------------------------------------------------------------------

def newest_landing_time(spark: SparkSession, root: str) -> dt.datetime | None:
    """Greatest landing time of the observation table."""
    return WeatherLayers(spark, root).metar_reports.agg(F.max("_meta.ingested_at")).first()[0]


def daily_station_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather summary per airport."""
    return summaries.daily_station_summary(WeatherLayers(spark, root).enriched_observations)


def regional_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Daily conditions per country and state."""
    layers = WeatherLayers(spark, root)
    return summaries.regional_conditions(layers.enriched_observations, layers.airport_directory)


def stale_stations(
    spark: SparkSession, root: str, as_of: dt.datetime | None = None, max_age_hours: float = 2.0
) -> DataFrame:
    """Airports whose newest observation is older than ``max_age_hours`` at ``as_of``
    (default: newest landing time)."""
    as_of = newest_landing_time(spark, root) if as_of is None else as_of
    return summaries.stale_stations(WeatherLayers(spark, root).latest_conditions, as_of, max_age_hours)


def unlisted_stations(spark: SparkSession, root: str) -> DataFrame:
    """Reporting stations missing from the directory, and listed airports that never report."""
    layers = WeatherLayers(spark, root)
    return summaries.unlisted_stations(layers.bronze_observations, layers.airport_directory)


def missing_report_hours(spark: SparkSession, root: str) -> DataFrame:
    """Clock hours without reports per station and its longest gap."""
    return summaries.missing_report_hours(WeatherLayers(spark, root).bronze_observations)


def amendment_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Bulletins, amendments and corrections per airport and issue date."""
    return summaries.amendment_frequency(WeatherLayers(spark, root).bronze_forecasts)


def daily_active_stations_approx(spark: SparkSession, root: str) -> DataFrame:
    """Rows and approximate distinct reporting stations per day."""
    return summaries.daily_active_stations(WeatherLayers(spark, root).metar_reports)


def landing_midpoint(spark: SparkSession, root: str) -> dt.datetime | None:
    """Instant halfway between the first and last landing, truncated to the second."""
    lo, hi = WeatherLayers(spark, root).metar_reports.agg(
        F.min("_meta.ingested_at"), F.max("_meta.ingested_at")
    ).first()
    if lo is None:
        return None
    mid = lo + (hi - lo) / 2
    return mid.replace(microsecond=0)


def conditions_as_of(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The conditions board as it stood at ``as_of``, from records landed by then
    (default: midpoint of the landing period)."""
    as_of = landing_midpoint(spark, root) if as_of is None else as_of
    return ingestion.board_as_of(WeatherLayers(spark, root).metar_reports, as_of)


# Operations -----------------------------------------------------------------

def runway_crosswind(spark: SparkSession, root: str) -> DataFrame:
    """Crosswind and headwind of every observation for each runway end."""
    runways = tables.read_table(spark, root, "runways")
    return operations.runway_crosswind(WeatherLayers(spark, root).bronze_observations, runways)


def runway_wind_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How often each airport has a runway within each crosswind limit."""
    return operations.runway_wind_coverage(runway_crosswind(spark, root))


def airport_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Monthly weather disruption and forecast reliability, airports ranked."""
    layers = WeatherLayers(spark, root)
    return operations.airport_comparison(layers.hourly_conditions, layers.forecast_actuals)


def forecast_skill(spark: SparkSession, root: str) -> DataFrame:
    """Forecast errors against those of persistence, by airport and lead."""
    layers = WeatherLayers(spark, root)
    return operations.forecast_skill(layers.forecast_actuals, layers.enriched_observations)


def nearest_alternates(spark: SparkSession, root: str) -> DataFrame:
    """The nearest usable airport for every hour an airport was in IFR or LIFR."""
    layers = WeatherLayers(spark, root)
    return operations.nearest_alternates(layers.hourly_conditions, layers.airport_directory)


def seasonal_station_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Airports grouped by their weather pattern in each season."""
    return operations.seasonal_station_clusters(WeatherLayers(spark, root).bronze_observations)


def delay_risk_predictor(spark: SparkSession, root: str) -> DataFrame:
    """Predicted departure delay risk of every observed airport hour."""
    departures = tables.read_table(spark, root, "departures")
    return operations.delay_risk(WeatherLayers(spark, root).hourly_conditions, departures)


def low_visibility_outlook(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The chance of IFR or LIFR for every airport hour of the last fifth of the dates,
    told three hours ahead. How well it did, beside each airport's usual share of such
    hours, is written to the warehouse's table ``low_visibility_outlook_errors``."""
    layers = WeatherLayers(spark, root)
    store = _store(spark, warehouse)
    found = store.write("low_visibility_outlook", outlook.low_visibility_outlook(layers.enriched_observations, layers.period_details))
    store.write("low_visibility_outlook_errors", outlook.outlook_errors(found))
    return found.drop("usual_share")


def weather_delay_cost(spark: SparkSession, root: str) -> DataFrame:
    """Delay minutes and cancellations that adverse weather cost each airport each month."""
    departures = tables.read_table(spark, root, "departures")
    return operations.weather_delay_cost(WeatherLayers(spark, root).enriched_observations, departures)


def departure_briefings(spark: SparkSession, root: str) -> DataFrame:
    """What was known about the weather an hour before each scheduled departure."""
    layers = WeatherLayers(spark, root)
    departures = tables.read_table(spark, root, "departures")
    return briefings.departure_briefings(departures, layers.metar_reports, layers.taf_bulletins, layers.airport_directory)


# Long records and the network -----------------------------------------------

def weather_systems(spark: SparkSession, root: str) -> DataFrame:
    """Low-visibility and wind episodes joined into the weather systems behind them."""
    layers = WeatherLayers(spark, root)
    return network.weather_systems(layers.episodes, layers.airport_directory)


def neighbour_check(spark: SparkSession, root: str) -> DataFrame:
    """Hourly readings that disagree with those of nearby airports, as faulty sensors give."""
    layers = WeatherLayers(spark, root)
    return network.neighbour_check(layers.enriched_observations, layers.airport_directory)


def analog_days(spark: SparkSession, root: str) -> DataFrame:
    """The earlier days, of any airport, most like each airport's day."""
    return analogs.analog_days(WeatherLayers(spark, root).enriched_observations)


def gust_return_levels(spark: SparkSession, root: str) -> DataFrame:
    """The wind speed each airport must expect once in 1, 10 and 50 years."""
    return climate.gust_return_levels(WeatherLayers(spark, root).enriched_observations)


def wind_regime_changes(spark: SparkSession, root: str) -> DataFrame:
    """Dates on which an airport's usual wind level shifted for good."""
    return climate.wind_regime_changes(WeatherLayers(spark, root).enriched_observations)


def probability_calibration(spark: SparkSession, root: str) -> DataFrame:
    """How often forecast groups with a stated probability come true, and the
    chance to expect instead."""
    layers = WeatherLayers(spark, root)
    return calibration.probability_calibration(layers.period_details, layers.enriched_observations, layers.bronze_forecasts)


# Ingestion ------------------------------------------------------------------

def land_raw_feeds(spark: SparkSession, root: str, raw_root: str | None = None) -> DataFrame:
    """Decode stored responses, land their records as JSON Lines partitioned by
    feed and event date under ``raw_root`` (default: a new folder below the
    checkpoint root), quarantine undecodable bodies beside them, and return
    the landed records."""
    responses = WeatherLayers(spark, root).feed_responses
    raw_root = new_work_dir(spark, "raw") if raw_root is None else raw_root
    store = LayerStore(spark, f"{raw_root}/_landing")
    decoded = store.write("records", ingestion.decode_responses(responses))
    ingestion.land_records(decoded, raw_root)
    store.write("rejected_responses", ingestion.rejected_responses(responses))
    return decoded


def response_rejects(spark: SparkSession, root: str, quarantine_root: str | None = None) -> DataFrame:
    """Stored responses whose body cannot be decoded into records, with the
    reason; they are written with their bodies to ``quarantine_root`` (default:
    a new folder below the checkpoint root)."""
    rejects = ingestion.rejected_responses(WeatherLayers(spark, root).feed_responses)
    quarantine_root = new_work_dir(spark, "quarantine") if quarantine_root is None else quarantine_root
    return LayerStore(spark, quarantine_root).write("rejected_responses", rejects).select(*ingestion.REJECT_COLUMNS)


def _bronze_from_raw(spark: SparkSession, feed: str, raw_root: str, store: LayerStore) -> DataFrame:
    """Bronze rows of one feed from the raw JSON in ``raw_root``. Lines that can't
    be read are kept as the table ``rejected_<feed>_lines``."""
    records, rejects = rawfiles.scan_landed(spark, raw_root, feed)
    store.write(f"rejected_{feed}_lines", rejects)
    return _bronze_rows(feed, records)


def _bronze_rows(feed: str, records: DataFrame) -> DataFrame:
    landed = ingestion.landed_rows(records)
    return bronze.bronze_observations(landed) if feed == "metar" else bronze.bronze_forecasts(landed)


def responses_to_bronze_observations(
    spark: SparkSession, root: str, warehouse: str | None = None, raw_root: str | None = None
) -> DataFrame:
    """Stored observation responses to the bronze observation table, by way of
    the raw JSON layer in ``raw_root`` (default: a new folder below the checkpoint
    root). What the layer held before counts too; its unreadable lines go to the
    warehouse's table ``rejected_metar_lines``."""
    raw_root = new_work_dir(spark, "raw") if raw_root is None else raw_root
    land_raw_feeds(spark, root, raw_root)
    store = _store(spark, warehouse)
    table = _bronze_from_raw(spark, "metar", raw_root, store)
    return _written_by_date(spark, store.root, "bronze_observations", table, "obs_time")


def responses_to_bronze_forecasts(
    spark: SparkSession, root: str, warehouse: str | None = None, raw_root: str | None = None
) -> DataFrame:
    """Stored forecast responses to the bronze forecast table, as above; unreadable
    lines go to ``rejected_taf_lines``."""
    raw_root = new_work_dir(spark, "raw") if raw_root is None else raw_root
    land_raw_feeds(spark, root, raw_root)
    store = _store(spark, warehouse)
    table = _bronze_from_raw(spark, "taf", raw_root, store)
    return _written_by_date(spark, store.root, "bronze_forecasts", table, "issue_time")


def responses_to_risk(
    spark: SparkSession, root: str, warehouse: str | None = None, airports_csv: str | None = None
) -> DataFrame:
    """The whole path from stored responses to the risk board: raw JSON, and all
    bronze, silver and gold tables in ``warehouse``. The airport directory may
    be a CSV file."""
    raw_root = new_work_dir(spark, "raw")
    land_raw_feeds(spark, root, raw_root)
    store = _store(spark, warehouse)
    refresh.write_bronze(store, *(_bronze_from_raw(spark, feed, raw_root, store) for feed in ("metar", "taf")))
    refresh.refresh_downstream(store, WeatherLayers(spark, root, airports_csv).airport_directory)
    return gold.riskiest_first(store.read("airport_risk"))


def restore_raw_layer(spark: SparkSession, raw_root: str, airports_csv: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild both bronze tables in ``warehouse`` from a raw JSON layer alone.

    Broken lines are set aside with their file name, as the tables
    ``rejected_metar_lines`` and ``rejected_taf_lines``. Returns for each feed and
    event date of the layer: lines, broken_lines, restored_rows (bronze rows) and
    unlisted_rows (those of stations missing from the airport CSV).
    """
    configure(spark)
    store = _store(spark, warehouse)
    airports = tables.read_airports_csv(spark, airports_csv)
    reports = []
    for feed, name, time in (("metar", "bronze_observations", "obs_time"), ("taf", "bronze_forecasts", "issue_time")):
        records, rejects = rawfiles.scan_landed(spark, raw_root, feed)
        rejects = store.write(f"rejected_{feed}_lines", rejects)
        rows = _written_by_date(spark, store.root, name, _bronze_rows(feed, records), time)
        reports.append(ingestion.restored_dates(feed, records, rejects, rows, time, airports))
    return reports[0].unionByName(reports[1])


def check_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Decoded records per feed missing an expected field or carrying an unexpected one."""
    return ingestion.schema_drift(WeatherLayers(spark, root).feed_responses)


def select_stations(spark: SparkSession, root: str, stations: str = " qxhb, QAAB ,,qaac") -> DataFrame:
    """Landed observation rows of a requested station list (poller syntax)."""
    layers = WeatherLayers(spark, root)
    return ingestion.select_stations(layers.metar_reports, layers.airport_directory, stations)


def lookback_window(
    spark: SparkSession, root: str, hours: float = 2.0, as_of: dt.datetime | None = None
) -> DataFrame:
    """Deduplicated observations of the ``hours`` before ``as_of`` (default: newest report)."""
    as_of = newest_report_time(spark, root) if as_of is None else as_of
    return ingestion.lookback_window(WeatherLayers(spark, root).metar_reports, as_of, hours)


def ingestion_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landing batch and feed: stations, records fetched, written and unplaced."""
    layers = WeatherLayers(spark, root)
    return ingestion.ingestion_audit(layers.metar_reports, layers.taf_bulletins)


def late_arrivals(spark: SparkSession, root: str, late_hours: float = ingestion.LATE_HOURS) -> DataFrame:
    """Records landed long after their event time, per feed, station and date."""
    layers = WeatherLayers(spark, root)
    return ingestion.late_arrivals(layers.metar_reports, layers.taf_bulletins, late_hours)


def delivery_redundancy(spark: SparkSession, root: str) -> DataFrame:
    """Repeated and changed deliveries per feed and landing date."""
    layers = WeatherLayers(spark, root)
    return ingestion.delivery_redundancy(layers.metar_reports, layers.taf_bulletins)


def observation_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Observations delivered in more than one version."""
    return ingestion.observation_corrections(WeatherLayers(spark, root).metar_reports)


def report_date_range(spark: SparkSession, root: str) -> tuple[dt.date, dt.date] | None:
    """First and third calendar dates of the parsed report times."""
    first = WeatherLayers(spark, root).metar_reports.agg(F.min(F.to_date(P.instant("reportTime")))).first()[0]
    return None if first is None else (first, first + dt.timedelta(days=2))


def backfill_window(
    spark: SparkSession,
    root: str,
    from_date: dt.date | None = None,
    to_date: dt.date | None = None,
    bronze_root: str | None = None,
) -> DataFrame:
    """Rebuild the surviving observations of a range of event dates (default:
    the first three calendar dates), however late they landed, overwriting
    only those date partitions of the bronze table at ``bronze_root``
    (default: a new folder below the checkpoint root). Rerunning gives the
    same rows."""
    if from_date is None or to_date is None:
        default = report_date_range(spark, root)
        from_date = default[0] if from_date is None else from_date
        to_date = default[1] if to_date is None else to_date
    table = DateTable(_store(spark, bronze_root), "bronze_observations", "obs_date")
    rebuilt = ingestion.backfill_bronze(WeatherLayers(spark, root).metar_reports, from_date, to_date, table)
    return rebuilt.select("station_id", "obs_time", "ingested_at", "raw_ob")


# Quality --------------------------------------------------------------------

def _checked_tables(layers: WeatherLayers) -> dict[str, DataFrame]:
    return {
        "bronze_observations": layers.bronze_observations,
        "bronze_forecasts": layers.bronze_forecasts,
        "enriched_observations": layers.enriched_observations,
        "forecast_periods": layers.forecast_periods,
        "forecast_actuals": layers.forecast_actuals,
    }


def data_quality_report(spark: SparkSession, root: str, report_root: str | None = None) -> DataFrame:
    """The 31 declared not-null, unique and accepted-value checks, also written
    as a report table under ``report_root`` (default: a new folder below the
    checkpoint root)."""
    report = quality.check_report(_checked_tables(WeatherLayers(spark, root)))
    return _store(spark, report_root).write("data_quality_report", report)


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Whether every declared bronze check passes."""
    layers = WeatherLayers(spark, root)
    report = quality.check_report(
        {"bronze_observations": layers.bronze_observations, "bronze_forecasts": layers.bronze_forecasts}
    )
    return quality.quality_gate(report)


def check_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every layer table and whether it is non-empty."""
    layers = WeatherLayers(spark, root)
    found = _checked_tables(layers)
    found["airport_conditions"] = layers.latest_conditions
    found["forecast_accuracy"] = layers.accuracy_by_station
    found["airport_risk"] = gold.risk_scores(layers.latest_conditions, layers.accuracy_by_station)
    return quality.row_counts(found)


def check_valid_range(
    spark: SparkSession, root: str, low: float = 0, high: float = 200, budget: int = 10
) -> DataFrame:
    """Observed wind speeds within a plausible range, allowing a small budget."""
    return quality.valid_range(
        WeatherLayers(spark, root).bronze_observations, "bronze_observations", "wind_speed_kt", low, high, budget
    )


def check_freshness(
    spark: SparkSession, root: str, as_of: dt.datetime | None = None, max_age_hours: float = 2.0
) -> DataFrame:
    """Whether the newest observation is recent at ``as_of`` (default: newest landing)."""
    as_of = newest_landing_time(spark, root) if as_of is None else as_of
    return quality.freshness(
        WeatherLayers(spark, root).bronze_observations, "bronze_observations", "obs_time", as_of, max_age_hours
    )


# Layer runs -----------------------------------------------------------------

def full_refresh(
    spark: SparkSession, root: str, warehouse: str | None = None, as_of: dt.datetime | None = None
) -> DataFrame:
    """Rebuild bronze, then (behind the quality gate, see
    ``quality.refresh_gate``) silver and gold, under ``warehouse`` (default: a
    new folder below the checkpoint root). Returns one row per table: layer,
    name, written, rows after the run."""
    layers = WeatherLayers(spark, root)
    warehouse = new_work_dir(spark, "warehouse") if warehouse is None else warehouse
    return refresh.full_refresh(
        spark, layers.bronze_observations, layers.bronze_forecasts, layers.airport_directory, warehouse, as_of
    )


def newest_landing_hour(spark: SparkSession, root: str) -> dt.datetime | None:
    """UTC hour holding the greatest landing time of either feed."""
    layers = WeatherLayers(spark, root)
    m = layers.metar_reports.agg(F.max("_meta.ingested_at")).first()[0]
    t = layers.taf_bulletins.agg(F.max("_meta.ingested_at")).first()[0]
    newest = max(x for x in (m, t) if x is not None)
    return newest.replace(minute=0, second=0, microsecond=0)


def hourly_run(
    spark: SparkSession,
    root: str,
    warehouse: str | None = None,
    run_hour: dt.datetime | None = None,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Scheduled hourly run for ``run_hour`` (default: the newest landing hour):
    take in newly landed files, upsert touched bronze dates, gate, refresh
    silver and gold in ``warehouse`` (default: a new folder below the
    checkpoint root)."""
    layers = WeatherLayers(spark, root)
    warehouse = new_work_dir(spark, "warehouse") if warehouse is None else warehouse
    run_hour = newest_landing_hour(spark, root) if run_hour is None else run_hour
    landing = [f"{root.rstrip('/')}/{name}.parquet" for name in ("metar_reports", "taf_bulletins")]
    return refresh.hourly_run(spark, *landing, layers.airport_directory, warehouse, run_hour, as_of)
