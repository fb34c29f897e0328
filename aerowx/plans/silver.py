"""Silver layer: enriched observations, sequenced forecast periods and the
forecast-observation verification pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions import ladders as L
from aerowx.functions import parsing as P
from aerowx.operators.dimension import attach
from aerowx.operators.intervals import point_in_interval_join
from aerowx.plans.sqlbase import with_ctes

ENRICHED_OBSERVATION_COLUMNS = [
    "metar_id", "station_id", "metar_type", "obs_time", "ingested_at", "airport_name",
    "city", "state", "timezone", "latitude", "longitude", "elevation_ft", "temp_c",
    "dewpoint_c", "temp_dewpoint_spread_c", "wind_dir_deg", "wind_speed_kt",
    "wind_gust_kt", "max_wind_kt", "wind_category", "visibility_miles",
    "visibility_category", "ceiling_ft", "ceiling_category", "flt_cat", "flt_cat_rank",
    "altimeter_hpa", "sea_level_pressure_hpa", "precip_in", "wx_string", "sky_cover",
    "raw_ob",
]

FORECAST_PERIOD_COLUMNS = [
    "taf_period_id", "station_id", "issue_time", "bulletin_time", "ingested_at",
    "period_sequence", "is_most_recent", "airport_name", "city", "state", "timezone",
    "period_valid_from", "period_valid_to", "forecast_change_type",
    "forecast_wind_dir_deg", "forecast_wind_speed_kt", "forecast_wind_gust_kt",
    "forecast_visibility_raw", "forecast_visibility_miles", "taf_valid_from",
    "taf_valid_to", "raw_taf",
]

FORECAST_ACTUAL_COLUMNS = [
    "forecast_actual_id", "station_id", "city", "state", "airport_name", "taf_issue_time",
    "period_sequence", "forecast_change_type", "period_valid_from", "period_valid_to",
    "forecast_wind_speed_kt", "forecast_wind_gust_kt", "forecast_wind_dir_deg",
    "forecast_visibility_miles", "actual_obs_time", "actual_wind_speed_kt",
    "actual_wind_gust_kt", "actual_wind_dir_deg", "actual_visibility_miles",
    "actual_flt_cat", "actual_flt_cat_rank", "actual_ceiling_ft", "wind_speed_error_kt",
    "wind_speed_accurate", "visibility_error_miles", "visibility_accurate",
    "forecast_lead_hours",
]

# Verification tolerances: wind within 5 kt, visibility within 1 mile.
WIND_TOLERANCE_KT = 5
VISIBILITY_TOLERANCE_MILES = 1.0


def metar_id(station: str = "station_id", time: str = "obs_time"):
    return F.concat(F.col(station), F.lit("_"), P.key_time(time))


def enrich_observations(observations: DataFrame, airports: DataFrame) -> DataFrame:
    """Observation rows with airport attributes, derived measures and categories.

    Works on any frame with the bronze observation columns (extra columns
    are kept). Position and elevation come from the directory, so an
    unlisted station gets NULLs there even when its record carried them.
    """
    joined = attach(
        observations,
        airports,
        "station_id",
        "icao_id",
        ["airport_name", "city", "state", "timezone", "latitude", "longitude", "elevation_ft"],
    )
    return joined.select(
        "*",
        metar_id().alias("metar_id"),
        L.round_half_away(F.col("temp_c") - F.col("dewpoint_c"), 1).alias("temp_dewpoint_spread_c"),
        L.max_wind("wind_gust_kt", "wind_speed_kt").alias("max_wind_kt"),
        L.wind_category("wind_speed_kt").alias("wind_category"),
        L.visibility_category("visibility_miles").alias("visibility_category"),
        L.ceiling_category("ceiling_ft").alias("ceiling_category"),
        L.flight_category_rank("flt_cat").alias("flt_cat_rank"),
    )


def enriched_observations(bronze_observations: DataFrame, airports: DataFrame) -> DataFrame:
    """The silver observation table, keyed by ``metar_id``."""
    return enrich_observations(bronze_observations, airports).select(*ENRICHED_OBSERVATION_COLUMNS)


def period_rows(bulletins: DataFrame) -> DataFrame:
    """One row per element of each bulletin's period array, sequenced.

    ``bulletins`` are surviving bronze bulletins with a parsed ``periods``
    column. The sequence orders a bulletin's periods by start time (NULL
    last, ties by array position); since a bulletin is one row, the array is
    sorted in place and exploded -- no window and no shuffle. Adds
    ``period`` (the element struct) and ``period_sequence``.
    """
    keyed = F.transform(
        F.col("periods"),
        lambda e, i: F.struct(
            e["timeFrom"].isNull().alias("no_start"),
            e["timeFrom"].alias("start"),
            i.alias("pos"),
            e.alias("period"),
        ),
    )
    return bulletins.select(
        "*", F.posexplode(F.array_sort(keyed)).alias("_idx", "_p")
    ).select(
        *bulletins.columns,
        F.col("_p.period").alias("period"),
        (F.col("_idx") + 1).cast("long").alias("period_sequence"),
    )


def sequence_label(seq: str = "period_sequence"):
    """Sequence zero-padded to at least two digits, never truncated."""
    return F.format_string("%02d", F.col(seq))


def type_periods(periods: DataFrame, airports: DataFrame) -> DataFrame:
    """Typed period columns plus airport attributes; keeps ``period``."""
    p = F.col("period")
    typed = periods.select(
        "*",
        F.concat(
            F.col("station_id"), F.lit("_"), P.key_time("issue_time"), F.lit("_p"), sequence_label()
        ).alias("taf_period_id"),
        P.epoch_timestamp(p["timeFrom"]).alias("period_valid_from"),
        P.epoch_timestamp(p["timeTo"]).alias("period_valid_to"),
        p["fcstChange"].alias("forecast_change_type"),
        P.rounded_int(p["wdir"]).alias("forecast_wind_dir_deg"),
        P.rounded_int(p["wspd"]).alias("forecast_wind_speed_kt"),
        P.rounded_int(p["wgst"]).alias("forecast_wind_gust_kt"),
        p["visib"].alias("forecast_visibility_raw"),
        P.forecast_visibility(p["visib"]).alias("forecast_visibility_miles"),
        P.epoch_timestamp("valid_from_epoch").alias("taf_valid_from"),
        P.epoch_timestamp("valid_to_epoch").alias("taf_valid_to"),
    )
    return attach(typed, airports, "station_id", "icao_id", ["airport_name", "city", "state", "timezone"])


def forecast_period_details(bulletins: DataFrame, airports: DataFrame) -> DataFrame:
    """Silver period rows with the raw ``period`` struct still attached."""
    return type_periods(period_rows(bulletins), airports)


def forecast_periods(bulletins: DataFrame, airports: DataFrame) -> DataFrame:
    """The silver period table, keyed by ``taf_period_id``."""
    return forecast_period_details(bulletins, airports).select(*FORECAST_PERIOD_COLUMNS)


def wind_error(forecast: str, actual: str):
    return F.abs(F.col(forecast) - F.col(actual)).cast("int")


def visibility_error(forecast: str, actual: str):
    """Absolute difference rounded to 6 places, so 2.2 vs 1.2 is exactly 1.0."""
    return F.round(F.abs(F.col(forecast) - F.col(actual)), 6)


def lead_hours(issue: str, start: str):
    """Hour boundaries crossed from the issue hour to the period's start hour."""
    diff = F.unix_seconds(F.date_trunc("hour", F.col(start))) - F.unix_seconds(
        F.date_trunc("hour", F.col(issue))
    )
    return F.floor(diff / F.lit(3600)).cast("long")


def verification_pairs(
    periods: DataFrame,
    observations: DataFrame,
    extra_period_columns: list[str] = (),
    extra_observation_columns: list[str] = (),
    report_times: DataFrame | None = None,
) -> DataFrame:
    """Every (period, observation) of one station with the observation inside
    the period's half-open validity interval, with wind and visibility scores.

    Superseded bulletins, overlapping periods and observations made before
    the issue time all pair. Keeps ``taf_period_id`` and ``_metar_id`` and
    any extra columns asked for, besides the pair table's columns.
    """
    per = periods.select(
        *extra_period_columns,
        "station_id", "taf_period_id", "city", "state", "airport_name",
        F.col("issue_time").alias("taf_issue_time"), "period_sequence",
        "forecast_change_type", "period_valid_from", "period_valid_to",
        "forecast_wind_speed_kt", "forecast_wind_gust_kt", "forecast_wind_dir_deg",
        "forecast_visibility_miles",
    )
    obs = observations.select(
        *extra_observation_columns,
        "station_id",
        F.col("metar_id").alias("_metar_id"),
        F.col("obs_time").alias("actual_obs_time"),
        F.col("wind_speed_kt").alias("actual_wind_speed_kt"),
        F.col("wind_gust_kt").alias("actual_wind_gust_kt"),
        F.col("wind_dir_deg").alias("actual_wind_dir_deg"),
        F.col("visibility_miles").alias("actual_visibility_miles"),
        F.col("flt_cat").alias("actual_flt_cat"),
        F.col("flt_cat_rank").alias("actual_flt_cat_rank"),
        F.col("ceiling_ft").alias("actual_ceiling_ft"),
    )
    pairs = point_in_interval_join(
        per, obs, "station_id", "period_valid_from", "period_valid_to", "actual_obs_time",
        times=report_times,
    )
    w_err = wind_error("forecast_wind_speed_kt", "actual_wind_speed_kt")
    v_err = visibility_error("forecast_visibility_miles", "actual_visibility_miles")
    return pairs.select(
        "*",
        F.concat(F.col("taf_period_id"), F.lit("_"), F.col("_metar_id")).alias("forecast_actual_id"),
        w_err.alias("wind_speed_error_kt"),
        (w_err <= WIND_TOLERANCE_KT).cast("int").alias("wind_speed_accurate"),
        v_err.alias("visibility_error_miles"),
        (v_err <= VISIBILITY_TOLERANCE_MILES).cast("int").alias("visibility_accurate"),
        lead_hours("taf_issue_time", "period_valid_from").alias("forecast_lead_hours"),
    )


def forecast_actuals(
    periods: DataFrame, observations: DataFrame, report_times: DataFrame | None = None
) -> DataFrame:
    """The silver pair table, keyed by ``forecast_actual_id``."""
    return verification_pairs(
        periods, observations, report_times=report_times
    ).select(*FORECAST_ACTUAL_COLUMNS)


def landed_report_times(metar_reports: DataFrame) -> DataFrame:
    """Report times of every landed record, before deduplication: they span
    those of the silver observations and take no shuffle."""
    return metar_reports.select(P.instant("reportTime").alias("obs_time"))


# Cross-check statements (DuckDB SQL) of what the silver tables hold.
ENRICHED_OBSERVATIONS_SQL = with_ctes(["silver_obs"], "SELECT * FROM silver_obs")

FORECAST_PERIODS_SQL = with_ctes(
    ["silver_periods"],
    """
SELECT taf_period_id, station_id, issue_time, bulletin_time, ingested_at, period_sequence,
       is_most_recent, airport_name, city, state, timezone, period_valid_from, period_valid_to,
       forecast_change_type, forecast_wind_dir_deg, forecast_wind_speed_kt, forecast_wind_gust_kt,
       forecast_visibility_raw, forecast_visibility_miles, taf_valid_from, taf_valid_to, raw_taf
FROM silver_periods
""",
)

FORECAST_ACTUALS_SQL = with_ctes(["pairs"], "SELECT * EXCLUDE (_taf_period_id, _metar_id) FROM pairs")
