"""Station summaries: daily and regional conditions, coverage, freshness,
forecast stability and reporting completeness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions import ladders as L
from aerowx.functions import parsing as P
from aerowx.operators.sequences import with_neighbours
from aerowx.plans.hazards import worst_category
from aerowx.plans.sqlbase import with_ctes

# Approximate distinct counts: relative standard deviation of the sketch.
DISTINCT_RSD = 0.01


def daily_station_summary(enriched: DataFrame) -> DataFrame:
    """Daily weather summary per station.

    Aggregates per (station, day, hour) first, so the hours in poor
    categories are counted without a distinct aggregate, then per day.
    """
    hourly = enriched.groupBy(
        "station_id",
        F.to_date("obs_time").alias("obs_date"),
        F.date_trunc("hour", F.col("obs_time")).alias("_hour"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("metar_type") == "SPECI").alias("speci"),
        F.min("temp_c").alias("tmin"),
        F.max("temp_c").alias("tmax"),
        F.max("max_wind_kt").alias("wmax"),
        F.min("visibility_miles").alias("vmin"),
        F.bool_or(L.is_low_category("flt_cat")).alias("low"),
        F.max(F.when(F.col("flt_cat_rank") > 0, F.col("flt_cat_rank"))).alias("rank"),
        worst_category().alias("cat"),
    )
    return hourly.groupBy("station_id", "obs_date").agg(
        F.sum("n").alias("observations"),
        F.sum("speci").alias("specials"),
        F.min("tmin").alias("min_temp_c"),
        F.max("tmax").alias("max_temp_c"),
        F.max("wmax").alias("max_wind_kt"),
        F.min("vmin").alias("min_visibility_miles"),
        F.count_if(F.col("low")).alias("low_category_hours"),
        F.max_by("cat", "rank").alias("worst_flight_category"),
    )


def regional_conditions(enriched: DataFrame, airports: DataFrame) -> DataFrame:
    """Daily conditions per (country, state); unlisted stations form the NULL region."""
    region = airports.select(F.col("icao_id").alias("_icao"), "country", F.col("state").alias("_state"))
    obs = enriched.select("station_id", "obs_time", "flt_cat", "max_wind_kt").join(
        region, F.col("station_id") == F.col("_icao"), "left"
    )
    per_station = obs.groupBy(
        "country", F.col("_state").alias("state"), F.to_date("obs_time").alias("obs_date"), "station_id"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(L.is_low_category("flt_cat")).alias("low"),
        F.max("max_wind_kt").alias("wmax"),
    )
    return per_station.groupBy("country", "state", "obs_date").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("n").alias("observations"),
        (F.sum("low") / F.sum("n")).alias("low_category_share"),
        F.max("wmax").alias("max_wind_kt"),
    )


def stale_stations(conditions: DataFrame, as_of: dt.datetime, max_age_hours: float = 2.0) -> DataFrame:
    """Stations whose newest observation is at least ``max_age_hours`` old at ``as_of``."""
    age = P.hours_between(F.col("obs_time"), F.lit(as_of).cast("timestamp"))
    return conditions.select("station_id", "airport_name", "obs_time", age.alias("age_hours")).where(
        F.col("age_hours") >= max_age_hours
    )


def unlisted_stations(bronze: DataFrame, airports: DataFrame) -> DataFrame:
    """Reporting stations missing from the directory, and listed airports that never report."""
    reporting = bronze.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("obs_time").alias("first_obs_time"),
        F.max("obs_time").alias("last_obs_time"),
    )
    listed = airports.select(F.col("icao_id").alias("station_id"))
    unlisted = reporting.join(listed, ["station_id"], "left_anti").select(
        "station_id", F.lit("unlisted").alias("kind"), "observations", "first_obs_time", "last_obs_time"
    )
    silent = listed.where(F.col("station_id").isNotNull()).join(
        reporting.select("station_id"), ["station_id"], "left_anti"
    ).select(
        "station_id",
        F.lit("silent").alias("kind"),
        F.lit(0).cast("long").alias("observations"),
        F.lit(None).cast("timestamp").alias("first_obs_time"),
        F.lit(None).cast("timestamp").alias("last_obs_time"),
    )
    return unlisted.unionByName(silent)


def missing_report_hours(bronze: DataFrame) -> DataFrame:
    """Per station: clock hours from its first to its last report, those with
    reports, those without, and the longest run of consecutive empty hours.

    Works on the distinct (station, hour) series -- at most 24 rows per
    station-day -- with the chunked neighbour scan for the gaps.
    """
    hours = bronze.select("station_id", F.date_trunc("hour", F.col("obs_time")).alias("hour")).distinct()
    nb = with_neighbours(hours, ["station_id"], "hour", [])
    gap = (F.unix_seconds(F.col("next_hour")) - F.unix_seconds(F.col("hour"))) / F.lit(3600) - 1
    per_station = nb.groupBy("station_id").agg(
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        F.count(F.lit(1)).alias("hours_with_reports"),
        F.coalesce(F.max(gap), F.lit(0)).cast("long").alias("longest_gap_hours"),
    )
    expected = (
        (F.unix_seconds(F.col("last_hour")) - F.unix_seconds(F.col("first_hour"))) / F.lit(3600) + 1
    ).cast("long")
    return per_station.select(
        "station_id",
        expected.alias("expected_hours"),
        "hours_with_reports",
        (expected - F.col("hours_with_reports")).alias("missing_hours"),
        "longest_gap_hours",
    )


def amendment_frequency(bronze_forecasts: DataFrame) -> DataFrame:
    """Bulletins, amendments (TAF AMD) and corrections (TAF COR) per station and issue date."""
    text = F.col("raw_taf")
    return bronze_forecasts.groupBy("station_id", F.to_date("issue_time").alias("issue_date")).agg(
        F.count(F.lit(1)).alias("bulletins"),
        F.count_if(F.coalesce(text.rlike(r"^\s*TAF AMD"), F.lit(False))).alias("amendments"),
        F.count_if(F.coalesce(text.rlike(r"^\s*TAF COR"), F.lit(False))).alias("corrections"),
    )


def daily_active_stations(metar_reports: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows and approximate distinct reporting stations per report date.

    ``approx_count_distinct`` is a HyperLogLog++ sketch merged map-side, so
    a day's stations are estimated without shuffling the day's rows.
    """
    t = P.instant("reportTime")
    return (
        metar_reports.where(F.col("icaoId").isNotNull() & t.isNotNull())
        .groupBy(F.to_date(t).alias("obs_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("icaoId", rsd).alias("approx_stations"),
        )
    )


# Cross-check statements (DuckDB SQL) of what these jobs return.
DAILY_STATION_SUMMARY_SQL = with_ctes(
    ["silver_obs"],
    """
SELECT station_id, CAST(obs_time AS DATE) AS obs_date, CAST(count(*) AS BIGINT) AS observations,
       CAST(count(*) FILTER (WHERE metar_type = 'SPECI') AS BIGINT) AS specials,
       min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c, max(max_wind_kt) AS max_wind_kt,
       min(visibility_miles) AS min_visibility_miles,
       CAST(count(DISTINCT date_trunc('hour', obs_time)) FILTER (WHERE flt_cat IN ('IFR', 'LIFR')) AS BIGINT)
         AS low_category_hours,
       arg_max(flt_cat, flt_cat_rank) FILTER (WHERE flt_cat_rank > 0) AS worst_flight_category
FROM silver_obs GROUP BY 1, 2
""",
)

REGIONAL_CONDITIONS_SQL = with_ctes(
    ["silver_obs"],
    """
SELECT a.country, a.state, CAST(o.obs_time AS DATE) AS obs_date,
       CAST(count(DISTINCT o.station_id) AS BIGINT) AS stations, CAST(count(*) AS BIGINT) AS observations,
       count(*) FILTER (WHERE o.flt_cat IN ('IFR', 'LIFR')) / count(*) AS low_category_share,
       max(o.max_wind_kt) AS max_wind_kt
FROM silver_obs o LEFT JOIN airport_directory a ON a.icao_id = o.station_id
GROUP BY 1, 2, 3
""",
)

STALE_STATIONS_SQL = with_ctes(
    ["conditions"],
    """
SELECT station_id, airport_name, obs_time,
       (epoch_us(a.as_of) - epoch_us(obs_time)) / 3600000000.0 AS age_hours
FROM conditions, (SELECT max(timezone('UTC', _meta.ingested_at)) AS as_of FROM metar_reports) a
WHERE (epoch_us(a.as_of) - epoch_us(obs_time)) / 3600000000.0 >= 2
""",
)

UNLISTED_STATIONS_SQL = with_ctes(
    ["bronze_obs"],
    """
SELECT station_id, 'unlisted' AS kind, CAST(count(*) AS BIGINT) AS observations,
       min(obs_time) AS first_obs_time, max(obs_time) AS last_obs_time
FROM bronze_obs WHERE station_id NOT IN (SELECT icao_id FROM airport_directory WHERE icao_id IS NOT NULL)
GROUP BY 1
UNION ALL
SELECT icao_id, 'silent', 0, NULL, NULL FROM airport_directory
WHERE icao_id IS NOT NULL AND icao_id NOT IN (SELECT station_id FROM bronze_obs)
""",
)

MISSING_REPORT_HOURS_SQL = with_ctes(
    ["bronze_obs"],
    """
SELECT station_id,
       CAST((epoch(max(h)) - epoch(min(h))) // 3600 + 1 AS BIGINT) AS expected_hours,
       CAST(count(*) AS BIGINT) AS hours_with_reports,
       CAST((epoch(max(h)) - epoch(min(h))) // 3600 + 1 - count(*) AS BIGINT) AS missing_hours,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap_hours
FROM (
  SELECT station_id, h,
         (epoch(lead(h) OVER (PARTITION BY station_id ORDER BY h)) - epoch(h)) // 3600 - 1 AS gap
  FROM (SELECT DISTINCT station_id, date_trunc('hour', obs_time) AS h FROM bronze_obs)
)
GROUP BY 1
""",
)

AMENDMENT_FREQUENCY_SQL = with_ctes(
    ["taf_survivors"],
    r"""
SELECT station_id, CAST(issue_time AS DATE) AS issue_date, CAST(count(*) AS BIGINT) AS bulletins,
       CAST(count(*) FILTER (WHERE regexp_matches(raw_taf, '^\s*TAF AMD')) AS BIGINT) AS amendments,
       CAST(count(*) FILTER (WHERE regexp_matches(raw_taf, '^\s*TAF COR')) AS BIGINT) AS corrections
FROM taf_survivors GROUP BY 1, 2
""",
)
