"""What was known about the weather before each departure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.functions import parsing as P
from aerowx.operators.nearby import distance_km
from aerowx.operators.sequences import running_max
from aerowx.plans import bronze
from aerowx.plans.hazards import lowest_ceiling_of
from aerowx.plans.sqlbase import with_ctes

BRIEFED_MINUTES = 60
CRUISE_KMH = 800.0
# An alternate is needed if the forecast around arrival is below one of these.
ALTERNATE_CEILING_FT = 2000
ALTERNATE_VISIBILITY_MILES = 3.0


def newest_known(records: DataFrame, event_time: str, asked: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The newest record of a station that had landed by a given time.

    ``asked`` has departure_id, station_id and ``time``. Returns departure_id and
    ``newest``: the station's record with the latest ``event_time`` among those
    landed by then, of its copies the one landed last. Departures without one are left out or get NULL.

    Records and questions are put in one order of time, and the greatest record so
    far is carried along it day by day, so no task holds a station's whole history.
    """
    newest = F.struct(event_time, "ingested_at", "batch_pos", "completeness", "presence", *extra)
    landed = records.select("station_id", F.col("ingested_at").alias("time"), F.lit(None).cast("long").alias("departure_id"), newest.alias("record"))
    series = landed.unionByName(asked.select("station_id", "time", "departure_id"), allowMissingColumns=True)
    # What lands at the very time of a question still counts.
    series = series.withColumn("place", F.struct("time", F.col("departure_id").isNotNull().alias("asked")))
    series = running_max(series, ["station_id"], "place", F.col("record"), "newest", F.to_date("time"))
    return series.where("departure_id is not null").select("departure_id", "newest")


def typed_periods(periods: Column) -> Column:
    """What matters here of a bulletin's periods: their validity, ceiling and visibility."""
    return F.transform(
        periods,
        lambda p: F.struct(
            P.epoch_timestamp(p["timeFrom"]).alias("valid_from"), P.epoch_timestamp(p["timeTo"]).alias("valid_to"),
            lowest_ceiling_of(p["clouds"]).alias("ceiling_ft"), P.forecast_visibility(p["visib"]).alias("visibility_miles"),
        ),
    )


def departure_briefings(departures: DataFrame, metar_reports: DataFrame, taf_bulletins: DataFrame, airports: DataFrame) -> DataFrame:
    """Brief every scheduled departure with what was known an hour before.

    That is the newest report of its origin, and the lowest ceiling and visibility
    that its destination's newest bulletin gave for an hour around arrival, from which follows
    whether an alternate is required. Corrections and bulletins that landed later don't
    count. What can't be known, such as the arrival at an unlisted airport, is NULL.
    """
    place = lambda end: airports.select(F.col("icao_id").alias(end), F.col("latitude").alias(f"{end}_lat"), F.col("longitude").alias(f"{end}_lon"))
    minutes = lambda n: F.make_dt_interval(mins=n)
    km = distance_km(F.col("icao_id_lat"), F.col("icao_id_lon"), F.col("destination_lat"), F.col("destination_lon"))
    flights = departures.select(
        "departure_id", "icao_id", "destination", "scheduled_at", (F.col("scheduled_at") - minutes(F.lit(BRIEFED_MINUTES))).alias("briefing_time")
    )
    flights = flights.join(place("icao_id"), "icao_id", "left").join(place("destination"), "destination", "left")
    flights = flights.withColumn("arrival_time", F.col("scheduled_at") + minutes(F.round(km / CRUISE_KMH * 60).cast("int")))

    asked = lambda end: flights.where(F.col(end).isNotNull()).select("departure_id", F.col(end).alias("station_id"), F.col("briefing_time").alias("time"))
    reports = bronze.observation_records(metar_reports)
    seen = newest_known(reports, "obs_time", asked("icao_id"), ("flt_cat",)).select(
        "departure_id", F.col("newest.obs_time").alias("origin_obs_time"), F.col("newest.flt_cat").alias("origin_flt_cat")
    )
    # The long period texts aren't carried along, but looked up for the bulletins that were found.
    bulletins = bronze.bulletin_records(taf_bulletins)
    version = ["station_id", "issue_time", "ingested_at", "batch_pos", "completeness", "presence"]
    texts = bulletins.groupBy(*version).agg(F.max("forecast_periods_json").alias("text"))
    texts = texts.select(*version, typed_periods(bronze.parsed_periods(F.col("text"))).alias("periods"))
    issued = newest_known(bulletins, "issue_time", asked("destination")).select("departure_id", "newest.*")
    around = flights.select("departure_id", F.col("destination").alias("station_id"), "arrival_time")
    hour = minutes(F.lit(60))
    valid = F.filter("periods", lambda p: (p["valid_from"] <= F.col("arrival_time") + hour) & (p["valid_to"] > F.col("arrival_time") - hour))
    forecast = issued.join(around, "departure_id").join(texts, version, "left").select(
        "departure_id", F.col("issue_time").alias("forecast_issue_time"), valid.alias("valid")
    )
    forecast = forecast.select(
        "departure_id", "forecast_issue_time", F.size("valid").alias("periods"),
        F.array_min("valid.ceiling_ft").alias("min_ceiling_ft"), F.array_min("valid.visibility_miles").alias("min_visibility_miles"),
    )
    low = lambda column, limit: F.coalesce(F.col(column) < limit, F.lit(False))
    alternate = low("min_ceiling_ft", ALTERNATE_CEILING_FT) | low("min_visibility_miles", ALTERNATE_VISIBILITY_MILES)
    return flights.join(seen, "departure_id", "left").join(forecast, "departure_id", "left").select(
        "departure_id", "icao_id", "destination", "briefing_time", "origin_obs_time", "origin_flt_cat", "arrival_time",
        "forecast_issue_time", "min_ceiling_ft", "min_visibility_miles",
        F.when(F.col("periods") > 0, alternate).alias("alternate_required"),
    )


# Cross-check statement (DuckDB SQL): looks through all landed rows for each departure.
DEPARTURE_BRIEFINGS_SQL = with_ctes(
    ["obs_rows", "taf_rows"],
    """
SELECT f.departure_id, f.icao_id, f.destination, f.briefing_time, o.obs_time AS origin_obs_time, o.flt_cat AS origin_flt_cat,
       f.arrival_time, t.issue_time AS forecast_issue_time, l.min_ceiling_ft, l.min_visibility_miles,
       CASE WHEN l.departure_id IS NOT NULL
            THEN coalesce(l.min_ceiling_ft < 2000, false) OR coalesce(l.min_visibility_miles < 3, false) END AS alternate_required
FROM flights f LEFT JOIN seen o USING (departure_id) LEFT JOIN issued t USING (departure_id) LEFT JOIN lowest l USING (departure_id)
""",
    [
        """flights AS (
  SELECT d.departure_id, d.icao_id, d.destination, timezone('UTC', d.scheduled_at) - INTERVAL 1 HOUR AS briefing_time,
         timezone('UTC', d.scheduled_at) + to_minutes(CAST(round(60 / 800 * 2 * 6371 * asin(sqrt(least(1,
           sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)))) AS INTEGER)) AS arrival_time
  FROM departures d LEFT JOIN airport_directory a ON a.icao_id = d.icao_id LEFT JOIN airport_directory b ON b.icao_id = d.destination
)""",
        """seen AS (
  SELECT f.departure_id, o.obs_time, o.flt_cat
  FROM flights f JOIN obs_rows o ON o.station_id = f.icao_id AND o.ingested_at <= f.briefing_time AND o.obs_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY f.departure_id ORDER BY obs_time DESC, ingested_at DESC, batch_pos DESC, completeness DESC, presence DESC) = 1
)""",
        """issued AS (
  SELECT f.departure_id, f.arrival_time, t.issue_time,
         CASE WHEN regexp_matches(forecast_periods_json, '^\\s*\\[') AND json_valid(forecast_periods_json) THEN forecast_periods_json END AS j
  FROM flights f JOIN taf_rows t ON t.station_id = f.destination AND t.ingested_at <= f.briefing_time AND t.issue_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY f.departure_id ORDER BY issue_time DESC, ingested_at DESC, batch_pos DESC, completeness DESC, presence DESC) = 1
)""",
        """lowest AS (
  SELECT departure_id, min(ceiling) AS min_ceiling_ft,
         min(CASE WHEN contains(e->>'$.visib', '+') THEN 10 ELSE try_cast(e->>'$.visib' AS DOUBLE) END) AS min_visibility_miles
  FROM (
    SELECT *, (SELECT min(try_cast(round(try_cast(c->>'$.base' AS DOUBLE)) AS INTEGER))
               FROM (SELECT unnest(CAST(e->'$.clouds' AS JSON[])) AS c) WHERE c->>'$.cover' IN ('BKN', 'OVC')) AS ceiling
    FROM (SELECT departure_id, arrival_time, unnest(CAST(j AS JSON[])) AS e FROM issued WHERE j IS NOT NULL)
  )
  WHERE timezone('UTC', to_timestamp(try_cast(e->>'$.timeFrom' AS BIGINT))) <= arrival_time + INTERVAL 1 HOUR
    AND timezone('UTC', to_timestamp(try_cast(e->>'$.timeTo' AS BIGINT))) > arrival_time - INTERVAL 1 HOUR
  GROUP BY departure_id
)""",
    ],
)
