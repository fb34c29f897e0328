"""Bronze layer: typed, validated, deduplicated feed records.

Rows need a station and an event time that parses as an ISO-8601 instant;
others are rejected. Records are landed repeatedly (overlapping polls, late
refetches, corrections), so per (station, event time) the copy landed last,
then the later position in its batch, survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions import parsing as P
from aerowx.operators.dedup import last_write_wins
from aerowx.plans.sqlbase import with_ctes
from aerowx.sources import schemas

BRONZE_OBSERVATION_COLUMNS = [
    "station_id", "metar_type", "obs_time", "ingested_at", "temp_c", "dewpoint_c",
    "wind_dir_deg", "wind_speed_kt", "wind_gust_kt", "visibility_miles", "altimeter_hpa",
    "sea_level_pressure_hpa", "precip_in", "sky_cover", "ceiling_ft", "flt_cat",
    "wx_string", "raw_ob", "latitude", "longitude", "elevation_ft",
]

BRONZE_FORECAST_COLUMNS = [
    "station_id", "issue_time", "bulletin_time", "ingested_at", "valid_from_epoch",
    "valid_to_epoch", "init_wind_dir_deg", "init_wind_speed_kt", "init_wind_gust_kt",
    "init_visibility", "forecast_periods_json", "raw_taf", "latitude", "longitude",
    "elevation_ft", "is_most_recent",
]

# Copies of a record that also share their landing time and batch position are
# told apart by which of these fields they have. The list is fixed and has no
# long fields, so that every query reads few columns and picks the same copy.
OBSERVATION_TIE_FIELDS = ["metarType", "temp", "wdir", "wspd", "visib", "altim", "cover", "fltCat", "lat", "elev"]
BULLETIN_TIE_FIELDS = ["validTimeTo", "lat", "elev", "mostRecent"]


def completeness(columns: list[str]):
    """Number of non-NULL fields among ``columns`` of a raw record.

    Built as one SQL expression: a single parse instead of one call per
    column operation.
    """
    return F.expr(" + ".join(f"CAST(`{c}` IS NOT NULL AS INT)" for c in columns))


def presence_mask(columns: list[str]):
    """Which of ``columns`` are present, as text of 1s and 0s in field order.

    Among equally complete copies the one with earlier fields present sorts
    first (descending), so the surviving copy never depends on row order.
    """
    return F.expr("concat(" + ", ".join(f"IF(`{c}` IS NULL, '0', '1')" for c in columns) + ")")


def newest_first() -> list:
    """Order of landed copies of one record: latest landing, then later
    position in the batch; copies equal on both keep the more complete one."""
    return [
        F.col("ingested_at").desc(),
        F.col("batch_pos").desc(),
        F.col("completeness").desc(),
        F.col("presence").desc(),
    ]


def observation_records(metar_reports: DataFrame) -> DataFrame:
    """Every observation record with a usable key, typed, repeats kept.

    Carries ``batch_pos``, ``completeness``, ``presence`` and the ``clouds`` list besides
    the bronze columns, for deduplication and the cloud-layer analyses.
    """
    return metar_reports.select(
        F.col("icaoId").alias("station_id"),
        F.col("metarType").alias("metar_type"),
        P.instant("reportTime").alias("obs_time"),
        F.col("_meta.ingested_at").alias("ingested_at"),
        P.as_double("temp").alias("temp_c"),
        P.as_double("dewp").alias("dewpoint_c"),
        P.rounded_int("wdir").alias("wind_dir_deg"),
        P.rounded_int("wspd").alias("wind_speed_kt"),
        P.rounded_int("wgst").alias("wind_gust_kt"),
        P.observed_visibility("visib").alias("visibility_miles"),
        P.as_double("altim").alias("altimeter_hpa"),
        P.as_double("slp").alias("sea_level_pressure_hpa"),
        P.as_double("precip").alias("precip_in"),
        F.col("cover").alias("sky_cover"),
        F.get(F.col("clouds"), 0)["base"].try_cast("int").alias("ceiling_ft"),
        F.col("fltCat").alias("flt_cat"),
        F.col("wxString").alias("wx_string"),
        F.col("rawOb").alias("raw_ob"),
        P.as_double("lat").alias("latitude"),
        P.as_double("lon").alias("longitude"),
        P.rounded_int("elev").alias("elevation_ft"),
        F.col("clouds"),
        F.col("batch_pos"),
        completeness(OBSERVATION_TIE_FIELDS).alias("completeness"),
        presence_mask(OBSERVATION_TIE_FIELDS).alias("presence"),
    ).where(F.col("station_id").isNotNull() & F.col("obs_time").isNotNull())


def surviving_observations(metar_reports: DataFrame) -> DataFrame:
    """One record per (station, report time): the last landed copy, typed."""
    return last_write_wins(observation_records(metar_reports), ["station_id", "obs_time"], newest_first())


def latest_observations(metar_reports: DataFrame) -> DataFrame:
    """Each station's newest surviving record, with the bronze columns.

    One aggregate: the greatest (report time, landing time, batch position,
    completeness, presence) is the last landed copy of the newest report. It
    combines map-side, so one row per station and task is shuffled, not the
    history.
    """
    order = F.struct("obs_time", "ingested_at", "batch_pos", "completeness", "presence")
    record = F.struct(*BRONZE_OBSERVATION_COLUMNS)
    latest = observation_records(metar_reports).groupBy("station_id").agg(F.max_by(record, order).alias("record"))
    return latest.select("record.*")


def bronze_observations(metar_reports: DataFrame) -> DataFrame:
    """The bronze observation table: one row per station and report time."""
    return surviving_observations(metar_reports).select(*BRONZE_OBSERVATION_COLUMNS)


def parsed_periods(fcsts) -> object:
    """The bulletin's period array, or NULL unless the text is a JSON array."""
    return F.when(P.is_json_array_text(fcsts), F.from_json(fcsts, schemas.FORECAST_PERIODS))


def bulletin_records(taf_bulletins: DataFrame) -> DataFrame:
    """Every bulletin with a usable key, typed, with its parsed period array."""
    return taf_bulletins.select(
        F.col("icaoId").alias("station_id"),
        P.instant("issueTime").alias("issue_time"),
        P.instant("bulletinTime").alias("bulletin_time"),
        F.col("_meta.ingested_at").alias("ingested_at"),
        F.col("validTimeFrom").try_cast("long").alias("valid_from_epoch"),
        F.col("validTimeTo").try_cast("long").alias("valid_to_epoch"),
        F.col("fcsts").alias("forecast_periods_json"),
        F.col("rawTAF").alias("raw_taf"),
        P.as_double("lat").alias("latitude"),
        P.as_double("lon").alias("longitude"),
        P.rounded_int("elev").alias("elevation_ft"),
        F.col("mostRecent").try_cast("int").alias("is_most_recent"),
        F.col("batch_pos"),
        completeness(BULLETIN_TIE_FIELDS).alias("completeness"),
        presence_mask(BULLETIN_TIE_FIELDS).alias("presence"),
    ).where(F.col("station_id").isNotNull() & F.col("issue_time").isNotNull())


def surviving_bulletins(taf_bulletins: DataFrame) -> DataFrame:
    """One bulletin per (station, issue time), with a ``periods`` array column."""
    kept = last_write_wins(bulletin_records(taf_bulletins), ["station_id", "issue_time"], newest_first())
    return kept.withColumn("periods", parsed_periods(F.col("forecast_periods_json")))


def forecast_table(survivors: DataFrame) -> DataFrame:
    """Bronze forecast columns of surviving bulletins (one per station and
    issue time, with their period JSON).

    ``init_*`` describe the first element of the period array in array
    order (not necessarily the earliest period).
    """
    b = survivors.withColumn("periods", parsed_periods(F.col("forecast_periods_json")))
    first = F.get(F.col("periods"), 0)
    return b.select(
        "station_id", "issue_time", "bulletin_time", "ingested_at", "valid_from_epoch",
        "valid_to_epoch",
        P.rounded_int(first["wdir"]).alias("init_wind_dir_deg"),
        P.rounded_int(first["wspd"]).alias("init_wind_speed_kt"),
        P.rounded_int(first["wgst"]).alias("init_wind_gust_kt"),
        first["visib"].alias("init_visibility"),
        "forecast_periods_json", "raw_taf", "latitude", "longitude", "elevation_ft",
        "is_most_recent",
    )


def bronze_forecasts(taf_bulletins: DataFrame) -> DataFrame:
    """The bronze forecast table: one row per station and issue time."""
    return forecast_table(surviving_bulletins(taf_bulletins).drop("periods"))


# Cross-check statements (DuckDB SQL) of what the bronze tables hold.
BRONZE_OBSERVATIONS_SQL = with_ctes(["bronze_obs"], "SELECT * FROM bronze_obs")

BRONZE_FORECASTS_SQL = with_ctes(
    ["taf_survivors"],
    r"""
SELECT station_id, issue_time, bulletin_time, ingested_at, valid_from_epoch, valid_to_epoch,
       try_cast(round(try_cast(json_extract_string(periods_json, '$[0].wdir') AS DOUBLE)) AS INTEGER)
         AS init_wind_dir_deg,
       try_cast(round(try_cast(json_extract_string(periods_json, '$[0].wspd') AS DOUBLE)) AS INTEGER)
         AS init_wind_speed_kt,
       try_cast(round(try_cast(json_extract_string(periods_json, '$[0].wgst') AS DOUBLE)) AS INTEGER)
         AS init_wind_gust_kt,
       json_extract_string(periods_json, '$[0].visib') AS init_visibility,
       forecast_periods_json, raw_taf, latitude, longitude, elevation_ft, is_most_recent
FROM taf_survivors
""",
)
