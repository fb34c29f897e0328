"""Explicit schemas of the landed tables and of the raw JSON records.

Passing a schema saves an inference pass and turns a key that is missing
from every file into a NULL column instead of an analysis error.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CLOUD_LAYER = _s(("cover", StringType()), ("base", IntegerType()))

LINEAGE = _s(
    ("ingested_at", TimestampType()),
    ("data_type", StringType()),
    ("source", StringType()),
)

# metar_reports: one row per landed observation record, feed field names.
METAR_REPORTS = _s(
    ("icaoId", StringType()),
    ("metarType", StringType()),
    ("reportTime", StringType()),
    ("receiptTime", StringType()),
    ("temp", DoubleType()),
    ("dewp", DoubleType()),
    ("wdir", StringType()),
    ("wspd", IntegerType()),
    ("wgst", IntegerType()),
    ("visib", StringType()),
    ("altim", DoubleType()),
    ("slp", DoubleType()),
    ("precip", DoubleType()),
    ("cover", StringType()),
    ("clouds", ArrayType(CLOUD_LAYER)),
    ("fltCat", StringType()),
    ("wxString", StringType()),
    ("rawOb", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("elev", IntegerType()),
    ("qcField", IntegerType()),
    ("_meta", LINEAGE),
    ("batch_pos", IntegerType()),
)

# taf_bulletins: one row per landed forecast bulletin; fcsts is JSON text.
TAF_BULLETINS = _s(
    ("icaoId", StringType()),
    ("issueTime", StringType()),
    ("bulletinTime", StringType()),
    ("validTimeFrom", LongType()),
    ("validTimeTo", LongType()),
    ("rawTAF", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("elev", IntegerType()),
    ("mostRecent", IntegerType()),
    ("fcsts", StringType()),
    ("_meta", LINEAGE),
    ("batch_pos", IntegerType()),
)

AIRPORT_DIRECTORY = _s(
    ("icao_id", StringType()),
    ("iata_id", StringType()),
    ("airport_name", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("country", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("elevation_ft", IntegerType()),
    ("timezone", StringType()),
    ("climate_notes", StringType()),
)

FEED_RESPONSES = _s(
    ("response_id", LongType()),
    ("feed", StringType()),
    ("requested_at", TimestampType()),
    ("station_param", StringType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

RUNWAYS = _s(
    ("runway_id", LongType()),
    ("icao_id", StringType()),
    ("runway_end", StringType()),
    ("heading_deg", IntegerType()),
    ("length_ft", IntegerType()),
    ("surface", StringType()),
)

DEPARTURES = _s(
    ("departure_id", LongType()),
    ("icao_id", StringType()),
    ("flight", StringType()),
    ("destination", StringType()),
    ("scheduled_at", TimestampType()),
    ("departed_at", TimestampType()),
)

# One element of a bulletin's period array. Scalars that the feed sends as
# either numbers or text (wdir "VRB", visib "6+") are read as text: a JSON
# number read into a string field keeps its literal text.
FORECAST_PERIOD = _s(
    ("timeFrom", LongType()),
    ("timeTo", LongType()),
    ("fcstChange", StringType()),
    ("probability", StringType()),
    ("wdir", StringType()),
    ("wspd", StringType()),
    ("wgst", StringType()),
    ("visib", StringType()),
    ("wxString", StringType()),
    ("clouds", ArrayType(_s(("cover", StringType()), ("base", StringType())))),
)

FORECAST_PERIODS = ArrayType(FORECAST_PERIOD)

# Raw JSON record layouts, as decoded from response bodies or landed files.
# Every scalar is text so one odd value cannot spoil a record; typing happens
# in the bronze layer.
RAW_BATCH = _s(("response_id", LongType()), ("position", IntegerType()))

RAW_METAR_RECORD = _s(
    ("icaoId", StringType()),
    ("metarType", StringType()),
    ("reportTime", StringType()),
    ("receiptTime", StringType()),
    ("temp", StringType()),
    ("dewp", StringType()),
    ("wdir", StringType()),
    ("wspd", StringType()),
    ("wgst", StringType()),
    ("visib", StringType()),
    ("altim", StringType()),
    ("slp", StringType()),
    ("precip", StringType()),
    ("cover", StringType()),
    ("clouds", ArrayType(_s(("cover", StringType()), ("base", StringType())))),
    ("fltCat", StringType()),
    ("wxString", StringType()),
    ("rawOb", StringType()),
    ("lat", StringType()),
    ("lon", StringType()),
    ("elev", StringType()),
    ("qcField", StringType()),
    ("_meta", LINEAGE),
    ("_batch", RAW_BATCH),
)

RAW_TAF_RECORD = _s(
    ("icaoId", StringType()),
    ("issueTime", StringType()),
    ("bulletinTime", StringType()),
    ("validTimeFrom", StringType()),
    ("validTimeTo", StringType()),
    ("rawTAF", StringType()),
    ("lat", StringType()),
    ("lon", StringType()),
    ("elev", StringType()),
    ("mostRecent", StringType()),
    ("fcsts", StringType()),
    ("_meta", LINEAGE),
    ("_batch", RAW_BATCH),
)
