"""Ingestion: decoding stored responses, landing raw records, and monitoring
the landed feeds (lateness, redundancy, corrections, batch audits)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions import parsing as P
from aerowx.operators.dedup import last_write_wins
from aerowx.plans.bronze import OBSERVATION_TIE_FIELDS, bronze_observations, completeness, latest_observations, presence_mask
from aerowx.plans.sqlbase import with_ctes
from aerowx.sources import schemas
from aerowx.sources.files import gathered
from aerowx.sources.layerstore import DateTable
from aerowx.sources.rawfiles import landed_date

# Lineage source name stamped on every landed record.
LINEAGE_SOURCE = "noaa_awc"
# Event-time field of each feed's records.
EVENT_TIME_FIELD = {"metar": "reportTime", "taf": "issueTime"}
# Top-level keys each feed's records are expected to carry.
EXPECTED_KEYS = {
    "metar": [
        "icaoId", "metarType", "reportTime", "receiptTime", "temp", "dewp", "wdir", "wspd",
        "wgst", "visib", "altim", "slp", "precip", "cover", "clouds", "fltCat", "wxString",
        "rawOb", "lat", "lon", "elev", "qcField",
    ],
    "taf": [
        "icaoId", "issueTime", "bulletinTime", "validTimeFrom", "validTimeTo", "rawTAF", "lat",
        "lon", "elev", "mostRecent", "fcsts",
    ],
}
UNKNOWN_STATION = "UNKNOWN"
LATE_HOURS = 3.0


# Response decoding ----------------------------------------------------------

def _body_json() -> Column:
    return F.expr("try_parse_json(body)")


def _body_array() -> Column:
    return F.expr("try_variant_get(try_parse_json(body), '$', 'array<variant>')")


REJECT_COLUMNS = ["response_id", "feed", "http_status", "reason"]


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses whose body is not a JSON array, with the reason and the body.

    ``null_body``, ``empty_body`` (empty or blank), ``not_json`` (does not
    parse), ``not_array`` (parses, but to something else). Judged by the body
    alone, whatever the HTTP status.
    """
    body = F.col("body")
    reason = (
        F.when(body.isNull(), "null_body")
        .when(body.rlike(r"^\s*$"), "empty_body")
        .when(_body_json().isNull(), "not_json")
        .when(_body_array().isNull(), "not_array")
    )
    return responses.select(
        "response_id", "feed", "http_status", reason.alias("reason"), "body"
    ).where(F.col("reason").isNotNull())


def decoded_elements(responses: DataFrame) -> DataFrame:
    """One row per object element of every body that is a JSON array.

    Columns: response_id, feed, requested_at, position (0-based index in
    the array) and ``element`` (its JSON text, payload untouched).
    """
    # Array-ness is decided on the parsed value (the same test as the
    # rejects); element texts come from the JSON reader, which re-emits each
    # element's own tokens (1012.0 and -0.0 stay as sent).
    elements = F.when(_body_array().isNotNull(), F.from_json(F.col("body"), "array<string>"))
    exploded = responses.select(
        "response_id", "feed", "requested_at",
        F.posexplode(elements).alias("position", "element"),
    )
    return exploded.select(
        "response_id", "feed", "requested_at",
        F.col("position").cast("int").alias("position"),
        "element",
    ).where(F.col("element").startswith("{"))


def with_lineage(element: Column, ingested_at: Column, feed: Column) -> Column:
    """The element's JSON text with a ``_meta`` lineage object appended."""
    meta = F.to_json(
        F.struct(
            ingested_at.alias("ingested_at"),
            feed.alias("data_type"),
            F.lit(LINEAGE_SOURCE).alias("source"),
        )
    )
    inner = F.regexp_replace(element, r"\}\s*$", "")
    sep = F.when(F.trim(inner) == "{", F.lit("")).otherwise(F.lit(","))
    return F.concat(inner, sep, F.lit('"_meta":'), meta, F.lit("}"))


def decode_responses(responses: DataFrame) -> DataFrame:
    """Records of the stored responses, stamped and keyed for landing.

    Placement falls back to ``UNKNOWN`` for a missing station and to the
    batch time for a missing or unparsable event time; the payload is
    never changed.
    """
    el = decoded_elements(responses)
    station = F.get_json_object("element", "$.icaoId")
    event_text = F.when(F.col("feed") == "metar", F.get_json_object("element", "$.reportTime")).otherwise(
        F.get_json_object("element", "$.issueTime")
    )
    event_time = F.coalesce(P.instant(event_text), F.col("requested_at"))
    return el.select(
        "response_id",
        "position",
        "feed",
        F.coalesce(station, F.lit(UNKNOWN_STATION)).alias("station_id"),
        event_time.alias("event_time"),
        F.to_date(event_time).alias("event_date"),
        F.col("requested_at").alias("ingested_at"),
        with_lineage(F.col("element"), F.col("requested_at"), F.col("feed")).alias("record"),
    )


def land_records(decoded: DataFrame, raw_root: str) -> None:
    """Append records as JSON Lines under data_type/year/month/day folders of
    their event date. Each line is the record with one more object, ``_batch``:
    the response it came in and its position there. Empty input writes no
    records."""
    batch = F.to_json(F.struct("response_id", "position"))
    folders = ("data_type", "year", "month", "day")
    lines = decoded.select(
        F.concat(F.regexp_replace("record", r"\}\s*$", ',"_batch":'), batch, F.lit("}")).alias("value"),
        F.col("feed").alias("data_type"),
        F.date_format("event_date", "yyyy").alias("year"),
        F.date_format("event_date", "MM").alias("month"),
        F.date_format("event_date", "dd").alias("day"),
    )
    gathered(lines, *folders).write.mode("append").partitionBy(*folders).text(raw_root)


def landed_rows(scanned: DataFrame) -> DataFrame:
    """Scanned raw records as rows of the landed tables, for the bronze layer.

    Of copies that landed together, the later position in its response wins,
    then the later response; both make up ``batch_pos``.
    """
    return scanned.withColumn("batch_pos", F.struct("_batch.position", "_batch.response_id"))


def restored_dates(
    feed: str, records: DataFrame, rejects: DataFrame, rows: DataFrame, time: str, airports: DataFrame
) -> DataFrame:
    """What became of a raw layer's lines, for each event date: all and broken ones,
    the bronze ``rows`` built from them, and those of stations not in ``airports``."""
    lines = records.select("source_file", F.lit(0).alias("broken")).unionByName(rejects.select("source_file", F.lit(1).alias("broken")))
    lines = lines.groupBy("source_file").agg(F.count("*").alias("lines"), F.sum("broken").alias("broken_lines"))
    lines = lines.groupBy(landed_date().alias("event_date")).agg(F.sum("lines").alias("lines"), F.sum("broken_lines").alias("broken_lines"))
    listed = airports.select(F.col("icao_id").alias("station_id"), F.lit(1).alias("listed")).distinct()
    by_station = rows.groupBy("station_id", F.to_date(time).alias("event_date")).agg(F.count("*").alias("n"))
    restored = by_station.join(listed, "station_id", "left").groupBy("event_date").agg(
        F.sum("n").alias("restored_rows"), F.sum(F.when(F.col("listed").isNull(), F.col("n"))).alias("unlisted_rows")
    )
    return lines.join(restored, "event_date", "left").select(
        F.lit(feed).alias("feed"), "event_date", "lines", "broken_lines",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("restored_rows", "unlisted_rows")),
    )


def schema_drift(responses: DataFrame) -> DataFrame:
    """Decoded records per feed lacking an expected key or carrying another one."""
    el = decoded_elements(responses)
    keys = F.json_object_keys("element")
    expected = F.when(F.col("feed") == "metar", F.array(*[F.lit(k) for k in EXPECTED_KEYS["metar"]])).when(
        F.col("feed") == "taf", F.array(*[F.lit(k) for k in EXPECTED_KEYS["taf"]])
    )
    per = el.select(
        "feed",
        F.array_except(expected, keys).alias("missing"),
        F.array_except(keys, F.coalesce(expected, F.array().cast("array<string>"))).alias("unexpected"),
    )
    missing = per.select("feed", F.explode("missing").alias("key"), F.lit("missing").alias("kind"))
    unexpected = per.select("feed", F.explode("unexpected").alias("key"), F.lit("unexpected").alias("kind"))
    return missing.unionByName(unexpected).groupBy("feed", "key", "kind").agg(
        F.count(F.lit(1)).alias("records")
    )


# Landed-table monitoring ----------------------------------------------------

def feed_rows(metar_reports: DataFrame, taf_bulletins: DataFrame) -> DataFrame:
    """Both landed tables as one frame: data_type, icaoId, event text, parsed
    event time, ingested_at."""
    m = metar_reports.select(
        F.lit("metar").alias("data_type"), "icaoId", F.col("reportTime").alias("event_text"),
        F.col("_meta.ingested_at").alias("ingested_at"),
    )
    t = taf_bulletins.select(
        F.lit("taf").alias("data_type"), "icaoId", F.col("issueTime").alias("event_text"),
        F.col("_meta.ingested_at").alias("ingested_at"),
    )
    return m.unionByName(t).withColumn("event_time", P.instant("event_text"))


def ingestion_audit(metar_reports: DataFrame, taf_bulletins: DataFrame) -> DataFrame:
    """One row per landing batch and feed: stations, records fetched, records
    landing under distinct keys, and records without usable placement keys."""
    rows = feed_rows(metar_reports, taf_bulletins)
    key = F.when(
        F.col("event_time").isNotNull(),
        F.struct(F.coalesce(F.col("icaoId"), F.lit(UNKNOWN_STATION)), F.col("event_time")),
    )
    return rows.groupBy("ingested_at", "data_type").agg(
        F.array_sort(F.collect_set("icaoId")).alias("stations"),
        F.count(F.lit(1)).alias("records_fetched"),
        F.count_distinct(key).alias("records_written"),
        F.count_if(F.col("icaoId").isNull() | F.col("event_time").isNull()).alias("records_unplaced"),
    ).select(
        "ingested_at", "data_type", "stations", F.size("stations").cast("int").alias("station_count"),
        "records_fetched", "records_written", "records_unplaced",
    )


def late_arrivals(metar_reports: DataFrame, taf_bulletins: DataFrame, late_hours: float = LATE_HOURS) -> DataFrame:
    """Records landed more than ``late_hours`` after their event time."""
    rows = feed_rows(metar_reports, taf_bulletins).where(
        F.col("icaoId").isNotNull() & F.col("event_time").isNotNull()
    )
    delay = P.hours_between("event_time", "ingested_at")
    return (
        rows.withColumn("delay", delay)
        .where(F.col("delay") > late_hours)
        .groupBy("data_type", F.col("icaoId").alias("station_id"), F.to_date("event_time").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("late_rows"), F.max("delay").alias("max_delay_hours"))
    )


def _redundancy(df: DataFrame, data_type: str, key_cols: list[str]) -> DataFrame:
    content = [c for c in df.columns if c not in ("_meta", "batch_pos")]
    dated = df.withColumns({"_t": F.col("_meta.ingested_at"), "landing_date": F.to_date("_meta.ingested_at")})
    # Repeats are first collapsed, map-side, to one row with a count; all that
    # follows works on these. However often one record is repeated, a key's
    # windows below see at most one row per version and landing time.
    distinct = dated.groupBy(*dated.columns).agg(F.count(F.lit(1)).alias("_n"))
    keyed = distinct.where(F.col(key_cols[0]).isNotNull() & F.col(key_cols[1]).isNotNull())
    groups = keyed.groupBy(*content, "_t").agg(F.sum("_n").alias("_n"))
    by_key = Window.partitionBy(*key_cols)
    # Exact content identity: versions are ranked by all content columns
    # (sorting treats NULLs as equal), within a key.
    cid = F.dense_rank().over(by_key.orderBy(*[F.col(c).asc_nulls_first() for c in content]))
    earlier = by_key.orderBy(F.unix_micros("_t")).rangeBetween(Window.unboundedPreceding, -1)
    ranked = groups.withColumn("_cid", cid)
    flagged = ranked.withColumn("_mn", F.min("_cid").over(earlier)).withColumn("_mx", F.max("_cid").over(earlier))
    changed = flagged.where(
        F.col("_mn").isNotNull() & ((F.col("_mn") != F.col("_cid")) | (F.col("_mx") != F.col("_cid")))
    ).groupBy(F.to_date("_t").alias("landing_date")).agg(F.sum("_n").alias("changed_versions"))
    first_seen = groups.groupBy(*key_cols).agg(F.to_date(F.min("_t")).alias("landing_date")).groupBy(
        "landing_date"
    ).agg(F.count(F.lit(1)).alias("keys"))
    rows = distinct.groupBy("landing_date").agg(F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("exact_repeats"))
    out = rows.join(first_seen, ["landing_date"], "left").join(changed, ["landing_date"], "left")
    return out.select(
        F.lit(data_type).alias("data_type"),
        "landing_date",
        "rows",
        F.coalesce(F.col("keys"), F.lit(0)).alias("keys"),
        "exact_repeats",
        F.coalesce(F.col("changed_versions"), F.lit(0)).cast("long").alias("changed_versions"),
    )


def delivery_redundancy(metar_reports: DataFrame, taf_bulletins: DataFrame) -> DataFrame:
    """Per feed and landing date: rows, new keys, exact repeats, and rows that
    changed an earlier landed version of their record."""
    return _redundancy(metar_reports, "metar", ["icaoId", "reportTime"]).unionByName(
        _redundancy(taf_bulletins, "taf", ["icaoId", "issueTime"])
    )


def valid_observation_rows(metar_reports: DataFrame) -> DataFrame:
    """Observation rows with a station and a parsable report time, keyed."""
    return metar_reports.select(
        "*",
        F.col("icaoId").alias("station_id"),
        P.instant("reportTime").alias("obs_time"),
        F.col("_meta.ingested_at").alias("ingested_at"),
    ).where(F.col("station_id").isNotNull() & F.col("obs_time").isNotNull())


def latest_versions(rows: DataFrame) -> DataFrame:
    """Last-write-wins over keyed observation rows."""
    ties = [completeness(OBSERVATION_TIE_FIELDS).desc(), presence_mask(OBSERVATION_TIE_FIELDS).desc()]
    return last_write_wins(rows, ["station_id", "obs_time"], [F.col("ingested_at").desc(), F.col("batch_pos").desc(), *ties])


def observation_corrections(metar_reports: DataFrame) -> DataFrame:
    """Observations delivered in more than one version (all columns except the
    lineage and batch position), with arrival times and the surviving text."""
    content = [c for c in metar_reports.columns if c not in ("_meta", "batch_pos")]
    rows = valid_observation_rows(metar_reports)
    versions = rows.groupBy("station_id", "obs_time", *content).agg(
        F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last")
    ).groupBy("station_id", "obs_time").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_ingested_at"),
        F.max("_last").alias("last_ingested_at"),
    ).where(F.col("versions") >= 2)
    final = latest_versions(rows).select(
        "station_id", "obs_time", F.col("rawOb").alias("final_raw_ob")
    )
    return versions.join(final, ["station_id", "obs_time"]).select(
        "station_id", "obs_time", "versions", "first_ingested_at", "last_ingested_at", "final_raw_ob"
    )


def observation_window(metar_reports: DataFrame, lower_exclusive: dt.datetime, upper_inclusive: dt.datetime) -> DataFrame:
    """Surviving observations with lower < obs_time <= upper (station_id,
    obs_time, ingested_at, raw_ob). The time filter applies before
    deduplication, which is exact because it tests the dedup key."""
    lo = F.lit(lower_exclusive).cast("timestamp")
    hi = F.lit(upper_inclusive).cast("timestamp")
    rows = valid_observation_rows(metar_reports).where((F.col("obs_time") > lo) & (F.col("obs_time") <= hi))
    return latest_versions(rows).select(
        "station_id", "obs_time", "ingested_at", F.col("rawOb").alias("raw_ob")
    )


def lookback_window(metar_reports: DataFrame, as_of: dt.datetime, hours: float = 2.0) -> DataFrame:
    """Deduplicated observations of the ``hours`` before ``as_of`` (lower bound open)."""
    return observation_window(metar_reports, as_of - dt.timedelta(hours=hours), as_of)


def board_as_of(metar_reports: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each station's newest observation as known at ``as_of``: only records
    landed by then count, and last-write-wins applies among them."""
    t = F.lit(as_of).cast("timestamp")
    rows = valid_observation_rows(metar_reports).where(
        (F.col("ingested_at") <= t) & (F.col("obs_time") <= t)
    )
    return latest_observations(rows.select(*metar_reports.columns)).select(
        "station_id", "obs_time", "ingested_at", "flt_cat", "raw_ob"
    )


def backfill_bronze(metar_reports: DataFrame, from_date: dt.date, to_date: dt.date, table: DateTable) -> DataFrame:
    """Rebuild the dates from ``from_date`` to ``to_date`` of a bronze
    observation table from every landed record of those dates, leave other
    dates untouched, and return the rebuilt rows as stored."""
    dates = [from_date + dt.timedelta(days=n) for n in range((to_date - from_date).days + 1)]
    rows = metar_reports.where(F.to_date(P.instant("reportTime")).between(F.lit(from_date), F.lit(to_date)))
    table.replace(bronze_observations(rows).withColumn("obs_date", F.to_date("obs_time")), dates)
    return table.read(dates)


def parse_station_list(param: str | None) -> list[str]:
    """Comma list to codes: trimmed, upper-cased, empty items dropped."""
    return [p.strip().upper() for p in (param or "").split(",") if p.strip()]


def select_stations(metar_reports: DataFrame, airports: DataFrame, stations: str | None) -> DataFrame:
    """Landed observation rows of the requested stations, repeats included.

    An empty request means every airport of the directory. Record codes are
    matched exactly, as sent.
    """
    codes = parse_station_list(stations)
    spark = metar_reports.sparkSession
    if codes:
        wanted = spark.createDataFrame([(c,) for c in codes], "code string")
    else:
        wanted = airports.select(F.col("icao_id").alias("code"))
    picked = metar_reports.join(F.broadcast(wanted.distinct()) if codes else wanted.distinct(),
                                F.col("icaoId") == F.col("code"), "left_semi")
    return picked.select(
        "icaoId", "reportTime", "rawOb", F.col("_meta.ingested_at").alias("ingested_at"), "batch_pos"
    )


# Cross-check statements (DuckDB SQL) of what these jobs return.
def _lww_order(columns: list[str]) -> str:
    filled = " + ".join(f"({c} IS NOT NULL)::INT" for c in columns)
    present = " || ".join(f"CASE WHEN {c} IS NULL THEN '0' ELSE '1' END" for c in columns)
    return f"ingested_at DESC, batch_pos DESC, {filled} DESC, {present} DESC"


RESPONSE_REJECTS_SQL = r"""
SELECT * FROM (
  SELECT response_id, feed, http_status,
         CASE WHEN body IS NULL THEN 'null_body'
              WHEN regexp_matches(body, '^\s*$') THEN 'empty_body'
              WHEN NOT json_valid(body) THEN 'not_json'
              WHEN json_type(body) <> 'ARRAY' THEN 'not_array' END AS reason
  FROM feed_responses
) WHERE reason IS NOT NULL
"""

LAND_RAW_FEEDS_SQL = with_ctes(
    ["decoded"],
    """
SELECT response_id, position, feed,
       coalesce(json_extract_string(e, '$.icaoId'), 'UNKNOWN') AS station_id,
       coalesce(timezone('UTC', try_cast(json_extract_string(e, CASE WHEN feed = 'metar' THEN '$.reportTime'
                                                                     ELSE '$.issueTime' END) AS TIMESTAMPTZ)),
                timezone('UTC', requested_at)) AS event_time,
       CAST(coalesce(timezone('UTC', try_cast(json_extract_string(e, CASE WHEN feed = 'metar' THEN '$.reportTime'
                                                                          ELSE '$.issueTime' END) AS TIMESTAMPTZ)),
                     timezone('UTC', requested_at)) AS DATE) AS event_date,
       timezone('UTC', requested_at) AS ingested_at,
       CAST(json_merge_patch(e, json_object('_meta', json_object(
              'ingested_at', strftime(timezone('UTC', requested_at), '%Y-%m-%dT%H:%M:%S.%gZ'),
              'data_type', feed, 'source', 'noaa_awc'))) AS VARCHAR) AS record
FROM decoded
""",
)

CHECK_SCHEMA_DRIFT_SQL = with_ctes(
    ["decoded"],
    "\n".join(
        [
            "SELECT feed, key, kind, CAST(count(*) AS BIGINT) AS records FROM (",
            "  SELECT feed, unnest(list_filter(expected, lambda k: NOT list_contains(ks, k))) AS key,",
            "         'missing' AS kind FROM keyed",
            "  UNION ALL",
            "  SELECT feed, unnest(list_filter(ks, lambda k: NOT list_contains(expected, k))), 'unexpected'",
            "  FROM keyed",
            ") GROUP BY 1, 2, 3",
        ]
    ),
    extra=[
        "keyed AS (SELECT feed, json_keys(e) AS ks, CASE feed WHEN 'metar' THEN "
        + "[" + ", ".join(f"'{k}'" for k in EXPECTED_KEYS["metar"]) + "]"
        + " WHEN 'taf' THEN "
        + "[" + ", ".join(f"'{k}'" for k in EXPECTED_KEYS["taf"]) + "]"
        + " ELSE []::VARCHAR[] END AS expected FROM decoded)"
    ],
)

SELECT_STATIONS_SQL = """
SELECT icaoId, reportTime, rawOb, timezone('UTC', _meta.ingested_at) AS ingested_at, batch_pos
FROM metar_reports WHERE icaoId IN ('QXHB', 'QAAB', 'QAAC')
"""

LOOKBACK_WINDOW_SQL = with_ctes(
    ["valid_obs"],
    f"""
SELECT station_id, obs_time, ingested_at, rawOb AS raw_ob
FROM valid_obs, (SELECT max(timezone('UTC', try_cast(reportTime AS TIMESTAMPTZ))) AS as_of FROM metar_reports) a
WHERE obs_time > a.as_of - INTERVAL 2 HOUR AND obs_time <= a.as_of
QUALIFY row_number() OVER (PARTITION BY station_id, obs_time ORDER BY {_lww_order(['rawOb'])}) = 1
""",
)

BACKFILL_WINDOW_SQL = with_ctes(
    ["valid_obs"],
    f"""
SELECT station_id, obs_time, ingested_at, rawOb AS raw_ob
FROM valid_obs,
     (SELECT min(CAST(timezone('UTC', try_cast(reportTime AS TIMESTAMPTZ)) AS DATE)) AS d0 FROM metar_reports) a
WHERE CAST(obs_time AS DATE) BETWEEN a.d0 AND a.d0 + 2
QUALIFY row_number() OVER (PARTITION BY station_id, obs_time ORDER BY {_lww_order(['rawOb'])}) = 1
""",
)

INGESTION_AUDIT_SQL = with_ctes(
    ["feed_rows"],
    """
SELECT ingested_at, data_type,
       coalesce(list_sort(list_distinct(list(icaoId) FILTER (WHERE icaoId IS NOT NULL))), []) AS stations,
       CAST(len(coalesce(list_distinct(list(icaoId) FILTER (WHERE icaoId IS NOT NULL)), [])) AS INTEGER)
         AS station_count,
       CAST(count(*) AS BIGINT) AS records_fetched,
       CAST(count(DISTINCT coalesce(icaoId, 'UNKNOWN') || '|' || CAST(event_time AS VARCHAR))
              FILTER (WHERE event_time IS NOT NULL) AS BIGINT) AS records_written,
       CAST(count(*) FILTER (WHERE icaoId IS NULL OR event_time IS NULL) AS BIGINT) AS records_unplaced
FROM feed_rows GROUP BY 1, 2
""",
)

LATE_ARRIVALS_SQL = with_ctes(
    ["feed_rows"],
    """
SELECT data_type, icaoId AS station_id, CAST(event_time AS DATE) AS event_date,
       CAST(count(*) AS BIGINT) AS late_rows, max(delay) AS max_delay_hours
FROM (SELECT *, (epoch_us(ingested_at) - epoch_us(event_time)) / 3600000000.0 AS delay
      FROM feed_rows WHERE icaoId IS NOT NULL AND event_time IS NOT NULL)
WHERE delay > 3
GROUP BY 1, 2, 3
""",
)


def _redundancy_sql(table: str, data_type: str, time_key: str, content: list[str]) -> str:
    differs = " OR ".join(f"b.{c} IS DISTINCT FROM a.{c}" for c in content)
    return f"""
SELECT '{data_type}' AS data_type, r.landing_date, r.rows, coalesce(k.keys, 0) AS keys,
       r.rows - d.distinct_rows AS exact_repeats, coalesce(c.changed, 0) AS changed_versions
FROM (SELECT CAST(timezone('UTC', _meta.ingested_at) AS DATE) AS landing_date, CAST(count(*) AS BIGINT) AS rows
      FROM {table} GROUP BY 1) r
JOIN (SELECT landing_date, CAST(count(*) AS BIGINT) AS distinct_rows
      FROM (SELECT DISTINCT *, CAST(timezone('UTC', _meta.ingested_at) AS DATE) AS landing_date FROM {table})
      GROUP BY 1) d USING (landing_date)
LEFT JOIN (SELECT landing_date, CAST(count(*) AS BIGINT) AS keys
           FROM (SELECT CAST(min(timezone('UTC', _meta.ingested_at)) AS DATE) AS landing_date
                 FROM {table} WHERE icaoId IS NOT NULL AND {time_key} IS NOT NULL GROUP BY icaoId, {time_key})
           GROUP BY 1) k USING (landing_date)
LEFT JOIN (SELECT CAST(timezone('UTC', a._meta.ingested_at) AS DATE) AS landing_date, CAST(count(*) AS BIGINT) AS changed
           FROM {table} a
           WHERE a.icaoId IS NOT NULL AND a.{time_key} IS NOT NULL
             AND EXISTS (SELECT 1 FROM {table} b
                         WHERE b.icaoId = a.icaoId AND b.{time_key} = a.{time_key}
                           AND b._meta.ingested_at < a._meta.ingested_at AND ({differs}))
           GROUP BY 1) c USING (landing_date)
"""


DELIVERY_REDUNDANCY_SQL = (
    _redundancy_sql(
        "metar_reports", "metar", "reportTime",
        [f.name for f in schemas.METAR_REPORTS.fields if f.name not in ("_meta", "batch_pos")],
    )
    + "UNION ALL"
    + _redundancy_sql(
        "taf_bulletins", "taf", "issueTime",
        [f.name for f in schemas.TAF_BULLETINS.fields if f.name not in ("_meta", "batch_pos")],
    )
)

_METAR_CONTENT = [f.name for f in schemas.METAR_REPORTS.fields if f.name not in ("_meta", "batch_pos")]

OBSERVATION_CORRECTIONS_SQL = with_ctes(
    ["valid_obs"],
    f"""
SELECT v.station_id, v.obs_time, v.versions, v.first_ingested_at, v.last_ingested_at, f.raw_ob AS final_raw_ob
FROM (SELECT station_id, obs_time, CAST(count(*) AS BIGINT) AS versions, min(fi) AS first_ingested_at,
             max(la) AS last_ingested_at
      FROM (SELECT station_id, obs_time, {', '.join(_METAR_CONTENT)}, min(ingested_at) AS fi, max(ingested_at) AS la
            FROM valid_obs GROUP BY ALL)
      GROUP BY 1, 2 HAVING count(*) >= 2) v
JOIN (SELECT station_id, obs_time, rawOb AS raw_ob FROM valid_obs
      QUALIFY row_number() OVER (PARTITION BY station_id, obs_time ORDER BY {_lww_order(_METAR_CONTENT)}) = 1) f
  USING (station_id, obs_time)
""",
)

CONDITIONS_AS_OF_SQL = with_ctes(
    ["valid_obs"],
    f"""
SELECT station_id, obs_time, ingested_at, fltCat AS flt_cat, rawOb AS raw_ob
FROM (
  SELECT v.* FROM valid_obs v,
       (SELECT date_trunc('second', make_timestamp(CAST((epoch_us(min(timezone('UTC', _meta.ingested_at)))
                                                         + epoch_us(max(timezone('UTC', _meta.ingested_at)))) / 2
                                                        AS BIGINT))) AS as_of
        FROM metar_reports) a
  WHERE v.ingested_at <= a.as_of AND v.obs_time <= a.as_of
  QUALIFY row_number() OVER (PARTITION BY station_id, obs_time ORDER BY {_lww_order(['fltCat', 'rawOb'])}) = 1
)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY obs_time DESC) = 1
""",
)
