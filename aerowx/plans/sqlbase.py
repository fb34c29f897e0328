"""Shared DuckDB SQL building blocks for the cross-check statements.

Each report module states what it returns as a DuckDB SQL constant over
the landed tables (``metar_reports``, ``taf_bulletins``,
``airport_directory``, ``feed_responses``), written independently of the
Spark code and used by the tests as a cross-check. These common table
expressions define the bronze and silver layers once; ``with_ctes`` joins
the ones a statement needs in dependency order.
"""

from __future__ import annotations

CTES: dict[str, str] = {}

CTES["obs_rows"] = r"""
obs_rows AS (
  SELECT icaoId AS station_id, metarType AS metar_type,
         timezone('UTC', try_cast(reportTime AS TIMESTAMPTZ)) AS obs_time,
         timezone('UTC', _meta.ingested_at) AS ingested_at,
         temp AS temp_c, dewp AS dewpoint_c,
         try_cast(round(try_cast(wdir AS DOUBLE)) AS INTEGER) AS wind_dir_deg,
         wspd AS wind_speed_kt, wgst AS wind_gust_kt,
         CASE WHEN visib = '10+' THEN 10.0 ELSE try_cast(visib AS DOUBLE) END AS visibility_miles,
         altim AS altimeter_hpa, slp AS sea_level_pressure_hpa, precip AS precip_in,
         cover AS sky_cover, clouds[1].base AS ceiling_ft, fltCat AS flt_cat,
         wxString AS wx_string, rawOb AS raw_ob, lat AS latitude, lon AS longitude,
         elev AS elevation_ft, clouds, batch_pos,
         (metarType IS NOT NULL)::INT + (temp IS NOT NULL)::INT + (wdir IS NOT NULL)::INT + (wspd IS NOT NULL)::INT + (visib IS NOT NULL)::INT + (altim IS NOT NULL)::INT + (cover IS NOT NULL)::INT + (fltCat IS NOT NULL)::INT + (lat IS NOT NULL)::INT + (elev IS NOT NULL)::INT AS completeness,
         ((metarType IS NOT NULL)::INT)::VARCHAR || ((temp IS NOT NULL)::INT)::VARCHAR || ((wdir IS NOT NULL)::INT)::VARCHAR || ((wspd IS NOT NULL)::INT)::VARCHAR || ((visib IS NOT NULL)::INT)::VARCHAR || ((altim IS NOT NULL)::INT)::VARCHAR || ((cover IS NOT NULL)::INT)::VARCHAR || ((fltCat IS NOT NULL)::INT)::VARCHAR || ((lat IS NOT NULL)::INT)::VARCHAR || ((elev IS NOT NULL)::INT)::VARCHAR AS presence
  FROM metar_reports
)"""

CTES["obs_survivors"] = r"""
obs_survivors AS (
  SELECT * FROM obs_rows
  WHERE station_id IS NOT NULL AND obs_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, obs_time
                             ORDER BY ingested_at DESC, batch_pos DESC, completeness DESC,
                                      presence DESC) = 1
)"""

CTES["bronze_obs"] = r"""
bronze_obs AS (
  SELECT station_id, metar_type, obs_time, ingested_at, temp_c, dewpoint_c, wind_dir_deg,
         wind_speed_kt, wind_gust_kt, visibility_miles, altimeter_hpa, sea_level_pressure_hpa,
         precip_in, sky_cover, ceiling_ft, flt_cat, wx_string, raw_ob, latitude, longitude,
         elevation_ft
  FROM obs_survivors
)"""

CTES["silver_obs"] = r"""
silver_obs AS (
  SELECT o.station_id || '_' || strftime(o.obs_time, '%Y%m%dT%H%M%S') AS metar_id,
         o.station_id, o.metar_type, o.obs_time, o.ingested_at,
         a.airport_name, a.city, a.state, a.timezone, a.latitude, a.longitude, a.elevation_ft,
         o.temp_c, o.dewpoint_c, round((o.temp_c - o.dewpoint_c) * 10) / 10 AS temp_dewpoint_spread_c,
         o.wind_dir_deg, o.wind_speed_kt, o.wind_gust_kt,
         coalesce(o.wind_gust_kt, o.wind_speed_kt) AS max_wind_kt,
         CASE WHEN o.wind_speed_kt IS NULL THEN 'UNKNOWN' WHEN o.wind_speed_kt = 0 THEN 'CALM'
              WHEN o.wind_speed_kt <= 10 THEN 'LIGHT' WHEN o.wind_speed_kt <= 20 THEN 'MODERATE'
              WHEN o.wind_speed_kt <= 33 THEN 'STRONG' ELSE 'GALE' END AS wind_category,
         o.visibility_miles,
         CASE WHEN o.visibility_miles IS NULL THEN 'UNKNOWN' WHEN o.visibility_miles >= 7 THEN 'CLEAR'
              WHEN o.visibility_miles >= 5 THEN 'GOOD' WHEN o.visibility_miles >= 3 THEN 'MODERATE'
              WHEN o.visibility_miles >= 1 THEN 'POOR' ELSE 'VERY_POOR' END AS visibility_category,
         o.ceiling_ft,
         CASE WHEN o.ceiling_ft IS NULL THEN 'UNKNOWN' WHEN o.ceiling_ft >= 3000 THEN 'HIGH'
              WHEN o.ceiling_ft >= 1000 THEN 'SCATTERED' WHEN o.ceiling_ft >= 500 THEN 'BROKEN'
              WHEN o.ceiling_ft >= 200 THEN 'LOW' ELSE 'VERY_LOW' END AS ceiling_category,
         o.flt_cat,
         CASE o.flt_cat WHEN 'VFR' THEN 1 WHEN 'MVFR' THEN 2 WHEN 'IFR' THEN 3 WHEN 'LIFR' THEN 4
              ELSE 0 END AS flt_cat_rank,
         o.altimeter_hpa, o.sea_level_pressure_hpa, o.precip_in, o.wx_string, o.sky_cover, o.raw_ob
  FROM bronze_obs o LEFT JOIN airport_directory a ON a.icao_id = o.station_id
)"""

CTES["taf_rows"] = r"""
taf_rows AS (
  SELECT icaoId AS station_id,
         timezone('UTC', try_cast(issueTime AS TIMESTAMPTZ)) AS issue_time,
         timezone('UTC', try_cast(bulletinTime AS TIMESTAMPTZ)) AS bulletin_time,
         timezone('UTC', _meta.ingested_at) AS ingested_at,
         validTimeFrom AS valid_from_epoch, validTimeTo AS valid_to_epoch,
         fcsts AS forecast_periods_json, rawTAF AS raw_taf, lat AS latitude, lon AS longitude,
         elev AS elevation_ft, mostRecent AS is_most_recent, batch_pos,
         (validTimeTo IS NOT NULL)::INT + (lat IS NOT NULL)::INT + (elev IS NOT NULL)::INT + (mostRecent IS NOT NULL)::INT AS completeness,
         ((validTimeTo IS NOT NULL)::INT)::VARCHAR || ((lat IS NOT NULL)::INT)::VARCHAR || ((elev IS NOT NULL)::INT)::VARCHAR || ((mostRecent IS NOT NULL)::INT)::VARCHAR AS presence
  FROM taf_bulletins
)"""

CTES["taf_survivors"] = r"""
taf_survivors AS (
  SELECT *,
         CASE WHEN regexp_matches(forecast_periods_json, '^\s*\[')
                   AND json_valid(forecast_periods_json)
              THEN forecast_periods_json END AS periods_json
  FROM taf_rows
  WHERE station_id IS NOT NULL AND issue_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, issue_time
                             ORDER BY ingested_at DESC, batch_pos DESC, completeness DESC,
                                      presence DESC) = 1
)"""

CTES["period_elems"] = r"""
period_elems AS (
  SELECT t.*, pos, json_extract(t.periods_json, '$[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(periods_json) AS BIGINT))) AS pos
        FROM taf_survivors WHERE periods_json IS NOT NULL) t
)"""

CTES["periods_typed"] = r"""
periods_typed AS (
  SELECT p.*,
         row_number() OVER (PARTITION BY station_id, issue_time
                            ORDER BY try_cast(json_extract_string(e, '$.timeFrom') AS BIGINT) ASC NULLS LAST,
                                     pos) AS period_sequence,
         try_cast(json_extract_string(e, '$.timeFrom') AS BIGINT) AS time_from,
         try_cast(json_extract_string(e, '$.timeTo') AS BIGINT) AS time_to,
         json_extract_string(e, '$.fcstChange') AS forecast_change_type,
         try_cast(round(try_cast(json_extract_string(e, '$.wdir') AS DOUBLE)) AS INTEGER) AS forecast_wind_dir_deg,
         try_cast(round(try_cast(json_extract_string(e, '$.wspd') AS DOUBLE)) AS INTEGER) AS forecast_wind_speed_kt,
         try_cast(round(try_cast(json_extract_string(e, '$.wgst') AS DOUBLE)) AS INTEGER) AS forecast_wind_gust_kt,
         json_extract_string(e, '$.visib') AS forecast_visibility_raw
  FROM period_elems p
)"""

CTES["silver_periods"] = r"""
silver_periods AS (
  SELECT p.station_id || '_' || strftime(p.issue_time, '%Y%m%dT%H%M%S') || '_p'
           || printf('%02d', p.period_sequence) AS taf_period_id,
         p.station_id, p.issue_time, p.bulletin_time, p.ingested_at,
         CAST(p.period_sequence AS BIGINT) AS period_sequence, p.is_most_recent,
         a.airport_name, a.city, a.state, a.timezone,
         timezone('UTC', to_timestamp(p.time_from)) AS period_valid_from,
         timezone('UTC', to_timestamp(p.time_to)) AS period_valid_to,
         p.forecast_change_type, p.forecast_wind_dir_deg, p.forecast_wind_speed_kt,
         p.forecast_wind_gust_kt, p.forecast_visibility_raw,
         CASE WHEN contains(p.forecast_visibility_raw, '+') THEN 10.0
              ELSE try_cast(p.forecast_visibility_raw AS DOUBLE) END AS forecast_visibility_miles,
         timezone('UTC', to_timestamp(p.valid_from_epoch)) AS taf_valid_from,
         timezone('UTC', to_timestamp(p.valid_to_epoch)) AS taf_valid_to,
         p.raw_taf, p.e
  FROM periods_typed p LEFT JOIN airport_directory a ON a.icao_id = p.station_id
)"""

CTES["pairs"] = r"""
pairs AS (
  SELECT p.taf_period_id || '_' || o.metar_id AS forecast_actual_id,
         p.station_id, p.city, p.state, p.airport_name, p.issue_time AS taf_issue_time,
         p.period_sequence, p.forecast_change_type, p.period_valid_from, p.period_valid_to,
         p.forecast_wind_speed_kt, p.forecast_wind_gust_kt, p.forecast_wind_dir_deg,
         p.forecast_visibility_miles, o.obs_time AS actual_obs_time,
         o.wind_speed_kt AS actual_wind_speed_kt, o.wind_gust_kt AS actual_wind_gust_kt,
         o.wind_dir_deg AS actual_wind_dir_deg, o.visibility_miles AS actual_visibility_miles,
         o.flt_cat AS actual_flt_cat, o.flt_cat_rank AS actual_flt_cat_rank,
         o.ceiling_ft AS actual_ceiling_ft,
         abs(p.forecast_wind_speed_kt - o.wind_speed_kt) AS wind_speed_error_kt,
         CASE WHEN abs(p.forecast_wind_speed_kt - o.wind_speed_kt) <= 5 THEN 1
              WHEN p.forecast_wind_speed_kt IS NOT NULL AND o.wind_speed_kt IS NOT NULL THEN 0
              END AS wind_speed_accurate,
         round(abs(p.forecast_visibility_miles - o.visibility_miles), 6) AS visibility_error_miles,
         CASE WHEN round(abs(p.forecast_visibility_miles - o.visibility_miles), 6) <= 1.0 THEN 1
              WHEN p.forecast_visibility_miles IS NOT NULL AND o.visibility_miles IS NOT NULL THEN 0
              END AS visibility_accurate,
         CAST((epoch(date_trunc('hour', p.period_valid_from))
               - epoch(date_trunc('hour', p.issue_time))) // 3600 AS BIGINT) AS forecast_lead_hours,
         p.taf_period_id AS _taf_period_id, o.metar_id AS _metar_id
  FROM silver_periods p
  JOIN silver_obs o
    ON o.station_id = p.station_id
   AND o.obs_time >= p.period_valid_from AND o.obs_time < p.period_valid_to
)"""

CTES["conditions"] = r"""
conditions AS (
  SELECT station_id, airport_name, city, state, timezone, obs_time, flt_cat, flt_cat_rank,
         temp_c, dewpoint_c, temp_dewpoint_spread_c, wind_dir_deg, wind_speed_kt, wind_gust_kt,
         max_wind_kt, wind_category, visibility_miles, visibility_category, ceiling_ft,
         ceiling_category, wx_string, sky_cover, altimeter_hpa, sea_level_pressure_hpa, precip_in,
         latitude, longitude, elevation_ft, ingested_at
  FROM silver_obs
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY obs_time DESC, ingested_at DESC) = 1
)"""

CTES["accuracy"] = r"""
accuracy AS (
  SELECT station_id, city, state, airport_name,
         CAST(count(*) AS BIGINT) AS total_verifications,
         CAST(count(wind_speed_accurate) AS BIGINT) AS wind_verifications,
         CAST(count(visibility_accurate) AS BIGINT) AS visibility_verifications,
         round(avg(wind_speed_accurate) * 1000) / 1000 AS wind_accuracy_rate,
         round(avg(visibility_accurate) * 1000) / 1000 AS visibility_accuracy_rate,
         round(avg(wind_speed_error_kt) * 10) / 10 AS avg_wind_error_kt,
         round(avg(visibility_error_miles) * 100) / 100 AS avg_visibility_error_miles,
         round(avg(CASE WHEN forecast_lead_hours <= 6 THEN wind_speed_accurate END) * 1000) / 1000
           AS wind_accuracy_0_6h,
         round(avg(CASE WHEN forecast_lead_hours BETWEEN 7 AND 12 THEN wind_speed_accurate END) * 1000) / 1000
           AS wind_accuracy_7_12h,
         round(avg(CASE WHEN forecast_lead_hours > 12 THEN wind_speed_accurate END) * 1000) / 1000
           AS wind_accuracy_12h_plus,
         min(wind_speed_error_kt) AS min_wind_error_kt, max(wind_speed_error_kt) AS max_wind_error_kt,
         min(taf_issue_time) AS earliest_taf, max(actual_obs_time) AS latest_observation
  FROM pairs
  GROUP BY station_id, city, state, airport_name
)"""

CTES["period_cats"] = r"""
period_cats AS (
  SELECT *,
         CASE WHEN forecast_ceiling_ft IS NULL AND forecast_visibility_miles IS NULL THEN NULL
              WHEN forecast_ceiling_ft < 500 OR forecast_visibility_miles < 1 THEN 'LIFR'
              WHEN forecast_ceiling_ft < 1000 OR forecast_visibility_miles < 3 THEN 'IFR'
              WHEN forecast_ceiling_ft <= 3000 OR forecast_visibility_miles <= 5 THEN 'MVFR'
              ELSE 'VFR' END AS forecast_flt_cat
  FROM (
    SELECT *,
           list_min(list_transform(
             list_filter(json_transform(json_extract(e, '$.clouds'), '[{"cover":"VARCHAR","base":"VARCHAR"}]'),
                         lambda x: x.cover IN ('BKN', 'OVC')
                              AND try_cast(round(try_cast(x.base AS DOUBLE)) AS INTEGER) IS NOT NULL),
             lambda x: try_cast(round(try_cast(x.base AS DOUBLE)) AS INTEGER))) AS forecast_ceiling_ft
    FROM silver_periods
  )
)"""

CTES["pairs_cat"] = r"""
pairs_cat AS (
  SELECT pr.*, pc.forecast_flt_cat,
         CASE WHEN pc.forecast_flt_cat IS NULL OR pr.actual_flt_cat IS NULL THEN NULL
              ELSE pc.forecast_flt_cat = pr.actual_flt_cat END AS category_matched
  FROM pairs pr JOIN period_cats pc ON pc.taf_period_id = pr._taf_period_id
)"""


def episode_ctes(prefix: str, flag: str, aggregates: str) -> list[str]:
    """CTEs ``<prefix>_episodes``: runs of rows of ``silver_obs`` where ``flag``
    holds, per station in time order, split by unflagged rows or gaps over 3
    hours; ``aggregates`` are extra aggregate columns over the run's rows."""
    gap = "10800000000"
    return [
        f"""{prefix}_nb AS (
  SELECT *, lag(obs_time) OVER w AS pt, lag(f) OVER w AS pf,
         lead(obs_time) OVER w AS nt, lead(f) OVER w AS nf
  FROM (SELECT *, coalesce({flag}, false) AS f FROM silver_obs)
  WINDOW w AS (PARTITION BY station_id ORDER BY obs_time)
)""",
        f"""{prefix}_runs AS (
  SELECT *, sum(CASE WHEN pt IS NULL OR NOT pf OR epoch_us(obs_time) - epoch_us(pt) > {gap} THEN 1 ELSE 0 END)
              OVER (PARTITION BY station_id ORDER BY obs_time ROWS UNBOUNDED PRECEDING) AS grp,
         nt IS NULL OR NOT nf OR epoch_us(nt) - epoch_us(obs_time) > {gap} AS is_last
  FROM {prefix}_nb WHERE f
)""",
        f"""{prefix}_episodes AS (
  SELECT station_id, min(obs_time) AS event_start,
         max(CASE WHEN is_last THEN CASE WHEN nt IS NULL THEN NULL
                                         WHEN NOT nf AND epoch_us(nt) - epoch_us(obs_time) <= {gap} THEN nt
                                         ELSE obs_time END END) AS event_end,
         max(obs_time) AS last_flagged_time, CAST(count(*) AS BIGINT) AS observations,
         {aggregates}
  FROM {prefix}_runs GROUP BY station_id, grp
)""",
    ]


LOWVIS_EPISODES = episode_ctes(
    "lv",
    "flt_cat IN ('IFR', 'LIFR')",
    "min(visibility_miles) AS min_visibility_miles, "
    "CASE WHEN bool_or(flt_cat = 'LIFR') THEN 'LIFR' ELSE 'IFR' END AS min_flight_category",
)

WIND_EPISODES = episode_ctes(
    "wd",
    "coalesce(wind_speed_kt >= 25, false) OR coalesce(wind_gust_kt >= 35, false)",
    "max(wind_speed_kt) AS peak_wind_speed_kt, max(wind_gust_kt) AS peak_gust_kt",
)

EPISODE_ROWS = r"""
episodes AS (
  SELECT station_id || '_LOWVIS_' || strftime(event_start, '%Y%m%dT%H%M%S') AS event_id, 'LOWVIS' AS kind,
         station_id, event_start, event_end, last_flagged_time,
         (epoch_us(event_end) - epoch_us(event_start)) / 3600000000.0 AS duration_hours
  FROM lv_episodes
  UNION ALL
  SELECT station_id || '_WIND_' || strftime(event_start, '%Y%m%dT%H%M%S'), 'WIND',
         station_id, event_start, event_end, last_flagged_time,
         (epoch_us(event_end) - epoch_us(event_start)) / 3600000000.0
  FROM wd_episodes
)"""


CTES["bronze_taf"] = r"""
bronze_taf AS (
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
)"""

CTES["feed_rows"] = r"""
feed_rows AS (
  SELECT 'metar' AS data_type, icaoId, timezone('UTC', _meta.ingested_at) AS ingested_at,
         timezone('UTC', try_cast(reportTime AS TIMESTAMPTZ)) AS event_time
  FROM metar_reports
  UNION ALL
  SELECT 'taf', icaoId, timezone('UTC', _meta.ingested_at),
         timezone('UTC', try_cast(issueTime AS TIMESTAMPTZ))
  FROM taf_bulletins
)"""

CTES["valid_obs"] = r"""
valid_obs AS (
  SELECT *, icaoId AS station_id, timezone('UTC', try_cast(reportTime AS TIMESTAMPTZ)) AS obs_time,
         timezone('UTC', _meta.ingested_at) AS ingested_at
  FROM metar_reports
  WHERE icaoId IS NOT NULL AND try_cast(reportTime AS TIMESTAMPTZ) IS NOT NULL
)"""

CTES["decoded"] = r"""
decoded AS (
  SELECT response_id, CAST(pos AS INTEGER) AS position, feed, requested_at,
         json_extract(body, '$[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos
        FROM feed_responses
        WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY')
  WHERE json_type(json_extract(body, '$[' || pos || ']')) = 'OBJECT'
)"""

# Dependencies of each CTE, so a statement names only what it reads.
DEPENDS = {
    "obs_rows": [],
    "obs_survivors": ["obs_rows"],
    "bronze_obs": ["obs_survivors"],
    "silver_obs": ["bronze_obs"],
    "taf_rows": [],
    "taf_survivors": ["taf_rows"],
    "period_elems": ["taf_survivors"],
    "periods_typed": ["period_elems"],
    "silver_periods": ["periods_typed"],
    "pairs": ["silver_periods", "silver_obs"],
    "conditions": ["silver_obs"],
    "accuracy": ["pairs"],
    "period_cats": ["silver_periods"],
    "pairs_cat": ["pairs", "period_cats"],
    "bronze_taf": ["taf_survivors"],
    "feed_rows": [],
    "valid_obs": [],
    "decoded": [],
}


def with_ctes(needed: list[str], body: str, extra: list[str] = ()) -> str:
    """``WITH`` the named CTEs (and their dependencies) followed by ``body``.

    ``extra`` are additional CTE definitions (text) appended after the
    shared ones, in order.
    """
    order: list[str] = []

    def visit(name: str) -> None:
        for dep in DEPENDS[name]:
            visit(dep)
        if name not in order:
            order.append(name)

    for n in needed:
        visit(n)
    parts = [CTES[n].strip() for n in order] + [e.strip() for e in extra]
    if not parts:
        return body.strip() + "\n"
    return "WITH " + ",\n".join(parts) + "\n" + body.strip() + "\n"
