"""Hazards: flags, cloud ceilings, forecast categories, hourly conditions and
episodes of low visibility or high wind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.functions import ladders as L
from aerowx.functions import parsing as P
from aerowx.operators.intervals import in_buckets, time_span
from aerowx.operators.sequences import detect_runs
from aerowx.plans import silver
from aerowx.plans.sqlbase import EPISODE_ROWS, LOWVIS_EPISODES, WIND_EPISODES, with_ctes

# Observations further apart than this never belong to one episode.
EPISODE_MAX_GAP_HOURS = 3.0
CEILING_COVERS = ("BKN", "OVC")


def hazard_flags(enriched: DataFrame) -> DataFrame:
    """Low-visibility (< 3 mi) and high-wind (>= 25 kt or gust >= 35 kt) flags
    per observation; a NULL input makes its comparison false."""
    return enriched.select(
        "metar_id",
        "station_id",
        "obs_time",
        L.is_low_visibility("visibility_miles").alias("is_low_visibility"),
        L.is_high_wind("wind_speed_kt", "wind_gust_kt").alias("is_high_wind"),
    )


def lowest_ceiling_of(clouds: Column | str) -> Column:
    """Smallest base among BKN/OVC layers, whatever the list order; NULL if none."""
    c = F.col(clouds) if isinstance(clouds, str) else clouds
    bases = F.transform(
        F.filter(c, lambda layer: layer["cover"].isin(*CEILING_COVERS) & P.rounded_int(layer["base"]).isNotNull()),
        lambda layer: P.rounded_int(layer["base"]),
    )
    return F.array_min(bases)


def layer_count(clouds: Column | str) -> Column:
    c = F.col(clouds) if isinstance(clouds, str) else clouds
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c)).cast("int")


def lowest_ceiling(observations: DataFrame, periods: DataFrame) -> DataFrame:
    """Ceilings of observations (surviving bronze rows with ``clouds``) and of
    forecast periods (silver period rows with their ``period`` struct)."""
    obs = observations.select(
        F.lit("observation").alias("source"),
        silver.metar_id().alias("id"),
        lowest_ceiling_of("clouds").alias("lowest_ceiling_ft"),
        layer_count("clouds").alias("layers"),
    )
    per = periods.select(
        F.lit("period").alias("source"),
        F.col("taf_period_id").alias("id"),
        lowest_ceiling_of(F.col("period.clouds")).alias("lowest_ceiling_ft"),
        layer_count(F.col("period.clouds")).alias("layers"),
    )
    return obs.unionByName(per)


def flight_category_from(ceiling: Column | str, visibility: Column | str) -> Column:
    """LIFR < 500 ft or < 1 mi; IFR < 1000 or < 3; MVFR <= 3000 or <= 5; else VFR.

    A NULL operand makes its comparison false; NULL when both are NULL.
    """
    c = F.col(ceiling) if isinstance(ceiling, str) else ceiling
    v = F.col(visibility) if isinstance(visibility, str) else visibility
    return (
        F.when(c.isNull() & v.isNull(), F.lit(None).cast("string"))
        .when((c < 500) | (v < 1), "LIFR")
        .when((c < 1000) | (v < 3), "IFR")
        .when((c <= 3000) | (v <= 5), "MVFR")
        .otherwise("VFR")
    )


def with_forecast_category(period_details: DataFrame) -> DataFrame:
    """Silver period rows plus ``forecast_ceiling_ft`` and ``forecast_flt_cat``."""
    ceiling = lowest_ceiling_of(F.col("period.clouds"))
    return period_details.withColumn("forecast_ceiling_ft", ceiling).withColumn(
        "forecast_flt_cat", flight_category_from("forecast_ceiling_ft", "forecast_visibility_miles")
    )


def forecast_flight_category(period_details: DataFrame) -> DataFrame:
    return with_forecast_category(period_details).select(
        "taf_period_id", "forecast_ceiling_ft", "forecast_visibility_miles", "forecast_flt_cat"
    )


def categorized_pairs(
    period_details: DataFrame, enriched: DataFrame, report_times: DataFrame | None = None
) -> DataFrame:
    """Verification pairs carrying the period's forecast flight category."""
    periods = with_forecast_category(period_details)
    return silver.verification_pairs(
        periods, enriched, extra_period_columns=["forecast_flt_cat"], report_times=report_times
    )


def category_matched(forecast: str = "forecast_flt_cat", actual: str = "actual_flt_cat") -> Column:
    """Equal categories (case-sensitive); NULL when either side is NULL."""
    return F.when(F.col(forecast).isNull() | F.col(actual).isNull(), F.lit(None).cast("boolean")).otherwise(
        F.col(forecast) == F.col(actual)
    )


def category_match(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "forecast_actual_id", "forecast_flt_cat", "actual_flt_cat", category_matched().alias("category_matched")
    )


def category_confusion(pairs: DataFrame) -> DataFrame:
    """Pairs counted by (station, forecast category, observed category)."""
    return pairs.groupBy("station_id", "forecast_flt_cat", "actual_flt_cat").agg(
        F.count(F.lit(1)).alias("pairs")
    )


def worst_category() -> Column:
    """Aggregate: flight category of the worst ranked row (rank > 0), else NULL."""
    ranked = F.col("flt_cat_rank") > 0
    return F.max_by(F.when(ranked, F.col("flt_cat")), F.when(ranked, F.col("flt_cat_rank")))


def hourly_conditions(enriched: DataFrame) -> DataFrame:
    """One row per station and clock hour with observations.

    A hash aggregation with map-side combine; a busy station's hour is a
    handful of rows, so the (station, hour) key never concentrates work.
    """
    hour = F.date_trunc("hour", F.col("obs_time")).alias("observation_hour")
    return enriched.groupBy("station_id", hour).agg(
        F.count(F.lit(1)).alias("observations"),
        worst_category().alias("flight_category"),
        F.avg("visibility_miles").alias("avg_visibility_miles"),
        F.avg("wind_speed_kt").alias("avg_wind_speed_kt"),
        F.max("wind_gust_kt").alias("max_wind_gust_kt"),
        F.round(F.avg("ceiling_ft")).cast("int").alias("avg_ceiling_ft"),
        F.bool_or(L.is_low_category("flt_cat")).alias("is_low_visibility_hour"),
        F.bool_or(L.is_high_wind("wind_speed_kt", "wind_gust_kt")).alias("is_high_wind_hour"),
    )


def _episodes(enriched: DataFrame, flag: Column, kind: str, aggregates: list[Column]) -> DataFrame:
    obs = enriched.select(
        "station_id", "obs_time", "visibility_miles", "flt_cat", "wind_speed_kt", "wind_gust_kt",
        flag.alias("_flag"),
    )
    runs = detect_runs(obs, ["station_id"], "obs_time", "_flag", EPISODE_MAX_GAP_HOURS, aggregates)
    return runs.withColumn(
        "event_id", F.concat(F.col("station_id"), F.lit(f"_{kind}_"), P.key_time("event_start"))
    ).withColumn("duration_hours", P.hours_between("event_start", "event_end"))


def low_visibility_events(enriched: DataFrame) -> DataFrame:
    """Episodes of IFR or LIFR observations per station."""
    runs = _episodes(
        enriched,
        L.is_low_category("flt_cat"),
        "LOWVIS",
        [
            F.min("visibility_miles").alias("min_visibility_miles"),
            F.when(F.bool_or(F.col("flt_cat") == "LIFR"), "LIFR").otherwise("IFR").alias("min_flight_category"),
        ],
    )
    return runs.select(
        "event_id", "station_id", "event_start", "event_end", "duration_hours", "last_flagged_time",
        "observations", "min_visibility_miles", "min_flight_category",
    )


def wind_disruption_windows(enriched: DataFrame) -> DataFrame:
    """Episodes of high wind per station."""
    runs = _episodes(
        enriched,
        L.is_high_wind("wind_speed_kt", "wind_gust_kt"),
        "WIND",
        [
            F.max("wind_speed_kt").alias("peak_wind_speed_kt"),
            F.max("wind_gust_kt").alias("peak_gust_kt"),
        ],
    )
    return runs.select(
        "event_id", "station_id", "event_start", "event_end", "duration_hours", "last_flagged_time",
        "observations", "peak_wind_speed_kt", "peak_gust_kt",
    )


def all_episodes(low_visibility: DataFrame, wind: DataFrame) -> DataFrame:
    """Both episode kinds in one frame with a ``kind`` column."""
    cols = ["event_id", "station_id", "event_start", "event_end", "duration_hours", "last_flagged_time"]
    return low_visibility.select(*cols, F.lit("LOWVIS").alias("kind")).unionByName(
        wind.select(*cols, F.lit("WIND").alias("kind"))
    )


def event_was_forecast(
    episodes: DataFrame, period_details: DataFrame, report_times: DataFrame | None = None
) -> DataFrame:
    """Whether a period issued by an episode's start overlapped it with the
    episode's hazard forecast.

    Overlap of [event_start, last_flagged_time] with [valid_from, valid_to)
    is found by an equi-join on (station, kind, time bucket) of both sides
    exploded over the buckets they touch, then the exact test; matches are
    reduced to distinct episode ids and joined back as a flag. Buckets outside
    the span of ``report_times`` (by default, the episodes' own) hold nothing.
    """
    span = time_span(
        episodes.select(F.explode(F.array("event_start", "last_flagged_time"))) if report_times is None else report_times
    )
    per = with_forecast_category(period_details)
    predicted = per.select(
        "station_id", "issue_time", "period_valid_from", "period_valid_to",
        F.explode(
            F.array(
                F.when(F.col("forecast_flt_cat").isin(*L.LOW_CATEGORIES), F.lit("LOWVIS")),
                F.when(
                    L.is_high_wind("forecast_wind_speed_kt", "forecast_wind_gust_kt"), F.lit("WIND")
                ),
            )
        ).alias("kind"),
    ).where(
        F.col("kind").isNotNull()
        & F.col("period_valid_from").isNotNull()
        & F.col("period_valid_to").isNotNull()
    )
    # Any episode passing the test holds a point between the two bounds
    # (for a reversed period the whole span between them), so exploding
    # over that span finds every candidate.
    begins, ends = F.unix_micros("period_valid_from"), F.unix_micros("period_valid_to") - F.lit(1)
    pb = in_buckets(predicted, F.least(begins, ends), F.greatest(begins, ends), span)
    ev = episodes.select("event_id", "station_id", "kind", "event_start", "last_flagged_time")
    eb = in_buckets(ev, F.unix_micros("event_start"), F.unix_micros("last_flagged_time"), span)
    hits = (
        eb.join(pb, ["station_id", "kind", "_bucket"])
        .where(
            (F.col("issue_time") <= F.col("event_start"))
            & (F.col("period_valid_from") <= F.col("last_flagged_time"))
            & (F.col("period_valid_to") > F.col("event_start"))
        )
        .select("event_id")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    return (
        episodes.select("event_id", "kind", "station_id", "event_start")
        .join(hits, ["event_id"], "left")
        .select(
            "event_id", "kind", "station_id", "event_start",
            F.coalesce(F.col("_hit"), F.lit(False)).alias("was_forecast"),
        )
    )


def monthly_episode_summary(episodes: DataFrame) -> DataFrame:
    """Episodes per station, kind and month of their start."""
    return episodes.groupBy(
        "station_id", "kind", F.trunc("event_start", "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_if(F.col("event_end").isNull()).alias("open_episodes"),
        F.coalesce(F.sum("duration_hours"), F.lit(0.0)).alias("total_hours"),
        F.max("duration_hours").alias("longest_hours"),
    )


# Cross-check statements (DuckDB SQL) of what the hazard analyses return.
HAZARD_FLAGS_SQL = with_ctes(
    ["silver_obs"],
    """
SELECT metar_id, station_id, obs_time,
       coalesce(visibility_miles < 3, false) AS is_low_visibility,
       coalesce(wind_speed_kt >= 25, false) OR coalesce(wind_gust_kt >= 35, false) AS is_high_wind
FROM silver_obs
""",
)

LOWEST_CEILING_SQL = with_ctes(
    ["obs_survivors", "period_cats"],
    """
SELECT 'observation' AS source, station_id || '_' || strftime(obs_time, '%Y%m%dT%H%M%S') AS id,
       list_min(list_transform(list_filter(clouds, lambda x: x.cover IN ('BKN', 'OVC') AND x.base IS NOT NULL),
                               lambda x: x.base)) AS lowest_ceiling_ft,
       CAST(coalesce(len(clouds), 0) AS INTEGER) AS layers
FROM obs_survivors
UNION ALL
SELECT 'period', taf_period_id, forecast_ceiling_ft,
       CAST(coalesce(json_array_length(e, '$.clouds'), 0) AS INTEGER)
FROM period_cats
""",
)

FORECAST_FLIGHT_CATEGORY_SQL = with_ctes(
    ["period_cats"],
    "SELECT taf_period_id, forecast_ceiling_ft, forecast_visibility_miles, forecast_flt_cat FROM period_cats",
)

CATEGORY_MATCH_SQL = with_ctes(
    ["pairs_cat"],
    "SELECT forecast_actual_id, forecast_flt_cat, actual_flt_cat, category_matched FROM pairs_cat",
)

CATEGORY_CONFUSION_SQL = with_ctes(
    ["pairs_cat"],
    """
SELECT station_id, forecast_flt_cat, actual_flt_cat, CAST(count(*) AS BIGINT) AS pairs
FROM pairs_cat GROUP BY ALL
""",
)

HOURLY_CONDITIONS_SQL = with_ctes(
    ["silver_obs"],
    """
SELECT station_id, date_trunc('hour', obs_time) AS observation_hour,
       CAST(count(*) AS BIGINT) AS observations,
       arg_max(flt_cat, flt_cat_rank) FILTER (WHERE flt_cat_rank > 0) AS flight_category,
       avg(visibility_miles) AS avg_visibility_miles,
       avg(wind_speed_kt) AS avg_wind_speed_kt,
       max(wind_gust_kt) AS max_wind_gust_kt,
       CAST(round(avg(ceiling_ft)) AS INTEGER) AS avg_ceiling_ft,
       bool_or(coalesce(flt_cat IN ('IFR', 'LIFR'), false)) AS is_low_visibility_hour,
       bool_or(coalesce(wind_speed_kt >= 25, false) OR coalesce(wind_gust_kt >= 35, false))
         AS is_high_wind_hour
FROM silver_obs
GROUP BY station_id, date_trunc('hour', obs_time)
""",
)

LOW_VISIBILITY_EVENTS_SQL = with_ctes(
    ["silver_obs"],
    """
SELECT station_id || '_LOWVIS_' || strftime(event_start, '%Y%m%dT%H%M%S') AS event_id, station_id,
       event_start, event_end,
       (epoch_us(event_end) - epoch_us(event_start)) / 3600000000.0 AS duration_hours,
       last_flagged_time, observations, min_visibility_miles, min_flight_category
FROM lv_episodes
""",
    extra=LOWVIS_EPISODES,
)

WIND_DISRUPTION_WINDOWS_SQL = with_ctes(
    ["silver_obs"],
    """
SELECT station_id || '_WIND_' || strftime(event_start, '%Y%m%dT%H%M%S') AS event_id, station_id,
       event_start, event_end,
       (epoch_us(event_end) - epoch_us(event_start)) / 3600000000.0 AS duration_hours,
       last_flagged_time, observations, peak_wind_speed_kt, peak_gust_kt
FROM wd_episodes
""",
    extra=WIND_EPISODES,
)

EVENT_WAS_FORECAST_SQL = with_ctes(
    ["silver_obs", "period_cats"],
    """
SELECT ep.event_id, ep.kind, ep.station_id, ep.event_start,
       EXISTS (
         SELECT 1 FROM period_cats p
         WHERE p.station_id = ep.station_id AND p.issue_time <= ep.event_start
           AND p.period_valid_from <= ep.last_flagged_time AND p.period_valid_to > ep.event_start
           AND CASE WHEN ep.kind = 'LOWVIS' THEN coalesce(p.forecast_flt_cat IN ('IFR', 'LIFR'), false)
                    ELSE coalesce(p.forecast_wind_speed_kt >= 25, false)
                         OR coalesce(p.forecast_wind_gust_kt >= 35, false) END
       ) AS was_forecast
FROM episodes ep
""",
    extra=LOWVIS_EPISODES + WIND_EPISODES + [EPISODE_ROWS],
)

MONTHLY_EPISODE_SUMMARY_SQL = with_ctes(
    ["silver_obs"],
    """
SELECT station_id, kind, CAST(date_trunc('month', event_start) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS episodes,
       CAST(count(*) FILTER (WHERE event_end IS NULL) AS BIGINT) AS open_episodes,
       coalesce(sum(duration_hours), 0.0) AS total_hours,
       max(duration_hours) AS longest_hours
FROM episodes GROUP BY ALL
""",
    extra=LOWVIS_EPISODES + WIND_EPISODES + [EPISODE_ROWS],
)
