"""Hourly operational risk per airport, and the hours its level changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions import ladders as L
from aerowx.operators.sequences import running_sums, with_neighbours
from aerowx.plans.sqlbase import with_ctes

# Weights of the hourly composite, in percent: visibility, ceiling, wind and
# forecast distrust (100 - confidence).
HOURLY_WEIGHTS = (25, 25, 30, 20)
# Confidence when a station has no verified pair before the hour.
DEFAULT_CONFIDENCE = 50


def hourly_worst(enriched: DataFrame) -> DataFrame:
    """Worst values per station and clock hour of observations."""
    return enriched.groupBy(
        "station_id", F.date_trunc("hour", F.col("obs_time")).alias("score_hour")
    ).agg(
        F.min("visibility_miles").alias("min_visibility"),
        F.min("ceiling_ft").alias("min_ceiling"),
        F.max("max_wind_kt").alias("max_wind"),
    )


def hourly_risk(enriched: DataFrame, pairs: DataFrame) -> DataFrame:
    """Risk per station and hour from the hour's worst visibility, ceiling and
    wind, and the wind hit rate of pairs observed before the hour.

    Pairs are reduced to hits and flags per (station, hour) first; those
    rows and the scored hours form one per-station series ordered by
    (hour, scored-hour-first), whose cumulative sums give each scored hour
    exactly the pairs observed before it. The cumulative sums run per
    (station, day) chunk and are stitched across days, so no task holds a
    station's whole history.
    """
    hours = hourly_worst(enriched)
    verified = pairs.where(F.col("wind_speed_accurate").isNotNull())
    pair_hours = verified.groupBy(
        "station_id", F.date_trunc("hour", F.col("actual_obs_time")).alias("score_hour")
    ).agg(
        F.sum("wind_speed_accurate").cast("long").alias("hits"),
        F.count(F.lit(1)).alias("flags"),
    )
    series = hours.select(
        "station_id", "score_hour", "min_visibility", "min_ceiling", "max_wind",
        F.lit(0).alias("_kind"), F.lit(0).cast("long").alias("hits"), F.lit(0).cast("long").alias("flags"),
    ).unionByName(
        pair_hours.select(
            "station_id", "score_hour",
            F.lit(None).cast("double").alias("min_visibility"),
            F.lit(None).cast("int").alias("min_ceiling"),
            F.lit(None).cast("int").alias("max_wind"),
            F.lit(1).alias("_kind"), "hits", "flags",
        )
    )
    order = F.unix_micros(F.col("score_hour")) * 2 + F.col("_kind")
    summed = running_sums(
        series,
        ["station_id"],
        order,
        {"hits_before": F.col("hits"), "flags_before": F.col("flags")},
        F.to_date("score_hour"),
    ).where(F.col("_kind") == 0)
    hits, flags = F.col("hits_before"), F.col("flags_before")
    confidence = F.when(flags > 0, F.floor((hits * 200 + flags) / (flags * 2))).otherwise(
        DEFAULT_CONFIDENCE
    ).cast("int")
    vis = L.visibility_score("min_visibility")
    ceil = L.ceiling_score("min_ceiling")
    wind = L.wind_score("max_wind")
    wv, wc, ww, wf = HOURLY_WEIGHTS
    composite = F.floor(
        (vis * wv + ceil * wc + wind * ww + (F.lit(100) - confidence) * wf + 50) / F.lit(100)
    ).cast("int")
    return summed.select(
        "station_id",
        "score_hour",
        vis.alias("visibility_score"),
        ceil.alias("ceiling_score"),
        wind.alias("wind_score"),
        confidence.alias("forecast_confidence_score"),
        composite.alias("composite_risk_score"),
        L.risk_level(composite).alias("risk_level"),
    )


def risk_level_changes(hourly: DataFrame) -> DataFrame:
    """Hours at which a station's risk level differs from its previous scored hour."""
    nb = with_neighbours(
        hourly.select("station_id", "score_hour", "risk_level", "composite_risk_score"),
        ["station_id"],
        "score_hour",
        ["risk_level"],
    )
    return nb.where(
        F.col("prev_score_hour").isNotNull() & (F.col("prev_risk_level") != F.col("risk_level"))
    ).select(
        "station_id",
        "score_hour",
        F.col("prev_score_hour").alias("previous_hour"),
        F.col("prev_risk_level").alias("previous_level"),
        "risk_level",
        "composite_risk_score",
    )


# Cross-check statements (DuckDB SQL) of what these jobs return.
HOURLY_RISK_CTE = r"""
hourly_risk AS (
  SELECT station_id, score_hour, visibility_score, ceiling_score, wind_score,
         forecast_confidence_score,
         CAST((25 * visibility_score + 25 * ceiling_score + 30 * wind_score
               + 20 * (100 - forecast_confidence_score) + 50) // 100 AS INTEGER) AS composite_risk_score
  FROM (
    SELECT h.station_id, h.score_hour,
           CASE WHEN h.v IS NULL THEN 0 WHEN h.v >= 7 THEN 0 WHEN h.v >= 5 THEN 25 WHEN h.v >= 3 THEN 50
                WHEN h.v >= 1 THEN 75 ELSE 100 END AS visibility_score,
           CASE WHEN h.c IS NULL THEN 0 WHEN h.c >= 3000 THEN 0 WHEN h.c >= 1000 THEN 25
                WHEN h.c >= 500 THEN 50 WHEN h.c >= 200 THEN 75 ELSE 100 END AS ceiling_score,
           CAST(least(100, coalesce(h.w, 0) * 3) AS INTEGER) AS wind_score,
           CAST(CASE WHEN coalesce(f.flags, 0) = 0 THEN 50
                     ELSE (200 * f.hits + f.flags) // (2 * f.flags) END AS INTEGER) AS forecast_confidence_score
    FROM (SELECT station_id, date_trunc('hour', obs_time) AS score_hour, min(visibility_miles) AS v,
                 min(ceiling_ft) AS c, max(max_wind_kt) AS w
          FROM silver_obs GROUP BY 1, 2) h
    LEFT JOIN LATERAL (
      SELECT sum(wind_speed_accurate) AS hits, count(*) AS flags FROM pairs p
      WHERE p.station_id = h.station_id AND p.actual_obs_time < h.score_hour
        AND p.wind_speed_accurate IS NOT NULL
    ) f ON true
  )
)"""

HOURLY_RISK_SQL = with_ctes(
    ["pairs"],
    """
SELECT *, CASE WHEN composite_risk_score < 20 THEN 'LOW' WHEN composite_risk_score < 40 THEN 'MODERATE'
               WHEN composite_risk_score < 70 THEN 'HIGH' ELSE 'SEVERE' END AS risk_level
FROM hourly_risk
""",
    extra=[HOURLY_RISK_CTE],
)

RISK_LEVEL_CHANGES_SQL = with_ctes(
    ["pairs"],
    """
SELECT station_id, score_hour, previous_hour, previous_level, risk_level, composite_risk_score
FROM (
  SELECT *, lag(score_hour) OVER w AS previous_hour, lag(risk_level) OVER w AS previous_level
  FROM (SELECT *, CASE WHEN composite_risk_score < 20 THEN 'LOW'
                       WHEN composite_risk_score < 40 THEN 'MODERATE'
                       WHEN composite_risk_score < 70 THEN 'HIGH' ELSE 'SEVERE' END AS risk_level
        FROM hourly_risk)
  WINDOW w AS (PARTITION BY station_id ORDER BY score_hour)
)
WHERE previous_hour IS NOT NULL AND previous_level <> risk_level
""",
    extra=[HOURLY_RISK_CTE],
)
