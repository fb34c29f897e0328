"""Gold layer: current conditions, forecast accuracy and operational risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions import ladders as L
from aerowx.operators.dedup import latest_per_group
from aerowx.plans.sqlbase import with_ctes

AIRPORT_CONDITION_COLUMNS = [
    "station_id", "airport_name", "city", "state", "timezone", "obs_time", "flt_cat",
    "flt_cat_rank", "temp_c", "dewpoint_c", "temp_dewpoint_spread_c", "wind_dir_deg",
    "wind_speed_kt", "wind_gust_kt", "max_wind_kt", "wind_category", "visibility_miles",
    "visibility_category", "ceiling_ft", "ceiling_category", "wx_string", "sky_cover",
    "altimeter_hpa", "sea_level_pressure_hpa", "precip_in", "latitude", "longitude",
    "elevation_ft", "ingested_at",
]

FORECAST_ACCURACY_COLUMNS = [
    "station_id", "city", "state", "airport_name", "total_verifications",
    "wind_verifications", "visibility_verifications", "wind_accuracy_rate",
    "visibility_accuracy_rate", "avg_wind_error_kt", "avg_visibility_error_miles",
    "wind_accuracy_0_6h", "wind_accuracy_7_12h", "wind_accuracy_12h_plus",
    "min_wind_error_kt", "max_wind_error_kt", "earliest_taf", "latest_observation",
]

AIRPORT_RISK_COLUMNS = [
    "station_id", "airport_name", "city", "state", "obs_time", "flt_cat", "flt_cat_rank",
    "wind_speed_kt", "wind_gust_kt", "max_wind_kt", "wind_category", "visibility_miles",
    "visibility_category", "ceiling_ft", "ceiling_category", "wx_string",
    "conditions_score", "wind_score", "forecast_penalty", "wind_accuracy_rate",
    "avg_wind_error_kt", "total_verifications", "composite_risk_score", "risk_level",
]


def latest_conditions(enriched: DataFrame) -> DataFrame:
    """Each station's newest enriched observation, however stale (unordered)."""
    latest = latest_per_group(
        enriched, ["station_id"], "obs_time", [F.col("ingested_at").desc()]
    )
    return latest.select(*AIRPORT_CONDITION_COLUMNS)


def worst_first(conditions: DataFrame) -> DataFrame:
    """The conditions table: worst flight category first, then station."""
    return conditions.orderBy(F.col("flt_cat_rank").desc(), F.col("station_id").asc())


ACCURACY_KEYS = ["station_id", "city", "state", "airport_name"]


def accuracy_parts(pairs: DataFrame, by: list[str] = ()) -> DataFrame:
    """Partial sums of forecast accuracy per airport and the extra keys ``by``
    (such as the issue date), which add up to the accuracy of any set of
    parts. Flags and wind errors are integers and visibility errors are
    summed as decimals, so totals are exact whatever the grouping order.
    """
    lead = F.col("forecast_lead_hours")
    w = F.col("wind_speed_accurate")
    v = F.col("visibility_accurate")
    we = F.col("wind_speed_error_kt")
    ve = F.col("visibility_error_miles").cast("decimal(20,6)")

    def part(name, flag):
        return [F.count(flag).alias(f"{name}_n"), F.sum(flag).cast("long").alias(f"{name}_hits")]

    return pairs.groupBy(*ACCURACY_KEYS, *by).agg(
        F.count(F.lit(1)).alias("pairs"),
        *part("w", w),
        *part("v", v),
        F.count(we).alias("we_n"),
        F.sum(we).cast("long").alias("we_sum"),
        F.count(ve).alias("ve_n"),
        F.sum(ve).alias("ve_sum"),
        *part("b06", F.when(lead <= 6, w)),
        *part("b712", F.when((lead >= 7) & (lead <= 12), w)),
        *part("b12p", F.when(lead > 12, w)),
        F.min(we).alias("we_min"),
        F.max(we).alias("we_max"),
        F.min("taf_issue_time").alias("earliest_taf"),
        F.max("actual_obs_time").alias("latest_observation"),
    )


def accuracy_from_parts(parts: DataFrame) -> DataFrame:
    """Accuracy per airport from partial sums (see ``accuracy_parts``)."""
    sums = ["pairs", "w_n", "w_hits", "v_n", "v_hits", "we_n", "we_sum", "ve_n", "ve_sum",
            "b06_n", "b06_hits", "b712_n", "b712_hits", "b12p_n", "b12p_hits"]
    t = parts.groupBy(*ACCURACY_KEYS).agg(
        *[F.sum(c).alias(c) for c in sums],
        F.min("we_min").alias("we_min"),
        F.max("we_max").alias("we_max"),
        F.min("earliest_taf").alias("earliest_taf"),
        F.max("latest_observation").alias("latest_observation"),
    )

    def mean(total, n, places):
        return L.round_half_away(F.when(F.col(n) > 0, F.col(total).cast("double") / F.col(n)), places)

    return t.select(
        *ACCURACY_KEYS,
        F.col("pairs").cast("long").alias("total_verifications"),
        F.col("w_n").cast("long").alias("wind_verifications"),
        F.col("v_n").cast("long").alias("visibility_verifications"),
        mean("w_hits", "w_n", 3).alias("wind_accuracy_rate"),
        mean("v_hits", "v_n", 3).alias("visibility_accuracy_rate"),
        mean("we_sum", "we_n", 1).alias("avg_wind_error_kt"),
        mean("ve_sum", "ve_n", 2).alias("avg_visibility_error_miles"),
        mean("b06_hits", "b06_n", 3).alias("wind_accuracy_0_6h"),
        mean("b712_hits", "b712_n", 3).alias("wind_accuracy_7_12h"),
        mean("b12p_hits", "b12p_n", 3).alias("wind_accuracy_12h_plus"),
        F.col("we_min").cast("int").alias("min_wind_error_kt"),
        F.col("we_max").cast("int").alias("max_wind_error_kt"),
        "earliest_taf",
        "latest_observation",
    )


def accuracy_by_station(pairs: DataFrame) -> DataFrame:
    """Accuracy per airport over all verification pairs; each pair weighs equally.

    Two hash aggregations with partial (map-side) combine, so a busy station
    is reduced before any shuffle. Unordered.
    """
    return accuracy_from_parts(accuracy_parts(pairs))


def most_accurate_first(accuracy: DataFrame) -> DataFrame:
    """The accuracy table, best wind hit rate first (NULLs last)."""
    return accuracy.orderBy(
        F.col("wind_accuracy_rate").desc_nulls_last(), F.col("station_id").asc()
    )


def risk_scores(conditions: DataFrame, accuracy: DataFrame) -> DataFrame:
    """Conditions joined to accuracy with the score columns, unordered."""
    acc = accuracy.select("station_id", "wind_accuracy_rate", "avg_wind_error_kt", "total_verifications")
    joined = conditions.join(acc, ["station_id"], "left")
    c = L.conditions_score("flt_cat_rank")
    w = L.wind_score("max_wind_kt")
    p = L.forecast_penalty("wind_accuracy_rate")
    composite = L.composite_risk(c, w, p)
    return joined.select(
        "*",
        c.alias("conditions_score"),
        w.alias("wind_score"),
        p.alias("forecast_penalty"),
        composite.alias("composite_risk_score"),
        L.risk_level(composite).alias("risk_level"),
    )


def riskiest_first(risk: DataFrame) -> DataFrame:
    """The risk table, riskiest airport first."""
    return risk.orderBy(F.col("composite_risk_score").desc(), F.col("station_id").asc())


def airport_risk(conditions: DataFrame, accuracy: DataFrame) -> DataFrame:
    """Composite operational risk per observed airport (unordered).

    0.5 x conditions (by flight category) + 0.3 x wind score + 0.2 x the
    forecast penalty, halves up; the maximum is 84.
    """
    return risk_scores(conditions, accuracy).select(*AIRPORT_RISK_COLUMNS)


# Cross-check statements (DuckDB SQL) of what the gold tables hold.
AIRPORT_CONDITIONS_SQL = with_ctes(
    ["conditions"], "SELECT * FROM conditions ORDER BY flt_cat_rank DESC, station_id"
)

FORECAST_ACCURACY_SQL = with_ctes(
    ["accuracy"], "SELECT * FROM accuracy ORDER BY wind_accuracy_rate DESC NULLS LAST, station_id"
)

AIRPORT_RISK_SQL = with_ctes(
    ["conditions", "accuracy"],
    """
SELECT station_id, airport_name, city, state, obs_time, flt_cat, flt_cat_rank, wind_speed_kt,
       wind_gust_kt, max_wind_kt, wind_category, visibility_miles, visibility_category, ceiling_ft,
       ceiling_category, wx_string, conditions_score, wind_score, forecast_penalty,
       wind_accuracy_rate, avg_wind_error_kt, total_verifications,
       CAST((5 * conditions_score + 3 * wind_score + 2 * forecast_penalty + 5) // 10 AS INTEGER)
         AS composite_risk_score,
       CASE WHEN (5 * conditions_score + 3 * wind_score + 2 * forecast_penalty + 5) // 10 < 20 THEN 'LOW'
            WHEN (5 * conditions_score + 3 * wind_score + 2 * forecast_penalty + 5) // 10 < 40 THEN 'MODERATE'
            WHEN (5 * conditions_score + 3 * wind_score + 2 * forecast_penalty + 5) // 10 < 70 THEN 'HIGH'
            ELSE 'SEVERE' END AS risk_level
FROM (
  SELECT c.*, a.wind_accuracy_rate, a.avg_wind_error_kt, a.total_verifications,
         CASE c.flt_cat_rank WHEN 1 THEN 0 WHEN 2 THEN 25 WHEN 3 THEN 60 WHEN 4 THEN 100 ELSE 0 END
           AS conditions_score,
         CAST(least(100, coalesce(c.max_wind_kt, 0) * 3) AS INTEGER) AS wind_score,
         CASE WHEN a.wind_accuracy_rate IS NULL THEN 10 WHEN a.wind_accuracy_rate >= 0.8 THEN 0
              WHEN a.wind_accuracy_rate >= 0.6 THEN 5 WHEN a.wind_accuracy_rate >= 0.4 THEN 10
              ELSE 20 END AS forecast_penalty
  FROM conditions c LEFT JOIN accuracy a ON a.station_id = c.station_id
) s
ORDER BY composite_risk_score DESC, station_id
""",
)
