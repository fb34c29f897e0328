"""Forecast verification analyses over the verification pairs, and views of
the forecast in force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowx.plans.hazards import category_matched
from aerowx.plans.sqlbase import with_ctes

# Horizons of the accuracy-by-horizon report: leads rounded up to a multiple
# of 6 hours and clamped to 6..24.
HORIZON_STEP_HOURS = 6
HORIZON_MIN_HOURS = 6
HORIZON_MAX_HOURS = 24
# Relative accuracy of the approximate quantiles (rank error about n / value).
QUANTILE_ACCURACY = 10_000


def horizon_hours(lead: str = "forecast_lead_hours"):
    step = HORIZON_STEP_HOURS
    up = F.ceil(F.col(lead) / F.lit(float(step))) * step
    return F.least(F.lit(HORIZON_MAX_HOURS), F.greatest(F.lit(HORIZON_MIN_HOURS), up)).cast("int")


def accuracy_by_horizon(pairs: DataFrame) -> DataFrame:
    """Accuracy per station, issue date and horizon, with a 0-100 score.

    ``pairs`` carry ``forecast_flt_cat`` and ``taf_period_id``. Distinct
    periods are counted by aggregating per period first and then per group,
    instead of a distinct aggregate that would expand every row.
    """
    keys = ["station_id", "issue_date", "forecast_hours_out"]
    matched = category_matched()
    per_period = pairs.select(
        "station_id",
        F.to_date("taf_issue_time").alias("issue_date"),
        horizon_hours().alias("forecast_hours_out"),
        "taf_period_id",
        matched.cast("int").alias("m"),
        F.col("wind_speed_accurate").alias("w"),
        F.col("visibility_accurate").alias("v"),
        F.col("wind_speed_error_kt").alias("we"),
        F.col("visibility_error_miles").alias("ve"),
    ).groupBy(*keys, "taf_period_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("m").alias("m_sum"), F.count("m").alias("m_n"),
        F.sum("w").alias("w_sum"), F.count("w").alias("w_n"),
        F.sum("v").alias("v_sum"), F.count("v").alias("v_n"),
        F.sum("we").alias("we_sum"), F.count("we").alias("we_n"),
        F.sum("ve").alias("ve_sum"), F.count("ve").alias("ve_n"),
    )
    g = per_period.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_periods"),
        F.sum("n").alias("pairs"),
        *[F.sum(c).alias(c) for c in (
            "m_sum", "m_n", "w_sum", "w_n", "v_sum", "v_n", "we_sum", "we_n", "ve_sum", "ve_n"
        )],
    )

    def mean(s, n):
        return F.when(F.col(n) > 0, F.col(s) / F.col(n))

    rates = [mean("m_sum", "m_n"), mean("w_sum", "w_n"), mean("v_sum", "v_n")]
    present = sum((r.isNotNull().cast("int") for r in rates), F.lit(0))
    total = sum((F.coalesce(r, F.lit(0.0)) for r in rates), F.lit(0.0))
    return g.select(
        *keys,
        "total_periods",
        "pairs",
        rates[0].alias("category_match_rate"),
        mean("ve_sum", "ve_n").alias("avg_visibility_error_miles"),
        mean("we_sum", "we_n").alias("avg_wind_error_kt"),
        F.when(present > 0, F.lit(100.0) * total / present).alias("accuracy_score"),
    )


def accuracy_by_change_type(pairs: DataFrame) -> DataFrame:
    """Accuracy per station and change group (NULL change is the base group)."""
    return pairs.groupBy(
        "station_id", F.coalesce(F.col("forecast_change_type"), F.lit("BASE")).alias("change_type")
    ).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("wind_speed_accurate").alias("wind_accuracy_rate"),
        F.avg("visibility_accurate").alias("visibility_accuracy_rate"),
        F.avg("wind_speed_error_kt").alias("avg_wind_error_kt"),
    )


def monthly_accuracy_trend(pairs: DataFrame) -> DataFrame:
    """Wind accuracy per station and issue month, and its change from the
    station's previous month present (a per-station window over months)."""
    monthly = pairs.groupBy("station_id", F.trunc("taf_issue_time", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("wind_speed_accurate").alias("wind_accuracy_rate"),
        F.avg("wind_speed_error_kt").alias("avg_wind_error_kt"),
    )
    w = Window.partitionBy("station_id").orderBy("month")
    return monthly.withColumn(
        "rate_change", F.col("wind_accuracy_rate") - F.lag("wind_accuracy_rate").over(w)
    )


def forecast_bias(pairs: DataFrame) -> DataFrame:
    """Signed errors (forecast minus actual) per station, where both are known."""
    wind = F.col("forecast_wind_speed_kt") - F.col("actual_wind_speed_kt")
    vis = F.col("forecast_visibility_miles") - F.col("actual_visibility_miles")
    return pairs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(wind).alias("wind_pairs"),
        F.avg(wind).alias("mean_wind_bias_kt"),
        F.count(vis).alias("visibility_pairs"),
        F.avg(vis).alias("mean_visibility_bias_miles"),
        F.avg((wind > 0).cast("int")).alias("over_forecast_share"),
    )


def wind_error_quantiles(pairs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of wind error per station.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so it
    combines map-side like any partial aggregate; every returned value is
    one of the station's errors, with a rank error of about n / accuracy.
    """
    err = F.col("wind_speed_error_kt")
    q = F.percentile_approx(err, [0.5, 0.9, 0.99], accuracy)
    return (
        pairs.where(err.isNotNull())
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("errors"), q.alias("_q"))
        .select(
            "station_id",
            "errors",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def latest_bulletin_verification(pairs: DataFrame) -> DataFrame:
    """Verify each observation only against the newest bulletin issued by its
    time that covers it; wind accuracy per station."""
    issued = pairs.where(F.col("taf_issue_time") <= F.col("actual_obs_time"))
    w = Window.partitionBy("station_id", "actual_obs_time")
    chosen = issued.withColumn("_newest", F.max("taf_issue_time").over(w)).where(
        F.col("taf_issue_time") == F.col("_newest")
    )
    return chosen.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count("wind_speed_accurate").alias("wind_verifications"),
        F.avg("wind_speed_accurate").alias("wind_accuracy_rate"),
        F.avg("wind_speed_error_kt").alias("avg_wind_error_kt"),
    )


def unverified_observations(observations: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per station, observations inside at least one forecast period and not."""
    covered = pairs.select(
        F.col("station_id").alias("_s"), F.col("actual_obs_time").alias("_t")
    ).distinct().withColumn("_covered", F.lit(True))
    flagged = observations.select("station_id", "obs_time").join(
        covered,
        (F.col("station_id") == F.col("_s")) & (F.col("obs_time") == F.col("_t")),
        "left",
    )
    verified = F.col("_covered").isNotNull()
    return flagged.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if(verified).alias("verified_observations"),
        F.count_if(~verified).alias("unverified_observations"),
        F.min(F.when(~verified, F.col("obs_time"))).alias("first_unverified_obs_time"),
    )


CURRENT_FORECAST_COLUMNS = [
    "taf_period_id", "station_id", "issue_time", "period_sequence", "period_valid_from",
    "period_valid_to", "forecast_change_type", "forecast_wind_speed_kt",
    "forecast_wind_gust_kt", "forecast_visibility_miles",
]


def current_forecast(bulletins: DataFrame, periods: DataFrame) -> DataFrame:
    """Every period of each station's most recently issued bulletin."""
    newest = bulletins.groupBy("station_id").agg(F.max("issue_time").alias("issue_time"))
    return periods.join(newest, ["station_id", "issue_time"], "left_semi").select(*CURRENT_FORECAST_COLUMNS)


def forecast_as_of(periods: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Periods in force at ``as_of`` from each station's latest bulletin (with
    periods) issued by then."""
    t = F.lit(as_of).cast("timestamp")
    newest = (
        periods.where(F.col("issue_time") <= t)
        .groupBy("station_id")
        .agg(F.max("issue_time").alias("issue_time"))
    )
    return (
        periods.join(newest, ["station_id", "issue_time"], "left_semi")
        .where((F.col("period_valid_from") <= t) & (F.col("period_valid_to") > t))
        .select(
            "taf_period_id", "station_id", "issue_time", "period_valid_from", "period_valid_to",
            "forecast_change_type", "forecast_wind_speed_kt", "forecast_visibility_miles",
        )
    )


# Cross-check statements (DuckDB SQL) of what the verification analyses return.
ACCURACY_BY_HORIZON_SQL = with_ctes(
    ["pairs_cat"],
    """
SELECT station_id, CAST(taf_issue_time AS DATE) AS issue_date,
       CAST(least(24, greatest(6, CAST(ceil(forecast_lead_hours / 6.0) AS BIGINT) * 6)) AS INTEGER)
         AS forecast_hours_out,
       CAST(count(DISTINCT _taf_period_id) AS BIGINT) AS total_periods,
       CAST(count(*) AS BIGINT) AS pairs,
       avg(CAST(category_matched AS INTEGER)) AS category_match_rate,
       avg(visibility_error_miles) AS avg_visibility_error_miles,
       avg(wind_speed_error_kt) AS avg_wind_error_kt,
       100.0 * (coalesce(avg(CAST(category_matched AS INTEGER)), 0) + coalesce(avg(wind_speed_accurate), 0)
                + coalesce(avg(visibility_accurate), 0))
         / nullif((avg(CAST(category_matched AS INTEGER)) IS NOT NULL)::INT
                  + (avg(wind_speed_accurate) IS NOT NULL)::INT
                  + (avg(visibility_accurate) IS NOT NULL)::INT, 0) AS accuracy_score
FROM pairs_cat
GROUP BY 1, 2, 3
""",
)

ACCURACY_BY_CHANGE_TYPE_SQL = with_ctes(
    ["pairs"],
    """
SELECT station_id, coalesce(forecast_change_type, 'BASE') AS change_type,
       CAST(count(*) AS BIGINT) AS pairs,
       avg(wind_speed_accurate) AS wind_accuracy_rate,
       avg(visibility_accurate) AS visibility_accuracy_rate,
       avg(wind_speed_error_kt) AS avg_wind_error_kt
FROM pairs GROUP BY 1, 2
""",
)

MONTHLY_ACCURACY_TREND_SQL = with_ctes(
    ["pairs"],
    """
SELECT *, wind_accuracy_rate - lag(wind_accuracy_rate) OVER (PARTITION BY station_id ORDER BY month)
            AS rate_change
FROM (
  SELECT station_id, CAST(date_trunc('month', taf_issue_time) AS DATE) AS month,
         CAST(count(*) AS BIGINT) AS pairs, avg(wind_speed_accurate) AS wind_accuracy_rate,
         avg(wind_speed_error_kt) AS avg_wind_error_kt
  FROM pairs GROUP BY 1, 2
)
""",
)

FORECAST_BIAS_SQL = with_ctes(
    ["pairs"],
    """
SELECT station_id, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(forecast_wind_speed_kt - actual_wind_speed_kt) AS BIGINT) AS wind_pairs,
       avg(forecast_wind_speed_kt - actual_wind_speed_kt) AS mean_wind_bias_kt,
       CAST(count(forecast_visibility_miles - actual_visibility_miles) AS BIGINT) AS visibility_pairs,
       avg(forecast_visibility_miles - actual_visibility_miles) AS mean_visibility_bias_miles,
       avg(CAST(forecast_wind_speed_kt - actual_wind_speed_kt > 0 AS INTEGER)) AS over_forecast_share
FROM pairs GROUP BY 1
""",
)

LATEST_BULLETIN_VERIFICATION_SQL = with_ctes(
    ["pairs"],
    """
SELECT station_id, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(wind_speed_accurate) AS BIGINT) AS wind_verifications,
       avg(wind_speed_accurate) AS wind_accuracy_rate,
       avg(wind_speed_error_kt) AS avg_wind_error_kt
FROM pairs p
WHERE taf_issue_time <= actual_obs_time
  AND taf_issue_time = (SELECT max(q.taf_issue_time) FROM pairs q
                        WHERE q.station_id = p.station_id AND q.actual_obs_time = p.actual_obs_time
                          AND q.taf_issue_time <= q.actual_obs_time)
GROUP BY 1
""",
)

UNVERIFIED_OBSERVATIONS_SQL = with_ctes(
    ["pairs"],
    """
SELECT o.station_id, CAST(count(*) AS BIGINT) AS observations,
       CAST(count(*) FILTER (WHERE c.station_id IS NOT NULL) AS BIGINT) AS verified_observations,
       CAST(count(*) FILTER (WHERE c.station_id IS NULL) AS BIGINT) AS unverified_observations,
       min(o.obs_time) FILTER (WHERE c.station_id IS NULL) AS first_unverified_obs_time
FROM silver_obs o
LEFT JOIN (SELECT DISTINCT station_id, actual_obs_time FROM pairs) c
  ON c.station_id = o.station_id AND c.actual_obs_time = o.obs_time
GROUP BY 1
""",
)

CURRENT_FORECAST_SQL = with_ctes(
    ["silver_periods"],
    """
SELECT taf_period_id, station_id, issue_time, period_sequence, period_valid_from, period_valid_to,
       forecast_change_type, forecast_wind_speed_kt, forecast_wind_gust_kt, forecast_visibility_miles
FROM silver_periods p
WHERE issue_time = (SELECT max(issue_time) FROM taf_survivors t WHERE t.station_id = p.station_id)
""",
)

FORECAST_AS_OF_SQL = with_ctes(
    ["silver_periods", "obs_rows"],
    """
SELECT taf_period_id, station_id, issue_time, period_valid_from, period_valid_to,
       forecast_change_type, forecast_wind_speed_kt, forecast_visibility_miles
FROM silver_periods p, (SELECT max(obs_time) AS as_of FROM obs_rows) a
WHERE issue_time = (SELECT max(issue_time) FROM silver_periods t
                    WHERE t.station_id = p.station_id AND t.issue_time <= a.as_of)
  AND period_valid_from <= a.as_of AND period_valid_to > a.as_of
""",
)
