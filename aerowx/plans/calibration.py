"""Whether forecast groups with a stated probability come true that often."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions import ladders as L
from aerowx.operators.intervals import point_in_interval_join
from aerowx.plans.hazards import with_forecast_category
from aerowx.plans.sqlbase import with_ctes

# One in so many issue dates, the last ones, is for testing.
TESTED_SHARE = 5


def judged_periods(period_details: DataFrame, observations: DataFrame) -> DataFrame:
    """Periods that state a probability of MVFR, IFR or LIFR, and whether an
    observation during them was as bad or worse. Periods without an observation of
    known category are left out."""
    stated = F.round(F.col("period.probability").try_cast("double")).try_cast("int")
    periods = with_forecast_category(period_details).select(
        "taf_period_id", "station_id", "issue_time", "period_valid_from", "period_valid_to", "forecast_flt_cat", stated.alias("probability")
    )
    periods = periods.where(F.col("probability").isNotNull() & F.col("forecast_flt_cat").isin("MVFR", "IFR", "LIFR"))
    seen = observations.where("flt_cat_rank > 0").select("station_id", "obs_time", "flt_cat_rank")
    met = point_in_interval_join(periods, seen, "station_id", "period_valid_from", "period_valid_to", "obs_time")
    worst = F.max("flt_cat_rank") >= F.min(L.flight_category_rank("forecast_flt_cat"))
    return met.groupBy("taf_period_id", "issue_time", "forecast_flt_cat", "probability").agg(worst.cast("int").alias("happened"))


def probability_calibration(period_details: DataFrame, observations: DataFrame, bulletins: DataFrame) -> DataFrame:
    """How often groups of each category and stated probability came true, and the
    chance to expect instead.

    The calibrated chance never falls as the stated one rises, and otherwise fits
    the periods as closely as it can (isotonic regression). It is learned from the
    first four fifths of the issue dates; both chances are then held against what
    happened on the others, as mean squared errors.
    """
    first, last = F.to_date(F.min("issue_time")), F.to_date(F.max("issue_time"))
    begin = bulletins.select(F.date_sub(last, F.floor((F.date_diff(last, first) + 1) / TESTED_SHARE).cast("int") - 1)).scalar()
    periods = judged_periods(period_details, observations).withColumn("tested", F.to_date("issue_time") >= begin)
    kind = ["forecast_flt_cat", "probability"]
    # At most a hundred probabilities a category are left from here on.
    found = periods.groupBy(*kind).agg(
        F.count("*").alias("periods"),
        F.avg("happened").alias("happened_share"),
        F.count_if("tested").alias("test_periods"),
        F.coalesce(F.sum(F.when(F.col("tested"), F.col("happened"))), F.lit(0)).alias("test_happened"),
        F.count_if(~F.col("tested")).alias("n"),
        F.coalesce(F.sum(F.when(~F.col("tested"), F.col("happened"))), F.lit(0)).alias("k"),
    )
    # The fit at a probability is the greatest, over all groups that begin at or
    # before it, of the least share of those that end at or after it.
    fitted = found.where("n > 0")
    rising = Window.partitionBy("forecast_flt_cat").orderBy("probability").rowsBetween(Window.unboundedPreceding, 0)
    sums = fitted.select(*kind, F.sum("n").over(rising).alias("n_to"), F.sum("k").over(rising).alias("k_to"), F.col("n").alias("own_n"), F.col("k").alias("own_k"))
    low = sums.select("forecast_flt_cat", F.col("probability").alias("low"), (F.col("n_to") - F.col("own_n")).alias("n_from"), (F.col("k_to") - F.col("own_k")).alias("k_from"))
    high = sums.select("forecast_flt_cat", F.col("probability").alias("high"), "n_to", "k_to")
    shares = low.join(high, "forecast_flt_cat").where("low <= high")
    shares = shares.withColumn("share", (F.col("k_to") - F.col("k_from")) / (F.col("n_to") - F.col("n_from")))
    at = fitted.select(*kind).join(shares, "forecast_flt_cat").where("low <= probability and probability <= high")
    chance = at.groupBy(*kind, "low").agg(F.min("share").alias("share")).groupBy(*kind).agg(F.max("share").alias("calibrated_chance"))

    # The mean of (c - happened)^2, where happened is 0 or 1.
    came = F.col("test_happened") / F.col("test_periods")
    error = lambda c: F.when(F.col("test_periods") > 0, c * c - 2 * c * came + came)
    return found.join(chance, kind, "left").select(
        *kind, "periods", "happened_share", "calibrated_chance", "test_periods",
        error(F.col("probability") / 100).alias("stated_error"), error(F.col("calibrated_chance")).alias("calibrated_error"),
    )


# Cross-check statement (DuckDB SQL), with the errors summed period by period.
PROBABILITY_CALIBRATION_SQL = with_ctes(
    ["period_cats", "silver_obs", "bronze_taf"],
    """
SELECT j.forecast_flt_cat, j.probability, count(*) AS periods, avg(happened) AS happened_share,
       any_value(chance) AS calibrated_chance, count(*) FILTER (WHERE tested) AS test_periods,
       avg((j.probability / 100 - happened) ** 2) FILTER (WHERE tested) AS stated_error,
       avg((chance - happened) ** 2) FILTER (WHERE tested) AS calibrated_error
FROM judged j LEFT JOIN chances c ON c.forecast_flt_cat = j.forecast_flt_cat AND c.probability = j.probability
GROUP BY 1, 2
""",
    [
        """span AS (
  SELECT CAST(max(issue_time) AS DATE) AS last_day, CAST(max(issue_time) AS DATE) - CAST(min(issue_time) AS DATE) + 1 AS days FROM bronze_taf
)""",
        """judged AS (
  SELECT p.taf_period_id, p.forecast_flt_cat, CAST(json_extract_string(p.e, '$.probability') AS INTEGER) AS probability,
         CAST(p.issue_time AS DATE) > last_day - CAST(floor(days / 5) AS INTEGER) AS tested,
         CAST(bool_or(o.flt_cat_rank >= CASE p.forecast_flt_cat WHEN 'MVFR' THEN 2 WHEN 'IFR' THEN 3 ELSE 4 END) AS INTEGER) AS happened
  FROM period_cats p CROSS JOIN span
  JOIN silver_obs o ON o.station_id = p.station_id AND o.flt_cat_rank > 0
   AND o.obs_time >= p.period_valid_from AND o.obs_time < p.period_valid_to
  WHERE p.forecast_flt_cat <> 'VFR' AND try_cast(json_extract_string(p.e, '$.probability') AS DOUBLE) IS NOT NULL
  GROUP BY ALL
)""",
        """fitting AS (SELECT forecast_flt_cat, probability, happened FROM judged WHERE NOT tested)""",
        """kinds AS (SELECT DISTINCT forecast_flt_cat, probability FROM fitting)""",
        """stretches AS (
  SELECT a.forecast_flt_cat, a.probability AS low, b.probability AS high, avg(f.happened) AS share
  FROM kinds a JOIN kinds b ON a.forecast_flt_cat = b.forecast_flt_cat AND a.probability <= b.probability
  JOIN fitting f ON f.forecast_flt_cat = a.forecast_flt_cat AND f.probability BETWEEN a.probability AND b.probability
  GROUP BY 1, 2, 3
)""",
        """chances AS (
  SELECT forecast_flt_cat, probability, max(share) AS chance FROM (
    SELECT k.forecast_flt_cat, k.probability, low, min(share) AS share
    FROM kinds k JOIN stretches s ON s.forecast_flt_cat = k.forecast_flt_cat AND k.probability BETWEEN low AND high
    GROUP BY 1, 2, 3
  ) GROUP BY 1, 2
)""",
    ],
)
