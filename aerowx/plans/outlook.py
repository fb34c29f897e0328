"""How likely low visibility is three hours from now."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions import ladders as L
from aerowx.operators.sequences import running_max
from aerowx.plans import hazards
from aerowx.sources.worktable import written

AHEAD = dt.timedelta(hours=3)
# One in so many dates, the last ones, is for testing.
TESTED_SHARE = 5
# An airport's own record counts as much as this many hours of all airports.
PRIOR_HOURS = 24.0
OUTLOOK_FEATURES = ("low_now", "visibility", "ceiling", "spread", "forecast_low", "forecast_may_be_low", "forecast_known", "usual", "hour_sin", "hour_cos")


def known_before(hours: DataFrame, observations: DataFrame, period_details: DataFrame) -> DataFrame:
    """What was known ``AHEAD`` of each hour: the station's newest observation
    (``seen``), and whether its newest bulletin has a low category in that hour."""
    seen = F.struct(
        F.col("obs_time").alias("time"), L.is_low_category("flt_cat").alias("low"), "visibility_miles", "ceiling_ft", "temp_dewpoint_spread_c"
    )
    reports = observations.select("station_id", F.col("obs_time").alias("time"), seen.alias("report"))
    bulletins = period_details.select("station_id", F.col("issue_time").alias("time"), F.col("issue_time").alias("bulletin")).distinct()
    asked = hours.select("station_id", (F.col("observation_hour") - F.lit(AHEAD)).alias("time"), "observation_hour")
    series = asked.unionByName(reports, allowMissingColumns=True).unionByName(bulletins, allowMissingColumns=True)
    series = series.withColumn("place", F.struct("time", F.col("observation_hour").isNotNull().alias("asked")))
    for value, name in (("report", "seen"), ("bulletin", "issue_time")):
        series = running_max(series, ["station_id"], "place", F.col(value), name, F.to_date("time"))
    asked = written(series.where("observation_hour is not null").select("station_id", "observation_hour", "seen", "issue_time"), "known-before")

    periods = hazards.with_forecast_category(period_details).select(
        "station_id", "issue_time", "period_valid_from", "period_valid_to",
        L.is_low_category("forecast_flt_cat").alias("low"),
        F.coalesce(F.col("forecast_change_type").isin("TEMPO", "PROB"), F.lit(False)).alias("passing"),
    )
    until = F.col("observation_hour") + F.make_dt_interval(hours=F.lit(1))
    during = asked.join(periods, ["station_id", "issue_time"]).where((F.col("period_valid_from") < until) & (F.col("period_valid_to") > F.col("observation_hour")))
    forecast = during.groupBy("station_id", "observation_hour").agg(
        F.bool_or(F.col("low") & ~F.col("passing")).alias("forecast_low"), F.bool_or(F.col("low") & F.col("passing")).alias("forecast_may_be_low")
    )
    return asked.drop("issue_time").join(forecast, ["station_id", "observation_hour"], "left")


def low_visibility_outlook(observations: DataFrame, period_details: DataFrame) -> DataFrame:
    """The chance of IFR or LIFR in each airport hour of the last fifth of the dates,
    as it could be told three hours before.

    A logistic regression learns it on the earlier dates from the newest observation and
    the newest bulletin of that time, the airport's usual share of such hours and the
    time of day. Returns station_id, target_hour, probability, happened and
    ``usual_share``, the airport's share of such hours before the testing period
    (for a new airport, that of all), to hold the probability against.
    """
    hours = hazards.hourly_conditions(observations).select("station_id", "observation_hour", F.col("is_low_visibility_hour").alias("happened"))
    hours = written(hours, "outlook-hours")
    first, last = hours.agg(F.to_date(F.min("observation_hour")), F.to_date(F.max("observation_hour"))).first()
    tested_days = 0 if first is None else ((last - first).days + 1) // TESTED_SHARE
    begin = F.lit((last or dt.date(1970, 1, 1)) - dt.timedelta(days=tested_days - 1)).cast("timestamp")
    # The first hours tested can't know of the last ones before them.
    past = F.col("observation_hour") < begin - F.lit(AHEAD)
    happened = F.col("happened").cast("double")

    shares = hours.groupBy("station_id").agg(
        F.sum(F.when(past, happened)).alias("low"), F.count_if(past).alias("n"), F.avg(F.when(F.col("observation_hour") < begin, happened)).alias("own_share")
    )
    low, n, share = hours.agg(F.sum(F.when(past, happened)), F.count_if(past), F.avg(F.when(F.col("observation_hour") < begin, happened))).first()
    overall = (low or 0.0) / max(n, 1)
    filled = lambda column, usual, most: F.least(F.coalesce(F.col(column).cast("double"), F.lit(usual)), F.lit(most))
    flag = lambda column: F.coalesce(F.col(column), F.lit(False)).cast("double")
    turn = 2 * 3.141592653589793 * F.hour("observation_hour") / 24
    usual = (F.coalesce("low", F.lit(0.0)) + PRIOR_HOURS * overall) / (F.col("n") + PRIOR_HOURS)
    known = hours.join(known_before(hours, observations, period_details), ["station_id", "observation_hour"]).join(shares, "station_id")
    known = known.select(
        "station_id", "observation_hour", "happened", happened.alias("label"), past.alias("past"),
        F.coalesce("own_share", F.lit(share or 0.0)).alias("usual_share"),
        flag("seen.low").alias("low_now"), filled("seen.visibility_miles", 10.0, 10.0).alias("visibility"),
        filled("seen.ceiling_ft", 10000.0, 10000.0).alias("ceiling"), filled("seen.temp_dewpoint_spread_c", 5.0, 10.0).alias("spread"),
        flag("forecast_low").alias("forecast_low"), flag("forecast_may_be_low").alias("forecast_may_be_low"),
        F.col("forecast_low").isNotNull().cast("double").alias("forecast_known"), usual.alias("usual"),
        F.sin(turn).alias("hour_sin"), F.cos(turn).alias("hour_cos"),
    )
    known = written(known, "outlook-features")
    tested = known.where((F.col("observation_hour") >= begin) & F.lit(tested_days > 0))
    if not low or low == n:
        rated = tested.withColumn("probability", F.lit(overall))
    else:
        steps = [
            VectorAssembler(inputCols=list(OUTLOOK_FEATURES), outputCol="features"),
            LogisticRegression(labelCol="label", regParam=0.001, probabilityCol="chance"),
        ]
        rated = Pipeline(stages=steps).fit(known.where("past")).transform(tested).withColumn("probability", vector_to_array("chance")[1])
    return rated.select("station_id", F.col("observation_hour").alias("target_hour"), "probability", "happened", "usual_share")


def outlook_errors(outlook: DataFrame) -> DataFrame:
    """Mean squared errors of the outlook and of each airport's usual share."""
    error = lambda chance: F.avg(F.pow(F.col(chance) - F.col("happened").cast("double"), 2))
    return outlook.agg(F.count("*").alias("hours"), error("probability").alias("outlook_error"), error("usual_share").alias("usual_share_error"))
