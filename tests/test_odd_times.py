"""Times in the wrong form or unit, made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from aerowx.functions import parsing as P
from aerowx.plans import bronze, gold, silver
from tests.rows import airports, at, bulletins, epoch, reports


def test_only_full_instants_parse(spark):
    texts = ["2030-01-01T12:30:00.000Z", "2030-01-01T12:30:00Z", "12:30", "2030-01-01", "T12:30", "", None, "soon"]
    df = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, t string")
    got = {r.n: r.v for r in df.select("n", P.instant("t").alias("v")).collect()}
    assert [got[n] for n in range(len(texts))] == [at("2030-01-01T12:30")] * 2 + [None] * 6


def test_period_bounds_in_the_wrong_unit(spark):
    start, end = epoch("2030-01-01T00:00"), epoch("2030-01-01T06:00")
    taf = bulletins(spark, dict(icaoId="QA", issueTime="2029-12-31T23:00:00Z", landed="2029-12-31T23:05", periods=[
        {"timeFrom": start, "timeTo": end, "wspd": 5},
        {"timeFrom": start, "timeTo": end * 1000, "wspd": 6},
        {"timeFrom": start, "timeTo": end * 1_000_000, "wspd": 7},
    ]))
    seen = reports(spark, *[dict(icaoId="QA", reportTime=f"2030-01-{d:02d}T01:00:00Z", wspd=5, landed="2030-01-09T00:00") for d in (1, 5)])
    directory = airports(spark, "QA")
    periods = silver.forecast_periods(bronze.surviving_bulletins(taf), directory)
    pairs = silver.forecast_actuals(periods, silver.enriched_observations(bronze.bronze_observations(seen), directory))
    got = sorted((r.forecast_wind_speed_kt, r.actual_obs_time.day) for r in pairs.select("forecast_wind_speed_kt", "actual_obs_time").collect())
    # Milliseconds reach the year 61847; microseconds are no time at all.
    assert got == [(5, 1), (6, 1), (6, 5)]


def test_mean_errors_are_rounded_once(spark):
    columns = "station_id string, city string, state string, airport_name string, visibility_error_miles double"
    pairs = spark.createDataFrame([("QA", "", "", "", e) for e in (0.124999, 0.125, 0.125)], columns).withColumns({
        **{c: F.lit(None).cast("int") for c in ("wind_speed_accurate", "visibility_accurate", "wind_speed_error_kt", "forecast_lead_hours")},
        "taf_issue_time": F.lit(dt.datetime(2030, 1, 1)), "actual_obs_time": F.lit(dt.datetime(2030, 1, 1)),
    })
    assert gold.accuracy_by_station(pairs).first().avg_visibility_error_miles == 0.12
