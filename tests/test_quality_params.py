"""Quality checks with explicit parameters."""

import datetime as dt

from aerowx import jobs
from tests.compare import data_dir


def test_freshness_negative_age_passes(spark):
    root = data_dir("sf0.01")
    newest = jobs.check_freshness(spark, root).first().newest_obs_time
    early = jobs.check_freshness(spark, root, as_of=newest - dt.timedelta(hours=5)).first()
    assert early.age_hours < 0 and early.passed
    late = jobs.check_freshness(spark, root, as_of=newest + dt.timedelta(hours=3)).first()
    assert abs(late.age_hours - 3.0) < 1e-9 and not late.passed


def test_valid_range_budget(spark):
    root = data_dir("sf0.01")
    strict = jobs.check_valid_range(spark, root, low=0, high=5, budget=10).first()
    assert strict.failures > 10 and not strict.passed
    loose = jobs.check_valid_range(spark, root).first()
    assert loose.failures < 10 and loose.passed


def test_forecast_as_of_explicit_instant(spark):
    root = data_dir("sf0.01")
    periods = jobs.forecast_periods(spark, root).toPandas()
    at = periods["issue_time"].quantile(0.5).to_pydatetime().replace(microsecond=0)
    got = sorted(r.taf_period_id for r in jobs.forecast_as_of(spark, root, as_of=at).collect())
    want = []
    issued = periods[periods.issue_time <= at]
    for station, rows in issued.groupby("station_id"):
        latest = rows[rows.issue_time == rows.issue_time.max()]
        inside = latest[(latest.period_valid_from <= at) & (latest.period_valid_to > at)]
        want += list(inside.taf_period_id)
    assert got == sorted(want) and got


def test_stale_stations_threshold(spark):
    root = data_dir("sf0.01")
    conditions = jobs.airport_conditions(spark, root).collect()
    newest = max(r.obs_time for r in conditions)
    stale = jobs.stale_stations(spark, root, as_of=newest, max_age_hours=0.5).collect()
    want = {r.station_id for r in conditions if (newest - r.obs_time).total_seconds() >= 1800}
    assert {r.station_id for r in stale} == want


def test_lookback_window_bounds(spark):
    root = data_dir("odd")
    bronze = jobs.bronze_observations(spark, root).select("station_id", "obs_time").toPandas()
    at = bronze.obs_time.quantile(0.5).to_pydatetime()
    got = {(r.station_id, r.obs_time) for r in jobs.lookback_window(spark, root, hours=1, as_of=at).collect()}
    lo = at - dt.timedelta(hours=1)
    want = {
        (r.station_id, r.obs_time.to_pydatetime())
        for r in bronze.itertuples()
        if lo < r.obs_time.to_pydatetime() <= at
    }
    assert got == want and got
