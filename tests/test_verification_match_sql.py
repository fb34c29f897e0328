"""Verification and hourly-risk analyses equal their DuckDB cross-check statements."""

import pytest

from aerowx import jobs
from aerowx.plans import risk, verification
from tests.compare import assert_same, data_dir, duckdb_over

CASES = [
    ("accuracy_by_horizon", jobs.accuracy_by_horizon, verification.ACCURACY_BY_HORIZON_SQL),
    ("accuracy_by_change_type", jobs.accuracy_by_change_type, verification.ACCURACY_BY_CHANGE_TYPE_SQL),
    ("monthly_accuracy_trend", jobs.monthly_accuracy_trend, verification.MONTHLY_ACCURACY_TREND_SQL),
    ("forecast_bias", jobs.forecast_bias, verification.FORECAST_BIAS_SQL),
    ("latest_bulletin_verification", jobs.latest_bulletin_verification,
     verification.LATEST_BULLETIN_VERIFICATION_SQL),
    ("unverified_observations", jobs.unverified_observations, verification.UNVERIFIED_OBSERVATIONS_SQL),
    ("current_forecast", jobs.current_forecast, verification.CURRENT_FORECAST_SQL),
    ("forecast_as_of", jobs.forecast_as_of, verification.FORECAST_AS_OF_SQL),
    ("hourly_risk", jobs.hourly_risk, risk.HOURLY_RISK_SQL),
    ("risk_level_changes", jobs.risk_level_changes, risk.RISK_LEVEL_CHANGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_verification_matches_sql(spark, scale, name, job, sql):
    root = data_dir(scale)
    assert assert_same(job(spark, root), duckdb_over(root), sql) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_wind_error_quantiles_within_rank_tolerance(spark, scale):
    """Each returned quantile is an observed error whose rank range reaches
    within 1% of n of the exact rank q * n."""
    root = data_dir(scale)
    approx = {r["station_id"]: r for r in jobs.wind_error_quantiles_approx(spark, root).collect()}
    errors = {}
    for r in jobs.forecast_actuals(spark, root).where("wind_speed_error_kt IS NOT NULL").select(
        "station_id", "wind_speed_error_kt"
    ).collect():
        errors.setdefault(r[0], []).append(r[1])
    assert set(approx) == set(errors)
    for station, values in errors.items():
        values.sort()
        n = len(values)
        row = approx[station]
        assert row["errors"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            lo_rank = values.index(v) + 1
            hi_rank = n - values[::-1].index(v)
            target_lo = max(1, min(n, q * n - 0.01 * n))
            target_hi = max(1, min(n, q * n + 0.01 * n))
            assert hi_rank >= target_lo and lo_rank <= target_hi, (station, col, v, lo_rank, hi_rank)
