"""The layered tables equal their DuckDB cross-check statements on the landed
test tables, including the deliberately dirty ``odd`` copy."""

import pytest

from aerowx import jobs
from aerowx.plans import bronze, gold, silver
from tests.compare import assert_same, data_dir, duckdb_over

CASES = [
    ("bronze_observations", jobs.bronze_observations, bronze.BRONZE_OBSERVATIONS_SQL, False),
    ("bronze_forecasts", jobs.bronze_forecasts, bronze.BRONZE_FORECASTS_SQL, False),
    ("enriched_observations", jobs.enriched_observations, silver.ENRICHED_OBSERVATIONS_SQL, False),
    ("forecast_periods", jobs.forecast_periods, silver.FORECAST_PERIODS_SQL, False),
    ("forecast_actuals", jobs.forecast_actuals, silver.FORECAST_ACTUALS_SQL, False),
    ("airport_conditions", jobs.airport_conditions, gold.AIRPORT_CONDITIONS_SQL, True),
    ("forecast_accuracy", jobs.forecast_accuracy, gold.FORECAST_ACCURACY_SQL, True),
    ("airport_risk", jobs.airport_risk, gold.AIRPORT_RISK_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_layer_matches_sql(spark, scale, name, job, sql, ordered):
    root = data_dir(scale)
    n = assert_same(job(spark, root), duckdb_over(root), sql, ordered=ordered)
    assert n > 0
