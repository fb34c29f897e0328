"""Hazard and episode analyses equal their DuckDB cross-check statements."""

import pytest

from aerowx import jobs
from aerowx.plans import hazards
from tests.compare import assert_same, data_dir, duckdb_over

CASES = [
    ("hazard_flags", jobs.hazard_flags, hazards.HAZARD_FLAGS_SQL),
    ("lowest_ceiling", jobs.lowest_ceiling, hazards.LOWEST_CEILING_SQL),
    ("forecast_flight_category", jobs.forecast_flight_category, hazards.FORECAST_FLIGHT_CATEGORY_SQL),
    ("category_match", jobs.category_match, hazards.CATEGORY_MATCH_SQL),
    ("category_confusion", jobs.category_confusion, hazards.CATEGORY_CONFUSION_SQL),
    ("hourly_conditions", jobs.hourly_conditions, hazards.HOURLY_CONDITIONS_SQL),
    ("low_visibility_events", jobs.low_visibility_events, hazards.LOW_VISIBILITY_EVENTS_SQL),
    ("wind_disruption_windows", jobs.wind_disruption_windows, hazards.WIND_DISRUPTION_WINDOWS_SQL),
    ("event_was_forecast", jobs.event_was_forecast, hazards.EVENT_WAS_FORECAST_SQL),
    ("monthly_episode_summary", jobs.monthly_episode_summary, hazards.MONTHLY_EPISODE_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_hazard_matches_sql(spark, scale, name, job, sql):
    root = data_dir(scale)
    assert assert_same(job(spark, root), duckdb_over(root), sql) > 0
