"""Summaries, ingestion monitoring and quality checks equal their DuckDB
cross-check statements."""

import pytest

from aerowx import jobs
from aerowx.plans import ingestion, quality, summaries
from tests.compare import assert_same, data_dir, duckdb_over

CASES = [
    ("daily_station_summary", jobs.daily_station_summary, summaries.DAILY_STATION_SUMMARY_SQL),
    ("regional_conditions", jobs.regional_conditions, summaries.REGIONAL_CONDITIONS_SQL),
    ("stale_stations", jobs.stale_stations, summaries.STALE_STATIONS_SQL),
    ("unlisted_stations", jobs.unlisted_stations, summaries.UNLISTED_STATIONS_SQL),
    ("missing_report_hours", jobs.missing_report_hours, summaries.MISSING_REPORT_HOURS_SQL),
    ("amendment_frequency", jobs.amendment_frequency, summaries.AMENDMENT_FREQUENCY_SQL),
    ("response_rejects", jobs.response_rejects, ingestion.RESPONSE_REJECTS_SQL),
    ("check_schema_drift", jobs.check_schema_drift, ingestion.CHECK_SCHEMA_DRIFT_SQL),
    ("select_stations", jobs.select_stations, ingestion.SELECT_STATIONS_SQL),
    ("lookback_window", jobs.lookback_window, ingestion.LOOKBACK_WINDOW_SQL),
    ("backfill_window", jobs.backfill_window, ingestion.BACKFILL_WINDOW_SQL),
    ("ingestion_audit", jobs.ingestion_audit, ingestion.INGESTION_AUDIT_SQL),
    ("late_arrivals", jobs.late_arrivals, ingestion.LATE_ARRIVALS_SQL),
    ("delivery_redundancy", jobs.delivery_redundancy, ingestion.DELIVERY_REDUNDANCY_SQL),
    ("observation_corrections", jobs.observation_corrections, ingestion.OBSERVATION_CORRECTIONS_SQL),
    ("data_quality_report", jobs.data_quality_report, quality.DATA_QUALITY_REPORT_SQL),
    ("quality_gate", jobs.quality_gate, quality.QUALITY_GATE_SQL),
    ("check_row_count", jobs.check_row_count, quality.CHECK_ROW_COUNT_SQL),
    ("check_valid_range", jobs.check_valid_range, quality.CHECK_VALID_RANGE_SQL),
    ("check_freshness", jobs.check_freshness, quality.CHECK_FRESHNESS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_monitoring_matches_sql(spark, scale, name, job, sql):
    root = data_dir(scale)
    assert assert_same(job(spark, root), duckdb_over(root), sql) >= 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_land_raw_feeds_matches_sql(spark, scale, scratch):
    root = data_dir(scale)
    decoded = jobs.land_raw_feeds(spark, root, raw_root=f"{scratch}/raw")
    n = assert_same(decoded, duckdb_over(root), ingestion.LAND_RAW_FEEDS_SQL, json_columns=["record"])
    assert n > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_conditions_as_of_matches_sql(spark, scale):
    root = data_dir(scale)
    assert assert_same(jobs.conditions_as_of(spark, root), duckdb_over(root), ingestion.CONDITIONS_AS_OF_SQL) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_active_stations_within_five_percent(spark, scale):
    root = data_dir(scale)
    exact = duckdb_over(root).execute(
        """
        SELECT CAST(timezone('UTC', try_cast(reportTime AS TIMESTAMPTZ)) AS DATE), count(*), count(DISTINCT icaoId)
        FROM metar_reports
        WHERE icaoId IS NOT NULL AND try_cast(reportTime AS TIMESTAMPTZ) IS NOT NULL
        GROUP BY 1
        """
    ).fetchall()
    approx = {r["obs_date"]: r for r in jobs.daily_active_stations_approx(spark, root).collect()}
    assert set(approx) == {d for d, _, _ in exact}
    for day, rows, stations in exact:
        row = approx[day]
        assert row["rows"] == rows
        assert abs(row["approx_stations"] - stations) <= 0.05 * stations
        assert row["approx_stations"] >= 1
