"""Every report on one made-up morning, against values worked out by hand.

Airport QA has four observations and two bulletins with three periods; QB
reports once and isn't in the directory; QC is listed and silent.
"""

import datetime as dt
import json
import tempfile

import pytest

from aerowx import jobs
from aerowx.sources import schemas
from tests.rows import airports, at, bulletins, epoch, reports

DAY, EVE = dt.date(2030, 1, 1), dt.date(2029, 12, 31)


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="aerowx-test-")
    qa = lambda time, landed, **r: dict(icaoId="QA", metarType="METAR", reportTime=f"2030-01-01T{time}:00Z", landed=f"2030-01-01T{landed}", **r)
    last = dict(visib="6", fltCat="MVFR", temp=4.0, clouds=[("BKN", 2500)])
    reports(
        spark,
        qa("00:10", "00:30", wspd=10, visib="10", temp=5.0, clouds=[]),
        qa("01:10", "01:30", wspd=30, wgst=40, visib="2", fltCat="IFR", temp=3.0, clouds=[("BKN", 800)]) | {"metarType": "SPECI"},
        qa("01:40", "01:50", wspd=12, visib="0.5", fltCat="LIFR", temp=2.0, clouds=[("FEW", 100), ("OVC", 300)]),
        qa("04:10", "04:30", wspd=8, **last),
        qa("04:10", "09:00", wspd=9, rawOb="corrected", **last),
        dict(icaoId="QB", reportTime="2030-01-01T00:20:00Z", fltCat=None, landed="2030-01-01T00:30"),
    ).write.parquet(f"{root}/metar_reports.parquet")
    hours = lambda a, b: {"timeFrom": epoch(f"2030-01-01T{a}:00"), "timeTo": epoch(f"2030-01-01T{b}:00")}
    bulletins(
        spark,
        dict(icaoId="QA", issueTime="2029-12-31T22:00:00Z", rawTAF="TAF AMD QA", landed="2029-12-31T22:05", periods=[
            hours("00", "03") | {"wspd": 12, "visib": 5, "clouds": [{"cover": "OVC", "base": 900}]},
            hours("01", "02") | {"wspd": 30, "visib": 1, "fcstChange": "TEMPO"},
        ]),
        dict(icaoId="QA", issueTime="2030-01-01T01:00:00Z", rawTAF=" TAF COR QA", landed="2030-01-01T01:05", periods=[
            hours("01", "06") | {"wspd": 14, "visib": "6+"}]),
    ).write.parquet(f"{root}/taf_bulletins.parquet")
    airports(spark, "QA", "QC").write.parquet(f"{root}/airport_directory.parquet")
    body = json.dumps([{"icaoId": "QA", "new": 1}, {k: None for k in ("icaoId", "reportTime")}])
    spark.createDataFrame([(1, "metar", at("2030-01-01T00:30"), None, 200, body)], schemas.FEED_RESPONSES).write.parquet(f"{root}/feed_responses.parquet")
    return root


LOW, WIND = "QA_LOWVIS_20300101T011000", "QA_WIND_20300101T011000"
hour = lambda h: at(f"2030-01-01T{h:02d}:00")

EXPECTED = {
    "hazard_flags": ("obs_time is_low_visibility is_high_wind", [
        (at("2030-01-01T00:10"), False, False), (at("2030-01-01T00:20"), False, False), (at("2030-01-01T01:10"), True, True),
        (at("2030-01-01T01:40"), True, False), (at("2030-01-01T04:10"), False, False)]),
    "lowest_ceiling": ("id lowest_ceiling_ft layers", [
        ("QA_20300101T001000", None, 0), ("QA_20300101T011000", 800, 1), ("QA_20300101T014000", 300, 2), ("QA_20300101T041000", 2500, 1),
        ("QB_20300101T002000", None, 0), ("QA_20291231T220000_p01", 900, 1), ("QA_20291231T220000_p02", None, 0), ("QA_20300101T010000_p01", None, 0)]),
    "forecast_flight_category": ("taf_period_id forecast_flt_cat", [
        ("QA_20291231T220000_p01", "IFR"), ("QA_20291231T220000_p02", "IFR"), ("QA_20300101T010000_p01", "VFR")]),
    "category_match": ("category_matched", [(False,)] * 6 + [(True,)] * 2),
    "category_confusion": ("station_id forecast_flt_cat actual_flt_cat pairs", [
        ("QA", "IFR", "VFR", 1), ("QA", "IFR", "IFR", 2), ("QA", "IFR", "LIFR", 2),
        ("QA", "VFR", "IFR", 1), ("QA", "VFR", "LIFR", 1), ("QA", "VFR", "MVFR", 1)]),
    "hourly_conditions": (
        "station_id observation_hour observations flight_category avg_visibility_miles avg_wind_speed_kt max_wind_gust_kt avg_ceiling_ft "
        "is_low_visibility_hour is_high_wind_hour", [
            ("QA", hour(0), 1, "VFR", 10.0, 10.0, None, None, False, False), ("QA", hour(1), 2, "LIFR", 1.25, 21.0, 40, 450, True, True),
            ("QA", hour(4), 1, "MVFR", 6.0, 9.0, None, 2500, False, False), ("QB", hour(0), 1, None, None, None, None, None, False, False)]),
    "low_visibility_events": ("event_id event_end duration_hours observations min_visibility_miles min_flight_category", [
        (LOW, at("2030-01-01T04:10"), 3.0, 2, 0.5, "LIFR")]),
    "wind_disruption_windows": ("event_id event_end duration_hours observations peak_wind_speed_kt peak_gust_kt", [
        (WIND, at("2030-01-01T01:40"), 0.5, 1, 30, 40)]),
    "event_was_forecast": ("event_id was_forecast", [(LOW, True), (WIND, True)]),
    "monthly_episode_summary": ("station_id kind month episodes open_episodes total_hours longest_hours", [
        ("QA", "LOWVIS", DAY, 1, 0, 3.0, 3.0), ("QA", "WIND", DAY, 1, 0, 0.5, 0.5)]),
    "accuracy_by_horizon": (
        "issue_date forecast_hours_out total_periods pairs category_match_rate avg_visibility_error_miles avg_wind_error_kt accuracy_score", [
            (EVE, 6, 2, 5, 0.4, 2.8, 7.6, 140 / 3), (DAY, 6, 1, 3, 0.0, 21.5 / 3, 23 / 3, 200 / 9)]),
    "accuracy_by_change_type": ("change_type pairs wind_accuracy_rate visibility_accuracy_rate avg_wind_error_kt", [
        ("BASE", 6, 4 / 6, 0.0, 43 / 6), ("TEMPO", 2, 0.5, 1.0, 9.0)]),
    "monthly_accuracy_trend": ("month pairs wind_accuracy_rate avg_wind_error_kt rate_change", [
        (dt.date(2029, 12, 1), 5, 0.6, 7.6, None), (DAY, 3, 2 / 3, 23 / 3, 2 / 3 - 0.6)]),
    "forecast_bias": (
        "pairs wind_pairs mean_wind_bias_kt visibility_pairs mean_visibility_bias_miles over_forecast_share", [(8, 8, -0.875, 8, 2.9375, 0.5)]),
    "forecast_accuracy": ("total_verifications wind_accuracy_rate visibility_accuracy_rate avg_wind_error_kt avg_visibility_error_miles", [
        (8, 0.625, 0.25, 7.6, 4.44)]),
    "latest_bulletin_verification": ("pairs wind_verifications wind_accuracy_rate avg_wind_error_kt", [(4, 4, 0.75, 6.25)]),
    "unverified_observations": ("station_id observations verified_observations unverified_observations first_unverified_obs_time", [
        ("QA", 4, 4, 0, None), ("QB", 1, 0, 1, at("2030-01-01T00:20"))]),
    "current_forecast": ("taf_period_id forecast_wind_speed_kt forecast_visibility_miles", [("QA_20300101T010000_p01", 14, 10.0)]),
    "hourly_risk": (
        "station_id score_hour visibility_score ceiling_score wind_score forecast_confidence_score composite_risk_score risk_level", [
            ("QA", hour(0), 0, 0, 30, 50, 19, "LOW"), ("QA", hour(1), 100, 100, 100, 100, 80, "SEVERE"),
            ("QA", hour(4), 25, 25, 27, 57, 29, "MODERATE"), ("QB", hour(0), 0, 0, 0, 50, 10, "LOW")]),
    "risk_level_changes": ("score_hour previous_hour previous_level risk_level composite_risk_score", [
        (hour(1), hour(0), "LOW", "SEVERE", 80), (hour(4), hour(1), "SEVERE", "MODERATE", 29)]),
    "daily_station_summary": (
        "station_id observations specials min_temp_c max_temp_c max_wind_kt min_visibility_miles low_category_hours worst_flight_category", [
            ("QA", 4, 1, 2.0, 5.0, 40, 0.5, 1, "LIFR"), ("QB", 1, 0, None, None, None, None, 0, None)]),
    "regional_conditions": ("country state stations observations low_category_share max_wind_kt", [
        ("US", "TS", 1, 4, 0.5, 40), (None, None, 1, 1, 0.0, None)]),
    "unlisted_stations": ("station_id kind observations first_obs_time", [
        ("QB", "unlisted", 1, at("2030-01-01T00:20")), ("QC", "silent", 0, None)]),
    "missing_report_hours": ("station_id expected_hours hours_with_reports missing_hours longest_gap_hours", [("QA", 5, 3, 2, 2), ("QB", 1, 1, 0, 0)]),
    "amendment_frequency": ("issue_date bulletins amendments corrections", [(EVE, 1, 1, 0), (DAY, 1, 0, 1)]),
    "late_arrivals": ("data_type station_id event_date late_rows max_delay_hours", [("metar", "QA", DAY, 1, 4 + 5 / 6)]),
    "delivery_redundancy": ("data_type landing_date rows keys exact_repeats changed_versions", [
        ("metar", DAY, 6, 5, 0, 1), ("taf", EVE, 1, 1, 0, 0), ("taf", DAY, 1, 1, 0, 0)]),
    "observation_corrections": ("obs_time versions first_ingested_at last_ingested_at final_raw_ob", [
        (at("2030-01-01T04:10"), 2, at("2030-01-01T04:30"), at("2030-01-01T09:00"), "corrected")]),
    "ingestion_audit": ("ingested_at data_type stations records_fetched records_written records_unplaced", [
        (at(f"2030-01-01T{t}"), "metar", s, len(s), len(s), 0)
        for t, s in (("00:30", ("QA", "QB")), ("01:30", ("QA",)), ("01:50", ("QA",)), ("04:30", ("QA",)), ("09:00", ("QA",)))
    ] + [(at("2029-12-31T22:05"), "taf", ("QA",), 1, 1, 0), (at("2030-01-01T01:05"), "taf", ("QA",), 1, 1, 0)]),
    "quality_gate": ("checks failed_checks passed", [(9, 1, False)]),
    "check_row_count": ("table_name row_count", [
        ("bronze_observations", 5), ("bronze_forecasts", 2), ("enriched_observations", 5), ("forecast_periods", 3),
        ("forecast_actuals", 8), ("airport_conditions", 2), ("forecast_accuracy", 1), ("airport_risk", 2)]),
}


def plain(rows):
    fix = lambda v: round(v, 9) if isinstance(v, float) else tuple(v) if isinstance(v, list) else v
    return sorted((tuple(map(fix, r)) for r in rows), key=repr)


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, folder, name):
    columns, rows = EXPECTED[name]
    assert plain(getattr(jobs, name)(spark, folder).select(*columns.split()).collect()) == plain(rows)


def test_conditions_as_known_at_an_instant(spark, folder):
    board = jobs.conditions_as_of(spark, folder, at("2030-01-01T01:45"))
    assert plain(board.select("station_id", "obs_time", "flt_cat").collect()) == [
        ("QA", at("2030-01-01T01:10"), "IFR"), ("QB", at("2030-01-01T00:20"), None)
    ]


def test_schema_drift(spark, folder):
    drift = {(r.key, r.kind): r.records for r in jobs.check_schema_drift(spark, folder).collect()}
    assert drift["new", "unexpected"] == 1 and drift["reportTime", "missing"] == 1 and drift["wspd", "missing"] == 2
    assert ("icaoId", "missing") not in drift and len(drift) == 22
