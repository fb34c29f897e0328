"""Physical plans: no Python evaluation, no cartesian or nested-loop joins,
and per-station ordered windows split by day."""

import re

import pytest

from aerowx import jobs
from aerowx.plans.layers import WeatherLayers
from tests.compare import data_dir

JOBS = [
    "bronze_observations", "forecast_periods", "forecast_actuals", "airport_conditions",
    "forecast_accuracy", "airport_risk", "hourly_conditions", "low_visibility_events",
    "wind_disruption_windows", "event_was_forecast", "accuracy_by_horizon", "hourly_risk",
    "risk_level_changes", "missing_report_hours", "delivery_redundancy", "ingestion_audit",
    "data_quality_report", "latest_bulletin_verification", "daily_station_summary",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cartesian_work(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in text, (name, op)


def test_episode_windows_are_chunked_by_day(spark):
    text = plan_text(jobs.low_visibility_events(spark, data_dir("sf0.001")))
    windows = [line for line in text.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows
    for line in windows:
        partition = re.findall(r"\], \[([^\]]*)\], \[", line)[-1].split(", ")
        # keyed by station alone, a window may only run over the per-day
        # summary rows (ordered by the day chunk), never over the observations
        if len(partition) == 1 and partition[0].startswith("station_id"):
            assert "_chunk" in line.split("windowspecdefinition(")[1].split(")")[0], line


def scanned_columns(spark, df) -> set[str]:
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = df._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    found = set()
    for fields in re.findall(r"ReadSchema: struct<(.*)>", text):
        found |= set(re.findall(r"(\w+):", fields))
    return found


def test_queries_scan_only_what_they_need(spark):
    root = data_dir("sf0.001")
    hazards = scanned_columns(spark, jobs.hazard_flags(spark, root))
    assert hazards and not hazards & {"rawOb", "wxString", "clouds", "receiptTime", "qcField", "dewp", "slp", "precip"}
    bulletins = scanned_columns(spark, jobs.amendment_frequency(spark, root))
    assert "rawTAF" in bulletins and not bulletins & {"fcsts", "bulletinTime", "validTimeFrom", "lon"}


def test_newest_observations_take_one_row_per_station_through_the_shuffle(spark):
    text = plan_text(WeatherLayers(spark, data_dir("sf0.001")).latest_conditions)
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", text)
    assert keys and not any("obs_time" in k for k in keys)
