"""Whether an episode was forecast, on rows built for the test."""

import datetime as dt

from aerowx.plans import hazards

T = dt.datetime(2025, 3, 1)


def h(x: float) -> dt.datetime:
    return T + dt.timedelta(hours=x)


def test_event_was_forecast_cases(spark):
    episodes = spark.createDataFrame(
        [
            ("W1", "WIND", "QAAA", h(10), h(12), h(13), 3.0),
            ("W2", "WIND", "QAAB", h(10), h(12), h(13), 3.0),
            ("L1", "LOWVIS", "QAAC", h(10), h(12), None, None),
            ("L2", "LOWVIS", "QAAD", h(10), h(12), h(13), 3.0),
            ("L3", "LOWVIS", "QAAE", h(10), h(10), h(11), 1.0),
        ],
        "event_id string, kind string, station_id string, event_start timestamp, "
        "last_flagged_time timestamp, event_end timestamp, duration_hours double",
    )
    periods = spark.createDataFrame(
        [
            # wind forecast issued before the start, overlapping: forecast
            ("QAAA", h(9), h(11), h(13), 30, None, 6.0),
            # issued after the start: not counted
            ("QAAB", h(10.5), h(11), h(13), 40, None, 6.0),
            # low visibility with reversed bounds that still meet the rule
            # (valid_from <= last flagged and valid_to > start): counted
            ("QAAC", h(8), h(11), h(10.5), 5, None, 2.0),
            # NULL bound and a wind-only period at a low-visibility station
            ("QAAD", h(8), None, h(13), 5, None, 0.5),
            ("QAAD", h(8), h(9), h(13), 50, None, 10.0),
            # ends exactly at the start: no overlap
            ("QAAE", h(8), h(9), h(10), 5, None, 0.5),
        ],
        "station_id string, issue_time timestamp, period_valid_from timestamp, "
        "period_valid_to timestamp, forecast_wind_speed_kt int, forecast_wind_gust_kt int, "
        "forecast_visibility_miles double",
    ).selectExpr("*", "named_struct('clouds', array(named_struct('cover', 'FEW', 'base', '5000'))) AS period")
    got = {r.event_id: r.was_forecast for r in hazards.event_was_forecast(episodes, periods).collect()}
    assert got == {"W1": True, "W2": False, "L1": True, "L2": False, "L3": False}
