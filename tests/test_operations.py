"""Flight-operation jobs against values worked out by hand or by brute force."""

import math
import random

from aerowx import jobs
from aerowx.plans import operations
from tests.compare import data_dir
from tests.rows import at


def test_crosswind_and_coverage(spark):
    seen = spark.createDataFrame(
        [("QA", at("2030-01-01T00:00"), 270, 20), ("QA", at("2030-01-01T01:00"), None, 0), ("QA", at("2030-01-01T02:00"), None, 9),
         ("QA", at("2030-01-01T03:00"), 180, 16), ("QB", at("2030-01-01T00:00"), 90, 5)],
        "station_id string, obs_time timestamp, wind_dir_deg int, wind_speed_kt int",
    )
    ends = spark.createDataFrame(
        [(1, "QA", "36", 360), (2, "QA", "18", 180), (3, "QA", "30", 300), (4, "QA", "xx", None)],
        "runway_id long, icao_id string, runway_end string, heading_deg int",
    )
    winds = operations.runway_crosswind(seen, ends)
    got = {(r.obs_time.hour, r.runway_id): (r.crosswind_kt, r.headwind_kt) for r in winds.collect()}
    assert got[0, 1] == got[0, 2] == (20.0, 0.0) and got[0, 3] == (10.0, 17.3)
    assert got[1, 1] == (0.0, 0.0) and got[2, 1] == (None, None) and got[0, 4] == (None, None)
    assert got[3, 1] == (0.0, -16.0) and got[3, 2] == (0.0, 16.0) and got[3, 3] == (13.9, -8.0)
    coverage = {r.limit_kt: (r.observations, r.covered_observations) for r in operations.runway_wind_coverage(winds).collect()}
    assert coverage == {10.5: (3, 3), 13.0: (3, 3), 16.0: (3, 3), 20.0: (3, 3)}
    only = operations.runway_wind_coverage(winds.where("runway_id = 1"))
    assert {r.limit_kt: r.coverage for r in only.collect()} == {10.5: 2 / 3, 13.0: 2 / 3, 16.0: 2 / 3, 20.0: 1.0}


def test_airport_comparison(spark):
    hours = [("QA", "2030-01-01T00:00", True, False), ("QA", "2030-01-31T23:00", False, True), ("QA", "2030-01-02T00:00", False, False),
             ("QA", "2030-01-03T00:00", True, True), ("QB", "2030-01-01T00:00", False, False), ("QC", "2030-01-01T00:00", False, False),
             ("QA", "2030-02-01T00:00", False, False)]
    hourly = spark.createDataFrame(
        [(s, at(t), low, wind) for s, t, low, wind in hours],
        "station_id string, observation_hour timestamp, is_low_visibility_hour boolean, is_high_wind_hour boolean",
    )
    pairs = spark.createDataFrame(
        [("QA", at("2030-01-05T00:00"), 1), ("QA", at("2030-01-05T00:00"), 0), ("QA", at("2030-01-05T00:00"), None)],
        "station_id string, actual_obs_time timestamp, wind_speed_accurate int",
    )
    got = {(r.station_id, r.month.month): tuple(r)[2:] for r in operations.airport_comparison(hourly, pairs).collect()}
    assert got["QA", 1] == (4, 0.5, 0.5, 0.75, 0.5, 3, 0.5)
    assert got["QB", 1] == got["QC", 1] == (1, 0.0, 0.0, 0.0, None, 1, 0.5)
    assert got["QA", 2] == (1, 0.0, 0.0, 0.0, None, 1, 0.0)


def test_forecast_skill(spark):
    seen = spark.createDataFrame(
        [("QA", at("2030-01-01T00:00"), 10, 8.0), ("QA", at("2030-01-03T05:00"), 20, None), ("QA", at("2030-01-03T06:01"), 99, 1.0)],
        "station_id string, obs_time timestamp, wind_speed_kt int, visibility_miles double",
    )
    issue = at("2030-01-03T05:00")
    pairs = spark.createDataFrame(
        [("QA", issue, at("2030-01-03T11:00"), 14, 5.0, 12, 8.0), ("QA", issue, at("2030-01-03T11:01"), 14, None, 12, 6.0),
         ("QA", issue, issue, 0, 0.0, 50, 9.0), ("QB", issue, at("2030-01-03T06:00"), 5, 5.0, 5, 5.0)],
        "station_id string, taf_issue_time timestamp, actual_obs_time timestamp, forecast_wind_speed_kt int, "
        "forecast_visibility_miles double, actual_wind_speed_kt int, actual_visibility_miles double",
    )
    got = {(r.station_id, r.measure, r.lead_band): tuple(r)[3:] for r in operations.forecast_skill(pairs, seen).collect()}
    assert got == {
        ("QA", "wind", "0-6"): (1, 2.0, 8.0, 0.75),
        ("QA", "wind", "6-12"): (1, 2.0, 8.0, 0.75),
        ("QA", "visibility", "0-6"): (1, 3.0, 0.0, None),
    }


def test_nearest_alternates_against_all_airports(spark):
    rng = random.Random(5)
    places = {f"Q{n:03d}": (rng.uniform(-70, 75), rng.uniform(-180, 180)) for n in range(60)}
    places |= {"QFAR": (-80.0, 0.0), "QTWA": (10.0, 20.0), "QTWB": (10.0, 20.0)}
    hours = [(s, h, rng.choice(["VFR", "MVFR", "IFR", "LIFR"])) for s in [*places, "QOUT"] for h in range(6) if rng.random() < 0.8]
    hours += [("QFAR", 7, "IFR")]
    hourly = spark.createDataFrame(
        [(s, at(f"2030-01-01T{h:02d}:00"), c, c in ("IFR", "LIFR")) for s, h, c in hours],
        "station_id string, observation_hour timestamp, flight_category string, is_low_visibility_hour boolean",
    )
    directory = spark.createDataFrame([(s, *p) for s, p in places.items()], "icao_id string, latitude double, longitude double")

    def distance(a, b):
        (la, oa), (lb, ob) = ([math.radians(x) for x in places[s]] for s in (a, b))
        half = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(half))

    expected = {}
    for s, h, c in hours:
        if s in places and c in ("IFR", "LIFR"):
            near = [(round(distance(s, o), 6), o, oc) for o, oh, oc in hours if oh == h and o in places and o != s and oc in ("VFR", "MVFR")]
            expected[s, h] = min(near, default=(None, None, None))
    got = {
        (r.station_id, r.observation_hour.hour): (r.distance_km if r.distance_km is None else round(r.distance_km, 6), r.alternate_id, r.alternate_category)
        for r in operations.nearest_alternates(hourly, directory).collect()
    }
    assert got == expected


def test_seasonal_patterns_cover_every_reporting_station(spark):
    found = jobs.seasonal_station_clusters(spark, data_dir("sf0.01")).toPandas()
    assert set(found.season) <= {"winter", "spring", "summer", "autumn"}
    assert not found.duplicated(["station_id", "season"]).any()
    low = found.groupby("pattern").low_visibility_share.mean()
    assert len(low) == operations.PATTERNS and low.is_monotonic_increasing


def test_delay_risk_tells_departures_apart(spark):
    found = jobs.delay_risk_predictor(spark, data_dir("sf0.1")).toPandas()
    assert found.delay_risk.between(0, 1).all()
    # Departures that weren't learned from: the riskier half is late more often.
    tested = found[found.tested_departures > 0].sort_values("delay_risk")
    half = len(tested) // 2
    share = lambda part: part.tested_delayed.sum() / part.tested_departures.sum()
    assert share(tested[half:]) > 1.25 * share(tested[:half])
