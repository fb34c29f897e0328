"""Comparison with nearby airports, wind over the years and calibrated chances."""

import itertools
import math
import random

import numpy as np
import pytest

from aerowx import jobs
from aerowx.operators.nearby import near_airports
from aerowx.plans import briefings, calibration, climate, network, operations
from aerowx.sources.layerstore import LayerStore
from tests.compare import assert_same, data_dir, duckdb_over

CASES = [
    ("neighbour_check", jobs.neighbour_check, network.NEIGHBOUR_CHECK_SQL),
    ("weather_systems", jobs.weather_systems, network.WEATHER_SYSTEMS_SQL),
    ("departure_briefings", jobs.departure_briefings, briefings.DEPARTURE_BRIEFINGS_SQL),
    ("gust_return_levels", jobs.gust_return_levels, climate.GUST_RETURN_LEVELS_SQL),
    ("weather_delay_cost", jobs.weather_delay_cost, operations.WEATHER_DELAY_COST_SQL),
    ("probability_calibration", jobs.probability_calibration, calibration.PROBABILITY_CALIBRATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, sql):
    root = data_dir(scale)
    assert assert_same(job(spark, root), duckdb_over(root), sql) >= 0


@pytest.mark.parametrize("asked_first", [15, 2])
def test_neighbours_match_sql_also_if_the_nearest_are_silent(spark, monkeypatch, asked_first):
    """Lower limits than usual, and more neighbours, so that many readings are reported."""
    monkeypatch.setattr(network, "ASKED_FIRST", asked_first)
    monkeypatch.setattr(network, "CHECKED_MEASURES", tuple((m, c, 2.0) for m, c, _ in network.CHECKED_MEASURES))
    monkeypatch.setattr(network, "NEIGHBOUR_KM", 6000.0)
    sql = network.NEIGHBOUR_CHECK_SQL.replace("km <= 1000", "km <= 6000").replace("10 AS max_off", "2 AS max_off").replace("'altimeter', 15", "'altimeter', 2")
    root = data_dir("sf0.01")
    assert assert_same(jobs.neighbour_check(spark, root), duckdb_over(root), sql) > 100


def test_near_airports_equal_a_comparison_of_all(spark):
    rng = random.Random(5)
    places = {f"Q{n:03d}": (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for n in range(300)}
    places |= {"QN1": (90.0, 0.0), "QN2": (89.0, 170.0), "QD1": (0.0, 180.0), "QD2": (0.0, -179.9), "QD3": (0.0, -179.9)}
    rows = [(k, *v) for k, v in places.items()] + [("QXX", None, 1.0)]
    found = near_airports(spark.createDataFrame(rows, "icao_id string, latitude double, longitude double"), 1000.0).collect()

    def km(a, b):
        (p, l), (q, m) = ([math.radians(x) for x in places[k]] for k in (a, b))
        return 6371 * math.acos(max(-1, min(1, math.sin(p) * math.sin(q) + math.cos(p) * math.cos(q) * math.cos(l - m))))

    want = {(a, b) for a in places for b in places if a != b and km(a, b) <= 1000}
    assert {(r.station_id, r.other_id) for r in found} == want
    assert {("QN1", "QN2"), ("QD1", "QD2")} <= want
    assert {r.other_id: r.place for r in found if r.station_id == "QD1"}["QD3"] == 2


def total(x, cuts):
    bounds = [0, *cuts, len(x)]
    penalty = 3 * math.log(len(x)) * (np.diff(x) ** 2).mean() / 2
    return sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise(bounds)) + penalty * len(cuts)


def test_shifts_are_the_best_of_all_cuts():
    rng = np.random.default_rng(2)
    for n in (6, 13, 14, 20, 25, 30):
        for step in (0, 3, 8):
            x = rng.normal(10, 2, n) + step * (np.arange(n) >= n // 2)
            possible = [c for k in range(4) for c in itertools.combinations(range(7, n - 6), k) if all(b - a >= 7 for a, b in itertools.pairwise(c))]
            want = min(possible or [()], key=lambda c: (total(x, c), len(c), c)) if n >= 14 else ()
            assert tuple(climate.shifts(x)) == tuple(climate.shifts(x + 100)) == tuple(want)
    assert climate.shifts(np.full(40, 5.0)) == []


def test_a_planted_shift_is_found(spark):
    # Made-up winds: 8 knots until 9 April, 15 from then on; one day without a value.
    days = spark.range(200).selectExpr("date_add(date'2030-01-01', cast(id as int)) as day", "id").where("id <> 50")
    rows = days.selectExpr(
        "'QA' as station_id", "cast(day as timestamp) as obs_time", "cast(if(id < 98, 8, 15) + id % 3 as int) as wind_speed_kt"
    )
    (found,) = climate.wind_regime_changes(rows).collect()
    assert (str(found.change_date), found.days_before, found.days_after) == ("2030-04-09", 97, 102)
    assert found.mean_after_kt - found.mean_before_kt == pytest.approx(7, abs=0.1)


def test_only_readings_still_in_question_are_stored(spark, monkeypatch, scratch):
    monkeypatch.setattr(network, "new_work_dir", lambda *_: scratch)
    found = jobs.neighbour_check(spark, data_dir("sf0.01")).count()
    store = LayerStore(spark, scratch)
    assert store.row_count("asked_first") == found < store.row_count("deviations")


def test_a_reading_s_neighbours_are_listed_once_to_judge_it(spark, monkeypatch):
    plans, write = {}, LayerStore.write

    def noted_write(self, table, rows, *rest):
        plans[table] = rows._jdf.queryExecution().optimizedPlan().toString()
        return write(self, table, rows, *rest)

    monkeypatch.setattr(LayerStore, "write", noted_write)
    jobs.neighbour_check(spark, data_dir("sf0.001"))
    # Once in the filter, once for the readings that pass it.
    assert plans["asked_first"].count("slice(") == 2
    # The usual values come to the hourly ones, which aren't moved again.
    assert "rightHint=(strategy=broadcast)" in plans["deviations"]
