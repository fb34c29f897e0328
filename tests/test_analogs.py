"""Analog days against a comparison of every day with all earlier ones."""

import pyarrow as pa
import pytest

from aerowx import jobs
from aerowx.plans import analogs
from tests.compare import assert_same, data_dir, duckdb_over


@pytest.mark.parametrize("scale,limits", [("sf0.01", {}), ("odd", {}), ("sf0.01", {"CELL_DAYS": 8, "SEARCHED_FIRST": 2, "BLOCK_DAYS": 5})])
def test_distances_equal_an_exhaustive_search(spark, monkeypatch, scale, limits):
    for name, value in limits.items():
        monkeypatch.setattr(analogs, name, value)
    root = data_dir(scale)
    found = jobs.analog_days(spark, root).cache()
    assert assert_same(found.select("station_id", "obs_date", "analog_rank", "distance"), duckdb_over(root), analogs.ANALOG_DISTANCES_SQL) > 0
    assert found.where("analog_date >= obs_date").isEmpty()
    assert found.select("station_id", "obs_date", "analog_station_id", "analog_date").distinct().count() == found.count()


def made_up(spark, days):
    """Made-up reports, one for each quarter of a day; the wind tells the days apart."""
    rows = spark.range(4 * days).selectExpr(
        "'QA' as station_id", "timestamp'2030-01-01' + make_dt_interval(0, cast(6 * id as int)) as obs_time",
        "5D as temp_c", "cast(pow(id div 4 - 3, 2) as int) as wind_speed_kt", "0.1D as visibility_miles", "1013.2D as altimeter_hpa",
    )
    return analogs.analog_days(rows)


def test_measures_that_never_vary_count_as_nothing(spark):
    found = {(r.obs_date.day, r.analog_rank): (r.analog_date.day, r.distance) for r in made_up(spark, 7).collect()}
    assert found[7, 1] == (1, 0.0) and found[6, 1] == (2, 0.0) and found[2, 1][0] == 1
    assert max(rank for day, rank in found if day == 7) == 5 and (1, 1) not in found


def test_no_days(spark):
    assert made_up(spark, 0).collect() == []


def test_days_beyond_the_bound_are_left_out():
    days = lambda numbers, **more: pa.table({"station_id": ["QA"] * len(numbers), "day": pa.array(numbers, pa.int32()), "vector": [[float(n)] * 16 for n in numbers], **more})
    found = analogs._search_block(days([9, 5], bound=[8.0, float("inf")]), days([1, 3, 7, 8, 9]))
    assert sorted((r["day"], r["other_day"], r["distance"]) for r in found.to_pylist()) == [(5, 1, 16.0), (5, 3, 8.0), (9, 7, 8.0), (9, 8, 4.0)]
