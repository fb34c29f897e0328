"""The poller-style station parameter."""

from pyspark.sql import functions as F

from aerowx import jobs
from aerowx.plans.ingestion import parse_station_list
from aerowx.sources import tables
from tests.compare import data_dir


def test_parse_station_list():
    assert parse_station_list(" qxhb, QAAB ,,qaac") == ["QXHB", "QAAB", "QAAC"]
    assert parse_station_list(" , ,") == []
    assert parse_station_list(None) == []


def test_empty_request_means_every_listed_airport(spark):
    root = data_dir("sf0.01")
    got = jobs.select_stations(spark, root, stations=" , ")
    listed = [r[0] for r in tables.airport_directory(spark, root).select("icao_id").collect()]
    want = tables.metar_reports(spark, root).where(F.col("icaoId").isin(*listed))
    assert got.count() == want.count() > 0
    assert {r[0] for r in got.select("icaoId").distinct().collect()} <= set(listed)


def test_codes_match_exactly_as_sent(spark):
    root = data_dir("odd")
    got = jobs.select_stations(spark, root, stations="qxhb")
    want = tables.metar_reports(spark, root).where(F.col("icaoId") == "QXHB")
    assert got.count() == want.count() > 0
