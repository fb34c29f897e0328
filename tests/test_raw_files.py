"""Landing and scanning raw JSON: records round-trip, corrupt files are
reported instead of failing, and the CSV directory reads with its schema."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from aerowx import jobs
from aerowx.plans import ingestion
from aerowx.sources import rawfiles, schemas, tables
from aerowx.sources.layerstore import LayerStore
from tests.compare import data_dir
from tests.rows import airports


def test_landed_records_round_trip(spark, scratch):
    root = data_dir("sf0.01")
    decoded = ingestion.decode_responses(tables.feed_responses(spark, root))
    raw = f"{scratch}/raw"
    ingestion.land_records(decoded, raw)
    for feed in ("metar", "taf"):
        scanned, rejects = rawfiles.tolerant_scan(spark, f"{raw}/data_type={feed}", feed)
        assert rejects.count() == 0
        want = decoded.where(F.col("feed") == feed)
        assert scanned.count() == want.count()
        got_keys = sorted(((r[0] or ""), r[1]) for r in scanned.select("icaoId", "_meta.data_type").collect())
        want_keys = sorted(
            ((r[0] or ""), feed)
            for r in want.select(F.get_json_object("record", "$.icaoId")).collect()
        )
        assert got_keys == want_keys
    # event-date folders
    folders = {d for d in os.listdir(f"{raw}/data_type=metar") if d.startswith("year=")}
    assert folders


def test_tolerant_scan_reports_corrupt_file(spark, scratch):
    folder = f"{scratch}/landing/2025/01/01"
    os.makedirs(folder)
    # made-up records for the test: one good pretty-printed file, one truncated
    with open(f"{folder}/QAAA_20250101T000000.json", "w") as f:
        f.write('{\n  "icaoId": "QAAA",\n  "reportTime": "2025-01-01T00:00:00.000Z",\n  "temp": 1.5\n}\n')
    with open(f"{folder}/QAAB_20250101T000000.json", "w") as f:
        f.write('{\n  "icaoId": "QAAB",\n  "reportTime": ')
    good, rejects = rawfiles.tolerant_scan(
        spark, f"{scratch}/landing", "metar", multi_line=True, pattern="*.json"
    )
    assert [r.icaoId for r in good.collect()] == ["QAAA"]
    assert good.first().temp == "1.5"
    bad = rejects.collect()
    assert len(bad) == 1 and bad[0].source_file.endswith("QAAB_20250101T000000.json")


def test_airports_csv(spark, scratch):
    path = f"{scratch}/airports.csv"
    with open(path, "w") as f:
        f.write("icao_id,iata_id,airport_name,city,state,country,latitude,longitude,elevation_ft,timezone,climate_notes\n")
        f.write("QAAA,AAA,Test Field,Testville,TS,US,40.5,-73.25,13,America/New_York,\n")
    row = rawfiles.read_airports_csv(spark, path).first()
    assert row.icao_id == "QAAA" and row.latitude == 40.5 and row.elevation_ft == 13


def test_landing_quarantines_rejected_bodies(spark, scratch):
    root = data_dir("sf0.01")
    decoded = jobs.land_raw_feeds(spark, root, raw_root=f"{scratch}/raw")
    quarantined = LayerStore(spark, f"{scratch}/raw/_landing").read("rejected_responses")
    rejects = jobs.response_rejects(spark, root, quarantine_root=f"{scratch}/q")
    assert quarantined.count() == rejects.count() > 0
    bodies = tables.feed_responses(spark, root).select("response_id", "body")
    kept = quarantined.select("response_id", "body")
    assert kept.exceptAll(bodies).count() == 0 and kept.where("body is not null").count() > 0
    # every decoded record landed under its feed and event-date folders
    landed = spark.read.text(f"{scratch}/raw/data_type=*/year=*/month=*/day=*")
    assert landed.count() == decoded.count()


def _responses(spark, *bodies):
    """Responses made up for the test: (id, feed, minute of the request, body)."""
    rows = [(i, feed, dt.datetime(2030, 5, 1, 12, minute), None, 200, body) for i, feed, minute, body in bodies]
    return spark.createDataFrame(rows, schemas.FEED_RESPONSES)


def test_responses_become_bronze_rows_and_a_risk_board(spark, scratch):
    first = '{"icaoId":"QAAA","reportTime":"2030-05-01T11:50:00Z","wspd":%s,"wdir":"270","visib":2.5,"clouds":[{"cover":"BKN","base":800}],"fltCat":"IFR","new":{"a":1}}'
    period = '{"timeFrom":1903852800,"timeTo":1903874400,"wspd":10,"extra":[1]}'
    _responses(
        spark,
        (1, "metar", 0, "[" + first % 5 + "," + first % 7 + "]"),
        (2, "metar", 0, "[" + first % 9 + ',{"reportTime":"2030-05-01T11:50:00Z"},{"icaoId":"QBBB","reportTime":"12:30"}]'),
        (3, "metar", 1, "[" + first % 3),
        (4, "taf", 1, '[{"icaoId":"QAAA","issueTime":"2030-05-01T05:00:00Z","fcsts":[' + period + "]}]"),
        (5, "taf", 2, None),
    ).write.parquet(f"{scratch}/feed_responses.parquet")
    airports(spark, "QAAA").write.parquet(f"{scratch}/airport_directory.parquet")
    (row,) = jobs.responses_to_bronze_observations(spark, scratch).collect()
    # Landed together: the later position wins over the later response.
    assert (row.station_id, row.wind_speed_kt, row.wind_dir_deg, row.visibility_miles, row.ceiling_ft) == ("QAAA", 7, 270, 2.5, 800)
    (taf,) = jobs.responses_to_bronze_forecasts(spark, scratch).collect()
    assert json.loads(taf.forecast_periods_json) == [json.loads(period)] and taf.init_wind_speed_kt == 10
    with open(f"{scratch}/directory.csv", "w") as f:
        f.write("icao_id,iata_id,airport_name,city,state,country,latitude,longitude,elevation_ft,timezone,climate_notes\n")
        f.write("QAAA,AAA,From CSV,Town,TS,US,40.5,-73.25,13,UTC,\n")
    (risk,) = jobs.responses_to_risk(spark, scratch, f"{scratch}/wh", f"{scratch}/directory.csv").collect()
    # 0.5 x 60 + 0.3 x 21 + 0.2 x 0 = 36.3; the forecast was 3 kt off
    assert (risk.airport_name, risk.total_verifications, risk.avg_wind_error_kt, risk.composite_risk_score) == ("From CSV", 1, 3.0, 36)
    assert LayerStore(spark, f"{scratch}/wh").read("forecast_actuals").count() == 1


def test_no_usable_response_gives_empty_tables(spark, scratch):
    _responses(spark, (1, "metar", 0, "<html>"), (2, "taf", 0, "")).write.parquet(f"{scratch}/feed_responses.parquet")
    airports(spark, "QAAA").write.parquet(f"{scratch}/airport_directory.parquet")
    assert jobs.responses_to_risk(spark, scratch).collect() == []


def test_broken_lines_of_the_raw_layer_are_kept_as_rejects(spark, scratch):
    body = '[{"icaoId":"QAAA","reportTime":"2030-05-01T11:50:00Z"}]'
    _responses(spark, (1, "metar", 0, body)).write.parquet(f"{scratch}/feed_responses.parquet")
    folder = f"{scratch}/raw/data_type=metar/year=2030/month=05/day=01"
    os.makedirs(folder)
    with open(f"{folder}/older.txt", "w") as f:
        # made up for the test: a line cut short, and a whole one
        f.write('{"icaoId":"QBBB","repor\n{"icaoId":"QCCC","reportTime":"2030-05-01T10:00:00Z"}\n')
    rows = jobs.responses_to_bronze_observations(spark, scratch, f"{scratch}/wh", f"{scratch}/raw").collect()
    assert sorted(r.station_id for r in rows) == ["QAAA", "QCCC"]
    (reject,) = LayerStore(spark, f"{scratch}/wh").read("rejected_metar_lines").collect()
    assert reject.text == '{"icaoId":"QBBB","repor' and reject.source_file.endswith("day=01/older.txt")

    with open(f"{scratch}/airports.csv", "w") as f:
        f.write("icao_id,iata_id,airport_name,city,state,country,latitude,longitude,elevation_ft,timezone,climate_notes\n")
        f.write("QAAA,AAA,Test Field,Testville,TS,US,40.5,-73.25,13,America/New_York,\n")
    (day,) = jobs.restore_raw_layer(spark, f"{scratch}/raw", f"{scratch}/airports.csv", f"{scratch}/new").collect()
    assert tuple(day) == ("metar", dt.date(2030, 5, 1), 3, 1, 2, 1)
    store = LayerStore(spark, f"{scratch}/new")
    assert store.read("bronze_observations").count() == 2 and store.read("bronze_forecasts").count() == 0
    assert store.read("rejected_metar_lines").count() == 1
