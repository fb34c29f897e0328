"""Streaming jobs resume from their checkpoints without loss or duplication,
and replaying input changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from aerowx.plans import bronze, incremental
from aerowx.sources import tables
from aerowx.sources.layerstore import DateTable, LayerStore
from aerowx.streaming import boards, ingest, observations, verification
from tests.compare import data_dir
from tests.rows import airports, bulletins, epoch, reports


def _slices(spark, root, table, n=3):
    """The landed table cut into ``n`` landing-time slices."""
    df = tables.read_table(spark, root, table)
    dates = sorted(r[0] for r in df.select(F.to_date("_meta.ingested_at")).distinct().collect())
    per = -(-len(dates) // n)
    return [df.where(F.to_date("_meta.ingested_at").isin(*dates[i : i + per])) for i in range(0, len(dates), per)]


def _land(df, landing, i):
    df.write.parquet(os.path.join(landing, f"slice={i:04d}"))


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_resumes_and_replays(spark, scratch):
    root = data_dir("odd")
    parts = _slices(spark, root, "metar_reports")
    landing, bronze_root, cp = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/cp"
    _land(parts[0], landing, 0)
    observations.upsert_observations(spark, landing, bronze_root, cp)
    for i, part in enumerate(parts[1:], start=1):
        _land(part, landing, i)
        observations.upsert_observations(spark, landing, bronze_root, cp, max_files_per_trigger=1)
    cols = ["station_id", "obs_time", "ingested_at", "batch_pos", "raw_ob"]
    first = _sorted_rows(observations.read_bronze(spark, bronze_root).select(*cols))
    want = _sorted_rows(bronze.surviving_observations(tables.metar_reports(spark, root)).select(*cols))
    assert first == want
    # a run with no new files is a no-op; replaying an already merged batch changes nothing
    observations.upsert_observations(spark, landing, bronze_root, cp)
    observations.merge_observations(parts[1], observations.WeatherTables(spark, bronze_root).observations)
    assert _sorted_rows(observations.read_bronze(spark, bronze_root).select(*cols)) == want


def test_ingest_restart_equals_single_run(spark, scratch):
    root = data_dir("sf0.001")
    m_parts = _slices(spark, root, "metar_reports")
    t_parts = _slices(spark, root, "taf_bulletins")
    m_land, t_land = f"{scratch}/m", f"{scratch}/t"
    raw, cp = f"{scratch}/raw", f"{scratch}/cp"
    for i in range(len(m_parts)):
        _land(m_parts[i], m_land, i)
        if i < len(t_parts):
            _land(t_parts[i], t_land, i)
        ingest.ingest_raw(spark, m_land, t_land, raw, cp)
    ingest.ingest_raw(spark, m_land, t_land, raw, cp)
    got = _sorted_rows(ingest.raw_layer_summary(spark, raw))
    total = sum(r[2] for r in got)
    assert total == tables.metar_reports(spark, root).count() + tables.taf_bulletins(spark, root).count()
    one_raw, one_cp = f"{scratch}/raw1", f"{scratch}/cp1"
    ingest.ingest_raw(spark, m_land, t_land, one_raw, one_cp)
    assert _sorted_rows(ingest.raw_layer_summary(spark, one_raw)) == got


def test_alerts_not_repeated_after_restart(spark, scratch):
    root = data_dir("sf0.001")
    parts = _slices(spark, root, "metar_reports")
    landing, alerts, cp = f"{scratch}/landing", f"{scratch}/alerts", f"{scratch}/cp"
    for i, part in enumerate(parts):
        _land(part, landing, i)
        boards.hazard_alerts(spark, landing, alerts, cp)
    boards.hazard_alerts(spark, landing, alerts, cp)
    rows = boards.alert_table(spark, alerts).read()
    assert rows.count() == rows.select("station_id", "obs_time").distinct().count() > 0


@pytest.mark.parametrize("job", ["hours", "pairs"])
def test_a_batch_is_typed_once_and_not_held_in_memory(spark, scratch, monkeypatch, job):
    root = data_dir("sf0.001")
    landing = {t: f"{scratch}/{t}" for t in ("metar_reports", "taf_bulletins")}
    for table, folder in landing.items():
        tables.read_table(spark, root, table).write.parquet(folder)
    typed, held = [], []
    typing, replace = bronze.observation_records, DateTable.replace

    def noted_typing(landed):
        typed.append(landed)
        return typing(landed)

    def noted_replace(self, rows, dates):
        held.append(spark.sparkContext._jsc.getPersistentRDDs().size())
        replace(self, rows, dates)

    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    monkeypatch.setattr(bronze, "observation_records", noted_typing)
    monkeypatch.setattr(DateTable, "replace", noted_replace)
    airports, store, checkpoint = tables.airport_directory(spark, root), f"{scratch}/tables", f"{scratch}/cp"
    if job == "hours":
        observations.stream_hourly_conditions(spark, landing["metar_reports"], airports, store, checkpoint)
    else:
        verification.stream_verification(spark, *landing.values(), airports, store, checkpoint, with_board=True)
    assert len(typed) == 1
    assert held and max(held) <= before


def test_only_periods_of_other_issue_dates_are_searched(spark, scratch, monkeypatch):
    """A batch rebuilds the pairs of its bulletins anyway, so only what its
    observations reach besides those needs a search."""
    searched, search = [], incremental.point_in_interval_join

    def noted_search(periods, *rest):
        searched.append(sorted(str(r[0]) for r in periods.select("_issue_date").distinct().collect()))
        return search(periods, *rest)

    monkeypatch.setattr(incremental, "point_in_interval_join", noted_search)
    metar, taf = f"{scratch}/metar", f"{scratch}/taf"
    report = lambda time: dict(icaoId="QAAA", wspd=9, visib="10", reportTime=f"{time}:00Z", landed=time)
    bulletin = lambda day: dict(icaoId="QAAA", issueTime=f"2030-01-0{day}T05:00:00Z", landed=f"2030-01-0{day}T05:05", periods=[
        {"timeFrom": epoch(f"2030-01-0{day}T06:00"), "timeTo": epoch(f"2030-01-0{day + 1}T12:00"), "wspd": 12}])

    def pairs_after(reported, issued):
        reports(spark, *map(report, reported)).write.mode("append").parquet(metar)
        bulletins(spark, *map(bulletin, issued)).write.mode("append").parquet(taf)
        done = verification.stream_verification(spark, metar, taf, airports(spark, "QAAA"), f"{scratch}/tables", f"{scratch}/cp")
        return sorted((str(r.issue_date), str(r.actual_obs_time)[:13]) for r in done.pairs.read().collect())

    first = [("2030-01-01", "2030-01-01 10")]
    assert pairs_after(["2030-01-01T10:00"], [1]) == first
    assert searched == []
    second = [*first, ("2030-01-01", "2030-01-02 11"), ("2030-01-02", "2030-01-02 11")]
    assert pairs_after(["2030-01-02T11:00"], [2]) == second
    assert searched == [["2030-01-01"]]


def test_the_board_reads_each_stored_table_once(spark, scratch, monkeypatch):
    """Stations without news in a batch keep their row, also where their newest report
    lies on a date that the batch rebuilds."""
    boards_written, write = [], LayerStore.write

    def noted_write(self, table, rows, *rest):
        if table == verification.BOARD:
            boards_written.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return write(self, table, rows, *rest)

    monkeypatch.setattr(LayerStore, "write", noted_write)
    metar, taf = f"{scratch}/metar", f"{scratch}/taf"

    def board_after(*reported, issued=()):
        rows = [dict(icaoId=station, wspd=wind, visib="10", fltCat="VFR", reportTime=f"{time}:00Z", landed=landed) for station, time, wind, landed in reported]
        reports(spark, *rows).write.mode("append").parquet(metar)
        bulletins(spark, *issued).write.mode("append").parquet(taf)
        listed = airports(spark, "QAAA", "QBBB", "QCCC")
        done = verification.stream_verification(spark, metar, taf, listed, f"{scratch}/tables", f"{scratch}/cp", with_board=True)
        return sorted((r.station_id, str(r.obs_time)[8:13], r.max_wind_kt, r.total_verifications) for r in done.store.read(verification.BOARD).collect())

    period = {"timeFrom": epoch("2030-01-01T06:00"), "timeTo": epoch("2030-01-02T12:00"), "wspd": 12}
    bulletin = dict(icaoId="QAAA", issueTime="2030-01-01T05:00:00Z", landed="2030-01-01T05:05", periods=[period])
    first = board_after(
        ("QAAA", "2030-01-01T10:00", 9, "2030-01-01T10:05"), ("QBBB", "2030-01-02T10:00", 7, "2030-01-02T10:05"),
        ("QCCC", "2030-01-01T09:00", 5, "2030-01-01T09:05"), issued=[bulletin],
    )
    assert first == [("QAAA", "01 10", 9, 1), ("QBBB", "02 10", 7, None), ("QCCC", "01 09", 5, None)]
    # A later report of QAAA, and an older one of QCCC that doesn't replace its row.
    second = board_after(("QAAA", "2030-01-02T11:00", 20, "2030-01-02T11:05"), ("QCCC", "2029-12-31T09:00", 30, "2030-01-02T11:05"))
    assert second == [("QAAA", "02 11", 20, 2), ("QBBB", "02 10", 7, None), ("QCCC", "01 09", 5, None)]
    # The observations, the accuracy sums and, from the second batch on, the board before.
    assert [plan.count("parquet") for plan in boards_written] == [2, 3]


def test_observations_are_read_once_to_pair_them(spark, scratch, monkeypatch):
    """The dates of a batch are known, so no join reads the times to learn their span."""
    plans, search, replace = {"search": [], "forecast_actuals": []}, incremental.point_in_interval_join, DateTable.replace
    tables_read = lambda rows: rows._jdf.queryExecution().optimizedPlan().toString().count("parquet")

    def noted_search(*asked):
        plans["search"].append(tables_read(found := search(*asked)))
        return found

    def noted_replace(self, rows, dates):
        plans.setdefault(self.name, []).append(tables_read(rows))
        replace(self, rows, dates)

    monkeypatch.setattr(incremental, "point_in_interval_join", noted_search)
    monkeypatch.setattr(DateTable, "replace", noted_replace)
    metar, taf = f"{scratch}/metar", f"{scratch}/taf"
    period = {"timeFrom": epoch("2030-01-01T06:00"), "timeTo": epoch("2030-01-03T00:00"), "wspd": 12}
    issued = [dict(icaoId="QAAA", issueTime="2030-01-01T05:00:00Z", landed="2030-01-01T05:05", periods=[period])]
    # The first and the last instant of a day, and one at which the period is over.
    for times in (["2030-01-01T10:00:00"], ["2030-01-02T00:00:00", "2030-01-02T23:59:59", "2030-01-03T00:00:00"]):
        reports(spark, *(dict(icaoId="QAAA", wspd=9, visib="10", reportTime=f"{t}Z", landed=t) for t in times)).write.mode("append").parquet(metar)
        bulletins(spark, *issued).write.mode("append").parquet(taf)
        done, issued = verification.stream_verification(spark, metar, taf, airports(spark, "QAAA"), f"{scratch}/tables", f"{scratch}/cp"), []
    assert sorted(str(r.actual_obs_time) for r in done.pairs.read().collect()) == ["2030-01-01 10:00:00", "2030-01-02 00:00:00", "2030-01-02 23:59:59"]
    # Periods and observations, each once.
    assert plans["search"] == [2]
    assert plans["forecast_actuals"] == [2, 2]
