"""Layer runs: a full refresh writes every layer behind the gate, and hourly
runs end with the tables that a full refresh of the same rows builds."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from aerowx import jobs
from aerowx.plans import bronze, gold, quality, silver
from aerowx.sources import tables
from aerowx.sources.layerstore import DateTable, LayerStore
from tests.compare import data_dir, rows_of
from tests.rows import at, bulletins, reports

COLUMNS = {
    "bronze_observations": bronze.BRONZE_OBSERVATION_COLUMNS,
    "bronze_forecasts": bronze.BRONZE_FORECAST_COLUMNS,
    "enriched_observations": silver.ENRICHED_OBSERVATION_COLUMNS,
    "forecast_periods": silver.FORECAST_PERIOD_COLUMNS,
    "forecast_actuals": silver.FORECAST_ACTUAL_COLUMNS,
    "airport_conditions": gold.AIRPORT_CONDITION_COLUMNS,
    "forecast_accuracy": gold.FORECAST_ACCURACY_COLUMNS,
    "airport_risk": gold.AIRPORT_RISK_COLUMNS,
}


def _rows(df, columns):
    return sorted(rows_of(df.select(*columns).toPandas()), key=repr)


def test_full_refresh_writes_all_layers(spark, scratch):
    root = data_dir("sf0.01")
    out = {r.table_name: r for r in jobs.full_refresh(spark, root, f"{scratch}/wh").collect()}
    assert all(r.written and r.row_count > 0 for r in out.values())
    store = LayerStore(spark, f"{scratch}/wh")
    assert _rows(store.read("airport_risk"), gold.AIRPORT_RISK_COLUMNS) == _rows(
        jobs.airport_risk(spark, root), gold.AIRPORT_RISK_COLUMNS
    )
    assert store.read("data_quality_report").count() == 31


def test_full_refresh_leaves_silver_and_gold_if_the_gate_fails(spark, scratch):
    root = data_dir("sf0.001")
    late = jobs.newest_report_time(spark, root) + dt.timedelta(hours=3)
    out = {r.table_name: r for r in jobs.full_refresh(spark, root, f"{scratch}/wh", as_of=late).collect()}
    assert out["bronze_observations"].written and out["bronze_forecasts"].written
    assert not out["airport_risk"].written and out["airport_risk"].row_count is None


def test_gate(spark):
    row = dict(icaoId="QAAA", reportTime="2030-01-01T10:00:00Z", wspd=5, landed="2030-01-01T10:05")
    gate = lambda *rows, **p: quality.refresh_gate(bronze.bronze_observations(reports(spark, *map(dict, rows))), **p)
    fast = [row | {"reportTime": f"2030-01-01T09:{n:02d}:00Z", "wspd": 201} for n in range(10)]
    assert gate(row) and gate(row, *fast[:9])
    assert not gate(row, *fast)
    assert not gate()
    assert gate(row, as_of=at("2030-01-01T11:59")) and not gate(row, as_of=at("2030-01-01T12:00"))


def test_a_stopped_replacement_leaves_the_stored_dates(spark, scratch, monkeypatch):
    table = DateTable(LayerStore(spark, scratch), "t", "day")
    rows = lambda *r: spark.createDataFrame([(dt.date(2030, 1, d), x) for d, x in r], "day date, x int")
    first, second = dt.date(2030, 1, 1), dt.date(2030, 1, 2)
    table.replace(rows((1, 1), (2, 2)), [first, second])

    def stop(*_):
        raise RuntimeError("stopped between writing and committing")

    with monkeypatch.context() as patch:
        patch.setattr(table.store, "write", stop)
        with pytest.raises(RuntimeError):
            table.replace(rows((1, 10)), [first])
    assert sorted(r.x for r in table.read().collect()) == [1, 2]
    table.replace(table.read([first]).withColumn("x", F.col("x") + 9), [first])
    assert sorted(r.x for r in table.read().collect()) == [2, 10]
    table.replace(rows(), [first, second])
    assert table.read().collect() == [] and table.read().columns == ["day", "x"]


def test_tables_read_back_as_written(spark, scratch):
    root = data_dir("sf0.001")
    jobs.forecast_actuals(spark, root, f"{scratch}/wh")
    store = LayerStore(spark, f"{scratch}/wh")
    assert store.read("forecast_actuals").count() > 0
    empty = store.write("forecast_actuals", store.read("forecast_actuals").limit(0), ("event_date",))
    assert empty.collect() == [] and set(silver.FORECAST_ACTUAL_COLUMNS) < set(empty.columns)


def test_backfill_rewrites_only_its_dates(spark, scratch):
    root = data_dir("sf0.01")
    first = jobs.backfill_window(spark, root, bronze_root=scratch)
    table = DateTable(LayerStore(spark, scratch), "bronze_observations", "obs_date")
    dates = table.dates()
    assert len(dates) == 3
    jobs.backfill_window(spark, root, dates[-1] + dt.timedelta(days=1), dates[-1] + dt.timedelta(days=2), bronze_root=scratch)
    jobs.backfill_window(spark, root, bronze_root=scratch)
    assert len(table.dates()) == 5
    columns = ["station_id", "obs_time", "raw_ob"]
    assert _rows(table.read(dates), columns) == _rows(first, columns)
