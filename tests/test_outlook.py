"""The outlook for low visibility on dates that it didn't learn from."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerowx import jobs
from aerowx.plans import outlook
from aerowx.plans.layers import WeatherLayers
from aerowx.sources.layerstore import LayerStore
from tests.compare import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_better_than_the_usual_share(spark, scratch, scale):
    root = data_dir(scale)
    rows = jobs.low_visibility_outlook(spark, root, scratch).toPandas()
    hours = WeatherLayers(spark, root).hourly_conditions.select("station_id", "observation_hour", "is_low_visibility_hour").toPandas()
    dates = hours["observation_hour"].dt.date
    begin = dates.max() - dt.timedelta(days=((dates.max() - dates.min()).days + 1) // 5 - 1)
    tested, before = hours[dates >= begin], hours[dates < begin]
    assert len(rows) == len(tested) == len(rows.merge(tested, left_on=["station_id", "target_hour"], right_on=["station_id", "observation_hour"]))
    assert rows["probability"].between(0, 1).all()
    usual = rows["station_id"].map(before.groupby("station_id")["is_low_visibility_hour"].mean()).fillna(before["is_low_visibility_hour"].mean())
    error, usual_error = (((p.astype(float) - rows["happened"]) ** 2).mean() for p in (rows["probability"], usual))
    assert error < usual_error
    report = LayerStore(spark, scratch).read("low_visibility_outlook_errors").first()
    assert tuple(report) == (len(rows), pytest.approx(error), pytest.approx(usual_error))


def test_later_reports_change_nothing(spark):
    layers = WeatherLayers(spark, data_dir("sf0.01"))
    seen = layers.enriched_observations
    before = outlook.low_visibility_outlook(seen, layers.period_details).toPandas().set_index(["station_id", "target_hour"])
    since = before.index.get_level_values("target_hour").min() + dt.timedelta(hours=12)
    changed = seen.withColumn("flt_cat", F.when(F.col("obs_time") > F.lit(since), "LIFR").otherwise(F.col("flt_cat")))
    after = outlook.low_visibility_outlook(changed, layers.period_details).toPandas().set_index(["station_id", "target_hour"])
    both = before.join(after, rsuffix="_after").reset_index()
    same = both["target_hour"] <= since + dt.timedelta(hours=3)
    off = (both["probability"] - both["probability_after"]).abs()
    assert same.sum() > 50 and off[same].max() < 1e-9 and off[~same].max() > 0.1


def test_without_reports(spark):
    layers = WeatherLayers(spark, data_dir("odd"))
    assert outlook.low_visibility_outlook(layers.enriched_observations.limit(0), layers.period_details).collect() == []
