"""Alerts for stations that have gone silent, from the observation stream.

The feed is polled, and a poll tells something about every station heard so far,
also about those it has no report of. So each micro-batch holds its polls against
what is stored of each station: the time of its newest report and when that landed.
The newest poll stays open until a later one appears, as more of its rows may be in
the next batch; at the end of a run it is judged as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerowx.functions import parsing as P
from aerowx.plans.incremental import distinct_values
from aerowx.sources.files import landed_stream, run_to_completion
from aerowx.sources.layerstore import DateTable, LayerStore

SILENT_AFTER = dt.timedelta(hours=2)
ALERT_COLUMNS = ["station_id", "last_obs_time", "alerted_at"]
HEARD = "heard"


def landings(batch: DataFrame) -> DataFrame:
    """The newest report time of each station in each poll, and each poll itself as
    a row without a station."""
    rows = batch.select(F.col("icaoId").alias("station_id"), F.col("_meta.ingested_at").alias("landed_at"), P.instant("reportTime").alias("obs_time"))
    heard = rows.where("station_id is not null and obs_time is not null").groupBy("station_id", "landed_at").agg(F.max("obs_time").alias("obs_time"))
    return heard.unionByName(rows.select(F.lit(None).cast("string").alias("station_id"), "landed_at", F.lit(None).cast("timestamp").alias("obs_time")).distinct())


def silences(heard: DataFrame, with_newest: bool) -> DataFrame:
    """For each newest report that a station was silent after at one of the polls in
    ``heard``, the first such poll. The newest poll only counts ``with_newest``."""
    polls = heard.where("station_id is null").agg(F.array_sort(F.collect_set("landed_at")).alias("polls"))
    if not with_newest:
        polls = polls.select(F.slice("polls", F.lit(1), F.greatest(F.size("polls") - 1, F.lit(0))).alias("polls"))
    in_order = Window.partitionBy("station_id").orderBy("landed_at")
    newest_before = F.max("obs_time").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # Older reports that land late neither end a silence nor begin one.
    steps = heard.where("station_id is not null").withColumn("before", newest_before).where("before is null or obs_time > before")
    steps = steps.withColumn("until", F.lead("landed_at").over(in_order))
    quiet = F.col("obs_time") + F.lit(SILENT_AFTER)
    steps = steps.withColumn("quiet", quiet).where("until is null or until > quiet").withColumn("polls", polls.scalar())
    during = lambda poll: (poll > F.col("quiet")) & (poll >= F.col("landed_at")) & (F.col("until").isNull() | (poll < F.col("until")))
    found = steps.select("station_id", F.col("obs_time").alias("last_obs_time"), F.array_min(F.filter("polls", during)).alias("alerted_at"))
    return found.where("alerted_at is not null")


def still_needed(heard: DataFrame) -> DataFrame:
    """What later polls need: the newest poll with its reports, and each station's
    newest report before it."""
    newest = heard.where("station_id is null").agg(F.max("landed_at")).scalar()
    dated = heard.withColumn("open", F.col("landed_at") >= newest).where("open or station_id is not null")
    return dated.groupBy("station_id", "open").agg(
        F.coalesce(F.max_by("landed_at", "obs_time"), F.max("landed_at")).alias("landed_at"), F.max("obs_time").alias("obs_time")
    ).drop("open")


def alert_table(spark: SparkSession, root: str) -> DateTable:
    return DateTable(LayerStore(spark, root), "silent_stations", "obs_date")


def silent_station_alerts(
    spark: SparkSession, landing_dir: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Raise one alert for each time a station has sent nothing new for over two
    hours, in the table of ``alert_table``. Polls are taken in the order in which
    they land.

    Alerts are only added, and never twice: a batch that is replayed after a stop,
    or a station that stays silent, finds its alert stored.
    """
    alerts = alert_table(spark, root)

    def add(found: DataFrame) -> None:
        found = found.withColumn("obs_date", F.to_date("last_obs_time")).persist()
        dates = distinct_values(found, "obs_date")
        stored = alerts.read(dates)
        if stored is not None:
            found = stored.unionByName(found.join(stored, ["station_id", "last_obs_time"], "left_anti"))
        if dates or stored is None:
            alerts.replace(found, dates)

    def apply(batch: DataFrame, batch_id: int) -> None:
        heard, known = landings(batch), alerts.store.read(HEARD)
        heard = (heard if known is None else heard.unionByName(known)).persist()
        add(silences(heard, with_newest=False))
        alerts.store.write(HEARD, still_needed(heard))
        heard.unpersist()

    stream = landed_stream(spark, landing_dir, "metar", max_files_per_trigger)
    run_to_completion(stream.writeStream.foreachBatch(apply), checkpoint)
    heard = alerts.store.read(HEARD)
    if heard is not None:
        add(silences(heard, with_newest=True))
