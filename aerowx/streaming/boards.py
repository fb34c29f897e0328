"""Live boards and alerts from the observation stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.functions import ladders as L
from aerowx.plans import bronze
from aerowx.sources.layerstore import DateTable, LayerStore
from aerowx.plans.incremental import distinct_values
from aerowx.sources.files import landed_stream, run_to_completion

LIVE_CONDITION_COLUMNS = [
    "station_id", "airport_name", "obs_time", "flt_cat", "flt_cat_rank", "max_wind_kt",
    "visibility_miles", "ingested_at",
]
ALERT_COLUMNS = ["station_id", "obs_time", "alerted_at", "is_low_visibility", "is_high_wind"]


def latest_per_station(records: DataFrame) -> DataFrame:
    """Per station, the winning copy of its newest report.

    One aggregate: the greatest (report time, landing time, batch position,
    completeness, presence) picks the newest report and, among its copies,
    the last-write-wins survivor. A late correction of the newest report
    replaces it; an older report never does. Being an aggregate, it keeps
    one small state row per station and combines map-side.
    """
    order = F.struct("obs_time", "ingested_at", "batch_pos", "completeness", "presence")
    value = F.struct(*[c for c in LIVE_CONDITION_COLUMNS if c != "station_id"])
    return records.groupBy("station_id").agg(F.max_by(value, order).alias("w")).select("station_id", "w.*")


def live_condition_records(stream: DataFrame, airports: DataFrame) -> DataFrame:
    """Typed observation copies joined to the static directory (stream-static)."""
    recs = bronze.observation_records(stream)
    names = airports.select(F.col("icao_id").alias("_icao"), "airport_name")
    joined = recs.join(names, F.col("station_id") == F.col("_icao"), "left")
    return joined.select(
        "station_id", "airport_name", "obs_time", "flt_cat",
        L.flight_category_rank("flt_cat").alias("flt_cat_rank"),
        L.max_wind("wind_gust_kt", "wind_speed_kt").alias("max_wind_kt"),
        "visibility_miles", "ingested_at", "batch_pos", "completeness", "presence",
    )


def live_conditions(
    spark: SparkSession,
    landing_dir: str,
    airports: DataFrame,
    board_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep the conditions board current: an update-mode aggregation keyed by
    station whose changed rows replace the board's rows each micro-batch."""
    stream = landed_stream(spark, landing_dir, "metar", max_files_per_trigger)
    updates = latest_per_station(live_condition_records(stream, airports))
    store = LayerStore(spark, board_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        board = store.read("board")
        fresh = batch.select(*LIVE_CONDITION_COLUMNS)
        if board is not None:
            fresh = board.join(fresh.select("station_id"), ["station_id"], "left_anti").unionByName(fresh)
        store.write("board", fresh)

    run_to_completion(updates.writeStream.outputMode("update").foreachBatch(apply), checkpoint)


def read_board(spark: SparkSession, board_root: str) -> DataFrame:
    return LayerStore(spark, board_root).read("board")


def hazard_versions(stream: DataFrame) -> DataFrame:
    """Flagged observation copies: visibility under 3 miles or wind from
    25 kt or gust from 35 kt, as sent."""
    recs = bronze.observation_records(stream)
    low = L.is_low_visibility("visibility_miles")
    high = L.is_high_wind("wind_speed_kt", "wind_gust_kt")
    return recs.select(
        "station_id", "obs_time", F.col("ingested_at").alias("alerted_at"), "batch_pos",
        low.alias("is_low_visibility"), high.alias("is_high_wind"),
    ).where(F.col("is_low_visibility") | F.col("is_high_wind"))


def alert_table(spark: SparkSession, alerts_root: str) -> DateTable:
    return DateTable(LayerStore(spark, alerts_root), "hazard_alerts", "obs_date")


def hazard_alerts(
    spark: SparkSession,
    landing_dir: str,
    alerts_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Raise one alert per observation with a flagged copy, appended in
    arrival order and never repeated.

    Per micro-batch the earliest flagged copy of each observation is taken
    and observations already alerted are removed with an anti-join against
    the alerts of the batch's observation dates, so a replayed batch or a
    restart adds nothing twice and later corrections never retract an alert.
    """
    alerts = alert_table(spark, alerts_root)
    stream = landed_stream(spark, landing_dir, "metar", max_files_per_trigger)
    flagged = hazard_versions(stream)

    def apply(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("station_id", "obs_time").agg(
            F.min_by(
                F.struct("alerted_at", "is_low_visibility", "is_high_wind"),
                F.struct("alerted_at", "batch_pos"),
            ).alias("a")
        ).select("station_id", "obs_time", "a.*").withColumn("obs_date", F.to_date("obs_time"))
        dates = distinct_values(first, "obs_date")
        stored = alerts.read(dates)
        new = first.select(*ALERT_COLUMNS, "obs_date")
        if stored is not None:
            new = stored.unionByName(new.join(stored, ["station_id", "obs_time"], "left_anti"))
        if dates or stored is None:
            alerts.replace(new, dates)

    run_to_completion(flagged.writeStream.foreachBatch(apply), checkpoint)
