"""Incremental bronze observations and hourly conditions from the observation
stream.

Each micro-batch is merged into a bronze table kept by observation date: for
the dates the batch touches, the stored winners and the batch's records are
reduced again with last-write-wins (an associative choice, so the result equals
deduplicating every copy ever landed) and only those dates are swapped in.
Lateness is unbounded -- a copy landed days late still rewrites its date -- and
replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.plans import bronze, hazards, silver
from aerowx.plans.incremental import (
    OBSERVATION_COLUMNS,
    WeatherTables,
    distinct_values,
    merge_observation_records,
    merge_observations,
    stored_observation_records,
)
from aerowx.sources.files import landed_stream, run_to_completion
from aerowx.sources.layerstore import DateTable

HOURLY_COLUMNS = [
    "station_id", "observation_hour", "observations", "flight_category", "avg_visibility_miles",
    "avg_wind_speed_kt", "max_wind_gust_kt", "avg_ceiling_ft", "is_low_visibility_hour",
    "is_high_wind_hour",
]


def upsert_observations(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep the bronze observation table under ``root`` current from the stream."""
    tables = WeatherTables(spark, root)
    stream = landed_stream(spark, landing_dir, "metar", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_observations(batch, tables.observations)

    run_to_completion(stream.writeStream.foreachBatch(apply), checkpoint)


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    return WeatherTables(spark, root).observations.read().select(*OBSERVATION_COLUMNS)


def hourly_table(spark: SparkSession, root: str) -> DateTable:
    return DateTable(WeatherTables(spark, root).store, "hourly_conditions", "obs_date")


def refresh_hourly(tables: WeatherTables, hourly: DateTable, airports: DataFrame, touched_hours: DataFrame) -> None:
    """Recompute the (station, hour) groups in ``touched_hours`` from the
    bronze table and swap in their dates, keeping the other hours of those
    dates as stored."""
    keys = touched_hours.select("station_id", "observation_hour").distinct()
    dates = distinct_values(keys.withColumn("obs_date", F.to_date("observation_hour")), "obs_date")
    if not dates:
        return
    obs = tables.observations.read(dates).withColumn("observation_hour", F.date_trunc("hour", F.col("obs_time")))
    obs = obs.join(keys, ["station_id", "observation_hour"], "left_semi")
    enriched = silver.enrich_observations(obs.select(*bronze.BRONZE_OBSERVATION_COLUMNS), airports)
    fresh = hazards.hourly_conditions(enriched).select(*HOURLY_COLUMNS)
    stored = hourly.read(dates)
    if stored is not None:
        kept = stored.join(keys, ["station_id", "observation_hour"], "left_anti")
        fresh = kept.select(*HOURLY_COLUMNS).unionByName(fresh)
    hourly.replace(fresh.withColumn("obs_date", F.to_date("observation_hour")), dates)


def stream_hourly_conditions(
    spark: SparkSession,
    landing_dir: str,
    airports: DataFrame,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep hourly conditions under ``root`` current: each micro-batch upserts
    bronze and recomputes only the (station, hour) groups it touched, late and
    corrected reports included."""
    tables, hourly = WeatherTables(spark, root), hourly_table(spark, root)
    stream = landed_stream(spark, landing_dir, "metar", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        reports = stored_observation_records(batch)
        merge_observation_records(reports, tables.observations)
        hours = reports.select("station_id", F.date_trunc("hour", F.col("obs_time")).alias("observation_hour"))
        refresh_hourly(tables, hourly, airports, hours)

    run_to_completion(stream.writeStream.foreachBatch(apply), checkpoint)
