"""Verification pairs and the risk board kept current from both feed streams.

Both feeds are read as streams and unioned into one envelope stream, so a
single micro-batch function owns every table it maintains:

* bronze observations and bulletins (last-write-wins, per touched date);
* silver periods, rebuilt for the issue dates of changed bulletins;
* pairs, rebuilt per issue date for the bulletins whose periods changed or
  cover a changed observation -- a late or corrected copy of either side
  replaces the pairs built from the version it supersedes;
* integer accuracy sums per (station, issue date), rewritten with the pairs;
* optionally the risk board, scored anew from each station's latest
  observation and its accuracy sums.

Every step rebuilds whole partitions from stored state, so replaying a
batch leaves all tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.operators.dedup import latest_per_group
from aerowx.plans import bronze, gold, silver
from aerowx.plans.incremental import (
    WeatherTables,
    accuracy,
    issue_dates_covering,
    merge_bulletin_records,
    merge_observation_records,
    refresh_pairs,
    refresh_periods,
    stored_bulletin_records,
    stored_observation_records,
)
from aerowx.sources.files import landed_stream, run_to_completion
from aerowx.sources.schemas import METAR_REPORTS, TAF_BULLETINS

STREAM_PAIR_COLUMNS = [
    "forecast_actual_id", "station_id", "taf_issue_time", "period_sequence", "actual_obs_time",
    "forecast_wind_speed_kt", "actual_wind_speed_kt", "wind_speed_error_kt",
    "wind_speed_accurate", "visibility_error_miles", "visibility_accurate", "forecast_lead_hours",
]
LIVE_RISK_COLUMNS = [
    "station_id", "obs_time", "flt_cat_rank", "max_wind_kt", "conditions_score", "wind_score",
    "forecast_penalty", "wind_accuracy_rate", "total_verifications", "composite_risk_score",
    "risk_level",
]


def envelope(metar: DataFrame, taf: DataFrame) -> DataFrame:
    """Both feeds as one stream: a kind and one struct per feed."""
    m = F.struct(*[F.col(f.name) for f in METAR_REPORTS.fields])
    t = F.struct(*[F.col(f.name) for f in TAF_BULLETINS.fields])
    return metar.select(
        F.lit("metar").alias("kind"), m.alias("m"), F.lit(None).cast(TAF_BULLETINS).alias("t")
    ).unionByName(
        taf.select(F.lit("taf").alias("kind"), F.lit(None).cast(METAR_REPORTS).alias("m"), t.alias("t"))
    )


BOARD = "risk_board"


def refresh_board(tables: WeatherTables, airports: DataFrame, obs_dates: list) -> None:
    """Bring the risk board up to date after a batch that rebuilt the observations of ``obs_dates``.

    A station's newest observation is the newest of its bronze rows on those
    dates and its previous board row when that lies on another date; accuracy
    comes from the partial sums. Neither reads the station's whole history. All
    rows are scored anew: the sums are stored by date, so picking out the stations
    of the batch would read as much and take a join more.
    """
    board = tables.store.read(BOARD)
    obs = tables.observations.read(None if board is None else obs_dates)
    obs = latest_per_group(obs, ["station_id"], "obs_time")
    enriched = silver.enrich_observations(obs.select(*bronze.BRONZE_OBSERVATION_COLUMNS), airports)
    latest_cols = ["station_id", "obs_time", "flt_cat_rank", "max_wind_kt"]
    candidates = enriched.select(*latest_cols)
    if board is not None:
        previous = board.where(~F.to_date("obs_time").isin(*obs_dates)) if obs_dates else board
        candidates = candidates.unionByName(previous.select(*latest_cols))
    conditions = latest_per_group(candidates, ["station_id"], "obs_time")
    tables.store.write(BOARD, gold.risk_scores(conditions, accuracy(tables)).select(*LIVE_RISK_COLUMNS))


def stream_verification(
    spark: SparkSession,
    metar_dir: str,
    taf_dir: str,
    airports: DataFrame,
    root: str,
    checkpoint: str,
    with_board: bool = False,
    max_files_per_trigger: int | None = None,
) -> WeatherTables:
    """Run the two-feed stream to the end of the available input."""
    tables = WeatherTables(spark, root)
    metar = landed_stream(spark, metar_dir, "metar", max_files_per_trigger)
    taf = landed_stream(spark, taf_dir, "taf", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        reports = stored_observation_records(batch.where(F.col("kind") == "metar").select("m.*"))
        bulletins = stored_bulletin_records(batch.where(F.col("kind") == "taf").select("t.*"))
        obs_dates = merge_observation_records(reports, tables.observations)
        issue_dates = merge_bulletin_records(bulletins, tables.bulletins)
        refresh_periods(tables, airports, issue_dates)
        covering = issue_dates_covering(tables, reports, obs_dates, issue_dates)
        refresh_pairs(tables, airports, sorted({*issue_dates, *covering}))
        if with_board:
            refresh_board(tables, airports, obs_dates)

    run_to_completion(envelope(metar, taf).writeStream.foreachBatch(apply), checkpoint)
    return tables
