"""Incremental intake of landed records into the partitioned raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.functions import parsing as P
from aerowx.plans.ingestion import EVENT_TIME_FIELD
from aerowx.sources.files import landed_stream, run_to_completion
from aerowx.sources.layerstore import LayerStore


def raw_records(stream: DataFrame, feed: str) -> DataFrame:
    """Records with placement columns: year, month and day of the event date
    (the parsed event time, or the landing time when it is missing or
    unparsable). The record keeps every field, with its lineage block and its
    position in the batch, so bronze can be rebuilt from the raw layer."""
    event = F.coalesce(P.instant(EVENT_TIME_FIELD[feed]), F.col("_meta.ingested_at"))
    return stream.select(
        "*",
        F.date_format(event, "yyyy").alias("year"),
        F.date_format(event, "MM").alias("month"),
        F.date_format(event, "dd").alias("day"),
    )


def ingest_feed(
    spark: SparkSession,
    landing_dir: str,
    feed: str,
    raw_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append one feed's new landed records to ``raw_root/data_type=<feed>``
    as JSON Lines by event date, then stop.

    The file sink commits each micro-batch through its own metadata log and
    the checkpoint records the input files consumed, so a stop at any point
    followed by a restart neither loses nor repeats a record, and a run with
    no new files writes nothing.
    """
    stream = landed_stream(spark, landing_dir, feed, max_files_per_trigger)
    writer = (
        raw_records(stream, feed)
        .writeStream.format("json")
        .outputMode("append")
        .partitionBy("year", "month", "day")
        .option("path", f"{raw_root.rstrip('/')}/data_type={feed}")
    )
    run_to_completion(writer, checkpoint)


def ingest_raw(
    spark: SparkSession,
    metar_dir: str,
    taf_dir: str,
    raw_root: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Take in the new landed records of both feeds."""
    ingest_feed(spark, metar_dir, "metar", raw_root, f"{checkpoint_root}/metar", max_files_per_trigger)
    ingest_feed(spark, taf_dir, "taf", raw_root, f"{checkpoint_root}/taf", max_files_per_trigger)


def raw_layer_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Records per (data_type, event_date) in the raw layer, read through each
    sink's commit log so only committed records count."""
    parts = []
    for feed in ("metar", "taf"):
        path = f"{raw_root.rstrip('/')}/data_type={feed}"
        fs, folder = LayerStore(spark, raw_root).path(path)
        if not fs.exists(folder):
            continue
        df = spark.read.format("json").schema("icaoId string, year int, month int, day int").load(path)
        parts.append(
            df.select(
                F.lit(feed).alias("data_type"),
                F.make_date("year", "month", "day").alias("event_date"),
            )
        )
    if not parts:
        return spark.createDataFrame([], "data_type string, event_date date, records long")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("data_type", "event_date").agg(F.count(F.lit(1)).alias("records"))
