"""Streaming reads of landing folders, and writes into folders by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.sources import schemas


def landed_stream(
    spark: SparkSession, landing_dir: str, feed: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of landed records of one feed from a folder of Parquet files.

    New files anywhere below the folder are picked up in arrival order; the
    checkpoint of the query that consumes the stream records which files are
    done.
    """
    schema = schemas.METAR_REPORTS if feed == "metar" else schemas.TAF_BULLETINS
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_to_completion(writer, checkpoint: str) -> None:
    """Start a query that processes everything available, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def gathered(rows: DataFrame, *folders: str) -> DataFrame:
    """Rows of the same folder together, for a write partitioned by ``folders``.

    Every task writes a file into each folder it has rows for. Gathered first, a
    folder gets one file, however many tasks computed its rows. At run time,
    folders with much data are split into files of
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` and small ones share a task.
    """
    return rows.hint("rebalance", *(F.col(c) for c in folders))
