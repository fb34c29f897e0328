"""Readers for the landed Parquet tables.

Each reader takes the folder that holds the tables and passes an explicit
schema; Catalyst prunes the columns a query does not use and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerowx.sources import schemas
from aerowx.sources.rawfiles import read_airports_csv

TABLE_SCHEMAS = {
    "metar_reports": schemas.METAR_REPORTS,
    "taf_bulletins": schemas.TAF_BULLETINS,
    "airport_directory": schemas.AIRPORT_DIRECTORY,
    "feed_responses": schemas.FEED_RESPONSES,
    "runways": schemas.RUNWAYS,
    "departures": schemas.DEPARTURES,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def metar_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metar_reports")


def taf_bulletins(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "taf_bulletins")


def airport_directory(spark: SparkSession, root: str, csv: str | None = None) -> DataFrame:
    """The directory table, or the same columns from a headered CSV file."""
    return read_table(spark, root, "airport_directory") if csv is None else read_airports_csv(spark, csv)


def feed_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_responses")
