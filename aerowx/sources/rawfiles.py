"""Raw JSON files: scanning landed records, with unreadable ones set aside, and
the airport CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aerowx.session import new_work_dir
from aerowx.sources import schemas
from aerowx.sources.layerstore import LayerStore

CORRUPT = "_corrupt_record"


def raw_schema(feed: str) -> StructType:
    return schemas.RAW_METAR_RECORD if feed == "metar" else schemas.RAW_TAF_RECORD


def scan_raw(
    spark: SparkSession, path: str, feed: str, multi_line: bool = False, pattern: str | None = None
) -> DataFrame:
    """Every record file below ``path``, recursively, with the feed's
    explicit schema (scalars as text) and the source file name.

    ``multi_line`` reads one pretty-printed object per file (name the files
    with ``pattern``, e.g. ``*.json``); otherwise each line is a record, as
    in the JSON Lines files ``land_records`` writes. Unreadable records keep
    their text in ``_corrupt_record`` instead of failing the scan.
    """
    schema = StructType(raw_schema(feed).fields + [StructField(CORRUPT, StringType())])
    reader = (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("multiLine", multi_line)
        .option("recursiveFileLookup", True)
    )
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.json(path).withColumn("source_file", F.col("_metadata.file_path"))


def tolerant_scan(
    spark: SparkSession, path: str, feed: str, multi_line: bool = False, pattern: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split a raw scan into good records and rejects (file name and text).

    The parsed records are stored in a work table, so the two parts don't read
    the files twice.
    """
    scanned = scan_raw(spark, path, feed, multi_line, pattern)
    scanned = LayerStore(spark, new_work_dir(spark, "scan")).write("records", scanned)
    good = scanned.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    rejects = scanned.where(F.col(CORRUPT).isNotNull()).select("source_file", F.col(CORRUPT).alias("text"))
    return good, rejects


def scan_landed(spark: SparkSession, raw_root: str, feed: str) -> tuple[DataFrame, DataFrame]:
    """The records of a feed in the raw layer, and its unreadable lines (file name
    and text); both are empty if the feed has no folder yet."""
    path = f"{raw_root.rstrip('/')}/data_type={feed}"
    fs, folder = LayerStore(spark, raw_root).path(path)
    if fs.exists(folder):
        return tolerant_scan(spark, path, feed)
    named = StructType([*raw_schema(feed).fields, StructField("source_file", StringType())])
    return spark.createDataFrame([], named), spark.createDataFrame([], "source_file string, text string")


def landed_date(source_file: Column | str = "source_file") -> Column:
    """The event date of a raw-layer file, from its year, month and day folders."""
    return F.to_date(F.regexp_replace(source_file, r"^.*/year=(\d+)/month=(\d+)/day=(\d+)/.*$", "$1-$2-$3"))


def read_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    """The airport directory from a headered CSV file."""
    return spark.read.schema(schemas.AIRPORT_DIRECTORY).option("header", True).csv(path)
