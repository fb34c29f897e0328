"""Layer tables under one warehouse folder, replaced whole or date by date.

Every write of a table goes to a new version folder
``<root>/<table>/v=<time>-<id>``. The write ends by putting the table's schema
beside the data; only versions that have it count, and readers take the newest.
A reader therefore sees the previous table or the new one, never a half-written
one, an empty table can be read back, and nothing is overwritten or deleted.

A ``DateTable`` keeps each date in a folder of its own. Replacing some dates
writes new folders for them and then a new version of a small table that names
the current folder of every date, so all of them change at once, and a run that
stops half-way leaves the old state. A ``DateSummary`` keeps a few rows about each
date of such a table, so that questions about all of it don't read all of it.

Folders are listed through the Hadoop file system of the path, so the same
code works on local disks, HDFS or object stores.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from aerowx.sources.files import gathered

SCHEMA_FILE = "_schema.json"


class LayerStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # file-system helpers
    def path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def save_schema(self, folder: str, schema: StructType) -> None:
        """Write the schema under another name first: it appears whole or not at all."""
        fs, draft = self.path(f"{folder}/{SCHEMA_FILE}.draft")
        out = fs.create(draft)
        out.write(bytearray(schema.json().encode()))
        out.close()
        fs.rename(draft, self.path(f"{folder}/{SCHEMA_FILE}")[1])

    def load_schema(self, folder: str) -> StructType:
        fs, p = self.path(f"{folder}/{SCHEMA_FILE}")
        source = fs.open(p)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        source.close()
        return StructType.fromJson(json.loads(text))

    def current_path(self, table: str) -> str | None:
        """Folder of the newest committed version, or None.

        Versions are named by write time, so the names are walked newest
        first and only until a committed one is found.
        """
        fs, p = self.path(f"{self.root}/{table}")
        if not fs.exists(p):
            return None
        names = sorted(
            (s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()),
            reverse=True,
        )
        for name in names:
            if name.startswith("v=") and fs.exists(self.path(f"{self.root}/{table}/{name}/{SCHEMA_FILE}")[1]):
                return f"{self.root}/{table}/{name}"
        return None

    def exists(self, table: str) -> bool:
        return self.current_path(table) is not None

    def read(self, table: str) -> DataFrame | None:
        path = self.current_path(table)
        return None if path is None else self.spark.read.schema(self.load_schema(path)).parquet(path)

    def write(self, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as the table's new current version and return it as stored."""
        version = f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{table}/{version}"
        writer = (gathered(df, *partition_by) if partition_by else df).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.save_schema(path, df.schema)
        return self.read(table)

    def row_count(self, table: str) -> int | None:
        df = self.read(table)
        return None if df is None else df.count()


class DateTable:
    """A table whose rows belong to dates, which are replaced whole."""

    CURRENT = StructType([StructField("date", DateType()), StructField("version", StringType())])

    def __init__(self, store: LayerStore, name: str, date_column: str):
        self.store, self.name, self.date_column = store, name, date_column
        self.folder = f"{store.root}/{name}/dates"

    def versions(self) -> dict[dt.date, str]:
        """The current folder of each date that has rows, which changes whenever the
        date is replaced: one row a day, so it may come to the driver."""
        table = self.store.read(f"{self.name}/current")
        return {} if table is None else {r.date: r.version for r in table.collect()}

    def exists(self) -> bool:
        return self.store.exists(f"{self.name}/current")

    def version(self) -> str | None:
        """What changes whenever the table does."""
        return self.store.current_path(f"{self.name}/current")

    def dates(self) -> list[dt.date]:
        """The dates that have rows."""
        return sorted(self.versions())

    def read(self, dates: list[dt.date] | None = None, with_version: bool = False) -> DataFrame | None:
        """All rows, or those of ``dates`` only, on demand with the column version;
        None if never written."""
        if not self.exists():
            return None
        schema = self.store.load_schema(self.folder)
        stored = StructType([*schema.fields, StructField("version", StringType())])
        wanted = stored if with_version else schema
        current = self.versions()
        chosen = current if dates is None else [d for d in dates if d in current]
        paths = [f"{self.folder}/{self.date_column}={d}/version={current[d]}" for d in chosen]
        if not paths:
            return self.store.spark.createDataFrame([], wanted)
        reader = self.store.spark.read.schema(stored)
        return reader.option("basePath", self.folder).parquet(*paths).select(*wanted.names)

    def replace(self, df: DataFrame, dates: list[dt.date]) -> None:
        """Let ``df`` be all there is for ``dates``. It may read this table."""
        version = uuid.uuid4().hex
        listed = df.where(F.col(self.date_column).isin(*dates)) if dates else df.limit(0)
        rows = gathered(listed, self.date_column).withColumn("version", F.lit(version))
        rows.write.mode("append").partitionBy(self.date_column, "version").parquet(self.folder)
        fs, p = self.store.path(f"{self.folder}/{SCHEMA_FILE}")
        if not fs.exists(p):
            self.store.save_schema(self.folder, df.schema)
        filled = [d for d in dates if fs.exists(self.store.path(f"{self.folder}/{self.date_column}={d}/version={version}")[1])]
        current = {d: v for d, v in self.versions().items() if d not in set(dates)} | dict.fromkeys(filled, version)
        self.store.write(f"{self.name}/current", self.store.spark.createDataFrame(sorted(current.items()), self.CURRENT))


class DateSummary:
    """A few rows for each date of a ``DateTable``, computed again only for dates
    that were replaced since.

    ``summarise`` gets rows of the table and the columns that name their date and
    its version, and returns one or more rows for each such group, with these
    columns. All summaries together are small, and are stored as one table.
    """

    def __init__(self, source: DateTable, name: str, summarise: Callable[[DataFrame, list[str]], DataFrame]):
        self.source, self.summarise = source, summarise
        self.name = f"{source.name}/{name}"

    def read(self) -> DataFrame | None:
        """The summaries of all dates as they are now; None if the table was never written."""
        if not self.source.exists():
            return None
        store, date = self.source.store, self.source.date_column
        stored, current = store.read(self.name), self.source.versions()
        known = {} if stored is None else dict(stored.select(date, "version").distinct().collect())
        changed = sorted(d for d in current if current[d] != known.get(d))
        if stored is not None and not changed and known.keys() <= current.keys():
            return stored
        fresh = self.summarise(self.source.read(changed, with_version=True), [date, "version"])
        if stored is not None:
            kept = sorted(d for d in current if current[d] == known.get(d))
            fresh = fresh.unionByName(stored.where(F.col(date).isin(*kept)) if kept else stored.limit(0))
        return store.write(self.name, fresh.coalesce(1))
