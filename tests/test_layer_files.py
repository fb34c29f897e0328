"""Stored tables: files follow the size of the data, and summaries by date read
only dates that changed."""

import datetime as dt
import os

from pyspark.sql import functions as F

from aerowx.plans import ingestion
from aerowx.sources.layerstore import DateSummary, DateTable, LayerStore

DATES = 79


def files_by_date(root):
    found = {}
    for folder, _, names in os.walk(root):
        date = next((part for part in folder.split("/") if part.startswith(("day=2", "event_date="))), None)
        n = sum(name.startswith("part-") for name in names)
        if date and n:
            found[date] = found.get(date, 0) + n
    return found


def spread(spark, rows, hot=0):
    """Rows of many dates in each of 16 tasks; ``hot`` more of the first date."""
    day = lambda n: F.date_add(F.lit(dt.date(2030, 1, 1)), (n % DATES).cast("int")).alias("day")
    made = spark.range(rows).select(day(F.col("id")), F.col("id"), F.sha2(F.col("id").cast("string"), 512).alias("x"))
    more = spark.range(hot).select(day(F.lit(0)), F.col("id"), F.sha2(F.col("id").cast("string"), 512).alias("x"))
    return made.unionByName(more).repartition(16, "id")


def test_one_file_a_date(spark, scratch):
    rows = spread(spark, 20_000)
    store = LayerStore(spark, scratch)
    store.write("whole", rows, ("day",))
    table = DateTable(store, "by_date", "day")
    table.replace(rows, [dt.date(2030, 1, 1) + dt.timedelta(days=n) for n in range(DATES)])
    for name in ("whole", "by_date"):
        files = files_by_date(f"{scratch}/{name}")
        assert len(files) == DATES and sum(files.values()) <= DATES + 8, name
    assert table.read().count() == store.read("whole").count() == 20_000


def test_large_dates_are_split(spark, scratch):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        LayerStore(spark, scratch).write("t", spread(spark, 10_000, hot=100_000), ("day",))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = files_by_date(f"{scratch}/t")
    assert files["day=2030-01-01"] >= 3
    assert sum(files.values()) < 3 * DATES


def test_raw_records_land_in_one_file_a_date(spark, scratch):
    records = spread(spark, 5_000).select(
        F.lit("metar").alias("feed"), F.col("day").alias("event_date"), F.lit('{"a":1}').alias("record"),
        F.col("id").alias("response_id"), F.lit(0).alias("position"),
    )
    ingestion.land_records(records, scratch)
    n = sum(name.startswith("part-") for _, _, names in os.walk(scratch) for name in names)
    assert DATES <= n <= DATES + 8


def test_a_summary_reads_only_changed_dates(spark, scratch):
    table = DateTable(LayerStore(spark, scratch), "t", "day")
    day = lambda n: dt.date(2030, 1, n)
    rows = lambda *r: spark.createDataFrame([(day(d), x) for d, x in r], "day date, x int")
    read = []

    def total(df, by):
        read.append(sorted(r.day for r in df.select("day").distinct().collect()))
        return df.groupBy(*by).agg(F.sum("x").alias("total"))

    summary = DateSummary(table, "totals", total)
    totals = lambda: {r.day.day: r.total for r in summary.read().collect()}
    assert summary.read() is None
    table.replace(rows((1, 1), (1, 2), (2, 5)), [day(1), day(2)])
    assert totals() == {1: 3, 2: 5} == totals()
    table.replace(rows((2, 6), (3, 7)), [day(2), day(3)])
    assert totals() == {1: 3, 2: 6, 3: 7}
    table.replace(rows(), [day(1)])
    assert totals() == {2: 6, 3: 7} == totals()
    assert read == [[day(1), day(2)], [day(2), day(3)], []]
    table.replace(rows(), [day(2), day(3)])
    assert totals() == {}
