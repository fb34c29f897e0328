"""Date-partitioned layer tables maintained by rebuilding whole dates.

Incremental jobs (the hourly run and the streams) keep bronze, silver and
the accuracy partial sums by event or issue date. A change to some records
rebuilds exactly the dates it can affect, from stored state or landed records,
and swaps them in together; rebuilding is idempotent, so repeating a step after
a failure or a replay changes nothing.

* observations and enriched observations by observation date;
* bulletins, periods, pairs and accuracy parts by issue date. The pairs of
  an issue date depend on its periods and on the observations inside them,
  so a changed observation rebuilds the issue dates of the periods that
  contain it.

What a run asks of a whole table (check results, the gate, row counts, which issue
dates have periods on a day) comes from summaries by date, so its work follows what
is new and not the history.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.operators.dedup import last_write_wins
from aerowx.operators.intervals import point_in_interval_join
from aerowx.plans import bronze, gold, quality, silver
from aerowx.sources.layerstore import DateSummary, DateTable, LayerStore
from aerowx.sources.worktable import written


# Years above this have no date here; a bound in the wrong unit can lie beyond.
LAST_DAY = "9999-12-31"


def _validity_days(periods: DataFrame, by: list[str]) -> DataFrame:
    """The first and last days on which the periods of an issue date are valid: a
    row for each different pair, of which a bulletin's periods have few."""
    day = lambda time: F.to_date(F.least(time, F.lit(LAST_DAY).cast("timestamp")))
    first, last = day("period_valid_from").alias("first"), day("period_valid_to").alias("last")
    return periods.select(*by, first, last).distinct()


class WeatherTables:
    """The tables that incremental jobs maintain under one root. A table is
    created by the first step that maintains it, if need be without rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = LayerStore(spark, root)
        self.observations = DateTable(self.store, "bronze_observations", "obs_date")
        self.bulletins = DateTable(self.store, "bronze_forecasts", "issue_date")
        self.enriched = DateTable(self.store, "enriched_observations", "obs_date")
        self.periods = DateTable(self.store, "forecast_periods", "issue_date")
        self.pairs = DateTable(self.store, "forecast_actuals", "issue_date")
        self.accuracy_parts = DateTable(self.store, "accuracy_parts", "issue_date")
        self.validity = DateSummary(self.periods, "validity", _validity_days)
        self.gate = DateSummary(self.observations, "gate", quality.gate_counts)

    def checks(self) -> dict[str, DataFrame | None]:
        """The declared checks' results by date, for each table (None if never written)."""
        checked = (self.observations, self.bulletins, self.enriched, self.periods, self.pairs)
        return {t.name: DateSummary(t, "checks", partial(quality.check_counts, table=t.name)).read() for t in checked}


def distinct_values(df: DataFrame, col: str) -> list:
    """Distinct non-NULL values of a low-cardinality column (the dates a batch
    of records touches)."""
    return sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())


# Stored bronze columns: the bronze values plus what last-write-wins needs
# to compare a stored winner with a newly landed copy.
OBSERVATION_COLUMNS = bronze.BRONZE_OBSERVATION_COLUMNS + ["batch_pos", "completeness", "presence"]
BULLETIN_COLUMNS = [
    "station_id", "issue_time", "bulletin_time", "ingested_at", "valid_from_epoch",
    "valid_to_epoch", "forecast_periods_json", "raw_taf", "latitude", "longitude",
    "elevation_ft", "is_most_recent", "batch_pos", "completeness", "presence",
]


def _merge(records: DataFrame, table: DateTable, key: list[str]) -> list:
    touched = distinct_values(records, table.date_column)
    if touched or not table.exists():
        stored = table.read(touched)
        candidates = records if stored is None else stored.select(*records.columns).unionByName(records)
        table.replace(last_write_wins(candidates, key, bronze.newest_first()), touched)
    return touched


def _observation_records(landed: DataFrame) -> DataFrame:
    records = bronze.observation_records(landed).select(*OBSERVATION_COLUMNS)
    return records.withColumn("obs_date", F.to_date("obs_time"))


def _bulletin_records(landed: DataFrame) -> DataFrame:
    records = bronze.bulletin_records(landed).select(*BULLETIN_COLUMNS)
    return records.withColumn("issue_date", F.to_date("issue_time"))


def merge_observation_records(records: DataFrame, table: DateTable) -> list:
    """Merge typed observation records into the stored bronze winners of the
    dates they touch; returns those dates.

    Last-write-wins is associative, so merging the new copies with the
    stored winners equals deduplicating every copy ever landed, and only the
    new rows and the touched dates are read.
    """
    return _merge(records, table, ["station_id", "obs_time"])


def merge_bulletin_records(records: DataFrame, table: DateTable) -> list:
    """Merge typed bulletin records into the stored bronze winners of the issue
    dates they touch; returns those dates."""
    return _merge(records, table, ["station_id", "issue_time"])


def merge_observations(landed: DataFrame, table: DateTable) -> list:
    """Type newly landed observation rows and merge them."""
    return merge_observation_records(_observation_records(landed), table)


def merge_bulletins(landed: DataFrame, table: DateTable) -> list:
    """Type newly landed bulletin rows and merge them."""
    return merge_bulletin_records(_bulletin_records(landed), table)


def stored_observation_records(landed: DataFrame) -> DataFrame:
    """Newly landed observation rows as a work table of typed records.

    A stream asks several things of each batch: its dates, its keys, the records
    themselves. From here each reads only its columns, in parts of bounded size,
    and no row is typed twice.
    """
    return written(_observation_records(landed), "reports")


def stored_bulletin_records(landed: DataFrame) -> DataFrame:
    """Newly landed bulletin rows as a work table of typed records."""
    return written(_bulletin_records(landed), "bulletins")


def refresh_enriched(tables: WeatherTables, airports: DataFrame, dates: list) -> None:
    observations = tables.observations.read(dates)
    if observations is not None and (dates or not tables.enriched.exists()):
        enriched = silver.enriched_observations(observations.select(*bronze.BRONZE_OBSERVATION_COLUMNS), airports)
        tables.enriched.replace(enriched.withColumn("obs_date", F.to_date("obs_time")), dates)


def refresh_periods(tables: WeatherTables, airports: DataFrame, dates: list) -> None:
    bulletins = tables.bulletins.read(dates)
    if bulletins is not None and (dates or not tables.periods.exists()):
        bulletins = bulletins.withColumn("periods", bronze.parsed_periods(F.col("forecast_periods_json")))
        periods = silver.forecast_periods(bulletins, airports).withColumn("issue_date", F.to_date("issue_time"))
        tables.periods.replace(periods, dates)


def _bounds(spark: SparkSession, days: list) -> DataFrame:
    """The instants between which all times on ``days`` lie, so that a join by time
    needn't read the times themselves to know their span."""
    ends = F.array(F.lit(min(days)), F.date_add(F.lit(max(days)), 1)).cast("array<timestamp>")
    return spark.range(0, 1, 1, 1).select(F.explode(ends))


def issue_dates_covering(tables: WeatherTables, observations: DataFrame, days: list, besides: list) -> list:
    """Issue dates, other than those of ``besides``, of stored periods that contain
    any of ``observations`` (rows with ``station_id`` and ``obs_time``, all on ``days``).

    Only issue dates with a period valid on the day of an observation are read. A
    run that rebuilds the pairs of some dates anyway names them in ``besides``, and
    their periods aren't searched.
    """
    validity = tables.validity.read() if days else None
    if validity is None:
        return []
    validity = validity.where(~F.col("issue_date").isin(*besides)) if besides else validity
    valid_on_any = F.exists(F.lit(days), lambda day: day.between(F.col("first"), F.col("last")))
    possible = distinct_values(validity.where(valid_on_any), "issue_date")
    if not possible:
        return []
    periods = tables.periods.read(possible)
    periods = periods.select("station_id", "period_valid_from", "period_valid_to", F.col("issue_date").alias("_issue_date"))
    times = observations.select("station_id", F.col("obs_time").alias("_t")).distinct()
    span = _bounds(tables.store.spark, days)
    hits = point_in_interval_join(periods, times, "station_id", "period_valid_from", "period_valid_to", "_t", span)
    return distinct_values(hits, "_issue_date")


def refresh_pairs(tables: WeatherTables, airports: DataFrame, dates: list, enriched: bool = False) -> None:
    """Rebuild the pairs and accuracy parts of the periods issued on ``dates``.

    Observations come from the bronze table (enriched on the fly) or, with
    ``enriched``, from the enriched table.
    """
    periods = tables.periods.read(dates)
    source = tables.enriched if enriched else tables.observations
    if periods is None or not source.exists() or not (dates or not tables.pairs.exists()):
        return
    latest = F.least(F.max("period_valid_to"), F.lit(LAST_DAY).cast("timestamp"))
    lo, hi = periods.agg(F.to_date(F.min("period_valid_from")), F.to_date(latest)).first()
    days = [d for d in source.dates() if lo is not None and hi is not None and lo <= d <= hi]
    observations = source.read(days)
    if enriched:
        observations = observations.select(*silver.ENRICHED_OBSERVATION_COLUMNS)
    else:
        observations = silver.enrich_observations(observations.select(*bronze.BRONZE_OBSERVATION_COLUMNS), airports)
    span = _bounds(tables.store.spark, days) if days else None
    pairs = silver.forecast_actuals(periods.select(*silver.FORECAST_PERIOD_COLUMNS), observations, span)
    tables.pairs.replace(pairs.withColumn("issue_date", F.to_date("taf_issue_time")), dates)
    tables.accuracy_parts.replace(gold.accuracy_parts(tables.pairs.read(dates), ["issue_date"]), dates)


def accuracy(tables: WeatherTables) -> DataFrame | None:
    """Accuracy per airport from the stored partial sums: a few rows per station
    and issue date instead of every pair. None if no pairs were ever built."""
    parts = tables.accuracy_parts.read()
    return None if parts is None else gold.accuracy_from_parts(parts)
