"""Data-quality checks, the bronze quality gate and table health checks.

Every check reports ``(table_name, column_name, check_name, failures,
passed)``. Row-level checks of one table (not-null, accepted values) share a
single aggregation pass; uniqueness is one grouped count per key. The same
results can be put together from counts per date, so that a run that changes a few
dates needn't read the others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.functions import ladders as L
from aerowx.functions import parsing as P
from aerowx.plans.sqlbase import with_ctes

ACCEPTED_FLIGHT_CATEGORIES = L.FLIGHT_CATEGORIES

# Declared checks per table: not-null columns, unique keys, accepted values.
DECLARED_CHECKS = {
    "bronze_observations": {
        "not_null": ["station_id", "obs_time", "flt_cat", "raw_ob"],
        "unique": [],
        "accepted_values": {"flt_cat": ACCEPTED_FLIGHT_CATEGORIES},
    },
    "bronze_forecasts": {
        "not_null": ["station_id", "issue_time", "forecast_periods_json", "raw_taf"],
        "unique": [],
        "accepted_values": {},
    },
    "enriched_observations": {
        "not_null": [
            "metar_id", "station_id", "obs_time", "flt_cat", "flt_cat_rank", "wind_category",
            "visibility_category", "ceiling_category",
        ],
        "unique": ["metar_id"],
        "accepted_values": {"flt_cat": ACCEPTED_FLIGHT_CATEGORIES},
    },
    "forecast_periods": {
        "not_null": [
            "taf_period_id", "station_id", "issue_time", "period_sequence", "period_valid_from",
            "period_valid_to",
        ],
        "unique": ["taf_period_id"],
        "accepted_values": {},
    },
    "forecast_actuals": {
        "not_null": ["forecast_actual_id", "station_id", "taf_issue_time", "actual_obs_time"],
        "unique": ["forecast_actual_id"],
        "accepted_values": {},
    },
}
BRONZE_TABLES = ("bronze_observations", "bronze_forecasts")

REPORT_COLUMNS = ["table_name", "column_name", "check_name", "failures", "passed"]


def _report(table: str, column: str, check: str, failures: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"),
        failures.cast("long").alias("failures"),
    )


def row_checks(
    df: DataFrame,
    table: str,
    not_null: Sequence[str] = (),
    accepted_values: dict[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Not-null and accepted-value checks of one table in one aggregation.

    Not-null counts NULL rows; accepted-values counts distinct non-NULL
    values outside the set (case-sensitive).
    """
    accepted_values = accepted_values or {}
    aggs = [F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in not_null]
    aggs += [
        F.count_distinct(F.when(~F.col(c).isin(*vals), F.col(c))).alias(f"av_{c}")
        for c, vals in accepted_values.items()
    ]
    if not aggs:
        return None
    counts = df.agg(*aggs)
    entries = [_report(table, c, "not_null", F.col(f"nn_{c}")) for c in not_null]
    entries += [_report(table, c, "accepted_values", F.col(f"av_{c}")) for c in accepted_values]
    return counts.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def unique_check(df: DataFrame, table: str, key: str) -> DataFrame:
    """Distinct non-NULL key values occurring more than once."""
    dupes = df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
    return dupes.agg(F.count(F.lit(1)).alias("f")).select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("column_name"),
        F.lit("unique").alias("check_name"),
        F.col("f").cast("long").alias("failures"),
    )


def table_checks(df: DataFrame, table: str) -> DataFrame:
    """All declared checks of one table."""
    spec = DECLARED_CHECKS[table]
    parts = []
    rows = row_checks(df, table, spec["not_null"], spec["accepted_values"])
    if rows is not None:
        parts.append(rows)
    parts += [unique_check(df, table, k) for k in spec["unique"]]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Declared checks over the given tables, with ``passed``."""
    out = None
    for name, df in tables.items():
        part = table_checks(df, name)
        out = part if out is None else out.unionByName(part)
    return out.withColumn("passed", F.col("failures") == 0).select(*REPORT_COLUMNS)


def check_counts(df: DataFrame, by: list[str], table: str) -> DataFrame:
    """Results of a table's declared checks for each group of ``by``, to be merged
    by ``merged_report``, and its rows.

    One row per result: the columns ``by``, column_name, check_name, n, and for
    unexpected values the value, each of which has a row of its own. The rows of
    one value of a unique key must share their group.
    """
    spec = DECLARED_CHECKS[table]
    result = lambda column, check, n: F.struct(
        F.lit(column).alias("column_name"), F.lit(check).alias("check_name"), n.alias("n"), F.lit(None).cast("string").alias("value")
    )
    # All aggregates of a group first, then one row for each.
    counts = df.groupBy(*by).agg(F.count("*").alias("rows"), *(F.count_if(F.col(c).isNull()).alias(f"no_{c}") for c in spec["not_null"]))
    entries = [result("*", "rows", F.col("rows")), *(result(c, "not_null", F.col(f"no_{c}")) for c in spec["not_null"])]
    found = counts.select(*by, F.inline(F.array(*entries)))
    for c, values in spec["accepted_values"].items():
        other = df.where(~F.col(c).isin(*values)).groupBy(*by, F.col(c).alias("value")).agg(F.count("*").alias("n"))
        found = found.unionByName(other.withColumns({"column_name": F.lit(c), "check_name": F.lit("accepted_values")}))
    for c in spec["unique"]:
        repeated = df.where(F.col(c).isNotNull()).groupBy(*by, c).count().where("count > 1").groupBy(*by).agg(F.count("*").alias("n"))
        repeated = repeated.withColumns({"column_name": F.lit(c), "check_name": F.lit("unique"), "value": F.lit(None).cast("string")})
        found = found.unionByName(repeated)
    return found


def merged_report(spark: SparkSession, counts: dict[str, DataFrame]) -> DataFrame:
    """What ``check_report`` says of whole tables, from the ``check_counts`` of their parts."""
    declared = [
        (table, column, check)
        for table in counts
        for check in ("not_null", "accepted_values", "unique")
        for column in DECLARED_CHECKS[table][check]
    ]
    out = spark.createDataFrame(declared, "table_name string, column_name string, check_name string")
    found = None
    for table, part in counts.items():
        part = part.select(F.lit(table).alias("table_name"), "column_name", "check_name", "n", "value")
        found = part if found is None else found.unionByName(part)
    failures = F.when(F.col("check_name") == "accepted_values", F.count_distinct("value")).otherwise(F.sum("n"))
    found = found.groupBy("table_name", "column_name", "check_name").agg(failures.alias("failures"))
    out = out.join(found, ["table_name", "column_name", "check_name"], "left")
    out = out.withColumn("failures", F.coalesce("failures", F.lit(0)).cast("long"))
    return out.withColumn("passed", F.col("failures") == 0).select(*REPORT_COLUMNS)


def merged_rows(counts: DataFrame) -> int:
    """The number of rows of a table, from the ``check_counts`` of its parts."""
    return counts.where("check_name = 'rows'").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def gate_counts(observations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """What the gate looks at, for all bronze observations or each group of ``by``."""
    wind = F.col("wind_speed_kt")
    return observations.groupBy(*by).agg(
        F.count("*").alias("observations"),
        F.count_if(F.col("station_id").isNull()).alias("without_station"),
        F.count_if((wind < 0) | (wind > 200)).alias("invalid_winds"),
        F.max("obs_time").alias("newest"),
    )


def passes_gate(counts: DataFrame, as_of: dt.datetime | None = None, max_age_hours: float = 2.0, invalid_winds: int = 10) -> bool:
    """Whether silver and gold may be rebuilt from bronze observations with these
    ``gate_counts``, of the whole table or of all its parts.

    There must be some, all with a station, fewer than ``invalid_winds`` with a
    wind speed outside 0 to 200 knots, and the newest one less than
    ``max_age_hours`` old at ``as_of`` (default: its own time, so that history
    can be rebuilt).
    """
    newest = F.max("newest")
    age = P.hours_between(newest, newest if as_of is None else F.lit(as_of).cast("timestamp"))
    passed = (
        (F.sum("observations") > 0)
        & (F.sum("without_station") == 0)
        & (F.sum("invalid_winds") < invalid_winds)
        & (age < max_age_hours)
    )
    return bool(counts.agg(F.coalesce(passed, F.lit(False))).first()[0])


def refresh_gate(observations: DataFrame, as_of: dt.datetime | None = None) -> bool:
    """Whether silver and gold may be rebuilt from these bronze observations."""
    return passes_gate(gate_counts(observations), as_of)


def quality_gate(report: DataFrame, tables: Sequence[str] = BRONZE_TABLES) -> DataFrame:
    """One row: gate 'bronze', checks, failed checks, passed."""
    bronze = report.where(F.col("table_name").isin(*tables))
    return bronze.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(~F.col("passed")).alias("failed_checks"),
    ).select(
        F.lit("bronze").alias("gate"),
        "checks",
        "failed_checks",
        (F.col("failed_checks") == 0).alias("passed"),
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table and whether it is non-empty."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out.withColumn("passed", F.col("row_count") > 0)


def valid_range(
    df: DataFrame, table: str, column: str, low: float, high: float, budget: int
) -> DataFrame:
    """Non-NULL values outside [low, high]; passes under ``budget`` failures."""
    c = F.col(column)
    return df.agg(F.count_if(c.isNotNull() & ~c.between(low, high)).alias("failures")).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        "failures",
        (F.col("failures") < budget).alias("passed"),
    )


def freshness(df: DataFrame, table: str, time: str, as_of: dt.datetime, max_age_hours: float) -> DataFrame:
    """Age of the newest ``time`` at ``as_of``; passes under ``max_age_hours``."""
    t = F.lit(as_of).cast("timestamp")
    return df.agg(F.max(time).alias("newest_obs_time")).select(
        F.lit(table).alias("table_name"),
        t.alias("as_of"),
        "newest_obs_time",
        P.hours_between(F.col("newest_obs_time"), t).alias("age_hours"),
    ).withColumn("passed", F.coalesce(F.col("age_hours") < max_age_hours, F.lit(False)))


# Cross-check statements (DuckDB SQL) of what these jobs return.
CHECK_TABLE_CTES = {
    "bronze_observations": "bronze_obs",
    "bronze_forecasts": "bronze_taf",
    "enriched_observations": "silver_obs",
    "forecast_periods": "silver_periods",
    "forecast_actuals": "pairs",
}


def _check_rows_sql(tables: Sequence[str]) -> str:
    parts = []
    for table in tables:
        spec, cte = DECLARED_CHECKS[table], CHECK_TABLE_CTES[table]
        for c in spec["not_null"]:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'not_null' AS check_name, "
                f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures FROM {cte}"
            )
        for c, vals in spec["accepted_values"].items():
            listed = ", ".join(f"'{v}'" for v in vals)
            parts.append(
                f"SELECT '{table}', '{c}', 'accepted_values', "
                f"CAST(count(DISTINCT {c}) FILTER (WHERE {c} NOT IN ({listed})) AS BIGINT) FROM {cte}"
            )
        for k in spec["unique"]:
            parts.append(
                f"SELECT '{table}', '{k}', 'unique', CAST(count(*) AS BIGINT) FROM "
                f"(SELECT {k} FROM {cte} WHERE {k} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"
            )
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_REPORT_SQL = with_ctes(
    ["bronze_obs", "bronze_taf", "silver_obs", "silver_periods", "pairs"],
    f"SELECT *, failures = 0 AS passed FROM (\n{_check_rows_sql(list(DECLARED_CHECKS))}\n)",
)

QUALITY_GATE_SQL = with_ctes(
    ["bronze_obs", "bronze_taf"],
    f"""
SELECT 'bronze' AS gate, CAST(count(*) AS BIGINT) AS checks,
       CAST(count(*) FILTER (WHERE failures > 0) AS BIGINT) AS failed_checks,
       count(*) FILTER (WHERE failures > 0) = 0 AS passed
FROM (
{_check_rows_sql(list(BRONZE_TABLES))}
)
""",
)

CHECK_ROW_COUNT_SQL = with_ctes(
    ["bronze_obs", "bronze_taf", "silver_obs", "silver_periods", "pairs", "conditions", "accuracy"],
    """
SELECT *, row_count > 0 AS passed FROM (
  SELECT 'bronze_observations' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM bronze_obs
  UNION ALL SELECT 'bronze_forecasts', count(*) FROM bronze_taf
  UNION ALL SELECT 'enriched_observations', count(*) FROM silver_obs
  UNION ALL SELECT 'forecast_periods', count(*) FROM silver_periods
  UNION ALL SELECT 'forecast_actuals', count(*) FROM pairs
  UNION ALL SELECT 'airport_conditions', count(*) FROM conditions
  UNION ALL SELECT 'forecast_accuracy', count(*) FROM accuracy
  UNION ALL SELECT 'airport_risk', count(*) FROM conditions
)
""",
)

CHECK_VALID_RANGE_SQL = with_ctes(
    ["bronze_obs"],
    """
SELECT 'bronze_observations' AS table_name, 'wind_speed_kt' AS column_name,
       CAST(count(*) FILTER (WHERE wind_speed_kt IS NOT NULL AND NOT wind_speed_kt BETWEEN 0 AND 200) AS BIGINT)
         AS failures,
       count(*) FILTER (WHERE wind_speed_kt IS NOT NULL AND NOT wind_speed_kt BETWEEN 0 AND 200) < 10 AS passed
FROM bronze_obs
""",
)

CHECK_FRESHNESS_SQL = with_ctes(
    ["bronze_obs"],
    """
SELECT 'bronze_observations' AS table_name, a.as_of, max(obs_time) AS newest_obs_time,
       (epoch_us(a.as_of) - epoch_us(max(obs_time))) / 3600000000.0 AS age_hours,
       coalesce((epoch_us(a.as_of) - epoch_us(max(obs_time))) / 3600000000.0 < 2, false) AS passed
FROM bronze_obs, (SELECT max(timezone('UTC', _meta.ingested_at)) AS as_of FROM metar_reports) a
GROUP BY a.as_of
""",
)
