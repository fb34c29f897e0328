"""Readings and episodes of airports held against those around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.operators.components import smallest_reachable
from aerowx.operators.intervals import in_buckets, time_span
from aerowx.operators.nearby import near_airports
from aerowx.plans.sqlbase import EPISODE_ROWS, LOWVIS_EPISODES, WIND_EPISODES, with_ctes
from aerowx.session import new_work_dir
from aerowx.sources.layerstore import LayerStore
from aerowx.sources.worktable import written

NEIGHBOUR_KM = 1000.0
NEIGHBOURS = 5
MIN_NEIGHBOURS = 2
# So many of the nearest airports are asked first; further ones only where too few of these have a value.
ASKED_FIRST = 15
# Hourly readings that one task compares with those around them.
READINGS_A_TASK = 500_000
# Measure, column, and how far a reading may be from what its neighbours suggest.
CHECKED_MEASURES = (("temp", "temp_c", 10.0), ("altimeter", "altimeter_hpa", 15.0))

SYSTEM_KM = 500.0


def hourly_deviations(observations: DataFrame) -> DataFrame:
    """How far each station's hourly mean of a measure is from the median of all
    its hours: station_id, observation_hour, measure, deviation and its limit."""
    readings = F.array(
        *(F.struct(F.lit(m).alias("measure"), F.col(c).alias("value"), F.lit(limit).alias("limit")) for m, c, limit in CHECKED_MEASURES)
    )
    hour = F.date_trunc("hour", "obs_time").alias("observation_hour")
    hourly = observations.select("station_id", hour, F.inline(readings)).where("value is not null")
    hourly = hourly.groupBy("station_id", "observation_hour", "measure", "limit").agg(F.avg("value").alias("value"))
    usual = hourly.groupBy("station_id", "measure").agg(F.median("value").alias("usual"))
    # Two rows a station, so the hours stay where they are.
    return hourly.join(F.broadcast(usual), ["station_id", "measure"]).select(
        "station_id", "observation_hour", "measure", (F.col("value") - F.col("usual")).alias("deviation"), "limit"
    )


def neighbour_check(observations: DataFrame, airports: DataFrame) -> DataFrame:
    """Hourly readings of listed stations that disagree with those around them.

    A station's deviation from its own median is compared with the mean deviation
    of the up to ``NEIGHBOURS`` nearest listed stations within ``NEIGHBOUR_KM``
    that have a value in that hour, weighted by the inverse square of the distance.
    So neither height nor a constant error matters, only what is unlike the others.
    Readings with fewer than ``MIN_NEIGHBOURS`` neighbours aren't judged.
    """
    spark = observations.sparkSession
    listed = airports.select(F.col("icao_id").alias("station_id"))
    store = LayerStore(spark, new_work_dir(spark, "neighbour-check"))
    own = store.write("deviations", hourly_deviations(observations.join(listed, "station_id", "left_semi")))
    reporting = airports.join(own.select(F.col("station_id").alias("icao_id")).distinct(), "icao_id", "left_semi")
    near = store.write("near_airports", near_airports(reporting, NEIGHBOUR_KM))
    reading = ["station_id", "observation_hour", "measure"]
    others = own.select(F.col("station_id").alias("other_id"), "observation_hour", "measure", "limit", F.col("deviation").alias("other"))

    # Each reading goes to the airports that ask for it, its own (place 0) included. With an hour's readings
    # in one task, these many copies are put together where they are made, and only the readings travel.
    first = near.where(F.col("place") <= ASKED_FIRST)
    itself = near.select("station_id", F.col("station_id").alias("other_id"), F.lit(0.0).alias("distance_km"), F.lit(0).alias("place")).distinct()
    by_hour = others.repartition(own.count() // READINGS_A_TASK + 1, "observation_hour")
    at = lambda place: F.max(F.when(F.col("place") == place, F.col("other")))
    asked = by_hour.join(F.broadcast(first.unionByName(itself)), "other_id").groupBy(*reading, "limit").agg(
        at(0).alias("deviation"), F.count_if(F.col("place") > 0).alias("answers"), *(at(place).alias(f"at_{place}") for place in range(1, ASKED_FIRST + 1))
    )
    distances = near.groupBy("station_id").agg(
        F.transform(F.array_sort(F.collect_list(F.when(F.col("place") <= ASKED_FIRST, F.struct("place", "distance_km")))), lambda n: n["distance_km"]).alias("km"),
        (F.count("*") > ASKED_FIRST).alias("has_further"),
    )
    values = F.array(*(f"at_{place}" for place in range(1, ASKED_FIRST + 1)))
    known = F.filter(F.transform("km", lambda km, i: F.struct(km.alias("distance_km"), F.get(values, i).alias("other"))), lambda n: n["other"].isNotNull())
    asked = asked.where("deviation is not null").join(F.broadcast(distances), "station_id")
    asked = asked.select(*reading, "limit", "deviation", "answers", "has_further", F.slice(known, 1, NEIGHBOURS).alias("near"))

    short = F.col("has_further") & (F.col("answers") < NEIGHBOURS)
    asked = store.write("asked_first", _expected(asked).where(short | _disagrees()))
    # Stored, so that its size is known: if little is asked, it goes to the readings and not they to it.
    further = asked.where(short).select(*reading).join(near.where(F.col("place") > ASKED_FIRST), "station_id")
    further = store.write("ask_further", further).join(others.drop("limit"), ["other_id", "observation_hour", "measure"]).groupBy(*reading).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "distance_km", "other"))), lambda n: n.dropFields("place")).alias("further")
    )
    both = F.when(F.col("further").isNull(), F.col("near")).otherwise(F.concat("near", "further"))
    completed = asked.where(short).join(further, reading, "left").withColumn("near", F.slice(both, 1, NEIGHBOURS)).drop("further")
    judged = asked.where(~short).unionByName(_expected(completed))
    return judged.where(_disagrees()).select(*reading, "deviation", "expected_deviation", F.size("near").alias("neighbours"))


def _expected(readings: DataFrame) -> DataFrame:
    """Readings with the deviation to expect from those ``near``.

    One pass gives both sums: a filter on the result repeats this expression, and with
    it the making of ``near``, as often as it is named.
    """
    sums = F.struct(F.lit(0.0).alias("others"), F.lit(0.0).alias("weights"), F.lit(0).alias("n"))

    def add(done: Column, n: Column) -> Column:
        weight = 1 / F.pow(F.greatest(n["distance_km"], F.lit(1.0)), 2)
        return F.struct(
            (done["others"] + weight * n["other"]).alias("others"), (done["weights"] + weight).alias("weights"), (done["n"] + 1).alias("n")
        )

    mean = F.aggregate("near", sums, add, lambda done: F.when(done["n"] >= MIN_NEIGHBOURS, done["others"] / done["weights"]))
    return readings.withColumn("expected_deviation", mean)


def _disagrees() -> Column:
    return F.coalesce(F.abs(F.col("deviation") - F.col("expected_deviation")) > F.col("limit"), F.lit(False))


def weather_systems(episodes: DataFrame, airports: DataFrame) -> DataFrame:
    """Episodes joined into the weather systems behind them.

    Episodes of one kind at listed airports up to ``SYSTEM_KM`` apart belong together
    if they share an instant, and so do all that are connected by way of others. A
    system is named after its first episode. Adds to each episode its system's
    start, end, distinct stations and episodes; one without a link, or at an
    airport without a position, is a system of its own.
    """
    # An episode's start leads its name, so the smallest name reachable is the system's first episode.
    name = F.struct("event_start", "event_id").alias("episode")
    episodes = written(episodes.select(name, "kind", "station_id", "last_flagged_time"), "episodes")
    begin, end = F.col("episode.event_start"), F.col("last_flagged_time")
    span = time_span(episodes.select(F.explode(F.array(begin, end))))
    placed = in_buckets(episodes, F.unix_micros(begin), F.unix_micros(end), span)
    near = near_airports(airports, SYSTEM_KM).where("station_id < other_id").select("station_id", "other_id")
    others = placed.select(
        F.col("station_id").alias("other_id"), "kind", "_bucket", F.col("episode").alias("other"), end.alias("other_end")
    )
    links = placed.join(near, "station_id").join(others, ["other_id", "kind", "_bucket"])
    links = links.where((begin <= F.col("other_end")) & (F.col("other.event_start") <= end)).select("episode", "other")

    found = smallest_reachable(links).toDF("episode", "system")
    episodes = episodes.join(found, "episode", "left").withColumn("system", F.coalesce("system", "episode"))
    stations = episodes.groupBy("system", "station_id").agg(F.count("*").alias("episodes"), F.max(end).alias("until"))
    systems = stations.groupBy("system").agg(
        F.max("until").alias("system_end"), F.count("*").alias("system_stations"), F.sum("episodes").alias("system_episodes")
    )
    return episodes.join(systems, "system").select(
        "episode.event_id", "kind", "station_id", F.col("system.event_id").alias("system_id"),
        F.col("system.event_start").alias("system_start"), "system_end", "system_stations", "system_episodes",
    )


def km_between_airports(limit: int) -> str:
    """Common table expression (DuckDB SQL) ``km``: all pairs of airports up to ``limit`` km apart."""
    return f"""km AS (
  SELECT * FROM (
    SELECT a.icao_id AS a, b.icao_id AS b,
           2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
             + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS km
    FROM airport_directory a JOIN airport_directory b ON a.icao_id <> b.icao_id
  ) WHERE km <= {limit}
)"""


# Cross-check statement (DuckDB SQL): every pair of stations in every hour.
NEIGHBOUR_CHECK_SQL = with_ctes(
    ["silver_obs"],
    """
SELECT station_id, observation_hour, measure, any_value(deviation) AS deviation,
       sum(other / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS expected_deviation,
       CAST(count(*) AS INTEGER) AS neighbours
FROM (
  SELECT d.*, o.deviation AS other, k.km
  FROM deviations d JOIN km k ON k.a = d.station_id
  JOIN deviations o ON o.station_id = k.b AND o.observation_hour = d.observation_hour AND o.measure = d.measure
  QUALIFY row_number() OVER (PARTITION BY d.station_id, d.observation_hour, d.measure ORDER BY km, k.b) <= 5
)
GROUP BY station_id, observation_hour, measure
HAVING count(*) >= 2 AND abs(any_value(deviation) - expected_deviation) > any_value(max_off)
""",
    [
        """readings AS (
  SELECT station_id, date_trunc('hour', obs_time) AS observation_hour, 'temp' AS measure, 10 AS max_off, avg(temp_c) AS v
  FROM silver_obs WHERE temp_c IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT station_id, date_trunc('hour', obs_time), 'altimeter', 15, avg(altimeter_hpa)
  FROM silver_obs WHERE altimeter_hpa IS NOT NULL GROUP BY ALL
)""",
        """deviations AS (
  SELECT station_id, observation_hour, measure, max_off, v - median(v) OVER (PARTITION BY station_id, measure) AS deviation
  FROM readings WHERE station_id IN (SELECT icao_id FROM airport_directory)
)""",
        km_between_airports(1000),
    ],
)

# Cross-check statement (DuckDB SQL): follows the links from every episode to all it can reach.
WEATHER_SYSTEMS_SQL = with_ctes(
    ["silver_obs"],
    """
SELECT event_id, kind, station_id, first(system_id) AS system_id, first(system_start) AS system_start,
       max(other_end) AS system_end, count(DISTINCT other_station) AS system_stations, count(*) AS system_episodes
FROM (
  SELECT e.event_id, e.kind, e.station_id, o.last_flagged_time AS other_end, o.station_id AS other_station,
         first_value(o.event_id) OVER w AS system_id, first_value(o.event_start) OVER w AS system_start
  FROM reached r JOIN episodes e ON e.event_id = r.a JOIN episodes o ON o.event_id = r.b
  WINDOW w AS (PARTITION BY e.event_id ORDER BY o.event_start, o.event_id)
)
GROUP BY event_id, kind, station_id
""",
    [
        *LOWVIS_EPISODES,
        *WIND_EPISODES,
        EPISODE_ROWS,
        km_between_airports(500),
        """links AS (
  SELECT e.event_id AS a, o.event_id AS b
  FROM episodes e JOIN km ON km.a = e.station_id JOIN episodes o ON o.station_id = km.b
   AND o.kind = e.kind AND e.event_start <= o.last_flagged_time AND o.event_start <= e.last_flagged_time
)""",
        """reached AS (
  SELECT event_id AS a, event_id AS b FROM episodes
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
)""",
    ],
).replace("WITH", "WITH RECURSIVE", 1)
