"""Earlier days whose weather ran most like a given one."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.plans.sqlbase import with_ctes
from aerowx.sources.worktable import written

ANALOGS = 5
MEASURES = ("temp_c", "wind_speed_kt", "visibility_miles", "altimeter_hpa")
# Days are divided into cells of some CELL_DAYS each, but at most MAX_CELLS: their centres go to every
# task. A day is sent to each cell it has to search, so few large cells move far less than many small ones.
CELL_DAYS = 2000
MAX_CELLS = 128
# Cells searched first, for a bound on how far the analogs can be.
SEARCHED_FIRST = 4
# At most so many days, on either side, are compared in one piece of work.
BLOCK_DAYS = 50_000
# Distances held in memory at once.
PAIRS_AT_ONCE = 2_000_000
SLACK = 1e-9
FOUND = pa.schema([("station_id", pa.string()), ("day", pa.int32()), ("distance", pa.float64()), ("other_id", pa.string()), ("other_day", pa.int32())])


def day_profiles(observations: DataFrame) -> DataFrame:
    """Each station's day as 16 numbers: station_id, day (since 1970) and vector.

    They are the means of four measures in each quarter of the day, divided by the
    spread of the measure, so that units don't matter. Days lacking one are left out.
    """
    quarter = F.floor(F.hour("obs_time") / 6).alias("quarter")
    quarters = observations.groupBy("station_id", F.unix_date(F.to_date("obs_time")).alias("day"), quarter)
    quarters = quarters.agg(*(F.avg(m).alias(m) for m in MEASURES))
    spread = quarters.select(F.struct(*(F.stddev_pop(m).alias(m) for m in MEASURES), *(F.avg(F.abs(m)).alias(f"{m}_size") for m in MEASURES))).scalar()
    # A measure that never varies has a spread of rounding errors at most.
    scaled = lambda m: F.when(spread[m] > SLACK * spread[f"{m}_size"], F.col(m) / spread[m]).otherwise(F.col(m) * 0)
    whole = quarters.select("station_id", "day", "quarter", F.array(*map(scaled, MEASURES)).alias("values")).where("not exists(values, v -> v is null)")
    days = whole.groupBy("station_id", "day").agg(F.array_sort(F.collect_list(F.struct("quarter", "values"))).alias("quarters"))
    return days.where(F.size("quarters") == 4).select("station_id", "day", F.flatten("quarters.values").alias("vector"))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T, strict=True):
        total += np.subtract.outer(x, y) ** 2
    return np.sqrt(total)


def _by_day(days: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """``days`` in order, with their numbers and vectors."""
    days = days.sort_by("day").combine_chunks()
    return days, days["day"].to_numpy(), pc.list_flatten(days["vector"]).to_numpy().reshape(len(days), -1)


def _search_block(asked: pa.Table, known: pa.Table) -> pa.Table:
    """The nearest earlier days of each day of ``asked`` among those of ``known``,
    as far as they are within its ``bound``.

    Squares of all distances come from one matrix product. It is off by rounding
    errors, so it only chooses the days whose distances are then computed exactly.
    """
    found = [FOUND.empty_table()]
    if not len(asked) or not len(known):
        return found[0]
    (asked, today, own), (known, days, vectors) = _by_day(asked), _by_day(known)
    middle = vectors.mean(axis=0)
    own, vectors = own - middle, vectors - middle
    own_sizes, sizes = (own**2).sum(axis=1), (vectors**2).sum(axis=1)
    limits = asked["bound"].to_numpy() ** 2
    step = max(1, PAIRS_AT_ONCE // len(known))
    for at in range(0, len(asked), step):
        part = slice(at, at + step)
        # Days before ``surely`` are earlier than all asked ones, those from ``perhaps`` on than none.
        surely, perhaps = np.searchsorted(days, [today[part][0], today[part][-1]])
        if not perhaps:
            continue
        squares = own[part] @ (-2 * vectors[:perhaps].T)
        squares += sizes[:perhaps]
        squares += own_sizes[part, None]
        squares[:, surely:][days[None, surely:perhaps] >= today[part, None]] = np.inf
        limit = limits[part].copy()
        free = np.isinf(limit)
        if free.any() and perhaps > ANALOGS:
            limit[free] = np.partition(squares[free], ANALOGS - 1, axis=1)[:, ANALOGS - 1]
        limit = np.minimum(limit + SLACK * (1 + own_sizes[part] + sizes.max()), np.finfo(float).max)
        row, place = np.nonzero(squares <= limit[:, None])
        far = np.sqrt(sum((x[row] - y[place]) ** 2 for x, y in zip(own[part].T, vectors.T, strict=True)))
        order = np.lexsort((far, row))
        order = order[np.arange(len(row)) - np.searchsorted(row, row) < ANALOGS]
        row, place = row[order] + at, place[order]
        found.append(pa.table([asked["station_id"].take(row), today[row], far[order], known["station_id"].take(place), days[place]], schema=FOUND))
    return pa.concat_tables(found)


def _search(asked: DataFrame, known: DataFrame) -> DataFrame:
    """The ``ANALOGS`` nearest earlier days of each asked day in the cells it asks for,
    without those beyond its ``bound``.

    A cell with many days, or that many ask for, is cut into blocks on either side,
    so that no task has more than a block of each.
    """
    blocks = lambda days, name: days.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_DAYS).cast("int").alias(name))
    # One row a cell, so never more than MAX_CELLS.
    sizes = F.broadcast(blocks(known, "known_blocks").join(blocks(asked, "asked_blocks"), "cell"))
    own = lambda count: F.pmod(F.xxhash64("station_id", "day"), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    key = ["cell", "a", "k"]
    left = asked.join(sizes, "cell").withColumn("a", own("asked_blocks")).withColumn("k", each("known_blocks"))
    right = known.join(sizes, "cell").withColumn("k", own("known_blocks")).withColumn("a", each("asked_blocks"))
    columns = [*key, "station_id", "day", "vector"]
    found = left.select(*columns, "bound").groupBy(*key).cogroup(right.select(*columns).groupBy(*key)).applyInArrow(
        _search_block, "station_id string, day int, distance double, other_id string, other_day int"
    )
    return _nearest(found.withColumn("analogs", F.array(F.struct("distance", "other_id", "other_day"))))


def _nearest(found: DataFrame) -> DataFrame:
    every = F.array_sort(F.flatten(F.collect_list("analogs")))
    return found.groupBy("station_id", "day").agg(F.slice(every, 1, ANALOGS).alias("analogs"))


def analog_days(observations: DataFrame) -> DataFrame:
    """For every station's day, the ``ANALOGS`` earlier days, of any station, whose
    weather ran most alike, with their distance. The result is exact.

    Days are divided into cells around a bounded sample of them. The nearest few
    cells give a bound on the distance of a day's analogs; of the others, only cells that can
    hold a nearer day, by their centre and radius, are searched.
    """
    spark = observations.sparkSession
    days = written(day_profiles(observations), "day-profiles")
    count = min(MAX_CELLS, -(-days.count() // CELL_DAYS))
    centres = np.array([r.vector for r in days.orderBy(F.xxhash64("station_id", "day"), "station_id", "day").select("vector").limit(count).collect()])
    if not count:
        return spark.createDataFrame([], "station_id string, obs_date date, analog_station_id string, analog_date date, analog_rank int, distance double")

    @F.pandas_udf("cell int, off double")
    def home(vector: pd.Series) -> pd.DataFrame:
        far = _distances(np.stack(vector), centres)
        return pd.DataFrame({"cell": far.argmin(axis=1).astype("int32"), "off": far.min(axis=1)})

    known = written(days.withColumn("home", home("vector")).select("station_id", "day", "vector", "home.*"), "days-in-cells")
    cells = known.groupBy("cell").agg(F.max("off").alias("radius"), F.min("day").alias("first_day")).toPandas()
    middle, radius, first_day = centres[cells["cell"]], cells["radius"].to_numpy(), cells["first_day"].to_numpy()
    names = cells["cell"].to_numpy("int32")

    def to_search(vector: pd.Series, day: pd.Series, bound: pd.Series | None) -> pd.Series:
        """Cells to search first or, given a bound, those that can still hold a nearer day."""
        far = _distances(np.stack(vector), middle)
        earlier = first_day[None, :] < day.to_numpy()[:, None]
        order = np.argsort(np.where(earlier, far, np.inf), axis=1, kind="stable")
        chosen = np.zeros_like(earlier)
        np.put_along_axis(chosen, order[:, :SEARCHED_FIRST], True, axis=1)
        if bound is not None:
            chosen = ~chosen & (far - radius <= bound.to_numpy()[:, None] + SLACK)
        return pd.Series([names[row] for row in chosen & earlier])

    @F.pandas_udf("array<int>")
    def cells_first(vector: pd.Series, day: pd.Series) -> pd.Series:
        return to_search(vector, day, None)

    @F.pandas_udf("array<int>")
    def cells_left(vector: pd.Series, day: pd.Series, bound: pd.Series) -> pd.Series:
        return to_search(vector, day, bound)

    ask = lambda table, which: table.select("station_id", "day", "vector", "bound", F.explode(which).alias("cell"))
    unbounded = days.withColumn("bound", F.lit(float("inf")))
    first = written(_search(ask(unbounded, cells_first("vector", "day")), known), "first-analogs")
    last = F.get(F.col("analogs"), ANALOGS - 1)["distance"]
    bounded = days.join(first, ["station_id", "day"], "left").withColumn("bound", F.coalesce(last, F.lit(float("inf"))))
    rest = _search(ask(bounded, cells_left("vector", "day", "bound")), known)
    return _nearest(first.unionByName(rest)).select("station_id", "day", F.posexplode("analogs").alias("place", "analog")).select(
        "station_id", F.date_from_unix_date("day").alias("obs_date"), F.col("analog.other_id").alias("analog_station_id"),
        F.date_from_unix_date("analog.other_day").alias("analog_date"), (F.col("place") + 1).alias("analog_rank"), "analog.distance",
    )


# Cross-check statement (DuckDB SQL): compares every day with all earlier ones. It leaves
# out which days they are, as equal distances may fall either way.
ANALOG_DISTANCES_SQL = with_ctes(
    ["silver_obs"],
    """
SELECT a.station_id, a.obs_date, CAST(row_number() OVER w AS INTEGER) AS analog_rank, list_distance(a.v, b.v) AS distance
FROM days a JOIN days b ON b.obs_date < a.obs_date
WINDOW w AS (PARTITION BY a.station_id, a.obs_date ORDER BY list_distance(a.v, b.v))
QUALIFY analog_rank <= 5
""",
    [
        """quarters AS (
  SELECT station_id, CAST(obs_time AS DATE) AS obs_date, hour(obs_time) // 6 AS q,
         avg(temp_c) AS t, avg(wind_speed_kt) AS w, avg(visibility_miles) AS s, avg(altimeter_hpa) AS p
  FROM silver_obs GROUP BY ALL
)""",
        """days AS (
  SELECT station_id, obs_date, flatten(list([t / dt, w / dw, s / ds, p / dp] ORDER BY q)) AS v
  FROM quarters, (SELECT stddev_pop(t) AS dt, stddev_pop(w) AS dw, stddev_pop(s) AS ds, stddev_pop(p) AS dp FROM quarters)
  WHERE t + w + s + p IS NOT NULL GROUP BY ALL HAVING count(*) = 4
)""",
    ],
)
