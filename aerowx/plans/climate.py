"""Wind at an airport over the years: extremes to plan for, and lasting shifts."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowx.plans.sqlbase import with_ctes

RETURN_YEARS = (1, 10, 50)
EULER = 0.5772156649

# Daily values in the shortest stretch between two shifts.
MIN_STRETCH = 7
SHIFT_PENALTY = 3.0


def gust_return_levels(observations: DataFrame) -> DataFrame:
    """The wind speed each airport must expect once in 1, 10 and 50 years.

    Weekly peaks are nearly independent of each other, unlike daily ones. A Gumbel
    distribution is fitted to them with L-moments, which one freak gust sways less
    than the usual variance. Only weeks observed on all seven days count; with fewer than
    two of them there are no levels.
    """
    daily = observations.groupBy("station_id", F.to_date("obs_time").alias("day")).agg(F.max("max_wind_kt").alias("peak"))
    weekly = daily.where("peak is not null").groupBy("station_id", F.date_trunc("week", "day").alias("week"))
    weekly = weekly.agg(F.count("*").alias("days"), F.max("peak").alias("peak")).where("days = 7")
    # A station has one row a week here. The mean difference of all pairs follows from the ranks.
    ranked = weekly.withColumn("place", F.row_number().over(Window.partitionBy("station_id").orderBy("peak")))
    n = F.count("*")
    pairs = F.when(n > 1, (2 * F.sum(F.col("place") * F.col("peak")) - (n + 1) * F.sum("peak")) / (n * (n - 1)))
    fitted = ranked.groupBy("station_id").agg(
        n.alias("weeks"), F.max("peak").alias("highest_peak_kt"), F.avg("peak").alias("mean"), (pairs / math.log(2)).alias("scale")
    )
    level = lambda years: F.col("mean") - F.col("scale") * (EULER + math.log(-math.log(1 - 7 / (365.25 * years))))
    stations = daily.select("station_id").distinct()
    return stations.join(fitted, "station_id", "left").select(
        "station_id", F.coalesce("weeks", F.lit(0)).alias("weeks"), "highest_peak_kt", *(level(y).alias(f"level_{y}y_kt") for y in RETURN_YEARS)
    )


def shifts(values: np.ndarray) -> list[int]:
    """Where a series is best cut into stretches with a mean of their own.

    The squared distances from these means, and a penalty for each cut, are
    smallest in total. Of equal totals the one with the fewest cuts counts, then
    the one with the earliest.
    """
    n = len(values)
    if n < 2 * MIN_STRETCH:
        return []
    x = values - values.mean()
    penalty = SHIFT_PENALTY * math.log(n) * (np.diff(x) ** 2).mean() / 2
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    # Entry i: the least total from value i on, its cuts, and where the next one is.
    best, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    best[n] = -penalty
    cuts[n] = -1
    for i in range(n - MIN_STRETCH, -1, -1):
        end = np.arange(i + MIN_STRETCH, n + 1)
        total = squares[end] - squares[i] - (sums[end] - sums[i]) ** 2 / (end - i) + penalty + best[end]
        equal = np.flatnonzero(total <= total.min() + 1e-9 * (1 + squares[n]))
        chosen = equal[np.argmin(cuts[end[equal]])]
        best[i], cuts[i], following[i] = total[chosen], cuts[end[chosen]] + 1, end[chosen]
    found, at = [], int(following[0])
    while at < n:
        found.append(at)
        at = int(following[at])
    return found


def _station_shifts(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day", ignore_index=True)
    x = days["wind"].to_numpy(float)
    bounds = [0, *shifts(x), len(x)]
    rows = [
        (days["station_id"][0], days["day"][at], x[before:at].mean(), x[at:after].mean(), at - before, after - at)
        for before, at, after in zip(bounds[:-2], bounds[1:-1], bounds[2:], strict=True)
    ]
    return pd.DataFrame(rows, columns=["station_id", "change_date", "mean_before_kt", "mean_after_kt", "days_before", "days_after"])


def wind_regime_changes(observations: DataFrame) -> DataFrame:
    """Dates on which an airport's usual wind level shifted for good, with the mean
    and length of the stretches before and after.

    Spark reduces the reports to one mean a day; a station's days, some 365 rows a
    year, are then searched together.
    """
    daily = observations.groupBy("station_id", F.to_date("obs_time").alias("day")).agg(F.avg("wind_speed_kt").alias("wind"))
    return daily.where("wind is not null").groupBy("station_id").applyInPandas(
        _station_shifts,
        "station_id string, change_date date, mean_before_kt double, mean_after_kt double, days_before int, days_after int",
    )


# Cross-check statement (DuckDB SQL): all pairs of weeks are compared.
GUST_RETURN_LEVELS_SQL = with_ctes(
    ["silver_obs"],
    """
SELECT s.station_id, coalesce(weeks, 0) AS weeks, highest_peak_kt,
       mean - 0.5772156649 * scale - scale * ln(-ln(1 - 7 / (365.25 * 1))) AS level_1y_kt,
       mean - 0.5772156649 * scale - scale * ln(-ln(1 - 7 / (365.25 * 10))) AS level_10y_kt,
       mean - 0.5772156649 * scale - scale * ln(-ln(1 - 7 / (365.25 * 50))) AS level_50y_kt
FROM (SELECT DISTINCT station_id FROM silver_obs) s
LEFT JOIN (SELECT station_id, count(*) AS weeks, max(peak) AS highest_peak_kt, avg(peak) AS mean FROM weekly GROUP BY 1) USING (station_id)
LEFT JOIN (
  SELECT a.station_id, avg(abs(a.peak - b.peak)) / 2 / ln(2) AS scale
  FROM weekly a JOIN weekly b ON a.station_id = b.station_id AND a.week <> b.week GROUP BY 1
) USING (station_id)
""",
    [
        """weekly AS (
  SELECT station_id, date_trunc('week', obs_time) AS week, max(max_wind_kt) AS peak
  FROM silver_obs WHERE max_wind_kt IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT CAST(obs_time AS DATE)) = 7
)""",
    ],
)
