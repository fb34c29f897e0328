"""Point-in-interval join: points matched to the half-open intervals holding them.

A plain ``same key AND start <= t < end`` join plans as a sort-merge join on
the key alone with the range as a residual filter: work per key grows with
(intervals x points) of its whole history, and parallelism is capped by the
number of keys, so one busy station becomes one huge task.

Here time is cut into fixed buckets. Each interval is copied once per bucket
it touches and each point falls in exactly one bucket, so an equi-join on
(key, bucket) followed by the exact half-open test gives every matching pair
exactly once, with work bounded by the bucket width. Intervals are first cut
to the span of the points, so one that ends thousands of years from now has no
more copies than there are buckets with data. The span is a scalar subquery of
the same plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_SECONDS = 6 * 3600


def time_span(times: DataFrame) -> Column:
    """First and last value of the first column of ``times``, in microseconds,
    as one struct (``first``, ``last``) for use in another frame."""
    time = F.unix_micros(F.col(times.columns[0]))
    return times.select(F.struct(F.min(time).alias("first"), F.max(time).alias("last"))).scalar()


def in_buckets(df: DataFrame, first: Column, last: Column, span: Column, seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One copy of each row per ``_bucket`` that [``first``, ``last``] (in
    microseconds, both included) touches within ``span``."""
    width = float(seconds) * 1_000_000.0
    cut = df.withColumns({"_from": F.greatest(first, span["first"]), "_to": F.least(last, span["last"])})
    cut = cut.where(first.isNotNull() & last.isNotNull() & (F.col("_from") <= F.col("_to")))
    buckets = F.sequence(F.floor(F.col("_from") / F.lit(width)), F.floor(F.col("_to") / F.lit(width)))
    return cut.withColumn("_bucket", F.explode(buckets)).drop("_from", "_to")


def point_in_interval_join(
    intervals: DataFrame,
    points: DataFrame,
    key: str,
    start: str,
    end: str,
    time: str,
    times: DataFrame | None = None,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Inner join of ``intervals`` and ``points`` on ``key`` and start <= time < end.

    Column names of the two inputs must be disjoint apart from ``key``,
    which appears once in the result. Intervals with a NULL bound or
    ``end <= start`` match nothing.

    ``times`` may be a cheaper frame whose first column holds the times of
    all points, such as the landed reports before deduplication; the span is
    then taken from it.
    """
    span = time_span(points.select(time) if times is None else times)
    iv = intervals.where(F.col(end) > F.col(start))
    iv = in_buckets(iv, F.unix_micros(F.col(start)), F.unix_micros(F.col(end)) - F.lit(1), span, bucket_seconds)
    pts = points.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    pts = pts.withColumn("_bucket", F.floor(F.unix_micros(F.col(time)) / F.lit(float(bucket_seconds) * 1_000_000.0)))
    in_range = (F.col(time) >= F.col(start)) & (F.col(time) < F.col(end))
    return iv.join(pts, [key, "_bucket"], "inner").where(in_range).drop("_bucket")
