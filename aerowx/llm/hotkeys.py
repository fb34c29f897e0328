"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than one in so many rows is hot, so there are fewer hot keys than that.
HOT_SHARE = 1000
# The rows of a hot key are dealt to so many tasks.
SPREAD = 64


def join_counted(rows: DataFrame, keys: DataFrame, on: str, by: str) -> DataFrame:
    """Inner join of ``rows`` with ``keys``, which has one row for each value of
    ``on`` and in ``times`` how many of ``rows`` have it.

    The rows of hot keys are dealt to many tasks by their column ``by``, and
    the row of such a key goes to each of them. ``keys`` is read twice, so it
    should be a stored table. The broadcast list has fewer than ``HOT_SHARE``
    keys at any scale.
    """
    total = keys.agg(F.sum("times")).first()[0] or 0
    hot = F.col("times") * HOT_SHARE > total
    spread = F.when(hot, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    named = F.broadcast(keys.where(hot).select(on, F.lit(True).alias("hot")))
    dealt = rows.join(named, on, "left").withColumn(
        "task", F.when(F.col("hot"), F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int")).otherwise(0)
    )
    return dealt.drop("hot").join(keys.withColumn("task", F.explode(spread)).hint("merge"), [on, "task"]).drop("task", "times")
