"""Keep one row per key: last write wins, and top-1 per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_write_wins(df: DataFrame, keys: Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row under ``newest_first`` ordering.

    Used for refetched and corrected feed records, where the copy landed
    last (then the later position in its batch) replaces earlier ones. Keys
    are fine grained (station and event second), so the hash shuffle on them
    spreads evenly even when one station dominates; Spark adds a partial
    group limit before the shuffle, which drops most repeats map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first)
    rn = "_lww_rank"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def latest_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    tie_break: Sequence[Column] = (),
) -> DataFrame:
    """Rows holding the greatest ``order`` value of their group (top-1).

    A ``row_number`` filter: Spark plans a partial group limit before the
    shuffle, so each map task forwards at most one row per group and a hot
    group (one station holding a third of all rows) is collapsed map-side;
    only those few rows are shuffled. Ties are broken by ``tie_break``.
    """
    return last_write_wins(df, group, [F.col(order).desc_nulls_last(), *tie_break])
