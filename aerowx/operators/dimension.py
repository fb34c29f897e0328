"""Joins to dimension tables. Spark picks the join: it broadcasts a side that
is below its size threshold, also when that only shows at run time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Left-join ``columns`` of ``dim`` onto ``fact`` by key.

    The dimension key must be unique, so the join never multiplies fact
    rows. Fact columns with the same names as ``columns`` are replaced.
    """
    side = dim.select(F.col(dim_key).alias("_dim_key"), *columns)
    kept = [c for c in fact.columns if c not in set(columns)]
    joined = fact.select(*kept).join(side, F.col(fact_key) == F.col("_dim_key"), how)
    return joined.drop("_dim_key")
