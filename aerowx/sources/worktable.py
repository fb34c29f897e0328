"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerowx.session import new_work_dir


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new work table and return it as read back.

    This ends the lineage: later steps survive lost executors without a
    recomputation, and read the rows as often as they like.
    """
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
