"""Ordered scans over long per-key series without one task per key.

A window partitioned by station alone sends a station's whole history to
one task; a hub station that holds a third of all rows would then be a third
of the job in a single task. These operators split each series into chunks
(by default the UTC day), run the window inside each chunk, and stitch the
chunks together through a per-chunk summary -- one row per (key, chunk),
tiny next to the rows -- scanned with a window per key. Results equal the
unsplit window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_chunk(time: str) -> Column:
    return F.to_date(F.col(time))


def with_neighbours(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    values: Sequence[str],
    chunk: Column | None = None,
) -> DataFrame:
    """Add the previous and next row's ``order`` and ``values`` per ``by`` key.

    New columns: ``prev_<order>``, ``next_<order>``, ``prev_<v>``,
    ``next_<v>``; NULL at the ends of a series. ``order`` must be non-NULL
    and unique within a key.
    """
    chunk = day_chunk(order) if chunk is None else chunk
    by = list(by)
    d = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*by, "_chunk").orderBy(order)
    local = d.select(
        "*",
        F.lag(order).over(w).alias("_lp_o"),
        F.lead(order).over(w).alias("_ln_o"),
        *[F.lag(v).over(w).alias(f"_lp_{v}") for v in values],
        *[F.lead(v).over(w).alias(f"_ln_{v}") for v in values],
    )
    summary = d.groupBy(*by, "_chunk").agg(
        F.min(order).alias("_first_o"),
        F.max(order).alias("_last_o"),
        *[F.min_by(v, order).alias(f"_first_{v}") for v in values],
        *[F.max_by(v, order).alias(f"_last_{v}") for v in values],
    )
    ws = Window.partitionBy(*by).orderBy("_chunk")
    edges = summary.select(
        *by,
        "_chunk",
        F.lag("_last_o").over(ws).alias("_cp_o"),
        F.lead("_first_o").over(ws).alias("_cn_o"),
        *[F.lag(f"_last_{v}").over(ws).alias(f"_cp_{v}") for v in values],
        *[F.lead(f"_first_{v}").over(ws).alias(f"_cn_{v}") for v in values],
    )
    j = local.join(edges, [*by, "_chunk"], "left")
    has_prev = F.col("_lp_o").isNotNull()
    has_next = F.col("_ln_o").isNotNull()
    out = j.select(
        *df.columns,
        F.when(has_prev, F.col("_lp_o")).otherwise(F.col("_cp_o")).alias(f"prev_{order}"),
        F.when(has_next, F.col("_ln_o")).otherwise(F.col("_cn_o")).alias(f"next_{order}"),
        *[
            F.when(has_prev, F.col(f"_lp_{v}")).otherwise(F.col(f"_cp_{v}")).alias(f"prev_{v}")
            for v in values
        ],
        *[
            F.when(has_next, F.col(f"_ln_{v}")).otherwise(F.col(f"_cn_{v}")).alias(f"next_{v}")
            for v in values
        ],
    )
    return out


def running_max(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    value: Column,
    name: str,
    chunk: Column | None = None,
) -> DataFrame:
    """Add ``name`` = max of ``value`` over rows up to and including this one.

    For a value that only grows along ``order`` (such as the start time of
    the current run) this is the carry-forward of its last non-NULL value.
    """
    chunk = day_chunk(order) if chunk is None else chunk
    by = list(by)
    d = df.withColumn("_chunk", chunk).withColumn("_val", value)
    w = Window.partitionBy(*by, "_chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = d.withColumn("_local", F.max("_val").over(w))
    summary = d.groupBy(*by, "_chunk").agg(F.max("_val").alias("_chunk_max"))
    ws = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*by, "_chunk", F.max("_chunk_max").over(ws).alias("_carry"))
    j = local.join(carry, [*by, "_chunk"], "left")
    return j.select(*df.columns, F.greatest("_local", "_carry").alias(name))


def detect_runs(
    df: DataFrame,
    by: Sequence[str],
    time: str,
    flag: str,
    max_gap_hours: float,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Episodes: maximal runs of flagged rows per key in ``time`` order.

    A run continues while each flagged row follows the previous flagged row
    within ``max_gap_hours`` with no unflagged row between. It ends at the
    next row after its last flagged row when that row is unflagged and
    within the gap; otherwise at the last flagged time. With no later row it
    is open (NULL end).

    Returns one row per run: ``by`` keys, ``event_start``, ``event_end``,
    ``last_flagged_time``, ``observations`` (flagged rows) and the extra
    ``aggregates`` over the run's flagged rows. ``flag`` must be non-NULL.
    """
    by = list(by)
    gap_us = float(max_gap_hours) * 3_600_000_000.0
    nb = with_neighbours(df, by, time, [flag])
    t = F.col(time)
    prev_t, next_t = F.col(f"prev_{time}"), F.col(f"next_{time}")
    prev_f, next_f = F.col(f"prev_{flag}"), F.col(f"next_{flag}")
    gap_before = F.unix_micros(t) - F.unix_micros(prev_t)
    gap_after = F.unix_micros(next_t) - F.unix_micros(t)
    flagged = nb.where(F.col(flag))
    flagged = flagged.withColumn(
        "_is_start", prev_t.isNull() | ~prev_f | (gap_before > F.lit(gap_us))
    ).withColumn(
        "_is_last", next_t.isNull() | ~next_f | (gap_after > F.lit(gap_us))
    ).withColumn(
        "_end",
        F.when(next_t.isNull(), F.lit(None).cast("timestamp"))
        .when(~next_f & (gap_after <= F.lit(gap_us)), next_t)
        .otherwise(t),
    ).withColumn("_open", next_t.isNull())
    started = running_max(
        flagged, by, time, F.when(F.col("_is_start"), t), "event_start"
    )
    return started.groupBy(*by, "event_start").agg(
        F.max(F.when(F.col("_is_last"), F.col("_end"))).alias("event_end"),
        F.max(t).alias("last_flagged_time"),
        F.count(F.lit(1)).alias("observations"),
        *aggregates,
    )


def running_sums(
    df: DataFrame,
    by: Sequence[str],
    order: Column,
    values: dict[str, Column],
    chunk: Column,
) -> DataFrame:
    """Add cumulative sums of ``values`` over rows up to and including this
    one in ``order`` per ``by`` key, one output column per entry.

    ``order`` must increase with ``chunk``: rows of a later chunk always come
    after rows of an earlier one.
    """
    by = list(by)
    d = df.withColumn("_chunk", chunk).withColumn("_order", order)
    for name, col in values.items():
        d = d.withColumn(f"_v_{name}", col)
    w = Window.partitionBy(*by, "_chunk").orderBy("_order").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = d.select("*", *[F.sum(f"_v_{n}").over(w).alias(f"_l_{n}") for n in values])
    summary = d.groupBy(*by, "_chunk").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    ws = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *by, "_chunk", *[F.sum(f"_t_{n}").over(ws).alias(f"_c_{n}") for n in values]
    )
    j = local.join(carry, [*by, "_chunk"], "left")
    return j.select(
        *df.columns,
        *[
            (F.coalesce(F.col(f"_l_{n}"), F.lit(0)) + F.coalesce(F.col(f"_c_{n}"), F.lit(0))).alias(n)
            for n in values
        ],
    )
