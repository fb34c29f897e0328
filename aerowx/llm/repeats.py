"""Removal of passages that occur more than once, by prefix doubling.

As in the construction of a suffix array by prefix doubling, the string of
length 2h at a position is named by the pair of names of its two halves: the
one at the position and the one h further on. Spark groups the positions by
such rank pairs; positions whose name is unique are settled and leave, and the
others go on to a longer string, until it has the wanted length.

A corpus has too many positions to sort them all, so the first round works on
a sample that cannot miss anything. Each window of the wanted length has one
string ``SAMPLED_BYTES`` shorter which has the smallest name in it; equal
windows have equal such strings at the same place. Only these positions
are ranked, one for some fifty bytes. Neighbouring windows that share the
position form a run, and runs that are equal as a whole are settled together.
Windows of runs that share the string but differ as a whole go on to the second
round, which ranks each of them by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.llm.bytetext import BYTE_NAMES, blocks, pair, signed
from aerowx.sources.worktable import written

MIN_BYTES = 400
# The first round ranks about one position in half as many bytes.
SAMPLED_BYTES = 100


def ranks(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each length, the names of the strings at all positions."""
    found = []
    name, span = BYTE_NAMES[data], 1
    for length in sorted(lengths):
        n = max(0, len(data) - length + 1)
        while n and span * 2 <= length:
            name = pair(name[:-span], name[span:])
            span *= 2
        found.append(pair(name[:n], name[length - span :][:n]) if n else name[:0])
    return found


def smallest_within(names: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` names, the position of the smallest."""
    best = (names & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(names), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    if span < width:
        best = np.minimum(best[: -(width - span)], best[width - span :])
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _sample(size: int):
    """Runs of windows that share their smallest string, for each text."""
    part = max(size - SAMPLED_BYTES, (size + 1) // 2)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in blocks(batches):
            if len(data) < size:
                continue
            head, whole = ranks(data, (part, size)) if part < size else ranks(data, (size,)) * 2
            at = smallest_within(head, size - part + 1)
            inside = np.ones(len(whole), bool)
            for end in starts[1:-1]:
                inside[max(end - size + 1, 0) : end] = False
            window = np.flatnonzero(inside)
            if not len(window):
                continue
            at = at[window]
            new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (window[1:] != window[:-1] + 1)]))
            n = np.diff(np.append(new, len(window)))
            first, at = window[new], at[new]
            text = np.searchsorted(starts, first, "right") - 1
            whole = pair(pair(whole[first], whole[first + n - 1]), ((at - first) << 32 | n).astype(np.uint64))
            yield pa.record_batch(
                [
                    rows.column("unit").take(pa.array(text)),
                    pa.array((first - starts[text]).astype(np.int32)),
                    pa.array(n.astype(np.int32)),
                    pa.array(signed(head[at])),
                    pa.array(signed(whole)),
                ],
                ["unit", "first", "n", "name", "whole"],
            )

    return runs


def _expand(size: int):
    """The names of all windows of the open runs of each text."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in blocks(batches):
            (whole,) = ranks(data, (size,))
            runs = rows.column("runs")
            text = np.repeat(np.arange(rows.num_rows), runs.value_lengths().to_numpy(zero_copy_only=False))
            runs = runs.flatten()
            first, n = (runs.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            text, first = np.repeat(text, n), np.repeat(first, n) + step
            yield pa.record_batch(
                [
                    rows.column("unit").take(pa.array(text)),
                    pa.array(first.astype(np.int32)),
                    pa.array(np.repeat(runs.field(2).to_numpy(zero_copy_only=False), n)),
                    pa.array(signed(whole[first + starts[text]])),
                ],
                ["unit", "first", "asked", "name"],
            )

    return windows


def _gaps(size: int):
    """Joins each text's repeated windows to spans, and returns what lies
    between them as (at, n), besides the bytes removed and the spans."""

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            kept, removed, spans = [], [], []
            for runs in rows.column("runs"):
                first = runs.values.field(0).to_numpy(zero_copy_only=False).astype(np.int64)
                last = first + runs.values.field(1).to_numpy(zero_copy_only=False) - 1 + size
                order = np.argsort(first, kind="stable")
                first, last = first[order], np.maximum.accumulate(last[order])
                new = np.flatnonzero(np.concatenate([[True], first[1:] > last[:-1]]))
                begin, end = first[new], last[np.append(new[1:], len(first)) - 1]
                removed.append(int((end - begin).sum()))
                spans.append(len(begin))
                at = np.concatenate([[0], end])
                to = np.append(begin, np.iinfo(np.int32).max)
                kept.append([{"at": int(a), "n": int(b - a)} for a, b in zip(at, to, strict=True) if b > a])
            kind = pa.list_(pa.struct([("at", pa.int32()), ("n", pa.int32())]))
            yield pa.record_batch(
                [rows.column("unit"), pa.array(kept, kind), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                ["unit", "kept", "n_removed", "n_spans"],
            )

    return between


def repeated_runs(units: DataFrame, size: int) -> DataFrame:
    """Runs (unit, first, n) of windows of ``size`` bytes that occur elsewhere.

    ``units`` has the columns unit and text. A run stands for the n windows
    that begin at the bytes first to first + n - 1.
    """
    units = units.where(F.octet_length("text") >= size)
    runs = units.mapInArrow(_sample(size), "unit long, first int, n int, name long, whole long")
    # A written table on one side lets Spark split a name that many runs share.
    again = written(
        runs.groupBy("name")
        .agg(F.count("*").alias("times"), F.min("whole").alias("low"), F.max("whole").alias("high"))
        .where("times > 1")
        .selectExpr("name", "low = high AS alike"),
        "repeated-strings",
    )
    shared = written(runs.join(again, "name"), "runs-with-repeated-strings")
    kinds = (
        shared.where("not alike")
        .groupBy("name", "whole")
        .agg(F.count("*").alias("times"), F.min(F.struct("unit", "first", "n")).alias("one"))
    )
    kinds = written(kinds, "kinds-of-runs")
    settled = shared.where("alike").select("unit", "first", "n").unionByName(
        shared.where("not alike").join(kinds.where("times > 1"), ["name", "whole"], "left_semi").select("unit", "first", "n")
    )
    # One run of each kind goes on; runs settled already only answer for others.
    going_on = (
        kinds.select("one.*", (F.col("times") == 1).alias("asked"))
        .groupBy("unit")
        .agg(F.collect_list(F.struct("first", "n", "asked")).alias("runs"))
    )
    windows = units.join(going_on, "unit").mapInArrow(_expand(size), "unit long, first int, asked boolean, name long")
    twice = windows.groupBy("name").agg(F.count("*").alias("times")).where("times > 1").select("name")
    found = windows.where("asked").join(twice, "name", "left_semi").select("unit", "first", F.lit(1).alias("n"))
    return settled.unionByName(found)


def left_text(kept_bytes: str = "kept_bytes") -> Column:
    """What is left of a text as a string. A cut through a character leaves bytes
    that are none: they go too. All characters of the text itself stay."""
    left = F.col(kept_bytes).cast("string")
    swap = lambda text, old, new: F.replace(text, F.lit(old), F.lit(new))
    # The text's own U+FFFD are spelled differently while those for broken bytes go.
    own = swap(swap(left, "\0", "\0a"), "\ufffd", "\0b")
    whole = swap(F.make_valid_utf8(own), "\ufffd", "")
    return F.when(F.is_valid_utf8(left), left).otherwise(swap(swap(whole, "\0b", "\ufffd"), "\0a", "\0"))


def remove_repeats(texts: DataFrame, key: str = "doc_id", size: int = MIN_BYTES) -> DataFrame:
    """Remove each byte covered by a string of ``size`` bytes that also begins
    anywhere else, in the same text or another; overlaps count.

    Returns every row with all its columns and, in their place if the names are
    taken: kept_bytes binary (what is left, joined; cuts may split characters),
    n_removed long and n_spans long. Null texts have no bytes, and texts under
    ``size`` bytes stay as they are. Rows are told apart by key and text, so a
    repeated row is a copy of the other and both lose all that they share;
    null keys are keys like others. An empty table gives an empty result.
    """
    added = ("kept_bytes", "n_removed", "n_spans")
    columns = [c for c in texts.columns if c.lower() not in added]
    rows = texts.select(
        F.struct(*[texts[c] for c in columns]).alias("row"), F.xxhash64(texts[key], texts["text"]).alias("unit")
    )
    runs = repeated_runs(texts.select(F.xxhash64(key, "text").alias("unit"), "text"), size)
    # Equal rows share their unit and bring each run twice.
    cuts = (
        runs.groupBy("unit")
        .agg(F.collect_list(F.struct("first", "n")).alias("runs"))
        .mapInArrow(_gaps(size), "unit long, kept array<struct<at int, n int>>, n_removed long, n_spans long")
    )
    whole = F.coalesce(F.col("row.text"), F.lit("")).cast("binary")
    pieces = F.aggregate("kept", F.lit(b""), lambda done, gap: F.concat(done, F.substring(whole, gap["at"] + 1, gap["n"])))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    left = F.when(F.col("kept").isNull(), whole).otherwise(pieces).alias("kept_bytes")
    return rows.join(cuts, "unit", "left").select("row", left, count("n_removed"), count("n_spans")).select("row.*", *added)
