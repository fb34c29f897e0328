"""Removal of word windows that an earlier text has, by Rabin-Karp hashes.

Every window of a fixed number of words gets a rolling hash, and Spark counts
in which texts each hash occurs. All texts but the first lose the window, and
their windows merge into maximal removal intervals.

Most windows of a corpus occur once. To tell this without sending each of them,
neighbouring windows travel together under an anchor: the smallest hash of half
a window within the window. Equal windows have equal anchors, so where a whole
corpus has an anchor in one text only, its windows are in no other text and
needn't be counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from aerowx.llm.bytetext import blocks, signed, string_names, window_names, word_bounds
from aerowx.llm.hotkeys import join_counted
from aerowx.llm.repeats import smallest_within
from aerowx.sources.worktable import written

WINDOW_WORDS = 50


def _anchored(size: int, with_windows: bool):
    """Each text's windows in runs that share their anchor: where the run
    begins, the anchor and, if wanted, the hashes of the run's windows."""
    part = (size + 1) // 2

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in blocks(batches):
            first, last = word_bounds(data, starts)
            if len(first) < size:
                continue
            words = string_names(data, first, last)
            text = np.searchsorted(starts, first, "right") - 1
            window = np.flatnonzero(text[: len(words) - size + 1] == text[size - 1 :])
            if not len(window):
                continue
            parts = window_names(words, part)
            at = smallest_within(parts, size - part + 1)[window]
            new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (window[1:] != window[:-1] + 1)]))
            begin, own = window[new], text[window[new]]
            columns = [
                *(rows.column(c).take(pa.array(own)) for c in ("id", "unit")),
                pa.array((begin - np.searchsorted(first, starts)[own]).astype(np.int32)),
                pa.array(signed(parts[at[new]])),
            ]
            if with_windows:
                cuts = np.append(new, len(window)).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(cuts), pa.array(signed(window_names(words, size)[window]))))
            yield pa.record_batch(columns, ["id", "unit", "first", "anchor", "names"][: len(columns)])

    return runs


def seen_windows(texts: DataFrame, size: int) -> DataFrame:
    """The windows (unit, first) whose words also begin in a text with a smaller
    id. ``texts`` has the columns id, unit (a name for the row) and text."""
    kind = texts.schema["id"].dataType.simpleString()
    columns = f"id {kind}, unit long, first int, anchor long"
    anchors = texts.mapInArrow(_anchored(size, False), columns).groupBy("anchor")
    anchors = anchors.agg(F.count("*").alias("times"), F.min("unit").alias("low"), F.max("unit").alias("high"))
    anchors = written(anchors.where("low <> high").select("anchor", "times"), "shared-anchors")
    runs = join_counted(texts.mapInArrow(_anchored(size, True), f"{columns}, names array<long>"), anchors, "anchor", "unit")
    windows = written(runs.select("id", "unit", "first", F.posexplode("names").alias("step", "name")), "windows-to-count")
    owners = windows.groupBy("name").agg(
        F.count("*").alias("times"), F.min("id").alias("owner"), F.min("unit").alias("low"), F.max("unit").alias("high")
    )
    owners = written(owners.where("low <> high and owner is not null").select("name", "times", "owner"), "owners-of-windows")
    seen = join_counted(windows, owners, "name", "unit").where("id is null or id > owner")
    return seen.select("unit", (F.col("first") + F.col("step")).alias("first"))


def _kept(size: int, kind: StructType):
    """What is left of each text without the windows that begin at ``cuts``."""

    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in blocks(batches):
            first, last = word_bounds(data, starts)
            of_text = np.searchsorted(first, starts)
            cuts = rows.column("cuts")
            text = np.repeat(np.arange(rows.num_rows), cuts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            at = cuts.flatten().to_numpy(zero_copy_only=False) + of_text[text]
            change = np.bincount(at, minlength=len(first) + 1) - np.bincount(at + size, minlength=len(first) + 1)
            gone = np.cumsum(change)[: len(first)] > 0
            # Each kept word goes with the byte after it, which becomes a space,
            # or, at the end of a text, with one put there.
            kept = np.flatnonzero(~gone)
            n = np.diff(np.searchsorted(kept, of_text))
            length = last[kept] - first[kept] + 1
            ends = np.cumsum(length)
            out = np.full(int(ends[-1]) if len(ends) else 0, 0x20, np.uint8)
            place = np.arange(len(out)) - np.repeat(ends - length, length)
            inside = place < np.repeat(length - 1, length)
            out[inside] = data[(place + np.repeat(first[kept], length))[inside]]
            bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(n)])]
            # The last word of a text has no space after it.
            ending = np.zeros(len(out), bool)
            ending[bounds[1:][n > 0] - 1] = True
            bounds = bounds - np.concatenate([[0], np.cumsum(n > 0)])
            texts = pa.LargeStringArray.from_buffers(len(n), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out[~ending]))
            removed = np.bincount(np.searchsorted(of_text, np.flatnonzero(gone), "right") - 1, minlength=len(n))
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), texts.cast(pa.string()), pa.array(np.diff(of_text)), pa.array(removed.astype(np.int64))], names=kind.names
            )

    return left


def remove_seen(texts: DataFrame, key: str = "doc_id", size: int = WINDOW_WORDS) -> DataFrame:
    """Remove each word covered by a window of ``size`` words that also begins
    in a text with a smaller ``key``. Words end at white space and count as they
    are written; windows are judged on the whole texts, not on what is left.

    Returns every row with all its columns and, in their place if the names are
    taken: kept_text string (the words left, joined by one space), n_words long
    and n_removed long. A null text has no words and an empty kept_text. Texts
    with fewer words than ``size`` lose none. Rows with the same key never take
    words from each other, repeated rows included. A row without a key comes
    after all that have one, and takes words from none. An empty table gives an
    empty result.
    """
    added = ("kept_text", "n_words", "n_removed")
    columns = [c for c in texts.columns if c.lower() not in added]
    unit = F.xxhash64(texts[key], texts["text"]).alias("unit")
    cuts = seen_windows(texts.select(texts[key].alias("id"), unit, "text"), size)
    cuts = cuts.groupBy("unit").agg(F.collect_set("first").alias("cuts"))
    rows = texts.select(F.struct(*[texts[c] for c in columns]).alias("row"), unit)
    rows = rows.join(cuts, "unit", "left").select("row", F.col("row.text").alias("text"), "cuts")
    kind = StructType(
        [rows.schema["row"], StructField("kept_text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]
    )
    return rows.mapInArrow(_kept(size, kind), kind).select("row.*", *added)
