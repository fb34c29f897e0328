"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut at two random places between words into prefix, middle and
suffix, and the middle moves to the end behind marks. To find the places, the
texts of a batch are divided into fixed blocks. A Fenwick tree over the blocks
holds how many units end and how many code points begin in each. Going down the
tree by halved steps finds the block in which a cut's unit ends, and on the way
adds up what comes before; only this block is then searched. All cuts of a
batch go down together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from aerowx.llm.bytetext import IS_SPACE, blocks, word_bounds

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
# Of 100 texts, so many are rearranged, and of 100 of these, so many begin with the suffix.
REARRANGED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80

BLOCK = 64


def unit_ends(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the units of all texts end: a unit is a word with the white space
    before it, or white space at the end of a text."""
    _, last = word_bounds(data, starts)
    filled = starts[1:][np.diff(starts) > 0]
    return np.union1d(last, filled[IS_SPACE[data[filled - 1]]])


class BlockCounts:
    """Fenwick trees over blocks of ``BLOCK`` bytes: unit ends and code points."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        self.data, self.ends = data, ends
        n = len(data) // BLOCK + 1
        self.steps = 1 << np.arange(n.bit_length())[::-1]
        points = np.flatnonzero((data & 0xC0) != 0x80)
        self.trees = []
        # An end belongs to the block of the last byte before it.
        for places in (ends - 1, points):
            sums = np.concatenate([[0], np.cumsum(np.bincount(places // BLOCK, minlength=n))])
            node = np.arange(1, n + 1)
            # Node i holds the blocks from i without its lowest bit to i.
            self.trees.append(np.concatenate([[0], sums[node] - sums[node & (node - 1)]]))

    def find(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte and code point at which the units numbered ``unit`` (from 1) end."""
        units, points = self.trees
        block = np.zeros(len(unit), np.int64)
        left, before = unit.astype(np.int64), np.zeros(len(unit), np.int64)
        for step in self.steps:
            node = np.minimum(block + step, len(units) - 1)
            down = (block + step < len(units)) & (units[node] < left)
            left = left - np.where(down, units[node], 0)
            before = before + np.where(down, points[node], 0)
            block = np.where(down, node, block)
        # Within the block, look at its bytes one by one.
        at = block[:, None] * BLOCK + np.arange(BLOCK)
        inside = at < len(self.data)
        is_end = np.zeros(len(self.data) + 1, bool)
        is_end[self.ends] = True
        ending = inside & is_end[np.minimum(at + 1, len(self.data))]
        found = np.argmax(np.cumsum(ending, axis=1) == left[:, None], axis=1)
        begins = inside & ((self.data[np.minimum(at, len(self.data) - 1)] & 0xC0) != 0x80)
        begins &= np.arange(BLOCK) <= found[:, None]
        return block * BLOCK + found + 1, before + begins.sum(1)


def _cut(names: list[str]):
    """Cuts each text after the drawn units and puts it together anew."""
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in blocks(batches):
            texts = rows.num_rows
            ends = unit_ends(data, starts)
            before = np.searchsorted(ends, starts, "right")
            n = np.diff(before)
            draws = [rows.column(c).to_numpy(zero_copy_only=False) % (n + 1) for c in ("draw_a", "draw_b")]
            form = np.array(rows.column("wanted").to_pylist(), object)
            whole = data.tobytes()
            bounds = starts.tolist()
            for at in np.flatnonzero(form != "plain"):
                if n[at] == 0 or any(whole.find(m, bounds[at], bounds[at + 1]) >= 0 for m in marks):
                    form[at] = "plain"
            chosen = np.flatnonzero(form != "plain")
            byte = np.repeat(starts[:-1][None], 2, axis=0)
            point = np.zeros((2, texts), np.int64)
            if len(chosen):
                counts = BlockCounts(data, ends)
                # Where the text itself begins, in code points: a text's last unit ends with it.
                _, origin = counts.find(np.maximum(before[chosen], 1))
                origin[before[chosen] == 0] = 0
                for side, cut in enumerate((np.minimum(*draws), np.maximum(*draws))):
                    some = chosen[cut[chosen] > 0]
                    byte[side, some], found = counts.find((before[:-1] + cut)[some])
                    point[side, some] = found - origin[cut[chosen] > 0]
            output = []
            for at, (kind, begin, one, two, end) in enumerate(zip(form, bounds[:-1], *byte.tolist(), bounds[1:], strict=True)):
                if kind == "plain":
                    output.append(whole[begin:end])
                    continue
                prefix, suffix = marks[0] + whole[begin:one], marks[1] + whole[two:end]
                first = prefix + suffix if kind == "psm" else suffix + prefix
                output.append(first + marks[2] + whole[one:two])
            plain = form == "plain"
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("row"),
                    pa.array(n.astype(np.int64)),
                    pa.array(form, pa.string()),
                    pa.array(point[0], mask=plain),
                    pa.array(point[1] - point[0], mask=plain),
                    pa.array(output, pa.binary()).cast(pa.string()),
                ],
                names=names,
            )

    return moved


def rearrange(
    texts: DataFrame, key: str = "doc_id", seed: int = SEED, percent: int = REARRANGED_PERCENT, suffix_first: int = SUFFIX_FIRST_PERCENT
) -> DataFrame:
    """Rearrange ``percent`` of 100 texts for filling in the middle.

    Returns every row with all its columns and, in their place if the names are
    taken: n_units long, form string (``plain``: as it was; ``psm``: prefix,
    suffix, middle; ``spm``: suffix, prefix, middle), prefix_chars and
    middle_chars long (code points; null if plain) and output string.

    What happens to a text depends only on ``seed`` and its ``key``, so repeated
    rows get equal results; rows without a key draw alike. Null texts count as
    empty. Empty texts and those that hold one of the marks stay plain. A part
    may be empty. An empty table gives an empty result.
    """
    added = ("n_units", "form", "prefix_chars", "middle_chars", "output")
    columns = [c for c in texts.columns if c.lower() not in added]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(texts[key].cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long")
    wanted = F.when(draw(2) % 100 >= percent, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    rows = texts.select(F.struct(*[texts[c] for c in columns]).alias("row"), digest.alias("digest")).select(
        "row", F.col("row.text").alias("text"), draw(0).alias("draw_a"), draw(1).alias("draw_b"), wanted.alias("wanted")
    )
    kinds = (LongType(), StringType(), LongType(), LongType(), StringType())
    kind = StructType([rows.schema["row"], *(StructField(n, k) for n, k in zip(added, kinds, strict=True))])
    return rows.mapInArrow(_cut(kind.names), kind).select("row.*", *added)


def restored(output: str, form: str) -> Column:
    """The text that ``rearrange`` was given, from its columns output and form."""
    text = F.col(output)
    part = lambda mark, until: F.substring_index(F.substring_index(text, mark, -1), until, 1)
    middle = F.substring_index(text, MIDDLE, -1)
    psm = F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE))
    spm = F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX))
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(text)
