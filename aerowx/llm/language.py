"""Language identification with bit-sliced Bloom filters of n-grams.

The filter is a table of cells, each holding one bit per language. An n-gram
of a language sets that language's bit in a few cells chosen by its hash. To
look one up, the cells' bits are ANDed, which returns all languages holding
the n-gram at once. A text's bits are summed up per language, corrected for
the share of hits that a filter so full gives by chance, and the language with
the largest corrected share wins.

An n-gram belongs to a language if it is typical of it: it makes up at least
``MIN_RATE`` of that language's n-grams, and at least ``MIN_RATIO`` of the rate
it has in the language where it is most frequent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from aerowx.llm.bytetext import blocks, mix, pair, signed

NGRAM_BYTES = 5
MIN_RATE = 2e-6
MIN_RATIO = 0.25
# Cells of the filter: its size doesn't depend on the corpus.
CELLS = 1 << 21
PROBES = 2
UNDETERMINED = "und"

_SPACE = 0x20
# Bytes of letters as they are; everything else counts as one space.
_LETTERS = np.full(256, _SPACE, np.uint8)
_LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


def ngrams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the n-grams of lower-cased letters, and the text each is in.

    N-grams never cross texts, and runs of other characters count as a space.
    """
    text = _LETTERS[data]
    owner = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))
    keep = np.ones(len(text), bool)
    keep[1:] = (text[1:] != _SPACE) | (text[:-1] != _SPACE) | (owner[1:] != owner[:-1])
    text, owner = text[keep].astype(np.uint64), owner[keep]
    n = len(text) - NGRAM_BYTES + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    name = np.zeros(n, np.uint64)
    for k in range(NGRAM_BYTES):
        name = name << np.uint64(8) | text[k : k + n]
    whole = owner[:n] == owner[NGRAM_BYTES - 1 :]
    return name[whole], owner[:n][whole]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of n-grams by language, one row each for a batch."""
    for batch in batches:
        langs, grams = [], []
        codes = batch.column("lang").dictionary_encode()
        labels = codes.dictionary
        batch = pa.record_batch([batch.column("text"), codes.indices], ["text", "code"])
        for rows, data, starts in blocks(iter([batch])):
            name, owner = ngrams(data, starts)
            langs.append(rows.column("code").to_numpy(zero_copy_only=False)[owner])
            grams.append(name)
        # An n-gram takes 40 bits, so the language fits above it.
        names, counts = np.unique(
            np.concatenate(grams) | np.concatenate(langs).astype(np.uint64) << np.uint64(40) if grams else np.zeros(0, np.uint64),
            return_counts=True,
        )
        yield pa.record_batch(
            [
                labels.take(pa.array((names >> np.uint64(40)).astype(np.int64))).cast(pa.string()),
                pa.array(signed(names & np.uint64((1 << 40) - 1))),
                pa.array(counts.astype(np.int64)),
            ],
            ["lang", "gram", "n"],
        )


def _cells(grams: np.ndarray) -> list[np.ndarray]:
    """The cells that each n-gram uses."""
    h = mix(grams + np.uint64(1))
    half = pair(h, grams)
    return [((h + np.uint64(k) * half) >> np.uint64(20) & np.uint64(CELLS - 1)).astype(np.int64) for k in range(PROBES)]


class LanguageFilter:
    """The learned filter: ``cells[plane]`` holds the bits of eight languages."""

    def __init__(self, langs: list[str], grams: list[np.ndarray]):
        self.langs = langs
        self.cells = np.zeros(((len(langs) + 7) // 8, CELLS), np.uint8)
        for at, own in enumerate(grams):
            for cell in _cells(own):
                self.cells[at // 8, cell] |= np.uint8(1 << at % 8)
        full = [np.count_nonzero(self.cells[at // 8] >> np.uint8(at % 8) & np.uint8(1)) / CELLS for at in range(len(langs))]
        self.by_chance = np.array(full) ** PROBES

    def shares(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each text and language, the corrected share of n-grams held."""
        grams, owner = ngrams(data, starts)
        texts = len(starts) - 1
        total = np.bincount(owner, minlength=texts)
        cells = _cells(grams)
        hits = np.zeros((texts, len(self.langs)))
        for plane, bits in enumerate(self.cells):
            held = bits[cells[0]]
            for cell in cells[1:]:
                held = held & bits[cell]
            for at in range(plane * 8, min(plane * 8 + 8, len(self.langs))):
                hits[:, at] = np.bincount(owner[(held >> np.uint8(at % 8) & np.uint8(1)).view(bool)], minlength=texts)
        share = hits / np.maximum(total, 1)[:, None]
        return np.clip((share - self.by_chance) / np.maximum(1 - self.by_chance, 1e-9), 0, 1)


def learn(labelled: DataFrame) -> LanguageFilter:
    """Learn from all rows of ``labelled`` (text, lang); rows without either
    are left out. What reaches the driver is each language's typical n-grams,
    at most ``1 / MIN_RATE`` for each."""
    counts = (
        labelled.select("text", F.col("lang").cast("string").alias("lang"))
        .where("text is not null and lang is not null")
        .mapInArrow(_count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.join(F.broadcast(totals), "lang").selectExpr("lang", "gram", "n / total AS rate").where(F.col("rate") >= MIN_RATE)
    best = rates.groupBy("gram").agg(F.max("rate").alias("best"), F.collect_list(F.struct("lang", "rate")).alias("own"))
    typical = best.select("gram", F.explode("own").alias("own"), "best").where(F.col("own.rate") >= MIN_RATIO * F.col("best"))
    table = typical.select(F.col("own.lang").alias("lang"), "gram").toArrow()
    langs = sorted(set(table.column("lang").unique().to_pylist()))
    codes = np.searchsorted(np.array(langs, object), table.column("lang").to_numpy()) if langs else np.zeros(0, int)
    grams = table.column("gram").to_numpy().view(np.uint64)
    return LanguageFilter(langs, [grams[codes == at] for at in range(len(langs))])


def identify(texts: DataFrame, model: LanguageFilter, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return lang_pred string and score double for every row, after the
    columns to carry along; older columns of these two names stay behind.

    A text that is null or has no letter is undetermined, with score 0; so is
    every text if nothing was learned. The score is the winner's share of all
    languages' evidence times the share of n-grams it knows, from 0 to 1. Ties
    go to the language that sorts first.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    carry = [c for c in carry if c.lower() not in ("lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.langs, UNDETERMINED], object)
        for rows, data, starts in blocks(batches):
            lettered = np.array([any(map(str.isalpha, t or "")) for t in rows.column("text").to_pylist()], bool)
            if own.langs:
                share = own.shares(data, starts)
                # Texts shorter than an n-gram have no evidence: all share alike.
                best = share.argmax(1)
                top = share[np.arange(len(best)), best]
                score = top * top / np.maximum(share.sum(1), 1e-9)
            else:
                best, score = np.zeros(rows.num_rows, int), np.zeros(rows.num_rows)
            best = np.where(lettered, best, len(own.langs))
            yield pa.record_batch(
                [*rows.columns[1:], pa.array(names[best], pa.string()), pa.array(np.where(lettered, np.clip(score, 0, 1), 0.0))],
                [*carry, "lang_pred", "score"],
            )

    fields = [*(texts.schema[c] for c in carry), StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return texts.select("text", *carry).toDF("text", *(f"carried{n}" for n in range(len(carry)))).mapInArrow(predict, StructType(fields))


def is_held_out(key: str = "doc_id"):
    """One row in five, chosen by its key, is never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0
