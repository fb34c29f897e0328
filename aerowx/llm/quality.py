"""Text quality rules: repetition counts and divergence from a language's norm.

A text's character classes and common words are counted and compared with the
same counts over all texts of each language, by Jensen-Shannon distance (0:
equal shares, 1: nothing in common). The language with the nearest words decides, so
a wrong or missing label of a known language doesn't matter. Texts labelled with a
language that has too few texts to be known aren't judged by distance. Symbols, capitals, digits or word
lists in unusual shares lie far from every language. Texts of fewer than
``MIN_JUDGED_WORDS`` words have too few counts to compare and aren't judged by
distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowx.llm.bytetext import IS_SPACE, blocks, lower_ascii, pair, shingle_names, signed, string_names, word_bounds

# Base rules.
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

# Distance rules.
MIN_JUDGED_WORDS = 50
COMMON_WORDS = 100
MAX_CHARACTER_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.53
# A language needs this many words in the corpus to serve as a norm.
MIN_NORM_WORDS = 1000

# Character classes: small letters, capitals, digits, white space, symbols,
# other ASCII signs, characters beyond ASCII. Later bytes of a character: none.
CLASSES = 7
_CLASS = np.full(256, 5, np.uint8)
_CLASS[0x61:0x7B] = 0
_CLASS[0x41:0x5B] = 1
_CLASS[0x30:0x3A] = 2
_CLASS[IS_SPACE] = 3
_CLASS[list(SYMBOLS)] = 4
_CLASS[0x80:0xC0] = CLASSES
_CLASS[0xC0:] = 6


def repeated(names: np.ndarray, owner: np.ndarray, later_only: bool = False) -> np.ndarray:
    """Which entries occur twice or more under the same owner; with
    ``later_only``, all but the first of each."""
    order = np.lexsort((names, owner))
    same = (names[order][1:] == names[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    found = np.zeros(len(names), bool)
    found[order[1:][same]] = True
    if not later_only:
        found[order[:-1][same]] = True
    return found


def class_counts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Characters of each class in each text."""
    texts = len(starts) - 1
    owner = np.repeat(np.arange(texts), np.diff(starts))
    cell = owner * (CLASSES + 1) + _CLASS[data]
    return np.bincount(cell, minlength=texts * (CLASSES + 1)).reshape(texts, CLASSES + 1)[:, :CLASSES]


def text_counts(data: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """The counts behind the base rules, for each text."""
    texts = len(starts) - 1
    first, last = word_bounds(data, starts)
    words = string_names(data, first, last)
    owner = np.searchsorted(starts, first, "right") - 1
    total = lambda which, at: np.bincount(at[which], minlength=texts)

    # A character is counted at its first byte.
    in_words = np.flatnonzero(~IS_SPACE[data] & ((data & 0xC0) != 0x80))
    n_chars = np.bincount(np.searchsorted(starts, in_words, "right") - 1, minlength=texts)

    windows = shingle_names(words, REPEAT_WINDOW) if len(words) >= REPEAT_WINDOW else words[:0]
    whole = np.flatnonzero(owner[: len(windows)] == owner[REPEAT_WINDOW - 1 :][: len(windows)])
    again = whole[repeated(windows[whole], owner[whole])]
    covered = np.zeros(len(words), bool)
    for k in range(REPEAT_WINDOW):
        covered[again + k] = True

    # A line begins with a text or after a line feed, and ends before the next.
    feeds = np.flatnonzero(data == 0x0A)
    begins = np.unique(np.concatenate([starts[:-1], feeds + 1]))
    begins = begins[begins < len(data)]
    line_of = np.searchsorted(starts, begins, "right") - 1
    ends = np.append(feeds, len(data))[np.searchsorted(feeds, begins)]
    ends = np.minimum(ends, starts[line_of + 1])
    with_word = np.searchsorted(first, ends) > np.searchsorted(first, begins)
    lines = string_names(data, begins[with_word], ends[with_word])
    line_of = line_of[with_word]
    return {
        "words": words,
        "owner": owner,
        "n_words": np.bincount(owner, minlength=texts),
        "word_chars": n_chars,
        "n_repeat_words": total(covered, owner),
        "n_dup_lines": total(repeated(lines, line_of, later_only=True), line_of),
    }


def _corpus_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch and language: characters by class (kind 0) and words by name (kind 1)."""
    for batch in batches:
        codes = batch.column("lang").dictionary_encode()
        batch = pa.record_batch([batch.column("text"), codes.indices], ["text", "code"])
        found = []
        for rows, data, starts in blocks(iter([batch])):
            code = rows.column("code").to_numpy(zero_copy_only=False)
            by_class = class_counts(data, starts)
            text, kind = np.nonzero(by_class)
            found.append((code[text], np.zeros(len(text), np.uint64), kind.astype(np.uint64), by_class[text, kind]))
            small = lower_ascii(data)
            first, last = word_bounds(small, starts)
            owner = code[np.searchsorted(starts, first, "right") - 1]
            found.append((owner, np.ones(len(first), np.uint64), string_names(small, first, last), np.ones(len(first), np.int64)))
        code, kind, name, n = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found, strict=True) if found else [()] * 4))
        group = pair(name.astype(np.uint64), code.astype(np.uint64) * np.uint64(2) + kind.astype(np.uint64))
        _, at, inverse = np.unique(group, return_index=True, return_inverse=True)
        yield pa.record_batch(
            [
                codes.dictionary.take(pa.array(code[at].astype(np.int64))).cast(pa.string()),
                pa.array(kind[at].astype(np.int32)),
                pa.array(signed(name[at].astype(np.uint64))),
                pa.array(np.bincount(inverse, weights=n, minlength=len(at)).astype(np.int64)),
            ],
            ["lang", "kind", "name", "n"],
        )


class Norms:
    """Each language's shares of character classes and of its common words.

    ``words`` are the names of all languages' common words, sorted; the last
    share of ``by_word`` stands for all other words.
    """

    def __init__(self, table: pa.Table):
        rows = table.to_pylist()
        total = {r["lang"]: r["total"] for r in rows if r["kind"] == 1}
        self.langs = sorted(lang for lang, n in total.items() if n >= MIN_NORM_WORDS)
        at = {lang: i for i, lang in enumerate(self.langs)}
        rows = [r for r in rows if r["lang"] in at]
        self.words = np.unique(np.array([r["name"] for r in rows if r["kind"] == 1], np.int64).view(np.uint64))
        self.by_class = np.zeros((len(at), CLASSES))
        self.by_word = np.zeros((len(at), len(self.words) + 1))
        for r in rows:
            if r["kind"] == 0:
                self.by_class[at[r["lang"]], r["name"]] = r["n"] / r["total"]
            else:
                cell = np.searchsorted(self.words, np.uint64(r["name"] % (1 << 64)))
                self.by_word[at[r["lang"]], cell] = r["n"] / r["total"]
        self.by_word[:, -1] = 1 - self.by_word[:, :-1].sum(1)


def learn_norms(labelled: DataFrame) -> Norms:
    """Norms from all rows of ``labelled`` (text, lang); rows without a language
    are left out. At most ``COMMON_WORDS`` words a language reach the driver."""
    counts = (
        labelled.select("text", F.col("lang").cast("string").alias("lang"))
        .where("text is not null and lang is not null")
        .mapInArrow(_corpus_counts, "lang string, kind int, name long, n long")
        .groupBy("lang", "kind", "name")
        .agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
    best = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "name")
    common = counts.withColumn("place", F.row_number().over(best)).where(F.col("place") <= COMMON_WORDS)
    return Norms(common.join(F.broadcast(totals), ["lang", "kind"]).drop("place").toArrow())


def distance(shares: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row of ``shares`` to ``norm``."""
    middle = (shares + norm) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(shares > 0, shares * np.log2(shares / middle), 0).sum(1)
        right = np.where(norm > 0, norm * np.log2(norm / middle), 0).sum(1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def judge(texts: DataFrame, norms: Norms, key: str = "doc_id") -> DataFrame:
    """Counts, distances and the verdict for every row of ``texts``.

    Returns ``key``, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words (long), base_failed, kept (boolean), and the distances
    class_distance and word_distance (double; null for texts that aren't
    judged by distance, or if there are no norms). Both are the distances to the
    language whose common words are nearest. Null and empty texts have no words, so
    they fail the base rules. Repeated rows are judged alike.

    A text whose column ``lang`` names a language without a norm is only judged by
    the base rules. One without a label, or if there is no such column, is held
    against all norms; so an unlabelled text in a language without one may fail.
    """
    shared = texts.sparkSession.sparkContext.broadcast(norms)
    kind = texts.schema[key].dataType.simpleString()
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for rows, data, starts in blocks(batches):
            found = text_counts(data, starts)
            classes = class_counts(data, starts)
            found["n_symbols"] = classes[:, 4]
            label = rows.column("lang")
            known = pc.or_(pc.is_null(label), pc.is_in(label, pa.array(own.langs, pa.string())))
            judged = (found["n_words"] >= MIN_JUDGED_WORDS) & known.to_numpy(zero_copy_only=False)
            nearest = np.full((2, rows.num_rows), np.nan)
            if own.langs and judged.any():
                small = lower_ascii(data)
                first, last = word_bounds(small, starts)
                words = string_names(small, first, last)
                cell = np.minimum(np.searchsorted(own.words, words), len(own.words) - 1)
                cell = np.where(own.words[cell] == words, cell, len(own.words))
                width = len(own.words) + 1
                by_word = np.bincount(found["owner"] * width + cell, minlength=rows.num_rows * width).reshape(-1, width)
                by_lang = [
                    np.array([distance(have[judged] / have[judged].sum(1, keepdims=True), n) for n in norm])
                    for have, norm in ((classes, own.by_class), (by_word, own.by_word))
                ]
                best = by_lang[1].argmin(0)
                nearest[:, judged] = [d[best, np.arange(len(best))] for d in by_lang]
            yield pa.record_batch(
                [rows.column(key), *(pa.array(found[c].astype(np.int64)) for c in counts), *(pa.array(x, mask=np.isnan(x)) for x in nearest)],
                [key, *counts, "class_distance", "word_distance"],
            )

    label = texts["lang"].cast("string") if "lang" in texts.columns else F.lit(None).cast("string")
    measured = texts.select(key, "text", label.alias("lang")).mapInArrow(
        measure, f"`{key}` {kind}, {', '.join(f'{c} long' for c in counts)}, class_distance double, word_distance double"
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    far = (F.col("class_distance") > MAX_CHARACTER_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE)
    return measured.select(
        key, *counts, failed.alias("base_failed"), (~failed & ~F.coalesce(far, F.lit(False))).alias("kept"), "class_distance", "word_distance"
    )
