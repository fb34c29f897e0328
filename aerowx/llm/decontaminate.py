"""Benchmark questions in training texts, re-parameterised ones included.

Numbers, names and units become typed placeholders, so that a question and its
copy with other figures or people share a template. Windows of the texts'
templates are hash-joined with those of the benchmark. Windows with the
question's own values always count. Those with others have to fill the slots
consistently: along one occurrence, whatever stands for a value of the question
must be the same each time, so that lines that only look alike drop out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.llm.bytetext import blocks, lower_ascii, mix, shingle_names, signed, string_names, word_bounds

WINDOW_WORDS = 8
# Share of a question's windows that a text must hold.
MIN_SHARE = 0.5

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ton tons "
    "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros percent degrees mph kmh kph"
).split()

# Numbers written out; those between the tens follow by rule.
_ONES = "one two three four five six seven eight nine".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
NUMBER_WORDS = [
    *"zero ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen hundred thousand million billion".split(),
    *_ONES, *_TENS, *(f"{tens}-{ones}" for tens in _TENS for ones in _ONES),
]

# Cells of the filter that keeps unmatched windows inside the tasks. Its size
# doesn't depend on the benchmark's.
CELLS = 1 << 22

_PLAIN, _NUMBER, _NAME, _UNIT = range(4)
# Keeps the names of literal windows apart from those of templates.
_LITERAL = np.uint64(1 << 32)
_HOLDERS = mix(np.arange(1, 5, dtype=np.uint64))
_WORDLIKE = np.zeros(256, bool)
_WORDLIKE[0x30:0x3A] = _WORDLIKE[0x41:0x5B] = _WORDLIKE[0x61:0x7B] = _WORDLIKE[0x80:] = True


def _names_of(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return np.sort(string_names(data, *word_bounds(data, np.array([0, len(data)]))))


def template_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's name in the template, its own name, its type and its text.

    Signs around a word don't count, nor does the case of ASCII letters in
    plain words. A word with a digit is a number, and so is a number written out; one
    with a capital first letter is a name.
    """
    first, last = word_bounds(data, starts)
    while len(first):
        loose = ~_WORDLIKE[data[first]]
        if not loose.any():
            break
        first = first + loose
        first, last = first[first < last], last[first < last]
    while len(first):
        loose = ~_WORDLIKE[data[last - 1]]
        if not loose.any():
            break
        last = last - loose
    digits = np.concatenate([[0], np.cumsum((data >= 0x30) & (data < 0x3A))])
    own = string_names(lower_ascii(data), first, last)
    head, then = data[first], data[np.minimum(first + 1, max(len(data) - 1, 0))] if len(data) else data[first]
    capital = (head >= 0x41) & (head < 0x5B) | (head == 0xC3) & (then >= 0x80) & (then < 0x9F)
    kind = np.where(capital, _NAME, _PLAIN)
    kind[np.isin(own, _names_of(UNITS))] = _UNIT
    kind[np.isin(own, _names_of(NUMBER_WORDS))] = _NUMBER
    kind[digits[last] > digits[first]] = _NUMBER
    return np.where(kind == _PLAIN, own, _HOLDERS[kind]), own, kind, np.searchsorted(starts, first, "right") - 1


def _windows(size: int, lengths: list[int] | None, filled: object = None):
    """Template windows: those that may be in the benchmark, given its filter;
    else one length for each text, ``size`` or all its words if they are fewer.

    The template of a window of mostly placeholders says too little: such a
    window goes by its literal words.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = None if filled is None else filled.value
        for rows, data, starts in blocks(batches):
            names, own, kind, text = template_words(data, starts)
            count = np.bincount(text, minlength=rows.num_rows)
            begin = np.cumsum(count) - count
            plain = np.concatenate([[0], np.cumsum(kind == _PLAIN)])
            for length in lengths if lengths is not None else sorted({min(size, int(n)) for n in count if n}):
                n = len(names) - length + 1
                if n <= 0:
                    continue
                window = mix(shingle_names(names, length) + np.uint64(length))
                literal = 2 * (plain[length:] - plain[:n]) < length
                window = np.where(literal, mix(shingle_names(own, length) + np.uint64(length) + _LITERAL), window)
                good = text[:n] == text[length - 1 :]
                if cells is None:
                    good &= np.minimum(count, size)[text[:n]] == length
                else:
                    good &= cells[(window % np.uint64(CELLS)).astype(np.int64)]
                at = np.flatnonzero(good)
                if not len(at):
                    continue
                spots = (at[:, None] + np.arange(length)).ravel()
                slot = kind[spots] != _PLAIN
                ends = np.concatenate([[0], np.cumsum(slot.reshape(-1, length).sum(1))]).astype(np.int32)
                yield pa.record_batch(
                    [
                        rows.column("id").take(pa.array(text[at])),
                        pa.array((at - begin[text[at]]).astype(np.int32)),
                        pa.array(count[text[at]].astype(np.int32)),
                        pa.array(signed(window[at])),
                        pa.array(literal[at]),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(signed(own[spots][slot]))),
                    ],
                    ["id", "place", "n_words", "name", "literal", "slots"],
                )

    return windows


def find_leaks(
    texts: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", size: int = WINDOW_WORDS, share: float = MIN_SHARE
) -> DataFrame:
    """Texts that hold at least ``share`` of the windows of a benchmark item, or
    of those among them that can be told with other values too.

    Returns one row for each such text and item: ``key``, ``item``,
    shared double (share of the item's windows found) and changed boolean
    (whether slots hold other values than the item's). Texts without a leak
    have no row. Null or empty texts match nothing, an empty table gives an
    empty result, and rows of ``texts`` that share a key count as one text. Repeated
    benchmark rows count once; different texts of one item are looked for one by one.
    """
    spark = texts.sparkSession
    fields = "place int, n_words int, name long, literal boolean, slots array<long>"
    kinds = {c: t.schema[k].dataType.simpleString() for c, t, k in (("text", texts, key), ("item", benchmark, item))}
    items = benchmark.where(F.col(item).isNotNull()).select(F.struct(F.col(item).alias("item"), F.xxhash64("text").alias("wording")).alias("id"), "text")
    items = items.distinct().mapInArrow(_windows(size, None), f"id struct<item: {kinds['item']}, wording: long>, {fields}")
    used = items.select(F.pmod("name", F.lit(CELLS)).alias("cell")).distinct().toArrow().column("cell").to_numpy()
    lengths = items.select(F.least("n_words", F.lit(size)).alias("n")).distinct().toArrow().column("n").to_pylist()
    cells = np.zeros(CELLS, bool)
    # The tasks take the remainder of unsigned names; CELLS divides 2**64, so both agree.
    cells[used] = True
    found = texts.select(F.col(key).alias("id"), "text").mapInArrow(
        _windows(size, sorted(lengths), spark.sparkContext.broadcast(cells)), f"id {kinds['text']}, {fields}"
    )
    sizes = items.groupBy("id.item", "id.wording").agg(F.count("*").alias("windows"), F.count_if(~F.col("literal")).alias("templates"))
    items = items.select("id.item", "id.wording", F.struct(F.col("place").alias("at"), "literal").alias("at"), "name", F.col("slots").alias("wanted"))
    same = F.col("wanted") == F.col("slots")
    met = found.drop("literal").join(items, "name").select(
        "id",
        "item",
        "wording",
        (F.col("place") - F.col("at.at")).alias("shift"),
        F.when(same, F.col("at")).alias("verbatim"),
        F.when(~same, F.col("at")).alias("varied"),
        F.when(~same, F.arrays_zip("wanted", "slots")).alias("filled"),
    )
    # One occurrence lies along one shift between the places in both.
    runs = met.groupBy("id", "item", "wording", "shift").agg(
        F.collect_set("verbatim").alias("verbatim"),
        F.collect_set("varied").alias("varied"),
        F.array_distinct(F.flatten(F.collect_set("filled"))).alias("filled"),
    )
    steady = F.size("filled") == F.size(F.array_distinct(F.col("filled.wanted")))
    together = lambda places: F.array_distinct(F.flatten(F.collect_list(places)))
    leaks = (
        runs.groupBy("id", "item", "wording")
        .agg(together("verbatim").alias("verbatim"), together(F.when(steady, F.col("varied"))).alias("varied"))
        .withColumn("places", F.array_union("verbatim", "varied"))
        .join(sizes, ["item", "wording"])
        .withColumn("told", F.size(F.filter("places", lambda at: ~at["literal"])))
        .withColumn("shared", F.greatest(F.size("places") / F.col("windows"), F.try_divide("told", "templates")))
        .where(F.col("shared") >= share)
        .withColumn("changed", F.size("places") > F.size("verbatim"))
    )
    best = leaks.groupBy("id", "item").agg(F.min(F.struct((-F.col("shared")).alias("rank"), "changed")).alias("best"))
    return best.select(F.col("id").alias(key), F.col("item").alias(item), (-F.col("best.rank")).alias("shared"), "best.changed")
