"""Spelling variants: rare words next to a frequent word that differs in one letter.

All beginnings of the words form a trie, all endings another one, and the nodes
of both are numbered. A node's number is a 64-bit fingerprint of its letters, so
tasks agree on it without a table of nodes. A word with one place left out is a pair of numbers: the
node before the place and the node after it. Two words that differ by one
replaced letter have such a pair in common, with the letter left out of both;
if a letter was inserted, the pair of the longer word equals one of the shorter
word cut in two. So all neighbours meet by equal pairs of integers, and no two
others do.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.llm.bytetext import signed, string_names
from aerowx.sources.worktable import written

# Small letters, all of them in Latin-1.
LETTERS = "a-zÀ-ÿ"
MIN_LETTERS = 6
MIN_COUNT = 5
# A form is so many times as frequent as its variant.
MIN_RATIO = 5


def count_words(texts: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """How often each run (word, n) of at least ``min_letters`` Latin letters
    occurs. A to Z count as small letters; accented ones are taken as they are."""
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(small, F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    return texts.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word and each of its places, the trie nodes before and after:
    once for the word cut there, and once for the letter left out."""
    for rows in batches:
        words = [w.encode("latin-1") for w in rows.column("word").to_pylist()]
        data = np.frombuffer(b"".join(words), np.uint8)
        size = np.array([len(w) for w in words], np.int64)
        end = np.cumsum(size)
        begin = end - size
        for skipped in (0, 1):
            n = size + 1 - skipped
            word = np.repeat(np.arange(len(words)), n)
            at = np.arange(len(word)) - np.repeat(np.cumsum(n) - n, n) + begin[word]
            # Leaving out any of several equal letters in a row gives the same word; the first stands for all.
            first = (at == begin[word]) | (data[np.minimum(at, len(data) - 1)] != data[at - 1])
            yield pa.record_batch(
                [
                    *(rows.column(c).take(pa.array(word)) for c in ("id", "n")),
                    pa.array(signed(string_names(data, begin[word], at))),
                    pa.array(signed(string_names(data, at + skipped, end[word]))),
                    pa.array(np.full(len(word), skipped == 0)),
                    pa.array(first),
                ],
                ["id", "n", "before", "after", "whole", "first"],
            )


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` (id, word, n) that has any near words:
    how many (n_near) and the most frequent one's id and count (form_id,
    form_n), the one with the smallest id among equals. Near words differ by one
    inserted, deleted or replaced letter.
    """
    places = words.mapInArrow(_places, "id long, n long, before long, after long, whole boolean, first boolean")
    # The words of a pair have different letters at its place, or are the one word
    # without any, so a group has at most one member more than there are letters.
    member = F.struct("whole", "first", F.struct((-F.col("n")).alias("less"), "id").alias("rank"))
    groups = places.groupBy("before", "after").agg(F.collect_list(member).alias("members")).where(F.size("members") > 1)
    meets = lambda a, b: (a.rank.id != b.rank.id) & ((~a.whole & ~b.whole) | (a.whole & b.first) | (b.whole & a.first))
    near = lambda own: F.filter("members", lambda other: meets(own, other)).rank
    found = groups.select(F.inline(F.transform("members", lambda own: F.struct(own.rank.id.alias("id"), near(own).alias("near")))))
    found = found.where(F.size("near") > 0).groupBy("id").agg(F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("best"))
    return found.select("id", "n_near", F.col("best.id").alias("form_id"), (-F.col("best.less")).alias("form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (id, form_id; null at the end of a chain) to the last, and
    return (id, root_id). Each round doubles the length followed."""
    roots = written(forms.select("id", F.coalesce("form_id", "id").alias("root_id")), "forms")
    while True:
        further = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        further = roots.join(further, "root_id").select("id", F.col("next").alias("root_id"), (F.col("next") != F.col("root_id")).alias("moved"))
        further = written(further, "further-forms")
        roots = further.select("id", "root_id")
        if further.where("moved").isEmpty():
            return roots


def group_variants(
    texts: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, min_ratio: int = MIN_RATIO
) -> DataFrame:
    """Group the words of all texts by the spelling they vary.

    Returns a row for each word of at least ``min_letters`` letters that occurs
    at least ``min_count`` times: word, form (its most frequent near word, if
    that is at least ``min_ratio`` times as frequent; else null), root (the last
    word reached by following forms; without a form, the word itself) string, n,
    n_near (0 if none) and form_n (null without a form) long.

    Only the column text is read. Null and empty texts have no words, and
    repeated rows count again. Of equally frequent near words the first in
    code-point order is the form. An empty table gives an empty result.
    """
    words = written(count_words(texts, min_letters).where(F.col("n") >= min_count), "vocabulary")
    # Numbered in order, words are compared and sent as numbers; the numbers hold once they are stored.
    words = written(words.orderBy("word").withColumn("id", F.monotonically_increasing_id()), "numbered-words")
    common = F.col("form_n") >= min_ratio * F.col("n")
    forms = words.join(near_words(words), "id", "left").select(
        "id",
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("form_id")).alias("form_id"),
        F.when(common, F.col("form_n")).alias("form_n"),
    )
    forms = written(forms, "words-with-forms")
    named = lambda column: words.select(F.col("id").alias(f"{column}_id"), F.col("word").alias(column))
    found = forms.join(last_forms(forms), "id").join(named("form"), "form_id", "left").join(named("root"), "root_id")
    return found.select("word", "form", "root", "n", "n_near", "form_n")
