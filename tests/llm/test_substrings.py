"""Removal of windows seen in earlier texts against a search of every window."""

import re

import pytest

from aerowx.llm.substrings import remove_seen
from tests.llm.cases import ODD, edited, prose


def by_every_window(rows, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    owner = {}
    for (key, _), own in zip(rows, words, strict=True):
        for i in range(len(own) - size + 1):
            window = tuple(own[i : i + size])
            if key is not None:
                owner[window] = min(owner.get(window, key), key)
    found = []
    for (key, _), own in zip(rows, words, strict=True):
        gone = [False] * len(own)
        for i in range(len(own) - size + 1):
            first = owner.get(tuple(own[i : i + size]))
            if first is not None and (key is None or first < key):
                gone[i : i + size] = [True] * size
        found.append((" ".join(w for w, g in zip(own, gone, strict=True) if not g), len(own), sum(gone)))
    return found


def texts():
    passage, other = prose(1, 120), prose(2, 200)
    found = [prose(10 + n, 150) for n in range(12)]
    found += [f"{prose(30 + n, 40)} {passage}\n{prose(60 + n, 30 + n)}  " for n in range(8)]
    found += [edited(other, n, 3) for n in range(15)]
    found += [other, other.upper(), other, " ".join(passage.split()[:49]), " ".join(passage.split()[:50]), f"{passage} {passage}"]
    return found + ODD + ODD + ["a b " * 60, "b a " * 60]


@pytest.mark.parametrize("size", [50, 7, 2])
def test_equals_a_search_of_every_window(spark, size):
    rows = [(n * 7 % 1009, t) for n, t in enumerate(texts())]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in remove_seen(table, size=size).collect()}
    assert [got[k] for k, _ in rows] == by_every_window(rows, size)


def test_a_very_long_text_keeps_its_place(spark):
    long = prose(3, 250_000)
    words = long.split()
    rows = [(1, " ".join(words[200_000:200_060])), (2, long), (3, " ".join(words[-70:]))]
    got = {r.doc_id: r for r in remove_seen(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(long) > 1 << 20
    assert [got[k].n_removed for k in (1, 2, 3)] == [0, 60, 70]
    assert got[2].kept_text == " ".join(words[:200_000] + words[200_060:])


def test_repeated_rows_null_keys_and_clashing_columns(spark):
    text = prose(5, 100)
    rows = [(1, text, "a"), (1, text, "a"), (None, text, None), (None, prose(6, 90), "x"), (None, prose(6, 90), "y"), (2, None, "b")]
    got = remove_seen(spark.createDataFrame(rows, "doc_id long, text string, n_words string"))
    assert got.columns == ["doc_id", "text", "kept_text", "n_words", "n_removed"]
    found = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got.collect())
    assert found == [(0, 90, 0), (0, 90, 0), (0, 100, 100), (1, 100, 0), (1, 100, 0), (2, 0, 0)]


def test_empty_table(spark):
    assert remove_seen(spark.createDataFrame([], "doc_id long, text string")).collect() == []
