"""Removal of repeated passages against a search of every window."""

import hashlib
from collections import Counter

import pytest

from aerowx.llm.repeats import left_text, remove_repeats
from tests.llm.cases import ODD, edited, prose


def by_every_window(texts, size):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + size] for t in data for i in range(len(t) - size + 1))
    found = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if seen[t[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        spans = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        found.append((hashlib.sha256(kept).hexdigest(), sum(gone), spans))
    return found


def texts():
    passage, other = prose(1, 120), prose(2, 200)
    found = [prose(10 + n, 150) for n in range(12)]
    found += [f"{prose(30 + n, 40)} {passage} {prose(60 + n, 30 + n)}" for n in range(8)]
    found += [edited(other, n, 3) for n in range(15)]
    found += [other, other, passage[:399], passage[:400], passage[50:], passage + passage]
    # Two overlapping passages, each of them repeated elsewhere.
    found += [other[:600], other[300:900], other[100:500] + "#" + other[101:520]]
    return found + ODD


@pytest.mark.parametrize("size", [400, 90, 5])
def test_equals_a_search_of_every_window(spark, size):
    rows = list(enumerate(texts()))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {
        r.doc_id: (hashlib.sha256(r.kept_bytes).hexdigest(), r.n_removed, r.n_spans)
        for r in remove_repeats(table, size=size).collect()
    }
    assert [got[k] for k, _ in rows] == by_every_window([t for _, t in rows], size)


def test_repeated_rows_null_keys_and_clashing_columns(spark):
    text = prose(5, 200)
    rows = [(1, text, "a"), (1, text, "a"), (None, prose(6, 200), None), (2, None, "b"), (1, prose(7, 200), "c")]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, n_removed string"))
    assert got.columns == ["doc_id", "text", "kept_bytes", "n_removed", "n_spans"]
    found = sorted((r.doc_id or 0, r.n_removed, len(r.kept_bytes)) for r in got.collect())
    size = len(text.encode())
    assert found == [(0, 0, len(rows[2][1].encode())), (1, 0, len(rows[4][1].encode())), (1, size, 0), (1, size, 0), (2, 0, 0)]


def test_only_bytes_of_split_characters_are_lost(spark):
    """Made-up texts with replacement characters of their own. The last two end
    alike from the second byte of é and ĩ on, so the cut goes through these."""
    passage, odd = prose(8, 120), "a\0b \0a\ufffd\0b\ufffd "
    texts = ["un\ufffdtouched", f"{odd}é{passage}", f"\ufffdĩ{passage}"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = remove_repeats(table).select("doc_id", "n_removed", left_text().alias("left")).collect()
    size = len(passage.encode()) + 1
    assert sorted(map(tuple, got)) == [(0, 0, texts[0]), (1, size, odd), (2, size, "\ufffd")]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
