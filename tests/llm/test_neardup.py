"""Near-duplicate groups against a comparison of all pairs."""

import re

import numpy as np
import pytest

from aerowx.llm import neardup
from tests.llm.cases import ODD, edited, prose


def by_all_pairs(rows, size, percent=80):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(size, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set())
    root = {k: k for k, _ in rows}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, (a, _) in enumerate(rows):
        for j, (b, _) in enumerate(rows[:i]):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (len(s), find(k), find(k) == k) for (k, _), s in zip(rows, sets, strict=True)}


def texts():
    found = [prose(n, 80) for n in range(20)]
    for base, changes in ((100, 2), (101, 4), (102, 6), (103, 8)):
        found += [edited(prose(base, 150), n, changes) for n in range(30)]
    found += [prose(101, 150), prose(101, 150).upper(), "a b c d e", "a b c d e f", "A  b\nc d\te", "one two", "One two"]
    return found + ODD + ODD


@pytest.mark.parametrize(("size", "block"), [(4, 500), (5, 20)])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, size, block):
    monkeypatch.setattr(neardup, "BLOCK_MEMBERS", block)
    monkeypatch.setattr(neardup, "TASK_ROWS", block * 4)
    rows = [(n * 7 % 1009, t) for n, t in enumerate(texts())]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: tuple(r)[1:] for r in neardup.link_texts(table, size=size).collect()}
    assert got == by_all_pairs(rows, size)


def test_registers_estimate_similarity():
    rng = np.random.default_rng(3)
    names = rng.integers(0, 1 << 63, 6000).astype(np.uint64)
    agree = []
    for at in range(0, 6000, 200):
        own = names[at : at + 200]
        marks = neardup.registers(np.concatenate([own[:180], own[20:]]), np.array([180, 180]))
        agree.append((marks[0] == marks[1]).mean())
    assert abs(np.mean(agree) - 0.8) < 0.03


def test_repeated_rows_null_keys_and_empty_table(spark):
    text = prose(5, 60)
    rows = [(3, text), (3, text), (None, text), (4, text), (None, None)]
    got = neardup.link_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (0, 0, True), (3, 3, True), (3, 3, True), (4, 3, False)
    ]
    assert neardup.link_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_rows_sent_grow_in_proportion_to_a_group_of_copies(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_MEMBERS", 50)
    deal, sent = neardup._to_tasks, []

    def counted(members, group):
        sent[-1] += members.count()
        return deal(members, group)

    monkeypatch.setattr(neardup, "_to_tasks", counted)
    base = prose(7, 200)
    for copies in (200, 800):
        sent.append(0)
        table = spark.createDataFrame([(n, edited(base, n, 1)) for n in range(copies)], "doc_id long, text string")
        assert {r.component_id for r in neardup.link_texts(table).collect()} == {0}
    assert sent[1] < 5 * sent[0]
