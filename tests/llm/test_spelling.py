"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from aerowx.llm.spelling import group_variants
from tests.llm.cases import ODD, prose


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_all_pairs(texts, min_letters=6, min_count=5, ratio=5):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    n = Counter(w for t in lower for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= min_letters)
    n = {w: k for w, k in n.items() if k >= min_count}
    found = {}
    for w in n:
        near = sorted((-n[v], v) for v in n if is_near(w, v))
        form = near[0][1] if near and -near[0][0] >= ratio * n[w] else None
        found[w] = [form, None, n[w], len(near), n[form] if form else None]
    for w in n:
        root = w
        while found[root][0]:
            root = found[root][0]
        found[w][1] = root
    return {w: tuple(x) for w, x in found.items()}


def texts():
    """Made-up words with made-up misspellings of them, some of these again misspelt."""
    rng = random.Random(8)
    letters = "aabbcdeéÿ×"
    base = ["".join(rng.choice(letters) for _ in range(rng.randrange(5, 10))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "aaabaaa", "balloon", "baloon"]
    words = []
    for k, word in enumerate(base):
        words += [word] * rng.choice([5, 30, 200, 1000])
        for _ in range(4):
            at = rng.randrange(len(word))
            variant = word[:at] + rng.choice(["", rng.choice(letters), rng.choice(letters) + word[at]]) + word[at + 1 :]
            words += [variant.upper() if k % 2 and variant.isascii() else variant] * rng.choice([1, 5, 6, 25, 40])
    rng.shuffle(words)
    return [" ".join(words[k : k + 50]) for k in range(0, len(words), 50)] + [prose(3, 300)] + ODD * 2


@pytest.mark.parametrize("limits", [(6, 5, 5), (1, 1, 2)])
def test_equals_a_comparison_of_all_pairs(spark, limits):
    own = texts()
    table = spark.createDataFrame([(n, t, "x") for n, t in enumerate(own)], "doc_id long, text string, word string")
    found = group_variants(table.repartition(4), *limits)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    found = found.collect()
    want = by_all_pairs(own, *limits)
    assert len(found) == len(want)
    assert {r.word: tuple(r)[1:] for r in found} == want
    assert any(r.form and r.form != r.root for r in found)


def test_very_long_texts_and_empty_tables(spark):
    long = "window " * 200_000 + "windoww " * 10 + "x" * 1_000_000
    table = spark.createDataFrame([(1, long)] * 5, "doc_id long, text string")
    found = {r.word[:10]: (r.form, r.n) for r in group_variants(table).collect()}
    assert found == {"window": (None, 1_000_000), "windoww": ("window", 50), "x" * 10: (None, 5)}
    assert group_variants(table.limit(0)).collect() == []
    assert group_variants(spark.createDataFrame([(1, None)], "doc_id long, text string")).collect() == []
