"""Quality counts against plain Python, and verdicts on made-up texts."""

import math
import re
from collections import Counter

import pytest

from aerowx.llm.quality import judge, learn_norms
from tests.llm.cases import ODD, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_counts_and_verdicts(spark):
    clean = [prose(n, 120) for n in range(60)]
    noisy = [re.sub(" ", "### ", prose(900, 80)), prose(901, 80).upper(), " ".join(str(n * 7919) for n in range(80))]
    lines = ["same line here\nsame line here\nother\n\nsame line here \n", "a b c d e f\r\na b c d e f\r\n" * 3, "\nx\n\nx", prose(5, 30) * 2]
    texts = [*clean, *noisy, *lines, *ODD]
    table = spark.createDataFrame([(n, t, "aa" if n % 5 else None) for n, t in enumerate(texts)], "doc_id long, text string, lang string")
    norms = learn_norms(table.where("doc_id < 60"))
    rows = {r.doc_id: r for r in judge(table.repartition(3), norms).collect()}
    for n, text in enumerate(texts):
        r = rows[n]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == by_hand(text), text
        assert not (r.kept and r.base_failed)
    assert all(rows[n].kept for n in range(60))
    assert not any(rows[n].kept for n in range(60, 63))


def test_without_norms_or_texts(spark):
    nothing = learn_norms(spark.createDataFrame([], "text string, lang string"))
    texts = spark.createDataFrame([(1, prose(1, 90)), (None, None)], "doc_id long, text string")
    assert sorted((r.kept, r.class_distance) for r in judge(texts, nothing).collect()) == [(False, None), (True, None)]
    assert judge(texts.limit(0), nothing).collect() == []


def test_texts_of_a_rare_language_are_kept(spark):
    """A made-up language with too few texts for a norm, beside one with many."""
    usual = [(n, prose(n, 120), "aa") for n in range(60)]
    rare = [(100 + n, " ".join(w[::-1] + "ý" for w in prose(500 + n, 90).split()), "bb") for n in range(10)]
    table = spark.createDataFrame([*usual, *rare, (200, rare[0][1], None), (201, rare[0][1] + "# " * 9, "bb")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in judge(table, learn_norms(table)).collect()}
    assert all(found[k].kept for k, _, _ in usual + rare)
    assert found[100].word_distance is None and not found[200].kept


def js(p, q):
    middle = [(a + b) / 2 for a, b in zip(p, q, strict=True)]
    part = lambda x: sum(a * math.log2(a / m) for a, m in zip(x, middle, strict=True) if a)
    return math.sqrt((part(p) + part(q)) / 2)


def test_both_distances_are_to_the_language_with_the_nearest_words(spark):
    swapped = lambda text: text.translate(str.maketrans("aeiou", "uoiea")).upper()
    rows = [(n, prose(n, 120), "aa") for n in range(40)] + [(100 + n, swapped(prose(n, 120)), "bb") for n in range(40)]
    # The words of one language in the letters' case of the other.
    rows.append((200, prose(300, 120).upper(), None))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in judge(table, learn_norms(table)).collect()}

    def shares(texts, common=None):
        text = "".join(texts)
        kinds = [r"[a-z]", r"[A-Z]", r"[0-9]", r"[\x20\x09-\x0D]", r"[#*$%&|<>]", r"[^a-zA-Z0-9\x20\x09-\x0D#*$%&|<>]"]
        classes = [len(re.findall(k, text)) / len(text) for k in kinds]
        words = Counter(w for t in texts for w in WORD.findall(t.lower()))
        return classes, words

    classes = {lang: shares([t for _, t, own in rows if own == lang]) for lang in ("aa", "bb")}
    common = {lang: {w for w, _ in sorted(c.items(), key=lambda x: -x[1])[:100]} for lang, (_, c) in classes.items()}
    for key, text, _ in (rows[0], rows[45], rows[-1]):
        own, words = shares([text])
        every = sorted(common["aa"] | common["bb"])

        def by_word(counts, kept):
            part = [counts[w] / counts.total() if w in kept else 0 for w in every]
            return [*part, 1 - sum(part)]

        near = {lang: js(by_word(words, set(every)), by_word(c, common[lang])) for lang, (_, c) in classes.items()}
        lang = min(near, key=near.get)
        # Equally common words at the edge of the list may be chosen otherwise.
        assert found[key].word_distance == pytest.approx(near[lang], abs=0.02)
        assert found[key].class_distance == pytest.approx(js(own, classes[lang][0]), abs=1e-9)
