"""Language identification: accuracy on held-out texts, and odd texts."""

import random
import re
from collections import Counter

import pytest

from aerowx.llm.language import MIN_RATIO, NGRAM_BYTES, UNDETERMINED, identify, learn
from tests.llm.cases import ODD

# Syllables of three made-up languages; some are shared.
SYLLABLES = {
    "aa": "ka ri to mun sel da vi or".split(),
    "bb": "schu ber ge lich or da keit öl".split(),
    "cc": "eau ré tion mon sel vi ché".split(),
}


def text(lang, seed, words):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)).capitalize()


def test_held_out_texts_and_odd_ones(spark):
    known = [(text(lang, n, 60), lang) for lang in SYLLABLES for n in range(80)] + [(None, "aa"), ("no label", None), ("", "bb")]
    model = learn(spark.createDataFrame(known, "text string, lang string"))
    assert model.langs == list(SYLLABLES)
    new = [(lang, text(lang, n, 12)) for lang in SYLLABLES for n in range(1000, 1100)]
    odd = [("", t) for t in [*ODD, "123 --- 456", "A", "ß"]]
    found = identify(spark.createDataFrame(new + odd, "lang string, text string"), model, ["lang", "text"]).toDF("lang", "text", "found", "score")
    rows = found.collect()
    right = [r.lang == r.found for r in rows if r.lang]
    assert sum(right) / len(right) > 0.98
    for r in rows:
        assert 0 <= r.score <= 1
        assert (r.found == UNDETERMINED) == (not any(map(str.isalpha, r.text or "")))


def test_without_labels_or_texts(spark):
    nothing = learn(spark.createDataFrame([], "text string, lang string"))
    texts = spark.createDataFrame([(1, "some text", 5), (1, "some text", 5), (None, None, None)], "doc_id long, text string, score int")
    assert identify(texts, nothing, texts.columns).columns == ["doc_id", "text", "lang_pred", "score"]
    assert [(r.lang_pred, r.score) for r in identify(texts, nothing).collect()] == [(UNDETERMINED, 0.0)] * 3
    assert identify(texts.limit(0), nothing).collect() == []


def test_equals_exact_sets_of_ngrams(spark):
    """The filter answers as sets of every language's typical n-grams would."""
    known = [(text(lang, n, 40), lang) for lang in SYLLABLES for n in range(50)]

    def ngrams(t):
        letters = re.sub(rb"[^a-z\x80-\xff]+", b" ", t.encode().lower())
        return [letters[i : i + NGRAM_BYTES] for i in range(len(letters) - NGRAM_BYTES + 1)]

    counts = {lang: Counter(g for t, own in known if own == lang for g in ngrams(t)) for lang in SYLLABLES}
    rates = {lang: {g: n / c.total() for g, n in c.items()} for lang, c in counts.items()}
    best = {g: max(r.get(g, 0) for r in rates.values()) for r in rates.values() for g in r}
    typical = {lang: {g for g, rate in r.items() if rate >= MIN_RATIO * best[g]} for lang, r in rates.items()}
    # The second half of each text is in another language.
    langs = list(SYLLABLES)
    new = [f"{text(langs[n % 3], 900 + n, 3 + n % 9)} 12, {text(langs[n // 3 % 3], 700 + n, 4)}" for n in range(180)]
    model = learn(spark.createDataFrame(known, "text string, lang string"))
    for r in identify(spark.createDataFrame([(t,) for t in new], "text string"), model, ["text"]).toDF("text", "lang", "score").collect():
        found = ngrams(r.text)
        share = {lang: sum(g in own for g in found) / len(found) for lang, own in typical.items()}
        first, second, _ = sorted(share.values(), reverse=True)
        assert r.score == pytest.approx(first * first / sum(share.values()), abs=0.03)
        if first - second > 0.03:
            assert r.lang == max(share, key=share.get)
