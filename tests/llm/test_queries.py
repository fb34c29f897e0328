"""The columns that the queries over a folder return, on texts made up for the test."""

import base64
import hashlib
import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from aerowx.llm import queries
from tests.llm.cases import ODD, prose
from tests.llm.test_infill import by_hand as infilled
from tests.llm.test_neardup import by_all_pairs
from tests.llm.test_quality import by_hand as counted
from tests.llm.test_repeats import by_every_window
from tests.llm.test_substrings import by_every_window as by_word_windows


def test_what_is_left_of_repeated_passages(spark, scratch):
    passage = prose(1, 150)
    texts = [f"{prose(n, 60)} {passage} {prose(n + 50, 40)}" for n in range(2, 6)] + [prose(9, 100), "é" * 401, *ODD]
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in queries.document_repeats(spark, scratch).collect()}
    for (key, text), (digest, removed, spans) in zip(rows, by_every_window(texts, 400), strict=True):
        r = found[key]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len((text or "").encode()), removed, spans, digest)
        if not removed:
            assert r.text == (text or "")
        elif text.isascii():
            assert hashlib.sha256(r.text.encode()).hexdigest() == digest

    found = {r.doc_id: r for r in queries.document_substrings(spark, scratch).collect()}
    for (key, _), (kept, words, removed) in zip(rows, by_word_windows(rows, 50), strict=True):
        r = found[key]
        assert (r.text, r.n_words, r.n_removed, r.kept_sha256) == (kept, words, removed, hashlib.sha256(kept.encode()).hexdigest())


def test_very_long_texts_in_every_query(spark, scratch):
    """Two copies of a text of over a megabyte, among short and odd ones."""
    item = "Maria buys 12 apples and gives 5 apples to Peter. How many apples does Maria have left after 3 days?"
    long = f"{prose(1, 130_000)} {item} {prose(2, 130_000)}"
    size = len(long)
    assert size > 1 << 20
    texts = [long, long, *(prose(n, 90) for n in range(10, 30)), *ODD]
    rows = [(n, t, "aa" if n % 4 else None) for n, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    pages = spark.createDataFrame([(n, None, t) for n, t, _ in rows], "page_id long, url string, html string")
    pages.write.parquet(f"{scratch}/pages.parquet")

    def results(query):
        found = query(spark, scratch)
        names = [c for c in found.columns if c not in ("doc_id", "page_id")]
        key = next(c for c in found.columns if c in ("doc_id", "page_id"))
        return {r[key]: tuple(r[c] for c in names) for r in found.collect()}

    assert results(queries.document_copies) == by_all_pairs([(n, t) for n, t, _ in rows], 4)
    assert {k: (r[0], r[1]) for k, r in results(queries.benchmark_leaks).items()} == {0: (7, 1.0), 1: (7, 1.0)}
    repeats, words = results(queries.document_repeats), len(long.split())
    assert repeats[0][:3] == repeats[1][:3] == (size, size, 1)
    substrings = results(queries.document_substrings)
    assert substrings[0][:2] == (words, 0) and substrings[1][:2] == (words, words)
    quality, infills, pieces = (results(q) for q in (queries.document_quality, queries.document_infills, queries.document_pieces))
    languages, shards = results(queries.document_languages), results(queries.document_shards)
    tokens, archives = results(queries.document_tokens), results(queries.page_archives)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    last = {t or "": n for n, t, _ in rows}
    start = 0
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for n, text, _ in rows:
        own = text or ""
        assert quality[n][:6] == counted(text)
        units, form, prefix, middle, output = infilled(n, text)
        assert infills[n] == (units, form, prefix, middle, digest(output), digest(own))
        assert pieces[n][1] == (None if text is None else True)
        assert languages[n][0] == (zlib.crc32(str(n).encode()) % 5 == 0)
        assert languages[n][1] == ("aa" if any(map(str.isalpha, own)) else "und")
        assert shards[n][-1] in queries.TRAINING_SHARDS
        ids = [*tokenizer.encode(own, add_special_tokens=False).ids, 1]
        assert tokens[n] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        sha1 = base64.b32encode(hashlib.sha1(own.encode()).digest()).decode()
        again = last[own] != n
        assert archives[n] == (len(own.encode()), sha1, "revisit" if again else "response", last[own] if again else None)
