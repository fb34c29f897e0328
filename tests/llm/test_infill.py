"""Rearranged texts against the same cuts by a regular expression."""

import hashlib
import re

import pytest

from aerowx.llm.infill import rearrange, restored
from tests.llm.cases import ODD, prose

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_hand(key, text, percent=50):
    text = text or ""
    units = UNIT.findall(text)
    n = len(units)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, n)))
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    odd = ["a <P> b c", "<M>", "<S", "P> <", " lead", "trail \n", "  ", "ß", "文字 文 字文 " * 90, "🙂 " * 200, "x" * 63 + " " + "y" * 64, "z" * 64]
    return [prose(n, 1 + n * 7 % 400) for n in range(150)] + (odd + ODD) * 12


@pytest.mark.parametrize("percent", [50, 100])
def test_equals_cuts_by_a_regular_expression(spark, percent):
    rows = list(enumerate(texts()))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = rearrange(table, percent=percent).withColumn("back", restored("output", "form")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == by_hand(r.doc_id, r.text, percent)
        assert r.back == (r.text or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_a_very_long_text(spark):
    rows = [(n, prose(n, 250_000)) for n in range(3)]
    for r in rearrange(spark.createDataFrame(rows, "doc_id long, text string"), percent=100).collect():
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == by_hand(r.doc_id, r.text, 100)


def test_null_keys_repeated_rows_and_clashing_columns(spark):
    rows = [(None, "a b c", "x"), (None, "a b c", "y"), (3, "a b c", None)]
    got = rearrange(spark.createDataFrame(rows, "doc_id long, text string, form string"), percent=100)
    assert got.columns == ["doc_id", "text", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    assert sorted(r.output for r in got.collect()) == sorted(by_hand(k, t, 100)[4] for k, t, _ in rows)
    assert rearrange(got.select("doc_id", "text").limit(0)).collect() == []
