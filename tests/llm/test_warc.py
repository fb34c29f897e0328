"""Archives written and read back, with payloads made up to look like records."""

import base64
import hashlib
import re

import pytest

from aerowx.llm.warc import read_archives, write_archives
from tests.llm.cases import ODD, prose

FAKE = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:777>\r\nContent-Length: 4\r\n\r\nfake\r\n\r\n"


def payloads():
    found = [f"<p>{prose(n, 20 + n)}</p>" for n in range(60)]
    found += [FAKE, FAKE * 3, f"a{FAKE}b", "WARC/1.0\r\n", "WARC/1.0\r\n" * 50, "x\r\n\r\nWARC/1.0\r\nno header", FAKE[:-6] + prose(9, 400)]
    return [*found, *ODD, found[3], found[3], "", FAKE]


def digest(payload):
    return base64.b32encode(hashlib.sha1((payload or "").encode()).digest()).decode()


@pytest.mark.parametrize(("part", "shared_from"), [("128m", 0), ("700", 30)])
def test_records_come_back(spark, scratch, part, shared_from):
    rows = [(n, f"http://x.example/{n}" if n % 3 else None, t) for n, t in enumerate(payloads())]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    write_archives(table, f"{scratch}/warc", shared_from=shared_from)
    last = {digest(t): n for n, _, t in rows}
    expected = {}
    for n, _, t in rows:
        size, first = len((t or "").encode()), last[digest(t)]
        again = first != n and size >= shared_from
        expected[n] = ("revisit" if again else "response", first if again else None, size, digest(t))
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in old:
            spark.conf.set(k, part)
        records = read_archives(spark, f"{scratch}/warc").collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    number = lambda name: int(re.search(r"\d+", name)[0]) if name else None
    got = {number(r.record_id): (r.record_type, number(r.refers_to), r.payload_bytes, r.payload_digest) for r in records}
    assert len(records) == len(rows)
    assert got == expected


def test_null_and_repeated_keys_and_empty_table(spark, scratch):
    rows = [(None, None, "a"), (None, "u", "a"), (1, "u", "a"), (1, "u", "a"), (2, "u u\n", None)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/odd")
    found = read_archives(spark, f"{scratch}/odd").collect()
    assert sorted((r.record_id, r.record_type, r.payload_bytes) for r in found) == [
        ("<urn:page:1>", "response", 1), ("<urn:page:1>", "response", 1), ("<urn:page:2>", "response", 0),
        ("<urn:page:>", "response", 1), ("<urn:page:>", "response", 1),
    ]
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").collect() == []
