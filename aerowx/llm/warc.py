"""WARC archives: writing, and reading them in parallel.

Archives are plain text files of records, written by Spark's own text writer
and readable on any of its file systems. Equal payloads are stored once: the
record with the largest key has it, the others revisit that one.

A record begins with a magic line, but a payload can hold that line too, or
whole records. Readers that start within a file can't tell. So the tasks only
list candidates: each magic line with a sound header, and the place where the
header says that the record's successor begins. The chain of successors from
the file's start is then followed by pointer jumping: first within the part of
the file that a task has read, then from part to part, twice as far each time.
Candidates off the chain are payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerowx.sources.worktable import written

# Stretches of a file in which broken payloads look for their pieces.
STRETCH_BYTES = 1 << 16
MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
_FIELDS = re.compile(rb"^([A-Za-z-]+): *([^\r\n]*)$", re.M)


def base32(sha1_hex: Column) -> Column:
    """The base32 form of a SHA-1 digest in hexadecimal digits."""
    groups = [F.lpad(F.conv(F.substring(sha1_hex, 10 * n + 1, 10), 16, 32), 8, "0") for n in range(4)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", body: str = "html", shared_from: int = 0) -> None:
    """Write one record for each row of ``pages`` to archives in ``path``.

    A null body is an empty payload, a null address is left out. Payloads of at
    least ``shared_from`` bytes that occur more than once are stored with the
    largest key only. Rows with the same key and payload all store it, and so
    do rows without a key. An empty table gives archives without records.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(body), F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    narrow = rows.select("key", "digest", "size").where((F.col("size") >= shared_from) & F.col("key").isNotNull())
    shared = narrow.groupBy("digest").agg(F.max("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = narrow.join(written(shared, "shared-payloads"), "digest").where("key <> first").select("key", "digest", "first").distinct()
    rows = rows.join(written(revisits, "revisits"), ["key", "digest"], "left")
    again = F.col("first").isNotNull()
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    line = lambda field, value: F.concat(F.lit(f"{field}: "), value)
    head = F.concat_ws(
        "\r\n",
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("key")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("digest")))),
        line("WARC-Payload-Length", F.col("size").cast("string")),
        F.when(again, line("WARC-Refers-To", name("first"))),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.lit("Content-Type: text/html; charset=UTF-8"),
        line("Content-Length", F.when(again, 0).otherwise(F.col("size")).cast("string")),
    )
    record = F.concat(F.lit(MAGIC), head, F.lit(END), F.when(again, "").otherwise(F.col("payload")))
    rows.select(record.alias("value")).write.option("lineSep", END).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text between magic lines, with the file and the part it was read in."""
    text = spark.read.option("lineSep", MAGIC).text(path)
    return text.select(F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"))


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows with their places: bytes since the first piece of the same part."""
    last, at = None, 0
    for rows in batches:
        places = np.zeros(rows.num_rows, np.int64)
        for n, (file, part, piece) in enumerate(zip(rows.column("file"), rows.column("part"), rows.column("piece"), strict=True)):
            if (file, part) != last:
                last, at = (file, part), 0
            places[n] = at
            at += len(piece.as_buffer()) + len(MAGIC)
        yield rows, places


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece with its size; for those with a sound header, the place of
    the successor, the header's fields and the payload's digest if it is whole."""
    for rows, places in _places(batches):
        found = []
        for place, piece in zip(places.tolist(), rows.column("piece").to_pylist(), strict=True):
            end = piece.find(END.encode())
            fields = {k.lower(): v.decode(errors="replace") for k, v in _FIELDS.findall(piece[: max(end, 0)].replace(b"\r\n", b"\n"))}
            length = fields.get(b"content-length", "")
            row = {"place": place, "size": len(piece)}
            if end >= 0 and length.isdecimal() and fields.get(b"warc-record-id"):
                body = end + len(END)
                row |= {"body": body, "next": place + body + int(length) + len(END), "length": int(length)}
                row |= {"type": fields.get(b"warc-type"), "id": fields[b"warc-record-id"], "refers_to": fields.get(b"warc-refers-to")}
                row |= {"told_digest": fields.get(b"warc-payload-digest"), "told_length": fields.get(b"warc-payload-length")}
                if body + int(length) <= len(piece):
                    row["digest"] = base64.b32encode(hashlib.sha1(piece[body : body + int(length)]).digest()).decode()
            found.append(row)
        columns = [pa.array([r.get(name) for r in found], kind) for name, kind in _CANDIDATE.items()]
        yield pa.record_batch([rows.column("file"), rows.column("part"), *columns], ["file", "part", *_CANDIDATE])


_CANDIDATE = {
    **dict.fromkeys(("place", "size", "body", "next", "length"), pa.int64()),
    **dict.fromkeys(("type", "id", "refers_to", "told_digest", "told_length", "digest"), pa.string()),
}


def _contract(rows: pa.Table) -> pa.Table:
    """For each candidate of a part, where its chain leaves the part."""
    at, succ = (rows.column(c).to_numpy() for c in ("at", "succ"))
    order = np.argsort(at)
    out = dict(zip(at.tolist(), succ.tolist(), strict=True))
    for place in at[order[::-1]].tolist():
        out[place] = out.get(out[place], out[place])
    return pa.table({"file": rows.column("file"), "at": rows.column("at"), "succ": pa.array([out[p] for p in at.tolist()], pa.int64())})


def _follow(rows: pa.Table) -> pa.Table:
    """The candidates of a part on the chain from where it is entered."""
    succ = dict(zip(rows.column("at").to_pylist(), rows.column("succ").to_pylist(), strict=True))
    place, chain = rows.column("entry")[0].as_py(), set()
    while place in succ:
        chain.add(place)
        place = succ[place]
    return rows.select(["file", "at"]).filter(pa.array([p in chain for p in rows.column("at").to_pylist()], pa.bool_()))


def chained(links: DataFrame) -> DataFrame:
    """The (file, at) of ``links`` (file, part, at, succ) that can be reached
    from the start of their file."""
    links = links.select("file", "part", "at", "succ")
    jumps = written(links.groupBy("file", "part").applyInArrow(_contract, "file string, at long, succ long"), "jumps")
    reached = written(links.select("file").distinct().withColumn("at", F.lit(0).cast("long")), "reached")
    count = reached.count()
    while True:
        further = reached.join(jumps, ["file", "at"]).select("file", F.col("succ").alias("at"))
        reached = written(reached.unionByName(further).distinct(), "reached")
        if reached.count() == count:
            break
        count = reached.count()
        onward = jumps.select("file", F.col("at").alias("succ"), F.col("succ").alias("onward"))
        jumps = written(jumps.join(onward, ["file", "succ"], "left").select("file", "at", F.coalesce("onward", "succ").alias("succ")), "jumps")
    entries = links.join(reached, ["file", "at"]).groupBy("file", "part").agg(F.min("at").alias("entry"))
    return links.join(entries, ["file", "part"]).groupBy("file", "part").applyInArrow(_follow, "file string, at long")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``, whatever their payloads hold.

    Returns record_id, record_type, refers_to (string, the id of the record
    revisited), payload_bytes long and payload_digest string (base32 SHA-1).
    Both are of the stored payload, for revisits of the one they refer to. A file
    that doesn't begin with a record has none.
    """
    fields = ", ".join(f"{name} {'long' if kind == pa.int64() else 'string'}" for name, kind in _CANDIDATE.items())
    found = written(_pieces(spark, path).mapInArrow(_candidates, f"file string, part long, {fields}"), "candidates")
    # A part's first place in its file: the sizes of all parts before it.
    sizes = found.groupBy("file", "part").agg(F.sum(F.col("size") + len(MAGIC)).alias("bytes"))
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("file", "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("base"))
    # A piece comes after its magic line, so its record begins that much earlier.
    found = found.join(bases, ["file", "part"]).withColumns({"at": F.col("base") + F.col("place") - len(MAGIC), "succ": F.col("base") + F.col("next")})
    found = written(found, "placed-candidates")
    records = found.join(chained(found.where("succ is not null and at >= 0")), ["file", "at"])
    records = written(records, "records")

    # Payloads with a magic line inside are in several pieces: join those. A record
    # only meets the pieces in the stretches of its file that it covers.
    stretch = lambda at: F.floor(F.col(at) / STRETCH_BYTES)
    broken = records.where("digest is null").select("file", F.col("at").alias("record"), "succ", "body", "length")
    broken = broken.withColumn("stretch", F.explode(F.sequence(stretch("record"), stretch("succ"))))
    pieces = found.select("file", "part", "place", "at", stretch("at").alias("stretch"))
    pieces = broken.join(pieces, ["file", "stretch"]).where("at >= record and at < succ")
    pieces = written(pieces.select("file", "part", "place", "at", "record", "body", "length"), "broken-payloads")

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, places in _places(batches):
            yield pa.record_batch([*rows.columns, pa.array(places)], ["piece", "file", "part", "place"])

    raw = _pieces(spark, path).mapInArrow(numbered, "piece binary, file string, part long, place long")
    joined = raw.join(pieces, ["file", "part", "place"]).groupBy("file", "record", "body", "length")
    joined = joined.agg(F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("pieces"))
    whole = F.aggregate("pieces", F.lit(b""), lambda done, p: F.concat(done, F.lit(MAGIC.encode()), p["piece"]))
    payload = F.substring(whole, F.col("body") + len(MAGIC) + 1, F.col("length"))
    joined = joined.select("file", F.col("record").alias("at"), base32(F.sha1(payload)).alias("joined"))

    revisit = F.col("type") == "revisit"
    return records.join(joined, ["file", "at"], "left").select(
        F.col("id").alias("record_id"),
        F.col("type").alias("record_type"),
        "refers_to",
        F.when(revisit, F.col("told_length").cast("long")).otherwise(F.col("length")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("told_digest", ":", -1)).otherwise(F.coalesce("digest", "joined")).alias("payload_digest"),
    )
