"""Token ids in Parquet files that can be read in part.

Rows are written in ascending order of their key, so a file's page index finds
the pages that hold a range of keys. Ids are dictionary-encoded, which packs a
vocabulary of 49,000 ids into 16 bits each; keys, places and counts grow slowly
from row to row and are delta-encoded. Row groups and pages are small enough to
read a few texts without the rest, and counts can be read without any ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerowx.llm.bytetext import blocks, string_names, word_bounds

END_ID = 1
BLOCK_BYTES = 1 << 20
# Words whose ids a task remembers; beyond that it starts anew.
REMEMBERED_WORDS = 400_000

PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#place": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to Latin letters, of ASCII or its first extension."""
    small = data | 0x20
    found = (small >= 0x61) & (small < 0x7B)
    # Two bytes each, the first always 0xC3; two signs lie among the letters.
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    found[lead] = found[lead + 1] = True
    return found


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids.

    This gives the ids of whole texts for tokenizers that first split off runs
    of letters and drop white space, so that nothing is joined across these
    borders, and that mark the last piece of each run.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_run = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_run[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.names = np.zeros(0, np.uint64)
        self.rows = np.zeros(0, np.int64)
        self.uses = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)
        self.begin = np.zeros(1, np.int64)

    def forget_rare(self) -> None:
        """Keep only the words used more than once since the last time."""
        often = self.uses[self.rows] > 1
        self.names, rows = self.names[often], self.rows[often]
        size = np.diff(self.begin)[rows]
        ends = np.cumsum(size)
        step = np.arange(size.sum()) - np.repeat(ends - size, size)
        self.ids = self.ids[np.repeat(self.begin[:-1][rows], size) + step]
        self.begin = np.concatenate([[0], ends])
        self.rows, self.uses = np.arange(len(rows)), np.zeros(len(rows), np.int64)

    def learn(self, names: np.ndarray, words: list[str], plain: np.ndarray) -> None:
        """Encode words that aren't known yet; ``names`` are sorted. The plain
        ones are all letters, so each ends with the first piece that ends a run."""
        order = np.argsort(~plain, kind="stable")
        names, letter_words = names[order], int(plain.sum())
        lines = [" ".join(words[i] for i in order[at : min(at + 64, letter_words)]) for at in range(0, letter_words, 64)]
        ids = [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.concatenate([*ids, np.zeros(0, np.int32)])
        ends = np.flatnonzero(self.ends_run[ids]) + 1
        rest = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in order[letter_words:]], add_special_tokens=False)]
        more = np.array([i for own in rest for i in own], np.int32)
        ends = np.concatenate([ends, len(ids) + np.cumsum([len(own) for own in rest], dtype=np.int64)])
        rows = np.arange(len(names)) + len(self.begin) - 1
        order = np.argsort(names)
        at = np.searchsorted(self.names, names[order])
        self.names, self.rows = np.insert(self.names, at, names[order]), np.insert(self.rows, at, rows[order])
        self.uses = np.concatenate([self.uses, np.zeros(len(names), np.int64)])
        self.begin = np.concatenate([self.begin, self.begin[-1] + ends])
        self.ids = np.concatenate([self.ids, ids, more])

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, each text closed by END_ID, and where each
        text's begin."""
        first, last = word_bounds(data, starts)
        # A full stop or comma after a letter is a word of its own.
        letter = letters(data)
        stop = last[np.isin(data[last - 1], [0x2C, 0x2E]) & (last - first > 1)] - 1
        stop = stop[letter[stop - 1]]
        first, last = np.sort(np.concatenate([first, stop])), np.sort(np.concatenate([last, stop]))
        distinct, once, which, times = np.unique(string_names(data, first, last), return_index=True, return_inverse=True, return_counts=True)
        if len(self.names) > REMEMBERED_WORDS:
            self.forget_rare()
        known = np.isin(distinct, self.names, assume_unique=True)
        if not known.all():
            raw = data.tobytes()
            new = once[~known]
            before = np.concatenate([[0], np.cumsum(letter)])
            plain = before[last[new]] - before[first[new]] == last[new] - first[new]
            self.learn(distinct[~known], [raw[a:b].decode() for a, b in zip(first[new], last[new], strict=True)], plain)
        rows = self.rows[np.searchsorted(self.names, distinct)]
        self.uses[rows] += times
        rows = rows[which]
        # Each text's last word is followed by the end id.
        size = np.diff(self.begin)[rows]
        text = np.searchsorted(starts, first, "right") - 1
        before = np.cumsum(size) - size + text
        ends = np.bincount(text, weights=size, minlength=len(starts) - 1).astype(np.int64) + 1
        begin = np.concatenate([[0], np.cumsum(ends)])
        ids = np.full(begin[-1], END_ID, np.int32)
        step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        ids[np.repeat(before, size) + step] = self.ids[np.repeat(self.begin[:-1][rows], size) + step]
        return ids, begin


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(tokenizer_json)


def write_tokens(texts: DataFrame, path: str, tokenizer_file: str | None = None, key: str = "doc_id") -> None:
    """Encode every text and write (place, ``key``, n_tokens, ids) to ``path``.

    ``place`` ascends with the key, file by file. Null and empty texts have the
    end id alone. Null keys come first; rows with equal keys are in the order
    of their texts. An empty table gives a table without rows.
    """
    with open(tokenizer_file or tokenizer_path(), encoding="utf-8") as file:
        shared = texts.sparkSession.sparkContext.broadcast(file.read())
    kind = texts.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(shared.value)
        for rows, data, starts in blocks(batches, size=BLOCK_BYTES):
            ids, begin = words.encode(data, starts)
            lists = pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(ids))
            yield pa.record_batch([rows.column(0), pa.array(np.diff(begin)), lists], [key, "n_tokens", "ids"])

    ordered = texts.select(key, "text").repartitionByRange(key).sortWithinPartitions(key, "text")
    tokens = ordered.mapInArrow(run, f"`{key}` {kind}, n_tokens long, ids array<int>")
    tokens.select(F.monotonically_increasing_id().alias("place"), "*").write.options(**PARQUET_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written rows: place, the key, n_tokens and ids."""
    return spark.read.parquet(path)


def token_starts(tokens: DataFrame) -> DataFrame:
    """(place, start): the number of ids of all texts before each.

    The starts come from the counts alone, so no ids are read. They add up
    within each file, whose rows share the upper bits of their places, and over
    the files before.
    """
    counts = tokens.select("place", "n_tokens", F.shiftright("place", 33).alias("part"))
    parts = counts.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("inside", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(F.broadcast(parts), "part")
    return starts.select("place", (F.col("before") + F.col("inside")).alias("start"))


def checksums(tokens: DataFrame, key: str = "doc_id") -> DataFrame:
    """(place, ``key``, n_tokens, ids_crc32): the CRC-32 of each row's ids as
    little-endian 32-bit integers."""
    kind = tokens.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lists = rows.column("ids")
            ids = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes()
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]) * 4
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.record_batch([*rows.columns[:3], pa.array(sums, pa.int64())], ["place", key, "n_tokens", "ids_crc32"])

    return tokens.select("place", key, "n_tokens", "ids").mapInArrow(run, f"place long, `{key}` {kind}, n_tokens long, ids_crc32 long")
