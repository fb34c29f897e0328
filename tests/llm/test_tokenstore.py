"""Stored token ids against the tokenizer's own over whole texts."""

import glob
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from aerowx.llm import tokenstore
from aerowx.llm.tokenstore import checksums, read_tokens, token_starts, write_tokens
from tests.llm.cases import ODD, prose

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def texts():
    return [prose(n, 90) for n in range(60)] + ODD + ["It's  <|endoftext|> ΑΣ ΌΣΟΣ é ́x İI a b c 12,5%", "\x1c\x1d x\x85y"] + [
        "Fin. éa×b. c÷, ÷. #. a., É, don't. word.,word. Ñandú, x.y, ǅ. 5. ½, e\u0301. e\u0301 ,. .", "I. ’s. 's, it's, ſ. K. ÀÉ, a\u0327,"
    ]


def test_ids_starts_and_files(spark, scratch):
    rows = [(n * 37 % 1009, t) for n, t in enumerate(texts())] + [(None, "no key")]
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), f"{scratch}/ids", FILE)
    tokenizer = Tokenizer.from_file(FILE)
    start = 0
    expected = []
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((key, len(ids), start, zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    tokens = read_tokens(spark, f"{scratch}/ids")
    found = checksums(tokens).join(token_starts(tokens), "place").orderBy("place")
    assert [tuple(r) for r in found.select("doc_id", "n_tokens", "start", "ids_crc32").collect()] == expected

    meta = pq.ParquetFile(glob.glob(f"{scratch}/ids/*.parquet")[0]).metadata.row_group(0)
    columns = {c.path_in_schema: c for c in map(meta.column, range(meta.num_columns))}
    assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["place"].encodings
    assert columns["doc_id"].has_column_index and columns["doc_id"].has_offset_index


def test_equal_keys_and_empty_table(spark, scratch):
    rows = [(1, "b"), (1, "a"), (1, "a")]
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/equal", FILE)
    assert sorted(r.start for r in token_starts(read_tokens(spark, f"{scratch}/equal")).collect()) == [0, 2, 4]
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/empty", FILE)
    assert checksums(read_tokens(spark, f"{scratch}/empty")).collect() == []


def test_rare_words_are_forgotten_and_learned_again():
    words = tokenstore.WordEncoder(open(FILE, encoding="utf-8").read())
    text = prose(1, 300).encode()
    data, starts = np.frombuffer(text, np.uint8), np.array([0, len(text)])
    expected, _ = words.encode(data, starts)
    known = len(words.names)
    words.forget_rare()
    assert 0 < len(words.names) < known
    assert (words.encode(data, starts)[0] == expected).all()
