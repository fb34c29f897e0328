"""Encoding against the SentencePiece library, and exact round trips."""

import os
import random
import time

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from aerowx.llm import pieces as pieces_module
from aerowx.llm.pieces import Pieces, decode, encode, load_pieces, round_trip
from tests.llm.cases import ODD, prose

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def texts():
    rng = random.Random(4)
    letters = "abcdeABC  ,.éñß文🙂\n\t'’0123▁"
    made = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(200)]
    return made + [prose(n, 60) for n in range(20)] + ODD + [" ", "   two   spaces ", "The quick brown fox jumps over the lazy dog."]


def as_unigram(path):
    """The model file with its type set to unigram, so that the library itself
    looks for the best scores. The type is field 3 of message 2."""
    data = open(path, "rb").read()

    def varint(at):
        value = shift = 0
        while True:
            byte = data[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    def fields(at, end):
        while at < end:
            tag, at = varint(at)
            if tag & 7 == 0:
                yield tag >> 3, at, None
                _, at = varint(at)
            else:
                size, at = (4, at) if tag & 7 == 5 else varint(at)
                yield tag >> 3, at, at + size
                at += size

    for number, begin, end in fields(0, len(data)):
        if number == 2:
            at = next(a for n, a, _ in fields(begin, end) if n == 3)
            return data[:at] + b"\1" + data[at + 1 :]


def test_scores_equal_the_library_s(spark):
    library = SentencePieceProcessor(model_proto=as_unigram(MODEL))
    own = load_pieces(MODEL)
    raw = [library.get_score(i) for i in range(library.get_piece_size())]
    special = {i for i, t in enumerate(own.texts) if t is None}
    pieces = Pieces(own.texts, [0.0 if i in special else s for i, s in enumerate(raw)], own.byte_ids.tolist())
    known = [t for t in texts() if t and "▁" not in t]
    table = spark.createDataFrame(list(enumerate(known)), "doc_id long, text string")
    byte_of = {int(i): byte for byte, i in enumerate(own.byte_ids)}
    unknown = min(raw) - 10

    def score(ids):
        # A character spelled in bytes counts once, at its first byte.
        return sum(raw[i] if i not in byte_of else unknown * (byte_of[i] & 0xC0 != 0x80) for i in ids)

    for row in encode(table, pieces).collect():
        theirs = library.encode(row.text)
        assert score(row.ids) == pytest.approx(score(theirs)), row.text
        assert library.decode(row.ids) == library.decode(theirs)


def best_by_hand(pieces, text):
    """The best total score of any segmentation, tried at every place."""
    data = b" " + text.encode()
    at = {t: pieces.scores[i] for i, t in enumerate(pieces.texts) if t}
    best = [0.0] + [-np.inf] * len(data)
    for end in range(1, len(data) + 1):
        for begin in range(max(0, end - 50), end):
            if data[begin:end] in at:
                best[end] = max(best[end], best[begin] + at[data[begin:end]])
    return best[-1]


def test_scores_are_the_best_possible(spark):
    pieces = load_pieces(MODEL)
    table = spark.createDataFrame([(n, prose(n, 30).replace("\n", "")) for n in range(20)], "doc_id long, text string")
    for row in encode(table, pieces).collect():
        assert sum(pieces.scores[row.ids]) == pytest.approx(best_by_hand(pieces, row.text))


def test_round_trip(spark):
    rows = [(n, t, "x") for n, t in enumerate(texts())]
    table = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, ids string")
    pieces = load_pieces(MODEL)
    found = round_trip(table, pieces)
    assert found.columns == ["doc_id", "text", "ids", "exact"]
    found = found.collect()
    assert len(found) == len(rows) + 1
    assert all(r.exact is (None if r.text is None else True) for r in found)
    assert all((r.ids is None) == (r.text is None) for r in found)
    assert not any(r.ids for r in found if r.text == "")
    back = decode(encode(table, pieces), pieces).collect()
    assert all(r.text == r.decoded for r in back)
    assert encode(table.limit(0), pieces).collect() == []


def test_long_words_are_cut_without_changing_the_best_score(monkeypatch):
    """Made-up words without spaces, in several scripts, against the uncut search."""
    own = load_pieces(MODEL)
    rng = random.Random(3)
    letters = ["abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", "的一是不了人我在有他这中大来上国", "กขคงจฉชซญดตถทนบปผ", "aé文🙂xß"]
    words = ["".join(rng.choice(alphabet) for _ in range(3000)) for alphabet in letters]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    starts = np.cumsum([0, *(len(w.encode()) for w in words)])
    cut, begin = pieces_module.encode_block(own, data, starts)
    monkeypatch.setattr(pieces_module, "LONG_WORD", 10**9)
    whole, begin_whole = pieces_module.encode_block(own, data, starts)
    for k in range(len(words)):
        a, b = cut[begin[k] : begin[k + 1]], whole[begin_whole[k] : begin_whole[k + 1]]
        assert own.scores[a].sum() == pytest.approx(own.scores[b].sum())


def test_text_without_spaces_takes_little_time():
    rng = random.Random(4)
    own = load_pieces(MODEL)
    own.tables()
    word = "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/") for _ in range(1_200_000))
    begin = time.process_time()
    ids, _ = pieces_module.encode_block(own, np.frombuffer(word.encode(), np.uint8), np.array([0, len(word)]))
    # Step by step, this would take minutes.
    assert time.process_time() - begin < 20
    assert b"".join(own.texts[i] or b"?" for i in ids) == b" " + word.encode()
