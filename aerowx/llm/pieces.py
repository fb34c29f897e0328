"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds all pieces. It reads a text once; in each state, the output
links list the pieces that end at this place, longest first, and each of them
may improve the best score of a segmentation that ends here (Viterbi). A
character that no piece holds falls back to one piece for each of its bytes.

No piece goes on after a word into the next space, so a text's best
segmentation is that of its words, each with the spaces before it. Long words, such as
sentences in Chinese or encoded data, are also cut between two characters that stand
next to each other in no piece, as no piece can cross such a place. The distinct
words of a block run through the automaton side by side, a byte at a time, so only a
long run of the same few characters still takes a step for each of its bytes.

Pieces are matched as bytes, with a plain space for the meta symbol. A meta
symbol in the text itself is spelled in bytes, so decoding gives back any text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, IntegerType, StringType, StructField, StructType

from aerowx.llm.bytetext import blocks, flat, string_names

META = "▁"
BLOCK_BYTES = 1 << 20
# Words of more bytes than this are cut where no piece can lie.
LONG_WORD = 64
# What a character costs that no piece holds, below the lowest score.
UNKNOWN_PENALTY = 10.0


def char_pairs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all characters but the first, and a number for each of them
    and the one before it together."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    size = np.diff(np.append(at, len(data)))
    char = data[at].astype(np.uint64)
    for k in range(1, 4):
        more = np.flatnonzero(size > k)
        char[more] |= data[at[more] + k].astype(np.uint64) << np.uint64(8 * k)
    return at[1:], char[:-1] << np.uint64(32) | char[1:]


class Pieces:
    """A vocabulary: the bytes and score of each piece, and the ids of the 256
    byte pieces. ``texts`` has None for pieces that no text matches."""

    def __init__(self, texts: list[bytes | None], scores: list[float], byte_ids: list[int]):
        if any(b" " in t.lstrip(b" ") for t in texts if t):
            raise ValueError("a piece goes on after a word into the next space")
        self.texts, self.scores, self.byte_ids = texts, np.array(scores), np.array(byte_ids, np.int32)
        self._tables: tuple[np.ndarray, ...] | None = None
        joined = [char_pairs(np.frombuffer(t, np.uint8))[1] for t in texts if t]
        self.pairs = np.unique(np.concatenate([np.zeros(0, np.uint64), *joined]))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_tables": None}

    def tables(self) -> tuple[np.ndarray, ...]:
        """The automaton: next state by state and byte, and each state's first
        output; for each piece, its length and the next shorter output."""
        if self._tables is None:
            children: list[dict[int, int]] = [{}]
            ends = {}
            for at, text in enumerate(self.texts):
                if text:
                    node = 0
                    for byte in text:
                        if byte not in children[node]:
                            children[node][byte] = len(children)
                            children.append({})
                        node = children[node][byte]
                    ends.setdefault(node, at)
            step = np.zeros((len(children), 256), np.int32)
            output = np.full(len(children), -1, np.int32)
            shorter = np.full(len(self.texts), -1, np.int32)
            level = [(0, 0)]
            while level:
                below = []
                for node, fail in level:
                    # The state for the longest suffix is complete: it is shorter.
                    if node:
                        step[node] = step[fail]
                        output[node] = output[fail]
                        if node in ends:
                            shorter[ends[node]] = output[fail]
                            output[node] = ends[node]
                    for byte, child in children[node].items():
                        below.append((child, int(step[fail, byte]) if node else 0))
                    if children[node]:
                        step[node, list(children[node])] = list(children[node].values())
                level = below
            lengths = np.array([len(t or b"") for t in self.texts], np.int32)
            self._tables = step, output, shorter, lengths
        return self._tables

    def segment(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best segmentation of each word: all ids in a row, and where each
        word's begin. ``starts`` has one entry more than there are words."""
        step, output, shorter, lengths = self.tables()
        size = np.diff(starts)
        order = np.argsort(-size, kind="stable")
        begin = starts[:-1][order]
        longest = int(size.max(initial=0))
        active = np.searchsorted(-size[order], -np.arange(longest), "left")
        # Place i + word number holds what is best up to byte i of the word.
        base = begin + order
        best = np.full(len(data) + len(size), -np.inf)
        best[base] = 0.0
        back = np.full(len(best), -1, np.int32)
        state = np.zeros(len(size), np.int32)
        unknown = self.scores.min(initial=0) - UNKNOWN_PENALTY
        char_start = np.zeros(len(size), np.int64)
        for i in range(longest):
            n = active[i]
            at = begin[:n] + i
            byte = data[at]
            now = base[:n] + i + 1
            starting = (byte & 0xC0) != 0x80
            char_start[:n][starting] = i
            state[:n] = step[state[:n], byte]
            follows = data[np.minimum(at + 1, len(data) - 1)]
            ended = (i + 1 == size[order[:n]]) | ((follows & 0xC0) != 0x80)
            # Inside a character there is only the way by single bytes.
            back[now] = -1
            alone = ended.copy()
            word = np.flatnonzero(ended)
            piece = output[state[word]]
            while True:
                live = piece >= 0
                if not live.any():
                    break
                word, piece = word[live], piece[live]
                long = lengths[piece]
                score = best[now[word] - long] + self.scores[piece]
                better = score > best[now[word]]
                best[now[word[better]]] = score[better]
                back[now[word[better]]] = piece[better]
                alone[word[long == i + 1 - char_start[:n][word]]] = False
                piece = shorter[piece]
            word = np.flatnonzero(alone)
            score = best[base[word] + char_start[word]] + unknown
            better = score > best[now[word]]
            best[now[word[better]]] = score[better]
            back[now[word[better]]] = -1
        # Walk back from the ends, all words at once.
        left, owner, found, turn = size[order].copy(), np.arange(len(size)), [], 0
        while len(owner):
            live = left[owner] > 0
            owner = owner[live]
            if not len(owner):
                break
            piece = back[base[owner] + left[owner]]
            by_byte = piece < 0
            ids = np.where(by_byte, self.byte_ids[data[begin[owner] + left[owner] - 1]], piece)
            left[owner] -= np.where(by_byte, 1, lengths[np.maximum(piece, 0)])
            found.append((order[owner], np.full(len(owner), turn), ids))
            turn += 1
        if not found:
            return np.zeros(0, np.int32), np.zeros(len(size) + 1, np.int64)
        word, turns, ids = (np.concatenate(x) for x in zip(*found, strict=True))
        ranked = np.lexsort((-turns, word))
        return ids[ranked].astype(np.int32), np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(size)))])


def load_pieces(path: str | None = None) -> Pieces:
    """Read a SentencePiece model with byte pieces, by default the one in the
    folder TOKENIZER_DIR.

    A unigram model has log probabilities as scores. Models of merged pairs
    only have the pieces' ranks, whole numbers from 0 down; a piece of rank r
    then counts as if it had a frequency in proportion to 1 / (r + 1).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i) for i in ids]
    texts = [None if special[i] else model.id_to_piece(i).replace(META, " ").encode() for i in ids]
    scores = np.array([0.0 if special[i] else model.get_score(i) for i in ids])
    if (scores == np.round(scores)).all():
        scores = -np.log1p(-scores)
    return Pieces(texts, scores.tolist(), [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])


def _gather(starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the entries of the chosen lists, one list after another, and
    the lists' lengths."""
    size = np.diff(starts)[chosen]
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[:-1][chosen] - ends + size, size), size


def encode_block(pieces: Pieces, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' ids in a row, and where each text's begin."""
    filled = np.diff(starts) > 0
    data = np.insert(data, starts[:-1][filled], 0x20)
    starts = starts + np.concatenate([[0], np.cumsum(filled)])
    space = data == 0x20
    new = space.copy()
    new[1:] &= ~space[:-1]
    new[starts[:-1][filled]] = True
    first = np.flatnonzero(new)
    bounds = np.append(first, len(data))
    places, _ = _gather(bounds, np.flatnonzero(np.diff(bounds) > LONG_WORD))
    if len(places):
        at, pairs = char_pairs(data[places])
        first = np.union1d(first, places[at[~np.isin(pairs, pieces.pairs)]])
        bounds = np.append(first, len(data))
    _, once, which = np.unique(string_names(data, first, bounds[1:]), return_index=True, return_inverse=True)
    places, size = _gather(bounds, once)
    ids, begin = pieces.segment(data[places], np.concatenate([[0], np.cumsum(size)]))
    places, size = _gather(begin, which)
    words = np.searchsorted(first, starts)
    return ids[places], np.concatenate([[0], np.cumsum(size)])[words]


def _with(rows: DataFrame, name: str, kind: DataType) -> StructType:
    return StructType([*rows.schema.fields, StructField(name, kind)])


def _id_lists(rows: pa.RecordBatch, ids: np.ndarray, begin: np.ndarray) -> pa.ListArray:
    """Each row's ids as a list, null where the text is."""
    return pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(ids), mask=rows.column("text").is_null())


def encode(texts: DataFrame, pieces: Pieces) -> DataFrame:
    """Add the column ``ids`` array<int> to every row; an older one goes.

    A null text has null ids, an empty one none. Equal texts have equal ids. Of two
    segmentations with the same score, the one whose last differing piece is longer counts.
    """
    shared = texts.sparkSession.sparkContext.broadcast(pieces)
    rows = texts.drop(*[c for c in texts.columns if c.lower() == "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, data, starts in blocks(batches, size=BLOCK_BYTES):
            ids, begin = encode_block(shared.value, data, starts)
            yield pa.RecordBatch.from_arrays([*own.columns, _id_lists(own, ids, begin)], names=[*own.schema.names, "ids"])

    return rows.mapInArrow(run, _with(rows, "ids", ArrayType(IntegerType())))


def _byte_texts(pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """What each id stands for: all bytes in a row, and where each id's begin."""
    texts = [t or b"" for t in pieces.texts]
    for byte, at in enumerate(pieces.byte_ids):
        texts[at] = bytes([byte])
    return flat(pa.array(texts, pa.binary()))


def decode_block(data: np.ndarray, starts: np.ndarray, ids: np.ndarray, begin: np.ndarray) -> pa.StringArray:
    """The texts of lists of ids; ``begin`` has one entry more than there are lists."""
    places, size = _gather(starts, ids)
    ends = np.concatenate([[0], np.cumsum(size)])[begin]
    # The first space of each text was put there by the encoder.
    filled = np.diff(begin) > 0
    kept = np.ones(len(places), bool)
    kept[ends[:-1][filled]] = False
    ends = ends - np.concatenate([[0], np.cumsum(filled)])
    buffers = [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[places[kept]])]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(filled), buffers).cast(pa.large_string()).cast(pa.string())


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Add the column ``decoded`` string, the text that ``ids`` stand for; an
    older one goes. Null ids give null, no ids an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)
    rows = encoded.drop(*[c for c in encoded.columns if c.lower() == "decoded"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _byte_texts(shared.value)
        for batch in batches:
            lists = batch.column("ids")
            n = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            texts = decode_block(*known, ids, np.concatenate([[0], np.cumsum(n)]))
            texts = pa.compute.if_else(lists.is_null(), None, texts)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])

    return rows.mapInArrow(run, _with(rows, "decoded", StringType()))


def round_trip(texts: DataFrame, pieces: Pieces) -> DataFrame:
    """Encode and decode every row: all columns, ids, and exact boolean (null
    for null texts), whether decoding gives the text back. Older columns of these names go.

    A task decodes each block right after encoding it, so it never holds more than a
    block or one text, and the ids don't travel to a second Python worker.
    """
    shared = texts.sparkSession.sparkContext.broadcast(pieces)
    rows = texts.drop(*[c for c in texts.columns if c.lower() in ("ids", "exact")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _byte_texts(shared.value)
        for own, data, starts in blocks(batches, size=BLOCK_BYTES):
            ids, begin = encode_block(shared.value, data, starts)
            exact = pa.compute.equal(decode_block(*known, ids, begin), own.column("text"))
            lists = _id_lists(own, ids, begin)
            yield pa.RecordBatch.from_arrays([*own.columns, lists, exact], names=[*own.schema.names, "ids", "exact"])

    encoded = _with(rows, "ids", ArrayType(IntegerType()))
    return rows.mapInArrow(run, StructType([*encoded.fields, StructField("exact", BooleanType())]))
