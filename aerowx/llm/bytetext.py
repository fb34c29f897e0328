"""Texts as flat byte arrays, for vectorised work inside Arrow tasks.

Arrow hands a task whole columns of texts as one buffer. The helpers here cut
that buffer into blocks of a bounded size, find words in it and name words and
longer strings by 64-bit fingerprints, all without a Python object per text.
Two different strings share a fingerprint with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space between words: the space and the control characters 9 to 13.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Odd multipliers of the mixing steps (splitmix64).
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)

BLOCK_BYTES = 256 * 1024


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every bit."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One fingerprint for each ordered pair of fingerprints."""
    x = a * _M1 + b
    x ^= x >> np.uint64(32)
    x *= _M2
    x ^= x >> np.uint64(29)
    return x


BYTE_NAMES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and
    the last one ends. A null text has no bytes."""
    texts = pc.fill_null(texts, "" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    texts = texts.cast(pa.large_binary())
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with their flat texts, in blocks of at most ``size`` bytes or one text."""
    for batch in batches:
        data, starts = flat(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(starts, starts[at] + size, "right")) - 1)
            yield batch.slice(at, to - at), data[starts[at] : starts[to]], starts[at : to + 1] - starts[at]
            at = to


def word_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; words end at white space and at text ends."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(IS_SPACE[data], out=inside[1:-1])
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    cuts = starts[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    first[cuts] = True
    last[cuts] = True
    return np.flatnonzero(first), np.flatnonzero(last)


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse, at least n of each."""
    if not _POWERS or len(_POWERS[0]) < n:
        base = int(_STEP)
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            t = np.full(n, b, np.uint64)
            t[:1] = 1
            tables.append(np.multiply.accumulate(t))
        _POWERS[:] = tables
    return _POWERS[0], _POWERS[1]


def string_names(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A fingerprint of each string data[first:last]."""
    up, down = _powers(max(len(data) + 1, BLOCK_BYTES + 1))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_NAMES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))


def shingle_names(words: np.ndarray, size: int) -> np.ndarray:
    """A fingerprint of each run of ``size`` words, given the words' own."""
    n = len(words) - size + 1
    names = words[:n].copy()
    for k in range(1, size):
        names = pair(names, words[k : k + n])
    return names


def window_names(words: np.ndarray, size: int) -> np.ndarray:
    """A rolling (Rabin-Karp) hash of each run of ``size`` words, given the words'
    own names: the sum of a run's names times powers of a base, as the difference
    of two running sums. The work doesn't depend on ``size``."""
    n = max(0, len(words) - size + 1)
    up, down = _powers(max(len(words) + 1, BLOCK_BYTES + 1))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    return mix((sums[size:] - sums[:n]) * down[:n]) if n else words[:0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z made small; other letters stay."""
    return LOWER[data]


LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def signed(x: np.ndarray) -> np.ndarray:
    """Fingerprints as Spark's signed long."""
    return x.view(np.int64)
