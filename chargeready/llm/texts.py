"""Vectorised text helpers for functions that run inside tasks on Arrow batches.

Texts are handled as the UTF-8 bytes of many documents at once, cut into chunks
of about a megabyte so that memory stays bounded by one chunk (or by one text,
where a text is longer than that).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chargeready.session import ship_by_value

CHUNK_BYTES = 1 << 20
U64 = np.uint64

# Bytes inside a word: letters, digits and everything beyond ASCII.
ALNUM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
# Bytes inside a word that white space ends.
NOT_SPACE = np.array([b not in b" \t\n\v\f\r" for b in range(256)])


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, bounds)``: text k of a chunk is ``bytes[bounds[k]:bounds[k + 1]]``.

    A null is an empty text.
    """
    texts = pc.fill_null(texts, "")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + n + 1].astype(np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + chunk_bytes, "right")) - 1)
        yield first, content[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def salt(k: int) -> np.uint64:
    """A different 64-bit constant for each small number."""
    return U64(k * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)


# A random 64-bit value for each byte; A-Z share those of a-z.
BYTE_VALUE = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
BYTE_VALUE[65:91] = BYTE_VALUE[97:123]
BASE = 0xD1342543DE82EF95


def _powers(base: int, count: int) -> np.ndarray:
    low, high = np.full(1024, base, U64), np.full(count // 1024 + 1, pow(base, 1024, 1 << 64), U64)
    low[0] = high[0] = 1
    return np.multiply.outer(np.cumprod(high), np.cumprod(low)).reshape(-1)[:count]


def word_spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words of a chunk, and where each text's words begin among them."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(bounds), np.int64)
    word = inside[data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    filled = bounds[:-1] < bounds[1:]
    begin, end = bounds[:-1][filled], bounds[1:][filled] - 1
    opens[begin], closes[end] = word[begin], word[end]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUE) -> np.ndarray:
    """A 64-bit hash of each span of bytes. Equal spans get equal hashes in every chunk; with the default ``values``, A-Z count as a-z."""
    total = np.zeros(len(data) + 1, U64)
    np.cumsum(values[data] * _powers(BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(pow(BASE, -1, 1 << 64), len(data))[starts])


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the text of each; a text of fewer words, but not none, is one run."""
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), runs)
    if not len(text):
        return np.zeros(0, U64), text
    at = bounds[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    padded = np.concatenate([words, np.zeros(size, U64)])
    out, left = np.zeros(len(text), U64), bounds[1:][text] - at
    for k in range(size):
        out = out * U64(BASE) + np.where(left > k, padded[at + k], U64(k + 1))
    return mix(out), text


def groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts by the keys, first key first, and where each group of equal keys begins in it."""
    order = np.lexsort(keys[::-1])
    if not len(order):
        return order, order
    new = np.zeros(len(order), bool)
    new[0] = True
    for key in keys:
        ordered = key[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    return order, np.flatnonzero(new)


ship_by_value(__name__)
