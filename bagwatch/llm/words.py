"""Hashes of the words of whole Arrow columns, computed on the raw UTF-8 bytes.

Words are runs of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased.  A word's hash is a polynomial
over its bytes, taken from running sums, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPAN = 1 << 19  # bytes hashed at a time, so that running sums stay in the processor's cache

_blank = np.zeros(256, dtype=bool)
_blank[[9, 10, 11, 12, 13, 32]] = True
_lower = np.arange(1, 257, dtype=np.uint64)
_lower[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the public splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """The values of ``x`` in order, each once."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def slices(batch: pa.RecordBatch, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes each, so that arrays per byte stay small."""
    rows = max(1, batch.num_rows * size // max(batch.nbytes, 1))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and how many words each text has (null: none)."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if not len(texts) or data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_blank[raw]
    first = np.ones(len(raw), dtype=bool)
    first[1:] = ~inside[:-1]
    first[offsets[:-1][offsets[:-1] < len(raw)]] = True
    last = np.ones(len(raw), dtype=bool)
    last[:-1] = first[1:] | ~inside[1:]
    starts, ends = np.flatnonzero(inside & first), np.flatnonzero(inside & last) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    hashes = np.empty(len(starts), dtype=np.uint64)
    up, down = _powers(BASE, SPAN), _powers(INVERSE, SPAN)
    at = 0
    while at < len(starts):
        begin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, begin + SPAN, side="right")))
        part = _lower[raw[begin : ends[to - 1]]]
        if len(part) > len(up):
            up, down = _powers(BASE, len(part)), _powers(INVERSE, len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        s, e = starts[at:to] - begin, ends[at:to] - begin
        hashes[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    return mix(hashes), counts


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words (repeats included) and the row number of each.

    A text with fewer words gives one hash of its whole word sequence; a text
    without words gives none.
    """
    words, counts = word_hashes(texts)
    begins = np.concatenate([[0], np.cumsum(counts)])[:-1]
    rows = np.repeat(np.arange(len(counts)), counts)
    found, owners = [], []
    for length in range(1, size + 1):
        if length == size:
            at = np.flatnonzero(rows[: len(rows) - size + 1] == rows[size - 1 :]) if len(rows) >= size else rows[:0]
        else:
            at = begins[counts == length]
        joined = np.full(len(at), length, dtype=np.uint64)
        for k in range(length):
            joined = mix(joined * np.uint64(BASE) + words[at + k])
        found.append(joined)
        owners.append(rows[at])
    return np.concatenate(found), np.concatenate(owners)
