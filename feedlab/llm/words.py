"""Words, word shingles and their 64-bit hashes, computed for whole Arrow batches at once.

A word is a maximal run of bytes other than space and \\t \\n \\v \\f \\r; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SLICE_BYTES = 1 << 20

_POWERS: dict[int, np.ndarray] = {}

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
LETTERS = np.arange(256) >= 128
LETTERS[65:91] = LETTERS[97:123] = True
_CODES = np.random.Generator(np.random.PCG64(7)).integers(1 << 62, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of the 64-bit integers that spreads every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 2 * SLICE_BYTES), base, dtype=np.uint64)
        known[0] = 1
        _POWERS[base] = np.multiply.accumulate(known)
    return _POWERS[base][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another and where each text begins (one more entry
    than texts). A null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about `size` bytes of text, so that working arrays stay small.
    A longer text gets a run of its own."""
    _, at = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


class Words:
    """The words of all texts in order. `at` says where each text's words begin (one more entry than
    texts), `starts` and `stops` where each word lies in `raw`, the bytes of all texts."""

    def __init__(self, texts: pa.Array, letters: np.ndarray = ~_SPACE):
        self.raw, at = text_bytes(texts)
        n = len(self.raw)
        inner = letters[self.raw]
        edge = np.zeros(n + 1, dtype=bool)
        edge[at] = True
        begins, ends = inner.copy(), inner.copy()
        begins[1:] &= ~inner[:-1] | edge[1:n]
        ends[:-1] &= ~inner[1:] | edge[1:n]
        self.starts, self.stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.at = np.searchsorted(self.starts, at)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_CODES[_LOWER[self.raw]] * powers(BASE, n), out=self.sums[1:])
        self.scale = powers(INVERSE, n)[self.starts] if n else np.zeros(0, np.uint64)

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A hash of every word, or of its first `prefix` bytes."""
        stops = self.stops if prefix is None else np.minimum(self.stops, self.starts + prefix)
        return mix64((self.sums[stops] - self.sums[self.starts]) * self.scale + (stops - self.starts).astype(np.uint64))


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-word shingles of each text, as sorted hashes one text after another, and
    where each text's set begins. A text of fewer words has them all as its one shingle; a text
    without words has none."""
    found = Words(texts)
    words, at = found.hashes(), found.at
    counts = np.diff(at)
    total = np.maximum(counts - n + 1, (counts > 0).astype(np.int64))
    begin = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(total, out=begin[1:])
    rows = np.repeat(np.arange(len(counts)), total)
    first = np.arange(begin[-1]) - begin[rows] + at[rows]
    last = at[rows + 1]
    hashes = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    for k in range(n):
        hashes = mix64(hashes * np.uint64(3) + np.where(first + k < last, padded[first + k], np.uint64(k)))
    for i in range(len(counts)):
        hashes[begin[i] : begin[i + 1]].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    out = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(np.bincount(rows[new], minlength=len(counts)), out=out[1:])
    return hashes[new], out


def plain_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes with A-Z as a-z and every run of white space as one space, and where each
    text begins (one more entry than texts)."""
    raw, at = text_bytes(texts)
    low = _LOWER[raw]
    space = _SPACE[low]
    low[space] = 32
    keep = np.ones(len(low) + 1, dtype=bool)
    keep[1:-1] = ~(space[1:] & space[:-1])
    keep[at] = True
    return low[keep[:-1]], np.concatenate([[0], np.cumsum(keep[:-1])])[at]


def gram_hashes(data: np.ndarray, q: int) -> np.ndarray:
    """A hash of the q bytes from each position on, as far as there are q."""
    n = len(data)
    if n < q:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * powers(BASE, n), out=sums[1:])
    hashes = (sums[q:] - sums[:-q]) * powers(INVERSE, n)[: n - q + 1]
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
