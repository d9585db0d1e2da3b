"""Words, lines and n-grams of many texts at once, as numpy arrays.

Arrow hands a Python worker the texts of a batch as one UTF-8 buffer.  The
helpers here find words and lines by their byte positions in that buffer and
hash them with prefix sums, so no Python object is made per word.

A word is a run of characters other than blank, tab, newline, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    """The texts of a batch as strings; null counts as an empty text."""
    return pc.fill_null(batch.column(name).cast(pa.large_string()), "")


def text_slices(batch: pa.RecordBatch, name: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text each.

    A longer text is a run of its own: texts are never cut.
    """
    texts = text_column(batch, name)
    if not len(texts):
        return
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a large_string array, counted from its first text."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    size = int(offsets[-1] - offsets[0])
    return np.frombuffer(data, np.uint8, size, int(offsets[0])), offsets - offsets[0]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (the finalizer of SplitMix64)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


class Words:
    """Byte positions of the words of a run of texts.

    ``start``/``end`` are positions in ``data``, ``doc`` is the text each word
    belongs to, and ``first[i]:first[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = buffer_of(texts)
        n = len(self.data)
        inside = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        edge = np.zeros(n + 1, bool)
        edge[self.offsets] = True
        begins, ends = inside.copy(), inside.copy()
        if n:
            begins[1:] &= ~inside[:-1] | edge[1:n]
            ends[:-1] &= ~inside[1:] | edge[1:n]
        self.inside = inside
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.doc = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self._sums = None

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes in each span, the same wherever they stand."""
        powers, inverses = _power_tables(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[:len(self.data)],
                      out=self._sums[1:])
        return mix((self._sums[end] - self._sums[start]) * inverses[start]
                   + (end - start).astype(np.uint64))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.span_hash(self.start, self.end)

    def code_points(self) -> np.ndarray:
        """Characters of each word."""
        sums = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=sums[1:])
        return sums[self.end] - sums[self.start]


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n-grams that begin at each word; the last n - 1 words begin none."""
    size = max(0, len(words) - n + 1)
    out = np.zeros(size, np.uint64)
    for i in range(n):
        out *= np.uint64(_BASE)
        out += words[i:i + size]
    return mix(out)


def within(doc: np.ndarray, n: int) -> np.ndarray:
    """Which n-grams (by first word) lie inside one text."""
    size = max(0, len(doc) - n + 1)
    return doc[:size] == doc[n - 1:n - 1 + size]


def repeated(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys that occur twice or more in their text: (all of them, those after the first)."""
    every, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    if len(keys) < 2:
        return every, later
    keys = mix(keys + doc.astype(np.uint64) * np.uint64(_INVERSE))
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    member = np.concatenate((same, [False])) | np.concatenate(([False], same))
    rows = order[member]
    every[rows] = later[rows] = True
    begins = np.flatnonzero(np.concatenate(([True], ~same))[member])
    if len(rows):
        later[np.minimum.reduceat(rows, begins)] = False
    return every, later


def covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in an n-gram that begins at one of ``starts``."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + n, size), -1)
    return np.cumsum(steps[:-1]) > 0


def per_text(words: Words, values: np.ndarray) -> np.ndarray:
    """Sum a value of each word by text."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[words.first[1:]] - sums[words.first[:-1]]


def ngram_hashes_at(words: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n-grams that begin at the words ``at``."""
    out = np.zeros(len(at), np.uint64)
    for i in range(n):
        out *= np.uint64(_BASE)
        out += words[at + i]
    return mix(out)


class Spans(Words):
    """Strings taken whole, for hashing them as words are hashed."""

    def __init__(self, strings: pa.Array):
        self.data, self.offsets = buffer_of(strings)
        self.start, self.end, self._sums = self.offsets[:-1], self.offsets[1:], None
