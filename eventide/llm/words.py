"""Hashes of words and word shingles for whole Arrow batches of texts.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
Everything is computed with array operations over the text buffer of a batch,
so the cost per word is a few nanoseconds and no Python string is built.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = np.isin(np.arange(256), [32, *range(9, 14)])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])  # white space included
SLICE_BYTES = 500_000  # texts are hashed in slices of about this size, which bounds memory
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
STEP = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """Word hashes of several texts; text i has the words first[i]:first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * STEP
    h = (h ^ (h >> np.uint64(29))) * STEP
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[:1] = 1
    return np.multiply.accumulate(p)


class _Tables:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    up = _powers(BASE, 1)
    down = _powers(INVERSE, 1)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(BASE, n), _powers(INVERSE, n)
        return cls.up, cls.down


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of a column holding about SLICE_BYTES of text each, one row at least."""
    _, offsets = text_buffer(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        end = min(max(end, start + 1), len(column))
        yield start, end
        start = end


def hash_words(column: pa.Array, between: np.ndarray = BLANKS) -> Words:
    """Hash every word of every text in a column; ``between`` marks the bytes that separate words."""
    data, offsets = text_buffer(column)
    n = len(data)
    if not n:
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    space = between[data]
    filled = np.flatnonzero(np.diff(offsets))
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[offsets[filled]] = True
    after[offsets[filled + 1] - 1] = True
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1
    lower = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    up, down = _Tables.upto(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * up[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def count_words(column: pa.Array, between: np.ndarray = BLANKS) -> np.ndarray:
    """The number of words in every text of a column, as ``hash_words`` finds them."""
    data, offsets = text_buffer(column)
    space = between[data]
    before = np.ones(len(data), bool)
    before[1:] = space[:-1]
    before[offsets[np.flatnonzero(np.diff(offsets))]] = True
    return np.diff(np.searchsorted(np.flatnonzero(before & ~space), offsets))


def shingles(words: Words, k: int) -> Words:
    """Hash every run of k words; a text of 1 to k - 1 words has its whole sequence as one."""
    h, first = words.hashes, words.first
    counts = np.diff(first)
    whole = max(len(h) - k + 1, 0)
    value = np.zeros(whole, np.uint64)
    for i in range(k):
        value = value * STEP + h[i:i + whole]
    value = mix(value + np.uint64(k))
    owner_end = np.repeat(first[1:], counts)[:whole]
    inside = np.arange(whole) + k <= owner_end
    sizes = np.maximum(counts - k + 1, 0)
    short = np.flatnonzero((counts > 0) & (counts < k))
    if not len(short):
        return Words(value[inside], np.concatenate([[0], np.cumsum(sizes)]))
    extra = np.empty(len(short), np.uint64)
    for j, i in enumerate(short):
        v = np.zeros(1, np.uint64)
        for x in h[first[i]:first[i + 1]]:
            v = v * STEP + x
        extra[j] = mix(v + np.uint64(counts[i]))[0]
    places = np.concatenate([[0], np.cumsum(sizes)])[short]
    sizes[short] = 1
    return Words(np.insert(value[inside], places, extra), np.concatenate([[0], np.cumsum(sizes)]))
