"""Benchmark items that leaked into training documents.

Every document is read through windows about as long as the items. A window's SimHash is
the majority, bit by bit, over the hashes of its word pairs, and comes from running sums,
so each further window costs a subtraction. A multi-index over the items' fingerprints
gives every item within the Hamming radius: two fingerprints that differ in at most
``RADIUS`` of 64 bits differ in at most ``RADIUS // 4`` bits in one of four blocks, so each
block is looked up with all near values. Candidates are then compared exactly, by the
weighted Jaccard similarity of their word shingles.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import Words, hash_words, mix, shingles, slices
from eventide.sources.tables import read_table

RADIUS = 11           # bits that may differ between an item's fingerprint and a window's
BLOCKS = 4            # 16 bits each
ITEMS_A_PASS = 20_000  # items held in memory at once; more are searched for in further passes
WINDOWS = 4096        # windows fingerprinted together, so that their sums stay in the processor's cache
SHIFT = 2             # words by which an item may begin before or after its window

FOUND = "doc_id bigint, item_id bigint, start_word bigint, similarity double"


def window_length(words: int) -> int:
    """The window for an item: the longest of a series of lengths up to four fifths of it.

    The lengths grow by a quarter, so few of them serve all items. Any passage similar
    enough to an item holds such a window at the item's beginning or at its end.
    """
    most, length = max(1, 4 * words // 5), 1
    while (longer := max(length + 1, 5 * length // 4)) <= most:
        length = longer
    return length


def fingerprints(sums: np.ndarray, length: int) -> np.ndarray:
    """SimHash of every other run of ``length`` features, given the running sums of their bits."""
    ones = (sums[length::2] - sums[:-length:2]).view(np.uint8 if sums.shape[1] == 8 else np.uint32)
    return np.packbits((ones > length // 2).ravel()).view(np.uint64)


def features(hashes: np.ndarray, pairs: bool) -> np.ndarray:
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:]) if pairs else hashes


def running_bits(values: np.ndarray, kind: type) -> np.ndarray:
    """Running count of set bits, by bit, with several counters in each 64-bit number.

    The counters may run into each other, but the difference of two sums is exact as
    long as the counts between them fit into ``kind``.
    """
    bits = np.unpackbits(values.view(np.uint8)).astype(kind, copy=False).view(np.uint64).reshape(-1, 8 * np.dtype(kind).itemsize)
    sums = np.zeros((len(values) + 1, bits.shape[1]), np.uint64)
    np.cumsum(bits, axis=0, out=sums[1:])
    return sums


class ItemIndex:
    """Fingerprints of items, by window length, with a lookup table for each block of bits."""

    def __init__(self, ids: list[int], texts: list[str], words: int):
        found = hash_words(pa.array(texts, pa.string()))
        grams = shingles(found, words)
        self.words, self.ids, self.sizes = words, ids, np.diff(found.first)
        self.weights = []  # of each item: its shingles with their counts
        by_length = defaultdict(list)
        for i, size in enumerate(self.sizes.tolist()):
            self.weights.append(dict(zip(*[x.tolist() for x in np.unique(grams.hashes[grams.first[i]:grams.first[i + 1]], return_counts=True)])))
            if size > 1:
                length = window_length(size)
                own = found.hashes[found.first[i]:found.first[i + 1]]
                # Windows begin at every other word. Of two parts that begin an odd number of words apart, one meets a window exactly.
                for start in (0, (size - length) - (size - length + 1) % 2):
                    values = features(own[start:start + length], length > 1)
                    by_length[length].append((int(fingerprints(running_bits(values, np.uint32), len(values))[0]), i, start))
        near = [sum(1 << b for b in bits) for k in range(RADIUS // BLOCKS + 1) for bits in combinations(range(16), k)]
        self.lengths = {}
        for length, rows in by_length.items():
            prints = np.array([p for p, _, _ in rows], np.uint64)
            tables = []
            for block in range(BLOCKS):
                values = (prints >> np.uint64(16 * block)).astype(np.uint16)
                keys = (values[:, None] ^ np.array(near, np.uint16)).ravel()
                order = np.argsort(keys, kind="stable")
                first = np.zeros(65_537, np.int32)
                first[1:] = np.cumsum(np.bincount(keys, minlength=65_536))
                tables.append((first, (order // len(near)).astype(np.int32)))
            self.lengths[length] = (prints, np.array([r[1:] for r in rows], np.int64), tables)
        self.kind = np.uint8 if max(self.lengths, default=0) < 256 else np.uint32

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int]]:
        """Pairs (item, word where it would begin) whose fingerprints lie within the radius."""
        found = set()
        longest = max(self.lengths, default=0)
        prints = {length: [] for length in self.lengths}
        for begin in range(0, len(hashes), WINDOWS):
            part = hashes[begin:begin + WINDOWS + longest]
            sums = {pairs: running_bits(features(part, pairs), self.kind) for pairs in {n > 1 for n in self.lengths}}
            for length, own in prints.items():
                if len(part) >= length:
                    own.append(fingerprints(sums[length > 1], max(length - 1, 1))[:WINDOWS // 2])
        for length, (wanted, items, tables) in self.lengths.items():
            windows = np.concatenate(prints[length] or [np.empty(0, np.uint64)])
            blocks = windows.view(np.uint16).reshape(-1, BLOCKS)
            for block, (first, rows) in enumerate(tables):
                values = blocks[:, block].astype(np.int32)
                number = first.take(values + 1) - first.take(values)
                at = np.flatnonzero(number)
                number = number[at]
                skipped = first.take(values[at]) - (np.cumsum(number) - number)
                row, at = rows.take(np.arange(number.sum()) + np.repeat(skipped, number)), np.repeat(at, number)
                good = np.flatnonzero(np.bitwise_count(windows.take(at) ^ wanted.take(row)) <= RADIUS)
                found.update((int(items[r, 0]), 2 * w - int(items[r, 1])) for r, w in zip(row[good].tolist(), at[good].tolist()))
        return found

    def matches(self, texts: pa.Array, least: float):
        """``(row, item, start word, similarity)`` of the best place of each item found in each text."""
        found = hash_words(texts)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        compared = set()
        for item, start in self.candidates(found.hashes):
            size = int(self.sizes[item])
            middle = min(max(start + size // 2, 0), len(found.hashes) - 1)
            row = int(np.searchsorted(found.first, middle, "right")) - 1
            low, high = int(found.first[row]), int(found.first[row + 1])
            for begin in range(start - SHIFT, start + SHIFT + 1):
                a, b = max(begin, low), min(begin + size, high)
                if b <= a or (item, a, b) in compared:
                    continue
                compared.add((item, a, b))
                value = self.similarity(item, found.hashes[a:b])
                if value >= least and (-value, a - low) < best.get((row, item), (0.0, 0)):
                    best[row, item] = (-value, a - low)
        return [(row, item, start, -value) for (row, item), (value, start) in sorted(best.items())]

    def similarity(self, item: int, hashes: np.ndarray) -> float:
        """Weighted Jaccard similarity of shingle counts: the sum of minima over the sum of maxima."""
        mine = self.weights[item]
        grams = shingles(Words(hashes, np.array([0, len(hashes)])), self.words).hashes.tolist()
        theirs = defaultdict(int)
        for g in grams:
            theirs[g] += 1
        common = sum(min(n, mine.get(g, 0)) for g, n in theirs.items())
        return common / (sum(mine.values()) + len(grams) - common)


def leaked_items(docs: DataFrame, benchmark: DataFrame, words: int = 5, least: float = 0.8) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, start_word, similarity``.

    One row for each document and item with a passage whose similarity in shingles of
    ``words`` words is ``least`` or more: the best such passage, the first if several are
    equal. Reads ``doc_id, text`` of the documents and ``item_id, text`` of the benchmark.
    Null and blank texts match nothing; items shorter than a shingle must occur as they are,
    up to case, and items of a single word are not looked for. Documents are neither shuffled nor gathered. Items are
    taken to the tasks in passes of bounded size, so any number of them is searched for.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.lower("text").alias("text"))
    items = benchmark.select("item_id", F.lower("text").alias("text")).where("text is not null")
    passes = -(-items.count() // ITEMS_A_PASS)
    result = spark.createDataFrame([], FOUND)
    for i in range(passes):
        own = items if passes == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        rows = own.collect()
        index = spark.sparkContext.broadcast(ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows], words))

        def search(batches, index=index):
            for batch in batches:
                for start, end in slices(batch.column("text")):
                    found = index.value.matches(batch.column("text").slice(start, end - start), least)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array([start + row for row, *_ in found], pa.int64())),
                         pa.array([index.value.ids[item] for _, item, _, _ in found], pa.int64()),
                         pa.array([word for _, _, word, _ in found], pa.int64()), pa.array([s for *_, s in found], pa.float64())],
                        ["doc_id", "item_id", "start_word", "similarity"])

        result = result.unionByName(docs.mapInArrow(search, FOUND))
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item, all columns unchanged."""
    return docs.join(leaked_items(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the benchmark table that occur in the documents table."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
