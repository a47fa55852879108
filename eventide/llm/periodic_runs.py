"""Runs of words that repeat with a fixed period inside a text, found with a suffix automaton.

Words are appended to a suffix automaton one at a time. Its suffix links form a tree, kept
as a link-cut tree: every preferred path is a segment of suffixes that ended last at the
same word. Appending a word recolours the path from its state to the root. When a segment
that is passed ended ``period`` words ago and holds a suffix at least that long, the text
just repeated itself: a square ends here. The longest suffix of the segment tells how far the
repetition reaches back, so squares grow into whole runs as words are appended.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 8  # words; a run of 3 * GRAM words or more, three periods at least, repeats every GRAM words it holds

SCHEMA = "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class LastOccurrences:
    """Suffix automaton whose link tree tells where each suffix ended last.

    State 0 stands for "none" and state 1 for the empty suffix. ``shallow``, ``deep`` and
    ``up`` are the splay trees of the preferred paths; ``last`` holds at the top of each
    splay tree the word at which the suffixes of its path ended last.
    """

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}, {}]
        self.length, self.link, self.last = [0, 0], [0, 0], [0, -1]
        self.shallow, self.deep, self.up = [0, 0], [0, 0], [0, 0]
        self.end = 1

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        for column, value in ((self.next, step), (self.length, length), (self.link, link), (self.last, -1),
                              (self.shallow, 0), (self.deep, 0), (self.up, link)):
            column.append(value)
        return len(self.length) - 1

    def _splay(self, x: int) -> None:
        """Bring a state to the top of its path's splay tree."""
        shallow, deep, up = self.shallow, self.deep, self.up

        def rotate(x: int, y: int) -> None:
            z = up[y]
            if shallow[z] == y:
                shallow[z] = x
            elif deep[z] == y:
                deep[z] = x
            else:
                self.last[x] = self.last[y]
            if shallow[y] == x:
                b, deep[x] = deep[x], y
                shallow[y] = b
            else:
                b, shallow[x] = shallow[x], y
                deep[y] = b
            if b:
                up[b] = y
            up[y], up[x] = x, z

        while (y := up[x]) and (shallow[y] == x or deep[y] == x):
            z = up[y]
            if z and (shallow[z] == y or deep[z] == y):
                if (shallow[z] == y) == (shallow[y] == x):
                    rotate(y, z)
                else:
                    rotate(x, y)
                    y = z
            rotate(x, y)

    def append(self, word: int, at: int) -> list[tuple[int, int]]:
        """Add a word; per segment from its state to the root, the word where it ended last and its longest suffix."""
        steps, length, link, up, deep, last = self.next, self.length, self.link, self.up, self.deep, self.last
        p, state = self.end, self._state(length[self.end] + 1, {}, 1)
        while p and word not in steps[p]:
            steps[p][word] = state
            p = link[p]
        if p:
            q = steps[p][word]
            if length[q] > length[p] + 1:  # the shorter suffixes of q now also end here: give them a state above q
                self._splay(q)
                copy = self._state(length[p] + 1, dict(steps[q]), link[q])
                above = self.shallow[q]
                self.shallow[copy], self.shallow[q], up[copy] = above, copy, q
                if above:
                    up[above] = copy
                link[q] = copy
                while p and steps[p].get(word) == q:
                    steps[p][word] = copy
                    p = link[p]
                q = copy
            link[state] = up[state] = q
        self.end = state
        passed, below, x = [], state, up[state]
        while x:
            self._splay(x)
            passed.append((last[x], length[x]))
            if deep[x]:
                last[deep[x]] = last[x]
            deep[x], below = below, x
            x = up[x]
        last[below] = at
        self._splay(state)
        return passed


def runs_in(words: np.ndarray, least_words: int, least_periods: int) -> dict[tuple[int, int], int]:
    """The end of every run in a sequence of word numbers, by its start and period."""
    index, ends = LastOccurrences(), {}
    for at, word in enumerate(words.tolist()):
        for before, longest in index.append(word, at):
            period = at - before
            length = longest + period
            if before >= 0 and length >= least_words and length >= least_periods * period:
                ends[at - length + 1, period] = at + 1
    return ends


def repetitive_stretches(words: np.ndarray, least_words: int) -> Iterator[tuple[int, int]]:
    """Stretches of words in which every GRAM neighbouring words occur again in the text.

    A run of three periods and 3 * GRAM words lies within one of them as a whole, so the
    rest of the text need not be searched.
    """
    n = len(words) - GRAM + 1
    if n < 2:
        return
    grams = np.zeros(n, np.uint64)
    for i in range(GRAM):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n].astype(np.uint64)
        grams ^= grams >> np.uint64(29)
    order = np.argsort(grams)
    same = grams[order[1:]] == grams[order[:-1]]
    again = np.zeros(n + 2, bool)
    again[order[1:][same] + 1] = again[order[:-1][same] + 1] = True
    edges = np.flatnonzero(again[1:] != again[:-1])
    for start, end in zip(edges[::2].tolist(), (edges[1::2] + GRAM - 1).tolist()):
        if end - start >= least_words:
            yield start, end


def text_runs(text: bytes, least_words: int, least_periods: int) -> tuple[list[tuple[int, int, int]], bytes]:
    """Runs of a text as ``start, length, period``, and the text with only the first period of each."""
    words = text.split()  # splits bytes at ASCII white space
    names: dict[bytes, int] = {}
    numbers = np.fromiter((names.setdefault(w, len(names)) for w in words), np.int64, len(words))
    runs = []
    if len(names) < len(words) - least_words // 2:  # a run repeats most of its words
        for begin, end in repetitive_stretches(numbers, least_words):
            runs += [(begin + s, e - s, p) for (s, p), e in runs_in(numbers[begin:end], least_words, least_periods).items()]
    if runs:
        level = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            level[start + period] += 1
            level[start + length] -= 1
        words = [w for w, covered in zip(words, np.cumsum(level).tolist()) if not covered]
    return sorted(runs, key=lambda r: (r[0], r[2])), b" ".join(words)


def periodic_runs(docs: DataFrame, least_words: int = 24, least_periods: int = 3) -> DataFrame:
    """Find every stretch of words that repeats with a fixed period, and cut the repeats.

    Reads ``doc_id, text``; returns one row per input row with ``doc_id``, ``runs`` (start,
    length and smallest period in words, by start and period) and ``collapsed``, the words
    joined by one space without those that a run holds after its first period. A run has at
    least ``least_words`` words and ``least_periods`` periods, and no neighbouring word
    continues it. Runs may overlap. Words are parted by ASCII white space and compared
    exactly. A null text has no words. Rows may share a doc_id or have none.
    """
    if least_periods < 3 or least_words < 3 * GRAM:
        raise ValueError(f"runs of fewer than 3 periods or {3 * GRAM} words are not supported")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            for first in range(0, batch.num_rows, 1000):
                part = texts.slice(first, 1000)
                found = [text_runs(t.as_py() or b"", least_words, least_periods) for t in part]
                runs = pa.array([[dict(zip(("start", "length", "period"), r)) for r in runs] for runs, _ in found], pa.list_(RUN))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, 1000), runs,
                                                  pa.array([c for _, c in found], pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(find, SCHEMA)


def run_digest(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of all runs and of the collapsed text.

    Equal numbers of periods go to the smallest start, then the smallest period.
    """
    longer = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    top = F.aggregate("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"),
                      lambda best, r: F.when(longer(best, r), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
