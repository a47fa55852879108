"""Periodic runs compared with trying every start and period, on word sequences made up for these tests."""

import random

import numpy as np
import pytest

from eventide.llm import periodic_runs


def all_runs(words, least_words, least_periods):
    """Every run, found by trying all periods."""
    found = {}
    n = len(words)
    for p in range(1, n // least_periods + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(least_words, least_periods * p):
                found.setdefault((i, j + p - i), p)  # smaller periods come first
            i = j + 1
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(r):
    """Words with repeated blocks of many periods, some broken off, nested or overlapping."""
    out = []
    while len(out) < r.randrange(20, 400):
        block = [r.choice("abcdef") for _ in range(r.choice((1, 1, 2, 3, 5, 8, 13, 30)))]
        if r.random() < 0.3:
            block = block * r.randrange(2, 5) + [r.choice("xyz")]
        out += (block * r.randrange(1, 9))[:r.randrange(1, 200)]
        out += [f"w{r.randrange(50)}" for _ in range(r.randrange(6))]
    return out


@pytest.mark.parametrize("seed", range(60))
def test_runs_equal_trying_all_periods(seed):
    words = repetitive(random.Random(seed))
    want = all_runs(words, 24, 3)
    got, collapsed = periodic_runs.text_runs(" \n".join(words).encode(), 24, 3)
    assert got == want
    dropped = {i for s, length, p in want for i in range(s + p, s + length)}
    assert collapsed.decode().split() == [w for i, w in enumerate(words) if i not in dropped]


@pytest.mark.parametrize("seed", range(20))
def test_automaton_finds_short_runs_too(seed):
    r = random.Random(seed)
    words = np.array([r.randrange(2 + seed % 3) for _ in range(300)])
    ends = periodic_runs.runs_in(words, 1, 2)
    assert sorted((s, e - s, p) for (s, p), e in ends.items()) == sorted(all_runs(words.tolist(), 1, 2))


def test_long_and_odd_texts(spark):
    """Also nulls, repeated rows, an empty table and a column with the name of a result.

    A no-break space is part of a word.
    """
    long = " ".join(str(i % 5000) for i in range(40_000))
    rows = [(1, None, 0), (2, "", 0), (3, " \t\n", 0), (4, "ä " * 24, 0), (4, "ä " * 24, 0), (None, "a b\u00a0c " * 12 + "A", 0), (5, long, 0)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.periodic_runs(df).collect()]
    assert got[:3] == [(1, [], ""), (2, [], ""), (3, [], "")]
    assert got[3] == got[4] == (4, [(0, 24, 1)], "ä")
    assert got[5] == (None, [(0, 24, 2)], "a b\u00a0c A")
    assert got[6] == (5, [(0, 40_000, 5000)], " ".join(map(str, range(5000))))
    assert periodic_runs.periodic_runs(df.limit(0)).count() == 0


def test_digest_names_the_run_with_most_periods(spark):
    text = " ".join(["a b"] * 12 + ["x"] + ["c d"] * 12 + ["y"] + ["e"] * 24 + ["z"] + ["f"] * 24)
    df = spark.createDataFrame([(1, text), (2, "a")], "doc_id bigint, text string")
    got = [tuple(r)[:6] for r in periodic_runs.run_digest(periodic_runs.periodic_runs(df)).collect()]
    assert got == [(1, 4, 50, 24, 1, 24_000), (2, 0, None, None, None, None)]


def test_unsupported_bounds_are_refused(spark):
    with pytest.raises(ValueError):
        periodic_runs.periodic_runs(spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), 10, 3)
