"""Quality measures compared with plain counting, and cutoffs with exact binomial sums; all texts are made up."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.llm import quality_rules


def plain_measures(text):
    words = [w.decode() for w in (text or "").encode().split()]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def some_text(r):
    words = [r.choice(["a", "b", "Über", "c#", "d|", "é", " ", "𝔘x", f"w{r.randrange(30)}"]) for _ in range(r.randrange(200))]
    return "".join(w + r.choice([" ", " ", " ", "\n", "\t", "\r\n", "  ", "\v", "\n\n"]) for w in words)


def test_measures_equal_plain_counting(spark):
    r = random.Random(3)
    texts = [None, "", " \n ", "a", "a b", "a b c", "a b c a b c", "x x x x", "l\nl\nl \n\n", "a b c " * 40_000, *[some_text(r) for _ in range(150)]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {x.doc_id: (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) for x in quality_rules.text_measures(df).collect()}
    assert got == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_binomial_tail_is_exact(spark):
    cases = [(0, 100, 0.05), (3, 400, 0.02), (40, 9000, 0.01), (900, 100_000, 0.01), (9_700, 1_000_000, 0.01)]
    exact = lambda k, n, p: math.fsum(math.exp(math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1) + j * math.log(p) + (n - j) * math.log1p(-p))
                                      for j in range(k + 1))
    df = spark.createDataFrame(cases, "k bigint, n bigint, p double")
    for r in df.withColumn("tail", quality_rules.binomial_tail(F.col("k"), F.col("n"), F.col("p"))).collect():
        want = exact(r.k, r.n, r.p)
        assert want * (1 - 1e-6) <= r.tail <= want * 1.05


def judged_texts(n, seed=5):
    """Half of the second stratum has too few judged texts to prove anything."""
    r = random.Random(seed)
    docs, labels = [], []
    for i in range(n):
        bad = i % 10 == 0
        words = [f"w{r.randrange(10_000)}" + ("#" if r.random() < (0.6 if bad else 0.004) else "") for _ in range(60)]
        docs.append((i, " ".join(words), None if i % 3 else "few" if i > 60 else "none"))
        if docs[-1][2] != "few":
            labels.append((i, 0 if bad else 1))
    return docs, labels


def test_cutoffs_keep_good_texts_and_drop_bad_ones(spark):
    docs, labels = judged_texts(4000)
    found = quality_rules.quality_verdicts(spark.createDataFrame(docs, "doc_id bigint, text string, lang string"),
                                           spark.createDataFrame(labels, "doc_id bigint, quality int")).collect()
    of_null = [r for r in found if r.lang is None]
    good, bad = [r.kept for r in of_null if r.doc_id % 10], [r.kept for r in of_null if r.doc_id % 10 == 0]
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.02 * len(bad)
    assert {x for r in of_null for x in r.failed_rules} == {"symbols"}
    assert all(r.kept for r in found if r.lang is not None)  # too few judged texts to prove a limit


@pytest.mark.parametrize("n, proven", [(200, False), (5000, True)])
def test_a_limit_needs_enough_judged_texts(spark, n, proven):
    rows = spark.range(n).selectExpr("'a' AS stratum", "id % 5 > 0 AS good", "100L AS word_chars", "if(id % 5 = 0, 50L, 0L) AS n_symbols", "0L AS n_marks",
                                     "0L AS n_capitals", "0L AS n_repeat_words", "60L AS n_words", "0L AS n_dup_lines", "1L AS n_lines")
    found = [(r.stratum, r.rule, r.cutoff) for r in quality_rules.controlled_cutoffs(rows).collect()]
    assert found == ([("a", "symbols", 0)] if proven else [])


def test_odd_tables(spark):
    """Empty tables, repeated rows, null ids and columns named like results."""
    docs = spark.createDataFrame([(1, None, "a", 1, 1), (1, None, "a", 1, 1), (None, "x " * 60, None, 1, 1), (2, " ".join(map(str, range(70))), "a", 1, 1)],
                                 "doc_id bigint, text string, lang string, kept int, n_words int")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1)], "doc_id bigint, quality int")
    key = lambda r: (r[0] is None, r[0] or 0)
    got = sorted(((r.doc_id, r.n_words, r.base_failed, r.kept) for r in quality_rules.quality_verdicts(docs, labels).collect()), key=key)
    assert got == [(1, 0, True, False), (1, 0, True, False), (2, 70, False, True), (None, 60, True, False)]
    assert quality_rules.quality_verdicts(docs.limit(0), labels.limit(0)).count() == 0
    assert quality_rules.quality_verdicts(docs, labels.limit(0)).count() == 4
