"""Ranked search compared with scoring every document, on small tables made up for these tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from eventide.llm import lexical_search, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def score_all(docs, items, k):
    """The k best documents of each item, found by scoring all."""
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=lambda r: (r[0] is None, r))


def searched(spark, docs, items, k):
    index = lexical_search.build_index(spark.createDataFrame(docs, "doc_id bigint, text string"))
    rows = lexical_search.search(index, spark.createDataFrame(items, "item_id bigint, text string"), k).collect()
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0] is None, r))


def made_up(seed, n):
    """Texts of words whose frequency falls with their number, some of them very long."""
    r = random.Random(seed)
    word = lambda: f"w{int(1.02 ** r.randrange(400))}"
    return [(i * 7 % n, " ".join(word() for _ in range(r.choice((3, 20, 200, 3000 if i % 50 == 0 else 40))))) for i in range(n)]


def test_search_equals_scoring_all_documents(spark, monkeypatch):
    docs = made_up(1, 700)
    docs += [(10_000 + i, docs[5][1]) for i in range(30)]  # equal scores are ranked by id
    docs += [(20_000, None), (20_001, ""), (20_002, " -- !"), (20_003, "ÄRGER Straße 4711 W1")]
    items = [(i, t) for i, t in made_up(2, 12)] + [(100, docs[5][1].upper()), (101, None), (102, "unknown"), (103, "w1 w1 w2 Straße ärger"), (None, "w9")]
    want = score_all(docs, items, 20)
    assert searched(spark, docs, items, 20) == want
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", 2_000)
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    monkeypatch.setattr(lexical_search, "ITEMS", 5)
    assert searched(spark, docs, items, 3) == [r for r in want if r[1] <= 3]


def test_terms_are_counted_without_listing_them():
    texts = ["two words", None, "", " -- !", "a", "b", "ÄRGER-Straße 4711,W1", "x" * 700_000, "😀 ok\x00no"]
    counts = [len(terms(t)) for t in texts]
    column = pa.array(texts)
    assert words.count_words(column, words.PUNCTUATION).tolist() == counts
    assert np.diff(words.hash_words(column, words.PUNCTUATION).first).tolist() == counts
    assert words.count_words(pa.array([None, ""], pa.string()), words.PUNCTUATION).tolist() == [0, 0]
    assert words.count_words(column.slice(4, 3), words.PUNCTUATION).tolist() == counts[4:7]


def test_blocks_without_candidates_stay_compressed():
    lists = []
    for weight, docs, impact in ((50, np.arange(990, 1000), 100), (1, np.arange(1000), 5)):
        impacts = np.full(len(docs), impact)
        data, sizes = lexical_search.packed(np.column_stack([np.diff(docs, prepend=0), impacts]).ravel())
        ends = np.cumsum(sizes)[1::2]
        last = np.r_[np.arange(9, len(docs) - 1, 10), len(docs) - 1]
        lists.append((1, lexical_search.PostingList(weight, docs[last], np.full(len(last), impact), ends[last], data)))
    best, scores = lexical_search.best_in_shard(lists, 1000, 5)
    assert best.tolist() == [990, 991, 992, 993, 994] and set(scores.tolist()) == {5005}
    assert lists[1][1].whole is None and list(lists[1][1].blocks) == [99]


def test_numbers_survive_packing():
    values = np.array([0, 1, 127, 128, 16383, 16384, 999_999, 2**31, 2**40])
    data, sizes = lexical_search.packed(values)
    assert lexical_search.unpacked(data).tolist() == values.tolist() and sizes.sum() == len(data)


def test_empty_tables_repeated_rows_and_other_columns(spark):
    assert searched(spark, [], [(1, "word")], 5) == []
    assert searched(spark, [(1, "word")], [], 5) == []
    docs = spark.createDataFrame([(1, "a b", 5, 6), (1, "a b", 5, 6), (None, "a", 5, 6), (2, "c", 5, 6), (3, "c", 5, 6), (4, "c", 5, 6)],
                                 "doc_id bigint, text string, score int, shard int")
    items = spark.createDataFrame([(1, "a", 1), (1, "a", 1)], "item_id bigint, text string, term int")
    found = lexical_search.search(lexical_search.build_index(docs), items).collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in found] == [(1, 1, 1), (1, 2, 1)]  # each row is a document of its own
