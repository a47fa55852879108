"""Corpus operators on small tables made up for these tests, with nulls, blanks, repeats and clashing columns."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import decontamination, language, line_duplicates, near_duplicates, packing, personal_data, secrets, token_counts, toxicity, vectors
from eventide.llm.words import slices

WORDS = [a + b + c for a in ("ba", "ro", "ti", "mu", "se", "lo") for b in ("n", "k", "st", "r") for c in ("a", "e", "ig", "ou", "um")]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts; the odd columns share names with those that operators add."""
    base = prose(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    texts = [base, base, near, prose(2, 120), None, "", "   ", "word", prose(3, 60) + " " + prose(9, 30) + " " + prose(4, 40), prose(5, 4000)]
    rows = [(i, t, "en" if i % 3 else None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, component_id bigint")


def test_linked_documents_share_the_smallest_id(docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.link_documents(docs, words=3, percent=90).collect()}
    assert [found[i][1] for i in range(10)] == [0, 0, 0, *range(3, 10)]
    assert [found[i][0] for i in (4, 5, 6, 7)] == [0, 0, 0, 1]
    assert sorted(r.doc_id for r in near_duplicates.keep_one_per_group(docs).collect()) == [0, *range(3, 10)]
    assert near_duplicates.link_documents(docs.limit(0)).count() == 0


def test_similarity_join_equals_all_pairs(spark):
    r = random.Random(7)
    texts = []
    for i in range(60):
        words = prose(i % 12, 40 + i % 5).split()
        for _ in range(r.randrange(4)):
            words[r.randrange(len(words))] = r.choice(WORDS)
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 3]) for i in range(len(t.split()) - 2)} for t in texts]
    group = list(range(60))
    for a in range(60):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 70 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.link_documents(df, 3, 70).collect()} == dict(enumerate(group))


def test_lines_with_one_changed_word_repeat(spark):
    line = prose(11, 12)
    words = line.split()
    edits = [line.upper(), " ".join(["new", *words[1:]]), " ".join(words[:-1]), " ".join([*words[:5], "new", *words[5:]]), " ".join(["new", "new", *words[2:]])]
    df = spark.createDataFrame([(0, f"short one\n{line}\n\n"), (1, "\n".join(edits)), (2, "short one\nshort two"), (3, None)], "doc_id bigint, text string")
    found = {(r.doc_id, r.line_no): (r.kept_doc_id, r.kept_line_no, r.edits) for r in line_duplicates.repeated_lines(df).collect()}
    assert {k: v for k, v in found.items() if k != (1, 4)} == {(1, 0): (0, 1, 0), (1, 1): (0, 1, 1), (1, 2): (0, 1, 1), (1, 3): (0, 1, 1), (2, 0): (0, 0, 0)}
    assert found[1, 4] == (1, 1, 1)  # one word from the line above, two from the first
    kept = {r.doc_id: r.text for r in line_duplicates.drop_repeated_lines(df).collect()}
    assert kept == {0: f"short one\n{line}\n\n", 1: "", 2: "short two", 3: None}


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_repeated_lines_equal_all_pairs(spark):
    r = random.Random(5)
    lines = []
    for i in range(240):  # invented lines of 4 to 63 words, each in four versions with up to a tenth of the words changed, or a few more
        words = prose(100 + i // 4, 4 + i // 4).split()
        for _ in range(r.randrange(len(words) // 10 + 3) if i % 4 else 0):
            at = r.randrange(len(words))
            words[at:at + r.randrange(2)] = r.choice([[], ["new"], [r.choice(WORDS)]])
        lines.append(words)
    expected = {}
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            longest = max(len(a), len(b))
            edits = word_edits(a, b) if abs(len(a) - len(b)) <= longest // 10 + 1 else longest
            if a == b or min(len(a), len(b)) >= 5 and edits <= max(1, longest // 10):
                expected[i] = (j, edits)
                break
    df = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(lines)], "doc_id bigint, text string")
    assert {x.doc_id: (x.kept_doc_id, x.edits) for x in line_duplicates.repeated_lines(df).collect()} == expected
    assert {edits for _, edits in expected.values()} >= {0, 1, 2, 3, 4, 5}
    assert any(edits == 1 and len(lines[i]) < 8 for i, (_, edits) in expected.items())


def test_long_repeated_lines_equal_all_pairs(spark):
    r = random.Random(6)
    lines = []
    for i in range(60):  # invented lines of 115 to 172 words, each in three versions with about a tenth of the words removed, added or replaced
        words = prose(300 + i // 3, 115 + 3 * (i // 3)).split()
        for _ in range(len(words) // 10 + r.randrange(-2, 2) if i % 3 else 0):
            at = r.randrange(len(words))
            words[at:at + (i % 3 > 1 or r.randrange(2))] = [] if i % 3 > 1 else [r.choice(WORDS)]
        lines.append(words)
    expected = {}
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            longest = max(len(a), len(b))
            if abs(len(a) - len(b)) <= longest // 10 and (edits := word_edits(a, b)) <= longest // 10:
                expected[i] = (j, edits)
                break
    df = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(lines)], "doc_id bigint, text string")
    assert {x.doc_id: (x.kept_doc_id, x.edits) for x in line_duplicates.repeated_lines(df).collect()} == expected
    assert any(len(lines[i]) < 128 <= len(lines[j]) or len(lines[j]) < 128 <= len(lines[i]) for i, (j, _) in expected.items())
    assert max(edits for _, edits in expected.values()) > 12


def test_long_lines_with_one_rare_word_in_common_are_not_compared(spark, monkeypatch):
    rows = {}

    def counted(df, name, write=line_duplicates.written):
        table = write(df, name)
        rows[name] = table.count()
        return table

    monkeypatch.setattr(line_duplicates, "written", counted)
    lines = [" ".join([f"rare{i // 2}", *(f"a{i}w{j % 100}" for j in range(400))]) for i in range(60)]  # invented words
    df = spark.createDataFrame(list(enumerate([*lines, lines[7] + " more"])), "doc_id bigint, text string")
    assert [(r.doc_id, r.kept_doc_id, r.edits) for r in line_duplicates.repeated_lines(df).collect()] == [(60, 7, 1)]
    assert rows["close-lines"] == 2


def test_texts_are_read_in_small_slices():
    texts = pa.array(["word " * 1000] * 1000)
    parts = list(slices(texts))
    assert [start for start, _ in parts[1:]] == [end for _, end in parts[:-1]] and parts[-1][1] == 1000
    assert max(end - start for start, end in parts) <= 100


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("word "), 1000).alias("text"))
    found = [r["size"] for r in texts.mapInArrow(sizes, "size bigint").collect()]
    assert sum(found) > 20_000_000 and max(found) < 3_000_000


def test_lines_with_only_a_stock_phrase_in_common_are_not_compared(spark, monkeypatch):
    rows = {}

    def counted(df, name, write=line_duplicates.written):
        table = write(df, name)
        rows[name] = table.count()
        return table

    monkeypatch.setattr(line_duplicates, "written", counted)
    phrase = "all of this is for the time being"
    lines = [" ".join([*(f"a{i}w{j}" for j in range(5)), phrase, *(f"b{i}w{j}" for j in range(5))]) for i in range(200)]  # invented words
    df = spark.createDataFrame(list(enumerate([*lines, lines[7] + " more"])), "doc_id bigint, text string")
    assert [(r.doc_id, r.kept_doc_id, r.edits) for r in line_duplicates.repeated_lines(df).collect()] == [(200, 7, 1)]
    assert rows["close-lines"] == 2


def test_benchmark_items_are_found_whole_and_slightly_changed(spark, docs):
    items = spark.createDataFrame([(7, prose(9, 30)), (8, prose(77, 30)), (9, None), (10, "")], "item_id bigint, text string")
    assert [(r.doc_id, r.item_id, r.start_word, r.similarity) for r in decontamination.leaked_items(docs, items).collect()] == [(8, 7, 60, 1.0)]
    changed = docs.selectExpr("doc_id", "concat(text, ' tail') as text").union(spark.createDataFrame([(50, "x y " + prose(9, 30)[:-6] + " other end")], "doc_id bigint, text string"))
    assert sorted(r.doc_id for r in decontamination.leaked_items(changed, items).collect()) == [8, 50]
    assert decontamination.leaked_items(docs, items.limit(0)).count() == 0


def test_personal_data_and_secrets_equal_plain_search():
    # addresses, numbers and keys are made up
    text = "mail a.b@c.example.org, a@b@c.de +1 (555) 010-9999 at 10.0.0.256 or 10.0.0.25.3 card 4111 1111 1111 1111, see https://x.example/a?b. account no 12345678"
    found = personal_data.find_spans(text)
    assert [(k, text[a:b]) for k, a, b in found] == [
        ("email", "a.b@c.example.org"), ("email", "b@c.de"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.25"),
        ("card", "4111 1111 1111 1111"), ("link", "https://x.example/a?b"), ("account", "12345678")]


def test_secrets_are_found_with_their_places(spark):
    # all values are made up
    texts = ["é password = 'abcdef1' token:abc", "secret=token: abcdefgh", "AKIA" + "A1" * 8 + " AKIA12", "0123456789abcdef" * 2, None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.secrets(df).collect()}
    assert found == {0: [("assign", 2, 21)], 1: [], 2: [("access", 0, 20)], 3: [("hex", 0, 32)], 4: [], 5: []}
    assert secrets.trigram_query("[0-9a-f]{24,}") == []
    assert frozenset({"sec", "ecr", "cre", "ret"}) in secrets.trigram_query(secrets.BASE_RULES[0].pattern)


def test_secret_scan_leaves_texts_in_place(spark, monkeypatch):
    # all values are made up; ids repeat or are missing
    rows = [(None, "secret=abcdefgh"), (None, "nothing"), (1, "token: abcdef1"), (1, "AKIA" + "A1" * 8), (2, "password, secret"), (3, None), (1, "token: abcdef1")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    want = sorted([(None, "assign", 15), (None, None, None), (1, "assign", 14), (1, "assign", 14), (1, "access", 20), (2, None, None), (3, None, None)], key=str)
    for slots in (secrets.SLOTS, 1):  # with a single bit, every document counts as a candidate
        monkeypatch.setattr(secrets, "SLOTS", slots)
        found = secrets.secrets(df)
        assert sorted(((r.doc_id, r.spans[0].kind, r.spans[0].end) if r.spans else (r.doc_id, None, None) for r in found.collect()), key=str) == want
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_packing_places_every_token_once(spark, docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, size = Tokenizer.from_file(path), 64
    odd = docs.select("doc_id", "text").union(spark.createDataFrame([(20, "a  <|endoftext|>\n\n b\t"), (21, "don't 12é")], "doc_id bigint, text string"))
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    pieces = packing.assign_sequences(packing.written(packing.token_pieces(odd, path, size), "pieces"), size).collect()
    for doc, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.piece)
        assert [i for p in own for i in p.ids] == [*whole.encode(text, add_special_tokens=False).ids, 2]
    taken = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    for (s, at, n), (s2, at2, _) in zip(taken, taken[1:]):
        assert at2 == (at + n if s == s2 else 0) and at + n <= size


def test_token_counts_use_the_cache(spark, docs, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    cache = str(tmp_path / "counts")
    for _ in range(2):
        found = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, path, cache, by_word=True).collect()}
        assert found == {r.doc_id: len(whole.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()}
        assert spark.read.parquet(cache).count() == 8  # one for each distinct content


def test_severity_rises_with_the_grade(spark):
    marks = ["mild", "harsh", "vile"]  # invented grades: each has a word of its own
    rows = [(i, prose(i, 30) + (" " + marks[i % 4 - 1] if i % 4 else "")) for i in range(800)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 4) for i in range(400)], "doc_id bigint, grade int")
    found = toxicity.severity(df, toxicity.train_severity(df, labels, "grade")).where("doc_id >= 400").toPandas()
    assert (found.grade == found.doc_id % 4).mean() > 0.95


def test_languages_are_told_apart(spark):
    make = lambda lang, i: re.sub("[aeiou]", lambda m: {"xx": m[0], "yy": "öüäßy"["aeiou".index(m[0])]}[lang], prose(i, 40))
    rows = [(i, make(("xx", "yy")[i % 2], i), ("xx", "yy")[i % 2]) for i in range(200)] + [(900, None, "xx"), (901, "12 !?", None), (902, "😀🎉 12 👍🏽!", None), (903, "🚀" * 50, None)]
    found = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert all(found[i].lang_pred == lang and not found[i].rejected for i, _, lang in rows[:200])
    assert all(found[i].lang_pred == "und" and found[i].rejected for i in (900, 901, 902, 903))
    assert language.letters()[ord("𐐀")] == language.letters()[ord("𐐨")] > 0  # letters of any plane count


def test_foreign_text_is_rejected_despite_junk_among_the_learning_texts(spark):
    junk = "token = " + "".join(random.Random(1).choice("bcdfghjkqvwxz") for _ in range(60))  # made up for this test, no real key
    learnt = [(i, prose(i, 40), "xx") for i in range(400)] + [(400, junk, "xx")] + [(500 + i, prose(500 + i, 3), "yy") for i in range(3)]
    models = language.train_languages(spark.createDataFrame(learnt, "doc_id bigint, text string, lang string"))
    assert np.isfinite(models.limits).all()  # also for a language with short texts only
    foreign = ["Все люди рождаются свободными и равными в своём достоинстве и правах", "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι",
               "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności"]
    clean = [prose(1000 + i, 10 + i) for i in range(100)]
    found = language.languages(spark.createDataFrame(list(enumerate(foreign + clean)), "doc_id bigint, text string"), models).collect()
    assert sorted(r.doc_id for r in found if r.rejected) == [0, 1, 2]


def test_vector_links_equal_all_pairs(spark):
    r = np.random.default_rng(3)
    centres = r.normal(size=(40, 16))
    x = np.concatenate([centres[r.integers(0, 40, 600)] + r.normal(size=(600, 16)) * 0.15, np.repeat(centres[:1], 50, 0)])
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(x)] + [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, x[0].tolist(), None)]
    found = vectors.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).toPandas().set_index("vec_id")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(650)[:, None] % 2 == np.arange(650) % 2) & ~np.eye(650, dtype=bool)
    assert found.n_links[np.arange(650)].sum() >= 0.98 * linked.sum() and (found.n_links[np.arange(650)].to_numpy() <= linked.sum(1)).all()
    assert all(found.n_links[i] == 0 and found.component_id[i] == i for i in (900, 901, 902, 903))


def test_unrelated_long_lines_are_told_apart_by_their_bits(spark):
    """Made-up lines of 300 words: one has 30 words changed, the other shares none."""
    from eventide.llm.line_duplicates import _bits, _similar, _wide_bits
    texts = [" ".join(f"a{i}" for i in range(300)), " ".join(f"{'a' if i >= 30 else 'c'}{i}" for i in range(300)), " ".join(f"b{i}" for i in range(300))]
    h = F.transform(F.split("text", " "), lambda w: F.xxhash64(w))
    lines = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select(
        "id", F.size(h).alias("n_words"), _bits(h, 0).alias("bits"), _bits(h, 6).alias("more_bits"), _wide_bits(h).alias("wide_bits"))
    found = lines.alias("a").join(lines.alias("b"), (F.col("a.id") < F.col("b.id")) & _similar("a", "b")).select("a.id", "b.id").collect()
    assert [tuple(r) for r in found] == [(0, 1)]
