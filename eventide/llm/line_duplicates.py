"""Removal of repeated lines across documents, in DataFrame functions only.

A line repeats another when both have the same words, ignoring case, or, for lines of at
least five words, when few words were replaced, added or removed: one word in ten of the
longer line, and one in lines under twenty words. The earliest line, by doc_id and line
number, stays.

``k`` changed words leave all but ``k`` of a line's words in the other line. Ordered from rare to
frequent, the first word that both lines have is thus among the first ``k + 1`` of each, and
every line has these few words as keys. Lines under ten words have their deletion
neighbourhood as keys: the line without one word, for every word.

Long lines have many rare words and may differ in many, so one in common says little. Their
keys are pairs of words that follow each other in that order. At most ``2 * k`` words are in
one line only, so of the first ``2 * k + 2`` common words two are neighbours in both lines,
among the first ``3 * k + 2`` of each.

Of the lines with a common key, only those with about the same number of words and nearly the
same word bits, a signature in which a changed word changes two bits at most, are compared
word by word, first with the earliest line of each key. Most copies match that one, so the
pairs within a large group of copies are not built. Long lines, in which many words may
change, have more such bits; without them, unrelated ones would often pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import written
from eventide.sources.tables import read_table

LEAST_WORDS = 5  # shorter lines repeat only exactly
WORDS_PER_EDIT = 10
FREQUENCIES = 1 << 18  # words are counted in so many groups, chosen by hash
LONG = 128  # words of a line from which its keys are pairs of words
BLANKS = "\t\r\f\x0B"


def _words(line: Column, blanks: str = BLANKS) -> Column:
    line = F.lower(line)
    for blank in blanks:  # a split at one plain character needs no regular expression
        line = F.replace(line, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")


def _edits_allowed(n: Column) -> Column:
    """How many words may differ when the longer line has n words."""
    return F.greatest(F.lit(1), F.floor(n / WORDS_PER_EDIT).cast("int"))


def _frequencies(docs: DataFrame) -> bytes:
    """A byte for every group of words, which rises with the logarithm of their number in all texts."""
    words = docs.select(F.explode(_words(F.col("text"), BLANKS + "\n")).alias("word"))
    counted = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(FREQUENCIES)).cast("int").alias("place")).count().toArrow()
    table = np.zeros(FREQUENCIES, np.uint8)
    table[counted["place"].to_numpy()] = np.minimum(127, 3 * np.log2(counted["count"].to_numpy() + 1))
    return table.tobytes()


def _ordered(hashes: Column, frequencies: bytes) -> Column:
    """The words of a line from rare to frequent."""
    frequency = lambda h: F.ascii(F.substring(F.lit(frequencies), h.bitwiseAND(FREQUENCIES - 1).cast("int") + 1, 1).cast("string"))
    return F.sort_array(F.transform(hashes, lambda h: F.shiftleft(frequency(h).cast("bigint"), 56).bitwiseOR(F.shiftrightunsigned(h, 8))))


def _keys(hashes: Column, ordered: Column) -> Column:
    """Keys of which two lines within the allowed edits have at least one in common."""
    n = F.size(hashes)
    edits = F.greatest(F.lit(1), F.floor(n / (WORDS_PER_EDIT - 1)).cast("int"))  # as many as a longer line may allow
    rarest = F.transform(F.array_distinct(F.slice(ordered, 1, edits + 1)), lambda h: F.hash(h))
    pairs = F.array_distinct(F.zip_with(F.slice(ordered, 1, 3 * edits + 1), F.slice(ordered, 2, 3 * edits + 1), lambda h, following: F.hash(h, following)))
    without = F.transform(F.sequence(F.lit(0), n), lambda i: F.hash(F.lit("short"), F.filter(hashes, lambda _, j: j != i)))
    both = n - _edits_allowed(n) < LONG  # a line within the allowed edits may be shorter than LONG
    return (F.when((n >= LONG) & both, F.concat(rarest, pairs)).when(n >= LONG, pairs).when(n >= WORDS_PER_EDIT, rarest)
            .when(n == WORDS_PER_EDIT - 1, F.concat(rarest, F.array_distinct(without))).when(n >= LEAST_WORDS, F.array_distinct(without)))


def _bits(hashes: Column, shift: int) -> Column:
    """64 bits, each telling whether an odd number of words belongs to it."""
    bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.shiftright(h, shift) if shift else h).bitwiseAND(63).cast("int"))
    return F.aggregate(hashes, F.lit(0).cast("bigint"), lambda bits, h: bits.bitwiseXOR(bit(h)))


def _wide_bits(hashes: Column) -> Column:
    """The same with 256 bits, as four numbers, for long lines only."""
    part = lambda i: F.filter(hashes, lambda h: F.shiftright(h, 12).bitwiseAND(3) == i)
    return F.when(F.size(hashes) >= LONG, F.array(*[_bits(part(i), 0) for i in range(4)]))


def _similar(a: str, b: str) -> Column:
    """Whether lines with the columns ``n_words, bits, more_bits, wide_bits`` of a and b can be within the allowed edits."""
    of = lambda name: (F.col(f"{a}.{name}"), F.col(f"{b}.{name}"))
    allowed = _edits_allowed(F.greatest(*of("n_words")))
    changed = [F.bit_count(x.bitwiseXOR(y)) for x, y in (of("bits"), of("more_bits"))]
    x, y = of("n_words")
    wide = sum((F.bit_count(F.get(of("wide_bits")[0], F.lit(i)).bitwiseXOR(F.get(of("wide_bits")[1], F.lit(i)))) for i in range(4)), F.lit(0))
    return ((F.abs(x - y) <= allowed) & (changed[0] <= 2 * allowed) & (changed[1] <= 2 * allowed)
            & F.coalesce(wide <= 2 * allowed, F.lit(True)))  # null if either line is not long


def _coded(words: Column, seed: int) -> Column:
    """A string with one character for each word, chosen by hash, so string distances count words."""
    point = lambda w: F.hex(F.pmod(F.xxhash64(F.lit(seed), w), F.lit(0xF0000)) + 0x10000)  # always five digits
    return F.decode(F.unhex(F.concat(F.lit("000"), F.array_join(F.transform(words, point), "000"))), "UTF-32")


def _near(pairs: DataFrame, coded: DataFrame) -> DataFrame:
    """The pairs ``at, kept`` within the allowed edits, as ``at, near`` with the earliest kept line and its edits.

    Two words may have the same character in one coding, but hardly in both.
    """
    both = pairs.join(coded, "at").join(coded.select(F.col("at").alias("kept"), *[F.col(c).alias(f"kept_{c}") for c in ("n", "one", "two")]), "kept")
    allowed = _edits_allowed(F.greatest("n", "kept_n"))
    edits = [F.call_function("levenshtein", F.col(c), F.col(f"kept_{c}"), allowed) for c in ("one", "two")]  # -1 above the limit
    near = F.when(F.array_min("edits") >= 0, F.struct("kept", F.array_max("edits").alias("edits")))
    return both.select("at", "kept", F.array(*edits).alias("edits")).groupBy("at").agg(F.min(near).alias("near")).where("near is not null")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line that repeats an earlier one: ``doc_id, line_no, kept_doc_id, kept_line_no, edits``.

    Reads ``doc_id, text``. Lines end with a line feed and are numbered from 0. ``edits`` is
    the number of changed words, 0 for the same words; the kept columns name the earliest such
    line, which may itself repeat a still earlier one. Blank lines and null texts
    give no rows. ``doc_id`` must identify a row; rows without one are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    frequencies = _frequencies(docs)
    split = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    hashed = (split.where(F.col("line").rlike("[^ \\t\\r\\f\\x0B]")).select("doc_id", "line_no", _words(F.col("line")).alias("words"))
              .select("doc_id", "line_no", F.xxhash64("words").alias("h1"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
              .select("*", _ordered(F.col("hashes"), frequencies).alias("ordered")))
    signature = ["n_words", "bits", "more_bits", "wide_bits"]
    lines = written(
        hashed.select("doc_id", "line_no", "h1", F.xxhash64(F.lit(1), "hashes").alias("h2"), F.size("hashes").alias("n_words"),
                      _bits(F.col("hashes"), 0).alias("bits"), _bits(F.col("hashes"), 6).alias("more_bits"),
                      _wide_bits(F.col("hashes")).alias("wide_bits"), _keys(F.col("hashes"), F.col("ordered")).alias("keys")),
        "lines")
    place = F.struct("doc_id", "line_no")
    distinct = written(lines.groupBy("h1", "h2").agg(F.min(place).alias("at"), F.count("*").alias("n"), *[F.first(c).alias(c) for c in (*signature, "keys")]), "distinct-lines")

    keyed = distinct.where("keys is not null").select(F.explode("keys").alias("key"), "at.doc_id", "at.line_no", *signature)
    other = (F.col("a.doc_id") != F.col("b.doc_id")) | (F.col("a.line_no") != F.col("b.line_no"))
    held = written(keyed.alias("a").join(keyed.alias("b"), (F.col("a.key") == F.col("b.key")) & other & _similar("a", "b"), "left_semi")
                   .select("key", place.alias("at"), *signature), "shared-keys")
    close = held.select("at").distinct().groupBy("at.doc_id").agg(F.collect_list("at.line_no").alias("close"))
    # the lines of one document that need a closer look, with their words
    looked = docs.join(close, "doc_id").select("doc_id", F.split("text", "\n").alias("all"), F.explode("close").alias("line_no"))
    looked = looked.select(place.alias("at"), _words(F.get("all", F.col("line_no"))).alias("words"))
    coded = written(looked.select("at", F.size("words").alias("n"), _coded(F.col("words"), 1).alias("one"), _coded(F.col("words"), 2).alias("two")), "close-lines")

    earliest = held.groupBy("key").agg(F.min(F.struct("at", *signature)).alias("b"))
    firsts = written(held.alias("a").join(earliest, "key").where("b.at < a.at")
                     .select("a.at", F.col("b.at").alias("kept"), _similar("a", "b").alias("similar")).distinct(), "first-pairs")
    found = written(_near(firsts.where("similar").drop("similar"), coded), "first-matches")
    # Only lines that share a key with a line before their match, or have none, can have an earlier one.
    open_lines = (firsts.groupBy("at").agg(F.min("kept").alias("lowest")).join(found, "at", "left")
                  .where("near is null or lowest < near.kept").select("at", F.coalesce("near.kept", "at").alias("before")))
    later = held.join(open_lines, "at")
    rest = (later.alias("a").join(held.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("b.at") < F.col("a.before")) & _similar("a", "b"))
            .select("a.at", F.col("b.at").alias("kept")).distinct().join(firsts, ["at", "kept"], "left_anti"))
    near = written(found.unionByName(_near(rest, coded)).groupBy("at").agg(F.min("near").alias("near")), "matches")

    repeated = distinct.join(near, "at", "left").where("n > 1 or near is not null").select("h1", "h2", "at", "near")
    first = F.struct(F.col("at").alias("kept"), F.lit(0).alias("edits"))
    kept = F.when(place == F.col("at"), F.col("near")).otherwise(F.coalesce("near", first))
    return (lines.join(repeated, ["h1", "h2"]).select("doc_id", "line_no", kept.alias("found")).where("found is not null")
            .select("doc_id", "line_no", F.col("found.kept.doc_id").alias("kept_doc_id"), F.col("found.kept.line_no").alias("kept_line_no"), "found.edits"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without the lines that repeat an earlier one; all columns stay.

    A document keeps its row even if no line is left. ``n_chars``, where there is such a
    column, is counted anew. Texts without repeated lines are unchanged.
    """
    dropped = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias("_dropped"))
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_dropped"))
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    cleaned = docs.join(dropped, "doc_id", "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("_dropped").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("bigint")))
    return cleaned.select(docs.columns)


def document_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repeated lines of the documents table."""
    return repeated_lines(read_table(spark, tables_dir, "documents"))
