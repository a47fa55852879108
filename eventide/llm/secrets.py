"""Secret scan of texts with an inverted index of trigrams, in DataFrame functions only.

From each rule's regular expression follows which letter triples a match must contain.
The index lists, for each of these trigrams, the documents that hold it. Intersecting the
lists gives the documents that a rule has to read; a rule without mandatory trigrams
reads every document. These candidates are marked in a small table of bits, so the texts
are read where they lie and only the lists are shuffled.
"""

from __future__ import annotations

import re._constants as ops
import re._parser as regex
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.spans import SPANS, span_digest
from eventide.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret; matches whose ``group`` has fewer than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # runs of 24 or more characters: the same as all runs with the shorter ones dropped
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


SLOTS = 1 << 24  # bits that mark candidates; documents that share one are read in vain, which changes no result


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams: a match contains all trigrams of one alternative, at least.

    Empty if some match needs no trigram at all.
    """
    def extend(states, items):
        """States are (trigrams so far, literal text just before this point)."""
        for op, value in items:
            if op is ops.LITERAL:
                states = [(grams | ({(text + chr(value).lower())[-3:]} if len(text) > 1 else set()), (text + chr(value).lower())[-2:])
                          for grams, text in states]
            elif op is ops.SUBPATTERN:
                states = extend(states, value[3])
            elif op is ops.BRANCH:
                states = [s for branch in value[1] for s in extend(states, branch)]
            elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[:2] == (0, 1):
                states = states + extend(states, value[2])
            elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0] == value[1] and value[0] < 10:
                for _ in range(value[0]):
                    states = extend(states, value[2])
            elif op is not ops.AT:
                states = [(grams, "") for grams, _ in states]
            states = list(dict.fromkeys((frozenset(g), t) for g, t in states))
        return states

    found = {grams for grams, _ in extend([(frozenset(), "")], regex.parse(pattern))}
    found = {g for g in found if not any(other < g for other in found)}
    return [] if frozenset() in found else sorted(found, key=sorted)


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``trigram, doc_id`` of the given lower-case trigrams, ignoring case."""
    low = F.lower("text")
    held = F.array_compact(F.array(*[F.when(low.contains(t), F.lit(t)) for t in trigrams]))
    return docs.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame | None:
    """Per document, the kinds whose trigram query it meets: ``doc_id, kinds``. None if no rule has a query."""
    terms = [(r.kind, i, t, len(grams)) for r in rules for i, grams in enumerate(trigram_query(r.pattern)) for t in sorted(grams)]
    if not terms:
        return None
    query = docs.sparkSession.createDataFrame(terms, "kind string, alternative int, trigram string, needed int")
    postings = trigram_index(docs, sorted({t for _, _, t, _ in terms}))
    met = (postings.join(F.broadcast(query), "trigram").groupBy("doc_id", "kind", "alternative", "needed")  # a few rows a rule
           .agg(F.count_distinct("trigram").alias("n")).where("n = needed"))
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def slot() -> tuple[Column, Column]:
    """Row and place of the bit that marks a document; a null doc_id has one too."""
    number = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    return F.floor(number / 64), (number % 64).cast("int")


def marked(found: DataFrame) -> DataFrame:
    """Bits ``word, bits`` of the documents in ``found``, in SLOTS / 64 rows at most, however many there are."""
    word, place = slot()
    return (found.select(word.alias("word"), place.alias("place")).groupBy("word")
            .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("bits")))


def spans_of(rule: Rule, text: Column) -> Column:
    """Spans of the leftmost, non-overlapping matches of a rule, in code points."""
    pattern = F.lit(rule.pattern)
    found, kept = F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group))
    between = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found))  # the text before each match
    steps = F.arrays_zip(between.alias("gap"), found.alias("match"), kept.alias("part"))

    def step(state, x):
        start = state["at"] + F.length(x["0"])
        end = start + F.length(x["1"])
        span = F.struct(F.lit(rule.kind).alias("kind"), start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(x["2"]) >= rule.least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    steps = F.transform(steps, lambda x: x).cast("array<struct<`0`:string,`1`:string,`2`:string>>")
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(steps, begin, lambda s, x: step(s, x).cast(f"struct<at:bigint,spans:{SPANS}>"), lambda s: s["spans"])


def secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find secrets in every whole text.

    Reads ``doc_id, text``; returns one row per input row with ``doc_id, spans``, an array
    of ``kind, start, end`` (code points, end exclusive) by start and then in the order of
    the rules. Null and empty texts have no spans. Rows may share a doc_id or have none.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    indexed = {r.kind for r in rules if trigram_query(r.pattern)}
    found = candidates(docs, rules)
    if found is None:
        read = docs.withColumn("candidate", F.lit(False))
    else:
        word, place = slot()
        read = docs.join(F.broadcast(marked(found)), word == F.col("word"), "left")  # of limited size
        read = read.withColumn("candidate", F.coalesce(F.getbit("bits", place) == 1, F.lit(False)))
    none = F.array().cast(SPANS)
    holds = lambda r: F.col("candidate") & F.col("text").rlike(r.pattern) if r.kind in indexed else F.col("text").rlike(r.pattern)
    columns = [F.when(holds(r), spans_of(r, F.col("text"))).otherwise(none) for r in rules]
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    ranked = F.array_sort(F.transform(F.concat(*columns), lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return read.select("doc_id", F.transform(ranked, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the documents table: counts by kind, a digest of the base kinds, and all spans."""
    return span_digest(secrets(read_table(spark, tables_dir, "documents")), tuple(r.kind for r in BASE_RULES))
