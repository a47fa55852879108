"""Quality rules whose cutoffs limit, with a stated confidence, how many good texts they reject.

Each rule measures one share of a text (symbols, capitals, repeated words and so on) and
rejects texts above a cutoff. Cutoffs are chosen in every stratum, such as a language, from
documents whose quality was judged and which played no part in making the rules:

1. Judged documents are counted by stratum, rule and measured value, on a fixed scale.
2. For each possible cutoff an exact binomial test asks whether more than the allowed share
   of good texts lies above it. The allowed share is split between the rules and the chance
   of error between all rules and strata, so the limits hold for all of them together.
3. Of the cutoffs that pass, a rule takes the one that tells bad from good texts best. A rule
   without a useful cutoff rejects nothing.

Everything is done with DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.components import written
from eventide.sources.tables import read_table

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
SCALE = 1000  # measured shares are counted in steps of 1 / SCALE
TERMS = 200   # terms of a binomial tail that are added; the rest is bounded from above

# Shares of a text by rule; higher is worse.
RULES = {
    "symbols": "n_symbols / word_chars",
    "other_marks": "n_marks / word_chars",
    "capitals": "n_capitals / word_chars",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
}


@dataclass(frozen=True)
class Risk:
    """``false_rejections`` is the share of good texts of a stratum that all rules together may reject,
    ``error`` the chance that this fails anywhere; ``gain`` is the least share by which a rule must
    reject more of the bad texts than of the good ones."""

    false_rejections: float = 0.02
    error: float = 0.05
    gain: float = 0.02


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(words: Column, window: int = 3) -> Column:
    """Number of words that lie in a run of ``window`` words found twice or more (64-bit hashes are compared).

    Sorting the hashes puts equal runs side by side, so the work grows little faster than the text.
    """
    def covered(found: Column) -> Column:
        same = lambda x, i, step: F.coalesce(F.get(found, i + step)["h"] == x["h"], F.lit(False))
        places = F.transform(F.filter(found, lambda x, i: same(x, i, -1) | same(x, i, 1)), lambda x: x["i"])
        return bound(F.sort_array(places), lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - x, F.lit(window))).cast("bigint")),
            F.lit(0).cast("bigint"), lambda total, x: total + x))

    hashes = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - window), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))
    numbered = lambda hs: F.sort_array(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    count = lambda hs: F.when(F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0).cast("bigint")).otherwise(bound(numbered(hs), covered))
    return F.when(F.size(words) <= window, F.lit(0).cast("bigint")).otherwise(bound(hashes(words), count))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts over every whole text; one row per input row, with all its columns but ``text``.

    Words are parted by ASCII white space. ``n_dup_lines`` counts lines with a word that equal
    an earlier line of the text. A null text has no words.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_marks", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words"]
    text = F.coalesce("text", F.lit(""))
    words = lambda t: F.filter(F.split(t, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = lambda t: F.filter(F.split(t, "\n"), lambda line: without(line, BLANKS) != "")

    def measure(t: Column) -> Column:
        number = lambda c: c.cast("bigint")
        solid = without(t, BLANKS)
        by_word = bound(words(t), lambda w: F.struct(number(F.size(w)).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
        by_line = bound(lines(t), lambda x: F.struct(number(F.size(x)).alias("n_lines"), number(F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
        return F.struct(number(F.length(solid)).alias("word_chars"), number(F.length(t) - F.length(without(t, SYMBOLS))).alias("n_symbols"),
                        number(F.regexp_count(t, F.lit(r"[!?~^=_\\/+@{}\[\]]"))).alias("n_marks"),
                        number(F.regexp_count(t, F.lit(r"\p{Lu}"))).alias("n_capitals"), by_word.alias("words"), by_line.alias("lines"))

    kept = [c for c in docs.columns if c not in ("text", "_m", *names)]
    measured = docs.withColumn("_m", bound(text, measure)).select(*kept, "_m")
    place = {"n_words": "words.", "n_repeat_words": "words.", "n_lines": "lines.", "n_dup_lines": "lines."}
    return measured.select(*kept, *[F.col(f"_m.{place.get(n, '')}{n}").alias(n) for n in names])


def log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for x >= 1, by Stirling's series ten steps higher."""
    y, steps = x + 10, x
    for i in range(1, 10):
        steps = steps * (x + i)
    return (y - 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y * y * y) - F.log(steps)


def binomial_tail(k: Column, n: Column, p: Column) -> Column:
    """Chance of at most k successes in n trials of chance p, for k below n * p; never too low.

    Terms are added from the largest down. What is left after ``TERMS`` terms is less than
    a geometric series, which is added.
    """
    k, n = k.cast("double"), n.cast("double")
    first = F.exp(log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1) + k * F.log(p) + (n - k) * F.log(1 - p))
    ratio = lambda j: j * (1 - p) / ((n - j + 1) * p)  # of the chance of j - 1 to that of j
    start = F.struct(first.alias("total"), first.alias("term"))
    step = lambda s, i: bound(s["term"] * ratio(F.greatest(k - i, F.lit(0.0))), lambda t: F.struct((s["total"] + t).alias("total"), t.alias("term")))
    rest = ratio(F.greatest(k - TERMS, F.lit(0.0)))
    return F.aggregate(F.sequence(F.lit(0), F.lit(TERMS - 1)), start, step, lambda s: s["total"] + s["term"] * rest / (1 - rest))


def rule_values() -> Column:
    """Array of ``rule, value`` with the measured share of each rule in steps of the scale."""
    value = lambda share: F.coalesce(F.floor(SCALE * F.expr(share.replace("/ ", "/ nullif(") + ", 0)")), F.lit(0)).cast("int")
    return F.array(*[F.struct(F.lit(rule).alias("rule"), F.least(value(share), F.lit(SCALE)).alias("value")) for rule, share in RULES.items()])


def controlled_cutoffs(judged: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """The cutoff of every useful rule in every stratum: ``stratum, rule, cutoff``.

    Reads ``stratum``, ``good`` (boolean) and the measures of judged documents, all of which
    count. A stratum may be null. Texts with a measured value above the cutoff are to be rejected.
    """
    counted = judged.where("good is not null").select("stratum", "good", F.explode(rule_values()).alias("r"))
    counted = written(counted.groupBy("stratum", "r.rule", "r.value").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")), "quality-counts")
    strata = counted.select("stratum").distinct().count()
    whole = Window.partitionBy("stratum", "rule")  # at most SCALE + 1 rows
    above = whole.orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    c = counted.select("stratum", "rule", "value", *[F.coalesce(F.sum(x).over(above), F.lit(0)).alias(f"{x}_above") for x in ("good", "bad")],
                       *[F.sum(x).over(whole).alias(f"all_{x}") for x in ("good", "bad")])
    share = F.lit(risk.false_rejections / len(RULES))
    c = c.where((F.col("all_bad") > 0) & (F.col("good_above") < share * F.col("all_good")))
    c = c.where(binomial_tail(F.col("good_above"), F.col("all_good"), share) <= risk.error / (len(RULES) * max(strata, 1)))
    c = c.withColumn("gain", F.col("bad_above") / F.col("all_bad") - F.col("good_above") / F.col("all_good")).where(F.col("gain") >= risk.gain)
    return c.groupBy("stratum", "rule").agg(F.max_by("value", F.struct("gain", "value")).alias("cutoff"))


def quality_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: Risk = Risk()) -> DataFrame:
    """Measure every whole text and tell whether it is kept.

    Reads ``doc_id, text`` and the column named by ``stratum`` of ``docs``, and ``doc_id,
    quality`` (1 for good, 0 for bad) of ``labels``. Returns one row per input row with
    ``doc_id``, the stratum, all measures, ``base_failed`` (fewer than 50 words, or over half
    of them repeated), ``failed_rules`` and ``kept``. Cutoffs come from judged texts that do
    not fail the base rule; where too few were judged to prove a limit, a rule rejects
    nothing. Null and empty texts fail the base rule. Rows without a doc_id are never judged.
    """
    measured = text_measures(docs.select("doc_id", F.col(stratum).alias("stratum"), "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = written(measured.withColumn("base_failed", failed), "quality-measures")
    good = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    cutoffs = controlled_cutoffs(measured.where("not base_failed").join(good, "doc_id"), risk)
    cutoffs = written(cutoffs.groupBy(F.col("stratum").alias("_s")).agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")),
                      "quality-cutoffs")
    broken = F.filter(rule_values(), lambda r: r["value"] > F.coalesce(F.try_element_at("cutoffs", r["rule"]), F.lit(SCALE)))
    joined = measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("_s")), "left")
    joined = joined.withColumn("failed_rules", F.transform(broken, lambda r: r["rule"]))
    return (joined.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("_s", "cutoffs")
            .withColumnRenamed("stratum", stratum))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdicts for the documents table, with cutoffs for each language from the labels table."""
    found = quality_verdicts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")
