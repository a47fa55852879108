"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of four characters, estimated from all
learning texts. Words are read one by one, with a border before and after. The models
share sorted arrays of n-gram keys with one column of log probabilities for each language.
A text gets the language with the lowest cross-entropy per character.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import written
from eventide.llm.words import slices
from eventide.sources.tables import read_table

ORDER = 4
DISCOUNT = 0.75
LEAST_SHARE = 1e-6   # n-grams rarer than this in a language are left out, so a model has at most a million
LEAST_CHARS = 20     # shorter texts are not rejected for their cross-entropy
USUAL = 0.99         # share of a language's learning texts that counts as usual; the rest may be junk
MARGIN = 0.9         # nats a character above the usual texts; clean texts not learned from lie within 0.8, almost all in other languages above 0.9
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every character, a code of 16 bits for its lower-case letter, or 0 for what is no letter.

    Letters above the basic plane share the codes from 0xD800 to 0xF8FF, which no letter has.
    """
    def code(c):
        letter = ord(chr(c).lower()[0]) if chr(c).isalpha() else 0
        return letter if letter < 65_536 else 0xD800 + letter % 0x2100

    return np.array([code(c) for c in range(0x110000)], np.uint64)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all n-grams of the texts, 16 bits a character, and where each text's begin.

    A key has the letter, or 0 for the end of a word, in its lowest bits and the letters
    before it in the same word above.
    """
    own = [t or "" for t in texts.to_pylist()]
    first = np.concatenate([[0], np.cumsum([len(t) + 1 for t in own])])
    codes = np.frombuffer("\n".join([*own, ""]).encode("utf-32-le", "replace"), np.uint32)
    chars = letters()[codes]
    later = lambda x: np.concatenate([np.zeros(1, np.uint64), x[:-1]])
    before = later(chars)
    inside = before > 0
    keys = chars | before << np.uint64(16)
    for i in range(2, ORDER):
        before = later(before) * inside
        keys |= before << np.uint64(16 * i)
    real = keys > 0
    counted = np.concatenate([[0], np.cumsum(real)])
    return keys[real], counted[first]


@dataclass
class LanguageModels:
    """``tables[n - 1]`` has the sorted keys of n characters and their log probabilities by language."""

    languages: list[str]
    tables: list[tuple[np.ndarray, np.ndarray]]
    unseen: float
    limits: np.ndarray | None = None

    def cross_entropy(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Nats a character of each text in each language, and the number of characters."""
        keys, first = ngrams(texts)
        values = self.log_probabilities(keys)
        sums = np.zeros((len(keys) + 1, len(self.languages)))
        np.cumsum(values, axis=0, out=sums[1:])
        number = np.diff(first)
        return -(sums[first[1:]] - sums[first[:-1]]) / np.maximum(number, 1)[:, None], number

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        """From the longest n-gram that any language knows."""
        values = np.full((len(keys), len(self.languages)), self.unseen, np.float32)
        left = np.arange(len(keys))
        for n in range(ORDER, 0, -1):
            known, table = self.tables[n - 1]
            if not len(left) or not len(known):
                continue
            own = keys[left] & np.uint64(2 ** (16 * n) - 1)
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            found = known[at] == own
            values[left[found]] = table[at[found]]
            left = left[~found]
        return values

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, confidence and rejection of each text."""
        entropy, number = self.cross_entropy(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        best = entropy.argmin(1)
        lowest = entropy.min(1)
        odds = np.exp(-(entropy - lowest[:, None]) * np.minimum(number, 100)[:, None]).sum(1)
        empty = np.array([n == 0 for n in number], bool)
        rejected = empty | (self.limits is not None and (number >= LEAST_CHARS) & (lowest > self.limits[best]))
        names = [UNKNOWN if e else self.languages[b] for b, e in zip(best, empty)]
        return names, np.where(empty, 0.0, 1 / odds), rejected


def kneser_ney(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Models from the n-gram counts of each language (keys and counts)."""
    languages = sorted(counts)
    low = lambda keys, n: keys & np.uint64(2 ** (16 * n) - 1)
    own = {lang: {ORDER: counts[lang]} for lang in languages}
    for lang in languages:
        for n in range(ORDER - 1, 0, -1):  # shorter n-grams count the distinct characters before them
            own[lang][n] = np.unique(low(own[lang][n + 1][0], n), return_counts=True)
    alphabet = max(len(np.unique(np.concatenate([own[lang][1][0] for lang in languages] or [np.empty(0, np.uint64)]))), 1)
    uniform = 1 / (alphabet + 1)
    tables, shorter = [], (np.empty(0, np.uint64), None)
    for n in range(1, ORDER + 1):
        keys = np.unique(np.concatenate([own[lang][n][0] for lang in languages] or [np.empty(0, np.uint64)]))
        chance = np.empty((len(keys), len(languages)))
        for j, lang in enumerate(languages):
            base = np.full(len(keys), uniform) if n == 1 else shorter[1][np.searchsorted(shorter[0], low(keys, n - 1)), j]
            seen, number = own[lang][n]
            contexts, where, kinds = np.unique(seen >> np.uint64(16), return_inverse=True, return_counts=True)
            total = np.bincount(where, number)
            mine = np.zeros(len(keys))
            mine[np.searchsorted(keys, seen)] = number
            at = np.minimum(np.searchsorted(contexts, keys >> np.uint64(16)), len(contexts) - 1)
            known = contexts[at] == keys >> np.uint64(16)
            mixed = (np.maximum(mine - DISCOUNT, 0) + DISCOUNT * kinds[at] * base) / total[at]
            chance[:, j] = np.where(known, mixed, base)
        shorter = (keys, chance)
        tables.append((keys, np.log(chance).astype(np.float32)))
    return LanguageModels(languages, tables, float(np.log(uniform * DISCOUNT)))


def train_languages(texts: DataFrame) -> LanguageModels:
    """Learn from all rows of ``text, lang``; rows without either are ignored.

    Counts and the limits of rejection come from all texts.
    """
    texts = texts.where("text is not null and lang is not null").select("text", "lang")

    def count(batches):
        found = defaultdict(list)

        def merged(parts):
            keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            return keys, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)

        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist())
            for start, end in slices(batch.column("text")):
                own = langs[start:end]
                for lang in set(own.tolist()):
                    keys, _ = ngrams(batch.column("text").take(pa.array(start + np.flatnonzero(own == lang))))
                    found[lang].append(np.unique(keys, return_counts=True))
                    if len(found[lang]) > 20:
                        found[lang] = [merged(found[lang])]
        for lang, parts in found.items():
            keys, n = merged(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "ngram", "n"])

    counts = written(texts.mapInArrow(count, "lang string, ngram bigint, n bigint").groupBy("lang", "ngram").agg(F.sum("n").alias("n")), "ngram-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))  # one row a language
    rows = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= F.col("total") * LEAST_SHARE).select("lang", "ngram", "n").toArrow().to_pandas()
    by_language = {}
    for lang, part in rows.groupby("lang"):
        keys = part["ngram"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        by_language[lang] = keys[order], part["n"].to_numpy(np.int64)[order]
    models = kneser_ney(by_language)
    shared = texts.sparkSession.sparkContext.broadcast(models)

    def scores(batches):
        for batch in batches:
            for start, end in slices(batch.column("text")):
                entropy, number = shared.value.cross_entropy(batch.column("text").slice(start, end - start))
                langs = batch.column("lang").slice(start, end - start)
                own = np.array([place.get(lang, 0) for lang in langs.to_pylist()], int)
                yield pa.RecordBatch.from_arrays([langs, pa.array(entropy[np.arange(len(own)), own]), pa.array(number)], ["lang", "entropy", "number"])

    if by_language:
        place = {lang: j for j, lang in enumerate(models.languages)}
        usual = lambda texts: F.percentile_approx(F.when(texts, F.col("entropy")), USUAL, 10_000)
        limits = (texts.mapInArrow(scores, "lang string, entropy double, number bigint").where("number > 0").groupBy("lang")
                  .agg(F.coalesce(usual(F.col("number") >= LEAST_CHARS), usual(F.lit(True))).alias("entropy")).collect())
        models.limits = np.empty(len(models.languages))
        for r in limits:
            models.limits[place[r["lang"]]] = r["entropy"] + MARGIN
    return models


def languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The language of every whole text: ``doc_id, lang_pred, score, rejected``.

    ``score`` is the model's confidence. Texts that are null or have no letter are ``und``
    and rejected; texts unlike every learned language are rejected too, but name the nearest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches):
        for batch in batches:
            for start, end in slices(batch.column("text")):
                names, score, rejected = shared.value.predict(batch.column("text").slice(start, end - start))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, end - start), pa.array(names, pa.string()), pa.array(score), pa.array(rejected)],
                                                 ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double, rejected boolean")


def held_out(doc_id: str = "doc_id"):
    """A quarter of the documents, by a checksum of their id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the documents that are not held out, then predict all: ``doc_id, held_out, lang_pred, score, rejected``."""
    found = languages(docs, train_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Documents whose language is recognised, all columns unchanged; rejected ones go."""
    rejected = identify_languages(docs).where("rejected").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document of the documents table."""
    return identify_languages(read_table(spark, tables_dir, "documents"))
