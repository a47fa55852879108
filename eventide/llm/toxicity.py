"""Severity of toxic language, by ordinal regression on the words of a text.

A cumulative-link model: one weight for each word feature, shared by all grades, and one
ordered threshold between neighbouring grades. The chance that a text lies above a
threshold is the logistic function of its score less the threshold; the expected
severity follows from these chances.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import PUNCTUATION, hash_words, slices
from eventide.sources.tables import read_table

FEATURE_BITS = 20
SAMPLE = 20_000    # labelled documents used to fit the model, at most
LEAST_DOCS = 5     # a word must occur in as many of them
LEAST_Z = 5.0      # standard errors by which documents with a word must differ in grade
STEPS = 400


@dataclass
class SeverityModel:
    weights: np.ndarray     # by feature
    thresholds: np.ndarray  # ascending, one less than there are grades
    grades: np.ndarray      # ascending

    def scores(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(self.weights[features])])
        return total[first[1:]] - total[first[:-1]]

    def severity(self, scores: np.ndarray) -> np.ndarray:
        above = 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -500, 500)))
        return self.grades[0] + above @ np.diff(self.grades)

    def grade(self, scores: np.ndarray) -> np.ndarray:
        """The middle grade: that many thresholds lie below the score."""
        return self.grades[np.searchsorted(self.thresholds, scores)]


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words of each text, and where each text's begin."""
    words = hash_words(texts, PUNCTUATION)
    hashed = (words.hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    distinct = np.unique((owner << FEATURE_BITS) | hashed)
    return distinct & ((1 << FEATURE_BITS) - 1), np.searchsorted(distinct >> FEATURE_BITS, np.arange(len(words.first)))


def fit(features: np.ndarray, first: np.ndarray, grades: np.ndarray) -> SeverityModel:
    """Fit weights and thresholds by maximum likelihood, on the words that tell grades apart."""
    levels, y = np.unique(grades, return_inverse=True)
    owner = np.repeat(np.arange(len(y)), np.diff(first))
    size = 1 << FEATURE_BITS
    weights = np.zeros(size)
    if len(levels) < 2:
        return SeverityModel(weights, np.empty(0), levels.astype(float))
    docs = np.bincount(features, minlength=size)
    used = np.zeros(size, bool)
    for above in (y > k for k in range(len(levels) - 1)):  # a word may tell any two neighbouring grades apart
        z = (np.bincount(features, above[owner], size) - docs * above.mean()) / np.sqrt(np.maximum(docs, 1) * above.var())
        used |= (docs >= LEAST_DOCS) & (np.abs(z) >= LEAST_Z)
    keep = used[features]
    names, column = np.unique(features[keep], return_inverse=True)
    row = owner[keep]
    w, gw = np.zeros(len(names)), np.full(len(names), 1e-8)
    share = np.cumsum(np.bincount(y, minlength=len(levels)))[:-1] / len(y)
    t, gt = np.log(share / (1 - share)), np.full(len(levels) - 1, 1e-8)
    for _ in range(STEPS):
        s = np.bincount(row, w[column], len(y))
        limits = np.concatenate([[-np.inf], t, [np.inf]])
        upper, lower = (1 / (1 + np.exp(np.clip(s - limits[y + i], -500, 500))) for i in (1, 0))
        p = np.maximum(upper - lower, 1e-12)
        dw = np.bincount(column, (upper + lower - 1)[row], len(names)) - 0.1 * w
        dt = (np.bincount(y, upper * (1 - upper) / p, len(levels))[:-1] - np.bincount(y, lower * (1 - lower) / p, len(levels))[1:])
        gw, gt = gw + dw**2, gt + dt**2
        w, t = w + 0.5 * dw / np.sqrt(gw), np.maximum.accumulate(t + 0.5 * dt / np.sqrt(gt))
    weights[names] = w
    return SeverityModel(weights, t, levels.astype(float))


def train_severity(docs: DataFrame, labels: DataFrame, grade: str = "toxic") -> SeverityModel:
    """Fit on up to ``SAMPLE`` labelled documents, chosen by a hash of their id."""
    chosen = (labels.select("doc_id", F.col(grade).cast("double").alias("grade")).where("doc_id is not null and grade is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))

    def features(batches):
        for batch in batches:
            for start, end in slices(batch.column("text")):
                found, first = word_features(batch.column("text").slice(start, end - start))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("grade").slice(start, end - start), pa.array(np.split(found.astype(np.int32), first[1:-1]), pa.list_(pa.int32()))],
                    ["grade", "words"])

    texts = docs.select("doc_id", F.lower("text").alias("text")).join(F.broadcast(chosen), "doc_id")  # at most SAMPLE ids
    rows = texts.select("grade", "text").mapInArrow(features, "grade double, words array<int>").toArrow()
    if not rows.num_rows:
        return SeverityModel(np.zeros(1 << FEATURE_BITS), np.empty(0), np.zeros(1))
    words = rows["words"].combine_chunks()
    first = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))])
    return fit(words.flatten().to_numpy().astype(np.int64), first, rows["grade"].to_numpy())


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Expected severity of every whole text: ``doc_id, severity, grade, toxic``.

    ``grade`` is the middle grade and ``toxic`` tells whether it lies above the lowest.
    Null and empty texts score as texts without known words. One row per input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for start, end in slices(batch.column("text")):
                scores = shared.value.scores(*word_features(batch.column("text").slice(start, end - start)))
                grade = shared.value.grade(scores)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), pa.array(shared.value.severity(scores)), pa.array(grade),
                     pa.array(grade > shared.value.grades[0])], ["doc_id", "severity", "grade", "toxic"])

    return docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(score, "doc_id bigint, severity double, grade double, toxic boolean")


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of the documents table, learned from the ``toxic`` grades of the labels table."""
    docs = read_table(spark, tables_dir, "documents")
    return severity(docs, train_severity(docs, read_table(spark, tables_dir, "labels")))
