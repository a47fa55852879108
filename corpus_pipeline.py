"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is written to
the shared work folder before the next begins, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.components import written
from eventide.llm.decontamination import drop_contaminated
from eventide.llm.language import keep_known_languages
from eventide.llm.line_duplicates import drop_repeated_lines
from eventide.llm.near_duplicates import keep_one_per_group
from eventide.llm.packing import pack_documents
from eventide.sources.tables import read_table


def recognise_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or unlike every language of the corpus."""
    return keep_known_languages(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that an earlier document or line already has."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group that shares 80 per cent of its five-word shingles."""
    return keep_one_per_group(docs, words=5, percent=80)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokenized documents in sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", recognise_language),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the documents table; returns the places of the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
