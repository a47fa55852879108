"""Token counts of documents, with a stored cache keyed by content and tokenizer version."""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import new_work_dir
from eventide.sources.tables import read_table

CACHE = "tokenizer string, content string, n_tokens bigint"
KNOWN_WORDS = 1_000_000  # counts of words that a worker remembers


class TokenCounter:
    """Counts the tokens of texts as ``tokenizers`` gives them, without added special tokens.

    With ``by_word``, for tokenizers that drop white space, a text's count is the sum of
    its words' counts, and each word is encoded once. Texts that hold a special token's
    string, or control characters that only Python treats as white space, are encoded whole.
    """

    def __init__(self, path: str, by_word: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.by_word, self.known = Tokenizer.from_file(path), by_word, {}
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join(["[\x1c-\x1f]", *special]))

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def counts(self, texts: list[str]) -> list[int]:
        if not self.by_word:
            return self._encode(texts)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        words = [None if self.whole.search(t) else t.split() for t in texts]
        new = list(set(chain.from_iterable(w for w in words if w)).difference(self.known))
        self.known.update(zip(new, self._encode(new)))
        return [self._encode([t])[0] if w is None else sum(map(self.known.__getitem__, w)) for t, w in zip(texts, words)]


@lru_cache(maxsize=2)
def counter(path: str, by_word: bool) -> TokenCounter:
    """The counter of a Python worker, kept between its tasks."""
    return TokenCounter(path, by_word)


def tokenizer_version(path: str, by_word: bool) -> str:
    """Digest of a tokenizer file; a changed file starts counts of its own."""
    with open(path, "rb") as f:
        return f"{hashlib.sha256(f.read()).hexdigest()}:{'words' if by_word else 'text'}"


def token_counts(docs: DataFrame, tokenizer: str, cache: str, by_word: bool = False, limit: int = 2048) -> DataFrame:
    """Token count of every document, encoding only contents that the cache lacks.

    Contents are compared by a digest of the text (with runs of white space made one
    space when ``by_word``). Distinct contents missing from the Parquet table ``cache`` are
    encoded once, however many documents share them, and appended to it. Reads ``doc_id,
    text``; returns one row per input row with ``doc_id, n_bytes, n_tokens, over_limit``.
    A null text counts as empty. Runs that append the same content twice do no harm.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer, by_word)
    text = F.coalesce("text", F.lit(""))
    content = F.sha2(F.regexp_replace(text, "[ \\t\\n\\r]+", " ") if by_word else text, 256)
    keyed = docs.select("doc_id", text.alias("text"), content.alias("content"))
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)

    def stored() -> DataFrame:
        return (spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
                .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))

    def encode(batches):
        count = counter(tokenizer, by_word)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                n = count.counts(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array([version] * len(n)), part.column("content"), pa.array(n, pa.int64())],
                                                 ["tokenizer", "content", "n_tokens"])

    missing = keyed.join(stored(), "content", "left_anti").groupBy("content").agg(F.first("text").alias("text"))
    missing.mapInArrow(encode, CACHE).write.mode("append").parquet(cache)
    return (keyed.select("doc_id", "content", F.octet_length("text").cast("bigint").alias("n_bytes")).join(stored(), "content")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the documents table with the word-level tokenizer in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(read_table(spark, tables_dir, "documents"), path, new_work_dir(spark, "token-counts"), by_word=True)
