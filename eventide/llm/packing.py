"""Packing of tokenized documents into training sequences of fixed length.

Best-fit in bulk: documents and gaps are ordered by size, each document goes to the
smallest gap that holds it, and when several want the same gap their rank decides.
Pieces of equal length are interchangeable, and so are gaps of equal size, so a match
moves a whole class of pieces into a whole class of gaps at once. The matching works on
the count of pieces of each length, at most as many rows as a sequence has tokens,
however many documents there are. Every piece then finds its place by its rank in its class.
"""

from __future__ import annotations

import bisect
import os
import re
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.components import written
from eventide.sources.tables import read_table

SALTS = 1024  # parts into which the pieces of one length are ranked
KNOWN_WORDS = 200_000  # encoded words that a Python worker remembers at most
WORDS = re.compile(r" ?\S+|\s+(?!\S)|\s+")  # the tokenizer never joins text across these borders
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others are numbered from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Token ids of a byte-level BPE vocabulary, as little-endian 32-bit numbers.

    The ids are those of the ``tokenizers`` library for the same file. Each distinct word
    is encoded once; a text that holds a special token's string is encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        special = {t.content for t in self.whole.get_added_tokens_decoder().values()}
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        letters = byte_alphabet()
        ranks = {bytes(letters[c] for c in token): i for token, i in self.whole.get_vocab(False).items() if token not in special}
        pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
        self.words = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        parts = [None if self.special.search(t) else WORDS.findall(t) for t in texts]
        for word in set(chain.from_iterable(p for p in parts if p)).difference(self.known):
            self.known[word] = np.array(self.words.encode_ordinary(word), "<u4").tobytes()
        return [np.array(self.whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() if p is None
                else b"".join(map(self.known.__getitem__, p)) for t, p in zip(texts, parts)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a Python worker, kept between its tasks."""
    return Encoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Tokenize documents and cut those longer than a sequence.

    Every document is its token ids followed by ``end_id``; a null text is empty. Pieces
    hold ``capacity`` ids, except the first, which takes what is left over. Columns:
    ``doc_id, piece, start, length, ids_crc32`` and, ``with_ids``, the ids themselves.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encode = encoder(tokenizer).encode
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                rows = []
                for doc, ids in zip(part.column("doc_id").to_pylist(), encode([t or "" for t in part.column("text").to_pylist()])):
                    ids += end
                    total, start, piece = len(ids) // 4, 0, 0
                    while start < total:
                        length = (total - start) % capacity or capacity
                        own = ids[4 * start:4 * (start + length)]
                        rows.append((doc, piece, start, length, zlib.crc32(own), own))
                        start, piece = start + length, piece + 1
                columns = list(zip(*rows))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                arrays = [pa.array(c, t) for c, t in zip(columns, kinds)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    arrays.append(pa.array([np.frombuffer(x, "<i4") for x in columns[5]], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES + ", ids array<int>" * with_ids)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Match classes of pieces with classes of gaps, longest pieces first.

    ``counts`` has the number of pieces of each length. Returns runs
    ``(length, first rank, last rank, first sequence, offset)``: the pieces of these ranks
    go to consecutive sequences at this offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of sequences (first, number)
    sizes: list[int] = []
    places, sequences = [], 0

    def free(size: int, run: tuple[int, int]) -> None:
        if size:
            if size not in gaps:
                bisect.insort(sizes, size)
            gaps.setdefault(size, []).append(run)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):  # no gap is large enough: open as many sequences as these pieces fill
                new = -(-left // (capacity // length))
                free(capacity, (sequences, new))
                sequences += new
                continue
            size = sizes[at]
            first, number = gaps[size].pop()
            used = min(left, number)
            if used < number:
                gaps[size].append((first + used, number - used))
            if not gaps[size]:
                del gaps[size], sizes[at]
            places.append((length, rank, rank + used - 1, first, capacity - size))
            free(size - length, (first, used))
            rank, left = rank + used, left - used
    return places


def assign_sequences(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length`` of 1 to ``capacity``.

    Sequences are filled without gaps from offset 0. ``pieces`` should be a written table,
    as it is read twice. Columns named like the added ones are replaced.
    """
    spark = pieces.sparkSession
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    salted = pieces.select(*columns, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).alias("_salt"))
    parts = written(salted.groupBy("length", "_salt").agg(F.count("*").alias("_n")), "length-counts")
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = best_fit(counts, capacity)
    table = spark.createDataFrame(places or [(0, 0, 0, 0, 0)], "_length bigint, _low bigint, _high bigint, _first bigint, offset bigint")
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")) - 1
    ranked = salted.withColumn("_rank", rank).join(starts, ["length", "_salt"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    # the places are classes of lengths and gaps: their number is bounded by the capacity, not by the input
    return (ranked.join(F.broadcast(table), (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("_low"), F.col("_high")))
            .select(*columns, (F.col("_first") + F.col("_rank") - F.col("_low")).alias("sequence_id"), "offset"))


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Full training sequences: ``sequence_id, ids``, each of at most ``capacity`` ids."""
    placed = assign_sequences(written(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces"), capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # no more than capacity ids together
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Where each piece of each document goes: the plan of the sequences, with checksums of the ids.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Null and
    empty texts are a single ``end_id``; an empty table gives no rows.
    """
    pieces = written(token_pieces(docs, tokenizer, capacity, end_id, with_ids=False), "piece-lengths")
    return assign_sequences(pieces, capacity)


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the documents table into sequences of 1024 tokens with the byte-level tokenizer in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), path)
