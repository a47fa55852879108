"""Ranked full-text search over an inverted index with block maxima (Block-Max MaxScore).

The index is cut into shards of neighbouring documents. A shard lists, for every term,
the documents that hold it, in compressed blocks; each list states the highest impact in
every block. A search runs on all shards at once:

1. The lists of an item are read from the highest possible contribution to the lowest.
   Once the lists left could not lift an unseen document into the shard's best, they are
   non-essential: they only add to documents already seen.
2. For those, the block maximum tells whether a document can still reach the best. Blocks
   without such a document are never decompressed.
3. The best of every shard are merged into the best of all.

Nothing is left out: a document is only rejected when its score cannot reach the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.components import written
from eventide.llm.words import PUNCTUATION, count_words, hash_words, slices, text_buffer
from eventide.sources.tables import read_table

SHARD_BYTES = 16_000_000  # text in one shard, which bounds what a task holds; a longer text is a shard of its own
BLOCK = 64                # postings in one block
ITEMS = 1000              # search items that one task looks up in a shard

INDEX = ("shard bigint, term bigint, df bigint, lasts array<int>, maxima array<int>, ends array<int>, postings binary, "
         "doc_ids array<bigint>")
ARROW = pa.schema([("shard", pa.int64()), ("term", pa.int64()), ("df", pa.int64()), ("lasts", pa.list_(pa.int32())),
                   ("maxima", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("postings", pa.binary()),
                   ("doc_ids", pa.list_(pa.int64()))])


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers as bytes of seven bits each, the last one marked, and the number of bytes of each."""
    values = values.astype(np.int64)
    sizes = np.ones(len(values), np.int64)
    for bits in range(7, 63, 7):
        sizes += values >> bits > 0
    ends = np.cumsum(sizes)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    for i in range(int(sizes.max()) if len(sizes) else 0):
        longer = sizes > i
        out[ends[longer] - 1 - i] = values[longer] >> (7 * i) & 127
    out[ends - 1] |= 128
    return out, sizes


def unpacked(data: np.ndarray) -> np.ndarray:
    """The numbers that ``packed`` wrote."""
    ends = np.flatnonzero(data & 128) + 1
    sizes = np.diff(ends, prepend=0)
    out = np.zeros(len(ends), np.int64)
    for i in range(int(sizes.max()) if len(sizes) else 0):
        longer = sizes > i
        out[longer] |= (data[ends[longer] - 1 - i] & 127).astype(np.int64) << (7 * i)
    return out


def impacts(tf: np.ndarray, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What occurrences of a term add, before its weight: more with each, less in long documents."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * (75 + 25 * lengths * documents // terms))


def shard_lists(shard: int, ids: np.ndarray, counts: np.ndarray, hashes: np.ndarray, documents: int, terms: int) -> pa.Table:
    """Index rows of one shard: a row for each term, and one without a term that holds the document ids."""
    order = np.argsort(ids, kind="stable")  # documents are numbered by id, so equal scores keep that order
    number = np.empty(len(ids), np.int64)
    number[order] = np.arange(len(ids))
    doc = np.repeat(number, counts)
    places = np.lexsort((doc, hashes))
    doc, hashes = doc[places], hashes[places]
    starts = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])])
    tf = np.diff(np.r_[starts, len(doc)])
    doc, hashes = doc[starts], hashes[starts]
    impact = impacts(tf, counts[order][doc], documents, terms)
    lists = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    df = np.diff(np.r_[lists, len(doc)])
    within = np.arange(len(doc)) - np.repeat(lists, df)
    blocks = np.flatnonzero(within % BLOCK == 0)
    gaps = np.diff(doc, prepend=0)
    gaps[lists] = doc[lists]
    data, sizes = packed(np.column_stack([gaps, impact]).ravel())
    size = np.add.reduceat(sizes, 2 * blocks)
    list_blocks = -(-df // BLOCK)
    first_block = np.r_[0, np.cumsum(list_blocks)]
    ends = np.cumsum(size)
    list_ends = ends[first_block[1:] - 1]
    ends = ends - np.repeat(np.r_[0, list_ends[:-1]], list_blocks)
    last = np.r_[blocks[1:], len(doc)] - 1
    nested = lambda values: pa.ListArray.from_arrays(pa.array(first_block, pa.int32()), pa.array(values, pa.int32()))
    postings = pa.Array.from_buffers(pa.binary(), len(df), [None, pa.py_buffer(np.r_[0, list_ends].astype(np.int32)), pa.py_buffer(data)])
    rows = pa.table({"shard": pa.array(np.full(len(df), shard)), "term": hashes[lists].view(np.int64), "df": df, "lasts": nested(doc[last]),
                     "maxima": nested(np.maximum.reduceat(impact, blocks)), "ends": nested(ends), "postings": postings,
                     "doc_ids": pa.nulls(len(df), pa.list_(pa.int64()))}, schema=ARROW)
    header = pa.Table.from_pylist([{"shard": shard, "doc_ids": ids[order]}], ARROW)
    return pa.concat_tables([rows, header])


def build_index(docs: DataFrame) -> DataFrame:
    """Index every term of every whole text.

    Terms are runs of ASCII letters, digits and characters beyond ASCII. Reads ``doc_id, text``. Rows without a doc_id or a term are left out; rows that share a
    doc_id are documents of their own. Terms are kept as 64-bit hashes. The index is
    written to the shared folder, with one row for each shard and term.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                counts = count_words(batch.column("text").slice(start, end - start), PUNCTUATION)
                yield pa.RecordBatch.from_pydict({"documents": [int(np.count_nonzero(counts))], "terms": [int(counts.sum())]})

    documents, terms = docs.select("text").mapInArrow(sizes, "documents bigint, terms bigint").agg(F.sum("documents"), F.sum("terms")).first()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        held, size = [], 0

        def flush():
            ids, counts, hashes = (np.concatenate(part) for part in zip(*held))
            yield from shard_lists(shard, ids, counts, hashes, documents, terms).to_batches(max_chunksize=20_000)

        for batch in batches:
            for start, end in slices(batch.column("text")):
                texts = batch.column("text").slice(start, end - start)
                words = hash_words(texts, PUNCTUATION)
                counts = np.diff(words.first)
                if not counts.any():
                    continue
                ids = batch.column("doc_id").slice(start, end - start).to_numpy(zero_copy_only=False)
                held.append((ids[counts > 0], counts[counts > 0], words.hashes))
                size += len(text_buffer(texts)[0])
                if size >= SHARD_BYTES:
                    yield from flush()
                    held, size, shard = [], 0, shard + 1
        if held:
            yield from flush()

    return written(docs.mapInArrow(index, INDEX), "search-index")


def item_terms(items: DataFrame) -> DataFrame:
    """How often each item holds each term: ``item_id, term, times``."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hash_words(batch.column("text"), PUNCTUATION)
            owner = pa.array(np.repeat(np.arange(batch.num_rows), np.diff(words.first)))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(owner), pa.array(words.hashes.view(np.int64))], ["item_id", "term"])

    distinct = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").distinct()
    return distinct.mapInArrow(terms, "item_id bigint, term bigint").groupBy("item_id", "term").agg(F.count("*").alias("times"))


class PostingList:
    """One term's list in a shard; blocks are decompressed when first asked for, then kept."""

    def __init__(self, weight: int, lasts: np.ndarray, maxima: np.ndarray, ends: np.ndarray, postings: np.ndarray):
        self.weight, self.lasts, self.maxima, self.ends, self.postings = weight, lasts, maxima, ends, postings
        self.most = int(maxima.max())
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.whole: tuple[np.ndarray, np.ndarray] | None = None

    def read(self) -> tuple[np.ndarray, np.ndarray]:
        if self.whole is None:
            gaps, impact = unpacked(self.postings).reshape(-1, 2).T
            self.whole = np.cumsum(gaps), impact
        return self.whole

    def read_blocks(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.whole is not None or 2 * len(wanted) > len(self.lasts):
            return self.read()
        for b in wanted.tolist():
            if b not in self.blocks:
                begin, before = (self.ends[b - 1], self.lasts[b - 1]) if b else (0, 0)
                gaps, impact = unpacked(self.postings[begin:self.ends[b]]).reshape(-1, 2).T
                self.blocks[b] = before + np.cumsum(gaps), impact
        docs, impact = zip(*[self.blocks[b] for b in wanted.tolist()])
        return np.concatenate(docs), np.concatenate(impact)


def best_in_shard(lists: list[tuple[int, PostingList]], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best documents of a shard for one item and their scores; ``lists`` come with their number of uses."""
    lists = sorted(lists, key=lambda use: -use[0] * use[1].weight * use[1].most)
    left = np.cumsum([times * x.weight * x.most for times, x in lists][::-1])[::-1].tolist() + [0]
    scores = np.zeros(n_docs, np.int64)
    limit = lambda found: int(np.partition(found, -k)[-k]) if len(found) >= k else 0
    needed, i = 0, 0
    while i < len(lists) and left[i] >= needed:  # essential: a document held by these lists alone may be among the best
        times, x = lists[i]
        docs, impact = x.read()
        scores[docs] += times * x.weight * impact
        i += 1
        if i < len(lists):
            needed = limit(scores)
    seen = np.flatnonzero((scores > 0) & (scores + left[i] >= needed))
    for j in range(i, len(lists)):
        times, x = lists[j]
        block = np.searchsorted(x.lasts, seen)
        held = block < len(x.lasts)
        most = np.where(held, x.maxima[np.minimum(block, len(x.lasts) - 1)], 0) * (times * x.weight)
        able = scores[seen] + most + left[j + 1] >= needed
        seen, block = seen[able], block[able & held]
        if len(block):
            docs, impact = x.read_blocks(np.unique(block))
            place = np.minimum(np.searchsorted(docs, seen), len(docs) - 1)
            scores[seen] += np.where(docs[place] == seen, impact[place], 0) * (times * x.weight)
            needed = max(needed, limit(scores[seen]))
    seen = seen[scores[seen] > 0]
    best = seen[np.lexsort((seen, -scores[seen]))][:k]
    return best, scores[best]


def search(index: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k best documents for every item: ``item_id, rank, doc_id, score``.

    Reads ``item_id, text`` of ``items``; texts that share an item_id are one item, and
    repeated rows count once. A term adds its weight, which falls with the number of
    documents that hold it, times its impact in the document, once for each occurrence in
    the item. Scores above 0 count; equal scores are ranked by ascending doc_id. Items
    without a known term have no rows.
    """
    found_terms = written(item_terms(items), "search-terms")
    parts = -(-found_terms.select("item_id").distinct().count() // ITEMS) or 1
    uses = (found_terms.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(parts)).alias("part"), "term")
            .agg(F.collect_list(F.struct("item_id", "times")).alias("uses")))
    documents = index.where("term is null").agg(F.coalesce(F.sum(F.size("doc_ids")), F.lit(0))).first()[0]
    held = index.where("term is not null").join(found_terms.select("term").distinct(), "term", "left_semi")
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.sum("df") + 1))).cast("bigint")
    lists = (held.join(uses, "term").join(held.groupBy("term").agg(weight.alias("weight")), "term")
             .select("shard", "part", "weight", "uses", "lasts", "maxima", "ends", "postings"))

    def best(table: pa.Table) -> pa.Table:
        by_item: dict[int | None, list[tuple[int, PostingList]]] = {}
        n_docs = 0
        for batch in table.to_batches():
            columns = [batch.column(c) for c in ("lasts", "maxima", "ends")]
            for i in range(batch.num_rows):
                numbers = [c[i].values.to_numpy() for c in columns]
                one = PostingList(batch.column("weight")[i].as_py(), *numbers, np.frombuffer(batch.column("postings")[i].as_buffer(), np.uint8))
                n_docs = max(n_docs, int(one.lasts[-1]) + 1)
                for use in batch.column("uses")[i].as_py():
                    by_item.setdefault(use["item_id"], []).append((use["times"], one))
        shard = table["shard"][0].as_py()
        rows = [(shard, item, int(d), int(s)) for item, of_item in by_item.items() for d, s in zip(*best_in_shard(of_item, n_docs, k))]
        columns = zip(*rows) if rows else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["shard", "item_id", "place", "score"])

    found = lists.groupBy("shard", "part").applyInArrow(best, "shard bigint, item_id bigint, place bigint, score bigint")
    named = (found.join(index.where("term is null").select("shard", "doc_ids"), "shard")
             .select("item_id", F.get("doc_ids", F.col("place").cast("int")).alias("doc_id"), "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return named.select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score").where(F.col("rank") <= k)


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each text of the benchmark table best."""
    return search(build_index(read_table(spark, tables_dir, "documents")), read_table(spark, tables_dir, "benchmark"))
