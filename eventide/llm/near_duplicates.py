"""Similarity join of documents on their word shingles, with exact Jaccard similarity.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a
percentage. The join finds every such pair:

1. Every set is put into size bands a factor of two apart; a set near the upper edge of a
   band also joins the next one, so linked sets always share a band.
2. Within a band, two linked sets share one of their rarest shingles (prefix filtering with
   the rarest first). Only sets that share one are compared. A tile holds a set together
   with all those that it shares such shingles with.
3. Within a tile, sets are first compared by bitmaps of hashed shingles. Bits set on one
   side only bound the overlap from above. Only sets with a partner that passes are sent
   whole, and the pairs that pass are verified by intersecting the sorted arrays. Large
   tiles are cut into blocks, compared block by block in many tasks.

Equal sets are one class and are compared once, however many documents share them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components, written
from eventide.llm.words import STEP, hash_words, mix, shingles, slices
from eventide.sources.tables import read_table

COUNT_BITS = 20       # word frequencies are kept in a fixed table of 2**20 counters
BLOCK_SHINGLES = 400_000  # shingles in one block of a tile
SIGNED_SHINGLES = 1_600_000  # the same while only bitmaps are compared

MARKS = 1 << 26  # bits of the tables that sort out what has no partner before it is shuffled

KEYS = "doc_id bigint, n_shingles bigint, set_key bigint, tokens array<bigint>"
ARROW = {"binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}


def _sets(batch: pa.RecordBatch, words: int):
    """The row and the sorted distinct shingle hashes of every text of a batch."""
    texts = batch.column("text")
    for start, end in slices(texts):
        found = shingles(hash_words(texts.slice(start, end - start)), words)
        for i in range(end - start):
            yield start + i, np.unique(found.hashes[found.first[i]:found.first[i + 1]])


def _set_key(values: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(values.tobytes(), digest_size=8).digest(), "little", signed=True)


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often words occur, in a table of fixed size, for ordering shingles by their rarest word.

    Each task reports the counters that it raised more than once. The table only decides
    which shingles are looked at first, never which pairs are found.
    """
    def count(batches):
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            texts = batch.column("text")
            for start, end in slices(texts):
                h = hash_words(texts.slice(start, end - start)).hashes
                total += np.bincount((h >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        often = np.flatnonzero(total > 1)
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(total[often])], ["slot", "n"])

    found = docs.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    table = np.zeros(1 << COUNT_BITS, np.int64)
    rows = found.toArrow()  # at most 2**20 rows, whatever the input
    table[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return table


def _ranked_sets(texts: pa.Array, words: int, counts: np.ndarray):
    """The shingle set of every text, and how often the rarest word of each shingle occurs."""
    for start, end in slices(texts):
        own = hash_words(texts.slice(start, end - start))
        found = shingles(own, words)
        often = counts[(own.hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
        rarest = np.lib.stride_tricks.sliding_window_view(often, words).min(1) if len(often) >= words else often[:0]
        for i in range(end - start):
            values, at = np.unique(found.hashes[found.first[i]:found.first[i + 1]], return_index=True)
            short = own.first[i + 1] - own.first[i] < words
            yield values, often[own.first[i]:own.first[i + 1]].min(initial=65_535, keepdims=True)[:len(at)] if short else rarest[own.first[i] + at]


def marked(values: DataFrame, column: str) -> np.ndarray:
    """A bit table of fixed size in which the lowest bits of all values are marked."""
    bit = F.col(column).bitwiseAND(F.lit(MARKS - 1)) + 1
    parts = values.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = np.zeros((MARKS // 32_768, 4096), np.uint8)
    for r in parts.collect():  # 8 MB at most, whatever the input
        table[r["part"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return table.ravel()


def is_marked(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value may be among the marked ones; never false for one that is."""
    bit = values & (MARKS - 1)
    return (table[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _tokens(values: np.ndarray, often: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, of which linked sets share one at least, by size band."""
    n = len(values)
    if not n:
        return values.view(np.int64)
    order = (often << np.uint64(48)) | (mix(values) >> np.uint64(16))
    length = n + (-percent * n // 100) + 1
    rarest = np.partition(order, length - 1)[:length]
    bands = {n.bit_length(), (100 * n // percent).bit_length()}
    salts = np.array(sorted(bands), np.uint64) * STEP
    return np.concatenate([mix(rarest ^ salt) for salt in salts]).view(np.int64)


def _signature(values: np.ndarray) -> bytes:
    """A bitmap of the hashed shingles of a set, with two to four bits for each."""
    bits = max(6, (2 * len(values)).bit_length())
    marks = np.zeros(1 << bits, bool)
    marks[(values & np.uint64((1 << bits) - 1)).astype(np.int64)] = True
    return np.packbits(marks, bitorder="little").tobytes()


def _with_partner(table: pa.Table, percent: int) -> np.ndarray:
    """Rows of a tile, or of its two blocks, whose bitmap leaves room for a link with another row."""
    sizes, side = table["n_shingles"].to_numpy(), table["left"].to_numpy(zero_copy_only=False)
    signatures = table["signature"].to_pylist()
    widths = np.array([len(s) for s in signatures])
    between = not side.all()
    found = np.zeros(len(sizes), bool)

    def maps(rows):
        return np.frombuffer(b"".join(signatures[i] for i in rows), np.uint64)

    for width in np.unique(widths):  # linked sets have equally wide bitmaps, or one is twice as wide
        own, wider = np.flatnonzero(widths == width), np.flatnonzero(widths == 2 * width)
        rows = np.concatenate([own, wider])
        folded = np.bitwise_or.reduce(maps(wider).reshape(len(wider), 2, -1), 1) if len(wider) else np.empty((0, width // 8), np.uint64)
        bitmaps = np.concatenate([maps(own).reshape(len(own), -1), folded])
        for i, row in enumerate(own):
            others = np.arange(i + 1, len(rows))
            if found[row]:  # only rows without a partner are still of interest
                others = others[~found[rows[others]]]
            if between:
                others = others[side[rows[others]] != side[row]]
            size = sizes[rows[others]]
            need = -(-percent * (sizes[row] + size) // (100 + percent))
            fits = need <= np.minimum(sizes[row], size)
            others, size, need = others[fits], size[fits], need[fits]
            mine = np.bitwise_count(bitmaps[i] & ~bitmaps[others]).sum(1, dtype=np.int64)
            theirs = np.bitwise_count(bitmaps[others] & ~bitmaps[i]).sum(1, dtype=np.int64)
            partners = others[np.minimum(sizes[row] - mine, size - theirs) >= need]
            if len(partners):
                found[row] = True
                found[rows[partners]] = True
    return found


def _links(table: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Links between the sets of one tile, or between its two blocks; enough of them to connect all linked sets."""
    keys = table["set_key"].to_numpy()
    side = table["left"].to_numpy(zero_copy_only=False)
    column = table["shingle_set"].combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    first, values = column.offsets.to_numpy(), column.values.to_numpy().view(np.uint64)
    sets = [values[a:b] for a, b in zip(first[:-1], first[1:])]
    sizes = np.diff(first).astype(np.int64)
    bits = max(10, min(16, int(2 * sizes.max()).bit_length()))
    rows = np.zeros((len(sets), 1 << bits), bool)
    for i, s in enumerate(sets):
        rows[i, (s >> np.uint64(64 - bits)).astype(np.int64)] = True
    maps = np.packbits(rows, axis=1).view(np.uint64)
    del rows
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for i in range(len(sets) - 1):
        others = np.arange(i + 1, len(sets))
        if not side.all():
            others = others[side[i + 1:] != side[i]]
        need = -(-percent * (sizes[i] + sizes[others]) // (100 + percent))
        others, need = others[need <= np.minimum(sizes[i], sizes[others])], need[need <= np.minimum(sizes[i], sizes[others])]
        mine = np.bitwise_count(maps[i] & ~maps[others]).sum(1, dtype=np.int64)
        theirs = np.bitwise_count(maps[others] & ~maps[i]).sum(1, dtype=np.int64)
        within = np.minimum(sizes[i] - mine, sizes[others] - theirs) >= need
        for j, least in zip(others[within].tolist(), need[within].tolist()):
            if root(i) != root(j) and len(np.intersect1d(sets[i], sets[j], assume_unique=True)) >= least:
                parent[root(j)] = root(i)
                links.append((int(keys[i]), int(keys[j])))
    return links


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by shingle sets of at least ``percent`` per cent similarity.

    Reads ``doc_id, text`` and ignores other columns. Returns one row per input row with
    ``doc_id, n_shingles, component_id``: the size of its shingle set and the smallest
    doc_id reachable by links, itself included. Texts with fewer than ``words`` words have
    their whole sequence as one shingle. Null, empty and blank texts have no shingles and
    are linked with nothing. Rows with a null doc_id take part in links but give no id.
    """
    docs = docs.select("doc_id", "text")
    spark = docs.sparkSession
    counts = spark.sparkContext.broadcast(np.minimum(word_counts(docs), 65_535).astype(np.uint64))

    def keys(batches):
        for batch in batches:
            ids, n, key, tokens = batch.column("doc_id"), [], [], []
            for values, often in _ranked_sets(batch.column("text"), words, counts.value):
                n.append(len(values))
                key.append(_set_key(values) if len(values) else None)
                tokens.append(_tokens(values, often, percent))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n, pa.int64()), pa.array(key, pa.int64()), pa.array(tokens, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "tokens"])

    def compare(table: pa.Table) -> pa.Table:
        links = _links(table, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    keyed = written(docs.mapInArrow(keys, KEYS), "shingle-keys")
    shared = written(keyed.select("set_key", F.explode("tokens").alias("token")).groupBy("token")
                     .agg(F.min("set_key").alias("tile"), F.max("set_key").alias("last")).where("tile <> last").select("token", "tile"), "shared-shingles")
    tokens = spark.sparkContext.broadcast(marked(shared, "token"))

    def partnered(batches):
        for batch in batches:
            column = batch.column("tokens")
            values = column.flatten().to_numpy()
            keep = np.flatnonzero(is_marked(tokens.value, values))
            row = pa.array(np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))[keep])
            yield pa.RecordBatch.from_arrays([batch.column("set_key").take(row), batch.column("n_shingles").take(row), pa.array(values[keep])],
                                             ["set_key", "n_shingles", "token"])

    postings = keyed.select("set_key", "n_shingles", "tokens").mapInArrow(partnered, "set_key bigint, n_shingles bigint, token bigint")
    members = written(postings.join(shared, "token").select("set_key", "n_shingles", "tile").distinct(), "tile-members")
    classes = keyed.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("class_id"))

    def described(members: DataFrame, describe, column: str, kind: str) -> DataFrame:
        """Every member's ``set_key`` and a description of its set, computed anew from one document each."""
        wanted = written(members.select("set_key").distinct().join(classes, "set_key"), "compared-sets")
        chosen = spark.sparkContext.broadcast(marked(wanted.where("class_id is not null"), "class_id"))

        def sets(batches):
            for batch in batches:
                batch = batch.take(pa.array(np.flatnonzero(is_marked(chosen.value, batch.column("doc_id").fill_null(-1).to_numpy()))))
                found = [(_set_key(v), describe(v)) for _, v in _sets(batch, words)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([k for k, _ in found], pa.int64()), pa.array([d for _, d in found], ARROW[kind])],
                    ["class_id", "set_key", column])

        return docs.mapInArrow(sets, f"class_id bigint, set_key bigint, {column} {kind}").join(wanted, ["class_id", "set_key"]).drop("class_id")

    def placed(members: DataFrame, block_shingles: int) -> DataFrame:
        """Members with the pairs of blocks of their tile in which they are compared."""
        tiles = members.groupBy("tile").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
        block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
        return (members.join(tiles, "tile").withColumn("block", block)
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select("set_key", "n_shingles", "tile", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                        (F.col("block") <= F.col("other")).alias("left")))

    def likely(table: pa.Table) -> pa.Table:
        return table.select(["set_key", "n_shingles", "tile"]).filter(pa.array(_with_partner(table, percent)))

    signed = placed(members, SIGNED_SHINGLES).join(described(members, _signature, "signature", "binary"), "set_key")
    members = written(signed.groupBy("tile", "first", "second").applyInArrow(likely, "set_key bigint, n_shingles bigint, tile bigint")
                      .distinct(), "likely-members")
    shingle_sets = described(members, lambda v: v.view(np.int64), "shingle_set", "array<bigint>")
    links = (placed(members, BLOCK_SHINGLES).join(shingle_sets, "set_key").groupBy("tile", "first", "second")
             .applyInArrow(compare, "a bigint, b bigint"))
    by_class = (links.join(classes.select(F.col("set_key").alias("a"), F.col("class_id").alias("x")), "a")
                .join(classes.select(F.col("set_key").alias("b"), F.col("class_id").alias("y")), "b")
                .select(F.col("x").alias("a"), F.col("y").alias("b")))
    groups = connected_components(by_class)
    named = classes.join(groups, classes["class_id"] == groups["node"], "left").select(
        "set_key", F.coalesce("component", "class_id").alias("component_id"))
    return keyed.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Of every group of linked documents, keep the one with the smallest doc_id, all columns unchanged."""
    groups = link_documents(docs, words, percent)
    dropped = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, 90 per cent similarity."""
    return link_documents(read_table(spark, tables_dir, "documents"), words=3, percent=90)
