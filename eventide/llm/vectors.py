"""Near-duplicate embeddings, found with small-world graphs.

Vectors of a label are spread over shards, and each shard gets a hierarchical navigable
small-world graph. Every shard's vectors are looked up in every shard of their label.
A search keeps a beam of the nearest vectors seen. A beam that holds nothing but
duplicates is widened along their links until no more turn up. All searches are repeated
with beams twice as wide until an audit against all vectors of the shard finds the recall
high enough. The cosine of what is found
is verified in double precision.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components, written
from eventide.sources.tables import read_table

SHARD = 8192       # vectors in a graph, about
NEIGHBOURS = 16    # links of a vector on the upper layers; twice as many on the lowest
BEAM = 32          # where searches begin
LAYER = 16         # each layer has one vector in so many of the one below
TOGETHER = 512     # searches that run side by side
AUDITED = 64       # searches of each lookup that are compared with all vectors
RECALL = 0.98      # share of all duplicates of the audited vectors that must be found

GRAPH = "label bigint, size int, shard int, graph binary"


class Graph:
    """A navigable small-world graph over unit vectors, in random order.

    The first vectors are those that also stand on the upper layers.
    """

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, layers: list[np.ndarray] = ()):
        self.ids, self.copies, self.vectors = ids, copies, vectors
        self.near = vectors.astype(np.float32)
        self.layers = list(layers)  # from the top: neighbours of each vector, -1 where there are fewer

    def build(self) -> Graph:
        """Link the vectors, layer by layer."""
        sizes = [len(self.ids)]
        while sizes[-1] > 4 * LAYER:
            sizes.append(sizes[-1] // LAYER)
        for n in reversed(sizes):
            self._add_layer(n, 2 * NEIGHBOURS if n == len(self.ids) else NEIGHBOURS)
        return self

    def stored(self) -> bytes:
        return pickle.dumps((self.ids, self.copies, self.vectors, self.layers))

    def _add_layer(self, n: int, width: int) -> None:
        links = np.full((n, width), -1, np.int32)
        above = self.layers
        self.layers = [*above, links]
        done = min(n, 2 * width)  # the first vectors are all linked with their nearest
        self._link(links, np.arange(done), self._nearest(np.arange(done), np.arange(done), width // 2))
        while done < n:  # then as many at a time as there are, found through the graph so far
            new = np.arange(done, min(n, 2 * done, done + TOGETHER))
            found, _ = self.search(self.near[new], BEAM)
            among = self._nearest(new, new, width // 4)
            self._link(links, new, np.concatenate([found[:, :width // 2], among], axis=1))
            done = int(new[-1]) + 1

    def _nearest(self, rows: np.ndarray, others: np.ndarray, k: int) -> np.ndarray:
        likeness = self.near[rows] @ self.near[others].T
        likeness[rows[:, None] == others[None, :]] = -np.inf
        k = min(k, len(others) - 1)
        return others[np.argsort(-likeness, axis=1)[:, :k]] if k > 0 else np.empty((len(rows), 0), np.int64)

    def _link(self, links: np.ndarray, rows: np.ndarray, found: np.ndarray) -> None:
        """Link rows with what was found, both ways; a full vector keeps its nearest and some chance links."""
        a = np.repeat(rows, found.shape[1])
        b = found.ravel()
        a, b = a[b >= 0], b[b >= 0]
        touched = np.unique(np.concatenate([a, b]))
        old = links[touched]
        x = np.concatenate([a, b, np.repeat(touched, links.shape[1])])
        y = np.concatenate([b, a, old.ravel()])
        pair = np.unique((x[y >= 0].astype(np.int64) << 32) | y[y >= 0])
        x, y = pair >> 32, pair & 0xFFFFFFFF
        x, y = x[x != y], y[x != y]
        likeness = np.einsum("ij,ij->i", self.near[x], self.near[y])
        chance = ((x * 2_654_435_761 + y * 40_503) >> 7) % 4 == 0  # far links keep dense groups reachable
        order = np.lexsort((-(likeness + np.where(chance, 0.5, 0.0)), x))
        x, y = x[order], y[order]
        start = np.searchsorted(x, touched)
        place = np.arange(len(x)) - np.repeat(start, np.diff(np.append(start, len(x))))
        links[touched] = -1
        kept = place < links.shape[1]
        links[x[kept], place[kept]] = y[kept]

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest vectors that a beam of this width finds for each query, nearest first."""
        q = len(queries)
        found = np.zeros((q, 1), np.int64)
        for depth, links in enumerate(self.layers):
            width = beam if depth == len(self.layers) - 1 else 4
            likeness = np.einsum("qkd,qd->qk", self.near[found], queries)
            opened = np.zeros(found.shape, bool)
            while True:
                waiting = np.where(opened | (found < 0), -np.inf, likeness)
                best = waiting.argmax(1)
                active = np.flatnonzero(waiting[np.arange(q), best] > -np.inf)
                if not len(active):
                    break
                opened[active, best[active]] = True
                new = links[found[active, best[active]]].astype(np.int64)
                known = (new[:, :, None] == found[active][:, None, :]).any(2) | (new < 0)
                near = np.einsum("qkd,qd->qk", self.near[new], queries[active])
                near[known] = -np.inf
                ids = np.full((q, found.shape[1] + new.shape[1]), -1, np.int64)
                values, flags = np.full(ids.shape, -np.inf, np.float32), np.ones(ids.shape, bool)
                ids[:, :found.shape[1]], values[:, :found.shape[1]], flags[:, :found.shape[1]] = found, likeness, opened
                ids[active, found.shape[1]:], values[active, found.shape[1]:], flags[active, found.shape[1]:] = np.where(known, -1, new), near, known
                order = np.argsort(-values, axis=1)[:, :width]
                found, likeness, opened = (np.take_along_axis(x, order, 1) for x in (ids, values, flags))
        return found, likeness

    def _spread(self, queries: np.ndarray, own: np.ndarray, found: np.ndarray, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Widen beams that hold only duplicates: follow the links of duplicates to further ones."""
        n, links = len(self.ids), self.layers[-1]
        seen = np.zeros(len(own) * n, bool)
        new = (np.arange(len(own))[:, None] * n + found).ravel()
        seen[new] = True
        kept = [new]
        while len(new):
            row, column = np.repeat(new // n, links.shape[1]), links[new % n].ravel()
            next_ones = (row * n + column)[column >= 0]
            next_ones = np.unique(next_ones[~seen[next_ones]])
            seen[next_ones] = True
            likeness = np.concatenate([np.einsum("ij,ij->i", queries[own[x // n]], self.near[x % n]) for x in np.array_split(next_ones, len(next_ones) // 65_536 + 1)])
            new = next_ones[likeness >= floor]
            kept.append(new)
        kept = np.concatenate(kept)
        return own[kept // n], kept % n

    def duplicates(self, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, vector) with a cosine of ``least`` or more, verified in double precision."""
        audited = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
        truth = (queries[audited] @ self.vectors.T >= least).sum()
        near, floor, beam = queries.astype(np.float32), least - 1e-4, BEAM
        while True:
            pairs = []
            for i in range(0, len(queries), TOGETHER):
                ids, likeness = self.search(near[i:i + TOGETHER], beam)
                hits = likeness >= floor
                full = hits.all(1)
                row, column = np.nonzero(hits & ~full[:, None])
                pairs.append((i + row, ids[row, column]))
                for own in np.array_split(np.flatnonzero(full), -(-full.sum() // 64) or 1):
                    pairs.append(self._spread(near, i + own, ids[own], floor))
            rows, columns = (np.concatenate(x) for x in zip(*pairs))
            if beam >= len(self.ids) or np.isin(rows, audited).sum() >= RECALL * truth:
                break
            beam *= 2
        exact = np.concatenate([np.einsum("ij,ij->i", queries[rows[i:i + 65_536]], self.vectors[columns[i:i + 65_536]]) for i in range(0, len(rows), 65_536)] or [np.empty(0)])
        return rows[exact >= least], columns[exact >= least]


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """As many of the links as connect all that they connect."""
    parent: dict[int, int] = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        if (r := root(x)) != (s := root(y)):
            parent[r] = s
            kept.append((x, y))
    return kept


def build_graphs(vectors: DataFrame) -> DataFrame:
    """Graphs of ``id, copies, label, shard, embedding``, one row for each label, vector size and shard."""
    def build(table: pa.Table) -> pa.Table:
        x = np.array(table["embedding"].to_pylist(), np.float64)
        order = np.random.default_rng(len(x)).permutation(len(x))
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        graph = Graph(table["id"].to_numpy()[order], table["copies"].to_numpy()[order], x[order]).build()
        return pa.table({"label": table["label"][:1], "size": table["size"][:1], "shard": table["shard"][:1], "graph": pa.array([graph.stored()], pa.binary())})

    return vectors.groupBy("label", "size", "shard").applyInArrow(build, GRAPH)


def link_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is ``least`` or more.

    Reads ``vec_id, embedding, label``. Returns one row per input row with ``vec_id,
    n_links`` (other vectors linked directly), ``component_id`` (the smallest vec_id
    reachable by links, itself included) and ``kept`` (whether that is its own). Vectors
    without a label, and those that are null, zero or hold a null or non-finite component,
    are linked with nothing. Vectors of different length are never linked. Equal vectors
    are searched for once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull(), F.lit(False))
    named = vectors.select("vec_id", F.col("label").cast("bigint").alias("label"), "embedding", valid.alias("valid"))
    keys = [F.when(F.col("valid"), F.xxhash64(F.lit(i), "label", "embedding")).alias(f"k{i}") for i in (1, 2)]
    keyed = written(named.select("vec_id", "label", "embedding", *keys), "vectors")
    classes = keyed.where("k1 is not null").groupBy("k1", "k2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
    classes = classes.withColumn("size", F.size("embedding"))
    shards = classes.groupBy("label", "size").agg(F.ceil(F.count("*") / SHARD).alias("shards"))
    sharded = classes.join(shards, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int"))
    graphs = written(build_graphs(sharded.select("id", "copies", "label", "size", "shard", "embedding")), "vector-graphs")

    def lookup(batches):
        for batch in batches:
            for mine, other, same in zip(*[batch.column(c).to_pylist() for c in ("graph", "other", "same")]):
                queries, graph = Graph(*pickle.loads(mine)), Graph(*pickle.loads(other))
                a, b = graph.duplicates(queries.vectors, least)
                if same:  # each pair once, whichever of the two found it
                    pair = np.unique((np.minimum(a, b) << 32 | np.maximum(a, b))[a != b])
                    a, b = pair >> 32, pair & 0xFFFFFFFF
                left, right = queries.ids[a], graph.ids[b]
                ids, where = np.unique(np.concatenate([left, right]), return_inverse=True)
                n = np.bincount(where, np.concatenate([graph.copies[b], queries.copies[a]])).astype(np.int64)
                links = _forest(left, right)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([ids, [x for x, _ in links]]).astype(np.int64)), pa.array([*[None] * len(ids), *[y for _, y in links]], pa.int64()),
                     pa.array([*n.tolist(), *[0] * len(links)], pa.int64())], ["a", "b", "n"])

    others = graphs.select("label", "size", F.col("shard").alias("other_shard"), F.col("graph").alias("other"))
    lookups = (graphs.join(others, ["label", "size"]).where("shard <= other_shard")
               .select("graph", "other", (F.col("shard") == F.col("other_shard")).alias("same"), F.xxhash64("label", "size", "shard", "other_shard").alias("lookup")))
    found = written(lookups.repartition("lookup").drop("lookup").mapInArrow(lookup, "a bigint, b bigint, n bigint"), "vector-links")
    numbers = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "id")
    named = classes.select("k1", "k2", "id", "copies").join(numbers, "id", "left").join(groups, "id", "left").select(
        "k1", "k2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    result = keyed.select("vec_id", "k1", "k2").join(named, ["k1", "k2"], "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates in the embeddings table."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
