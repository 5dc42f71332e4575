"""Nearest vectors by inner product, from a navigable small-world graph for each shard.

Vectors are dealt to shards of bounded size. In each shard, every vector is tied to
some of the nearest others, chosen so that they lie in different directions, and to
a few more. The first vectors also form sparser layers of their own: a search starts
in the sparsest one, comes close quickly, and ends among the true neighbours. A graph
is stored as flat arrays of neighbours, one row for each vector.

``search`` sends every query through the graphs of all shards and merges what they
find. Many queries advance through a graph together, with a few numpy steps.

A larger inner product is nearer. Graphs need a distance, so each vector gets one more
component that makes all of a shard equally long; then the nearest vector is the one
with the largest inner product. Equal vectors are one node, however many rows have it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.shared import read_table, stored

#: Vectors in a shard, on average.
SHARD_ROWS = 1 << 13
#: Neighbours of a vector in each layer; each layer has this many times fewer vectors than the one below.
DEGREE = 32
#: Vectors kept in view while building and while searching.
BUILD_WIDTH, SEARCH_WIDTH = 64, 128
#: Queries that go through a graph together, and most queries for one task.
TOGETHER, TASK_QUERIES = 512, 1 << 16
NEAREST = 20


def _flags(ids: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    out = np.zeros(shape, bool)
    out[np.repeat(np.arange(len(ids)), ids.shape[1]), ids.ravel()] = True
    return out


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``width`` nodes near each query, nearest first, and their likeness; -1 where there are fewer.

    ``start`` holds distinct nodes to begin with. The best nodes not yet followed
    are followed next, until all nodes in view have been.
    """
    n, row = len(queries), np.arange(len(queries))[:, None]
    seen, turn = _flags(start, (n, len(links))), np.zeros((n, len(links) + 1), np.int16)
    ids = np.full((n, width), -1, np.int32)
    near = np.full((n, width), -np.inf, np.float32)
    ids[:, :start.shape[1]] = start
    near[:, :start.shape[1]] = np.einsum("qd,qkd->qk", queries, vectors[start])
    waiting = ids >= 0
    at_once = min(4, width)
    active = np.arange(n)
    while len(active):
        worth = np.where(waiting[active], near[active], -np.inf)
        best = np.argpartition(-worth, at_once - 1, 1)[:, :at_once]
        rows = active[:, None]
        fresh = waiting[rows, best]
        waiting[rows, best] = False
        new = links[np.where(fresh, ids[rows, best], 0)]
        new = np.where(fresh[:, :, None], new, -1).reshape(len(active), -1)
        slot = np.broadcast_to(np.arange(new.shape[1], dtype=np.int16), new.shape)
        turn[rows, new] = slot
        use = (new >= 0) & ~seen[rows, new] & (turn[rows, new] == slot)
        r, c = np.nonzero(use)
        node = new[r, c]
        seen[active[r], node] = True
        like = np.full(new.shape, -np.inf, np.float32)
        like[r, c] = np.einsum("kd,kd->k", queries[active[r]], vectors[node])
        every = np.concatenate([near[active], like], 1)
        top = np.argpartition(-every, width - 1, 1)[:, :width]
        here = row[:len(active)]
        near[active] = every[here, top]
        ids[active] = np.concatenate([ids[active], np.where(use, new, -1)], 1)[here, top]
        waiting[active] = np.concatenate([waiting[active], use], 1)[here, top]
        active = active[waiting[active].any(1)]
    order = np.argsort(-near, 1, kind="stable")
    return ids[row, order], near[row, order]


def _chosen(vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """Neighbours for each of the nodes ``own`` among its candidates ``ids`` (-1: none), at most ``keep``.

    First come candidates nearer to the node than to any one chosen before, so
    links lead in all directions; the nearest others fill the rest.
    """
    out = np.full((len(own), keep), -1, np.int32)
    for a in range(0, len(own), 1024):
        some = ids[a:a + 1024]
        near = np.einsum("nd,nkd->nk", vectors[own[a:a + 1024]], vectors[some])
        near[some < 0] = -np.inf
        order = np.argsort(-near, 1, kind="stable")
        row = np.arange(len(some))[:, None]
        some, near = some[row, order], near[row, order]
        v = vectors[some]
        between = v @ v.transpose(0, 2, 1)
        closest = np.full(near.shape, -np.inf, np.float32)
        picked = np.zeros(near.shape, bool)
        for k in range(near.shape[1]):
            picked[:, k] = (near[:, k] > closest[:, k]) & (some[:, k] >= 0)
            closest = np.where(picked[:, k, None], np.maximum(closest, between[:, k]), closest)
        rank = np.argsort(np.where(picked, 0, np.where(some >= 0, 1, 2)), 1, kind="stable")[:, :keep]
        out[a:a + 1024, :rank.shape[1]] = some[row, rank]
    return out


def _tie(vectors: np.ndarray, links: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> None:
    """Link new nodes to the best of their candidates, and those back to them."""
    keep = links.shape[1] - 1
    links[nodes, :keep // 2] = _chosen(vectors, nodes, candidates, keep // 2)
    to, back = links[nodes, :keep // 2].ravel(), np.repeat(nodes, keep // 2)
    to, back = to[to >= 0], back[to >= 0]
    order = np.lexsort((-np.einsum("kd,kd->k", vectors[to], vectors[back]), to))
    to, back = to[order], back[order]
    old, first, counts = np.unique(to, return_index=True, return_counts=True)
    place = np.arange(len(to)) - np.repeat(first, counts)
    use = place < keep
    new = np.full((len(old), min(keep, counts.max(initial=0))), -1, np.int32)
    new[np.repeat(np.arange(len(old)), counts)[use], place[use]] = back[use]
    both = np.concatenate([links[old, :keep], new], 1)
    both[:, keep:][(both[:, keep:, None] == both[:, None, :keep]).any(2)] = -1
    links[old, :keep] = _chosen(vectors, old, both, keep)


def _top(likeness: np.ndarray, k: int) -> np.ndarray:
    k = min(k, likeness.shape[1])
    return np.argpartition(-likeness, k - 1, 1)[:, :k]


def build(vectors: np.ndarray, degree: int = DEGREE, width: int = BUILD_WIDTH) -> list[np.ndarray]:
    """Neighbours of every vector in each layer, the sparsest layer first; -1 fills unused places.

    Layers hold the first vectors, so these should come in random order. The last
    neighbour is always the next vector: so every node can be reached.
    """
    sizes = [len(vectors)]
    while sizes[-1] > TOGETHER:
        sizes.append(max(TOGETHER // 2, sizes[-1] // degree))
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, degree), -1, np.int32)
        done = 0
        while done < size:
            nodes = np.arange(done, min(size, done + TOGETHER if done else len(layers[-1]) if layers else size))
            like = vectors[nodes] @ vectors[nodes].T
            np.fill_diagonal(like, -np.inf)
            top = _top(like, width if not done else degree // 2)
            found = [np.where(np.take_along_axis(like, top, 1) > -np.inf, nodes[top], -1)]
            if done:
                found.append(_find(vectors, [*layers, links[:done]], vectors[nodes], width)[0])
            _tie(vectors, links, nodes, np.concatenate(found, 1).astype(np.int32))
            done = nodes[-1] + 1
        links[:, -1] = (np.arange(size) + 1) % size
        layers.append(links)
    return layers


def _find(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes near each query, by way of all layers."""
    start = np.zeros((len(queries), 1), np.int64)
    for links in layers[:-1]:
        start = _walk(vectors, links, queries, start, min(8, len(links)))[0]
    return _walk(vectors, layers[-1], queries, start, min(width, len(layers[-1])))


def _level(vectors: np.ndarray) -> np.ndarray:
    """The vectors, scaled to at most 1, with the component that makes all of them equally long."""
    longest = np.abs(vectors).max(initial=0) or 1.0
    vectors = vectors / longest
    sizes = (vectors**2).sum(1)
    most = sizes.max(initial=0) or 1.0
    return (np.concatenate([vectors, np.sqrt(np.maximum(most - sizes, 0))[:, None]], 1) / np.sqrt(most)).astype(np.float32)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Lists of numbers as rows of doubles, short ones filled with zeros."""
    counts = np.asarray(column.value_lengths())
    out = np.zeros((len(column), size))
    row = np.repeat(np.arange(len(column)), counts)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)] = column.flatten().to_numpy()
    return out


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of rows with an id and a vector that is neither null, zero nor partly null or infinite.

    Of different vectors under one id, the smallest counts.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & _usable(F.col("vector"))).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def index(vectors: DataFrame, k: int = NEAREST, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Graphs over ``vec_id`` and ``vector``, for searches of up to ``k`` neighbours; stored.

    Returns for each distinct vector its ``shard``, ``node``, ``vector``, ``ids``
    and ``links``, its neighbours in each of its layers, the densest first. ``ids``
    are the smallest k + 1 that have the vector: ties go to smaller ids, so no
    search can need more.
    """
    first = Window.partitionBy("vector").orderBy("vec_id")
    nodes = stored(vectors.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1)
                   .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    n, size = nodes.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    shards = max(1, round(n / shard_rows))

    def run(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        layers = build(_level(_matrix(shard["vector"].combine_chunks(), size)))[::-1]
        depth = sum((np.arange(len(shard)) < len(x)).astype(np.int32) for x in layers)
        flat = np.empty((int(depth.sum()), DEGREE), np.int32)
        first = np.cumsum(depth) - depth
        for k, links in enumerate(layers):
            flat[first[:len(links)] + k] = links
        links = pa.ListArray.from_arrays(np.append(first, len(flat)).astype(np.int32) * DEGREE, flat.ravel())
        return pa.table({"shard": shard["shard"], "node": np.arange(len(shard), dtype=np.int32), "vector": shard["vector"],
                         "ids": shard["ids"], "links": links})

    kind = dict(nodes.dtypes)["vector"]
    dealt = nodes.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"),
                         F.xxhash64(F.lit(1), "vector").alias("turn"), "vector", "ids")
    return stored(dealt.repartition(2 * shards, "shard").groupBy("shard").applyInArrow(
        run, f"shard int, node int, vector {kind}, ids array<bigint>, links array<int>"), "graph")


class _Shard:
    """One shard's graph, from its rows in order."""

    def __init__(self, rows: pa.Table, size: int):
        column = lambda name: rows[name].combine_chunks()
        self.exact = _matrix(column("vector"), size)
        self.vectors = _level(self.exact)
        self.ids = column("ids")
        links = column("links")
        counts, flat = np.asarray(links.value_lengths()) // DEGREE, links.flatten().to_numpy().reshape(-1, DEGREE)
        first = np.cumsum(counts) - counts
        self.layers = [flat[first[counts > k] + k] for k in reversed(range(counts.max(initial=0)))]

    def near(self, names: np.ndarray, queries: np.ndarray, k: int, width: int) -> pa.RecordBatch:
        """The ``k`` nearest rows found for each query, with exact inner products."""
        scaled = queries / np.abs(queries).max(1, keepdims=True)
        scaled = np.concatenate([scaled, np.zeros((len(queries), 1))], 1).astype(np.float32)
        node = _find(self.vectors, self.layers, scaled, width)[0]
        score = np.einsum("qd,qkd->qk", queries, self.exact[node])
        row, column = np.nonzero(node >= 0)
        ids = self.ids.take(pa.array(node[row, column]))
        counts = np.asarray(ids.value_lengths())
        row, score, ids = np.repeat(row, counts), np.repeat(score[row, column], counts), ids.flatten().to_numpy()
        other = ids != names[row]
        row, score, ids = row[other], score[other], ids[other]
        order = np.lexsort((ids, -score, row))
        row, score, ids = row[order], score[order], ids[order]
        top = np.arange(len(row)) - np.searchsorted(row, row) < k
        return pa.RecordBatch.from_arrays([pa.array(names[row[top]]), pa.array(ids[top]), pa.array(score[top])],
                                          ["query_id", "vec_id", "score"])


def search(graph: DataFrame, queries: DataFrame, k: int = NEAREST, width: int = SEARCH_WIDTH) -> DataFrame:
    """The ``k`` rows of ``index`` found nearest to each query (``vec_id``, ``vector``), but for the query's own id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact inner
    product; ties go to the smaller id. Vectors of different lengths are compared as
    if the shorter one ended in zeros. A task holds one shard and a batch of queries.
    """
    shards, size = graph.agg(F.max("shard"), F.max(F.size("vector"))).first()
    if shards is None:
        return queries.where("false").select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    n, longest = queries.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    parts, size = max(1, -(-n // TASK_QUERIES)), max(size, longest or 0)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n)))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    asked = queries.select(own.alias("part"), F.lit(None).cast("int").alias("node"), "vector", F.array("vec_id").alias("ids"),
                           F.lit(None).cast("array<int>").alias("links"), every(shards).alias("shard"))
    rows = graph.withColumn("part", every(parts - 1)).unionByName(asked).select("shard", "part", "node", "vector", "ids", "links")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        shard = None
        for batch in batches:
            asks = ~np.asarray(batch.column(2).is_valid())
            turns = np.flatnonzero(np.diff(asks.astype(np.int8))) + 1
            for a, b in zip([0, *turns], [*turns, len(asks)]):
                some = batch.slice(a, b - a)
                if not b - a:
                    continue
                if not asks[a]:
                    held, shard = [*held, some] if shard is None else [some], None
                    continue
                if shard is None:
                    shard = _Shard(pa.Table.from_batches(held), size)
                names, vectors = some.column(4).flatten().to_numpy(), _matrix(some.column(3), size)
                for at in range(0, b - a, TOGETHER):
                    yield shard.near(names[at:at + TOGETHER], vectors[at:at + TOGETHER], k, width)

    found = (rows.repartition(2 * (shards + 1) * parts, "shard", "part").sortWithinPartitions("shard", "part", F.col("node").asc_nulls_last())
             .mapInArrow(run, "query_id bigint, vec_id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base_dir: str, every: int = 20) -> DataFrame:
    """Neighbours of the stored vectors whose id ``every`` divides, among all stored vectors."""
    vectors = stored(usable(read_table(spark, base_dir, "embeddings")), "usable")
    return search(index(vectors), vectors.where(F.col("vec_id") % every == 0))
