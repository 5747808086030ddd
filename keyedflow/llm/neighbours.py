"""Approximate nearest neighbours by inner product, with a small-world graph per shard.

Vectors are dealt to shards of bounded size. Every shard gets a hierarchical navigable
small-world graph (Malkov and Yashunin), kept as flat arrays in one row: each node draws a
top layer, and in each of its layers it is linked to near nodes that are nearer to it than to
each other. As shards are small, a node's candidates for links are its exact neighbours. A
search descends from the top layer and widens to a beam in the lowest; the shards' results
are merged. Queries visit the shards in blocks, so neither side has to fit in one task.

Equal vectors are one node, which keeps the ids of all its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.common import stored

LINKS = 16  # links a node picks in a layer; it keeps up to twice as many with those that pick it
CANDIDATES = 48
SHARD_ROWS = 8192
QUERY_BLOCK = 512
_GRAPH = "shard int, vectors binary, ids binary, first binary, layers array<binary>, members array<binary>"


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors, one dimension up, whose nearness orders like the inner product."""
    norms = np.einsum("ij,ij->i", vectors, vectors)
    most = norms.max()
    return np.concatenate([vectors, np.sqrt(np.maximum(0, most - norms))[:, None]], axis=1) / np.sqrt(most)


def _link(points: np.ndarray) -> np.ndarray:
    """Neighbours of every point as rows of a matrix, filled up with -1."""
    n = len(points)
    if n < 2:
        return np.full((n, 1), -1, "i4")
    width = min(CANDIDATES, n - 1)
    near = np.empty((n, width), "i4")
    for low in range(0, n, 1024):
        likeness = points[low:low + 1024] @ points.T
        likeness[np.arange(len(likeness)), np.arange(low, low + len(likeness))] = -np.inf
        top = np.argpartition(-likeness, width - 1, axis=1)[:, :width]
        near[low:low + 1024] = np.take_along_axis(top, np.argsort(-np.take_along_axis(likeness, top, 1), axis=1), 1)
    likeness = np.stack([np.einsum("ij,ij->i", points, points[near[:, k]]) for k in range(width)], axis=1)
    chosen = np.zeros((n, width), bool)
    for k in range(width):
        # Skip a candidate that is nearer to one already chosen than to the point itself.
        beside = np.full(n, -np.inf, "f4")
        for j in range(k):
            both = np.flatnonzero(chosen[:, j] & (likeness[:, k] > beside))
            beside[both] = np.maximum(beside[both], np.einsum("ij,ij->i", points[near[both, k]], points[near[both, j]]))
        chosen[:, k] = (likeness[:, k] > beside) & (chosen.sum(axis=1) < LINKS)
    chosen[:, :min(4, width)] = True
    source, column = np.nonzero(chosen)
    target, weight = near[source, column], likeness[source, column]
    ends = np.concatenate([np.stack([source, target]), np.stack([target, source])], axis=1)
    order = np.lexsort((ends[1], -np.concatenate([weight, weight]), ends[0]))
    source, target = ends[:, order]
    keep = np.ones(len(source), bool)
    keep[1:] = (source[1:] != source[:-1]) | (target[1:] != target[:-1])
    source, target = source[keep], target[keep]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    table = np.full((n, 2 * LINKS), -1, "i4")
    fits = place < 2 * LINKS
    table[source[fits], place[fits]] = target[fits]
    return table


def _nearest(graph: dict, queries: np.ndarray, beam: int) -> np.ndarray:
    """For each query the ``beam`` nearest nodes found, nearest first, filled up with -1."""
    points, rows = graph["points"], np.arange(len(queries))
    at = np.full(len(queries), graph["members"][-1][0])
    for members, links in zip(graph["members"][:0:-1], graph["layers"][:0:-1]):
        here = np.searchsorted(members, at)
        while True:
            near = np.concatenate([here[:, None], links[here]], axis=1)
            likeness = np.einsum("qkd,qd->qk", points[members[near]], queries)
            likeness[near < 0] = -np.inf
            best = near[rows, likeness.argmax(axis=1)]
            if (likeness.max(axis=1) <= likeness[:, 0]).all():
                break
            here = np.where(likeness.max(axis=1) > likeness[:, 0], best, here)
        at = members[here]
    links = graph["layers"][0]
    seen = np.zeros((len(queries), len(points)), bool)
    seen[rows, at] = True
    found = np.full((len(queries), beam), -1, "i4")
    found[:, 0] = at
    score = np.full((len(queries), beam), -np.inf, "f4")
    score[:, 0] = np.einsum("qd,qd->q", points[at], queries)
    open_ = found >= 0
    while True:
        active = np.flatnonzero(open_.any(axis=1))
        if not len(active):
            return found
        pick = np.where(open_[active], score[active], -np.inf).argmax(axis=1)
        open_[active, pick] = False
        near = links[found[active, pick]]
        new = (near >= 0) & ~seen[active[:, None], near]
        seen[active[:, None], np.where(new, near, found[active, pick][:, None])] = True
        likeness = np.where(new, np.einsum("qkd,qd->qk", points[near], queries[active]), -np.inf)
        scores = np.concatenate([score[active], likeness], axis=1)
        top = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
        score[active] = np.take_along_axis(scores, top, 1)
        found[active] = np.where(np.isneginf(score[active]), -1, np.take_along_axis(np.concatenate([found[active], near], axis=1), top, 1))
        open_[active] = np.take_along_axis(np.concatenate([open_[active], new], axis=1), top, 1) & (found[active] >= 0)


def build_graphs(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard of (vec_id, embedding) with its graph as flat arrays."""
    shards = -(-vectors.count() // shard_rows) or 1

    def build(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        all_vectors = np.array(table["embedding"].combine_chunks().flatten(), "f4").reshape(len(ids), -1)
        nodes, owner = np.unique(all_vectors[order], axis=0, return_inverse=True)
        by_node = np.argsort(owner.ravel(), kind="stable")
        first = np.searchsorted(owner.ravel()[by_node], np.arange(len(nodes) + 1))
        points = _lifted(nodes)
        # A node reaches layer l with chance LINKS ** -l; the draw depends on the shard alone.
        top = (-np.log(1 - np.random.default_rng(len(nodes)).random(len(nodes))) / np.log(LINKS)).astype("i4")
        members = [np.flatnonzero(top >= layer).astype("i4") for layer in range(top.max() + 1)]
        layers = [_link(points[m]) for m in members]
        cells = [table["shard"][0].as_py(), nodes.tobytes(), ids[order][by_node].astype("i8").tobytes(), first.astype("i8").tobytes(),
                 [l.tobytes() for l in layers], [m.tobytes() for m in members]]
        types = [pa.int32(), *[pa.binary()] * 3, *[pa.list_(pa.binary())] * 2]
        return pa.Table.from_arrays([pa.array([c], t) for c, t in zip(cells, types)],
                                    names=["shard", "vectors", "ids", "first", "layers", "members"])

    dealt = vectors.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))
    return dealt.groupBy("shard").applyInArrow(build, _GRAPH)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without rows that have no place in a search.

    Left out are rows without an id and vectors that are null or zero, hold a null or
    non-finite component, or have another length than most.
    """
    whole = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    size = whole.agg(F.mode(F.size("embedding"))).first()[0]
    return whole.where(F.size("embedding") == F.lit(size or 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = 128,
                       shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``: query_id, rank, vec_id, score.

    Both hold (vec_id, embedding). The score is the inner product in double precision; ties go
    to the smaller vec_id, and a row is no neighbour of itself. Rows that
    :func:`usable_vectors` leaves out take no part; with fewer than ``k`` others, all are
    returned. ``beam`` is the width of the search in a shard: wider finds more and costs more.
    """
    graphs = stored(build_graphs(stored(usable_vectors(vectors), "vectors"), shard_rows), "graphs")
    shards = [r["shard"] for r in graphs.select("shard").collect()]
    asked = stored(usable_vectors(queries), "queries")
    blocks = -(-asked.count() // QUERY_BLOCK) or 1

    def block(table: pa.Table) -> pa.Table:
        matrix = np.array(table["embedding"].combine_chunks().flatten(), "f4")
        return pa.Table.from_arrays([pa.array([table["vec_id"].to_numpy().astype("i8").tobytes()]), pa.array([matrix.tobytes()])],
                                    names=["query_ids", "query_vectors"])

    packed = asked.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(blocks))).groupBy("block").applyInArrow(
        block, "query_ids binary, query_vectors binary")
    visits = packed.withColumn("shard", F.explode(F.lit(shards or [0])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                asked_ids = np.frombuffer(row["query_ids"], "i8")
                wanted = np.frombuffer(row["query_vectors"], "f4").reshape(len(asked_ids), -1)
                nodes = np.frombuffer(row["vectors"], "f4").reshape(-1, wanted.shape[1])
                ids, first = np.frombuffer(row["ids"], "i8"), np.frombuffer(row["first"], "i8")
                members = [np.frombuffer(m, "i4") for m in row["members"]]
                graph = {"points": nodes, "members": members,
                         "layers": [np.frombuffer(l, "i4").reshape(len(m), -1) for l, m in zip(row["layers"], members)]}
                out = []
                for query_id, query, near in zip(asked_ids, wanted.astype("f8"), _nearest(graph, wanted, max(beam, k + 1))):
                    near = near[near >= 0]
                    scores = nodes[near].astype("f8") @ query
                    best = np.argsort(-scores, kind="stable")[:k + 1]
                    # A node stands for all its copies; the smallest k + 1 ids are enough.
                    copies = [ids[first[n]:min(first[n + 1], first[n] + k + 1)] for n in near[best]]
                    found, score = np.concatenate(copies), np.repeat(scores[best], [len(c) for c in copies])
                    keep = found != query_id
                    found, score = found[keep], score[keep]
                    order = np.lexsort((found, -score))[:k]
                    out.append((np.full(len(order), query_id), found[order], score[order]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    found = visits.join(graphs, "shard").drop("shard").mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
