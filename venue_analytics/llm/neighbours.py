"""Nearest vectors by inner product, from robustly pruned graphs.

Equal vectors become one node.  Nodes are dealt into shards, and each shard gets
a directed graph: a greedy search from a fixed entry proposes neighbours for a
new node, and pruning keeps the nearest of them and drops those that a kept one
is much nearer to, so few links point everywhere.  The graphs are a stored table,
one row per node.  Queries then search every shard with a beam, block by block;
the beam widens until an audit against brute force finds enough neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venue_analytics.session import staged

#: Links per node, width of the beam, and how much nearer (in distance) a kept neighbour must be to drop another.
DEGREE, BEAM, RELAX = 32, 64, 1.2
#: Vectors of a shard, and queries of a block; both bound what a task holds.
SHARD, BLOCK = 16_384, 16_384
#: Queries checked against brute force for each block, and the share of neighbours to be found.
AUDITED, RECALL = 64, 0.98


def on_sphere(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that gives all of them the same length.

    The order by distance is then the order by inner product.  The last row added is a blank node.
    """
    v = vectors / max(np.abs(vectors).max(initial=0), 1e-300)
    squares = np.einsum("ij,ij->i", v, v)
    height = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))
    out = np.zeros((len(v) + 1, v.shape[1] + 1), np.float32)
    out[:-1, :-1], out[:-1, -1] = v, height
    return out


def _distinct(ids: np.ndarray, blank: int) -> np.ndarray:
    """Each row's ids sorted, repeats replaced by ``blank``."""
    ids = np.sort(ids, axis=1)
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = blank
    return ids


def beam_search(points: np.ndarray, links: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``beam`` best nodes for each query, their inner products, and all nodes whose links were followed.

    The last point is a blank; unfilled places hold it.
    """
    blank, rows = len(points) - 1, np.arange(len(queries))
    ids = np.full((len(queries), beam), blank)
    near = np.full(ids.shape, -np.inf, np.float32)
    open_ = np.zeros(ids.shape, bool)
    ids[:, 0], near[:, 0], open_[:, 0] = entry, queries @ points[entry], True
    seen = np.zeros((len(queries), len(points)), bool)
    seen[:, [entry, blank]] = True
    followed, width = [], min(4, beam)
    while len(rows):
        score = np.where(open_[rows], near[rows], -np.inf)
        take = np.argpartition(-score, width - 1, axis=1)[:, :width] if beam > width else np.argsort(-score, axis=1)
        chosen = np.where(np.take_along_axis(score, take, 1) > -np.inf, np.take_along_axis(ids[rows], take, 1), blank)
        open_[rows[:, None], take] = False
        step = np.full((len(queries), width), blank)
        step[rows] = chosen
        followed.append(step)
        fresh = _distinct(links[chosen].reshape(len(rows), -1), blank)
        fresh[seen[rows[:, None], fresh]] = blank
        seen[rows[:, None], fresh] = True
        products = np.einsum("qkd,qd->qk", points[fresh], queries[rows], optimize=True)
        products[fresh == blank] = -np.inf
        all_ids, all_near = np.concatenate([ids[rows], fresh], 1), np.concatenate([near[rows], products], 1)
        all_open = np.concatenate([open_[rows], fresh != blank], 1)
        keep = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
        ids[rows], near[rows] = np.take_along_axis(all_ids, keep, 1), np.take_along_axis(all_near, keep, 1)
        open_[rows] = np.take_along_axis(all_open, keep, 1)
        rows = rows[open_[rows].any(axis=1)]
    return ids, near, np.concatenate(followed, axis=1) if followed else ids[:, :0]


def robust_prune(points: np.ndarray, nodes: np.ndarray, proposed: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Up to ``degree`` of each node's proposed neighbours: the nearest left is kept, and drops those it is ``relax`` times nearer to."""
    blank = len(points) - 1
    proposed = _distinct(proposed, blank)
    proposed[proposed == nodes[:, None]] = blank
    theirs = points[proposed]
    square = np.float32(np.dot(points[0], points[0]))
    gap = lambda to: np.maximum(2 * (square - np.matmul(theirs, points[to][:, :, None])[:, :, 0]), 0)
    own = gap(nodes)
    own[proposed == blank] = np.inf
    kept, rows, alive = np.full((len(nodes), degree), blank), np.arange(len(nodes)), own.copy()
    for i in range(degree):
        best = alive.argmin(axis=1)
        some = alive[rows, best] < np.inf
        if not some.any():
            break
        kept[some, i] = proposed[rows[some], best[some]]
        alive[gap(kept[:, i]) * np.float32(relax * relax) <= own] = np.inf
        alive[rows, best] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relax: float = RELAX, seed: int = 5) -> tuple[np.ndarray, int]:
    """Links of every node (and of the blank one) and the entry, the node nearest to the middle."""
    n = len(points) - 1
    links = np.full((n + 1, degree), n)
    entry = int((points[:n] @ points[:n].mean(axis=0)).argmax())
    order = np.random.default_rng(seed).permutation(n)
    order = np.concatenate([[entry], order[order != entry]])
    at = 1
    while at < n:  # batches grow with the graph
        nodes = order[at:at + min(at, 512)]
        at += len(nodes)
        followed = beam_search(points, links, entry, points[nodes], min(beam, n))[2]
        beside = points[nodes] @ points[nodes].T  # nodes of one batch may be neighbours too
        peers = nodes[np.argpartition(-beside, min(16, len(nodes)) - 1, axis=1)[:, :16]]
        links[nodes] = robust_prune(points, nodes, np.concatenate([followed, peers], axis=1), degree, relax)
        # link back; a node with too many links is pruned
        to, by = links[nodes].ravel(), np.repeat(nodes, degree)
        to, by = to[to < n], by[to < n]
        order_by = np.lexsort((-np.einsum("ij,ij->i", points[to], points[by]), to))
        to, by = to[order_by], by[order_by]
        held, first, times = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, times)
        back = np.full((len(held), degree), n)
        fits = place < degree
        back[np.repeat(np.arange(len(held)), times)[fits], place[fits]] = by[fits]
        both = _distinct(np.concatenate([links[held], back], axis=1), n)
        full = (both < n).sum(axis=1) > degree
        links[held[~full]] = np.sort(both[~full], axis=1)[:, :degree]
        links[held[full]] = robust_prune(points, held[full], both[full], degree, relax)
    return links, entry


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = np.concatenate([c.flatten().to_numpy() for c in column.chunks] or [np.zeros(0)])
    return flat.reshape(len(column), -1)


def sound_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, v) of vectors that can be compared, one row per id.

    Left out are null ids and vectors that are null, empty, zero, or hold null or
    non-finite components.  Of different vectors with one id the smallest counts.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(
        F.col("embedding").cast("array<double>"), lambda x: x + F.lit(0.0)).alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    return rows.where(F.col("vec_id").isNotNull() & sound).groupBy("vec_id").agg(F.min("v").alias("v"))


def build_index(vectors: DataFrame, k: int = 20, shard: int = SHARD) -> DataFrame:
    """A stored graph index of ``vectors`` (vec_id, v): one row per distinct vector.

    Columns: dim, shard, node, entry, links, v, and ids, the vector's ``k`` + 1 smallest ids; more
    of them can't be among the ``k`` nearest of any query.
    """
    order = Window.partitionBy("v").orderBy("vec_id")
    nodes = staged(vectors.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
                   .groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "nodes").withColumn("dim", F.size("v"))
    totals = nodes.groupBy("dim").agg(F.count("*").alias("n"))
    dealt = nodes.join(totals, "dim").withColumn("shard", F.pmod(F.xxhash64("v"), F.ceil(F.col("n") / shard)).cast("int"))
    tasks = 2 * nodes.count() // shard + 1  # a graph takes long for its size, so shards don't wait for each other in one task

    def graph(table: pa.Table) -> pa.Table:
        links, entry = build_graph(on_sphere(_matrix(table["v"])))
        n = len(table)
        lists = pa.ListArray.from_arrays(np.arange(0, n * links.shape[1] + 1, links.shape[1], dtype=np.int32), links[:n].astype(np.int32).ravel())
        return table.select(["dim", "shard", "ids", "v"]).append_column("node", pa.array(np.arange(n, dtype=np.int32))).append_column(
            "entry", pa.array(np.full(n, entry, np.int32))).append_column("links", lists)

    return staged(dealt.select("dim", "shard", "ids", "v").repartition(tasks, "dim", "shard").groupBy("dim", "shard").applyInArrow(
        graph, "dim int, shard int, ids array<long>, v array<double>, node int, entry int, links array<int>"), "graph-index")


def _search(nodes: np.ndarray, points: np.ndarray, links: np.ndarray, entry: int, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For some queries at a time, the best nodes and their exact inner products, unfilled places at -inf."""
    short = np.zeros((len(queries), points.shape[1]), np.float32)
    short[:, :-1] = queries / np.abs(queries).max(axis=1, keepdims=True)
    n, k = len(nodes), min(k, len(nodes))
    audit = np.random.default_rng(7).permutation(len(queries))[:AUDITED]
    truth = np.argpartition(-(queries[audit] @ nodes.T), k - 1, axis=1)[:, :k]
    beam = min(n, max(BEAM, 2 * k))
    while beam < n:
        ids = beam_search(points, links, entry, short[audit], beam)[0]
        if (truth[:, :, None] == ids[:, None, :]).any(axis=2).mean() >= RECALL:
            break
        beam = min(n, 2 * beam)
    for at in range(0, len(queries), 512):
        some = slice(at, at + 512)
        if beam < n:
            ids = beam_search(points, links, entry, short[some], beam)[0]
        else:  # nothing is saved by a walk over all nodes
            ids = np.broadcast_to(np.arange(n), (len(queries[some]), n))
        exact = np.full(ids.shape, -np.inf)
        for j in range(len(ids)):
            found = ids[j] < n
            exact[j, found] = nodes[ids[j, found]] @ queries[at + j]
        yield at, ids, exact


def nearest(index: DataFrame, queries: DataFrame, k: int = 20, block: int = BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest indexed vectors found for each row of ``queries`` (vec_id, v).

    Ranks run from 1, by inner product in double precision, ties by vec_id.  The query's
    own id is no neighbour.  Only vectors of equal dimension are compared; with
    fewer than ``k`` candidates all are returned.
    """
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("v"), F.size("v").alias("dim"))
    blocks = asked.groupBy("dim").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    shards = index.groupBy("dim").agg((F.max("shard") + 1).alias("shards"))
    upto = lambda c: F.explode(F.sequence(F.lit(0), F.col(c) - 1))
    asked = (asked.join(blocks, "dim").join(shards, "dim").withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks").cast("int"))
             .select("dim", upto("shards").alias("shard"), "block", "query_id", "v"))
    held = index.join(blocks, "dim").select("dim", "shard", upto("blocks").alias("block"), "node", "entry", "links", "ids", "v")

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(held) and len(asked):
            held = held.sort_by("node")
            nodes, queries, own = _matrix(held["v"]), _matrix(asked["v"]), asked["query_id"].to_numpy()
            links = np.vstack([_matrix(held["links"]), np.full(DEGREE, len(held))]).astype(np.int64)
            ids = held["ids"].combine_chunks()
            ids, offsets = ids.flatten().to_numpy(), ids.offsets.to_numpy() - ids.offsets[0].as_py()
            for at, found, scores in _search(nodes, on_sphere(nodes), links, held["entry"][0].as_py(), queries, k + 1):
                best = np.argsort(-scores, axis=1)
                for j in range(len(found)):
                    order = best[j][scores[j, best[j]] > -np.inf]
                    # nodes until k + 1 ids are reached, and all that tie with the last
                    held_ids = np.cumsum(offsets[found[j, order] + 1] - offsets[found[j, order]])
                    last = min(int(np.searchsorted(held_ids, k + 1)), len(order) - 1)
                    order = order[scores[j, order] >= scores[j, order[last]]]
                    node = found[j, order]
                    near = np.concatenate([ids[offsets[i]:offsets[i + 1]] for i in node])
                    score = np.repeat(scores[j, order], offsets[node + 1] - offsets[node])
                    keep = near != own[at + j]
                    near, score = near[keep], score[keep]
                    top = np.lexsort((near, -score))[:k]
                    out["query_id"].append(np.full(len(top), own[at + j]))
                    out["vec_id"].append(near[top])
                    out["score"].append(score[top])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate([np.zeros(0, t), *out[c]]).astype(t) for c, t in kinds.items()})

    group = ["dim", "shard", "block"]
    found = held.groupBy(*group).cogroup(asked.groupBy(*group)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str, every: int = 20) -> DataFrame:
    """The 20 nearest embeddings of each one whose vec_id ``every`` divides, searched among all."""
    vectors = staged(sound_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")), "vectors")
    return nearest(build_index(vectors), vectors.where(F.col("vec_id") % every == 0))
