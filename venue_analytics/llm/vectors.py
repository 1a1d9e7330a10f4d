"""Near-duplicate embeddings by navigable small-world graphs.

Equal vectors of a label are compared once.  The rest of each label is cut into
shards; a hierarchical navigable small-world graph is built per shard and every
vector of the label queries every shard.  Beams widen for queries whose beam
is full of neighbours, and for all of a shard's queries until an audit against
brute force finds every neighbour.  Cosines are verified in double precision.
A task returns, per query, how many vectors it is linked with and one link of a
spanning forest, never the pairs themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.operators.components import connected_components
from venue_analytics.session import staged

LINKS, BEAM, BATCH, AUDITED = 16, 48, 512, 128
SHARD = 16_384


def _best(sims: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's k largest values."""
    return np.argpartition(-sims, k - 1, axis=1)[:, :k] if sims.shape[1] > k else np.broadcast_to(np.arange(sims.shape[1]), sims.shape)


class SmallWorld:
    """Layered neighbour graph over unit vectors; each layer holds a sixteenth of the one below."""

    def __init__(self, vectors: np.ndarray, seed: int = 3):
        self.vectors = np.vstack([vectors, np.zeros(vectors.shape[1])]).astype(np.float32)
        self.n = len(vectors)
        random = np.random.default_rng(seed)
        level = np.minimum((-np.log(random.random(self.n)) / np.log(LINKS)).astype(int), 5)
        order = random.permutation(self.n)
        self.entry = order[0]
        level[self.entry] = top = level.max()
        self.layers = [np.full((self.n + 1, 2 * LINKS if k == 0 else LINKS), self.n, np.int32) for k in range(top + 1)]
        at = 1
        while at < self.n:  # batches grow with the graph
            to = min(self.n, at + min(BATCH, max(16, at)))
            self._insert(order[at:to], level)
            at = to

    def _walk(self, queries: np.ndarray, starts: np.ndarray, layer: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes found for each query, best ones expanded first, and their cosines."""
        links, rows = self.layers[layer], np.arange(len(queries))
        seen = np.zeros((len(queries), self.n + 1), dtype=bool)
        seen[:, self.n] = True
        ids = np.full((len(queries), beam), self.n, np.int64)
        sims = np.full(ids.shape, -2.0, np.float32)
        fresh = np.zeros(ids.shape, dtype=bool)
        more = starts
        while True:
            # the same node may be reached twice in one step: keep its first place
            more = np.sort(more, axis=1)
            more[:, 1:][more[:, 1:] == more[:, :-1]] = self.n
            new = ~seen[rows[:, None], more]
            seen[rows[:, None], more] = True
            cos = np.where(new, np.matmul(self.vectors[more], queries[rows][:, :, None])[:, :, 0], -2.0)
            both = np.concatenate([sims[rows], cos], axis=1)
            keep = _best(both, beam)
            pick = lambda a, b: np.take_along_axis(np.concatenate([a, b], axis=1), keep, axis=1)
            ids[rows], fresh[rows], sims[rows] = pick(ids[rows], more), pick(fresh[rows], new), np.take_along_axis(both, keep, axis=1)
            rows = rows[fresh[rows].any(axis=1)]
            if not len(rows):
                return np.where(sims > -2, ids, self.n), sims
            open_ = np.where(fresh[rows], sims[rows], -3.0)
            chosen = _best(open_, min(4, beam))
            took = np.take_along_axis(open_, chosen, axis=1) > -3
            more = links[np.where(took, np.take_along_axis(ids[rows], chosen, axis=1), self.n)].reshape(len(rows), -1).astype(np.int64)
            fresh[rows[:, None], chosen] = False

    def _choose(self, nodes: np.ndarray, others: np.ndarray, width: int) -> np.ndarray:
        """Links of each node: half point in different directions, the rest to the nearest."""
        others = np.sort(others, axis=1)
        others[:, 1:][others[:, 1:] == others[:, :-1]] = self.n
        others[others == nodes[:, None]] = self.n
        near = np.where(others < self.n, np.matmul(self.vectors[others], self.vectors[nodes][:, :, None])[:, :, 0], -2.0)
        order = np.argsort(-near, axis=1)
        others, near = np.take_along_axis(others, order, axis=1), np.take_along_axis(near, order, axis=1)
        v = self.vectors[others]
        among = np.matmul(v, v.transpose(0, 2, 1))
        covered, score = np.full(near.shape, -2.0), near.copy()
        taken = np.zeros(len(nodes), np.int64)
        for j in range(others.shape[1]):
            apart = (near[:, j] > covered[:, j]) & (taken < width // 2) & (near[:, j] > -2)
            score[apart, j] += 4
            taken += apart
            covered[apart] = np.maximum(covered[apart], among[apart, j])
        keep = _best(score, width)
        out = np.full((len(nodes), width), self.n, np.int32)
        out[:, :keep.shape[1]] = np.where(np.take_along_axis(score, keep, axis=1) > -2, np.take_along_axis(others, keep, axis=1), self.n)
        return out

    def _insert(self, nodes: np.ndarray, level: np.ndarray) -> None:
        starts = np.full((len(nodes), 1), self.entry)
        for layer in range(len(self.layers) - 1, -1, -1):
            joins = level[nodes] >= layer
            found = np.full((len(nodes), BEAM), self.n, np.int64)
            for some, beam in ((~joins, 1), (joins, BEAM)):
                if some.any():
                    found[some, :beam] = self._walk(self.vectors[nodes[some]], starts[some], layer, beam)[0]
            starts = found
            links, fresh = self.layers[layer], nodes[joins]
            if not len(fresh):
                continue
            peers = fresh[_best(self.vectors[fresh] @ self.vectors[fresh].T, 16)]
            links[fresh] = self._choose(fresh, np.concatenate([found[joins], peers], axis=1), links.shape[1])
            to, by = links[fresh].ravel(), np.repeat(fresh, links.shape[1])
            to, by = to[to < self.n], by[to < self.n]
            order = np.lexsort((-np.einsum("ij,ij->i", self.vectors[to], self.vectors[by]), to))
            to, by = to[order], by[order]
            held, first = np.unique(to, return_index=True)
            place = np.arange(len(to)) - first[np.searchsorted(held, to)]
            back = np.full((len(held), links.shape[1]), self.n, np.int64)
            fits = place < links.shape[1]
            back[np.searchsorted(held, to[fits]), place[fits]] = by[fits]
            links[held] = self._choose(held, np.concatenate([links[held], back], axis=1), links.shape[1])

    def near(self, queries: np.ndarray, own: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, node) pairs with cosine of about ``least`` or more; ``own`` is a query's own node, or n.

        A query whose beam is full of neighbours gets a wider one.  One that
        fills that too lies in a crowd, and is compared with every node.
        """
        found = [], []
        for at in range(0, len(queries), BATCH):
            todo = np.arange(at, min(at + BATCH, len(queries)))
            for width in (beam, 4 * beam):
                starts = np.full((len(todo), 1), self.entry)
                for layer in range(len(self.layers) - 1, 0, -1):
                    starts = self._walk(queries[todo], starts, layer, 4)[0]
                ids, sims = self._walk(queries[todo], np.concatenate([starts, own[todo, None]], axis=1), 0, min(width, self.n))
                full = (sims >= least).all(axis=1) & (width < self.n)
                q, k = np.nonzero((sims >= least) & ~full[:, None])
                found[0].append(todo[q])
                found[1].append(ids[q, k])
                todo = todo[full]
                if not len(todo):
                    break
            q, k = np.nonzero(queries[todo] @ self.vectors[:self.n].T >= least)
            found[0].append(todo[q])
            found[1].append(k)
        return np.concatenate(found[0] or [np.zeros(0, int)]), np.concatenate(found[1] or [np.zeros(0, int)])


def _linked(members: np.ndarray, queries: np.ndarray, own: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All (query, member) pairs with at least the cosine, both given as unit vectors in double precision."""
    graph, short = SmallWorld(members), queries.astype(np.float32)
    audit = np.random.default_rng(7).permutation(len(queries))[:AUDITED]
    exact = int(((queries[audit] @ members.T) >= cosine).sum())
    beam = BEAM
    while True:
        q, m = graph.near(short[audit], own[audit], cosine - 1e-4, beam)
        if (np.einsum("ij,ij->i", queries[audit][q], members[m]) >= cosine).sum() >= exact or beam >= len(members):
            break
        beam *= 2
    q, m = graph.near(short, own, cosine - 1e-4, beam)
    true = np.concatenate([np.einsum("ij,ij->i", queries[q[i:i + 100_000]], members[m[i:i + 100_000]]) >= cosine
                           for i in range(0, len(q), 100_000)] or [np.zeros(0, bool)])
    return q[true], m[true]


def near_vectors(vectors: DataFrame, cosine: float = 0.98, shard: int = SHARD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors of equal label are linked at ``cosine`` or more.  A vector without
    label, null, of length zero, or with null or non-finite components is
    linked with nothing; vectors of different dimensions are never compared.
    ``component_id`` is the smallest vec_id reachable.  A null vec_id has a
    null component and is kept.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"), "label")
    sound = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
             & F.exists("v", lambda x: x != 0))
    usable = rows.where(sound).withColumn("print", F.xxhash64(F.transform("v", lambda x: x + F.lit(0.0)))).withColumn("dim", F.size("v"))
    keys = ["label", "dim", "print"]
    classes = staged(usable.groupBy(*keys).agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.min("v").alias("v")), "classes")
    totals = classes.groupBy("label", "dim").agg(F.count("*").alias("n"))
    spot = lambda n, salt: F.pmod(F.xxhash64("print", F.lit(salt)), n).cast("int")
    placed = (classes.join(totals, ["label", "dim"])
              .withColumn("shards", F.ceil(F.col("n") / shard).cast("int")).withColumn("parts", F.ceil(F.col("n") / (8 * shard)).cast("int"))
              .withColumn("home", spot(F.col("shards"), 0)).withColumn("turn", spot(F.col("parts"), 1)))
    upto = lambda n: F.sequence(F.lit(0), n - 1)
    columns = ["label", "dim", "rep", "copies", "v"]
    members = placed.select(*columns, F.col("home").alias("shard"), F.explode(upto(F.col("parts"))).alias("part"), "turn").withColumn(
        "asks", F.col("part") == F.col("turn")).withColumn("member", F.lit(True)).drop("turn")
    guests = (placed.where("shards > 1").select(*columns, F.explode(upto(F.col("shards"))).alias("shard"), F.col("turn").alias("part"), "home")
              .where("shard != home").drop("home").withColumn("asks", F.lit(True)).withColumn("member", F.lit(False)))

    def link(table: pa.Table) -> pa.Table:
        rep, copies = table["rep"].to_numpy(), table["copies"].to_numpy()
        v = np.concatenate([c.flatten().to_numpy() for c in table["v"].chunks]).reshape(len(rep), -1)
        v = v / np.abs(v).max(axis=1, keepdims=True)
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        member, asks = np.flatnonzero(table["member"].to_numpy()), np.flatnonzero(table["asks"].to_numpy())
        if not len(member) or not len(asks):
            return pa.table({"rep": pa.array([], pa.int64()), "linked": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        place = np.full(len(rep), len(member))
        place[member] = np.arange(len(member))
        q, m = _linked(v[member], v[asks], place[asks], cosine)
        q, m = asks[q], member[m]
        q, m = q[q != m], m[q != m]
        root = np.arange(len(rep))
        while True:  # smallest row reachable over these links
            low = root.copy()
            np.minimum.at(low, q, root[m])
            np.minimum.at(low, m, root[q])
            low = low[low]
            if (low == root).all():
                break
            root = low
        some = np.union1d(q, m)
        return pa.table({"rep": rep[some], "linked": np.bincount(q, copies[m], len(rep)).astype(np.int64)[some], "root": rep[root[some]]})

    found = staged(members.unionByName(guests).groupBy("label", "dim", "shard", "part")
                   .applyInArrow(link, "rep long, linked long, root long"), "links")
    # a vec_id may stand for several vectors: their links are its own
    ids = usable.select("vec_id", *keys).join(classes.select(*keys, "rep", "copies"), keys)
    repeated = ids.groupBy("vec_id").agg(F.min("rep").alias("a"), F.max("rep").alias("b")).where("a < b").select("a", "b")
    component = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")).union(repeated)).select(
        F.col("node").alias("rep"), "component")
    links = found.groupBy("rep").agg(F.sum("linked").alias("linked"))
    of = classes.join(links, "rep", "left").join(component, "rep", "left").select(
        *keys, (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    whole = rows.withColumn("print", F.when(sound, F.xxhash64(F.transform("v", lambda x: x + F.lit(0.0))))).withColumn("dim", F.size("v"))
    return (whole.select("vec_id", *keys).join(of, keys, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding at cosine 0.98."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
