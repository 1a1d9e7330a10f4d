"""Near-duplicate documents by b-bit MinHash.

1. Every text becomes its set of word shingles.  Documents with equal sets
   form a class and are compared once.
2. Each set keeps the minima of many hash functions.  Runs of minima (bands)
   bring similar sets together; of each minimum one bit is packed into a short
   signature.
3. Sets that share bands, directly or through others, form a candidate group.
   Within it, signatures estimate the similarity of pairs by counting equal
   bits, corrected for bits that agree by chance.  Pairs that may reach the
   threshold are confirmed on the full sets, best estimates first, and pairs
   that are already connected are passed over.
4. A large group is cut into blocks.  A few of its members visit every block
   and tie the blocks together.  Members still apart from the group's largest
   component are then dealt into parties, and every party is compared with the
   residents of every block, so no link between components is lost and no task
   holds more than a block and a party.
5. Texts are read again for members of candidate groups only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.llm.presence import presence, split_rows
from venue_analytics.llm.words import hashed_words, mix, slices
from venue_analytics.operators.components import connected_components
from venue_analytics.session import staged

#: A pair at similarity 0.8 shares none of the 45 bands of 7 minima with probability 0.00003.
BANDS, ROWS, HASHES = 45, 7, 320
#: Estimates this far below the threshold (four standard errors of 320 bits) rule a pair out.
MARGIN = 0.14
#: A block has about this many members, or shingles if its texts are long.
BLOCK, BLOCK_SHINGLES, VISITORS = 256, 1 << 18, 8
#: Blocks that are taken as one when parties visit: fewer copies of each text for larger tasks.
WIDE = 8

_SEED = np.random.default_rng(5)
_FLIP = _SEED.integers(0, 2**32, HASHES, dtype=np.uint32)
_FACTOR = _SEED.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and where each text's begin (n + 1 values).

    A text with fewer words than a shingle has its whole sequence as the only
    one; a text without words has none.
    """
    hashes, first = hashed_words(column)
    counts = np.diff(first)
    size = np.maximum(counts - words + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(size)])
    of = np.repeat(np.arange(len(size)), size)
    at = np.arange(begins[-1]) - begins[of] + first[of]
    length = np.minimum(counts, words)[of]
    out = length.astype(np.uint64)
    for k in range(words):
        inside = length > k
        out[inside] = mix(out[inside] * np.uint64(0x9E3779B97F4A7C15) + hashes[at[inside] + k])
    kept = [np.unique(out[a:b]) for a, b in zip(begins, begins[1:])]
    return (np.concatenate(kept) if kept else out), np.concatenate([[0], np.cumsum([len(x) for x in kept])]).astype(np.int64)


def _minima(sets: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over each (non-empty) set: one row per function."""
    short = (sets >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat((short ^ f) * m, begins[:-1]) for f, m in zip(_FLIP, _FACTOR)])


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document: set size, two fingerprints of the set, band keys and the packed signature."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets, begins = shingle_sets(part["text"], words)
                size = np.diff(begins)
                full = np.flatnonzero(size)
                n, prints = part.num_rows, np.zeros((2, part.num_rows), np.uint64)
                bands, bits = np.zeros((0, BANDS), np.uint64), np.zeros((0, HASHES // 64), np.int64)
                if len(full):
                    edges = np.append(begins[full], begins[-1])
                    prints[0, full] = np.add.reduceat(sets, edges[:-1])
                    prints[1, full] = np.add.reduceat(mix(sets), edges[:-1])
                    low = _minima(sets, edges)
                    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64)[:, None], (BANDS, len(full)))
                    for r in range(ROWS):
                        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + low[r:BANDS * ROWS:ROWS])
                    bands = keys.T
                    bits = np.ascontiguousarray(np.packbits(((low * np.uint32(0x9E3779B1)) >> np.uint32(31)).astype(bool).T, axis=1)).view(np.int64)
                lists = lambda x: pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(np.where(size > 0, x.shape[1], 0))]), pa.int32()),
                    pa.array(np.ascontiguousarray(x).ravel().view(np.int64)))
                yield pa.record_batch({"doc_id": part["doc_id"], "n_shingles": pa.array(size), "print1": pa.array(prints[0].view(np.int64)),
                                       "print2": pa.array(prints[1].view(np.int64)), "bands": lists(bands), "bits": lists(bits)})

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, print1 long, print2 long, bands array<long>, bits array<long>")


def _forest(ids: np.ndarray, part: np.ndarray, party: np.ndarray, sizes: np.ndarray, bits: np.ndarray, sets: list,
            percent: int) -> list[tuple[int, int]]:
    """Confirmed links that connect whatever the threshold connects among these rows.

    Rows of equal ``part`` are connected already.  With a ``party`` among the
    rows, its members are compared with the others only; else all rows are
    compared with each other.
    """
    root = {p: p for p in part.tolist()}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    made, pairs = {}, []
    order = np.argsort(party, kind="stable")
    visitors = int(party.sum())
    residents = len(ids) - visitors
    for at in range(residents):  # one row against the party, or against all later ones
        i, others = order[at], order[residents if visitors else at + 1:]
        equal = 1 - np.bitwise_count(bits[i] ^ bits[others]).sum(axis=1) / HASHES
        likeness = 2 * equal - 1  # half of the bits agree by chance
        later = sizes[others]
        may = ((likeness >= percent / 100 - MARGIN) & (part[others] != part[i])
               & (100 * np.minimum(later, sizes[i]) >= percent * np.maximum(later, sizes[i])))
        j = np.flatnonzero(may)
        pairs.append(np.stack([-likeness[j], np.full(len(j), i), others[j]]))
    links = []
    if pairs:
        pairs = np.concatenate(pairs, axis=1)
        for i, j in pairs[1:, np.argsort(pairs[0], kind="stable")].T.astype(int).tolist():
            a, b = find(int(part[i])), find(int(part[j]))
            if a == b:
                continue
            for k in (i, j):
                if k not in made:
                    made[k] = set(sets[k].tolist())
            both = len(made[i] & made[j])
            if 100 * both >= percent * (len(made[i]) + len(made[j]) - both):
                root[b] = a
                links.append((int(ids[i]), int(ids[j])))
    return links


def _confirmed(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) among rows (block, grp, part, party, doc_id, text, bits) of equal block and grp."""
    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        links = []
        order = np.lexsort((table["doc_id"].to_numpy(), table["grp"].to_numpy()))
        group = table["grp"].to_numpy()[order]
        for at in np.split(order, np.flatnonzero(np.diff(group)) + 1):
            some = table.take(pa.array(at)).combine_chunks()
            sets, begins = shingle_sets(some["text"].combine_chunks() if isinstance(some["text"], pa.ChunkedArray) else some["text"], words)
            bits = np.array(some["bits"].to_pylist(), dtype=np.int64).view(np.uint64)
            links += _forest(some["doc_id"].to_numpy(), some["part"].to_numpy(), some["party"].to_numpy(), np.diff(begins), bits,
                             [sets[a:b] for a, b in zip(begins, begins[1:])], percent)
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})

    return rows.groupBy("block").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Two documents are linked when ``percent`` of their united shingles are
    shared.  ``component_id`` is the smallest doc_id reachable over links, and
    ``kept`` marks the document that carries it.  Texts that are null, empty or
    white space have no shingles and no links.  Rows that repeat a doc_id count
    as one document with several texts; rows without doc_id are never linked,
    have a null component and are kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = staged(_signatures(docs, words), "signatures")
    linked = signed.where("n_shingles > 0 and doc_id is not null")
    prints = ["print1", "print2", "n_shingles"]
    classes = staged(linked.groupBy(*prints).agg(F.min("doc_id").alias("rep")), "classes")
    reps = staged(linked.join(classes, prints).where("doc_id = rep").dropDuplicates(["doc_id", *prints])
                  .select("doc_id", "bands", "bits", *prints), "representatives")

    # buckets of one document end here; others become a star around their smallest document
    keyed = reps.select("doc_id", F.explode("bands").alias("band"))
    stars = keyed.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    near = keyed.join(stars.select("band", "a"), "band").select("a", F.col("doc_id").alias("b"))
    groups = connected_components(near).select(F.col("node").alias("doc_id"), F.col("component").alias("grp"))
    traits = staged(groups.join(reps.select("doc_id", "bits", *prints), "doc_id"), "traits")
    blocks = F.ceil(F.least(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES), F.count("*") / (2 * VISITORS))).cast("int")
    sizes = traits.groupBy("grp").agg(F.count("*").alias("members"), blocks.alias("blocks"))
    sought, _ = split_rows(docs, presence(traits))
    members = staged(sought.join(traits.join(sizes, "grp"), "doc_id"), "members")

    total = members.count()
    spot = lambda n: F.pmod(F.xxhash64("doc_id"), n).cast("int")
    bundles = max(1, total // BLOCK)  # small groups share a task's table
    own = F.when(F.col("blocks") <= 1, F.struct(F.lit(-1).cast("long").alias("g"), F.pmod(F.xxhash64("grp"), F.lit(bundles)).cast("int").alias("i")))
    visits = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("members")) < VISITORS
    everywhere = lambda n: F.sequence(F.lit(0), n - 1)
    columns = ["grp", "doc_id", "text", "bits"]
    first = (members.withColumn("i", F.explode(F.when(visits & (F.col("blocks") > 1), everywhere(F.col("blocks")))
                                               .otherwise(F.array(spot(F.col("blocks"))))))
             .select(F.coalesce(own, F.struct(F.col("grp").alias("g"), "i")).alias("block"), F.col("doc_id").alias("part"),
                     F.lit(0).alias("party"), *columns))
    links = staged(_confirmed(first, words, percent), "links")

    large = members.where("blocks > 1")
    if not large.isEmpty():
        parts = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("part"))
        placed = staged(large.select("grp", "doc_id", "members", "blocks").distinct().join(parts, "doc_id", "left")
                        .withColumn("part", F.coalesce("part", "doc_id")), "placed")
        main = (placed.groupBy("grp", "part").count().groupBy("grp")
                .agg(F.max_by("part", F.struct("count", "part")).alias("main"), (F.sum("count") - F.max("count")).alias("apart"))
                .where("apart > 0"))
        wide = F.ceil(F.col("blocks") / WIDE).cast("int")
        parties = F.ceil(wide * F.col("apart") / F.col("members")).cast("int")
        seats = (placed.join(main, "grp").withColumns({"wide": wide, "parties": parties})
                 .withColumn("home", spot(F.col("wide"))))
        at = lambda i, c, party: F.struct(i.alias("i"), c.alias("c"), F.lit(party).alias("party"))
        stays = F.transform(everywhere(F.col("parties")), lambda c: at(F.col("home"), c, 0))
        calls = F.transform(everywhere(F.col("wide")), lambda i: at(i, F.pmod(F.xxhash64("doc_id", F.lit(2)), "parties").cast("int"), 1))
        seats = (seats.withColumn("seat", F.explode(F.when(F.col("part") != F.col("main"), F.concat(stays, calls)).otherwise(stays)))
                 .select("doc_id", "part", "seat"))
        second = (large.join(seats, "doc_id")
                  .select(F.struct("grp", "seat.i", "seat.c").alias("block"), "part", "seat.party", *columns))
        links = links.union(staged(_confirmed(second, words, percent), "links"))
    repeated = (linked.join(classes, prints).groupBy("doc_id").agg(F.min("rep").alias("a"), F.max("rep").alias("b"))
                .where("a < b").select("a", "b"))
    found = connected_components(links.union(repeated)).select(F.col("node").alias("rep"), "component")
    labelled = classes.join(found, "rep", "left").select(*prints, F.coalesce("component", "rep").alias("component_id"))
    return (signed.select("doc_id", *prints).join(labelled, prints, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of every near-duplicate component: the one with the smallest doc_id.

    A repeated doc_id stays once.  Documents without shingles or without
    doc_id have no duplicates and all stay.
    """
    found = near_duplicates(docs, words, percent).where("doc_id is not null")
    touched = staged(found.groupBy("doc_id").agg(F.first("kept").alias("kept"), F.count("*").alias("copies"))
                     .where("not kept or copies > 1"), "touched")
    maybe, untouched = split_rows(docs, presence(touched))
    repeated = maybe.join(touched.where("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return (untouched.unionByName(maybe.join(touched.select("doc_id"), "doc_id", "left_anti"))
            .unionByName(repeated.select(*docs.columns)))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, on distinct two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=2)
