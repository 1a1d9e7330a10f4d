"""Benchmark decontamination by latent semantic retrieval.

1. Terms are counted over all documents and all benchmark items, in a fixed
   number of hashed bins.  A term weighs little if it is common in both: words
   of an item that leaked into many documents are still rare among the items.
2. The benchmark's passages, weighted by them, are decomposed by a distributed
   randomised singular value decomposition: a random projection finds the
   range, a second pass the terms' loadings.
3. Every window of every document is placed in that latent space and compared
   with all benchmark passages by cosine.
4. Where they are close, the longest common subsequence of telling words
   decides.  A verbatim leak shares most of the item in order, by its telling
   words or by all of them; a paraphrase shares half of it and must also hold
   the item's answer.
5. Part of a longer item is a verbatim leak too: RUN consecutive words of it,
   found by their hash, or most of one of its passages in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.llm.words import hashed_words, slices

BINS = 1 << 16
RANK, OVERSAMPLE = 128, 16
HALF = 16  # words; a window is two neighbouring halves
#: Terms in more than this share of documents and of benchmark items tell little about a passage.
COMMON = 0.08
CLOSE, VERBATIM, PARAPHRASE = 0.4, 0.8, 0.5
#: So many consecutive words of an item are a leak, whatever share of it they are.
RUN = 24
#: Benchmark items handled in one pass over the documents; this bounds what tasks hold.
ITEMS_PER_PASS = 10_000
LEAK = "array<struct<item_id: long, shared: double, kind: string>>"


@dataclass(frozen=True)
class LatentIndex:
    """Term loadings (one row per bin seen in the benchmark) and the benchmark items in latent space."""
    squares: np.ndarray  # per bin: squared weight
    row: np.ndarray  # per bin: its row in loadings, or -1
    loadings: np.ndarray  # the last row is zero, for terms without one
    passages: np.ndarray  # scaled so that a copy of the passage scores 1, however well the space holds it
    item: np.ndarray  # per passage: item index
    start: np.ndarray  # per passage: its first word in the item
    item_ids: list
    words: list  # per item: word hashes
    told: list  # per item: hashes of its telling words, or of all if those are too few
    answers: list  # per item: set of word hashes
    runs: np.ndarray  # sorted hashes of all runs of the items
    run_at: np.ndarray  # per run: its item and first word there


def _bins(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BINS - 1)).astype(np.int64)


def term_counts(texts: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts, and of texts that hold a term of each bin."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(BINS + 1, np.int64), 0
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = hashed_words(part["text"])
                terms = _bins(hashes)
                for a, b in zip(first, first[1:]):
                    held = np.zeros(BINS, dtype=bool) if b - a > BINS // 8 else None
                    if held is None:
                        seen[np.unique(terms[a:b])] += 1
                    else:
                        held[terms[a:b]] = True
                        seen[:-1] += held
                n += part.num_rows
        seen[BINS] = n
        held = np.flatnonzero(seen)
        yield pa.record_batch({"bin": pa.array(held, pa.int32()), "n": seen[held]})

    rows = (texts.select("text").mapInArrow(count, "bin int, n long")
            .groupBy("bin").agg(F.sum("n").alias("n")).toArrow())  # one row per bin at most
    counts = np.zeros(BINS + 1, np.int64)
    counts[rows["bin"].to_numpy()] = rows["n"].to_numpy()
    return int(counts[BINS]), counts[:BINS]


def term_weights(docs: DataFrame, items: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Weight of every term bin, and whether it is telling.

    A benchmark term has the larger of its inverse frequencies among documents
    and among items, so neither wide leaks nor a small table make it worthless.
    No term weighs more than one of a single item, or the words around a widely
    leaked item would outweigh it.
    """
    (n, held), (m, own) = term_counts(docs), term_counts(items)
    weight = np.minimum(np.log((n + 1) / np.maximum(held, 1)), np.log(m + 1))
    weight = np.where(own > 0, np.maximum(weight, np.log((m + 1) / np.maximum(own, 1))), weight)
    return weight, (held <= COMMON * n) | ((own > 0) & (own <= max(1, COMMON * m)))


def _runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every RUN consecutive words of one text."""
    out, base, size = hashes, 0x9E3779B97F4A7C15, 1
    for times in (3, 2, 2, 2):  # runs of 3, 6, 12 and 24 words
        turn, n = np.uint64(pow(base, size, 2**64)), max(0, len(out) - (times - 1) * size)
        joined = out[:n]
        for k in range(1, times):
            joined = joined * turn + out[k * size:k * size + n]
        out, size = joined, size * times
    inside = np.ones(len(out), dtype=bool)
    for end in first[1:-1].tolist():  # runs that reach into the next text
        inside[max(0, end - RUN + 1):end] = False
    at = np.flatnonzero(inside)
    return out[at], at


def _passages(hashes: np.ndarray, first: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """(item, first word, term bins) of each window of each item."""
    out = []
    for i, (a, b) in enumerate(zip(first, first[1:])):
        for at in range(0, max(1, b - a - HALF), HALF):
            if b > a:
                out.append((i, at, _bins(hashes[a + at:min(b, a + at + 2 * HALF)])))
    return out


def _summed(rows: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the vectors of rows (key, vector) by key; keys are fewer than BINS."""
    def add(table: pa.Table) -> pa.Table:
        keys, where = np.unique(table["key"].to_numpy(), return_inverse=True)
        total = np.zeros((len(keys), width))
        np.add.at(total, where, np.concatenate([c.values.to_numpy() for c in table["vector"].chunks]).reshape(-1, width))
        return pa.table({"key": keys, "vector": pa.FixedSizeListArray.from_arrays(total.ravel(), width).cast(pa.list_(pa.float64()))})

    out = rows.groupBy(F.pmod("key", F.lit(64))).applyInArrow(add, "key int, vector array<double>").toArrow()
    vectors = np.array(out["vector"].to_pylist(), dtype=float).reshape(-1, width)
    return out["key"].to_numpy(), vectors


def latent_loadings(texts: DataFrame, weight: np.ndarray, rank: int = RANK) -> tuple[np.ndarray, np.ndarray]:
    """Bins and their loadings: the leading right singular vectors of the weighted passages of ``texts`` (text)."""
    width = rank + OVERSAMPLE
    shared = texts.sparkSession.sparkContext.broadcast(weight)
    weigh = lambda terms: (lambda t, n: (t, n * shared.value[t]))(*np.unique(terms, return_counts=True))
    listed = lambda x: pa.FixedSizeListArray.from_arrays(np.ascontiguousarray(x, dtype=float).ravel(), width).cast(pa.list_(pa.float64()))

    def projected(batch: pa.RecordBatch, random: np.ndarray) -> Iterator[tuple]:
        for _, _, terms in _passages(*hashed_words(batch["text"])):
            t, w = weigh(terms)
            yield t, w, w @ random[t]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random, gram = np.random.default_rng(11).standard_normal((BINS, width)), np.zeros((width, width))
        for batch in batches:
            for _, _, y in projected(batch, random):
                gram += np.outer(y, y)
        yield pa.record_batch({"key": pa.array(np.arange(width), pa.int32()), "vector": listed(gram)})

    keys, gram = _summed(texts.mapInArrow(spread, "key int, vector array<double>"), width)
    values, vectors = np.linalg.eigh(gram[np.argsort(keys)])
    solid = values > max(values.max(), 1e-12) * 1e-9
    whiten = np.zeros((width, width))
    whiten[:, :solid.sum()] = vectors[:, solid] / np.sqrt(values[solid])

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(11).standard_normal((BINS, width))
        for batch in batches:
            total = np.zeros((BINS, width))
            for t, w, y in projected(batch, random):
                total[t] += np.outer(w, y @ whiten)
            held = np.flatnonzero(total.any(axis=1))
            yield pa.record_batch({"key": pa.array(held, pa.int32()), "vector": listed(total[held])})

    bins, terms = _summed(texts.mapInArrow(load, "key int, vector array<double>"), width)
    values, turn = np.linalg.eigh(terms.T @ terms)
    lead = np.argsort(-values)[:rank]
    lead = lead[values[lead] > max(values.max(initial=0), 1e-12) * 1e-9]
    return bins, (terms @ turn[:, lead]) / np.sqrt(values[lead])


def _answer(text: str) -> str:
    """What follows an item's last question mark, or else its last sentence."""
    pieces = [p for p in text.replace("?", ".").replace("\n", ".").split(".") if p.strip()]
    return pieces[-1] if pieces else ""


def build_index(items: list, bins: np.ndarray, loadings: np.ndarray, weight: np.ndarray, telling: np.ndarray) -> LatentIndex:
    """Place benchmark items (item_id, text, answer or None) in the latent space."""
    row = np.full(BINS, -1, np.int32)
    row[bins] = np.arange(len(bins))
    weighted = np.append(loadings * weight[bins][:, None], np.zeros((1, loadings.shape[1])), axis=0).astype(np.float32)
    hashes, first = hashed_words(pa.array([r[1] or "" for r in items], pa.string()))
    answers, ends = hashed_words(pa.array([r[2] or _answer(r[1] or "") for r in items], pa.string()))
    words = [hashes[a:b] for a, b in zip(first, first[1:])]
    told = [w[telling[_bins(w)]] for w in words]
    runs, run_at = _runs(hashes, first)
    run_item = np.searchsorted(first, run_at, "right") - 1
    order = np.argsort(runs, kind="stable")
    passages = _passages(hashes, first)
    placed = np.zeros((len(passages), loadings.shape[1]), np.float32)
    for i, (_, _, terms) in enumerate(passages):
        placed[i] = weighted[row[terms]].sum(axis=0)
    squares = weight**2
    length, whole = (placed**2).sum(axis=1), np.array([np.sqrt(squares[p[2]].sum()) for p in passages])
    full = length > 1e-9
    return LatentIndex(squares, row, weighted, placed[full] * (whole[full] / length[full])[:, None].astype(np.float32),
                       np.array([p[0] for p in passages], int)[full], np.array([p[1] for p in passages], int)[full],
                       [r[0] for r in items], [w.tolist() for w in words], [(t if len(t) >= 4 else w).tolist() for t, w in zip(told, words)],
                       [set(answers[a:b].tolist()) for a, b in zip(ends, ends[1:])],
                       runs[order], np.stack([run_item, run_at - first[run_item]], axis=1)[order])


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, a whole row of the table per step in one integer."""
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    whole = (1 << len(a)) - 1
    row = whole
    for y in b:
        hit = row & places.get(y, 0)
        row = ((row + hit) | (row - hit)) & whole
    return len(a) - row.bit_count()


def _judge(index: LatentIndex, item: int, start: int, region: np.ndarray, near: np.ndarray) -> tuple[float, str | None]:
    """Share of the item found in order in a stretch of words, and the kind of leak it is.

    ``near`` are the words close to where the item's passage from word ``start`` may be.
    """
    words, told, stretch = index.words[item], index.told[item], region.tolist()
    held = set(stretch)

    def share(part: list, least: float) -> float:
        """Share of the words found in order, or 0 if too few of them are there in any order."""
        enough = sum(map(held.__contains__, part)) >= least * len(part)
        return common_subsequence(part, stretch) / len(part) if enough else 0.0

    shared = share(told, PARAPHRASE)
    if shared < VERBATIM and len(told) < len(words):  # copies that all lack the same words leave only those rare
        whole = share(words, VERBATIM)
        shared = whole if whole >= VERBATIM else shared
    if shared >= VERBATIM:
        return shared, "verbatim"
    part = words[start:start + 2 * HALF]
    if RUN <= len(part) < len(words) and sum(map(held.__contains__, part)) >= VERBATIM * len(part):
        if common_subsequence(part, near.tolist()) >= VERBATIM * len(part):
            return common_subsequence(words, stretch) / len(words), "verbatim"
    answer = index.answers[item]
    if shared >= PARAPHRASE and answer and 2 * len(answer & held) >= len(answer):
        return shared, "paraphrase"
    return shared, None


def _latent_windows(index: LatentIndex, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Latent vector and first word of every window that holds benchmark terms.

    Vectors are divided by the length of the window's whole term vector, words
    unknown to the benchmark included, so a window that shares a single word
    with it lies far from every passage.
    """
    counts = np.diff(first)
    halves = -(-counts // HALF)
    begin = np.concatenate([[0], np.cumsum(halves)])
    of = np.repeat(np.arange(len(counts)), counts)
    half = begin[of] + (np.arange(len(hashes)) - first[of]) // HALF
    terms = _bins(hashes)
    known = np.full((HALF, begin[-1] + 1), -1, np.int32)
    known[(np.arange(len(hashes)) - first[of]) % HALF, half] = index.row[terms]
    total = np.zeros((begin[-1] + 1, index.loadings.shape[1]), np.float32)
    for rows in known:
        total += index.loadings[rows]
    weight = np.bincount(half, index.squares[terms], begin[-1] + 1)
    last = np.zeros(begin[-1] + 1, dtype=bool)
    last[begin[1:] - 1] = True
    for values in (total, weight):  # each half takes in its right neighbour of the same text
        values[:-1][~last[:-1]] += values[1:][~last[:-1]]
    full = np.flatnonzero(total.any(axis=1))
    doc = np.searchsorted(begin, full, "right") - 1
    return total[full] / np.sqrt(weight[full, None]).astype(np.float32), first[doc] + (full - begin[doc]) * HALF


def find_leaks(index: LatentIndex, column: pa.Array) -> list[list[dict]]:
    """The benchmark items that each text leaks."""
    hashes, first = hashed_words(column)
    windows, at = _latent_windows(index, hashes, first)
    found: list[dict] = [{} for _ in range(len(column))]

    def look(at: int, item: int, start: int, run: bool = False) -> None:
        """Judge whether the text holds, near word ``at``, what the item has from word ``start``."""
        doc = int(np.searchsorted(first, at, "right")) - 1
        best = found[doc].get(item, (0, ""))
        if best[1] == "verbatim" and (run or best[0] >= VERBATIM):
            return
        low, high, size = int(first[doc]), int(first[doc + 1]), len(index.words[item])
        slack = 2 * HALF + size // 4
        region = hashes[max(low, at - start - slack):min(high, at - start + size + slack)]
        shared, kind = _judge(index, item, start, region, hashes[max(low, at - HALF):min(high, at + 3 * HALF)])
        if run and kind != "verbatim":
            shared, kind = common_subsequence(index.words[item], region.tolist()) / size, "verbatim"
        if kind and (kind == "verbatim", shared) > (best[1] == "verbatim", best[0]):
            found[doc][item] = (shared, kind)

    if len(index.runs):
        runs, places = _runs(hashes, first)
        held = np.flatnonzero(index.runs[np.minimum(np.searchsorted(index.runs, runs), len(index.runs) - 1)] == runs)
        for run, place in zip(runs[held], places[held].tolist()):
            equal = slice(np.searchsorted(index.runs, run), np.searchsorted(index.runs, run, "right"))
            for item, start in index.run_at[equal].tolist():
                look(place, item, start, run=True)
    step = max(1, 4_000_000 // max(1, len(index.passages)))
    for i in range(0, len(windows), step):
        for w, p in np.argwhere(windows[i:i + step] @ index.passages.T >= CLOSE).tolist():
            look(int(at[i + w]), int(index.item[p]), int(index.start[p]))
    return [[{"item_id": index.item_ids[i], "shared": s, "kind": k} for i, (s, k) in sorted(d.items())] for d in found]


def _leak_column(index: Broadcast) -> Column:
    @F.arrow_udf(LEAK)
    def leaks(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(pa.record_batch([texts], names=["text"]), "text"):
            out += find_leaks(index.value, part["text"])
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("shared", pa.float64()), ("kind", pa.string())])))

    return leaks(F.col("text"))


def with_leaks(docs: DataFrame, benchmark: DataFrame, name: str = "leaks") -> DataFrame:
    """``docs`` with the benchmark items each text leaks: (item_id, shared, kind).

    ``benchmark`` has item_id, text and, if known, answer.  Null, empty and
    unrelated texts have an empty list, as all texts have for an empty
    benchmark; items without words match nothing.  Items are taken in passes
    of bounded size, so a larger benchmark means more passes, not larger tasks.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select(F.col("item_id").cast("long"), "text", answer.alias("answer")).where("text is not null")
    passes = -(-items.count() // ITEMS_PER_PASS)
    if not passes:
        return docs.withColumn(name, F.array().cast(LEAK))
    weight, telling = term_weights(docs, items)
    bins, loadings = latent_loadings(items.select("text"), weight)
    parts = []
    for i in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        parts.append(_leak_column(docs.sparkSession.sparkContext.broadcast(build_index(some, bins, loadings, weight, telling))))
    return docs.withColumn(name, F.concat(*parts))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that leak no benchmark item."""
    found = with_leaks(docs.select(F.struct("*").alias("doc"), "text"), benchmark)
    return found.where(F.size("leaks") == 0).select("doc.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of it found and the kind of leak."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = with_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
