"""Toxicity scores from a counterfactual-regularised classifier.

A logistic model over the words a text contains, and over their beginnings (so
inflected and coined forms are recognised), is fitted to labelled documents.
In each labelled text that names a group of people, the name is swapped for
another group's, and the fit penalises any change of score that follows.
Naming a group therefore says nothing by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.llm.words import hash_spans, mix, slices, text_bytes, word_spans
from venue_analytics.session import staged

#: Groups of interchangeable identity terms; each term is swapped for the next one of its line.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "atheists"), ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "transgender"),
    ("immigrants", "refugees", "natives"), ("old", "young"), ("disabled", "deaf", "blind"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)
#: Bytes of a word's beginning that count as features; 0 is the whole word.
BEGINNINGS = (0, 4, 5, 6)
THRESHOLD = 0.3
#: Labelled texts that the classifier is fitted to, about.
MAX_ROWS = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the score of a text without any of them."""
    features: np.ndarray
    weights: np.ndarray
    bias: float


def _word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of hashes for each kind of feature."""
    return np.stack([mix(hash_spans(data, starts, np.minimum(ends, starts + k) if k else ends) + np.uint64(k))
                     for k in BEGINNINGS])


def _identity_swaps() -> tuple[np.ndarray, np.ndarray]:
    """Features of the identity terms (sorted by whole word) and those of the terms that replace them."""
    terms = [t for line in IDENTITY_TERMS for t in line]
    others = [line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i in range(len(line))]
    hashed = []
    for words in (terms, others):
        data, offsets = text_bytes(pa.array(words))
        hashed.append(_word_features(data, offsets[:-1], offsets[1:]))
    order = np.argsort(hashed[0][0])
    return hashed[0][:, order], hashed[1][:, order]


def _present(features: np.ndarray, rows: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, index in ``wanted``) of every wanted feature a row holds, each once."""
    if not len(wanted):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    likely = np.zeros(1 << 20, dtype=bool)
    likely[wanted & np.uint64(0xFFFFF)] = True
    keep = likely[features & np.uint64(0xFFFFF)]
    rows = np.broadcast_to(rows, features.shape)[keep]
    found = features[keep]
    at = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
    hit = wanted[at] == found
    pairs = np.unique(rows[hit] * len(wanted) + at[hit])
    return pairs // len(wanted), pairs % len(wanted)


def _rows_of_words(first: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def _feature_counts(sample: DataFrame) -> DataFrame:
    """(feature, toxic, clean): labelled documents of each kind that hold a feature."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part["text"])
                starts, ends, first = word_spans(data, offsets)
                rows, label = _rows_of_words(first), part["label"].to_numpy()
                held = []
                for kind in _word_features(data, starts, ends):
                    order = np.lexsort((kind, rows))
                    k, r = kind[order], rows[order]
                    fresh = np.ones(len(k), dtype=bool)
                    fresh[1:] = (k[1:] != k[:-1]) | (r[1:] != r[:-1])
                    held.append((k[fresh], label[r[fresh]]))
                names, where = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
                toxic = np.bincount(where, np.concatenate([h[1] for h in held]), len(names))
                yield pa.record_batch({"feature": names.view(np.int64), "toxic": toxic.astype(np.int64),
                                       "clean": (np.bincount(where, minlength=len(names)) - toxic).astype(np.int64)})

    return (sample.mapInArrow(count, "feature long, toxic long, clean long")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _telling(counts: DataFrame, n_toxic: int, n_clean: int, most: int, least: int) -> np.ndarray:
    """The ``most`` features that tell the labels apart best, by likelihood ratio, sorted by hash."""
    seen = F.col("toxic") + F.col("clean")
    part = lambda k, n: F.when(k > 0, k * F.log(k * (n_toxic + n_clean) / (seen * n))).otherwise(0.0)
    best = (counts.where(seen >= least)
            .withColumn("ratio", part(F.col("toxic"), n_toxic) + part(F.col("clean"), n_clean)).where("ratio > 3")
            .orderBy(F.desc("ratio"), "feature").limit(most).select("feature").collect())
    return np.sort(np.array([r[0] for r in best], dtype=np.int64).view(np.uint64))


def _sparse(sample: DataFrame, wanted: np.ndarray) -> pa.Table:
    """Per labelled document: its label, its wanted features, and those after swapping identity terms (null if it names none)."""
    terms, others = _identity_swaps()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part["text"])
                starts, ends, first = word_spans(data, offsets)
                of, features = _rows_of_words(first), _word_features(data, starts, ends)
                swapped = features.copy()
                at = np.minimum(np.searchsorted(terms[0], features[0]), terms.shape[1] - 1)
                named = terms[0][at] == features[0]
                swapped[:, named] = others[:, at[named]]
                n, naming = part.num_rows, np.zeros(part.num_rows, dtype=bool)
                naming[of[named]] = True
                out = {"label": part["label"]}
                for name, f, kept in (("held", features, np.ones(n, dtype=bool)), ("swapped", swapped, naming)):
                    r, k = _present(f, of, wanted)
                    r, k = r[kept[r]], k[kept[r]]
                    out[name] = pa.ListArray.from_arrays(pa.array(np.searchsorted(r, np.arange(n + 1)), pa.int32()),
                                                         pa.array(k, pa.int32()), mask=pa.array(~kept))
                yield pa.record_batch(out)

    return sample.mapInArrow(rows, "label int, held array<int>, swapped array<int>").toArrow().combine_chunks()


def _fit(rows: pa.Table, n: int, penalty: float, ridge: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias with the least log loss + penalty * squared change of score under swaps."""
    label = rows["label"].to_numpy().astype(float)
    flat = lambda name: (pc.list_parent_indices(rows[name]).to_numpy(), pc.list_flatten(rows[name]).to_numpy())
    (r, k), (rs, ks) = flat("held"), flat("swapped")
    naming = pc.is_valid(rows["swapped"]).to_numpy()
    m, w, b = len(label), np.zeros(n), float(np.log((label.sum() + 0.5) / (len(label) - label.sum() + 0.5)))
    first, second = np.zeros(n + 1), np.zeros(n + 1)
    logistic = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        p = logistic(np.bincount(r, w[k], m) + b)
        q = np.where(naming, logistic(np.bincount(rs, w[ks], m) + b), p)
        change = 2 * penalty * (p - q)
        up, down = (p - label + change * p * (1 - p)) / m, -change * q * (1 - q) / m
        slope = np.append(np.bincount(k, up[r], n) + np.bincount(ks, down[rs], n) + ridge * w, (up + down).sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        w, b = w - move[:n], b - move[n]
    return w, b


def _drawn(rows: DataFrame, key: str, most: int) -> DataFrame:
    """All rows, or about ``most`` of them; a threshold on an even hash of the key keeps the sample distributed."""
    n = rows.count()
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1_000_000 * most / n)) if n > most else rows


def fit_toxicity(labelled: DataFrame, max_rows: int = MAX_ROWS, max_features: int = 4_096, least: int = 3,
                 penalty: float = 5.0) -> ToxicityModel:
    """Fit the classifier to rows (text, label 0/1).

    About ``max_rows`` rows at most are used, those with the smallest hash of their
    text; rows with a null label are left out.  The model holds at most
    ``max_features`` features, each seen in ``least`` texts or more.  Without
    rows of both labels, every text scores the share of label 1 (0 if none).
    """
    known = labelled.where("label is not null").select("text", F.col("label").cast("int").alias("label"))
    known = _drawn(known, "text", max_rows)
    kinds = {r[0]: r[1] for r in known.groupBy("label").count().collect()}
    toxic, clean = kinds.get(1, 0), kinds.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 30.0 if toxic else -30.0)
    wanted = _telling(_feature_counts(known), toxic, clean, max_features, least)
    terms, _ = _identity_swaps()
    wanted = np.union1d(wanted, terms.ravel())
    weights, bias = _fit(_sparse(known, wanted), len(wanted), penalty)
    return ToxicityModel(wanted, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 of each whole text; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    # the model's size is bounded by its largest number of features

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        model, column = shared.value, pa.Array.from_pandas(texts, type=pa.large_string())
        out = []
        for part in slices(pa.record_batch([column], names=["text"]), "text"):
            data, offsets = text_bytes(part["text"])
            starts, ends, first = word_spans(data, offsets)
            total = np.full(part.num_rows, model.bias)
            for kind in range(len(BEGINNINGS)) if len(model.features) else ():
                stop = np.minimum(ends, starts + BEGINNINGS[kind]) if kind else ends
                f = mix(hash_spans(data, starts, stop) + np.uint64(BEGINNINGS[kind]))
                r, k = _present(f, _rows_of_words(first), model.features)
                total += np.bincount(r, model.weights[k], part.num_rows)
            out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        return pd.Series(np.concatenate(out) if out else np.zeros(0))

    return docs.withColumn(name, score(F.col(text)))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_documents(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """(text, label) of documents with a toxicity label that may be learned from; a repeated id is toxic if any label says so.

    Of more than ``max_rows`` labels about that many are drawn by a hash of the id.  So
    few that every task can hold them, they pick their texts where the documents are read; the result is stored once.
    """
    marks = (labels.where("toxic is not null").where(~held_out(F.col("doc_id"), 4, 2))
             .groupBy("doc_id").agg(F.max("toxic").alias("label")))
    marks = staged(_drawn(marks, "doc_id", max_rows), "labels")
    return staged(docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id").select("text", "label"), "labelled")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the threshold; null and empty texts are judged as texts without words."""
    scored = score_toxicity(docs.select(F.struct("*").alias("doc"), "text"), fit_toxicity(labelled_documents(docs, labels)))
    return scored.where(F.col("score") < THRESHOLD).select("doc.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(labelled_documents(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
