"""Document scores from a class-based n-gram model.

Words belong to classes, and a text's probability is the product of each
class after the context before it and of words given their class.

1. Contexts: exchange clustering moves the most frequent words, and the endings
   of all others, to the class that raises the likelihood of the corpus' bigrams
   most, until none moves.
2. Classes: every word seen ``OFTEN`` or more is counted after each context and
   moves to the class whose words follow the same contexts, in distributed
   rounds that each raise the likelihood.  Only rarer words share the class of
   their ending.

Counts are taken of every word in all training documents.  Scores need the
count and class of every word of every text.  The most frequent words travel
with the tasks; the others, which no key dominates, are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.llm.toxicity import held_out
from venue_analytics.llm.words import hash_spans, slices, text_bytes, word_spans
from venue_analytics.session import staged

CLASSES, OWN, ENDINGS = 64, 511, 512
#: Words seen this often have a class by themselves.
OFTEN = 8
#: Words whose counts and classes travel with the tasks (17 bytes each).
CARRIED = 200_000
#: The token after a text's last word; no word hashes to it but by chance.
END = 0x656E64206F662074


@dataclass(frozen=True)
class Vocabulary:
    """``own`` are the words that are contexts by themselves, ``carried`` those with known ``counts`` and ``classes``; both sorted."""
    own: np.ndarray
    carried: np.ndarray
    counts: np.ndarray
    classes: np.ndarray


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every token, an end after each text, and where texts begin (n + 1 values)."""
    data, offsets = text_bytes(part["text"])
    starts, ends, first = word_spans(data, offsets)
    at = np.arange(len(starts)) + np.repeat(np.arange(part.num_rows), np.diff(first))
    hashes = np.full(len(starts) + part.num_rows, END, np.uint64)
    endings = np.zeros(len(hashes), np.int64)
    hashes[at] = hash_spans(data, starts, ends)
    endings[at] = (hash_spans(data, np.maximum(starts, ends - 3), ends) % np.uint64(ENDINGS)).astype(np.int64)
    return hashes, endings, first + np.arange(len(first))


def _find(sorted_: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Index of each value in ``sorted_``, or -1."""
    at = np.minimum(np.searchsorted(sorted_, values), len(sorted_) - 1)
    return np.where(sorted_[at] == values, at, -1)


def _items(own: np.ndarray, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """What a context is known by: the word itself, or its ending."""
    at = _find(own, hashes)
    return np.where(at >= 0, at, len(own) + endings)


def _contexts(own: np.ndarray, of: np.ndarray, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """Class of the item before each token; the first token of a text follows an end."""
    cls = of[_items(own, hashes, endings)]
    return np.concatenate([of[_items(own, np.array([END], np.uint64), np.zeros(1, np.int64))], cls[:-1]])


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, ending, n): how often every word, and the end, occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, endings, _ = _tokens(part)
                words, one, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.record_batch({"word": words.view(np.int64), "ending": pa.array(endings[one], pa.int32()), "n": n})

    return (docs.select("text").mapInArrow(count, "word long, ending int, n long")
            .groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n")))


def item_bigrams(docs: DataFrame, own: np.ndarray) -> np.ndarray:
    """How often each item follows each other, over all texts."""
    size = len(own) + ENDINGS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, endings, _ = _tokens(part)
                item = _items(own, hashes, endings)
                before = np.concatenate([_items(own, np.array([END], np.uint64), np.zeros(1, np.int64)), item[:-1]])
                total += np.bincount(before * size + item, minlength=size * size)
        held = np.flatnonzero(total)
        yield pa.record_batch({"pair": pa.array(held, pa.int32()), "n": total[held]})

    rows = docs.select("text").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[rows["pair"].to_numpy()] = rows["n"].to_numpy()  # bounded by the number of items
    return pairs.reshape(size, size)


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = 12) -> np.ndarray:
    """Class of each item, moved one at a time to where the bigram likelihood is highest."""
    g = lambda x: x * np.log(np.maximum(x, 1))
    often = np.argsort(-bigrams.sum(axis=0), kind="stable")
    of = np.empty(len(bigrams), np.int64)
    of[often] = np.arange(len(bigrams)) % classes
    fold = lambda rows: np.stack([np.bincount(of, r, classes) for r in rows])
    joint = fold(fold(bigrams).T).T
    for _ in range(sweeps):
        moved = 0
        for i in often:
            right, left = np.bincount(of, bigrams[i], classes), np.bincount(of, bigrams[:, i], classes)
            if not left.sum() and not right.sum():
                continue
            was, self_ = of[i], bigrams[i, i]
            right[was] -= self_
            left[was] -= self_
            joint[was] -= right
            joint[:, was] -= left
            joint[was, was] -= self_
            diagonal = np.diag(joint)
            gain = ((g(joint + right) - g(joint)).sum(axis=1) + (g(joint.T + left) - g(joint.T)).sum(axis=1)
                    - (g(diagonal + right) + g(diagonal + left) - g(diagonal)) + g(diagonal + right + left + self_))
            out, into = joint.sum(axis=1), joint.sum(axis=0)
            gain -= g(out + right.sum() + self_) - g(out) + g(into + left.sum() + self_) - g(into)
            best = int(np.argmax(gain))
            if gain[best] <= gain[was] + 1e-6:
                best = was
            moved += best != was
            of[i] = best
            joint[best] += right
            joint[:, best] += left
            joint[best, best] += self_
        if not moved:
            break
    return of


def word_contexts(docs: DataFrame, own: np.ndarray, of: np.ndarray) -> DataFrame:
    """(word, ending, n, after): every word with how often it follows each context."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, endings, _ = _tokens(part)
                words, one, at = np.unique(hashes, return_index=True, return_inverse=True)
                keys, n = np.unique(at * CLASSES + _contexts(own, of, hashes, endings), return_counts=True)
                word = keys // CLASSES
                yield pa.record_batch({"word": words[word].view(np.int64), "ending": pa.array(endings[one[word]], pa.int32()),
                                       "context": pa.array(keys % CLASSES, pa.int32()), "n": n})

    # a word has at most one row per context and slice of texts, so few words never fill a task
    return (docs.select("text").mapInArrow(count, "word long, ending int, context int, n long").repartition("word")
            .groupBy("word", "context").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))
            .groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"),
                                 F.collect_list(F.struct("context", "n")).alias("after")))


def _nearest(after: pa.Array, fit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's counts after all contexts, and the class that makes them likeliest."""
    flat = after.flatten()
    row = np.repeat(np.arange(len(after)), after.value_lengths().to_numpy())
    counts = np.bincount(row * CLASSES + flat.field("context").to_numpy(), flat.field("n").to_numpy(),
                         len(after) * CLASSES).reshape(-1, CLASSES)
    return counts, np.argmax(counts @ fit, axis=1)


def word_classes(words: DataFrame, joint: np.ndarray, rounds: int = 12) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """(word, n, class) of all ``words``, the class of each ending, and how often each class follows each context.

    ``joint`` has the counts of the classes to begin with.  All words move at
    once to the class whose contexts theirs are most like (by relative
    entropy), which never lowers the likelihood, until it hardly rises.
    """
    rare = np.zeros((ENDINGS, CLASSES))
    rows = (words.where(F.col("n") < OFTEN).select("ending", F.inline("after"))
            .groupBy("ending", "context").agg(F.sum("n").alias("n")).toArrow())  # bounded by endings and contexts
    rare[rows["ending"].to_numpy(), rows["context"].to_numpy()] = rows["n"].to_numpy()
    often = words.where(F.col("n") >= OFTEN).select("after")

    def fitted(joint: np.ndarray) -> np.ndarray:
        """Log share of each context before a class; unseen ones have a small share."""
        share = (joint.sum(axis=1, keepdims=True) + 0.5) / (joint.sum() + 0.5 * CLASSES)
        return np.log((joint + share) / (joint.sum(axis=0) + 1))

    last = -np.inf
    for _ in range(rounds):
        fit = fitted(joint)

        def move(batches: Iterator[pa.RecordBatch], fit: np.ndarray = fit) -> Iterator[pa.RecordBatch]:
            total = np.zeros((CLASSES, CLASSES))
            for batch in batches:
                counts, best = _nearest(batch["after"], fit)
                np.add.at(total.T, best, counts)
            context, cls = np.nonzero(total)
            yield pa.record_batch({"context": context, "class": cls, "n": total[context, cls].astype(np.int64)})

        moved = often.mapInArrow(move, "context long, class long, n long").groupBy("context", "class").agg(F.sum("n").alias("n")).toArrow()
        joint = np.zeros((CLASSES, CLASSES))
        joint[moved["context"].to_numpy(), moved["class"].to_numpy()] = moved["n"].to_numpy()
        of_ending = np.argmax(rare @ fit, axis=1)
        np.add.at(joint.T, of_ending, rare)
        g = lambda x: (x * np.log(np.maximum(x, 1))).sum()
        likelihood = g(joint) - g(joint.sum(axis=0))
        if likelihood - last <= 1e-4 * joint.sum():
            break
        last = likelihood

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch["n"].to_numpy()
            cls = np.where(n >= OFTEN, _nearest(batch["after"], fit)[1], of_ending[batch["ending"].to_numpy()])
            yield pa.record_batch({"word": batch["word"], "n": batch["n"], "class": pa.array(cls, pa.int32())})

    return words.mapInArrow(place, "word long, n long, class int"), of_ending, joint


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc`` (all columns of ``docs``) with n_tokens, n_known, train_tokens, base_score and score.

    Scores are log10 probabilities of the whole text, learned from the texts
    of ``training``: ``base_score`` by single words, ``score`` by the class
    model.  Null and empty texts are one end.  A word never seen has the share
    of half an occurrence, in the class of its ending.
    """
    spark = docs.sparkSession
    most = word_counts(training).orderBy(F.desc("n"), "word").limit(OWN).select("word").toArrow()
    own = np.unique(np.append(most["word"].to_numpy().view(np.uint64), np.uint64(END)))
    bigrams = item_bigrams(training, own)
    of = exchange_classes(bigrams)
    fold = lambda rows: np.stack([np.bincount(of, r, CLASSES) for r in rows])
    joint = fold(fold(bigrams).T).T
    placed, of_ending, joint = word_classes(staged(word_contexts(training, own, of), "word-contexts"), joint)
    counts = staged(placed, "word-classes")

    # tokens and distinct words of each class, from the counts of all words
    tokens, types = np.zeros(CLASSES), np.ones(CLASSES)  # one type for the words never seen
    for cls, total, kinds in counts.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        tokens[cls] += total
        types[cls] += kinds
    n, distinct = int(tokens.sum()), int(types.sum()) - CLASSES
    share = (tokens + 0.5) / (n + 0.5 * CLASSES)
    follow = np.log10((joint + 2 * share) / (joint.sum(axis=1, keepdims=True) + 2))
    step = follow - np.log10(tokens + 0.5 * types)
    most = counts.orderBy(F.desc("n"), "word").limit(CARRIED).toArrow()
    words = most["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    vocabulary = Vocabulary(own, np.append(words[order], ~np.uint64(0)), np.append(most["n"].to_numpy()[order], 0),
                            np.append(most["class"].to_numpy()[order], 0).astype(np.uint8))
    shared = spark.sparkContext.broadcast((vocabulary, of, of_ending, step))  # sizes are fixed above
    base = float(np.log10(n + 0.5 * (distinct + 1)))

    @F.arrow_udf("struct<n_tokens: long, n_known: long, seen: double, classes: double, rest: array<struct<word: long, pair: int, times: int>>>")
    def locally(texts: pa.Array) -> pa.Array:
        v, of, of_ending, step = shared.value
        done = []
        for part in slices(pa.record_batch([texts], names=["text"]), "text"):
            hashes, endings, first = _tokens(part)
            before = _contexts(v.own, of, hashes, endings)
            at = _find(v.carried, hashes)
            held = at >= 0
            doc = np.repeat(np.arange(part.num_rows), np.diff(first))
            # the context and, should the word be new, the class of its ending
            pair = before[~held] * CLASSES + of_ending[endings[~held]]
            far, word = np.unique(hashes[~held], return_inverse=True)
            keys, times = np.unique((doc[~held] * CLASSES ** 2 + pair) * max(len(far), 1) + word, return_counts=True)
            pair, word = np.divmod(keys, max(len(far), 1))
            doc, pair = np.divmod(pair, CLASSES ** 2)
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(doc, np.arange(part.num_rows + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(far[word].view(np.int64)), pa.array(pair, pa.int32()), pa.array(times, pa.int32())],
                                           ["word", "pair", "times"]))
            sums = lambda x: np.add.reduceat(x, first[:-1])  # every text has its end
            done.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(first)), pa.array(sums(held.astype(np.int64))),
                 pa.array(sums(np.where(held, np.log10(v.counts[at] + 0.5), 0.0))), pa.array(sums(np.where(held, step[before, v.classes[at]], 0.0))), lists],
                ["n_tokens", "n_known", "seen", "classes", "rest"]))
        return pa.concat_arrays(done)

    # numbered rows are staged, so the numbers hold when they are joined back
    rows = staged(docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"), locally(F.col("text")).alias("at"))
                  .withColumn("row", F.monotonically_increasing_id()), "scored")
    steps = spark.createDataFrame(pa.table({"pair": pa.array(np.arange(CLASSES * CLASSES), pa.int32()), "step": step.ravel()}))
    pair = F.when(F.col("class").isNull(), F.col("pair")).otherwise(F.col("pair") - F.col("pair") % CLASSES + F.col("class"))
    rest = (rows.select("row", F.explode("at.rest").alias("r")).select("row", "r.word", "r.pair", "r.times")
            .join(counts, "word", "left").withColumn("pair", pair).join(F.broadcast(steps), "pair")
            .groupBy("row").agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"),
                                F.sum(F.col("times") * F.col("step")).alias("classes"),
                                F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("found")))
    seen = F.col("at.seen") + F.coalesce("more", F.lit(0.0))
    return rows.join(rest, "row", "left").select(
        "doc", "at.n_tokens", (F.col("at.n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), (seen - F.col("at.n_tokens") * base).alias("base_score"),
        (seen + F.col("at.classes") + F.coalesce("classes", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model and single-word scores of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_texts(docs, docs.where(~held_out(F.col("doc_id"), 5, 1)))
    return scored.select("doc.doc_id", held_out(F.col("doc.doc_id"), 5, 1).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")
