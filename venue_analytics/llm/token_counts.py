"""Token counts by a linear longest-match automaton.

The vocabulary is a trie of byte strings.  Where a word leaves the trie, a
failure link leads to the node for what remains after the longest tokens are
taken off, and a number says how many those are.  Counting therefore looks at
each byte once and never builds a piece.  All distinct words of a batch run
through the automaton side by side.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.llm.words import hash_spans, slices, text_bytes, word_spans


@dataclass(frozen=True)
class Automaton:
    """``edges`` are sorted (node * 256 + byte), ``target`` their ends; ``fail`` and ``popped`` are per node."""
    edges: np.ndarray
    target: np.ndarray
    fail: np.ndarray
    popped: np.ndarray


def build_automaton(vocabulary: Iterable[bytes]) -> Automaton:
    """The automaton of a vocabulary; bytes that it lacks count as tokens of their own."""
    tokens = {t for t in vocabulary if t} | {bytes([b]) for b in range(256)}
    step, final, depth = {}, [False], [0]
    for token in tokens:
        node = 0
        for byte in token:
            key = node * 256 + byte
            if key not in step:
                step[key] = len(final)
                final.append(False)
                depth.append(depth[node] + 1)
            node = step[key]
        final[node] = True
    fail, popped = [0] * len(final), [0] * len(final)
    for key in sorted(step, key=lambda k: depth[step[k]]):  # links lead to shorter strings
        parent, byte, node = key >> 8, key & 255, step[key]
        if final[node]:
            popped[node] = 1
            continue
        at, taken = fail[parent], popped[parent]
        while at * 256 + byte not in step:
            taken, at = taken + popped[at], fail[at]
        fail[node], popped[node] = step[at * 256 + byte], taken
    keys = np.array(sorted(step), dtype=np.int64)
    return Automaton(keys, np.array([step[k] for k in keys.tolist()], np.int32), np.array(fail, np.int32), np.array(popped, np.int32))


def _count(a: Automaton, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Tokens of each word, a blank put before it."""
    order = np.argsort(starts - ends, kind="stable")  # longest first
    starts, length = starts[order], (ends - starts)[order]
    node, total = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)

    def move(some: np.ndarray, byte: np.ndarray) -> None:
        while len(some):
            key = node[some] * 256 + byte
            at = np.minimum(np.searchsorted(a.edges, key), len(a.edges) - 1)
            hit = a.edges[at] == key
            node[some[hit]] = a.target[at[hit]]
            some, byte = some[~hit], byte[~hit]
            total[some] += a.popped[node[some]]
            node[some] = a.fail[node[some]]

    move(np.arange(len(order)), np.full(len(order), 0x20))
    shortest_first = length[::-1]
    for i in range(int(length[0]) if len(length) else 0):
        longer = len(length) - int(np.searchsorted(shortest_first, i, "right"))
        move(np.arange(longer), data[starts[:longer] + i].astype(np.int64))
    rest = np.flatnonzero(node)
    while len(rest):
        total[rest] += a.popped[node[rest]]
        node[rest] = a.fail[node[rest]]
        rest = rest[node[rest] != 0]
    out = np.empty_like(total)
    out[order] = total
    return out


def count_tokens(a: Automaton, column: pa.Array) -> np.ndarray:
    """Greedy token count of each text."""
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(data, offsets)
    _, one, which = np.unique(hash_spans(data, starts, ends, lower=False), return_index=True, return_inverse=True)
    sums = np.concatenate([[0], np.cumsum(_count(a, data, starts[one], ends[one])[which])])
    return sums[first[1:]] - sums[first[:-1]]


def with_token_counts(docs: DataFrame, vocabulary: Iterable[bytes], text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens greedy longest match gives each whole text.

    Words are split at white space and begin with a blank.  Null, empty and
    white texts have 0.  Tasks hold the automaton, whose size the vocabulary sets.
    """
    shared = docs.sparkSession.sparkContext.broadcast(build_automaton(vocabulary))

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch([texts], names=["text"])
        return pa.array(np.concatenate([count_tokens(shared.value, p["text"]) for p in slices(batch, "text")] or [np.zeros(0, np.int64)]))

    return docs.withColumn(name, tokens(F.col(text)))


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def document_token_counts(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Tokens of every document under a byte-level vocabulary; ``ranks`` defaults to the one in TOKENIZER_DIR."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_token_counts(docs, read_ranks(path)).select("doc_id", "n_tokens")
