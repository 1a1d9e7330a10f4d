"""Infilling, spelling variants and nearest vectors against plain versions, on small rows made up here."""

from __future__ import annotations

import collections
import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from venue_analytics.llm import infilling, neighbours, variants


# ------------------------------------------------------------- infilling --

TEXTS = [(1, "one\ntwo\n\nfour"), (2, None), (3, ""), (4, "no line end"), (5, "\n\n\n"), (6, "a mark <S> inside\nb"),
         (7, "windows\r\nlines\r\n"), (8, "é\n漢字\n😀 end"), (8, "é\n漢字\n😀 end"), (None, "no id\nhere"), (9, "<\nP>\nM>"),
         (10, "long line " * 50_000 + "\n" + "short\n" * 20_000)]


def _plain_cut(key, text):
    """The same cut with a loop over lines."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    h = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    a, b = sorted(int(h[i:i + 8], 16) % (len(units) + 1) for i in (0, 8))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text or ""
    if int(h[24:32], 16) % 100 < 50:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_infilling_equals_a_loop_and_can_be_undone(spark):
    docs = spark.createDataFrame([(i, t, "own", 5) for i, t in TEXTS], "doc_id long, text string, output string, n int")
    rows = (infilling.with_infilling(docs).withColumn("back", infilling.restored(F.col("infilling.form"), F.col("infilling.output")))
            .collect())
    assert len(rows) == len(TEXTS) and all(r.output == "own" and r.n == 5 for r in rows)
    for r in rows:
        assert tuple(r.infilling) == _plain_cut(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert infilling.with_infilling(docs.limit(0)).count() == 0


def test_infilling_rates_and_units(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"))
    plan = infilling.Plan(unit=r"\S+ ?", cut=50, suffix_first=0)
    forms = {r.form: r["count"] for r in infilling.with_infilling(docs, plan).groupBy("infilling.form").count().collect()}
    assert set(forms) == {"plain", "psm"} and abs(forms["plain"] - 1000) < 150
    with pytest.raises(Exception, match="no sequence of units"):
        infilling.with_infilling(docs, infilling.Plan(unit="[a-c ]")).collect()


def test_document_infilling_job(spark, sf):
    rows = infilling.document_infilling(spark, sf).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        expected = _plain_cut(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == expected[:4]
        assert r.output_sha256 == hashlib.sha256(expected[4].encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


# -------------------------------------------------------------- variants --

def _near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _plain_variants(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in form.items() if counts[v] >= 2 * counts[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w
    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("part", [variants.PART, 300])
def test_variants_equal_all_pairs(spark, part):
    r = np.random.default_rng(4)
    words = {"".join(r.choice(list("abé"), r.integers(1, 8))) for _ in range(500)}
    words |= {"a", "b", "ab", "commonstart" + "x" * 60, "commonstart" + "x" * 61}
    words |= {"commonstart" + c + d for c in "abcdefgh" for d in "abcdefgh"}  # one half shared by many
    counts = {w: int(r.integers(3, 500)) for w in sorted(words)}
    rows = variants.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), part=part).collect()
    assert {tuple(x) for x in rows} == _plain_variants(counts) and len(rows) == len(counts)


def test_long_chains_of_forms_lead_to_their_root(spark):
    chain = [("aaaaaaaaaaaa"[:i] + "bbbbbbbbbbbb"[i:], 3 * 2**i) for i in range(13)]
    rows = variants.spelling_variants(spark.createDataFrame(chain, "word string, n long")).collect()
    assert {x.root for x in rows} == {"a" * 12} and len(rows) == 13


def test_words_of_odd_texts(spark):
    texts = [None, "", "123 -- \n", "Straße STRASSE Ärger ÄRGER", "Straße straße l'été", "word" * 30_000]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    counts = {r.word: r.n for r in variants.word_counts(rows, least=1).collect()}
    assert counts == {"straße": 3, "strasse": 1, "Ärger": 2, "word" * 30_000: 1}  # only A-Z is lower-cased
    assert variants.word_counts(rows).count() == 1
    assert variants.spelling_variants(variants.word_counts(rows.limit(0))).count() == 0
    with pytest.raises(ValueError):
        variants.spelling_variants(variants.word_counts(rows), ratio=1)


# ------------------------------------------------------------ neighbours --

def _vectors(spark, rows):
    return spark.createDataFrame([(i, v, "own") for i, v in rows], "vec_id long, embedding array<double>, score string")


def _search(spark, rows, k=20, every=5, **sizes):
    vectors = neighbours.sound_vectors(_vectors(spark, rows)).checkpoint()
    index = neighbours.build_index(vectors, k, sizes.get("shard", neighbours.SHARD))
    found = neighbours.nearest(index, vectors.where(F.col("vec_id") % every == 0), k, sizes.get("block", neighbours.BLOCK))
    out = collections.defaultdict(list)
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r["rank"])):
        out[r.query_id].append((r["rank"], r.vec_id, r.score))
    return out


def _all_pairs(rows, k, every):
    ids, m = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    out = {}
    for q in np.flatnonzero(ids % every == 0):
        score, other = m @ m[q], ids != ids[q]
        order = np.lexsort((ids[other], -score[other]))[:k]
        out[ids[q]] = list(zip(ids[other][order].tolist(), score[other][order].tolist()))
    return out


def test_neighbours_of_clusters_of_all_lengths(spark):
    """Vectors of very different length, several shards and blocks: recall against all pairs."""
    r = np.random.default_rng(1)
    centres = r.normal(size=(40, 24))
    m = (centres[r.integers(0, 40, 6000)] + 0.2 * r.normal(size=(6000, 24))) * r.uniform(0.2, 5, (6000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(m)]
    found, truth = _search(spark, rows, shard=2500, block=500), _all_pairs(rows, 20, 5)
    assert set(found) == set(truth)
    hits = sum(len({v for _, v, _ in found[q]} & {v for v, _ in truth[q]}) for q in truth)
    assert hits >= 0.95 * 20 * len(truth)
    for q, got in found.items():
        assert [g[0] for g in got] == list(range(1, 21)) and q not in [g[1] for g in got]
        assert all(abs(s - m[q] @ m[v]) < 1e-9 for _, v, s in got)


def test_copies_odd_vectors_and_few_candidates(spark):
    copies = [(i, [1.0, 0.5]) for i in range(100, 160)]
    odd = [(0, None), (5, []), (10, [0.0, -0.0]), (15, [1.0, None]), (20, [float("nan"), 1.0]), (25, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    others = [(1, [-1.0, 0.0]), (30, [0.0, 1.0]), (30, [0.0, 1.0]), (35, [1.0, 2.0, 3.0]), (36, [3.0, 2.0, 1.0])]
    found = _search(spark, copies + odd + others)
    assert set(found) == {30, 35, *range(100, 160, 5)}
    assert [v for _, v, _ in found[110]] == [*range(100, 110), *range(111, 121)]
    assert [v for _, v, _ in found[35]] == [36]
    assert _search(spark, odd) == {}


def test_embedding_neighbours_job(spark, sf):
    rows = neighbours.embedding_neighbours(spark, sf).collect()
    table = [(r.vec_id, np.array(r.embedding, float)) for r in spark.read.parquet(f"{sf}/embeddings.parquet").collect()]
    truth = _all_pairs(table, 20, 20)
    found = collections.defaultdict(set)
    for r in rows:
        found[r.query_id].add(r.vec_id)
    assert set(found) == set(truth)
    assert sum(len(found[q] & {v for v, _ in truth[q]}) for q in truth) >= 0.9 * 20 * len(truth)
