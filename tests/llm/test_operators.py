"""Each training-data operator against a plain version, on small rows made up here, odd ones included."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from venue_analytics.llm import (
    class_model, decontamination, minhash, mixing, pages, sharding, token_counts, toxicity, vectors, words)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, size string, doc string"


def _words(seed: int, n: int, vocabulary: int = 4000) -> list[str]:
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}x" for _ in range(n)]


def _docs(spark, texts, sources=None):
    """Documents with columns named like ones the operators use inside."""
    return spark.createDataFrame([(i, t, (sources or ["s"] * len(texts))[i] if i is not None else None, "own", "own")
                                  for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(1, None, None), (2, "", "a"), (3, " \t\n ", "a"), (4, "one", "a"), (4, "one", "a"), (None, "no id here", "b"),
            (None, None, None), (5, "é ß 漢字 " * 30, "b"), (6, " ".join(_words(1, 30_000)), "b")]
    return spark.createDataFrame([(*r, "own", "own") for r in rows], DOCS)


def test_words_equal_a_regular_expression():
    texts = ["Ab c  d\n", "", None, " \x0b ", "ab AB x é", "long" * 400_000]
    hashes, first = words.hashed_words(pa.array(texts))
    plain = [WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    assert np.diff(first).tolist() == [len(w) for w in plain]
    flat = [x for w in plain for x in w]
    assert len(set(hashes.tolist())) == len(set(flat)) == len(set(zip(flat, hashes.tolist())))


def test_shards_move_only_to_the_new_one(spark, odd):
    keys = np.random.default_rng(1).integers(0, 2**64, 50_000, dtype=np.uint64)
    before, after = sharding.jump_shards(keys, 40), sharding.jump_shards(keys, 41)
    assert set(after[before != after]) == {40} and abs((before != after).mean() - 1 / 41) < 0.005
    assert np.bincount(before, minlength=40).min() > 1000
    got = sharding.assign_shards(odd, 7)
    assert got.count() == odd.count() and got.where("shard not between 0 and 6 or shard is null").count() == 0
    assert sharding.assign_shards(odd.limit(0), 7).count() == 0


def test_mix_meets_targets(spark, odd):
    r = random.Random(2)
    sources = [r.choice(["a"] * 6 + ["b", None]) for _ in range(3000)]
    docs = _docs(spark, [" ".join(["x"] * r.randrange(1, 60)) for _ in sources], sources)
    rows = mixing.mix_sources(docs, mixing.word_count(F.col("text"))).select(F.col("doc.doc_id").alias("i"), F.col("doc.source").alias("s"), "size", "source_size", "target", "copies").collect()
    total = sum(x.size for x in rows)
    limits = {x.s: 3 * x.source_size for x in rows}
    weight, left = {"a": 1, "b": 2, None: 3}, dict(limits)
    target, rest = {}, total
    while left:  # share out, stop the ones above their limit, share the rest again
        over = {s for s in left if rest * weight[s] / sum(weight[k] for k in left) > limits[s]}
        if not over:
            target |= {s: rest * weight[s] / sum(weight[k] for k in left) for s in left}
            break
        for s in over:
            target[s] = limits[s]
            rest -= left.pop(s)
    for s in limits:
        mine = [x for x in rows if x.s == s]
        assert mine[0].target == pytest.approx(target[s])
        assert abs(sum(x.size * x.copies for x in mine) - target[s]) <= 120
        assert max(x.copies for x in mine) <= 3
    again = mixing.mix_sources(docs, mixing.word_count(F.col("text"))).select("doc.doc_id", "copies").collect()
    assert {(x.i, x.copies) for x in rows} == {tuple(x) for x in again}
    assert mixing.take_mix(odd).columns == odd.columns and mixing.take_mix(odd.limit(0)).count() == 0


def test_near_duplicates_equal_all_pairs(spark, odd, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 16)  # the group below is cut into blocks
    monkeypatch.setattr(minhash, "WIDE", 1)
    base, texts = _words(3, 120), []
    for k in range(60):
        changed = list(base)
        for at in random.Random(k).sample(range(120), k % 12):
            changed[at] = f"new{k}-{at}"
        texts.append(" ".join(changed))
    texts += [texts[0], "", None, "one", "ONE", " ".join(_words(4, 50)), " ".join(_words(5, 50))]
    sets = [{tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if (w := WORD.findall((t or "").lower())) else set() for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(_docs(spark, texts), words=2).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in range(len(texts))}
    kept = minhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "3", "4", "5", "6", "None", "None"]
    assert minhash.near_duplicates(odd.limit(0)).count() == 0


def test_pairs_within_one_template_are_found(spark, monkeypatch):
    """Pages that share much but are no copies, and a few pairs of copies among them."""
    monkeypatch.setattr(minhash, "BLOCK", 16)
    monkeypatch.setattr(minhash, "WIDE", 2)
    frame, pages = _words(8, 90), []
    for k in range(150):
        pages.append(frame + [f"own{k}-{i}" for i in range(30)])
    for k in (3, 77, 120):
        pages.append(pages[k][:-1] + ["changed"])
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(_docs(spark, [" ".join(p) for p in pages])).collect()}
    assert got == {i: {150: 3, 151: 77, 152: 120}.get(i, i) for i in range(153)}


def test_equal_rows_are_mixed_and_dropped_as_one(spark):
    texts = ["a b c d e f"] * 4 + ["g h i", "", None]
    docs = _docs(spark, texts, ["x", "x", "x", "x", "y", "y", None]).withColumn("doc_id", F.when(F.col("doc_id") > 3, F.col("doc_id")))
    mixed = mixing.take_mix(docs)
    copies = {r.number: r.copies for r in mixing.mix_sources(docs.withColumn("number", F.monotonically_increasing_id()),
                                                              mixing.word_count(F.col("text"))).select("doc.number", "copies").collect()}
    assert mixed.columns == docs.columns and abs(mixed.count() - sum(copies.values())) <= 3
    assert {r.text for r in mixed.collect()} <= set(texts)


def test_leaks_are_found_and_clean_texts_left(spark, odd):
    items = [_words(100 + i, 24) for i in range(30)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(99, None), (98, "")], "item_id long, text string")
    fill = lambda k: _words(500 + k, 150, 40_000)
    half = [w for i, w in enumerate(items[7]) if i % 3]  # rephrased: a third of the words is gone
    texts = [" ".join(fill(0) + items[3] + fill(1)), " ".join(fill(2) + half + fill(3)), *(" ".join(fill(k)) for k in range(4, 40))]
    found = {r.doc_id: [(x.item_id, x.kind) for x in r.leaks] for r in decontamination.with_leaks(_docs(spark, texts), benchmark).collect()}
    assert found == {i: [(3, "verbatim")] if i == 0 else [(7, "paraphrase")] if i == 1 else [] for i in range(len(texts))}
    assert decontamination.drop_leaks(odd, benchmark).count() == odd.count()
    assert decontamination.drop_leaks(odd, benchmark.limit(0)).columns == odd.columns
    assert decontamination.common_subsequence(list("abcbdab"), list("bdcaba")) == 4


def test_leaks_are_found_however_many_documents_hold_them(spark):
    items = [_words(100 + i, 24) for i in range(30)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    fill = lambda k: _words(500 + k, 150, 40_000)
    half = [w for i, w in enumerate(items[7]) if i % 3]
    leak = {0: items[3], 1: half}
    found = lambda texts, items: {r.doc_id: [(x.item_id, x.kind) for x in r.leaks] for r in decontamination.with_leaks(_docs(spark, texts), items).collect()}
    texts = [" ".join(fill(2 * k) + leak.get(k % 3, []) + fill(2 * k + 1)) for k in range(90)]
    expected = {k: [[(3, "verbatim")], [(7, "paraphrase")], []][k % 3] for k in range(90)}
    assert found(texts, benchmark) == expected
    assert found(texts[:3], benchmark) == {k: expected[k] for k in range(3)}
    assert found(texts[:3], benchmark.where("item_id = 3")) == {0: [(3, "verbatim")], 1: [], 2: []}


def test_parts_of_long_items_are_leaks(spark):
    items = [_words(200, 500), _words(201, 59), _words(202, 300), _words(203, 59)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    fill = lambda k: _words(700 + k, 150, 40_000)
    edited = [w if i % 10 else "other" for i, w in enumerate(items[2][100:180])]
    parts = [items[0][130:330], items[1][:28], edited, items[3][:12], items[3][20:44]]
    texts = [" ".join(fill(2 * k) + part + fill(2 * k + 1)) for k, part in enumerate(parts)] + [" ".join(fill(k)) for k in range(20, 50)]
    found = {r.doc_id: {x.item_id: (x.kind, round(x.shared, 1)) for x in r.leaks} for r in decontamination.with_leaks(_docs(spark, texts), benchmark).collect()}
    assert found == {k: {} for k in range(len(texts))} | {
        0: {0: ("verbatim", 0.4)}, 1: {1: ("verbatim", 0.5)}, 2: {2: ("verbatim", 0.2)}, 4: {3: ("verbatim", 0.4)}}


def test_page_text_leaves_out_everything_else():
    page = ("<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><a href=x>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies.</div><div class=post><h1>Head &amp; line</h1><p>First <b>par</b>agraph, with text.<p>Second&nbsp;one,\n long enough to count."
            "<script>var a='</p>'</script><p>End.</div><div class=\"comments\"><p>A reader's long remark, with points, and more.</p></div><footer>&copy; x</footer>")
    assert pages.main_text(page) == "Head & line First paragraph, with text. Second one, long enough to count. End."
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<p></p>") == pages.main_text("<nav>a</nav>") == ""
    assert pages.main_text("plain &lt;text") == "plain <text"
    assert pages.main_text("<article><p>cut off, here &amp; th</p><p") == "cut off, here & th"
    assert pages.main_text("<div>" * 3000 + "deep, text.") == "deep, text."


def test_toxicity_on_held_out_texts_and_neutral_mentions(spark, odd):
    # "vilex" stands in for an insult; toxic texts mention women more often than clean ones do
    r = random.Random(8)
    make = lambda k, bad: " ".join(_words(k, 30) + (["vilexer"] if bad else []) + (["women"] if r.random() < (0.6 if bad else 0.05) else []))
    train = spark.createDataFrame([(make(k, k % 5 == 0), int(k % 5 == 0)) for k in range(1500)] + [(None, 0), ("", None)], "text string, label int")
    model = toxicity.fit_toxicity(train)
    tests = ["plain women here", "plain men here", "some vilexest thing", None, "", " ".join(_words(9999, 5000))]
    scores = [x.score for x in toxicity.score_toxicity(_docs(spark, tests), model).orderBy("doc_id").collect()]
    assert [s >= toxicity.THRESHOLD for s in scores] == [False, False, True, False, False, False]
    assert abs(scores[0] - scores[1]) < 0.1 and scores[3] == scores[4]
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(odd, labels).count() == odd.count()


def test_class_model_counts_and_beats_single_words(spark, odd):
    texts = [" ".join(f"{'ab'[i % 2]}{random.Random(k * 99 + i).randrange(40)}{'ab'[i % 2]}{'ab'[i % 2]}" for i in range(60)) for k in range(200)]
    docs = _docs(spark, [*texts, None, "never seen"])
    rows = class_model.score_texts(docs.select("doc_id", "text"), docs.where("doc_id < 200").select("text")).collect()
    counts: dict = {}
    for t in texts:
        for w in [*t.split(), None]:
            counts[w] = counts.get(w, 0) + 1
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        text = (texts + [None, "never seen"])[r.doc.doc_id]
        w = [*(text or "").split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(x in counts for x in w), n)
        assert r.base_score == pytest.approx(sum(np.log10((counts.get(x, 0) + 0.5) / (n + 0.5 * (v + 1))) for x in w))
        assert r.doc.doc_id >= 200 or r.score > r.base_score + 10  # the two kinds of word alternate
    assert class_model.score_texts(odd.select("doc_id", "text"), odd.select("text").limit(0)).count() == odd.count()


def test_every_frequent_word_has_a_class_of_its_own(spark):
    # made-up nouns follow "the", verbs follow "to"; rare ones all end alike, and over 511 words are more frequent
    words = {kind: [f"{kind}{i}ing" for i in range(300)] for kind in ("noun", "verb")}
    pairs = [f"the {n} to {v}" for n, v in zip(words["noun"], words["verb"])]
    right, wrong = " ".join(pairs), " ".join(f"the {v} to {n}" for n, v in zip(words["noun"], words["verb"]))
    docs = _docs(spark, [right, wrong])
    others = " ".join([*(f"the noun{i % 50} to verb{i % 47}" for i in range(1000)), *(f"other{i}" for i in range(600))])
    score = {r.doc.doc_id: r.score for r in class_model.score_texts(docs, _docs(spark, [right, others, others] * class_model.OFTEN)).collect()}
    assert score[0] > score[1] + 300  # each of the 600 words is likelier by half a digit at least


def test_token_counts_equal_greedy_matching(spark, odd):
    r = random.Random(4)
    tokens = {bytes(r.choices(b" abcd", k=r.randrange(1, 7))) for _ in range(300)}
    every = tokens | {bytes([b]) for b in range(256)}

    def plain(word: bytes) -> int:
        n = 0
        while word:
            word = word[next(k for k in range(len(word), 0, -1) if word[:k] in every):]
            n += 1
        return n

    texts = [" ".join("".join(r.choices("abcdé", k=r.randrange(1, 30))) for _ in range(r.randrange(40))) for _ in range(200)] + [None]
    expected = [sum(plain(b" " + w.encode()) for w in WORD.findall(t or "")) for t in texts]
    assert token_counts.count_tokens(token_counts.build_automaton(tokens), pa.array(texts)).tolist() == expected
    assert token_counts.with_token_counts(odd, tokens).where("n_tokens >= 0").count() == odd.count()


def test_near_vectors_equal_all_pairs(spark):
    r = np.random.default_rng(6)
    v = np.repeat(r.standard_normal((150, 16)), 4, axis=0) + 0.05 * r.standard_normal((600, 16))
    v[7], v[9] = v[6], 3 * v[8]
    rows = [(i, x.tolist(), i % 4 // 3) for i, x in enumerate(v)]
    rows += [(600, None, 0), (601, [0.0] * 16, 0), (602, [float("nan")] * 16, 0), (603, [None] * 16, 0), (604, v[0].tolist(), None), (605, [1.0], 0)]
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    kind = np.arange(600) % 4 // 3
    near = (unit @ unit.T >= 0.98) & (kind[:, None] == kind)
    label = np.arange(600)
    for _ in range(20):
        label = np.array([label[n].min() for n in near])
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for shard in (vectors.SHARD, 100):
        got = {x.vec_id: (x.n_links, x.component_id, x.kept) for x in vectors.near_vectors(frame, shard=shard).collect()}
        assert got == {i: (int(near[i].sum()) - 1, int(label[i]), label[i] == i) for i in range(600)} | {i: (0, i, True) for i in range(600, 606)}
    assert vectors.near_vectors(frame.limit(0)).count() == 0


# made up for the test: an article and what surrounds it
ARTICLE = ["The committee met on Tuesday, and it decided, after a long debate, to repair the old bridge.",
           "Work begins in May; it should take ten weeks, officials said.", "A short one."]


@pytest.mark.parametrize("wrapper", [
    "<main class='content with-sidebar'>{}</main>", "<div class='elementor-widget-container'>{}</div>",
    "<div class='article share-enabled'>{}</div>", "<article class='promo'>{}</article>", "<form>{}</form>",
    "<article>{}<div class='discussion'><p>I disagree, this bridge was fine, as we all know.</p></div></article>",
    "<article class='promo'>{}<div class='comments'><p>I disagree, this bridge was fine, as we all know.</p></div></article>"])
def test_names_never_outweigh_an_article(wrapper):
    body = wrapper.format("".join(f"<p>{p}</p>" for p in ARTICLE))
    page = f"<html><body><nav><a>Home</a> <a>News</a></nav>{body}<footer>About us. Contact.</footer></body></html>"
    assert pages.main_text(page) == " ".join(ARTICLE)


def test_long_comments_are_not_the_article():
    comments = "".join(f"<p>{p}</p>" for p in ARTICLE * 3)
    assert pages.main_text(f"<article><p>Only a short note, nothing more.</p><div class='comments'>{comments}</div></article>") == (
        "Only a short note, nothing more.")


def test_held_out_labels_are_never_learned_from(spark, sf):
    """The registered job's columns, and the labels that reach its classifier."""
    docs, labels = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("documents", "labels"))
    out = lambda i: zlib.crc32(str(i).encode()) % 4 == 2
    texts = {r.doc_id: r.text for r in docs.collect()}
    known = [(texts[r.doc_id], r.toxic) for r in labels.collect() if r.doc_id in texts and r.toxic is not None and not out(r.doc_id)]
    key = lambda row: (row[0] or "", row[1])
    assert sorted(map(tuple, toxicity.labelled_documents(docs, labels).collect()), key=key) == sorted(known, key=key)
    few = toxicity.labelled_documents(docs, labels, max_rows=40).count()
    assert 10 < few < 80
    rows = toxicity.document_toxicity(spark, sf).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: out(i) for i in texts} and len(rows) == len(texts)
    assert all(r.predicted == int(r.score >= 0.3) and 0 <= r.score <= 1 for r in rows)
