"""Spelling variants: words one letter apart from a word that is far more frequent.

Words one edit apart share their first or their last half, so the vocabulary
is dealt into parts by both halves and lengths.  In a part, a bit set per
position and letter says which words have it there.  Running along a word's
letters, a few operations on whole sets find which words still agree with it,
and which do with one letter replaced, left out or put in.  Every pair of near words
meets in one part only, and only counts and the best neighbour leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.session import ensure_checkpoint_dir, staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters (and a few more per word) that a part holds, so that its bit sets stay small.
PART = 65_536
#: 64-bit words of a set of queries that are worked on at a time.
CHUNK = 65_536


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 5, least: int = 3) -> DataFrame:
    """(word, n): maximal runs of Latin letters in whole texts, A-Z lower-cased, and how often they occur.

    Words under ``shortest`` letters or ``least`` occurrences are left out.  Null texts have no words.
    """
    runs = F.regexp_extract_all(F.translate(F.col(text), UPPER, LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return (docs.select(F.explode(runs).alias("word")).where(F.char_length("word") >= shortest)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least))


def _letters(words: list[str], width: int) -> np.ndarray:
    """Code points of each word, one row per word, filled up with 0."""
    flat = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), np.uint32)
    return flat.reshape(len(words), width)


def _bits(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit words."""
    packed = np.packbits(flags, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def _near_sets(queries: np.ndarray, members: np.ndarray, short: int, half: int, same_start: bool) -> Iterator[tuple[int, np.ndarray]]:
    """Bit sets of the members near each query, some queries at a time.

    Queries have ``short`` or one more letters, and so have members; two of the
    longer kind are not compared.  ``same_start`` picks the pairs that agree in
    their first ``half`` letters, otherwise those that don't.
    """
    length = queries.shape[1]
    longer = members[:, short] != 0
    wanted = _bits(~longer[None, :])[0]  # members with ``short`` letters
    others = _bits(longer[None, :])[0]
    alphabet = np.unique(members[members != 0])
    none = np.zeros((len(alphabet) + 1, len(wanted)), np.uint64)  # the last row is for letters that no member has
    row = np.minimum(np.searchsorted(alphabet, queries), max(0, len(alphabet) - 1))
    row = np.where(alphabet[row] == queries, row, len(alphabet)) if len(alphabet) else np.zeros_like(row)

    def having(i: int) -> np.ndarray:
        if not 0 <= i < members.shape[1]:
            return none
        return np.concatenate([_bits(members[None, :, i] == alphabet[:, None]), none[:1]])

    step = max(1, CHUNK // len(wanted))
    for at in range(0, len(queries), step):
        some = row[at:at + step]
        agree = np.full((len(some), len(wanted)), ~np.uint64(0))
        start = agree
        one = np.zeros_like(agree)    # one letter replaced, or, for longer queries, one left out
        extra = np.zeros_like(agree)  # one letter put in
        before, here, after = none, having(0), having(1)
        for i in range(length):
            if i == half:
                start = agree
            hit = here[some[:, i]]
            if length == short:
                next_hit = after[some[:, i]]
                one = (one & hit) | (agree & ~hit)
                extra = (extra | agree) & next_hit
            else:
                one = (one & before[some[:, i]]) | agree
            agree = agree & hit
            before, here, after = here, after, having(i + 2)
        near = one & wanted
        if length == short:
            near |= (extra | agree) & others
        yield at, near & (start if same_start else ~start)


def _near_words(part: pa.Table) -> pa.Table:
    """Per word of a part that asks: how many members are near, and the most frequent of them (ties: the smallest)."""
    part = part.sort_by([("n", "descending"), ("word", "ascending")])
    short, same_start = part["short"][0].as_py(), part["side"][0].as_py() == "start"
    words, n, member = part["word"].to_pylist(), part["n"].to_numpy(), part["member"].to_numpy()
    letters, place = _letters(words, short + 1), np.flatnonzero(member)
    found = {"word": [], "n_near": [], "best": [], "best_n": []}
    for longer in (False, True):
        asks = np.flatnonzero((letters[:, short] != 0) == longer)
        if not len(asks) or not len(place):
            continue
        for at, near in _near_sets(letters[asks, :short + longer], letters[place], short, short // 2, same_start):
            count = np.bitwise_count(near).sum(axis=1)
            some = np.flatnonzero(count)
            block = (near[some] != 0).argmax(axis=1)
            bits = near[some, block]
            first = place[64 * block + np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))]
            found["word"] += [words[asks[at + i]] for i in some]
            found["n_near"] += count[some].tolist()
            found["best"] += [words[i] for i in first]
            found["best_n"] += n[first].tolist()
    return pa.table(found, schema=pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best", pa.string()), ("best_n", pa.int64())]))


def near_words(counts: DataFrame, part: int = PART) -> DataFrame:
    """(word, n_near, best, best_n) of the words in ``counts`` (word, n) that have near ones.

    Near words differ by one inserted, deleted or replaced code point.  A part
    whose halves are very common is cut into blocks of members, each asked for all its words.
    """
    letters, short = F.char_length("word"), F.col("short")
    half = F.floor(short / 2).cast("int")
    placed = (counts.select("word", "n", F.explode(F.array(letters, letters - 1)).alias("short"))
              .withColumn("side", F.explode(F.array(F.lit("start"), F.lit("end"))))
              .withColumn("half", F.when(F.col("side") == "start", F.substring(F.col("word"), F.lit(1), half))
                          .otherwise(F.right("word", short - half))))
    blocks = lambda words: F.ceil(words * (short + 8) / part).cast("int")
    lengths = placed.where("side = 'start'").groupBy("short").agg(F.count("*").alias("words"))
    dealt = placed.join(lengths, "short").select(
        "word", "n", "short", "side", F.pmod(F.hash("half"), blocks(F.col("words"))).alias("part"))
    group = ["short", "side", "part"]
    sizes = dealt.groupBy(*group).agg(F.count("*").alias("words")).withColumn("blocks", F.ceil(blocks(F.col("words")) / 4).cast("int"))
    asked = (dealt.join(sizes.drop("words"), group).withColumn("home", F.pmod(F.hash("word"), "blocks"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("word", "n", *group, "block", (F.col("block") == F.col("home")).alias("member")))
    found = asked.groupBy(*group, "block").applyInArrow(_near_words, "word string, n_near long, best string, best_n long")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("b")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("b.best").alias("best"), (-F.col("b.less")).alias("best_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of (word, form) lead in the end.  Each round doubles the steps taken."""
    links = staged(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = staged(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                               F.col("next").isNotNull().alias("moved")), "forms")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.drop("moved")


def spelling_variants(counts: DataFrame, ratio: int = 2, part: int = PART) -> DataFrame:
    """Per word of ``counts`` (word, n): form, root, n, n_near and form_n.

    The form is the near word of largest n (ties: the smallest in code-point
    order) if that is at least ``ratio`` times the word's own n, else null; ``ratio``
    is 2 or more, so forms never lead in a circle.  The root is where forms lead
    in the end, a word without form being its own.  Words must be distinct and not
    null; an empty table gives an empty one.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent")
    ensure_checkpoint_dir(counts.sparkSession)
    counts = staged(counts.select("word", F.col("n").cast("long").alias("n")), "word-counts")
    taken = F.col("best_n") >= ratio * F.col("n")
    near = staged(counts.join(near_words(counts, part), "word", "left").select(
        "word", F.when(taken, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(taken, F.col("best_n")).alias("form_n")), "near-words")
    return near.join(_roots(near.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
