"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected ``target / size of the source`` times.
Those expected copies are summed along the source, one random offset is added,
and a document is taken once for each whole number its stretch of the sum
crosses.  Documents are lined up by size, so short and long ones are taken at
the same rate and the words taken stay within about one document of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from venue_analytics.operators.ranking import numbered_within
from venue_analytics.session import staged

#: Fraction bits of expected copies; whole-number sums make reruns agree exactly.
BITS = 24


def word_count(text: Column) -> Column:
    """Number of words between white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, max_repeats: int = 3) -> DataFrame:
    """(source, source_size, target): all words shared out by the sources' weights.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ...  A target
    stops at ``max_repeats`` times its source's size and the excess goes to
    the others by weight.  With sources ordered by limit / weight, those that
    stop come first, so one running sum finds the level of the rest.  Works on
    one row per source; a source without words gets 0.
    """
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = per_source.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
    limit = F.col("source_size") * max_repeats
    by_ratio = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    level = ((F.sum("source_size").over(whole) - (F.sum(limit).over(by_ratio.rowsBetween(Window.unboundedPreceding, 0)) - limit))
             / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
    levelled = weighed.withColumn("level", level)
    return levelled.select("source", "source_size", F.least(
        limit.cast("double"), F.max("level").over(whole) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, size: Column, max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """Rows ``doc`` (the document's columns), size, source_size, target and ``copies`` to take.

    ``docs`` needs a column ``source``; other columns may have any names.  Null
    is a source.  Documents without words are taken at their source's rate and
    add nothing.  No document is taken more than ``max_repeats`` times.  Equal
    input and seed give equal copies; ties in size are ordered by the whole
    row's hash.
    """
    sized = docs.select(F.struct("*").alias("doc"), F.col("source"), size.alias("size"),
                        F.xxhash64(*docs.columns).alias("tie"))
    numbered = numbered_within(sized, [F.col("source")], [F.col("size"), F.col("tie")], "at")
    targets = source_targets(numbered, max_repeats).select(
        F.col("source").alias("of"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * 2**BITS)).otherwise(0)
        .cast("long").alias("rate"),
        F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(2**BITS)).alias("offset"))
    crossed = lambda n: F.shiftright(n * F.col("rate") + F.col("offset"), BITS)
    return (numbered.join(targets, F.col("source").eqNullSafe(F.col("of")))
            .select("doc", "size", "source_size", "target", (crossed(F.col("at") + 1) - crossed(F.col("at"))).alias("copies")))


def take_mix(docs: DataFrame) -> DataFrame:
    """The mixed documents themselves: each row as often as it is taken.

    Rows are lined up by their hashes alone and texts are fetched once, for
    the rows that are taken.  Rows equal in every column are told apart by
    nothing, so one of them stands for all.  A null text has no words and is
    taken at its source's rate; an empty table gives an empty mix.
    """
    values = [*docs.columns, *[F.col(c).isNull() for c in docs.columns]]
    keys = [F.xxhash64(*values).alias("key1"), F.xxhash64(F.lit(1), *values).alias("key2")]  # 128 bits tell all rows apart
    narrow = docs.select("source", word_count(F.col("text")).alias("size"), *keys)
    taken = (mix_sources(narrow, F.col("size")).groupBy("doc.key1", "doc.key2")
             .agg(F.sum("copies").cast("int").alias("copies"), F.count("*").alias("equal")).where("copies > 0"))
    rows = docs.select(F.struct("*").alias("doc"), *keys).join(staged(taken, "taken"), ["key1", "key2"])
    one_each = rows.where("equal = 1").unionByName(rows.where("equal > 1").dropDuplicates(["key1", "key2"]))
    return one_each.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes, with its source's size and target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.crc32(
        F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return mix_sources(sized, F.col("size")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
