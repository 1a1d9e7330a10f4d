"""Sharding by jump consistent hashing.

A document's shard depends only on its key and the number of shards; no ring
table is kept.  When shards are appended, a key either stays or moves to one
of the new shards, so only the necessary fraction of the data is rewritten.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.operators.ranking import numbered_within

SHARDS = 40


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards`` - 1, of each unsigned 64-bit key."""
    keys = keys.astype(np.uint64)
    shard = np.zeros(len(keys), dtype=np.int64)
    jump = np.zeros(len(keys), dtype=np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = jump[moving]
        k = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        keys[moving] = k
        jump[moving] = ((shard[moving] + 1) * (2.0**31 / ((k >> np.uint64(33)) + np.uint64(1)))).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; null is a key like any other."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def shard(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_shards(hashed.to_numpy(dtype=np.int64).view(np.uint64), shards).astype(np.int32))

    return shard(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id") -> DataFrame:
    """``docs`` with a column ``shard`` (one of that name is replaced).

    Rows with equal keys share a shard, null keys too; an empty table stays
    empty.  Nothing is shuffled.
    """
    return docs.withColumn("shard", shard_of(F.col(key), shards))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard plan of all documents: shard, gapless slot within it, and the shard after one is added.

    ``size`` is what the document takes in a shard file: its UTF-8 bytes and a
    16-byte record header.  Slots follow doc_id, then checksum.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    plan = assign_shards(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law")))
    plan = plan.withColumn("grown_shard", shard_of(F.col("doc_id"), SHARDS + 1))
    return numbered_within(plan, [F.col("shard")], [F.col("doc_id"), F.col("text_crc32"), F.col("size")], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
