"""From raw documents to sharded training data, in five stages.

Each stage takes (spark, docs, folder) and works on all documents that the one
before it kept; stages are written as Parquet in between, so a lost executor or
a stopped run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venue_analytics.llm import decontamination, minhash, mixing, sharding, toxicity
from venue_analytics.session import staged


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, learned from the labelled ones, finds toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return minhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, word for word or rephrased."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents at the rate that meets its target; some are repeated, some left out."""
    return mixing.take_mix(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard."""
    return sharding.assign_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_targets),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, folder)
        if i < len(STAGES) - 1:
            docs = staged(docs, name.replace(" ", "-"))
    return docs
