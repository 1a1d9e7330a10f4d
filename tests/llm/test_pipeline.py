"""The chain from raw documents to sharded training data, stage by stage and as a whole."""

from __future__ import annotations

import os

import corpus_pipeline


def test_each_stage_keeps_columns_and_acts(spark, data_root):
    """The smallest tables, with a copy of a text and a benchmark item put in."""
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    item = max((r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r.text), key=len)
    long = max((r for r in docs.collect() if r.text), key=lambda r: len(r.text))
    extra = [long.asDict() | {"doc_id": 10**6}, long.asDict() | {"doc_id": 10**6 + 1, "text": item}]
    docs = docs.unionByName(spark.createDataFrame(extra, docs.schema)).checkpoint()
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["toxicity", "near duplicates", "benchmark decontamination", "mixing", "sharding"]
    ids = lambda rows: {r.doc_id for r in rows.select("doc_id").collect()}

    clean = stages["toxicity"](spark, docs, folder)
    assert clean.columns == docs.columns and ids(clean) <= ids(docs) and len(ids(clean)) > 0.8 * len(ids(docs))
    single = stages["near duplicates"](spark, docs, folder)
    assert single.columns == docs.columns and len({long.doc_id, 10**6} & ids(single)) <= 1
    unseen = stages["benchmark decontamination"](spark, docs, folder)
    assert unseen.columns == docs.columns and 10**6 + 1 not in ids(unseen) and len(ids(unseen)) > 0.8 * len(ids(docs))
    mixed = stages["mixing"](spark, docs, folder)
    assert mixed.columns == docs.columns and max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) <= 3
    shards = stages["sharding"](spark, docs, folder)
    assert shards.columns == [*docs.columns, "shard"] and shards.where("shard between 0 and 39").count() == docs.count()


def test_whole_pipeline(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    given = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(given[r.doc_id] == r.text and 0 <= r.shard < 40 for r in rows)
    assert len({r.shard for r in rows if r.doc_id == rows[0].doc_id}) == 1


def test_stages_take_an_empty_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0).checkpoint()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
