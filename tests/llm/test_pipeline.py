"""The corpus pipeline from documents to shards."""

import os

import corpus_pipeline


def test_each_stage_works_on_what_the_last_one_kept(spark, data_root):
    base = os.path.join(data_root, "odd")
    source = docs = spark.read.parquet(f"{base}/documents.parquet")
    before = {tuple(r) for r in source.collect()}
    counts = []
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, base)
        assert result.columns[:len(source.columns)] == source.columns
        rows = {tuple(r)[:len(source.columns)] for r in result.collect()}
        assert rows <= before
        before, docs = rows, result.checkpoint()
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > 0 and counts[3] == counts[4]
    assert docs.select("shard", "slot").distinct().count() == counts[4]
