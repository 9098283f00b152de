"""Prepare a training corpus from a table of documents.

The stages run in order, each over all documents that the one before it kept:
drop documents of low quality, keep one document of each group of near
duplicates, drop documents that contain benchmark items, mix the sources to
their target weights, and deal the mix into shards in uniform random order.
Each stage's documents are written as a table before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import config
from shoplake.llm import decontamination, frames, mixing, quality, queries, sharding, simhash


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is 0.3 or more."""
    model = queries.fit_quality(docs, queries.read(spark, sf_dir, "labels"))
    return quality.score(frames.packed(docs, "document", "text"), model).where(F.col("score") >= 0.3).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.deduplicate(docs, shingle=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.decontaminate(docs, queries.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix in 40 shards, with each row's shard and slot."""
    return sharding.shard(docs, shards=40)


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table under ``sf_dir``."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = config.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
