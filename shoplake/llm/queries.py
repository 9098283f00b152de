"""Corpus jobs over the ``documents`` table and its companions.

Each job reads whole tables stored as Parquet under ``base_dir`` and returns
one row per document or vector with the operator's decision.
"""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import config
from shoplake.llm import (alignment, decontamination, mixing, neighbours, pseudonyms, quality, sharding, simhash, spans,
                          toxicity, url_filter, whitening)


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return config.prepare(spark).read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def shard_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document in a uniform shuffle into 40 shards
    whose row counts differ by one at most (``law`` is ``rows``)."""
    docs = read(spark, base_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"))
    return (sharding.shard(docs, shards=40)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                    F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that a mix of the sources takes, with source
    weights 5, 2, 1 in turn over one and a half times all words."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "source")
    measured = config.stored(
        mixing.measure(docs, mixing.text_weight(F.col("text"))).drop("text"), "mix-documents")
    return (mixing.take(measured, mixing.plan_mix(measured))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))


def held_out(every: int, remainder: int) -> Column:
    """Rows kept from training: a fixed share of ids by checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % every == remainder


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = 20_000) -> quality.RuleModel:
    """Rules for ``labels.quality``, learnt from at most ``limit`` documents
    outside the held-out fifth."""
    known = labels.where(~held_out(5, 0)).select("doc_id", F.col("quality").alias("label"))
    return quality.fit(quality.labelled_sample(docs, known, limit))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; 0.3 or more counts as good."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    scored = quality.score(docs, fit_quality(docs, read(spark, base_dir, "labels")))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word
    shingles, links of up to four differing bits."""
    return simhash.near_duplicates(read(spark, base_dir, "documents"), shingle=4, max_bits=4)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, also with up to a fifth of its
    words edited: one row per document and item."""
    return decontamination.find_leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, base_dir: str, limit: int = 8_000) -> DataFrame:
    """Toxicity score of every document; 0.7 or more counts as toxic.  The
    model learns from at most ``limit`` documents outside the held-out third."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    known = (read(spark, base_dir, "labels").where(~held_out(3, 1))
             .select("doc_id", F.col("toxic").alias("label")))
    model = toxicity.fit(quality.labelled_sample(docs, known, limit))
    return toxicity.score(docs, model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and the
    ids of the documents that keep them."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return spans.remove_repeats(docs).select("doc_id", "text", "repeats_of")


def pseudonymized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with personal data replaced, and the kinds found.

    The setting ``spark.shoplake.pseudonymKey`` holds the key as hexadecimal
    digits.  Without it, a fresh key is drawn: values are then linked within
    this result only, and nobody can restore them.
    """
    setting = spark.conf.get("spark.shoplake.pseudonymKey", None)
    key = bytes.fromhex(setting) if setting else secrets.token_bytes(32)
    return pseudonyms.pseudonymize(read(spark, base_dir, "documents").select("doc_id", "text"), key)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return neighbours.nearest(read(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0, count=5)


def whitened_vectors(spark: SparkSession, base_dir: str, components: int = 16) -> DataFrame:
    """Every vector along the directions of most variance, one row for each,
    with what the directions explain and how well the whitening worked.

    Entries are counted in steps of 1/64, so that sums over them are exact.
    """
    steps = F.transform("embedding", lambda c: (F.floor(c.cast("double") * 64) + 1_000_000).cast("long"))
    rows = read(spark, base_dir, "embeddings").where(whitening.finite(F.col("embedding")))
    whitened, found = whitening.whiten(rows.select("vec_id", steps.alias("vector")), components)
    if found is None:
        found = whitening.Whitening(0, [], [], 0.0, None, 0.0)
    squares = F.transform(whitening.off_mean(found.count, found.sums), lambda x: x.cast("decimal(19,0)") * x.cast("decimal(19,0)"))
    deviation = F.aggregate(squares, F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b).cast("decimal(38,0)"))
    explained = F.lit([float(v / found.total) for v in found.variances]).cast("array<double>")
    return (whitened.select("vec_id", deviation.cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(found.count).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, "at").alias("explained"), F.lit(found.error).alias("identity_error")))


# Whole top-level domains and languages, and the exceptions among them.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page with its host, path and the rule that allows or blocks it."""
    pages = read(spark, base_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def token_alignment(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence piece vocabulary line up
    in every document.  ``tokenizers`` is the folder of the vocabulary files;
    by default the one that ``TOKENIZER_DIR`` names."""
    folder = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    files = [(folder / name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = alignment.align_documents(docs, *files).withColumn("groups_sha256", digest).drop("text", "groups")
    return alignment.rate_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
