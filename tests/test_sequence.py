"""Bucketed order operators against brute force on random rows."""

import random

import pytest
from pyspark.sql import functions as F

from shoplake.operators.sequence import position, prior_max, prior_max_strict, with_next


@pytest.mark.parametrize("width,fanout", [(1, 2), (7, 3), (1000, 1024)])
def test_prior_max_matches_brute_force(spark, width, fanout):
    rnd = random.Random(width)
    rows = [(i, rnd.randint(-50, 200), rnd.randint(0, 5), rnd.randint(-1000, 1000)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, k long, tb long, v long")
    got = {r.id: r.pm for r in prior_max(df, F.col("k"), ["tb", "id"], F.col("v"), "pm", width, fanout).collect()}
    order = sorted(rows, key=lambda r: (r[1], r[2], r[0]))
    best = None
    for r in order:
        assert got[r[0]] == best
        best = r[3] if best is None else max(best, r[3])


def test_position_is_dense_order(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 10**9)) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, k long")
    got = {r.id: r.pos for r in position(df, F.col("k"), ["id"], "pos", width=4096, fanout=8).collect()}
    expect = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expect


def test_with_next_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice("abc"), rnd.randint(0, 50_000), rnd.random() < 0.5) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, key string, ts long, flag boolean")
    got = {r.id: (r.next_ts, r.next_flag, r.next_exists)
           for r in with_next(df, ["key"], "ts", ["id"], ["flag"], bucket_ms=997).collect()}
    for key in "abc":
        seq = sorted([r for r in rows if r[1] == key], key=lambda r: (r[2], r[0]))
        for cur, nxt in zip(seq, seq[1:] + [None]):
            assert got[cur[0]] == ((nxt[2], nxt[3], True) if nxt else (None, None, False))


def test_prefix_maxima_share_the_scans_of_their_summaries(spark, tmp_path):
    rows = [(None, 9), (1, 3), (1, 5), (7, None), (7, 4), (12, 1), (12, 1)]
    spark.createDataFrame(rows, "k long, v long").write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    strict = prior_max_strict(df, F.col("k"), {"pm": F.col("v")}, width=5, fanout=2)
    plain = prior_max(df, F.col("k"), ["v"], F.col("v"), "pm", width=5, fanout=2)
    # rows without a key are left out, repeated ones stay
    assert sorted((r.k, r.v or 0, r.pm) for r in strict.collect()) == [
        (1, 3, None), (1, 5, None), (7, 0, 5), (7, 4, 5), (12, 1, 5), (12, 1, 5)]
    assert sorted((r.k, r.v or 0, r.pm or 0) for r in plain.collect()) == [
        (1, 3, 0), (1, 5, 3), (7, 0, 5), (7, 4, 5), (12, 1, 5), (12, 1, 5)]
    for found in (strict, plain):  # one scan for the rows, one for the summaries of buckets
        plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert plan.count("FileScan") == 2
