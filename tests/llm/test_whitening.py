"""Whitened vectors against numpy on the whole matrix."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import whitening


def test_whitened_vectors_are_those_of_numpy(spark):
    rng = np.random.default_rng(3)
    plain = (rng.normal(size=(3000, 5)) @ rng.normal(size=(5, 5)) * 20 + 10**6).astype(int)
    rows = [(i, v.tolist(), "old") for i, v in enumerate(plain)] + [(-i, plain[7].tolist(), None) for i in range(1, 900)]
    rows += [(9000, None, ""), (9001, [], ""), (9002, [1, None, 1, 1, 1], "")]
    table = spark.createDataFrame(rows, "id long, vector array<long>, Whitened string").repartition(7)
    found, model = whitening.whiten(table, components=4)
    found = {r.id: r.whitened for r in found.collect()}
    once = np.unique(plain, axis=0)
    assert model.count == len(once) and model.sums == once.sum(0).tolist() and model.error < 1e-9
    variances, directions = np.linalg.eigh(np.cov(once.T, bias=True))
    wanted = ((plain - once.mean(0)) @ directions / np.sqrt(variances))[:, :0:-1]
    assert set(found) == {i for i, v, _ in rows if v and None not in v}
    assert np.allclose(np.abs([found[i] for i in range(3000)]), np.abs(wanted), atol=1e-7)
    assert all(found[-i] == found[7] for i in range(1, 900))
    assert np.allclose(model.variances / model.total, variances[:0:-1] / variances.sum())


def test_directions_without_variance_are_left_out(spark):
    table = spark.createDataFrame([([1.0, 2.0, 0.5],), ([3.0, 6.0, 0.5],), ([5.0, 10.0, 0.5],), ([float("nan"), 1.0, 1.0],),
                                   ([float("inf"), 1.0, 1.0],)], "vector array<double>")
    found, model = whitening.whiten(table, components=3)
    assert np.allclose(sorted(abs(r.whitened[0]) for r in found.collect()), [0, 1.5 ** 0.5, 1.5 ** 0.5])
    assert len(model.variances) == 1 and model.error < 1e-9
    same, model = whitening.whiten(table.limit(1).union(table.limit(1)), components=3)
    assert [r.whitened for r in same.collect()] == [[], []] and model.count == 1


def test_empty_tables_and_mixed_lengths(spark):
    table = spark.createDataFrame([([1.0, 2.0],), ([1.0],)], "vector array<double>")
    found, model = whitening.whiten(table.withColumn("vector", F.lit(None).cast("array<double>")), 2)
    assert model is None and found.count() == 0 and found.columns == ["vector", "whitened"]
    with pytest.raises(ValueError, match="1 to 2 entries"):
        whitening.whiten(table, 2)
