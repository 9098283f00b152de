"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake import config


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the ``(a, b)`` edges; a
    component is named by its smallest node.

    Every round hands each node the smallest label among its neighbours and
    then the label of its label, so that chains shrink by half or more.  Each
    round's labels are written to the work folder: later rounds do not depend
    on executors that held earlier ones, and a node with very many edges is
    joined from plain tables, which adaptive execution can split.
    """
    both = config.stored(
        edges.where("a <> b").select("a", "b")
        .union(edges.where("a <> b").select(F.col("b"), F.col("a"))).distinct(), "edges")
    labels = config.stored(both.groupBy(F.col("a").alias("node"))
                           .agg(F.least(F.min("b"), F.min("a")).alias("component")), "labels")
    state = None
    while True:
        heard = (both.join(labels, F.col("b") == F.col("node"))
                 .select(F.col("a").alias("node"), "component"))
        lowest = config.stored(labels.union(heard).groupBy("node").agg(F.min("component").alias("component")),
                               "labels")
        roots = lowest.select(F.col("node").alias("root"), F.col("component").alias("next"))
        labels = config.stored(lowest.join(roots, F.col("component") == F.col("root"))
                               .select("node", F.col("next").alias("component")), "labels")
        now = labels.agg(F.bit_xor(F.xxhash64("node", "component")).alias("x")).first()["x"]
        if now == state:
            return labels
        state = now
