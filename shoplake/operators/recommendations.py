"""Recommendations from products that were ordered together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake import config


def best_partners(owned: DataFrame, partners: DataFrame, n: int) -> DataFrame:
    """For every user the ``n`` SKUs with the largest sum of ``orders_both``
    over the SKUs that the user has (``owned``: different pairs ``user_id,
    sku_id``), without those SKUs themselves.

    ``partners`` lists ``owns, sku_id, orders_both``.  A popular SKU has many
    partners and many owners, so its list isn't read whole for each of them.
    Lists are read from their most frequent partner on, as far as ``length``.
    What stands further down adds at most the first count left out.  A user is
    done when no SKU that was not seen can reach their best ``n``; for the others
    more is read.  The result is the same as with whole lists.
    """
    place = F.row_number().over(Window.partitionBy("owns").orderBy(F.col("orders_both").desc(), "sku_id"))
    partners = config.stored(partners.withColumn("place", place), "partners")
    baskets, length, done = owned.select("user_id", F.col("sku_id").alias("owns")), 8 * n, []
    while not done or not baskets.isEmpty():
        beyond = partners.where(F.col("place") == length + 1).select("owns", F.col("orders_both").alias("beyond"))
        baskets = config.stored(baskets.join(beyond, "owns", "left").na.fill(0, ["beyond"]), "baskets")
        unseen = baskets.groupBy("user_id").agg(F.sum("beyond").alias("unseen"))
        seen = (baskets.join(partners.where(F.col("place") <= length), "owns").groupBy("user_id", "sku_id")
                .agg(F.sum("orders_both").alias("score"), F.sum("beyond").alias("known"))
                .join(owned, ["user_id", "sku_id"], "left_anti"))
        whole = (Window.partitionBy("user_id").orderBy(F.col("score").desc())
                 .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        seen = config.stored(
            seen.withColumn("enough", F.coalesce(F.nth_value("score", n).over(whole), F.lit(0))).join(unseen, "user_id")
            .withColumn("missing", F.col("unseen") - F.col("known")).where("score + missing >= enough"), "candidates")
        reached = seen.groupBy("user_id").agg(F.max("enough").alias("enough"))
        more = config.stored(unseen.where("unseen > 0").join(reached, "user_id", "left")
                             .where("unseen >= coalesce(enough, 0)").select("user_id"), "undecided")
        done.append(_ranked(seen.join(more, "user_id", "left_anti"), baskets, partners.where(F.col("place") > length), n))
        baskets, length = baskets.join(more, "user_id", "left_semi").select("user_id", "owns"), 8 * length
    return reduce(DataFrame.unionByName, done)


def _ranked(seen: DataFrame, baskets: DataFrame, further: DataFrame, n: int) -> DataFrame:
    """The best ``n`` of the SKUs seen, with what stands ``further`` down."""
    rest = (seen.where("missing > 0").select("user_id", "sku_id")
            .join(baskets.where("beyond > 0").select("user_id", "owns"), "user_id").join(further, ["owns", "sku_id"])
            .groupBy("user_id", "sku_id").agg(F.sum("orders_both").alias("rest")))
    scores = seen.join(rest, ["user_id", "sku_id"], "left").select(
        "user_id", "sku_id", (F.col("score") + F.coalesce("rest", F.lit(0))).alias("score"))
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "sku_id")
    return (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("user_id", "rank", "sku_id", "score"))
