"""Judge pages by a list of hosts and paths that are allowed or blocked.

A rule is a host and the start of a path.  It fits the urls of its host and of
all subdomains whose path begins with the rule's, and of the rules that fit a
url, the longest decides.

A list can hold very many rules while few pages meet one.  So every url is
first turned into the keys under which a fitting rule would be listed, and a
blocked Bloom filter of the list throws out the keys that are surely not in it.
An exact hash join decides about the rest, so false positives of the filter
change nothing.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.frames import without

# The filter is a row of 64-bit blocks.  A key sets four bits of one block, and
# there is a block for every four keys.  The most blocks there are (32 MB) bound
# what is sent to the tasks; a longer list lets more false positives through.
KEYS_A_BLOCK = 4
MOST_BLOCKS = 1 << 22


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path of a url without query
    and fragment; both are empty if the url is null or has no ``://``."""
    def part(number: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", number), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def labels(host: Column) -> Column:
    """Number of dot-separated parts."""
    return F.size(F.split(host, r"\.", -1))


def block(key: Column, blocks: int) -> Column:
    return F.pmod(F.shiftrightunsigned(F.xxhash64(key), 24), F.lit(blocks)).cast("int")


def bits(key: Column) -> Column:
    """Four bits of a block, from the low 24 bits of the hash."""
    def bit(number: int) -> Column:
        place = F.shiftright(F.xxhash64(key), 6 * number).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)
    return bit(0).bitwiseOR(bit(1)).bitwiseOR(bit(2)).bitwiseOR(bit(3))


def blocked_filter(listed: DataFrame, blocks: int) -> np.ndarray:
    """The Bloom filter of the column ``key``, one number per block."""
    filled = listed.groupBy(block(F.col("key"), blocks).alias("block")).agg(F.bit_or(bits(F.col("key"))).alias("bits"))
    rows = filled.toArrow()
    out = np.zeros(blocks, np.int64)
    out[rows["block"].to_numpy()] = rows["bits"].to_numpy()
    return out


def possible_keys(urls: DataFrame, listed: DataFrame) -> DataFrame:
    """Add ``keys``: the keys of each url (``host``, ``path``) that may be
    listed, among those of the shapes that the list has."""
    shapes = listed.select("labels", F.length("path").alias("length")).distinct().collect()
    shapes = F.array(*[F.struct(F.lit(s["labels"]).alias("labels"), F.lit(s["length"]).alias("length"))
                       for s in shapes]).cast("array<struct<labels:int,length:int>>")
    host, path = F.col("host"), F.col("path")
    fitting = F.filter(shapes, lambda s: (s["labels"] <= labels(host)) & (s["length"] <= F.length(path)))
    keys = F.transform(fitting, lambda s: F.concat(
        F.call_function("substring_index", host, F.lit("."), -s["labels"]), F.substring(path, F.lit(1), s["length"])))
    blocks = max(1, min(MOST_BLOCKS, -(-listed.count() // KEYS_A_BLOCK)))
    bloom = urls.sparkSession.sparkContext.broadcast(blocked_filter(listed, blocks))

    @F.arrow_udf("array<boolean>")
    def may_be_listed(places: pa.Array, wanted: pa.Array) -> pa.Array:
        masks = wanted.flatten().to_numpy(zero_copy_only=False)
        found = bloom.value[places.flatten().to_numpy(zero_copy_only=False)] & masks == masks
        ends = np.cumsum([0, *places.value_lengths().to_pylist()])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.bool_()))

    tried = urls.withColumn("keys", keys)
    tested = may_be_listed(F.transform("keys", lambda k: block(k, blocks)), F.transform("keys", bits))
    return tried.withColumn("tested", tested).withColumn(
        "keys", F.filter("keys", lambda _, i: F.get("tested", i))).drop("tested")


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``.  A page that
    no rule fits gets a null ``rule`` and the verdict ``otherwise``; so do null
    urls and urls without a host.  Of equal rules, the verdict that sorts last
    counts (``block`` over ``allow``); rules with a null in any column are left
    out.  Every row of ``pages`` stays, repeated ones too.  Columns of
    ``pages`` with one of the four names are replaced.
    """
    rows = without(pages, "host", "path", "rule", "verdict")
    names = rows.columns
    host, path = host_and_path(F.col("url"))
    urls = rows.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("page"), host.alias("host"), path.alias("path"))
    listed = (rules.dropna(subset=["host", "path", "verdict"])
              .withColumn("host", F.translate("host", string.ascii_uppercase, string.ascii_lowercase))
              .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
              .withColumn("labels", labels(F.col("host"))).withColumn("key", F.concat("host", "path")))
    tried = possible_keys(urls, listed)
    longest = F.struct(F.length("key"), F.length("host"))
    decided = (tried.select("host", "path", F.explode("keys").alias("key")).distinct()
               .join(listed.select("key", "verdict"), "key")
               .groupBy("host", "path").agg(F.max_by(F.struct(F.col("key").alias("rule"), "verdict"), longest).alias("by")))
    met = tried.where(F.size("keys") > 0).drop("keys").join(decided, ["host", "path"], "left")
    rest = tried.where(F.size("keys") == 0).select("host", "path", "page", F.lit(None).cast(decided.schema["by"].dataType).alias("by"))
    page = [F.col("page").getField(c).alias(c) for c in names]
    return met.unionByName(rest).select(*page, "host", "path", F.col("by.rule").alias("rule"),
                                        F.coalesce("by.verdict", F.lit(otherwise)).alias("verdict"))
