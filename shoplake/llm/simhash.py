"""Near-duplicate documents by SimHash with anchor-point covering.

Every document gets a 64-bit fingerprint of its word shingles.  Two
fingerprints are linked if they differ in at most four bits, and linked
documents form groups.

All links are found exactly.  The 64 bits are cut into three blocks, so two
linked fingerprints differ in at most one bit of some block.  The anchors of
a block are the 4096 words of the binary Golay code, which covers every
23-bit value within three bits.  A block's own anchor is the one within three
bits; the other side of a link then lies within four bits of that anchor.  So
each fingerprint is sent to every anchor within four bits (six at most), and
comparing fingerprints per anchor misses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplake import config
from shoplake.llm.components import connected_components
from shoplake.llm.frames import packed, row_hash

MAX_BITS = 4
BLOCKS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GOLAY = 0xAE3  # generator polynomial of the [23, 12] code
COVERING_RADIUS = 3
# Rows of one anchor that a task compares at once; more are cut into tiles.
TILE_ROWS = 50_000
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number: a bit is set if it
    is set in more than half of the hashes of all runs of ``shingle`` words.

    Letters A-Z are lowered and words are separated by ASCII white space.  A
    text with fewer words is one run; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1:]
    first = np.concatenate([[0], ends[:len(last) - 1] + 1])
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), 1 << 16):
        runs = zip(first[at:at + (1 << 16)].tolist(), last[at:at + (1 << 16)].tolist())
        hashes = np.array([xxh64_intdigest(line[a:b], 42) for a, b in runs], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int32)
    bits = np.packbits(ones * 2 > len(last), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """Fingerprint of a text column; null counts as a text without words."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) if t else 0 for t in texts], dtype="int64")
    return simhash(text.cast("binary"))


@lru_cache(1)
def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of the low 12 and high 11 bits of a value, and for each
    syndrome the changes of up to four bits that lead to a code word: the one
    of up to three bits first, padded with -1."""
    def syndrome(value: int) -> int:
        for bit in range(22, 10, -1):
            if value >> bit & 1:
                value ^= GOLAY << (bit - 11)
        return value

    low = np.array([syndrome(v) for v in range(1 << 12)])
    high = np.array([syndrome(v << 12) for v in range(1 << 11)])
    changes = np.full((1 << 11, 6), -1)
    used = np.zeros(1 << 11, int)
    for weight in range(COVERING_RADIUS + 2):
        for bits in combinations(range(23), weight):
            change = sum(1 << b for b in bits)
            s = low[change & 0xFFF] ^ high[change >> 12]
            changes[s, used[s]] = change
            used[s] += 1
    return low, high, changes


def to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send each fingerprint to its anchors; ``home`` marks a block's own."""
    low, high, changes = golay_tables()
    for batch in batches:
        prints = batch.column("fp").to_numpy(zero_copy_only=False)
        for number, (start, width) in enumerate(BLOCKS):
            block = (prints.view(np.uint64) >> np.uint64(start)).astype(np.int64) & ((1 << width) - 1)
            near = changes[low[block & 0xFFF] ^ high[block >> 12]]
            row, rank = np.nonzero(near >= 0)
            anchor = (block[row] ^ near[row, rank]) | number << 23
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.astype(np.int32)), pa.array(prints[row]), pa.array(rank == 0)],
                ["anchor", "fp", "home"])


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the classes of ``a[i]`` and ``b[i]``; a label is the place of the
    class's first member."""
    while len(a):
        x, y = labels[a], labels[b]
        open_ = x != y
        if not open_.any():
            break
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def tile_links(own: np.ndarray, others: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two sets of fingerprints, as each linked fingerprint with
    the first one of its class: never more links than fingerprints."""
    values, places = np.unique(np.concatenate([own, others]), return_inverse=True)
    labels = np.arange(len(values))
    at_own, at_others = places[:len(own)], places[len(own):]
    step = max(1, PAIRS_AT_ONCE // max(1, len(others)))
    for i in range(0, len(own), step):
        near = np.bitwise_count(own[i:i + step, None] ^ others[None, :]) <= max_bits
        if np.count_nonzero(near) > 4 * len(others):  # dense: leave out what is joined already
            near &= labels[at_own[i:i + step], None] != labels[at_others][None, :]
        h, r = np.nonzero(near)
        a, b = at_own[i + h], at_others[r]
        labels = merge(labels, a[a != b], b[a != b])
    moved = np.flatnonzero(labels != np.arange(len(values)))
    return values[moved], values[labels[moved]]


def compare_tiles(max_bits: int):
    """Links within each tile of a partition sorted by tile."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(parts):
            fp, home = (np.concatenate(x) for x in zip(*parts))
            fp = fp.view(np.uint64)
            a, b = tile_links(fp[home], fp[~home], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        current, parts = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, own, other, fp, home = (batch.column(c).to_numpy(zero_copy_only=False)
                                            for c in ("anchor", "own", "other", "fp", "home"))
            new = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(own) != 0) | (np.diff(other) != 0)) + 1
            for start, end in zip([0, *new.tolist()], [*new.tolist(), len(fp)]):
                tile = anchor[start], own[start], other[start]
                if tile != current and parts:
                    yield links(parts)
                    parts = []
                current = tile
                parts.append((fp[start:end], home[start:end]))
        if parts:
            yield links(parts)
    return run


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fp`` values whose groups
    belong together.

    An anchor with very many fingerprints is cut into tiles: its own
    fingerprints and all that it received are dealt into slices, and each pair
    of slices is compared by itself.  The count per anchor, which decides the
    number of slices, has one row per anchor, whatever the input.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the anchors cover links of up to {MAX_BITS} bits")
    sent = prints.mapInArrow(to_anchors, "anchor int, fp long, home boolean")
    slices = sent.groupBy("anchor").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("slices"))
    sliced = (sent.join(F.broadcast(slices), "anchor")
              .withColumn("slice", F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int")))
    every = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    tiles = (sliced.where("home").select("anchor", F.col("slice").alias("own"), every.alias("other"), "fp", "home")
             .union(sliced.select("anchor", every.alias("own"), F.col("slice").alias("other"), "fp", F.lit(False))))
    return (tiles.repartition("anchor", "own", "other").sortWithinPartitions("anchor", "own", "other")
            .mapInArrow(compare_tiles(max_bits), "a long, b long").distinct())


def fingerprint_groups(marked: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(fp, group)`` for every distinct fingerprint ``fp`` of ``marked``."""
    distinct = config.stored(marked.select("fp").distinct(), "fingerprints")
    groups = connected_components(fingerprint_links(distinct, max_bits))
    return config.stored(distinct.join(groups, F.col("fp") == F.col("node"), "left")
                         .select("fp", F.coalesce("component", "fp").alias("group")), "fingerprint-groups")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` per document.

    The component is named by the smallest id that links reach from the
    document.  Null and empty texts share fingerprint zero.  A null id does not
    name a component unless all its ids are null.
    """
    marked = config.stored(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fp")), "simhash")
    groups = fingerprint_groups(marked, max_bits)
    firsts = marked.groupBy("fp").agg(F.min("doc_id").alias("first")).join(groups, "fp")
    firsts = firsts.groupBy("group").agg(F.min("first").alias("component_id"))
    named = config.stored(groups.join(firsts, "group").select("fp", "component_id"), "simhash-components")
    return (marked.join(named, "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def deduplicate(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates: the one with the
    smallest id.  All columns are kept; exact repetitions of a row count as
    one document."""
    rows = packed(docs, "_doc", "doc_id", "text", row_hash(docs, 5).alias("_row"))
    marked = config.stored(rows.select("doc_id", "_row", fingerprints(F.col("text"), shingle).alias("fp")), "simhash")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    per_print = marked.groupBy("fp").agg(first)
    kept = (per_print.join(fingerprint_groups(marked, max_bits), "fp")
            .groupBy("group").agg(F.min("first").alias("first"))
            .select(F.col("first.doc_id").alias("_id"), F.col("first._row").alias("_kept")))
    kept = config.stored(kept, "simhash-kept")
    return (rows.join(kept, (F.col("_row") == F.col("_kept")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
            .dropDuplicates(["doc_id", "_row"]).select("_doc.*"))
