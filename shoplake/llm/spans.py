"""Remove passages that repeat anywhere in a corpus.

A text is cut into sentences, and a sentence of more than 16 words into parts.
Where a part starts depends on the few words around that place only, so equal
passages get equal parts wherever they lie in a sentence.  From every part on, a
run of at least three consecutive parts and 12 words is hashed, and runs with
equal hashes are joined over the whole corpus.  The first occurrence stays.
Parts that are covered by any later occurrence are removed.  A passage that
starts or ends within a long sentence keeps a few words there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplake import config
from shoplake.llm.frames import packed, row_hash, without

# Words that end neither a sentence nor a line, and one more.
SENTENCE = re.compile(r"(?:\S++(?<![.!?])[^\S\n]++)*\S++\s*+")
WORD = re.compile(r"\S++\s*+")
LONGEST = 16  # words of a sentence that stays whole
WINDOW = 8  # of so many words in a row in a longer sentence, one starts a part
RUN = 3
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def powers(base: int, count: int) -> np.ndarray:
    """1, ``base``, ``base`` ** 2 and so on, modulo 2**64."""
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def cut_places(words: list[str]) -> list[int]:
    """Words that start a part: those with the smallest hash among any
    ``WINDOW`` words in a row."""
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    smallest = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW).argmin(axis=1)
    return np.unique(smallest + np.arange(len(smallest))).tolist()


def parts_of(text: str) -> list[str]:
    """Sentences and parts of long sentences, with the space after them."""
    parts = []
    for sentence in SENTENCE.findall(text):
        words = sentence.split()
        if len(words) <= LONGEST:
            parts.append(sentence)
            continue
        spaced = WORD.findall(sentence)
        places = [0, *(p for p in cut_places(words) if p), len(words)]
        parts += ["".join(spaced[a:b]) for a, b in zip(places, places[1:])]
    return parts


def hash_runs(texts: list[str | None], min_words: int) -> tuple[np.ndarray, ...]:
    """Text, first sentence, length in sentences and hash of every run: the
    shortest from a sentence on that has ``RUN`` sentences and ``min_words``
    words."""
    text, place, words, hashes = [], [], [], []
    for i, content in enumerate(texts):
        parts = [p.split() for p in parts_of(content or "")]
        text += [i] * len(parts)
        place += range(len(parts))
        words += map(len, parts)
        hashes += [xxh64_intdigest(" ".join(p)) for p in parts]
    text, place = np.array(text, np.int32), np.array(place, np.int32)
    count = len(text)
    before = np.concatenate([[0], np.cumsum(np.array(words, np.int64))])
    first = np.arange(count)
    last = np.maximum(np.searchsorted(before, before[:-1] + min_words) - 1, first + RUN - 1)
    first = first[last < count]
    first = first[text[first] == text[last[first]]]
    last = last[first]
    # A polynomial over the sentences of a run, from sums over all before it.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.array(hashes, np.uint64) * powers(BASE, count)[:-1])])
    runs = (sums[last + 1] - sums[first]) * powers(pow(BASE, -1, 1 << 64), count)[first]
    runs ^= runs >> np.uint64(32)
    return text[first], place[first], (last - first + 1).astype(np.int32), runs.view(np.int64)


def runs_of(rows: DataFrame, min_words: int) -> DataFrame:
    """``(run, doc_id, _row, place, length)`` for every run of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, place, length, runs = hash_runs(batch.column("text").to_pylist(), min_words)
            at = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs), batch.column("doc_id").take(at), batch.column("_row").take(at), pa.array(place),
                 pa.array(length)], ["run", "doc_id", "_row", "place", "length"])
    return (rows.select(F.col("doc_id").cast("long"), "_row", "text")
            .mapInArrow(run, "run long, doc_id long, _row long, place int, length int"))


def cut(text: str, runs: list[dict[str, int]]) -> str:
    """``text`` without the given runs of sentences."""
    gone = {r["place"] + k for r in runs for k in range(r["length"])}
    parts = parts_of(text)
    head = text[:len(text) - sum(map(len, parts))]
    return head + "".join(part for i, part in enumerate(parts) if i not in gone)


def remove_repeats(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``.

    Adds ``repeats_of``, the ids of the documents that keep the first
    occurrence of what was removed (empty if nothing was).  Documents are
    ordered by ``doc_id``, null last.  A null text stays null; exact
    repetitions of a row count as one document and are treated alike.  Runs of
    fewer than ``min_words`` words repeat by chance and are left alone.
    """
    plain = without(docs, "repeats_of")
    names = [F.col("_doc").getField(c).alias(c) for c in plain.columns if c != "text"]
    rows = packed(plain, "_doc", "doc_id", "text", row_hash(plain, 23).alias("_row"))
    runs = config.stored(runs_of(rows, min_words), "sentence-runs")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row", "place"))
    repeated = config.stored(runs.groupBy("run").agg(F.count("*").alias("times"), first.alias("first"))
                             .where("times > 1").select("run", "first"), "repeated-runs")
    later = (runs.join(repeated, "run")
             .where((F.col("_row") != F.col("first._row")) | (F.col("place") != F.col("first.place"))))
    changes = config.stored(
        later.groupBy("_row").agg(F.collect_set(F.struct("place", "length")).alias("_runs"),
                                  F.array_sort(F.collect_set("first.doc_id")).alias("_first")), "repeats")

    @F.pandas_udf("string")
    def shorten(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([t if r is None else cut(t, r) for t, r in zip(texts, runs)], dtype=object)

    return (rows.join(changes, "_row", "left")
            .select(*names, shorten("text", "_runs").alias("text"),
                    F.coalesce("_first", F.array().cast("array<long>")).alias("repeats_of")))
