"""Find benchmark passages in documents, also edited ones.

A passage matches a benchmark item if the item can be turned into it with
edits (a word replaced, added or left out) to at most a fifth of the item's
words.  Words are compared without case and punctuation; in scripts without
spaces, each character counts as a word.

Short items occur in ordinary prose by chance, so they match whole lines and
whole sentences only, word for word.

Candidates come from the CGK embedding: a random walk reads a word sequence
and, at each step, repeats or moves on as a random function of the step and
the word decides.  Two sequences at a small edit distance mostly walk in
step, so their embeddings agree in most places and a few sampled places
collide often.  Windows of an item's size at every word of a document are
embedded by several walks, as many as a trial on edited items needs to reach
the target recall.  An exact edit distance decides about each candidate.

Windows are embedded only where a match is possible at all: one edit can break
two pairs of neighbouring words at most, so a match keeps a known number of
the item's word pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLED = 3  # places of the embedding that a key holds
PAIR_BITS = 22
WORDS_AT_ONCE = 2_000_000
ITEMS_AT_ONCE = 5_000
# Characters of Thai, Lao, Burmese, Khmer, Japanese and Chinese, which put no spaces between words.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003134f"
has_unspaced = re.compile(f"[{UNSPACED}]").search
spaced_words = re.compile(r"\w+").findall
all_words = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+").findall
LINES, SENTENCES = re.compile(r"[\r\n]+"), re.compile(r"[\r\n.!?\u3002\uff01\uff1f]+")


def find_words(text: str) -> list[str]:
    return all_words(text) if has_unspaced(text) else spaced_words(text)


@dataclass(frozen=True)
class Walk:
    """One random walk and the places sampled from its embedding."""
    factors: np.ndarray
    places: tuple[int, ...]
    mix: np.ndarray

    @staticmethod
    def draw(rng: np.random.Generator, steps: int) -> Walk:
        odd = rng.integers(0, 1 << 63, steps + SAMPLED, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        places = rng.choice(steps, min(SAMPLED, steps), replace=False)
        return Walk(odd[:steps], tuple(sorted(places.tolist())), odd[steps:])

    def keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Keys of the walks over ``words`` that begin at ``starts``."""
        at, keys = starts.copy(), np.zeros(len(starts), np.uint64)
        for step in range(self.places[-1] + 1):
            word = words[np.minimum(at, len(words) - 1)].astype(np.uint64)
            if step in self.places:
                keys = (keys ^ (word + np.uint64(1))) * self.mix[self.places.index(step)]
                keys ^= keys >> np.uint64(29)
            at += ((word + np.uint64(1)) * self.factors[step] >> np.uint64(63)).astype(np.int64)
        return keys


@dataclass(frozen=True)
class SizeClass:
    """Items of about the same number of words, and their keys per walk."""
    window: int  # word pairs that the shortest match begins with
    broken: int  # pairs among them that edits can have broken
    walks: tuple[Walk, ...]
    keys: tuple[np.ndarray, ...]  # sorted
    items: tuple[np.ndarray, ...]  # of each key


@dataclass(frozen=True)
class Passages:
    """Benchmark items prepared for the search."""
    ids: np.ndarray
    words: tuple[np.ndarray, ...]
    vocabulary: dict[str, int]
    pairs: np.ndarray  # whether a hashed word pair occurs in an item
    classes: tuple[SizeClass, ...]
    edits: float
    short: dict[tuple[str, ...], list[int]]  # places in ids of the items with these words


def pair_hash(words: np.ndarray) -> np.ndarray:
    left, right = words[:-1].astype(np.uint64), words[1:].astype(np.uint64)
    mixed = (left * np.uint64(0x9E3779B97F4A7C15) + right) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


def edited(rng: np.random.Generator, words: np.ndarray, edits: int) -> np.ndarray:
    """A copy with random edits, for the trial of the walks."""
    out = words.tolist()
    for _ in range(edits):
        at, kind = int(rng.integers(len(out))), int(rng.integers(3))
        out[at:at + (kind != 1)] = [0] if kind < 2 else []
    return np.array(out or [0], np.int32)


def laid_out(sequences: list[np.ndarray], gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequences in one array, with room after each, and their starts."""
    room = np.zeros(gap, np.int32)
    starts = np.cumsum([0] + [len(s) + gap for s in sequences])[:-1]
    return np.concatenate([part for s in sequences for part in (s, room)]), starts


def size_class(words: list[np.ndarray], items: np.ndarray, edits: float, recall: float,
               rng: np.random.Generator) -> SizeClass:
    """Draw walks for the given items until their edited copies are found."""
    sizes = np.array([len(words[i]) for i in items])
    most = int(edits * sizes.max())
    steps = max(1, int(1.4 * sizes.min()))
    own, starts = laid_out([words[i] for i in items], steps)
    tried = np.resize(np.arange(len(items)), max(len(items), 300))
    copies, copy_starts = laid_out([edited(rng, words[items[i]], int(edits * sizes[i])) for i in tried], steps)
    found = np.zeros(len(tried), bool)
    walks, keys, owners = [], [], []
    while found.mean() < recall:
        walk = Walk.draw(rng, steps)
        made = walk.keys(own, starts)
        found |= walk.keys(copies, copy_starts) == made[tried]
        order = np.argsort(made, kind="stable")
        walks, keys, owners = [*walks, walk], [*keys, made[order]], [*owners, items[order]]
    window = max(1, int(sizes.min() - int(edits * sizes.min()) - 1))
    return SizeClass(window, 2 * most, tuple(walks), tuple(keys), tuple(owners))


def prepare(ids: list, texts: list[str], edits: float = 0.2, recall: float = 0.99,
            min_words: int = 8, seed: int = 17) -> Passages:
    """Prepare benchmark items.  Items of fewer than ``min_words`` words match
    whole lines and sentences; null items and those without any word match
    nothing."""
    split = [(i, find_words(t.casefold())) for i, t in zip(ids, texts) if t]
    few = [(i, w) for i, w in split if 0 < len(w) < min_words]
    split = [(i, w) for i, w in split if len(w) >= min_words]
    short: dict[tuple[str, ...], list[int]] = {}
    for place, (_, w) in enumerate(few, len(split)):
        short.setdefault(tuple(w), []).append(place)
    vocabulary = {w: n for n, w in enumerate(sorted({w for _, ws in split for w in ws}), 1)}
    words = [np.array([vocabulary[w] for w in ws], np.int32) for _, ws in split]
    pairs = np.zeros(1 << PAIR_BITS, bool)
    for w in words:
        pairs[pair_hash(w)] = True
    sizes, rng, classes = np.array([len(w) for w in words]), np.random.default_rng(seed), []
    while len(sizes) and (rest := sizes > (classes[-1][0] if classes else 0)).any():
        top = int(sizes[rest].min() * 1.25)
        members = np.flatnonzero(rest & (sizes <= top))
        classes.append((top, size_class(words, members, edits, recall, rng)))
    return Passages(np.array([i for i, _ in split + few], dtype=object), tuple(words), vocabulary, pairs,
                    tuple(c for _, c in classes), edits, short)


def fewest_edits(item: np.ndarray, words: np.ndarray) -> int:
    """Smallest edit distance between ``item`` and any part of ``words``
    (bit-parallel dynamic programming over the item)."""
    masks: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        masks[w] = masks.get(w, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = distance
    for w in words.tolist():
        same = masks.get(w, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(level | up)), up & level
        distance += bool(rise & last) - bool(fall & last)
        best = min(best, distance)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~((same | down) | rise)), rise & (same | down)
    return best


def search(passages: Passages, texts: list[str | None]) -> list[tuple[int, int, int]]:
    """``(text, item, edits)`` for every item found in a text, by position."""
    found, start = short_items(passages, texts) if passages.short else [], 0
    while start < len(texts) and passages.words:
        parts, total, end = [], 0, start
        while end < len(texts) and total < WORDS_AT_ONCE:
            words = find_words((texts[end] or "").casefold())
            parts.append(np.fromiter(map(passages.vocabulary.get, words, repeat(0)), np.int32, len(words)))
            total, end = total + len(words), end + 1
        found += [(start + t, i, e) for t, i, e in search_words(passages, parts)]
        start = end
    return found


def short_items(passages: Passages, texts: list[str | None]) -> list[tuple[int, int, int]]:
    """Short items that are a whole line or sentence of a text."""
    found = set()
    for at, text in enumerate(texts):
        for part in {*LINES.split(text or ""), *SENTENCES.split(text or "")}:
            found |= {(at, item, 0) for item in passages.short.get(tuple(find_words(part.casefold())), ())}
    return sorted(found)


def search_words(passages: Passages, texts: list[np.ndarray]) -> list[tuple[int, int, int]]:
    words, starts = laid_out(texts, 1)
    known = passages.pairs[pair_hash(words)]
    known &= (words[:-1] > 0) & (words[1:] > 0)
    unknown = np.concatenate([[0], np.cumsum(~known, dtype=np.int64)])
    spans: dict[tuple[int, int], list[int]] = {}
    for group in passages.classes:
        ends = np.minimum(np.arange(group.window, len(unknown) + group.window - 1), len(unknown) - 1)
        possible = np.flatnonzero(unknown[ends] - unknown[:-1] <= group.broken)
        for walk, keys, items in zip(group.walks, group.keys, group.items):
            made = walk.keys(words, possible)
            first, last = np.searchsorted(keys, made, "left"), np.searchsorted(keys, made, "right")
            for hit in np.flatnonzero(last > first):
                at = int(possible[hit])
                text = int(np.searchsorted(starts, at, "right")) - 1
                for item in items[first[hit]:last[hit]].tolist():
                    span = spans.setdefault((text, item), [at, at])
                    span[0], span[1] = min(span[0], at), max(span[1], at)
    found = []
    for (text, item), (first, last) in spans.items():
        pattern = passages.words[item]
        most = int(passages.edits * len(pattern))
        begin = max(0, first - starts[text] - most)
        edits = fewest_edits(pattern, texts[text][begin:last - starts[text] + len(pattern) + most])
        if edits <= most:
            found.append((text, item, edits))
    return sorted(found)


def prepared_blocks(benchmark: DataFrame, **options) -> Iterator[Passages]:
    """The benchmark in blocks of bounded size, dealt by a hash."""
    blocks = -(-benchmark.count() // ITEMS_AT_ONCE)
    for block in range(blocks):
        rows = (benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
                .select("item_id", "text").collect())
        yield prepare([r["item_id"] for r in rows], [r["text"] for r in rows], **options)


def find_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``(doc_id, item_id, edits)`` for each benchmark item in a document.

    Documents without benchmark text, also null and empty ones, give no row;
    repeated rows give theirs each.  Each block of the benchmark is held against
    all documents.
    """
    def run(passages: Passages):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = search(passages, batch.column("text").to_pylist())
                docs_hit, items, edits = (list(x) for x in zip(*hits)) if hits else ([], [], [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(docs_hit, pa.int64())),
                     pa.array([passages.ids[i] for i in items], pa.int64()), pa.array(edits, pa.int32())],
                    ["doc_id", "item_id", "edits"])
        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, "doc_id long, item_id long, edits int")

    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, edits int")
    for passages in prepared_blocks(benchmark.withColumn("item_id", F.col("item_id").cast("long")), **options):
        found = found.union(run(passages))
    return found


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item.  Rows
    with a null or empty text stay, and so do all copies of a clean row."""
    def clean(passages: Passages):
        @F.pandas_udf("boolean")
        def without_items(texts: pd.Series) -> pd.Series:
            keep = np.ones(len(texts), bool)
            keep[[t for t, _, _ in search(passages, texts.tolist())]] = False
            return pd.Series(keep)
        return without_items

    for passages in prepared_blocks(benchmark, **options):
        docs = docs.where(clean(passages)(F.col("text")))
    return docs
