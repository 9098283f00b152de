"""Toxicity classifier with a subsequence string kernel.

Two words are alike to the degree that they share runs of three letters, also
with gaps: a gap costs a constant factor per letter that it spans.  Likeness to
a landmark word is the part of the landmark's runs that a word holds; what else
the word holds doesn't count against it.  So a misspelt insult, or one with
letters or signs put in, stays close to the insult itself.  A word is described by its likeness to a set of landmark words
(after the Nyström approximation of a kernel's feature space), a sentence by the
sum over its words.

A linear support vector machine learns from labelled sentences which
directions are toxic; a sentence takes the label of its document.  A logistic
regression then turns a document's sentence scores into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, combinations, groupby, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake import config
from shoplake.llm.frames import without

LETTERS = 3  # length of the shared subsequences
GAP = 0.7  # factor per letter that a subsequence spans
HALF = 0.62  # likeness that counts half: most words with one or two letters put in lie above
POWER = 12  # how steeply the value falls there
LONGEST = 24  # longer words are cut into overlapping pieces of this size
BLOCK = 4096  # words looked up at once
KNOWN_WORDS = 1_000_000  # words whose values a task remembers
TEXTS_AT_ONCE = 500
only_letters = re.compile(r"[\W_]+").sub
FEATURES = ("worst", "toxic_sum", "length", "one", "two", "three", "four", "share")


@lru_cache(LONGEST + 1)
def spans(length: int) -> tuple[tuple[int, int, int, float], ...]:
    """Places of all subsequences of a word, with their weights."""
    return tuple((i, j, k, GAP ** (k - i + 1)) for i, j, k in combinations(range(length), LETTERS))


def valued(alike: np.ndarray) -> np.ndarray:
    """What a likeness counts: nearly 1 for disguised landmarks, and next to
    nothing for the mass of words that share a few letters with one."""
    return (1 + HALF ** POWER) * alike ** POWER / (alike ** POWER + HALF ** POWER)


class Subsequences:
    """Likeness of words to landmarks.

    It is a sum over a word's own subsequences of what the landmarks hold of
    each, scaled so that a landmark without repetitions has likeness 1 to
    itself.  That is looked up in a table with one row per subsequence of letters
    that the landmarks use.
    """

    def __init__(self, landmarks: list[str]):
        self.letters = np.unique(np.array([ord(c) for c in "".join(landmarks)], np.uint32))
        self.base = len(self.letters) + 1
        self.table = np.zeros((self.base ** LETTERS, len(landmarks)), np.float32)
        for column, mark in enumerate(landmarks):
            code = self.codes([mark])[0].tolist()
            whole = sum(weight * weight for *_, weight in spans(len(mark)))
            for i, j, k, weight in spans(len(mark)):
                self.table[(code[i] * self.base + code[j]) * self.base + code[k], column] += weight / whole

    def codes(self, words: list[str]) -> np.ndarray:
        """Numbers of the letters of words of one length; 0 for letters that no
        landmark uses."""
        points = np.array(words, dtype=str).view(np.uint32).reshape(len(words), -1)
        at = np.searchsorted(self.letters, points).clip(max=len(self.letters) - 1)
        return np.where(self.letters[at] == points, at + 1, 0)

    def likeness(self, words: list[str]) -> np.ndarray:
        """One row per word, from 0 to 1.  A word longer than ``LONGEST``
        letters counts by its most alike piece."""
        pieces, starts = [], []
        for word in words:
            starts.append(len(pieces))
            pieces += [word[at:at + LONGEST] for at in range(0, max(1, len(word) - LONGEST // 2), LONGEST // 2)]
        out = np.zeros((len(pieces), self.table.shape[1]), np.float32)
        order = sorted(range(len(pieces)), key=lambda i: len(pieces[i]))
        for _, group in groupby(order, key=lambda i: len(pieces[i])):
            rows = np.array(list(group))
            for at in range(0, len(rows), BLOCK):
                part = rows[at:at + BLOCK]
                out[part] = self.sums(self.codes([pieces[i] for i in part]).T.copy())
        return np.maximum.reduceat(valued(np.minimum(out, 1.0)), starts)

    def sums(self, code: np.ndarray) -> np.ndarray:
        """Weighted sums of the table's rows over each word's subsequences."""
        total = np.zeros((code.shape[1], self.table.shape[1]), np.float32)
        for i, j, k, weight in spans(len(code)):
            total += np.float32(weight) * self.table[(code[i] * self.base + code[j]) * self.base + code[k]]
        return total


def bounded(word: str) -> str:
    """The letters and digits of a word between marks for its start and end,
    which take part in subsequences."""
    return f"<{only_letters('', word)}>"


class Words:
    """Values of all words met so far, and whether they end a sentence."""

    def __init__(self, landmarks: list[str], directions: np.ndarray):
        self.subsequences, self.directions = Subsequences(landmarks), directions.astype(np.float32)
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.values = np.zeros((0, self.directions.shape[1]), np.float32)
        self.ends = np.zeros(0, bool)

    def look_up(self, words: list[str]) -> np.ndarray:
        """Places of ``words`` in ``values``; new words are added."""
        new = [w for w in dict.fromkeys(words) if w not in self.places]
        if new:
            self.places.update(zip(new, range(len(self.ends), len(self.ends) + len(new))))
            alike = self.subsequences.likeness([bounded(w) for w in new])
            self.values = np.concatenate([self.values, alike @ self.directions])
            self.ends = np.concatenate([self.ends, np.array([w[-1] in ".!?" for w in new])])
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))

    def read(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the places of its words and the start of each
        sentence.  They hold until the next text is asked for."""
        texts = iter(texts)
        while part := list(islice(texts, TEXTS_AT_ONCE)):
            if len(self.places) > KNOWN_WORDS:
                self.clear()
            words = [(text or "").lower().split() for text in part]
            places = self.look_up(list(chain.from_iterable(words)))
            for own in np.split(places, np.cumsum([len(w) for w in words])[:-1]):
                yield own, np.concatenate([[0], np.flatnonzero(self.ends[own[:-1]]) + 1])


@dataclass(frozen=True)
class ToxicityModel:
    landmarks: tuple[str, ...]
    weights: np.ndarray  # of each landmark, for one word
    offset: float  # of a sentence
    document: tuple[float, ...]  # weights of FEATURES, then the intercept

    def features(self, words: Words, places: np.ndarray, starts: np.ndarray) -> tuple[float, ...]:
        """Score of the worst sentence, sum of the toxic sentences' scores, log
        of the number of words, whether there are one to four different toxic
        words, and toxic words per hundred."""
        if not len(places):
            return (self.offset, *[0.0] * (len(FEATURES) - 1))
        values = words.values[places, 0]
        scores = np.add.reduceat(values, starts) + self.offset
        different = len(set(places[values > 1].tolist()))
        return (float(scores.max()), float(np.log1p(scores.clip(0).sum())), float(np.log1p(len(values))),
                *[float(different >= n) for n in (1, 2, 3, 4)], min(100.0 * different / len(values), 5.0))

    def words(self) -> Words:
        return Words(list(self.landmarks), self.weights[:, None])


def choose_landmarks(labelled: DataFrame, count: int) -> list[str]:
    """The words that speak most clearly for label 1: those whose share of its
    documents exceeds their share of the others by most standard errors."""
    word = F.regexp_replace("word", r"[^\p{L}\p{N}]+", "").alias("word")
    clean, toxic = (n or 0 for n in labelled.agg(F.sum(1 - F.col("label")), F.sum("label")).first())
    seen = (labelled.select("label", F.xxhash64("text").alias("doc"), F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
            .select("label", "doc", word)
            .where(F.length("word") >= LETTERS).distinct()
            .groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("all")))
    share = F.col("all") / F.lit(clean + toxic)
    gain = ((F.col("toxic") / toxic - (F.col("all") - F.col("toxic")) / clean)
            / F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean) + F.lit(1e-12)))
    return [bounded(r["word"][:LONGEST - 2]) for r in seen.orderBy(gain.desc(), "word").limit(count).collect()]


def fit(labelled: DataFrame, landmarks: int = 64, penalty: float = 1e-4) -> ToxicityModel:
    """Fit a model to the columns ``text`` and ``label`` (0 or 1; rows with a
    null label are left out).  Without examples of both classes, every text
    gets the share of label 1, or 0.5 without any label."""
    labelled = config.stored(labelled.where("label is not null").select("text", F.col("label").cast("double")),
                             "toxicity-labelled")
    share = labelled.agg(F.avg("label")).first()[0]
    marks = choose_landmarks(labelled, landmarks) if share not in (None, 0.0, 1.0) else []
    if not marks:
        share = 0.5 if share is None else min(max(share, 1e-9), 1 - 1e-9)
        return ToxicityModel(("<none>",), np.zeros(1), 0.0, (*[0.0] * len(FEATURES), float(np.log(share / (1 - share)))))

    # Coordinates in the space that the landmarks span.
    alike = Subsequences(marks).likeness(marks).astype(float)
    strengths, axes = np.linalg.eigh((alike + alike.T) / 2)
    kept = strengths > 1e-3
    axes = axes[:, kept] / np.sqrt(strengths[kept])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(marks, axes)
        for batch in batches:
            rows, labels = [np.zeros((0, axes.shape[1]), np.float32)], []
            for (places, starts), label in zip(words.read(batch.column("text").to_pylist()),
                                               batch.column("label").to_pylist()):
                if len(places):
                    rows.append(np.add.reduceat(words.values[places], starts))
                    labels += [label] * len(starts)
            points = np.concatenate(rows)
            offsets = np.arange(len(points) + 1, dtype=np.int32) * axes.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(labels, pa.float64()), pa.ListArray.from_arrays(offsets, points.ravel())], ["label", "x"])

    points = config.stored(labelled.repartition(12).mapInArrow(vectors, "label double, x array<float>"), "toxicity-sentences")
    balance = points.agg(F.avg("label")).first()[0]
    points = points.select("label", array_to_vector("x").alias("features"),
                           F.when(F.col("label") == 1, 0.5 / balance).otherwise(0.5 / (1 - balance)).alias("weight"))
    machine = LinearSVC(regParam=penalty, maxIter=50, weightCol="weight", standardization=False).fit(points)
    model = ToxicityModel(tuple(marks), axes @ machine.coefficients.toArray(), float(machine.intercept), ())
    described = labelled.repartition(12).select("label", F.array(*[describe(model)(F.col("text"))[f] for f in FEATURES]).alias("x"))
    final = LogisticRegression(regParam=1e-4, maxIter=100).fit(
        config.stored(described, "toxicity-documents").select("label", array_to_vector("x").alias("features")))
    return ToxicityModel(model.landmarks, model.weights, model.offset,
                         (*final.coefficients.toArray().tolist(), float(final.intercept)))


def describe(model: ToxicityModel):
    """A function from a text column to the features of its documents."""
    @F.pandas_udf(", ".join(f"{name} double" for name in FEATURES))
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = model.words()
        for texts in batches:
            yield pd.DataFrame([model.features(words, *read) for read in words.read(texts)], columns=list(FEATURES), dtype=float)
    return features


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the column ``score``, the estimated chance of label 1.
    Null and empty texts have no words and get the score of such a text."""
    rows = without(docs, "score", "_toxicity").withColumn("_toxicity", describe(model)(F.col("text")))
    total = F.lit(model.document[-1])
    for name, weight in zip(FEATURES, model.document):
        total = total + F.col("_toxicity")[name] * F.lit(float(weight))
    return rows.withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(-total))).drop("_toxicity")
