"""Align the tokens of two tokenizers over the same text.

Both read the text with a space before it.  Tokens of the two sides are linked
where their bytes overlap, and tokens that links connect form a group: the
smallest stretches of text that both sides cut out alike.

Groups are found by pointer jumping.  Every token points to the overlapping
token that ends farthest to the right; a token that none exceeds points to
itself.  Replacing each pointer by its target's pointer doubles the distance,
so a few steps over all tokens of many texts at once lead each token to the
last one of its group.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from shoplake import config
from shoplake.llm.frames import without
from shoplake.llm.token_counts import WORDS

# So many characters are aligned at once, which bounds the memory of a task.
AT_ONCE = 1_000_000
# A text is cut before each space after a word.  No token of either side
# reaches over such a place, and none depends on what is beyond it.
PLACE = re.compile(r"(?<=\S)(?= )")
# Pairs that every task holds in memory, the most frequent ones.
FREQUENT = 500_000

ALIGNED = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups": pa.string(),
           "links": pa.list_(pa.struct({"a": pa.int32(), "b": pa.int32(), "times": pa.int32()}))}


@dataclass(frozen=True)
class Side:
    """A tokenizer's encoder and the bytes of each of its tokens."""
    encode: Callable[[str], list[int]]  # for texts that begin with a space
    tokens: list[bytes]
    sizes: np.ndarray


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable
    ones stand for themselves, the others follow from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level(vocabulary: bytes) -> Side:
    """A byte-level tokenizer from its JSON file."""
    model, letters = json.loads(vocabulary)["model"], byte_letters()
    merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of the vocabulary are not in the order of its merges")
    ranks = {bytes(letters[c] for c in name): i for name, i in model["vocab"].items() if set(name) <= letters.keys()}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    encoding = tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return Side(encoding.encode_ordinary, tokens, np.array([len(t) for t in tokens]))


def pieces(model: bytes) -> Side:
    """A sentence piece model that puts a space before a text by itself."""
    processor = SentencePieceProcessor(model_proto=model)

    def token(i: int) -> bytes:
        name = processor.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if processor.is_byte(i) else name.replace("▁", " ").encode()
    tokens = [token(i) for i in range(processor.get_piece_size())]
    space = [processor.piece_to_id("▁")]
    return Side(lambda text: processor.encode(text[1:]) or space, tokens, np.array([len(t) for t in tokens]))


def encoded(side: Side, words: list[str]) -> tuple[list[int], list[int]]:
    """Ids of the tokens of all words in a row, and how many each word has: none
    if their bytes aren't the word's.

    Words are encoded as one text, which takes far less time than one by one.
    If that text doesn't come back whole, its halves are tried."""
    if not words:
        return [], []
    text = "".join(words)
    ids = side.encode(text)
    if b"".join([side.tokens[i] for i in ids]) == text.encode():
        ends = np.searchsorted(np.cumsum(side.sizes[ids]), np.cumsum([len(w.encode()) for w in words])) + 1
        return ids, np.diff(ends, prepend=0).tolist()
    if len(words) == 1:
        return [], [0]
    halves = encoded(side, words[:len(words) // 2]), encoded(side, words[len(words) // 2:])
    return halves[0][0] + halves[1][0], halves[0][1] + halves[1][1]


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For the tokens of A and then of B, given by their ends: the place of the
    last token that links lead to."""
    from_a = np.searchsorted(ends_b, ends_a)  # the token of B that holds the last byte
    from_b = np.searchsorted(ends_a, ends_b)
    own = np.arange(len(ends_a))
    to = np.concatenate([np.where(ends_b[from_a] > ends_a, len(ends_a) + from_a, own), from_b])
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            return to
        to = farther


def joined(texts: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Runs of texts, put together."""
    ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(ends, texts), "")


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each of several runs of numbers."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.cumsum(sizes)], prepend=0)


def align_words(words: list[str], side_a: Side, side_b: Side) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """For each word the numbers of tokens of A and B, groups and links; its
    groups as text, ``;a1,a2|b1;a3|b2``; and the links of all words in a row,
    each pair of ids as one number."""
    (ids_a, n_a), (ids_b, n_b) = ((np.array(ids, np.int32), np.array(n)) for ids, n in (
        encoded(side, words) for side in (side_a, side_b)))
    whole = (n_a > 0) & (n_b > 0)
    ids_a, ids_b = ids_a[np.repeat(whole, n_a)], ids_b[np.repeat(whole, n_b)]
    n_a, n_b = n_a * whole, n_b * whole
    ends_a, ends_b = np.cumsum(side_a.sizes[ids_a]), np.cumsum(side_b.sizes[ids_b])
    last = last_of_group(ends_a, ends_b)

    order = np.argsort(last, kind="stable")  # by group; the tokens of A come first, and those of a side stay in order
    ids, group, of_b = np.concatenate([ids_a, ids_b])[order], last[order], order >= len(ids_a)
    signs = np.where(np.diff(group, prepend=-1) != 0, 0, np.where(np.diff(of_b, prepend=False) & of_b, 1, 2))
    tokens = pc.binary_join_element_wise(pa.array([";", "|", ","]).take(pa.array(signs)), pa.array(ids).cast(pa.string()), "")

    # every stretch between two neighbouring ends is a link of its own
    ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    ends = ends[np.diff(ends, prepend=0) > 0]
    links = ids_a[np.searchsorted(ends_a, ends)].astype(np.int64) << 32 | ids_b[np.searchsorted(ends_b, ends)]
    word_ends = np.concatenate([[0], ends_a])[np.cumsum(n_a)]
    n_links = np.diff(np.searchsorted(ends, word_ends, "right"), prepend=0)
    n_groups = sums(last[:len(ids_a)] == np.arange(len(ids_a)), n_a)
    return np.stack([n_a, n_b, n_groups, n_links]), joined(tokens, n_a + n_b), links


def align_texts(texts: list[str | None], side_a: Side, side_b: Side) -> list[pa.Array]:
    """The columns of ``ALIGNED`` for a list of texts.  Each different word is
    encoded and aligned once."""
    places: dict[str, int] = {}
    cut = [PLACE.split(" " + text) if text else [] for text in texts]
    at = np.array([places.setdefault(word, len(places)) for words in cut for word in words], np.int64)
    sizes = np.array([len(words) for words in cut])
    # what ends in white space ends a text, so it must not be encoded with anything after it
    last = {words[-1] for words in cut if words and words[-1][-1].isspace()}
    apart = np.zeros(len(places), bool)
    apart[[places[word] for word in last]] = True
    parts = [align_words([w for w in places if w not in last], side_a, side_b)] if len(places) > len(last) else []
    parts += [align_words([word], side_a, side_b) for word in places if word in last]
    if not parts:
        parts = [(np.zeros((4, 0), np.int64), pa.array([], pa.string()), np.zeros(0, np.int64))]
    counts, groups, links = (np.concatenate([p[0] for p in parts], axis=1), pa.concat_arrays([p[1] for p in parts]),
                             np.concatenate([p[2] for p in parts]))
    at = np.where(apart, len(places) - len(last) + np.cumsum(apart), np.cumsum(~apart))[at] - 1

    whole = sums(counts[0][at] == 0, sizes) == 0
    totals = [sums(count[at], sizes) * whole for count in counts]
    kept = np.repeat(whole, sizes)
    at, sizes = at[kept], sizes * whole
    n_links = counts[3][at]
    first = (np.cumsum(counts[3]) - counts[3])[at]
    links = links[np.repeat(first - (np.cumsum(n_links) - n_links), n_links) + np.arange(n_links.sum())]
    pairs = [np.unique(part, return_counts=True) for part in np.split(links, np.cumsum(totals[3])[:-1])]
    ends = pa.array(np.cumsum([0, *(len(times) for _, times in pairs)]), pa.int32())
    pair, times = (np.concatenate(column) for column in zip(*pairs))
    linked = pa.StructArray.from_arrays([pa.array(column, pa.int32()) for column in (pair >> 32, pair & 0xFFFFFFFF, times)],
                                        ["a", "b", "times"])
    return [*(pa.array(total, pa.int64()) for total in totals),
            pc.utf8_slice_codeunits(joined(groups.take(pa.array(at)), sizes), 1), pa.ListArray.from_arrays(ends, linked)]


@lru_cache(1)
def tokenizers(byte_vocabulary: bytes, piece_model: bytes) -> tuple[Side, Side]:
    """Both sides, read once by each worker."""
    return byte_level(byte_vocabulary), pieces(piece_model)


def align_documents(docs: DataFrame, byte_vocabulary: bytes, piece_model: bytes) -> DataFrame:
    """Add how two tokenizers, A and B, cut each ``text``.

    ``n_a`` and ``n_b`` count the tokens of the text with a space before it,
    ``n_groups`` and ``n_links`` the groups and the overlapping pairs.
    ``groups`` holds the ids: ``a1,a2|b1;a3|b2``.  ``links`` has each linked
    pair of ids once, and how often it occurs.

    Texts that are null, empty or that a tokenizer doesn't give back byte by
    byte have no tokens: their counts are 0.  Every row stays, repeated ones
    too; older columns with one of these names are replaced.
    """
    rows = without(docs, *ALIGNED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = tokenizers(byte_vocabulary, piece_model)
        for batch in batches:
            texts, start = batch.column("text"), 0
            while start < len(texts):
                end, chars, some = start, 0, []
                while end < len(texts) and chars < AT_ONCE:
                    some.append(texts[end].as_py())
                    end, chars = end + 1, chars + len(some[-1] or "")
                columns = batch.slice(start, end - start).columns + align_texts(some, *sides)
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *ALIGNED])
                start = end

    added = from_arrow_schema(pa.schema(ALIGNED))
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, *added.fields]))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many texts each pair of ids is linked (``texts``), and whether no
    other partner of the id of A is in more (``best``)."""
    pairs = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b")
    counted = config.stored(pairs.agg(F.count("*").alias("texts")), "pairs")
    most = counted.groupBy("a").agg(F.max("texts").alias("most"))  # as many rows as A has tokens
    return counted.join(F.broadcast(most), "a").select("a", "b", "texts", (F.col("texts") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Replace ``links`` by two sums over the links of each text: ``n_best``
    counts those whose pair is the most common one of its id of A, and
    ``count_sum`` adds up in how many texts their pairs are linked.

    ``aligned`` is read several times, so it should be a stored table.  Few
    pairs make up most links.  Every task holds up to ``frequent`` of these, and
    only links of rarer pairs are moved to meet their counts.
    """
    rows = config.stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = config.stored(pair_counts(rows), "pair-counts")
    power = F.floor(F.log2("texts")).cast("int")
    sizes = {r["power"]: r["count"] for r in counts.groupBy(power.alias("power")).count().collect()}
    least = min((p for p in sizes if sum(n for q, n in sizes.items() if q >= p) <= frequent), default=63)
    common, rare = counts.where(power >= least), counts.where(power < least)
    links = rows.select("_row", F.inline("links"))
    met = links.join(F.broadcast(common), ["a", "b"]).unionByName(
        links.join(F.broadcast(common), ["a", "b"], "left_anti").join(rare, ["a", "b"]))
    sums = met.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                   F.sum(F.col("times") * F.col("texts")).alias("count_sum"))
    return rows.drop("links").join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
