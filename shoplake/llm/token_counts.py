"""Token counts that follow edits without encoding whole texts again.

A text is cut into pieces of about 500 characters, always between a letter or
digit and a following space or line end.  The tokenizer splits there whatever
surrounds the place, so the counts of the pieces add up to the count of the
text.  A segment tree per document holds the characters and tokens of its
pieces and their sums.  An edit finds its pieces from the sums, encodes these
alone, with the piece at each side that the edit touches, and updates the sums
above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.frames import without

PIECE = 500
PLACE = re.compile(r"(?<=[^\W_])(?=[ \n])")
# How the byte-level vocabularies split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TREE = "struct<sizes:array<int>,counts:array<int>>"


@lru_cache(2)
def counter(ranks: bytes) -> Callable[[str], int]:
    """Count tokens with a vocabulary given as lines of token and rank."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=merges, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def cut(text: str) -> list[str]:
    """Pieces of ``text``, at least one."""
    pieces, start = [], 0
    while len(text) - start > PIECE and (place := PLACE.search(text, start + PIECE)):
        pieces.append(text[start:place.start()])
        start = place.start()
    return [*pieces, text[start:]]


@dataclass
class TokenTree:
    """Segment tree in two lists: node 1 is the root, node ``i`` has the
    children ``2 i`` and ``2 i + 1``, and the second half are the pieces."""
    sizes: list[int]
    counts: list[int]

    @staticmethod
    def over(pieces: list[tuple[int, int]]) -> TokenTree:
        width = 1 << (len(pieces) - 1).bit_length()
        pad = [0] * (width - len(pieces))
        tree = TokenTree([0] * width + [s for s, _ in pieces] + pad, [0] * width + [c for _, c in pieces] + pad)
        for node in range(width - 1, 0, -1):
            tree.add_up(node)
        return tree

    @property
    def width(self) -> int:
        return len(self.sizes) // 2

    @property
    def tokens(self) -> int:
        return self.counts[1]

    def add_up(self, node: int) -> None:
        for values in (self.sizes, self.counts):
            values[node] = values[2 * node] + values[2 * node + 1]

    def find(self, place: int) -> tuple[int, int]:
        """The piece that holds the character at ``place``, and its start."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place - start >= self.sizes[node]:
                start += self.sizes[node]
                node += 1
        return node - self.width, start

    def put(self, piece: int, size: int, count: int) -> None:
        node = piece + self.width
        self.sizes[node], self.counts[node] = size, count
        while node > 1:
            node //= 2
            self.add_up(node)

    def edit(self, text: str, start: int, end: int, new: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Replace ``text[start:end]`` and return the new text and the number
        of characters that were encoded."""
        first, begin = self.find(max(start - 1, 0))
        last, stop = self.find(max(min(end, len(text) - 1), 0))
        stop += self.sizes[last + self.width]
        region = text[begin:start] + new + text[end:stop]
        pieces = [(len(p), count(p)) for p in cut(region)]
        room = last - first + 1
        if len(pieces) <= room:
            for i, (size, tokens) in enumerate(pieces + [(0, 0)] * (room - len(pieces))):
                self.put(first + i, size, tokens)
        else:
            old = list(zip(self.sizes[self.width:], self.counts[self.width:]))
            grown = TokenTree.over([p for p in old[:first] + pieces + old[last + 1:] if p[0]])
            self.sizes, self.counts = grown.sizes, grown.counts
        return text[:start] + new + text[end:], len(region)


def read_vocabulary(path: str | None = None) -> bytes:
    """A vocabulary of ranked byte tokens; by default the one for English in
    the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``docs`` with ``tokens`` and ``token_tree``.  A null text counts as an
    empty one, which has no tokens."""
    @F.pandas_udf(TREE)
    def build(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = counter(vocabulary)
        for texts in batches:
            trees = [TokenTree.over([(len(p), count(p)) for p in cut(t or "")]) for t in texts]
            yield pd.DataFrame({"sizes": [t.sizes for t in trees], "counts": [t.counts for t in trees]})

    return (without(docs, "tokens", "token_tree").withColumn("token_tree", build("text"))
            .withColumn("tokens", F.col("token_tree.counts")[1]))


def apply_edits(counted: DataFrame, vocabulary: bytes) -> DataFrame:
    """Apply ``edits`` to ``text`` and bring ``tokens`` and ``token_tree`` up
    to date; ``encoded_chars`` tells how much text that took.

    ``edits`` is an array of structs ``(start, end, text)`` that replace the
    characters from ``start`` up to ``end``.  All refer to the text as it was and
    must not overlap; positions beyond its end mean the end.  Without edits a
    row stays as it is; a null text with edits counts as an empty one.
    """
    @F.pandas_udf(f"text string, tree {TREE}, encoded int")
    def update(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        count = counter(vocabulary)
        for texts, trees, edits in batches:
            rows = []
            for text, sizes, counts, changes in zip(texts, trees["sizes"], trees["counts"], edits):
                tree, encoded = TokenTree(list(sizes), list(counts)), 0
                # From the end, so that earlier places stay where they are.
                for change in sorted(() if changes is None else changes, key=lambda c: c["start"], reverse=True):
                    text = text or ""
                    start = min(change["start"], len(text))
                    end = min(max(change["end"], start), len(text))
                    text, more = tree.edit(text, start, end, change["text"] or "", count)
                    encoded += more
                rows.append((text, {"sizes": tree.sizes, "counts": tree.counts}, encoded))
            yield pd.DataFrame(rows, columns=["text", "tree", "encoded"])

    changed = {"text": "_edited.text", "token_tree": "_edited.tree"}
    rows = without(counted, "encoded_chars", "tokens", "_edited")
    return (rows.withColumn("_edited", update("text", "token_tree", "edits"))
            .select(*[F.col(changed.get(c, f"`{c}`")).alias(c) for c in rows.columns],
                    F.col("_edited.tree.counts")[1].alias("tokens"), F.col("_edited.encoded").alias("encoded_chars")))
