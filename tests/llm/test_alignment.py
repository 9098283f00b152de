"""Aligned tokens against a walk along both token sequences."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm import alignment

TEXTS = ["Plain words, and some more of them.", "Größe  \t\n\n naïve 北京 \U0001F600\x00", " ", "  two", "<s> <|endoftext|> <0x41>", "▁", None,
         "", "Plain words, and some more of them.", "don't 12345 x" * 50, "unbroken" * 2000, "many words in a row " * 12_000]


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return [(folder / name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_ids_are_those_of_the_vocabulary_file(files):
    tokenizer, side = Tokenizer.from_str(files[0].decode()), alignment.byte_level(files[0])
    tokenizer.encode_special_tokens = True
    for text in filter(None, TEXTS):
        assert side.encode(" " + text) == tokenizer.encode(" " + text, add_special_tokens=False).ids


def walked(text, a, b):
    """Groups and links of one text, token by token."""
    ids_a, ids_b = a.encode(" " + text), b.encode(" " + text)
    if any(b"".join(side.tokens[i] for i in ids) != (" " + text).encode() for side, ids in ((a, ids_a), (b, ids_b))):
        return 0, 0, "", []
    ends_a, ends_b = np.cumsum(a.sizes[ids_a]).tolist(), np.cumsum(b.sizes[ids_b]).tolist()
    groups, links, i, j, from_i, from_j = [], [], 0, 0, 0, 0
    while i < len(ids_a):
        links.append((ids_a[i], ids_b[j]))
        left, right = ends_a[i], ends_b[j]
        i, j = i + (left <= right), j + (right <= left)
        if left == right:
            groups.append(",".join(map(str, ids_a[from_i:i])) + "|" + ",".join(map(str, ids_b[from_j:j])))
            from_i, from_j = i, j
    return len(ids_a), len(ids_b), ";".join(groups), links


@pytest.mark.parametrize("frequent", [0, 20, 500_000])
def test_groups_and_counts_are_those_of_a_walk(spark, files, frequent):
    a, b = alignment.byte_level(files[0]), alignment.pieces(files[1])
    docs = spark.createDataFrame([(i if i else None, t, "old") for i, t in enumerate(TEXTS)], "doc_id int, text string, Links string")
    found = alignment.rate_links(alignment.align_documents(docs, *files), frequent).collect()
    walks = [walked(t, a, b) if t else (0, 0, "", []) for t in TEXTS]
    counts = Counter(pair for *_, links in walks for pair in set(links))
    most = {}
    for (left, _), n in counts.items():
        most[left] = max(most.get(left, 0), n)
    wanted = {i or None: (n_a, n_b, groups, len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links))
              for i, (n_a, n_b, groups, links) in enumerate(walks)}
    assert {r.doc_id: (r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) for r in found} == wanted
    assert all(r.n_groups == (r.groups.count(";") + 1 if r.groups else 0) for r in found)


def test_words_are_encoded_as_in_the_whole_text(files):
    draw = random.Random(8)
    signs = ["word", "it's", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "12", "...", "é", "北京", "-", "\r\n", "\u200b", "A"]
    texts = [" " + "".join(draw.choices(signs, k=60)) for _ in range(400)]
    for side in (alignment.byte_level(files[0]), alignment.pieces(files[1])):
        for text in texts:
            assert [i for word in alignment.PLACE.split(text) for i in side.encode(word)] == side.encode(text)


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert alignment.rate_links(alignment.align_documents(docs, *files)).count() == 0
