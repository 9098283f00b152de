"""Pseudonyms and token counts: round trips and full recounts.  All personal
data here are made up for the tests."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from shoplake.llm import pseudonyms, token_counts

KEY = b"only used in this test"
VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["BE68539007547034", "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
    "social": ["123-45-6789", "665-01-0001", "667-99-9999", "899-99-9999"],
    "phone": ["+1 (212) 555-7713", "+49 30 1234 567", "(212) 555-0100", "415 555 2671"],
    "ip": ["10.20.30.40", "255.255.255.255"],
    "email": ["Ann.Example+7@mail.example.com", "иван.петров@example.com"],
    "date": ["1980-02-29", "1980/03/05", "31.12.1999", "12/31/1999"],
}
OTHERS = ["4111111111111112", "1234567890123", "000-12-3456", "300.1.2.3", "1.2.3", "2001-02-30", "31.13.1999",
          "GB83 WEST 1234 5698 7654 32", "226668020056", "at@sign", "4.0."]


@pytest.mark.parametrize("kind, value", [(k, v) for k, vs in VALUES.items() for v in vs])
def test_pseudonyms_keep_the_format_and_can_be_restored(kind, value):
    change, restore = pseudonyms.replacer(KEY), pseudonyms.replacer(KEY, -1)
    text, found = change(f"See {value}, please.")
    new = text[4:-9]
    assert found == [kind] and new != value
    assert re.sub(r"\d+", "9", re.sub(r"[^\W\d_]", "a", new)) == re.sub(r"\d+", "9", re.sub(r"[^\W\d_]", "a", value))
    assert change(text)[1] == [kind]
    assert restore(text)[0] == f"See {value}, please."
    assert pseudonyms.replacer(b"another key for tests")(f"See {value}, please.")[0] != text


@pytest.mark.parametrize("after", [" EUR", " 12 EUR", " A1B2 C3"])
def test_words_after_an_account_number_are_no_part_of_it(after):
    for last in range(40):  # some of them pass the check together with what follows
        account = f"53900754{last:04d}"
        value = f"BE{pseudonyms.iban_check('BE', account)}{account}{after}"
        text, found = pseudonyms.replacer(KEY)(value)
        assert found == ["iban"] and text != value and pseudonyms.replacer(KEY, -1)(text)[0] == value


@pytest.mark.parametrize("value", OTHERS)
def test_values_that_fail_their_check_stay(value):
    assert pseudonyms.replacer(KEY)(f"See {value}, please.") == (f"See {value}, please.", [])


def test_tokens_given_as_values_are_replaced():
    token = "0123456789abcdef0123456789abcdef01234567"
    text, found = pseudonyms.replacer(KEY)(f'token = "{token}" but not {token}')
    assert found == ["secret"] and text.count(token) == 1


@pytest.mark.parametrize("size", [1, 2, 10, 97, 256, 1000])
def test_permutation_moves_every_number(size):
    images = [pseudonyms.moved(i, size, KEY, "t", 1) for i in range(size)]
    assert sorted(images) == list(range(size))
    assert size == 1 or all(i != image for i, image in enumerate(images))


def test_pseudonyms_link_documents(spark):
    rows = [(1, "a@example.com 4111 1111 1111 1111"), (2, "4111-1111-1111-1111, a@example.com"), (3, None), (4, ""),
            (None, "x" * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("found", F.lit("old"))
    found = {r["doc_id"]: r for r in pseudonyms.pseudonymize(docs, KEY).collect()}
    first, second = found[1]["text"].split(" ", 1), found[2]["text"].split(", ")
    assert first[0] == second[1] and first[1] == second[0].replace("-", " ")
    assert found[3]["text"] is None and found[4]["text"] == "" and found[None]["text"] == "x" * 300_000
    assert found[1]["found"] == ["email", "card"] and found[3]["found"] == []


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs a vocabulary folder in TOKENIZER_DIR")
    return token_counts.read_vocabulary()


def test_edited_trees_match_full_counts(vocabulary, monkeypatch):
    count, draw = token_counts.counter(vocabulary), random.Random(3)
    monkeypatch.setattr(token_counts, "PIECE", 12)
    parts = ["a", "b", "the", "  ", "\n", " ", "é", "1", "22", "'s", ".", "!!", "漢", "\t", "_", " word"]
    for _ in range(500):
        text = "".join(draw.choices(parts, k=draw.randrange(60)))
        tree = token_counts.TokenTree.over([(len(p), count(p)) for p in token_counts.cut(text)])
        for _ in range(5):
            start = draw.randrange(len(text) + 1)
            end = draw.randrange(start, len(text) + 1)
            new = "".join(draw.choices(parts, k=draw.randrange(12)))
            expected = text[:start] + new + text[end:]
            text, _ = tree.edit(text, start, end, new, count)
            assert text == expected and tree.tokens == count(text) and tree.sizes[1] == len(text)


def test_edits_encode_only_what_they_touch(spark, vocabulary):
    long = "some words of a long text " * 2000
    rows = [(1, long, [(100, 110, "new"), (30_000, 30_000, " more words")]), (2, None, [(0, 5, "added")]),
            (3, "kept", None), (4, "", []), (5, "cut here", [(3, 99, None)])]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, edits array<struct<start int, end int, text string>>").withColumn("tokens", F.lit("x"))
    edited = token_counts.apply_edits(token_counts.count_tokens(docs, vocabulary), vocabulary)
    found, count = {r["doc_id"]: r for r in edited.collect()}, token_counts.counter(vocabulary)
    assert found[1]["text"] == long[:100] + "new" + long[110:30_000] + " more words" + long[30_000:]
    assert [found[i]["text"] for i in (2, 3, 4, 5)] == ["added", "kept", "", "cut"]
    assert all(r["tokens"] == count(r["text"]) for r in found.values())
    assert found[1]["encoded_chars"] < 3000 and found[3]["encoded_chars"] == 0
