"""Mixing, sharding and the quality and toxicity classifiers on small tables
made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import mixing, quality, sharding, toxicity

DOCS = "doc_id long, text string, source string, size string"


def documents(rows):
    return [(i, text, source, "own") for i, text, source in rows]


@pytest.fixture(scope="module")
def corpus(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(["word"] * draw.randrange(1, 60)), draw.choice(["a", "b", "c", "d", None]))
            for i in range(600)]
    rows += [(600, None, "a"), (601, "", "b"), (None, "no id", None), (5, rows[5][1], rows[5][2])]
    return spark.createDataFrame(documents(rows), DOCS).repartition(5).cache()


def poured(sizes, weights, share, most):
    """Targets by pouring out words until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-6 and open_:
        total, spilled = sum(weight[s] for s in open_), 0.0
        for s in list(open_):
            target[s] += left * weight[s] / total
            if target[s] >= most * sizes[s]:
                spilled += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
        left = spilled
    return target


def test_mix_meets_targets_with_whole_epochs_first(corpus):
    measured = mixing.measure(corpus, mixing.text_weight(F.col("text")))
    rows = mixing.take(measured, mixing.plan_mix(measured)).collect()
    assert len(rows) == corpus.count()
    sizes = {}
    for r in rows:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
    targets = poured(sizes, (5, 2, 1), 1.5, 2.0)
    for source, total in sizes.items():
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == total
        assert own[0]["target"] == pytest.approx(targets[source])
        assert abs(sum(r["taken"] for r in own) - targets[source]) <= max(r["size"] for r in own)
        copies = {r["copies"] for r in own}
        assert max(copies) - min(copies) <= 1 and max(copies) <= 2


def test_mix_repeats_rows_and_keeps_clashing_columns(corpus):
    mixed = mixing.mix(corpus)
    assert mixed.columns == corpus.columns
    assert {r["size"] for r in mixed.select("size").distinct().collect()} == {"own"}
    assert sorted(mixed.collect(), key=str) == sorted(mixing.mix(corpus.repartition(2)).collect(), key=str)


def test_mix_prefers_documents_of_high_weight(spark):
    rows = [(i, "five words in every text", "a") for i in range(2000)]
    docs = spark.createDataFrame(documents(rows), DOCS)
    weight = F.when(F.col("doc_id") % 2 == 0, 1.0).otherwise(0.1)
    measured = mixing.measure(docs, weight)
    taken = mixing.take(measured, mixing.plan_mix(measured, share=0.25)).where("copies > 0")
    assert taken.where("doc_id % 2 = 0").count() > 4 * taken.where("doc_id % 2 = 1").count()


def test_mix_of_an_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], DOCS)).collect() == []


def test_shards_have_exact_sizes_and_gapless_slots(corpus):
    rows = sharding.shard(corpus.withColumn("slot", F.lit("old")), shards=7, cells=16, pieces=3).collect()
    assert len(rows) == corpus.count()
    shards = {}
    for r in rows:
        shards.setdefault(r["shard"], []).append(r["slot"])
    sizes = [len(s) for s in shards.values()]
    assert sorted(shards) == list(range(7)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    key = [(r["doc_id"] is None, r["doc_id"] or 0, r["text"] or "") for r in rows]
    assert sorted(key) == sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"] or "") for r in corpus.collect())


def test_shuffle_does_not_depend_on_partitions(corpus):
    def places(docs):
        return sorted(str(tuple(r)) for r in sharding.shard(docs, shards=4, cells=8, pieces=2).collect())
    assert places(corpus) == places(corpus.repartition(3))


def test_shuffle_spreads_neighbours_evenly(spark):
    docs = spark.range(4000).withColumnRenamed("id", "doc_id")
    counts = np.zeros((4, 4))
    for r in sharding.shard(docs, shards=4, cells=8, pieces=2).collect():
        counts[r["doc_id"] // 1000, r["shard"]] += 1
    assert counts.sum(0).tolist() == [1000] * 4
    assert ((counts - 250) ** 2 / 250).sum() < 30  # chi-square with 9 degrees of freedom


def test_communication_matrix_keeps_both_margins():
    pieces = sharding.piece_sizes(1003, 5, 3)
    matrix = sharding.communication_matrix([400, 0, 603], pieces, seed=1)
    assert matrix.sum(1).tolist() == [400, 0, 603] and (matrix.sum(0) == pieces).all()
    large = sharding.hypergeometric(np.random.default_rng(1), 2 * 10**9, 2 * 10**9, 10**6)
    assert abs(large - 500_000) < 5_000


def test_large_draws_follow_the_distribution(monkeypatch):
    rng = np.random.default_rng(4)
    wanted = rng.hypergeometric(30, 70, 20, 20_000)
    monkeypatch.setattr(sharding, "EXACT_TOTAL", 0)
    drawn = np.array([sharding.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)])
    assert np.abs(np.bincount(drawn, minlength=21) - np.bincount(wanted, minlength=21)).max() < 350
    assert sharding.hypergeometric(rng, 5, 0, 3) == 3 and sharding.hypergeometric(rng, 4, 3, 7) == 4


def test_large_cells_and_pieces_are_ordered_in_parts(spark):
    docs = spark.range(4000).withColumnRenamed("id", "doc_id")
    whole, cut = (sharding.shard(docs, 3, cells=4, pieces=2, task_rows=rows) for rows in (50_000, 20))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, cut.collect()))


def test_parts_grow_with_the_table_up_to_a_limit():
    assert [sharding.parts_for(n, 16, 51) for n in (0, 10**6, 2 * 10**6, 10**12)] == [16, 20, 40, 51]
    assert sharding.parts_for(10**12, 16, 0) == 1


def test_shards_of_few_or_no_rows(spark):
    docs = spark.createDataFrame([(1,), (1,), (2,)], "doc_id long")
    assert sorted(r["slot"] for r in sharding.shard(docs, shards=40).collect()) == [0, 0, 0]
    assert sharding.shard(docs.limit(0)).collect() == []


def labelled_texts(count, good, bad, seed):
    draw = random.Random(seed)
    plain = "one two river stone light market evening window letter garden".split()
    rows = []
    for i in range(count):
        words = [draw.choice(plain) for _ in range(draw.randrange(20, 60))]
        rows.append((good(words), 1.0) if i % 2 else (bad(words, draw), 0.0))
    return rows


def test_quality_rules_separate_junk_from_prose(spark):
    def junk(words, draw):
        return draw.choice([" | ".join(words), " ".join(f"{w}$$$" for w in words), " ".join([words[0]] * 40)])
    rows = labelled_texts(400, " ".join, junk, 1)
    model = quality.fit(spark.createDataFrame(rows + [("no label", None)], "text string, label double"))
    held = spark.createDataFrame(labelled_texts(200, " ".join, junk, 2), "text string, label double")
    scored = quality.score(held.withColumn("s_words", F.lit("own")), model).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["label"] == 1) for r in scored]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("x" * 200_000,)], "text string")
    assert all(0 <= r["score"] <= 1 for r in quality.score(odd, model).collect())


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([1.0, 1.0], 1.0), ([0.0], 0.0)])
def test_classifiers_without_both_classes(spark, labels, expected):
    rows = spark.createDataFrame([("some text", x) for x in labels], "text string, label double")
    docs = spark.createDataFrame([("a text",), (None,)], "text string")
    for module in (quality, toxicity):
        scores = [r["score"] for r in module.score(docs, module.fit(rows)).collect()]
        assert scores == pytest.approx([expected] * 2, abs=1e-6)


def test_subsequence_likeness_matches_enumeration():
    from collections import Counter
    from itertools import combinations

    def parts(word):
        weights, places = Counter(), list(combinations(range(len(word)), 3))
        for place in places:
            weights["".join(word[p] for p in place)] += toxicity.GAP ** (place[-1] - place[0] + 1)
        return weights, sum(toxicity.GAP ** (2 * (p[-1] - p[0] + 1)) for p in places)

    words, marks = ["<clown>", "<clxown>", "<cl0wn>", "<brown>", "ab"], ["<clown>", "<moron>"]
    found = toxicity.Subsequences(marks).likeness(words)
    for i, word in enumerate(words[:-1]):
        for j, mark in enumerate(marks):
            (a, _), (b, whole) = parts(word), parts(mark)
            alike = min(1.0, sum(a[k] * b[k] for k in a) / whole)
            assert found[i, j] == pytest.approx(toxicity.valued(alike), rel=1e-3, abs=1e-6)
    assert found[4].tolist() == [0, 0] and found[1, 0] > 10 * found[3, 0]


def put_in(word, count, draw):
    """``word`` with letters put in at random places between its own."""
    for _ in range(count):
        at = draw.randrange(1, len(word))
        word = word[:at] + draw.choice("abcdefghijklmnopqrstuvwxyz") + word[at:]
    return word


def test_words_with_letters_put_in_keep_most_of_their_value():
    # Ordinary examples of insults, disguised for the test.
    draw, insults = random.Random(8), ["idiot", "clown", "moron", "loser", "stupid", "worthless"]
    alike = toxicity.Subsequences([toxicity.bounded(w) for w in insults])
    for count in (1, 2):
        values = [alike.likeness([toxicity.bounded(put_in(w, count, draw)) for _ in range(50)])[:, i]
                  for i, w in enumerate(insults)]
        assert np.median(values) > 0.5


def test_toxicity_finds_texts_whose_insults_all_have_letters_put_in(spark):
    # Insults made up of ordinary examples, put into plain text for the test.
    insults = ["clown", "moron", "loser", "stupid"]

    def toxic(letters):
        def change(words, draw):
            for _ in range(3):
                words[draw.randrange(len(words))] = put_in(draw.choice(insults), letters, draw)
            return " ".join(words)
        return change
    rows = [(text, 1 - label) for text, label in labelled_texts(400, " ".join, toxic(0), 3)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, label double"))
    for letters in (1, 2):
        held = [(text, 1 - label) for text, label in labelled_texts(200, " ".join, toxic(letters), 4 + letters)]
        scored = toxicity.score(spark.createDataFrame(held, "text string, label double"), model).collect()
        assert np.mean([r["score"] >= 0.5 for r in scored if r["label"] == 1]) > 0.8
        assert np.mean([r["score"] < 0.5 for r in scored if r["label"] == 0]) > 0.95


def test_toxicity_finds_insults_also_misspelt(spark):
    # Insults made up of ordinary examples, put into plain text for the test.
    insults = ["clown", "moron", "loser", "scum"]

    def toxic(words, draw):
        for _ in range(3):
            words[draw.randrange(len(words))] = draw.choice(insults)
        return " ".join(words)
    rows = [(text, 1 - label) for text, label in labelled_texts(400, " ".join, toxic, 3)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, label double"))
    held = [(text, 1 - label) for text, label in labelled_texts(200, " ".join, toxic, 4)]
    held += [("river stone m.o.r.o.n light c-l-o-w-n market evening l_o_s_e_r window letter garden", 1.0)] * 5
    scored = toxicity.score(spark.createDataFrame(held, "text string, label double"), model).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["label"] == 1) for r in scored]) > 0.97
    assert all(r["score"] > 0.5 for r in scored if "m.o.r" in r["text"])
    odd = spark.createDataFrame([(None,), ("",), ("x" * 100_000,)], "text string")
    assert all(0 <= r["score"] <= 1 for r in toxicity.score(odd, model).collect())
