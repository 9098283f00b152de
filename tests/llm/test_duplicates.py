"""Near duplicates, benchmark passages, repeated passages and nearest vectors
against brute force, on small tables made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import components, decontamination, mixing, neighbours, sharding, simhash, spans

VOCABULARY = [f"{a}{b}{c}" for a in ("br", "st", "fl", "m") for b in "aeiou" for c in ("nd", "rk", "st", "ll", "m")]


def prose(draw, words):
    out = []
    while len(out) < words:
        sentence = [draw.choice(VOCABULARY) for _ in range(draw.randrange(4, 14))]
        out += [*sentence[:-1], sentence[-1] + "."]
    return " ".join(out[:words])


def groups(links, nodes):
    """Smallest reachable node of each node."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_rings(spark):
    draw = random.Random(2)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(200, i) for i in range(201, 260)]
    loose = [(draw.randrange(-50, 50), draw.randrange(-50, 50)) for _ in range(45)]
    links = [*chain, *star, *loose, (7, 7)]
    draw.shuffle(links)
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    nodes = {n for a, b in links for n in (a, b) if a != b}
    assert {r["node"]: r["component"] for r in found.collect()} == groups([x for x in links if x[0] != x[1]], nodes)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_every_value_has_its_anchors():
    low, high, changes = simhash.golay_tables()
    assert (changes[:, 0] >= 0).all()
    weights = np.array([[bin(c).count("1") for c in row if c >= 0] for row in changes.tolist()], dtype=object)
    assert all(w[0] <= 3 and all(x == 4 for x in w[1:]) for w in weights)
    code = {v for v in range(1 << 16) if low[v & 0xFFF] ^ high[v >> 12] == 0}
    assert min(bin(a).count("1") for a in code if a) == 7


def test_links_match_comparison_of_all_pairs(spark, monkeypatch):
    draw = random.Random(5)
    prints = [draw.getrandbits(64) for _ in range(300)]
    for value in list(prints[:150]):
        for _ in range(3):
            for bit in draw.sample(range(64), draw.randrange(1, 7)):
                value ^= 1 << bit
            prints.append(value)
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in prints})
    links = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if bin((a ^ b) & (2**64 - 1)).count("1") <= 4]
    expected = groups(links, signed)
    for rows in (50_000, 4):  # whole anchors, and anchors cut into tiles
        monkeypatch.setattr(simhash, "TILE_ROWS", rows)
        marked = spark.createDataFrame([(v,) for v in signed], "fp long")
        found = {r["fp"]: r["group"] for r in simhash.fingerprint_groups(marked).collect()}
        assert found == expected


def test_fingerprints_match_the_sql_form(spark):
    texts = ["", None, "One", "One two  three", "A b\tc\nd E f g", "É É É É é", prose(random.Random(1), 300), " \x0b\x0c "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["fp"] for r in docs.select("doc_id", simhash.fingerprints(F.col("text"), 4).alias("fp")).collect()}
    words = docs.select("doc_id", F.expr(
        "filter(split(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),"
        " '[\\\\x20\\\\x09-\\\\x0D]+'), w -> w <> '')").alias("w"))
    runs = words.where("size(w) > 0").select("doc_id", F.expr(
        "explode(transform(sequence(1, greatest(size(w) - 3, 1)), i -> xxhash64(array_join(slice(w, i, 4), ' '))))").alias("h"))
    hashes = {}
    for r in runs.collect():
        hashes.setdefault(r["doc_id"], []).append(r["h"])
    for i in range(len(texts)):
        own = hashes.get(i, [])
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in own) > len(own))
        assert found[i] & (2**64 - 1) == bits


def test_one_document_of_each_group_stays(spark):
    draw = random.Random(7)
    text = prose(draw, 400)
    rows = [(5, text, "x"), (3, text, "y"), (9, text.replace(" ", "  "), "z"), (4, prose(draw, 300), "x"),
            (4, None, "n"), (8, "", "n"), (None, prose(draw, 200), "x")]
    rows += [rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    kept = simhash.deduplicate(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["fp"]) for r in kept.collect()) == [(0, "x"), (3, "y"), (4, "n"), (4, "x")]
    named = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert {(3, 3), (5, 3), (9, 3), (8, 4)} <= named
    assert simhash.deduplicate(docs.limit(0)).collect() == []


def distance(item, words):
    """Edit distance to the closest part of ``words``."""
    row = [0] * (len(words) + 1)
    for i, w in enumerate(item, 1):
        last, row = row, [i]
        for j, v in enumerate(words, 1):
            row.append(min(last[j - 1] + (w != v), last[j] + 1, row[j - 1] + 1))
    return min(row)


def test_fewest_edits_matches_dynamic_programming():
    draw = random.Random(11)
    for _ in range(300):
        item = np.array([draw.randrange(1, 5) for _ in range(draw.randrange(1, 12))])
        words = np.array([draw.randrange(0, 5) for _ in range(draw.randrange(0, 25))], dtype=int)
        assert decontamination.fewest_edits(item, words) == distance(item.tolist(), words.tolist())


@pytest.fixture(scope="module")
def leaks(spark):
    draw = random.Random(13)
    items = [(i, prose(draw, draw.randrange(12, 60))) for i in range(60)] + [(60, None), (61, "too short")]
    docs, expected = [], set()
    for i in range(300):
        words = prose(draw, draw.randrange(30, 300)).split()
        if i % 3 == 0:
            item = draw.randrange(60)
            passage = items[item][1].split()
            for _ in range(draw.randrange(0, len(passage) // 5 + 1)):
                passage[draw.randrange(len(passage))] = draw.choice(["other", "WORDS!!"])
            words[len(words) // 2:len(words) // 2] = [w.upper() for w in passage] if i % 2 else passage
            expected.add((i, item))
        docs.append((i, " ".join(words)))
    docs += [(300, None), (301, ""), (None, items[3][1])]
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(items, "item_id long, text string"), expected | {(None, 3)})


def test_edited_benchmark_passages_are_found(leaks):
    docs, items, expected = leaks
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, items).collect()}
    assert len(expected - found) <= 0.02 * len(expected) and not found - expected


def test_decontamination_keeps_all_clean_rows(leaks):
    docs, items, expected = leaks
    found = {r["doc_id"] for r in decontamination.find_leaks(docs, items).collect()}
    kept = [r["doc_id"] for r in decontamination.decontaminate(docs, items).collect()]
    assert sorted(kept) == sorted(i for i in [*range(302)] if i not in found)
    assert decontamination.decontaminate(docs, items.limit(0)).count() == docs.count()
    assert decontamination.find_leaks(docs, items.limit(0)).collect() == []


def test_short_items_and_scripts_without_spaces(spark):
    chinese = "".join(chr(0x4e00 + i * 7 % 900) for i in range(140))  # no real text
    items = spark.createDataFrame([(1, "Name the capital."), (2, chinese), (3, None), (4, "?"), (5, "Two. Parts here")], "item_id long, text string")
    texts = ["first\nNAME the capital\nlast", "So: name the capital. Thanks", "It is hard. Name the capital! Now", "x" + chinese[:70] + "y" + chinese[70:] + "z",
             "two parts here", None, "", "?", "a\nTwo. Parts here"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] * 2, "doc_id long, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert sorted(map(tuple, found)) == sorted([(0, 1, 0), (2, 1, 0), (3, 2, 1), (4, 5, 0), (8, 5, 0)] * 2)
    assert sorted({r.doc_id for r in decontamination.decontaminate(docs, items).collect()}) == [1, 5, 6, 7]


def test_repeated_passages_stay_once(spark):
    draw = random.Random(17)
    passage = prose(draw, 60).rsplit(".", 1)[0] + "."
    own = [prose(draw, 80).rsplit(".", 1)[0] + "." for _ in range(6)]
    rows = [(i, f"{text}\n{passage}\n{text[::-1]}") for i, text in enumerate(own)]
    rows += [(10, prose(draw, 100)), (11, None), (12, ""), (13, "  No. No. No."), (14, "word " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("place", F.lit("own")).repartition(3)
    found = {r["doc_id"]: r for r in spans.remove_repeats(docs).collect()}
    texts = dict(rows)
    assert len(found) == len(rows)
    for i in (0, 10, 11, 12, 13):
        assert found[i]["text"] == texts[i] and found[i]["repeats_of"] == []
    for i in range(1, 6):
        assert found[i]["text"] == texts[i].replace(passage + "\n", "") and found[i]["repeats_of"] == [0]
    assert len(found[14]["text"].split()) < 50 and found[14]["repeats_of"] == [14]
    assert spans.remove_repeats(docs.limit(0)).collect() == []


def test_passages_without_punctuation_are_found_at_any_offset(spark):
    draw = random.Random(23)

    def words(count):
        return ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(count)]
    passage, before = words(60), [0, 1, 5, 16, 23, 40]
    rows = [(i, " ".join(words(n) + passage + words(30))) for i, n in enumerate(before)]
    found = {r["doc_id"]: r for r in spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0]["text"] == rows[0][1]
    for i, n in enumerate(before[1:], 1):
        left, own = found[i]["text"].split(), rows[i][1].split()
        assert len(set(left) & set(passage)) < 30 and found[i]["repeats_of"] == [0]
        assert set(own) - set(passage) <= set(left)


def test_runs_of_short_sentences_are_long_enough():
    texts = ["A. B. C. D. E. F. G. H. I. J. K. L. M. N.", "A. B. C."]
    text, place, length, runs = spans.hash_runs(texts, 12)
    assert (text.tolist(), place.tolist(), length.tolist()) == ([0] * 3, [0, 1, 2], [12] * 3)
    assert len(set(runs.tolist())) == 3


def test_hilbert_curve_visits_neighbours():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    order = grid[np.argsort(neighbours.hilbert(grid, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(1) == 1).all()


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:1100] = vectors[100]  # a third of all rows are equal
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [None] + [1.0] * 15), (5150, [float("nan")] * 16),
           (5200, [float("inf")] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0, least_window=150).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    assert sorted(found) == list(range(0, 3000, 50))
    hits = 0
    for query, got in found.items():
        near = unit @ unit[query]
        near[query] = -9
        expected = np.lexsort((np.arange(3000), -near.round(12)))[:5].tolist()
        got.sort()
        assert [g[0] for g in got] == [1, 2, 3, 4, 5]
        assert [g[2] for g in got] == pytest.approx([near[g[1]] for g in got], abs=1e-12)
        hits += len({g[1] for g in got} & set(expected))
    assert hits >= 0.9 * 5 * len(found)
    few = neighbours.nearest(table.where("vec_id < 3"), F.lit(True)).collect()
    assert len(few) == 6
    assert neighbours.nearest(table.limit(0), F.lit(True)).collect() == []


def test_close_ties_go_to_the_smallest_ids(spark):
    base = np.random.default_rng(1).normal(size=8)
    rows = [(i, (base * 2.0 ** (i % 40 - 20)).tolist()) for i in range(400)] + [(1000 + i, (base * (i + 3)).tolist()) for i in range(400)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 399, count=5)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == [0, 1, 2, 3, 4]


def test_own_columns_keep_their_names_and_values(spark):
    names = ["_row", "_kept", "_runs", "_first", "_piece", "_source", "s_words", "score"]
    docs = spark.createDataFrame([(i, f"text number {i} of a few", "web") for i in range(6)], "doc_id long, text string, source string") \
        .select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in names])
    measured = mixing.measure(docs, F.lit(1.0))
    results = [simhash.deduplicate(docs), spans.remove_repeats(docs), sharding.shard(docs, 2), mixing.mix(docs, max_epochs=1.0, share=1.0),
               mixing.take(measured, mixing.plan_mix(measured))]
    for result in results:
        rows = result.select("doc_id", *names).distinct().collect()
        assert len(rows) == 6 and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)
