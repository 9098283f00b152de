"""Rules on hosts and paths against a plain loop over all rules."""

import random

from shoplake.llm import url_filter

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "", "block"), ("org", "/fr", "allow"),
         ("org", "/fr", "block"), ("EXAMPLE.com", "/", "allow"), (None, "/", "block"), ("com", None, "block"), ("", "/x", "block")]
SCHEMA = "host string, path string, verdict string"


def judged(url):
    """The longest fitting rule, tried one by one; rules as the tables above hold them after clean-up."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in (
        ("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "", "block"), ("org", "/fr", "block"),
        ("example.com", "/", "allow"), ("", "/x", "block")) if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_verdicts_are_those_of_a_loop_over_the_rules(spark):
    draw = random.Random(5)
    hosts = ["net", "NET", "knet", "example.net", "a.example.net", "b.a.Example.net", "x.org", "example.com", "x.", "", "com:80"]
    ends = ["", "/", "/en", "/en/", "/en/1?q=/fr#x", "/fr", "/french", "?x=http://a.net/", "#/en/", "/x", "/" + "long/" * 3000]
    urls = [f"{draw.choice(['http', 'https', ''])}://{h}{e}" for h in hosts for e in ends] + [None, "", "no url", "a.net/"]
    rows = [(i, u, "kept") for i, u in enumerate(urls * 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, Rule string")
    found = url_filter.judge(pages, spark.createDataFrame(RULES, SCHEMA)).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {i: judged(u) for i, u, _ in rows}
    assert len(found) == len(rows)


def test_many_rules_and_few_hits(spark):
    # the filter's false positives must not show
    rules = spark.range(20_000).selectExpr("concat('h', id, '.example') AS host", "'/' AS path", "'block' AS verdict")
    pages = spark.range(15_000, 25_000).selectExpr("id", "concat('http://h', id, '.example/') AS url", "id AS keys", "id AS page")
    found = url_filter.judge(pages, rules)
    assert found.where("verdict = 'block'").count() == found.where("id < 20000").count() == 5_000
    assert found.columns == ["id", "url", "keys", "page", "host", "path", "rule", "verdict"]


def test_empty_tables(spark):
    pages, rules = spark.createDataFrame([(1, "http://a.net/")], "page_id int, url string"), spark.createDataFrame([], SCHEMA)
    assert [(r.rule, r.verdict) for r in url_filter.judge(pages, rules, "block").collect()] == [(None, "block")]
    assert url_filter.judge(pages.limit(0), spark.createDataFrame(RULES, SCHEMA)).count() == 0
