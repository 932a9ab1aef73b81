"""The URL filter: rules, word segmentation and the classifier, against plain versions."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm import url_filter
from strata.llm.queries import URL_RULES

WORDS = {"daily": 40, "weather": 30, "we": 90, "at": 80, "her": 50, "news": 60, "casino": 30, "poker": 20, "win": 25, "garden": 20, "a": 200}


def test_parts_of_a_url(spark):
    urls = {
        None: ("", ""), "": ("", ""), "example.net/en/1": ("", ""), "http://": ("", ""), "http://A.B?x=/y": ("a.b", ""),
        "HTTPS://WWW.Ex-1.Ä.org/Fr/a?b#c": ("www.ex-1.Ä.org", "/Fr/a"), "x\n://h\n/p\nq#://no/no": ("h\n", "/p\nq"), "a://b://c/d": ("b:", "//c/d"),
    }
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    got = rows.select("url", url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url"))).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == urls


def test_longest_rule_wins(spark):
    cases = {
        ("a.net", "/x"): "net/", ("net", "/"): "net/", ("planet", "/"): None, ("b.example.net", "/en/1"): "example.net/en/", ("b.example.net", "/en"): "net/",
        ("example.com", "/de/"): "example.com/de/", ("myexample.com", "/de/"): None, ("x.org", "/fr/2"): "org/fr/", ("x.org", "/de/2"): None, ("a.net", ""): None,
    }
    rows = spark.createDataFrame([(*c,) for c in cases], "host string, path string")
    got = rows.select("host", "path", url_filter.matching_rule(F.col("host"), F.col("path"), URL_RULES)["rule"]).collect()
    assert {(r[0], r[1]): r[2] for r in got} == cases
    assert rows.select(url_filter.matching_rule(F.col("host"), F.col("path"), []).alias("r")).where("r IS NOT NULL").count() == 0


def likeliest(name, total):
    """Try every way to cut a name."""
    def price(word):
        return math.log(total / WORDS[word]) if word in WORDS else math.log(total + 1) + len(word) * math.log(10)

    cuts = (c for n in range(len(name)) for c in itertools.combinations(range(1, len(name)), n))
    return min(sum(price(name[a:b]) for a, b in itertools.pairwise([0, *cut, len(name)])) for cut in cuts), price


@pytest.mark.parametrize("small", [100_000, 0])
def test_names_are_split_into_likely_words(spark, monkeypatch, small):
    monkeypatch.setattr(url_filter, "SMALL", small)
    total = sum(WORDS.values())
    names = ["dailyweather", "weather", "newsxqz", "a", "q", "wewather", "winpoker" * 2]
    frequencies = spark.createDataFrame(list(WORDS.items()), "word string, times long")
    got = {r.name: r.words for r in url_filter.segmented(spark.createDataFrame([(n,) for n in names], "name string"), frequencies).collect()}
    assert got["dailyweather"] == ["daily", "weather"] and got["winpoker" * 2] == ["win", "poker"] * 2
    for name in names:
        best, price = likeliest(name, total)
        assert "".join(got[name]) == name and sum(map(price, got[name])) == pytest.approx(best)


def test_words_decide_where_no_rule_fits(spark):
    """Made-up URLs: the rules block gambling hosts and allow gardening ones."""
    rules = [url_filter.parse_rule("block", "bad.example/"), url_filter.parse_rule("allow", "good.example/")]
    seen = [(i, f"http://{'casinowin' if i % 2 else 'dailygarden'}.{'bad' if i % 2 else 'good'}.example/{'poker' if i % 2 else 'news'}/{i}") for i in range(20)]
    new = [(100, "http://casinopoker.test/1"), (101, "http://gardennews.test/2"), (102, None), (103, "no url"), (100, "http://casinopoker.test/1")]
    pages = spark.createDataFrame([(*r, "x", 1) for r in seen + new], "page_id long, url string, host string, judged int")
    judged = url_filter.judge_urls(pages, rules, spark.createDataFrame(list(WORDS.items()), "word string, times long"))
    assert judged.columns == [*pages.columns, "judged_"]
    got = judged.collect()
    assert len(got) == len(seen + new) and all(r.host == "x" for r in got)
    verdicts = {r.page_id: r.judged_.verdict for r in got}
    assert verdicts[100] == "block" and verdicts[101] == "allow" and verdicts[102] == verdicts[103] == "allow"
    assert all(verdicts[i] == ("block" if i % 2 else "allow") for i, _ in seen)

    words = lambda i: ["host:casino", "host:win", "host:bad", "host:example", "path:poker", "path:0"] if i % 2 else ["host:daily", "host:garden", "host:good", "host:example", "path:news", "path:0"]
    counts = [Counter(w for i in range(20) if i % 2 == k for w in words(i)) for k in (1, 0)]
    kinds = len(counts[0] | counts[1])
    odds = lambda w: math.log((counts[0][w] + 1) / (counts[0].total() + kinds)) - math.log((counts[1][w] + 1) / (counts[1].total() + kinds))
    score = next(r.judged_.score for r in got if r.page_id == 1)
    assert score == pytest.approx(sum(map(odds, words(1))))


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge_urls(none, URL_RULES, spark.createDataFrame([], "word string, times long")).count() == 0
