"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from strata.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute(docs, items, k):
    held = {i: Counter(terms(t)) for i, t in docs}
    n_docs, n_terms = sum(bool(c) for c in held.values()), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in held.items():
            m = 100 - 25 + (25 * c.total() * n_docs) // max(n_terms, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (1000000000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], start=1)]
    return sorted(out)


def test_terms_are_bytes_between_separators():
    text = "".join(map(chr, range(300))) + " ÀB c 日本 DE-f_9"
    assert [t.decode() for t in search.terms_of(text.encode())] == terms(text)


@pytest.mark.parametrize("block", [4096, 5])
def test_ranking_is_exact(spark, monkeypatch, block):
    monkeypatch.setattr(search, "ITEM_BLOCK", block)
    monkeypatch.setattr(search, "CELLS", 1 << 12)
    monkeypatch.setattr(search, "FIRST", 4)
    draw = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Älter", "ÄLTER", "x,y"]
    text = lambda n: " ".join(words[int(len(words) * draw.random() ** 2)] for _ in range(n))
    docs = [(i, text(draw.randrange(1, 60))) for i in range(500)]
    docs += [(500 + i, docs[0][1]) for i in range(40)] + [(600, None), (601, ""), (602, "., ;"), (603, text(30000))]
    items = [(i, text(draw.randrange(1, 12))) for i in range(23)] + [(50, None), (51, "nowhere"), (52, "w1 w1 W1 w2"), (53, docs[0][1])]
    rows = spark.createDataFrame([(i, t, i) for i, t in docs], "doc_id long, text string, item_id long").repartition(7)
    got = search.search(rows, spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute(docs, items, 20)


def test_empty_tables_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (4, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (7, "a"), (7, "c")], "item_id long, text string")
    assert search.search(docs.where("false"), items).count() == 0
    assert search.search(docs, items.where("false")).count() == 0
    got = [(r.item_id, r.doc_id) for r in search.search(docs, items).orderBy("item_id", "rank").collect()]
    assert got == [(None, None), (None, 3), (7, 4), (7, None), (7, 3)]
