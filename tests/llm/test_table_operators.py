"""Operators on whole tables: mixing, sharding, archives, vectors and the pipeline."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import mixing, queries, sharding, vectors, warc
from strata.operators.components import connected_components


def brute_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, target = float(sum(sizes.values())), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        share = {s: left * weight[s] / total for s in open_}
        over = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = 3.0 * sizes[s]
        left -= sum(target[s] for s in over)
        open_ -= over
    return target


@pytest.mark.parametrize("chunk_rows", [mixing.CHUNK_ROWS, 3])
def test_mix_meets_targets(spark, sf_medium, odd_dir, chunk_rows, monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK_ROWS", chunk_rows)
    monkeypatch.setattr(mixing, "FAN_IN", 4)
    for folder in (sf_medium, odd_dir):
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
        source = {r.doc_id: (r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in docs.collect()}
        sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).alias("size"))
        mixed = mixing.mix(sized, "size", ["doc_id", "size"], chunk_rows=chunk_rows)
        rows = mixed.collect()
        assert sorted(r.doc_id for r in rows) == sorted(source)
        sizes, taken, largest = Counter(), Counter(), Counter()
        for r in rows:
            s, size = source[r.doc_id]
            assert r.size == size and 0 <= r.mix.copies <= 3
            sizes[s] += size
            taken[s] += size * r.mix.copies
            largest[s] = max(largest[s], size)
        targets = brute_targets(sizes)
        for r in rows:
            s = source[r.doc_id][0]
            assert r.mix.source_size == sizes[s] and math.isclose(r.mix.target, targets[s], rel_tol=1e-9)
        assert all(abs(taken[s] - targets[s]) <= largest[s] + 1e-6 for s in sizes)
        again = mixing.mix(sized.repartition(5), "size", ["doc_id", "size"], chunk_rows=chunk_rows)
        assert {(r.doc_id, r.mix.copies) for r in again.collect()} == {(r.doc_id, r.mix.copies) for r in rows}


def test_mix_is_fair_on_average(spark):
    rows = spark.createDataFrame([(i, "ab"[i % 2], 5 + i % 7) for i in range(40)], "doc_id long, source string, size int")
    total = Counter()
    for seed in range(12):
        total.update({r.doc_id: r.mix.copies for r in mixing.mix(rows, "size", ["doc_id"], seed=seed, chunk_rows=8).collect()})
    wanted = {r.source: r.mix.target / r.mix.source_size for r in mixing.mix(rows, "size", ["doc_id"]).collect()}
    for s in "ab":
        mean = np.mean([total[i] / 12 for i in range(40) if "ab"[i % 2] == s])
        assert abs(mean - wanted[s]) < 0.1


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, size long, mix int")
    assert mixing.mix(empty, "size", ["doc_id"]).collect() == []
    wordless = spark.createDataFrame([(1, None, 0), (2, "a", 0), (2, "a", 0)], "doc_id long, source string, size long")
    assert [r.mix.copies for r in mixing.mix(wordless, "size", ["doc_id"]).collect()] == [0, 0, 0]


@pytest.mark.parametrize("bucket_rows", [5_000, 7])
def test_shards_match_the_mixture(spark, sf_medium, bucket_rows):
    docs = spark.read.parquet(os.path.join(sf_medium, "documents.parquet")).select("doc_id", "source", F.lit(1).alias("placed"))
    rows = sharding.interleave(docs, 16, ["doc_id"], bucket_rows=bucket_rows).collect()
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in rows:
        slots[r.placed_.shard].append(r.placed_.slot)
        mixture[r.source][r.placed_.shard] += 1
    assert len(rows) == docs.count() and len(slots) == 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for by_shard in mixture.values():
        assert max(by_shard[s] for s in range(16)) - min(by_shard[s] for s in range(16)) <= 2


def test_shards_of_odd_rows(spark, odd_dir):
    rows = queries.interleaved_shards(spark, odd_dir).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).collect()}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in rows)
    few = spark.createDataFrame([(1, None), (1, None), (None, "a")], "doc_id long, source string")
    assert len({r.placed.shard for r in sharding.interleave(few, 16, ["doc_id"]).collect()}) == 3
    assert sharding.interleave(few.limit(0), 16, ["doc_id"]).count() == 0


def test_archives_round_trip(spark, odd_dir, sf_small, tmp_path):
    # Made up: pages with equal, short, empty and missing contents.
    long = "<p>équal</p>" * 20
    extra = [(90_001, "http://a\r\nb%0A", long, "c"), (90_000, None, long, "c"), (90_002, "u", "short", "c"), (90_003, "u", "short", "c"), (90_004, "u", None, "c"), (None, "u", long, "c"), (90_001, "again", long, "c"), (90_005, "u", "a\r\n\r\nb" * 40, "c")]
    for n, folder in enumerate((odd_dir, sf_small)):
        given = spark.read.parquet(os.path.join(folder, "pages.parquet")).select("page_id", "url", "html", F.lit("x").alias("digest"))
        pages = given.unionByName(spark.createDataFrame(extra, "page_id long, url string, html string, digest string"))
        listed = warc.write_archives(pages, str(tmp_path / f"a{n}"), shard_bytes=50_000, file_bytes=20_000)
        again = warc.write_archives(pages.repartition(7), str(tmp_path / f"b{n}"), shard_bytes=50_000, file_bytes=20_000)
        assert sorted(map(tuple, listed.collect())) == sorted(map(tuple, again.collect()))
        assert not [f for f in os.listdir(tmp_path / f"a{n}") if f.startswith("_")]
        rows = pages.collect()
        first = {}
        for r in rows:
            if r.page_id is not None:
                key = (r.html or "").encode()
                first[key] = min(first.get(key, r.page_id), r.page_id)
        expected = []
        for r in rows:
            data = (r.html or "").encode()
            revisit = r.page_id is not None and len(data) >= 100 and first[data] != r.page_id
            expected.append((r.page_id, r.url, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first[data] if revisit else None))
        key = lambda t: tuple((x is not None, x) if x is not None else (False, 0) for x in t)
        assert sorted(map(tuple, warc.read_archives(spark, str(tmp_path / f"a{n}")).collect()), key=key) == sorted(expected, key=key)
    assert warc.read_archives(spark, warc_folder(spark, pages.limit(0), tmp_path)).count() == 0


def warc_folder(spark, pages, tmp_path):
    warc.write_archives(pages, str(tmp_path / "none"))
    return str(tmp_path / "none")


def test_components_of_chains_and_stars(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, 301), (301, 300)]
    draw.shuffle(links)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)} | {300: 300, 301: 300}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block", [vectors.BLOCK, 5])
def test_vectors_against_all_cosines(spark, block, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", block)
    draw = np.random.default_rng(1)
    rows = []
    for label in (0, 1, 2):
        centres = draw.standard_normal((30, 16))
        for c in centres:
            for _ in range(draw.integers(1, 12)):
                rows.append((len(rows), (c + draw.standard_normal(16) * draw.choice([0.05, 0.2, 0.3])).astype(np.float32).tolist(), label))
    rows += [(len(rows) + i, rows[3][1], 0) for i in range(20)]
    n = len(rows)
    rows += [(n, None, 0), (n + 1, [0.0] * 16, 0), (n + 2, [float("nan")] * 16, 1), (n + 3, [1.0, None], 1), (n + 4, rows[0][1], None), (n + 5, [], 0), (n + 6, [float("inf")] * 16, 0)]
    df = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<float>, label int, node int")
    got = {r.vec_id: r for r in vectors.near_vectors(df, 0.93).collect()}
    assert len(got) == len(rows)
    x = np.array([r[1] for r in rows[:n]], dtype=np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:n]])
    near = (x @ x.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    links = np.array([got[i].n_links for i in range(n)])
    assert (links <= near.sum(axis=1)).all()
    assert links.sum() >= 0.98 * near.sum()
    root = np.arange(n)
    for _ in range(n):
        root = np.minimum(root, np.where(near, root[None, :], n).min(axis=1))
    assert np.mean([got[i].component_id == root[i] for i in range(n)]) >= 0.98
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(n, len(rows)))


def test_vectors_of_one_component(spark):
    rows = [(1, [2.0], 5), (2, [3.0], 5), (3, [-1.0], 5), (4, [2.0], 6), (5, [0.0], 5)]
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True)]
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_vectors_meet_in_small_caps(spark, monkeypatch):
    # Caps as small as those of a label of some ten million vectors.
    monkeypatch.setattr(vectors, "CAP_ROWS", 0.01)
    x, y = np.random.default_rng(5).standard_normal((2, 1500, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = 0.9301 * x + (1 - 0.9301**2) ** 0.5 * y / np.linalg.norm(y, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([x, y]))], "vec_id long, embedding array<double>, label int")
    assert vectors.near_vectors(df, 0.93).where("n_links = 1").count() >= 0.99 * 3000


def test_pipeline_stages(spark, sf_medium, odd_dir):
    for folder in (sf_medium, odd_dir):
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
        columns = docs.columns
        for _, stage in corpus_pipeline.STAGES[:-1]:
            before = docs.count()
            docs = stage(spark, docs, folder).checkpoint()
            assert docs.columns == columns
            assert docs.count() >= 0.3 * before
        tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        assert tokens.count() == docs.count()


def test_pipeline_stages_take_odd_rows(spark, sf_small):
    # Made up: missing values, repeated rows and columns named like the stages' own.
    schema = "doc_id long, text string, lang string, source string, n_chars long, size string, mix string, secrets string, content int, chosen int"
    rows = [(None, None, None, None, None, "a", "b", "c", 1, 2), (1, "", None, None, 0, *"abc", 1, 2), (1, "", None, None, 0, *"abc", 1, 2), (2, "word " * 3000, "en", "s", 9, *"abc", 1, 2), (3, "password=abcdefabcdef1234", "en", "s", 9, *"abc", 1, 2)]
    for given in (rows, []):
        docs = spark.createDataFrame(given, schema)
        for _, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, sf_small)
            result.collect()
            if "n_tokens" not in result.columns:
                assert result.schema.names == docs.schema.names
