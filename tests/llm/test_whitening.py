"""Whitening against numpy's own eigendecomposition of the exact covariance."""

from __future__ import annotations

import numpy as np
import pytest

from strata.llm import whitening
from strata.llm.queries import whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("kind", ["random", "repeated", "flat"])
def test_changes_of_rank_one_keep_the_spectrum(kind):
    draw = np.random.default_rng(1)
    rows = draw.integers(-50, 50, (300, 12)) + 1_000_000
    if kind == "repeated":
        rows = rows[draw.integers(0, 5, 300)]
    if kind == "flat":
        rows[:, 3:] = 7
    spectrum = whitening.Spectrum(0, [0] * 12)
    for block in (rows[:1], rows[1:40], rows[40:]):
        spectrum.add_rows(block)
    centred = rows - rows.mean(axis=0)
    scatter = centred.T @ centred
    assert spectrum.total == list(rows.sum(axis=0)) and spectrum.n == 300
    assert np.allclose(spectrum.basis.T @ spectrum.basis, np.eye(12), atol=1e-12)
    assert np.allclose(spectrum.basis * spectrum.values @ spectrum.basis.T, scatter, atol=1e-9 * np.trace(scatter))


def made(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{folder}/embeddings.parquet")
    return whitened_vectors(spark, str(folder), components=4).collect()


def test_whitened_vectors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(whitening, "FAN", 2)  # several rounds of merging
    draw = np.random.default_rng(2)
    vectors = (draw.standard_normal((400, 6)) @ draw.standard_normal((6, 6))).astype(np.float32)
    vectors[100:200] = vectors[0]
    odd = [None, [1.0, None, 2.0, 3.0, 4.0, 5.0], [float("nan")] * 6, [float("inf")] * 6, []]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    got = made(spark, tmp_path, rows)
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    assert len(got) == 4 * n and {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    assert all(r.deviation == int(((n * x[r.vec_id] - total) ** 2).sum()) for r in got)
    expected = centred @ directions / np.sqrt(values)
    found = np.zeros((n, 4))
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
    signs = np.sign((found * expected[:, :4]).sum(axis=0))
    assert np.allclose(found, expected[:, :4] * signs, atol=1e-8)


def test_tables_without_variance(spark, tmp_path):
    assert made(spark, tmp_path / "empty", []) == []
    assert made(spark, tmp_path / "nulls", [(1, None, 1)]) == []
    assert made(spark, tmp_path / "same", [(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)]) == []
    line = made(spark, tmp_path / "line", [(i, [float(i), 2.0 * i, 1.0], 1) for i in range(4)])
    assert {r.component for r in line} == {1} and line[0].explained == pytest.approx(1)
