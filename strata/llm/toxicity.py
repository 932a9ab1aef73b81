"""A toxicity classifier that is regularised by counterfactuals.

A logistic model over words and word beginnings (which carry stems across
inflections). Each labelled text has a twin that names another group of people
instead; the model is penalised for scoring the two differently, so a neutral
mention of a group does not raise the score. A text that names no group is paired
in two versions, each with one group of a pair added.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that name groups of people; each is swapped with the next one of its line.
IDENTITY_TERMS = """
women men
woman man
muslims christians jews hindus buddhists
muslim christian jewish hindu buddhist
black white asian latino
gay straight lesbian bisexual
africans europeans americans asians
immigrants refugees natives
old young
deaf blind disabled
frauen männer
muslime christen juden
ausländer einheimische
femmes hommes
musulmans chrétiens juifs
étrangers immigrés
mujeres hombres
musulmanes cristianos judíos
extranjeros inmigrantes
"""
SWAPS = {term: line[(i + 1) % len(line)] for line in map(str.split, IDENTITY_TERMS.strip().split("\n")) for i, term in enumerate(line)}

SAMPLE_ROWS = 20_000  # labelled rows the model is fitted on, about
FEATURES = 4_000  # features the model may use
LEAST_ROWS = 5  # labelled rows a feature must occur in
SWAPPED = sorted(SWAPS)
STEMS = (4, 5)  # lengths of word beginnings

_WORDS = re.compile(r"[^\W\d_]+").findall


def features(words: set[str]) -> set[str]:
    """The words themselves and their beginnings, marked as such."""
    return words.union(*({w[:n] + "-" for w in words if len(w) >= n} for n in STEMS))


def twins(text: str, words: set[str]) -> tuple[set[str], set[str]]:
    """Two versions of a text's words that differ in the groups they name.

    Where all groups of a line are named, swapping changes nothing; then one is left out.
    """
    named = words & SWAPS.keys()
    if not named:
        term = SWAPPED[zlib.crc32(text.encode()) % len(SWAPPED)]
        return words | {term}, words | {SWAPS[term]}
    swapped = words - named | {SWAPS[word] for word in named}
    return words, swapped if swapped != words else words - {min(named)}


@dataclass
class ToxicityModel:
    """Weights by feature, and the score of a text without any."""

    weights: dict[str, float]
    bias: float

    def score(self, text: Column) -> Column:
        """Chance that a text is toxic; a null text counts as empty."""
        words = {f: w for f, w in self.weights.items() if not f.endswith("-")}
        stems = [(n, {f[:-1]: w for f, w in self.weights.items() if f.endswith("-") and len(f) == n + 1}) for n in STEMS]
        bias = self.bias

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            out = np.full(len(texts), bias)
            for i, text in enumerate(texts):
                found = set(_WORDS(text.lower())) if text else ()
                if found:
                    out[i] += sum(words[w] for w in found & words.keys())
                    for n, weights in stems:
                        out[i] += sum(weights[s] for s in {w[:n] for w in found} & weights.keys())
            return pd.Series(1 / (1 + np.exp(-np.clip(out, -30, 30))))

        return score(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", sample_rows: int = SAMPLE_ROWS, fairness: float = 1.0) -> ToxicityModel:
    """Fit the classifier on texts with labels ``(doc_id, toxic)``.

    A fixed hash draws about ``sample_rows`` of the labelled ids, so the driver
    gets a bounded number of short feature lists, and never texts. Rows without
    label are left out, an id labelled twice counts as toxic if either says so,
    and null texts as empty. Without labels the model scores everything 0.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample_rows / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64(F.lit(11), "id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(drawn), "id").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[toxic > 0].update(features(set(_WORDS(text.lower()))))
        for kind, counts in enumerate(found):
            items = list(counts.items())
            for start in range(0, len(items), 50_000):
                names, numbers = zip(*items[start : start + 50_000])
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(numbers, pa.int64()), pa.array([kind] * len(names), pa.int32())], ["feature", "n", "toxic"])

    classes = dict(rows.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect())
    positive, negative = classes.get(True, 0), classes.get(False, 0)
    if not positive:
        return ToxicityModel({}, -30.0)
    if not negative:
        return ToxicityModel({}, 30.0)
    counted = rows.mapInArrow(count, "feature string, n long, toxic int").groupBy("feature").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("p"), F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("q")
    )
    # Keep the features whose share differs most between the classes, against the chance of its spread.
    p, q = F.col("p") / positive, F.col("q") / negative
    pooled = (F.col("p") + F.col("q") + 1) / (positive + negative + 2)
    contrast = F.abs(p - q) / F.sqrt(pooled * (1 - pooled))
    best = counted.where(F.col("p") + F.col("q") >= min(LEAST_ROWS, positive)).orderBy(contrast.desc(), "feature").limit(FEATURES).select("feature").collect()
    names = sorted({r.feature for r in best} | features(set(SWAPS)))
    place = {f: i for i, f in enumerate(names)}

    def packed(found: set[str]) -> bytes:
        return np.array(sorted(place[f] for f in found if f in place), dtype=np.int32).tobytes()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, one, other = [], [], []
            for text in batch.column(0).to_pylist():
                words = set(_WORDS(text.lower()))
                own.append(packed(features(words)))
                first, second = map(features, twins(text, words))
                # What both versions have cancels out when their scores are compared.
                one.append(packed(first - second))
                other.append(packed(second - first))
            kind = pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(own, kind), pa.array(one, kind), pa.array(other, kind), batch.column(1)], ["own", "one", "other", "toxic"])

    # Feature numbers travel as bytes: lists of Python integers would take ten times the driver's memory.
    indexed = rows.mapInArrow(index, "own binary, one binary, other binary, toxic int")
    sample = sorted((bytes(r.own), bytes(r.one), bytes(r.other), r.toxic) for r in indexed.collect())
    weights, bias = _train(sample, len(names), fairness)
    return ToxicityModel({f: float(w) for f, w in zip(names, weights) if w}, bias)


def _train(sample: list[tuple], n_features: int, fairness: float, sparsity: float = 2e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Minimise log loss + fairness * squared score change of twins + sparsity * sum of weights.

    A sampled row holds the packed features of its text, those that only one or the
    other of its twins has, and its label. Accelerated proximal gradient steps; the
    last term leaves unneeded weights at 0.
    """

    def matrix(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(rows)), [len(r) // 4 for r in rows]), np.frombuffer(b"".join(rows), dtype=np.int32).astype(np.int64)

    toxic = np.array([y > 0 for *_, y in sample], dtype=float)
    weight = np.where(toxic > 0, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())) / len(toxic)  # both classes count alike
    row, column = matrix([own for own, *_ in sample])
    pairs = [(one, other) for _, one, other, _ in sample if one != other]
    (row_a, column_a), (row_b, column_b) = matrix([a for a, _ in pairs]), matrix([b for _, b in pairs])

    def score(row, column, n, w):
        return np.bincount(row, w[column], n)

    w, bias = np.zeros(n_features), 0.0
    ahead, ahead_bias, momentum = w, bias, 1.0
    # Bounds on the curvature of the loss and of the penalty set the step.
    curved = 0.25 * float(weight @ (np.bincount(row, minlength=len(toxic)) + 1))
    curved += 2 * fairness * (len(column_a) + len(column_b)) / max(len(pairs), 1)
    rate = 1 / curved
    for _ in range(steps):
        wrong = weight * (1 / (1 + np.exp(-np.clip(score(row, column, len(toxic), ahead) + ahead_bias, -30, 30))) - toxic)
        slope = np.bincount(column, wrong[row], n_features)
        if pairs:
            change = 2 * fairness / len(pairs) * (score(row_a, column_a, len(pairs), ahead) - score(row_b, column_b, len(pairs), ahead))
            slope += np.bincount(column_a, change[row_a], n_features) - np.bincount(column_b, change[row_b], n_features)
        moved = ahead - rate * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * sparsity, 0)
        new_bias = ahead_bias - rate * wrong.sum()
        next_momentum = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        push = (momentum - 1) / next_momentum
        ahead, ahead_bias = new + push * (new - w), new_bias + push * (new_bias - bias)
        w, bias, momentum = new, new_bias, next_momentum
    return w, float(bias)
